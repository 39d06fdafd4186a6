"""Read input tables and write results and intermediate tables to shared storage."""
