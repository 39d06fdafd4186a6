"""Predefined jobs: each takes a SparkSession and a data directory and returns a DataFrame.

Jobs that write tables also accept ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Each module has a ``<module>_sql`` counterpart with independent DuckDB
reference queries for the default parameters, and the tests compare their results.
"""
