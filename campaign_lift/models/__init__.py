"""Statistical models of treatment assignment and future purchases, fitted with Spark MLlib."""
