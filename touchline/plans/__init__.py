"""Read-only queries. Each takes a SparkSession and a directory of source tables."""
