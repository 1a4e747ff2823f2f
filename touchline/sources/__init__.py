"""Source table schemas and readers for Parquet directories and databases."""
