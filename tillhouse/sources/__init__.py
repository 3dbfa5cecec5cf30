"""Data sources: staged Parquet tables, CSV exports and relational databases."""
