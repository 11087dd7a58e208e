"""Readers for Parquet extracts, relational databases and uploaded CSV lines."""
