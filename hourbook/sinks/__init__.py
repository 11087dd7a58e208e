"""Sinks that write reports and Parquet tables atomically."""
