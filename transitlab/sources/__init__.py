"""Readers and writers for comma-separated text and Parquet."""
