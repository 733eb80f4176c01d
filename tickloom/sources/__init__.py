"""Schemas, readers and writers for the Parquet tables."""
