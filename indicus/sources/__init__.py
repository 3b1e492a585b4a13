"""Readers and writers: Parquet bronze and gold tables, seeds, remote APIs and SQL export."""
