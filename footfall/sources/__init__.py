"""Readers and writers for event CSV files, Parquet tables, reports and incrementally updated tables."""
