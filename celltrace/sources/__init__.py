"""Readers: Parquet tables, per-antenna CSV folders, topics and versioned tables."""
