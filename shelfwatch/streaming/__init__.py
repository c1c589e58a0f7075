"""Structured Streaming jobs that incrementally process Parquet files from a landing directory."""
