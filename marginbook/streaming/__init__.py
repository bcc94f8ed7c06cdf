"""Structured Streaming jobs that incrementally process Parquet files as they arrive in the input directories."""
