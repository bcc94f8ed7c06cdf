"""Batch jobs. Each takes a SparkSession and the input data directory, followed by job-specific options."""
