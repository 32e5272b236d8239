"""Readers: delimited and Parquet files, topic logs, database and catalog tables."""
