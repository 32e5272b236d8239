"""Writers: keyed upsert tables, append tables, topics and time-partitioned Parquet."""
