"""eddyline: streaming and batch ETL for shop event feeds, written as Spark DataFrame operators.

The library reads behaviour logs, message topics stored in Kafka's column layout, click and
purchase logs and small dimension stores; enriches, joins, deduplicates and aggregates them;
and delivers results as changelogs, keyed upserts, topic messages or time-partitioned Parquet.
Every operator is a function from DataFrame to DataFrame, so the same code serves a batch read
of a folder and a Structured Streaming query over a topic or a file stream.
"""

__version__ = "0.1.0"
