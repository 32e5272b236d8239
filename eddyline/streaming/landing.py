"""Resumable landing of a message stream into a Parquet table.

Spark's file sink commits each micro-batch in its metadata log together with the source
offsets in the checkpoint, so a stop and restart neither loses nor repeats a message: a batch
in flight at the stop is re-run and its output replaces the uncommitted attempt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Progress is saved at every batch; a long-running landing triggers at least this often.
CHECKPOINT_INTERVAL = "120 seconds"


def land_topic_stream(
    spark: SparkSession,
    messages: DataFrame,
    out: str,
    available_now: bool = False,
    trigger_interval: str = CHECKPOINT_INTERVAL,
):
    """Land ``(topic, partition, offset, value, timestamp)`` of every message under ``out``.

    With ``available_now`` the stream processes what exists and stops (a bounded run that can
    be repeated); otherwise it runs with a processing-time trigger and returns the query.
    """
    writer = (
        messages.select("topic", "partition", "offset", "value", "timestamp")
        .writeStream.format("parquet")
        .option("path", f"{out}/messages")
        .option("checkpointLocation", f"{out}/_checkpoint")
        .outputMode("append")
    )
    if available_now:
        q = writer.trigger(availableNow=True).start()
        q.awaitTermination()
        return q
    return writer.trigger(processingTime=trigger_interval).start()
