"""Continuous ingest of JSON behaviour messages into an append-only sink.

Every micro-batch is decoded once; undecodable messages go to the quarantine with their
position, decoded rows are appended to the sink. With a JDBC URL the sink is the database
table, written in JDBC batches of ``FLUSH_ROWS`` rows and triggered every ``FLUSH_INTERVAL``;
otherwise it is a replay-safe batch table. Both outputs are keyed by batch id, so a re-run
batch after a restart is not appended twice to the table form.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eddyline.sinks.fanout import fan_out
from eddyline.sinks.tables import BatchLog, jdbc_append
from eddyline.sources.topics import decode_behavior_json

# Flush settings of the database sink: rows per JDBC batch and the trigger interval.
FLUSH_ROWS = 5000
FLUSH_INTERVAL = "2 seconds"


def run_behavior_topic_ingest(
    spark: SparkSession,
    messages: DataFrame,
    out: str,
    jdbc_url: str | None = None,
    jdbc_table: str = "behavior_sink",
    jdbc_properties: dict[str, str] | None = None,
    available_now: bool = True,
):
    """Decode and append a stream of topic messages; quarantine under ``out/quarantine``."""
    sink = BatchLog(spark, f"{out}/behavior_sink")
    quarantine = BatchLog(spark, f"{out}/quarantine")

    def write_rows(rows: DataFrame, batch_id: int) -> None:
        if jdbc_url:
            jdbc_append(rows, jdbc_url, jdbc_table, jdbc_properties, FLUSH_ROWS)
        else:
            sink.write_batch(rows, batch_id)

    def ingest(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_behavior_json(batch)
        fan_out(decoded.rows, {"rows": (None, lambda d: write_rows(d, batch_id))})
        quarantine.write_batch(decoded.quarantine, batch_id)

    writer = messages.writeStream.foreachBatch(ingest).option("checkpointLocation", f"{out}/_checkpoint")
    if available_now:
        q = writer.trigger(availableNow=True).start()
        q.awaitTermination()
        return q
    return writer.trigger(processingTime=FLUSH_INTERVAL).start()
