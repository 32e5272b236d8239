"""The flagship as a stream: behaviour files arrive, distinct users per behaviour are counted
in update mode, labelled from the (periodically reloaded) dimension and upserted by code.

The checkpoint holds the source progress and the distinct (behaviour, user) state; the result
table skips batch ids it already holds, so a restart after a stop continues where the stream
left off and a re-run batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddyline.operators.refresh import RefreshingDimension
from eddyline.plans.behavior import label_counts, result_table
from eddyline.plans.common import behavior_dim_now, behavior_events
from eddyline.session import use_rocksdb_state
from eddyline.sinks.tables import BatchLog

# The label dimension is reloaded at most this often (the database lookup cache TTL).
LABEL_TTL_SECONDS = 10.0
# The result table is compacted every this many micro-batches, so reads stay short.
COMPACT_EVERY = 50


def distinct_users_stream(events: DataFrame) -> DataFrame:
    """Running distinct users per behaviour over a stream (update mode).

    Distinct (behaviour, user) pairs are kept in state; a null user keeps its group alive with
    a count of 0. The state is exact and grows with the distinct pairs; a RocksDB state store
    keeps it off the heap.
    """
    pairs = events.select("behavior", "user_id").dropDuplicates(["behavior", "user_id"])
    return pairs.groupBy("behavior").agg(F.count("user_id").alias("count_unique_user"))


def run_distinct_users_stream(
    spark: SparkSession,
    data_dir: str,
    out: str,
    available_now: bool = True,
    label_ttl_seconds: float = LABEL_TTL_SECONDS,
    trigger_interval: str = "2 seconds",
):
    """Run the flagship stream over the behaviour files of ``data_dir`` into ``out``.

    With ``available_now`` it processes the files present and stops (call it again to resume
    from the checkpoint); otherwise it keeps running and returns the query handle.
    """
    use_rocksdb_state(spark)
    table = result_table(spark, out)
    labels = RefreshingDimension(lambda: behavior_dim_now(spark, data_dir), label_ttl_seconds)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        table.upsert_batch(label_counts(batch, labels.get()), batch_id)
        if batch_id and batch_id % COMPACT_EVERY == 0:
            table.compact(batch_id)

    writer = (
        distinct_users_stream(behavior_events(spark, data_dir, streaming=True))
        .writeStream.outputMode("update")
        .foreachBatch(upsert)
        .option("checkpointLocation", f"{out}/_checkpoint")
    )
    if available_now:
        q = writer.trigger(availableNow=True).start()
        q.awaitTermination()
        return q
    return writer.trigger(processingTime=trigger_interval).start()


def run_flat_counts_stream(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    """Forward the running counts as plain rows until the files are read; returns all rows so far.

    Each published count is a row, and so is the older one that it withdraws.
    """
    use_rocksdb_state(spark)
    flat = BatchLog(spark, f"{out}/flat_counts")

    def forward(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("behavior", "count_unique_user")
        if flat.committed_batches():
            last = flat.read().groupBy("behavior").agg(F.max("count_unique_user").alias("count_unique_user"))
            changed = rows.select(F.col("behavior").alias("changed"))
            rows = rows.unionByName(last.join(changed, F.col("behavior").eqNullSafe(F.col("changed")), "left_semi"))
        flat.write_batch(rows, batch_id)

    query = (
        distinct_users_stream(behavior_events(spark, data_dir, streaming=True))
        .writeStream.outputMode("update")
        .foreachBatch(forward)
        .option("checkpointLocation", f"{out}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return flat.read().drop("batch_id")


def current_result(spark: SparkSession, out: str) -> DataFrame:
    """The flagship result table as it stands."""
    return result_table(spark, out).current().select("behavior", "count_unique_user", "e_name")
