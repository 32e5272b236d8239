"""Results kept as mergeable parts: each micro-batch stores a small summary of its rows, and the current
result is the merge of all summaries. Old events are never read again, and late ones correct whatever
they touch."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from eddyline.session import use_rocksdb_state
from eddyline.sinks.tables import BatchLog
from eddyline.sources.arrivals import arrive_in_parts, arrived


def run_partials_stream(spark: SparkSession, rows: DataFrame, summarise: Callable[[DataFrame], DataFrame], out: str) -> None:
    """Summarise what a stream has gained since the last run; a retried batch is stored once."""
    log = BatchLog(spark, f"{out}/partials")
    query = (
        rows.writeStream.foreachBatch(lambda batch, batch_id: log.write_batch(summarise(batch), batch_id) and None)
        .option("checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True).start()
    )
    query.awaitTermination()


def partials_of_feed(
    feed: DataFrame, order: str, prepare: Callable[[DataFrame], DataFrame], summarise: Callable[[DataFrame], DataFrame], out: str
) -> DataFrame:
    """All summaries of a stored feed that arrives in parts, the stream starting anew with each."""
    spark = feed.sparkSession
    use_rocksdb_state(spark)
    arrive_in_parts(
        feed, order, f"{out}/feed", lambda: run_partials_stream(spark, prepare(arrived(feed, f"{out}/feed")), summarise, out)
    )
    return BatchLog(spark, f"{out}/partials").read().drop("batch_id")
