"""Duplicate tagging and first-sighting filtering on a stream.

Tagging remembers keys in the stream's own state, which starts from the keys that earlier runs stored:
no batch reads the stored keys again. The second output is taken from the written first one. Each batch's
new keys, stored for later runs, are taken from the second, which holds no other rows. A retried batch
repeats its own tags; a restart resumes from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddyline.operators.dedup import user_rowkey
from eddyline.sinks.keystore import SeenKeyStore
from eddyline.sinks.tables import BatchLog
from eddyline.streaming.stateful import tagged_stream


def run_dedup_tag_stream(
    spark: SparkSession,
    events: DataFrame,
    earlier_keys: DataFrame | None,
    out: str,
    run_id: int,
    available_now: bool = True,
):
    """Tag a stream of behaviour events (-1 first sighting ever, else 1) into two outputs.

    ``earlier_keys`` is a stream of the keys that earlier runs stored; a restart passes it again, and only
    files that it gained since are read.

    ``out/tagged_all`` receives every tagged row, ``out/tagged_new`` the -1 rows, and
    ``out/seen_keys`` the new keys with run and batch id.
    """
    store = SeenKeyStore(spark, f"{out}/seen_keys")
    all_rows = BatchLog(spark, f"{out}/tagged_all")
    new_rows = BatchLog(spark, f"{out}/tagged_new")

    tagged = tagged_stream(events.withColumn("rowkey", user_rowkey(F.col("user_id"))), "rowkey", "event_seq", earlier_keys)

    def deliver(batch: DataFrame, batch_id: int) -> None:
        all_rows.write_batch(batch, batch_id)
        new_rows.write_batch(all_rows.read_batch(batch_id).where(F.col("is_duplicate") == -1), batch_id)
        store.add(new_rows.read_batch(batch_id).select("rowkey"), run_id, batch_id)

    writer = tagged.writeStream.foreachBatch(deliver).option("checkpointLocation", f"{out}/_checkpoint")
    if available_now:
        q = writer.trigger(availableNow=True).start()
        q.awaitTermination()
        return q
    return writer.trigger(processingTime="2 seconds").start()


def run_first_rows_stream(
    spark: SparkSession,
    events: DataFrame,
    out: str,
    run_id: int,
    key: str = "user_id",
    seq: str = "event_seq",
    available_now: bool = True,
    earlier_keys: DataFrame | None = None,
):
    """Emit each key's earliest row once, append-only, as events arrive in micro-batches.

    Per batch, the earliest row of every key not emitted before (nor among ``earlier_keys``,
    keys stored by earlier runs) is appended to ``out/first`` and its key stored; a key is
    never emitted again, so the output is never revised. Null keys form one group. Equals the
    batch pick when batches arrive in ``seq`` order; with ``earlier_keys`` it is the streaming
    form of first sightings across runs.
    """
    from eddyline.operators.dedup import first_rows_of_new_keys

    store = SeenKeyStore(spark, f"{out}/emitted_keys", earlier_keys)
    emitted = BatchLog(spark, f"{out}/first")

    def emit(batch: DataFrame, batch_id: int) -> None:
        keyed = batch.withColumn("rowkey", user_rowkey(F.col(key)))
        firsts = first_rows_of_new_keys(keyed, "rowkey", seq, store.keys_before(run_id, batch_id))
        emitted.write_batch(firsts, batch_id)
        store.add(emitted.read_batch(batch_id).select("rowkey"), run_id, batch_id)

    writer = events.writeStream.foreachBatch(emit).option("checkpointLocation", f"{out}/_checkpoint")
    if available_now:
        q = writer.trigger(availableNow=True).start()
        q.awaitTermination()
        return q
    return writer.trigger(processingTime="2 seconds").start()
