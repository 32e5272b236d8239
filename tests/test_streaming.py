"""Streams equal batches: the flagship across a restart, the eager left join changelog, and a
resumable landing stopped after its first batch."""

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from eddyline.plans import behavior, topics
from eddyline.plans.common import topic_log
from eddyline.streaming.flagship import current_result, run_distinct_users_stream
from eddyline.streaming.landing import land_topic_stream
from tests.compare import rows_of_spark, split_table
from tests.conftest import data_root


def _copy_dims(src_dir: str, dst_dir: str) -> None:
    for name in ("behavior_dim",):
        pq.write_table(pq.read_table(os.path.join(src_dir, f"{name}.parquet")), os.path.join(dst_dir, f"{name}.parquet"))


def test_flagship_stream_restart_equals_batch(spark, scratch_dir):
    src = os.path.join(data_root(), "sf0.001")
    feed = os.path.join(scratch_dir, "feed")
    staged = os.path.join(scratch_dir, "staged")
    os.makedirs(feed)
    os.makedirs(staged)
    _copy_dims(src, feed)
    parts = split_table(os.path.join(src, "user_behavior.parquet"), staged, "user_behavior", 3)
    out = os.path.join(scratch_dir, "out")
    os.makedirs(os.path.join(feed, "user_behavior.parquet"))
    os.rename(parts[0], os.path.join(feed, "user_behavior.parquet", os.path.basename(parts[0])))
    run_distinct_users_stream(spark, feed, out)
    for p in parts[1:]:
        os.rename(p, os.path.join(feed, "user_behavior.parquet", os.path.basename(p)))
    run_distinct_users_stream(spark, feed, out)  # restart from the checkpoint
    run_distinct_users_stream(spark, feed, out)  # nothing new: result unchanged
    batch = behavior.distinct_users_per_behavior(spark, src, os.path.join(scratch_dir, "batch"))
    assert rows_of_spark(current_result(spark, out)) == rows_of_spark(batch)


def test_resumable_landing_after_stop(spark, scratch_dir):
    src = os.path.join(data_root(), "sf0.001")
    feed = os.path.join(scratch_dir, "feed")
    os.makedirs(feed)
    split_table(os.path.join(src, "topic_log.parquet"), feed, "topic_log", 4)
    out = os.path.join(scratch_dir, "landing")
    stream = topic_log(spark, feed, streaming=True, files_per_batch=1)
    q = land_topic_stream(spark, stream, out, available_now=False, trigger_interval="1 second")
    while q.lastProgress is None or q.lastProgress.get("numInputRows", 0) == 0:
        q.awaitTermination(1)
    q.stop()  # stopped after at least one completed batch
    land_topic_stream(spark, topic_log(spark, feed, streaming=True, files_per_batch=1), out, available_now=True)
    landed = spark.read.parquet(os.path.join(out, "messages"))
    keys = landed.groupBy("topic", "partition", "offset").count()
    assert keys.where(F.col("count") > 1).count() == 0
    assert landed.count() == pq.read_table(os.path.join(src, "topic_log.parquet")).num_rows


def test_dedup_tag_stream_equals_batch(spark, scratch_dir):
    from eddyline.plans.common import behavior_events, seen_rowkeys
    from eddyline.streaming.dedup import run_dedup_tag_stream

    src = os.path.join(data_root(), "odd")
    feed = os.path.join(scratch_dir, "feed")
    os.makedirs(feed)
    split_table(os.path.join(src, "user_behavior.parquet"), feed, "user_behavior", 3)
    out = os.path.join(scratch_dir, "out")
    run_dedup_tag_stream(spark, behavior_events(spark, feed, streaming=True, files_per_batch=1), seen_rowkeys(spark, src, streaming=True), out, run_id=7)
    streamed = spark.read.parquet(os.path.join(out, "tagged_all")).drop("batch_id", "attempt")
    batch = behavior.dedup_tag_users(spark, src, os.path.join(scratch_dir, "batch"), run_id=1)
    assert streamed.where("is_duplicate = -1").count() == batch.where("is_duplicate = -1").count()
    assert streamed.count() == batch.count()
    firsts = streamed.where("is_duplicate = -1").groupBy("rowkey").count()
    assert firsts.where("count > 1").count() == 0


def test_stored_keys_are_read_from_the_first_sightings(spark, scratch_dir, monkeypatch):
    """Rows are made up for the test; the second batch holds no new key."""
    from eddyline.sinks.keystore import SeenKeyStore
    from eddyline.streaming.dedup import run_dedup_tag_stream

    read, add = [], SeenKeyStore.add
    monkeypatch.setattr(SeenKeyStore, "add", lambda store, keys, *batch: read.extend(keys.inputFiles()) or add(store, keys, *batch))
    feed, out = os.path.join(scratch_dir, "feed"), os.path.join(scratch_dir, "out")
    kinds = "event_seq long, user_id long"
    for rows in ([(0, 5), (0, 5), (1, None), (2, 6), (3, None)], [(4, 6), (5, None)], [(6, 7), (7, 5)]):
        spark.createDataFrame(rows, kinds).write.mode("append").parquet(feed)
        run_dedup_tag_stream(spark, spark.readStream.schema(kinds).parquet(feed), None, out, run_id=1)
    firsts = spark.read.parquet(os.path.join(out, "tagged_new")).select("event_seq", "rowkey").collect()
    assert sorted(tuple(r) for r in firsts) == [(0, "5"), (1, ""), (2, "6"), (6, "7")]
    stored = SeenKeyStore(spark, f"{out}/seen_keys").stored().select("batch_id", "rowkey").collect()
    assert sorted(tuple(r) for r in stored) == [(0, ""), (0, "5"), (0, "6"), (2, "7")]
    assert read and all("/tagged_new/" in path for path in read)


def test_behavior_topic_ingest_stream_equals_batch(spark, scratch_dir):
    from eddyline.streaming.ingest import run_behavior_topic_ingest

    src = os.path.join(data_root(), "odd")
    feed = os.path.join(scratch_dir, "feed")
    os.makedirs(feed)
    split_table(os.path.join(src, "topic_log.parquet"), feed, "topic_log", 3)
    out = os.path.join(scratch_dir, "out")
    run_behavior_topic_ingest(spark, topic_log(spark, feed, streaming=True, files_per_batch=1), out)
    run_behavior_topic_ingest(spark, topic_log(spark, feed, streaming=True, files_per_batch=1), out)  # restart: nothing new
    streamed = spark.read.parquet(os.path.join(out, "behavior_sink")).drop("batch_id", "attempt")
    batch = topics.behavior_topic_ingest(spark, src, os.path.join(scratch_dir, "batch"))
    assert rows_of_spark(streamed) == rows_of_spark(batch)
    quarantined = spark.read.parquet(os.path.join(out, "quarantine")).where("topic = 'user_behavior'").count()
    total = spark.read.parquet(os.path.join(src, "topic_log.parquet")).where("topic = 'user_behavior'").count()
    assert quarantined + streamed.count() == total


def test_first_rows_stream_is_append_only_and_equals_batch(spark, scratch_dir):
    from eddyline.plans.common import behavior_events
    from eddyline.streaming.dedup import run_first_rows_stream

    src = os.path.join(data_root(), "odd")
    feed = os.path.join(scratch_dir, "feed")
    os.makedirs(feed)
    split_table(os.path.join(src, "user_behavior.parquet"), feed, "user_behavior", 3, sort_by="event_seq")
    out = os.path.join(scratch_dir, "out")
    run_first_rows_stream(spark, behavior_events(spark, feed, streaming=True, files_per_batch=1), out, run_id=1)
    emitted = spark.read.parquet(os.path.join(out, "first")).drop("batch_id", "attempt")
    assert emitted.groupBy("rowkey").count().where("count > 1").count() == 0  # never emitted twice
    assert rows_of_spark(emitted.drop("rowkey")) == rows_of_spark(behavior.keep_first_row_per_user(spark, src))


def test_first_sightings_across_runs_stream(spark, scratch_dir):
    from eddyline.plans.common import behavior_events, seen_rowkeys
    from eddyline.streaming.dedup import run_first_rows_stream

    src = os.path.join(data_root(), "sf0.001")
    feed = os.path.join(scratch_dir, "feed")
    os.makedirs(feed)
    split_table(os.path.join(src, "user_behavior.parquet"), feed, "user_behavior", 2, sort_by="event_seq")
    out = os.path.join(scratch_dir, "out")
    run_first_rows_stream(spark, behavior_events(spark, feed, streaming=True, files_per_batch=1), out, run_id=1, earlier_keys=seen_rowkeys(spark, src))
    emitted = spark.read.parquet(os.path.join(out, "first")).drop("batch_id", "attempt")
    batch = behavior.dedup_across_runs(spark, src, os.path.join(scratch_dir, "batch"), run_id=1)
    assert rows_of_spark(emitted) == rows_of_spark(batch)
