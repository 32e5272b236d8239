"""Replays, reruns and restarts of the writing jobs, and the laws of jobs without one exact
SQL answer (estimates, routing, round trips)."""

import os

from pyspark.sql import functions as F

from eddyline.plans import behavior, orders_cdc, topics
from eddyline.sinks.tables import KeyedTable
from tests.compare import rows_of_spark
from tests.conftest import data_root


def _dir(name="sf0.001"):
    return os.path.join(data_root(), name)


def test_dedup_across_runs_second_run_empty_and_retry_repeats(spark, scratch_dir):
    first = behavior.dedup_across_runs(spark, _dir(), scratch_dir, run_id=1, batch_id=0)
    n = first.count()
    assert n > 0
    retry = behavior.dedup_across_runs(spark, _dir(), scratch_dir, run_id=1, batch_id=0)
    assert rows_of_spark(retry) == rows_of_spark(first)
    second = behavior.dedup_across_runs(spark, _dir(), scratch_dir, run_id=2, batch_id=0)
    assert second.count() == 0


def test_dedup_tag_fan_out_agrees(spark, scratch_dir):
    tagged = behavior.dedup_tag_users(spark, _dir("odd"), scratch_dir, run_id=1)
    new_rows = spark.read.parquet(os.path.join(scratch_dir, "tagged_new", "run_id=1"))
    assert new_rows.count() == tagged.where(F.col("is_duplicate") == -1).count()
    assert tagged.where(F.col("is_duplicate") == -1).groupBy("rowkey").count().where("count > 1").count() == 0
    again = behavior.dedup_tag_users(spark, _dir("odd"), scratch_dir, run_id=2)
    assert again.where(F.col("is_duplicate") == -1).count() == 0


def test_upsert_replay_leaves_table_unchanged(spark, scratch_dir):
    table = KeyedTable(spark, os.path.join(scratch_dir, "t"), keys=["user_id"], order=["event_seq"])
    events = behavior.behavior_events(spark, _dir("odd"))
    table.upsert_batch(behavior.latest_rows(events.where("event_seq % 2 = 0")), 0)
    table.upsert_batch(behavior.latest_rows(events), 1)
    once = rows_of_spark(table.current())
    table.upsert_batch(behavior.latest_rows(events.where("event_seq % 2 = 0")), 2)  # an old batch sent again
    table.upsert_batch(behavior.latest_rows(events), 1)  # a retried batch id
    assert rows_of_spark(table.current()) == once


def test_orders_mirror_matches_fold_and_rerun(spark, scratch_dir):
    first = orders_cdc.orders_mirror_upsert(spark, _dir(), scratch_dir)
    again = orders_cdc.orders_mirror_upsert(spark, _dir(), scratch_dir)
    assert rows_of_spark(first) == rows_of_spark(again)
    decoded = orders_cdc.canal_decode(spark, _dir())
    order = F.struct("es", "canal_id", "element", F.when(F.col("op") == "-U", 0).otherwise(1))
    last = decoded.where("id IS NOT NULL").groupBy("id").agg(F.max_by("op", order).alias("op"))
    deleted = last.where("op = '-D'")
    assert deleted.count() > 0 and first.join(deleted, "id").count() == 0
    assert first.count() == last.count() - deleted.count()


def test_file_ingest_rerun_replaces(spark, scratch_dir):
    a = behavior.behavior_file_ingest(spark, _dir(), scratch_dir).count()
    b = behavior.behavior_file_ingest(spark, _dir(), scratch_dir).count()
    assert a == b == spark.read.parquet(os.path.join(_dir(), "user_behavior.parquet")).count()


def test_approx_distinct_within_two_percent(spark):
    approx = behavior.approx_distinct_users_per_behavior(spark, _dir("sf0.01"))
    exact = behavior.distinct_users_counts(behavior.behavior_events(spark, _dir("sf0.01")))
    j = approx.join(exact, approx["behavior"].eqNullSafe(exact["behavior"]))
    for r in j.collect():
        if r.count_unique_user == 0:
            assert r.approx_count_unique_user == 0
        else:
            assert abs(r.approx_count_unique_user - r.count_unique_user) <= 0.02 * r.count_unique_user


def test_split_left_law_and_redelivery_law(spark):
    inner = topics.split_order_item_fields(spark, _dir("odd"))
    left = topics.split_order_item_fields_left(spark, _dir("odd"))
    assert rows_of_spark(left.where("pos IS NOT NULL")) == rows_of_spark(inner)
    dedup = behavior.redelivery_dedup(spark, _dir("odd"))
    assert dedup.groupBy("event_seq").count().where("count > 1").count() == 0
    src = behavior.behavior_events(spark, _dir("odd"))
    assert src.distinct().exceptAll(dedup).count() == 0


def test_one_row_and_amount_sum(spark, scratch_dir):
    assert topics.behavior_topic_one_row_to_database(spark, _dir(), scratch_dir).count() == 1
    amounts = orders_cdc.order_amount_per_user(spark, _dir())
    assert amounts.where("amount_cents IS NULL").count() == 0


def test_order_status_messages_are_the_upserts(spark, scratch_dir):
    import json

    msgs = orders_cdc.order_status_topic_sink(spark, _dir("odd"), scratch_dir)
    decoded = orders_cdc.canal_decode(spark, _dir("odd"))
    assert msgs.count() == decoded.where("op IN ('+I', '+U')").count()
    for r in msgs.limit(20).collect():
        body = json.loads(r.value)
        assert list(body) == ["id", "user_id", "status", "amount", "remark", "update_time"]
        assert body["id"] == r.id and body["status"] == r.status
        assert body["update_time"] is None or len(body["update_time"]) == 19


def test_keyed_table_compaction_keeps_content(spark, scratch_dir):
    table = KeyedTable(spark, os.path.join(scratch_dir, "c"), keys=["user_id"], order=["event_seq"])
    events = behavior.behavior_events(spark, _dir("odd"))
    for b in range(3):
        table.upsert_batch(behavior.latest_rows(events.where(f"event_seq % 3 = {b}")), b)
    full = rows_of_spark(table.current())
    assert table.compact(1)
    assert rows_of_spark(table.current()) == full
    table.upsert_batch(behavior.latest_rows(events.where("event_seq % 3 = 0")), 0)  # replayed old batch
    assert table.compact(2) and not table.compact(2)
    assert rows_of_spark(table.current()) == full
    deletes = table.current().limit(5).withColumn("_op", F.lit("-D")).withColumn("event_seq", F.lit(10**12))
    table.upsert_batch(deletes, 3)
    assert table.current().count() == len(list(full.elements())) - 5
