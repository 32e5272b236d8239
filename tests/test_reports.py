import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from eddyline.operators.cdc import decode_canal
from eddyline.plans import orders_cdc, reports, running, topics
from eddyline.plans.common import topic_log
from eddyline.sinks.tables import BatchLog
from eddyline.sources.topics import decode_behavior_json, decode_nested_change
from tests.compare import rows_of_spark
from tests.conftest import data_root


def test_order_versions(spark):
    rows = [
        (1, 10, 1, 0, "+I", "new"), (1, 10, 1, 0, "+I", "new"),  # one envelope sent twice
        (1, 20, 2, 0, "-U", "new"), (1, 20, 2, 0, "+U", "paid"), (1, 20, 3, 0, "+U", "sent"),
        (1, 30, 4, 0, "-D", "sent"), (1, 40, 5, 1, "+I", "again"), (None, 5, 6, 0, "+I", "x"), (2, None, 7, 0, "+I", "x"),
    ]
    changes = spark.createDataFrame(rows, "id long, es long, canal_id long, element int, _op string, status string")
    for name, kind in (("user_id", "long"), ("amount", "decimal(12,2)"), ("remark", "string"), ("update_time", "timestamp")):
        changes = changes.withColumn(name, F.lit(None).cast(kind))
    got = reports.order_versions(changes).select("version", "status", "valid_from", "valid_to").orderBy("version").collect()
    assert [tuple(r) for r in got] == [(1, "new", 10, 20), (2, "paid", 20, 20), (3, "sent", 20, 30), (4, "again", 40, None)]


def test_open_versions_are_the_current_table(spark, scratch_dir):
    folder = os.path.join(data_root(), "sf0.001")
    mirror = orders_cdc.orders_mirror_upsert(spark, folder, scratch_dir)
    current = reports.order_versions_history(spark, folder).where("valid_to IS NULL").select(*mirror.columns)
    assert rows_of_spark(current) == rows_of_spark(mirror)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_status_board_sums_up_the_current_orders(spark, scratch_dir, name):
    folder = os.path.join(data_root(), name)
    current = reports.order_versions_history(spark, folder).where("valid_to IS NULL")
    want = current.groupBy("status").agg(F.count("*").alias("orders"), F.coalesce(F.sum("amount"), F.lit(0)).alias("amount"))
    assert rows_of_spark(running.order_status_board(spark, folder, scratch_dir)) == rows_of_spark(want)


def test_only_whole_json_objects_are_decoded(spark):
    """Made-up messages: what is not exactly one object goes to the quarantine."""
    texts = [
        '{"user_id": 1, "ts": "2026-03-01T12:30:00.5Z"}', '{"user_id": "2", "ts": "12:30:00"} \n', "{'user_id': 3}",
        '{"user_id": 4} trailing', '[{"user_id": 5}]', '{"user_id": 6', "7",
    ]
    log = topic_log(spark, os.path.join(data_root(), "sf0.001")).limit(0)
    rows = [(None, t.encode(), "user_behavior", 0, i, None, 0) for i, t in enumerate(texts)]
    decoded = decode_behavior_json(spark.createDataFrame(rows, log.schema))
    assert [(r.user_id, r.ts is None) for r in decoded.rows.orderBy("offset").collect()] == [(1, False), (2, True)]
    assert [r.offset for r in decoded.quarantine.orderBy("offset").collect()] == [2, 3, 4, 5, 6]


def messages(spark, topic, texts):
    log = topic_log(spark, os.path.join(data_root(), "sf0.001")).limit(0)
    return spark.createDataFrame([(None, t.encode(), topic, 0, i, None, 0) for i, t in enumerate(texts)], log.schema)


def test_members_of_another_type_are_null_by_themselves(spark):
    """Made-up records whose parents are not what they should be."""
    texts = [
        '{"afterColumns": 5, "touchTime": 1}', '{"afterColumns": {"created": "9", "parameter": "x", "extra": 1}, "touchTime": 2}',
        '{"afterColumns": {"parameter": [1, "2", null]}, "tableVersion": [], "touchTime": 3}',
    ]
    decoded = decode_nested_change(messages(spark, "table_change", texts))
    rows = decoded.rows.orderBy("offset").select("created", "parameter", "version", "touch_time").collect()
    assert [tuple(r) for r in rows] == [(None, None, None, 1), ("9", None, None, 2), (None, [1, 2, None], None, 3)]
    envelopes = [f'{{"type": "INSERT", "id": 1, "es": 1, "data": [{{"id": "{i}"}}], "old": {old}}}' for i, old in enumerate(['{}', '""', "null", "[null]"])]
    changes = decode_canal(messages(spark, "canal_orders", [*envelopes, '{"type": ']), "canal_orders")
    assert [(r.id, r._op) for r in changes.rows.orderBy("id").collect()] == [(i, "+I") for i in range(4)]
    assert changes.quarantine.count() == 1


def test_topic_audit(spark, scratch_dir):
    """Made-up messages of three topics, one of them unknown, with a gap and copies."""
    log = topic_log(spark, os.path.join(data_root(), "sf0.001")).limit(0)
    texts = [("user_behavior", 0, '{"a": 1}'), ("user_behavior", 1, '{"a": 1}'), ("user_behavior", 5, '{"a": 1'), ("user_behavior", 6, '{"a": 1'),
             ("order_csv", 3, " 1, 2 ,3"), ("order_csv", 4, "1,2"), ("order_csv", 5, "1,2,x"), ("other", 0, "?")]
    rows = [(None, text.encode(), topic, 0, offset, datetime(2026, 3, 1, 0, 0, offset), 0) for topic, offset, text in texts]
    spark.createDataFrame(rows, log.schema).write.parquet(f"{scratch_dir}/topic_log.parquet")
    audit = topics.topic_feed_audit(spark, scratch_dir, scratch_dir).orderBy("topic").collect()
    assert [tuple(r)[:6] for r in audit] == [
        ("order_csv", 0, 3, 0, 0, 2), ("other", 0, 1, 0, 0, None), ("user_behavior", 0, 4, 3, 2, 2)
    ]
    held = BatchLog(spark, f"{scratch_dir}/quarantine").read().groupBy("topic").count()
    assert {r[0]: r[1] for r in held.collect()} == {"order_csv": 2, "user_behavior": 2}
