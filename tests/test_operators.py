"""Operators on small rows built here, including nulls, repeats and ties."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from eddyline.operators.aggregates import first_values, last_values, retractable_sum
from eddyline.operators.cdc import decode_canal, encode_canal
from eddyline.operators.changelog import apply_keyed, apply_keyless, changelog_diff
from eddyline.operators.dedup import keep_first_row, keep_last_row, tag_duplicates
from eddyline.operators.joins import (
    as_of_join,
    equi_join,
    interval_join,
    kv_lookup,
    left_join_changelog,
)
from eddyline.operators.routing import round_robin_partitions
from eddyline.operators.topk import group_top_k


def test_first_and_last_values_skip_nulls(spark):
    df = spark.createDataFrame([(1, 1, None), (1, 2, "x"), (1, 3, None), (None, 4, "n")], "k int, seq int, v string")
    assert {tuple(r) for r in first_values(df, "k", "seq", ["v"]).collect()} == {(1, "x"), (None, "n")}
    assert {tuple(r) for r in last_values(df, "k", "seq", ["v"]).collect()} == {(1, "x"), (None, "n")}
    first = {tuple(r) for r in keep_first_row(df, "k", "seq").collect()}
    last = {tuple(r) for r in keep_last_row(df, "k", "seq").collect()}
    assert first == {(1, 1, None), (None, 4, "n")} and last == {(1, 3, None), (None, 4, "n")}


def test_top2_with_repeats_and_nulls(spark):
    df = spark.createDataFrame(
        [("a", 1), ("a", 2), ("a", 100), ("b", 5), ("b", 5), ("b", 3), ("c", 7), ("d", None)], "name string, cnt int"
    )
    got = sorted(tuple(r) for r in group_top_k(df, "name", "cnt", 2).collect())
    assert got == [("a", 2, 2), ("a", 100, 1), ("b", 5, 1), ("b", 5, 2), ("c", 7, 1)]


def test_retractable_sum(spark):
    ch = spark.createDataFrame([("+I", "a", 1), ("+I", "a", 2), ("+I", "b", 100), ("-D", "b", 100), ("+I", None, None)], "_op string, k string, v long")
    got = {tuple(r) for r in retractable_sum(ch, ["k"], F.col("v")).collect()}
    assert got == {("a", 3), ("b", 0), (None, 0)}


def test_changelog_diff_and_apply_round_trip(spark):
    old = spark.createDataFrame([("a", 1), ("b", 2), (None, 3), ("d", 4)], "k string, v long")
    new = spark.createDataFrame([("a", 1), ("b", 5), (None, 3), ("c", 7)], "k string, v long")
    changes = changelog_diff(old, new, ["k"], ["v"])
    assert Counter(tuple(r) for r in changes.collect()) == Counter(
        [("-U", "b", 2), ("+U", "b", 5), ("+I", "c", 7), ("-D", "d", 4)]
    )
    seeded = old.select(F.lit("+I").alias("_op"), "k", "v", F.lit(0).alias("seq"))
    later = changes.select("_op", "k", "v", F.lit(1).alias("seq"))
    folded = apply_keyed(seeded.unionByName(later), ["k"], ["seq"])
    assert {tuple(r) for r in folded.select("k", "v").collect()} == {tuple(r) for r in new.collect()}


def test_keyless_fold_counts_multiset(spark):
    ch = spark.createDataFrame([("+I", 1), ("+I", 1), ("-U", 1), ("+I", 2), ("-D", 2)], "_op string, v int")
    assert [tuple(r) for r in apply_keyless(ch).collect()] == [(1,)]


def test_inner_and_interval_join_bounds(spark):
    left = spark.createDataFrame([(543462, 1001, 1511658000)], "user_id long, order_id long, ts long")
    right = spark.createDataFrame([(1001, 4238, 1511658011), (1001, 4238, 1511658010)], "order_id long, item_id long, ts long")
    inner = equi_join(left, right, [("order_id", "order_id")])
    assert inner.columns == ["user_id", "order_id", "ts", "order_id0", "item_id", "ts0"]
    assert inner.count() == 2
    within = interval_join(left, right, [("order_id", "order_id")], "ts", "ts", -10, 10)
    assert [r.ts0 for r in within.collect()] == [1511658010]


def test_left_join_changelog_withdraws_once(spark):
    # two orders for one key arrive before two items; one order never gets an item
    orders = spark.createDataFrame([(1, 10, 100, 1), (2, 10, 101, 2), (3, 11, 102, 3)], "user_id long, order_id long, ts long, at long")
    items = spark.createDataFrame([(10, 7, 200, 4), (10, 8, 201, 5)], "order_id long, item_id long, ts long, at long")
    ch = left_join_changelog(orders, items, [("order_id", "order_id")], ["at"], ["at"], ["user_id", "order_id", "ts"], ["order_id", "item_id", "ts"])
    ops = Counter(r._op for r in ch.collect())
    assert ops == Counter({"+I": 5, "-U": 2, "+U": 2})
    folded = apply_keyless(ch.drop("_seq"))
    batch = equi_join(orders.drop("at"), items.drop("at"), [("order_id", "order_id")], "left")
    assert Counter(tuple(r) for r in folded.collect()) == Counter(tuple(r) for r in batch.collect())


def test_kv_lookup_miss_gives_empty_value(spark):
    ev = spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], "id int, first string")
    kv = spark.createDataFrame([("a", "x"), ("e", "")], "key string, value string")
    got = {tuple(r) for r in kv_lookup(ev, F.col("first"), kv).collect()}
    assert got == {(1, "a", "a", "a", "x"), (2, "b", "b", "b", ""), (3, None, None, None, None)}


def test_as_of_join_picks_version_in_effect(spark):
    hist = spark.createDataFrame(
        [(3, "fav", "old", 0), (3, "fav", "new", 100), (4, "buy", "b", 50)], "id int, e_name string, c_name string, t long"
    ).withColumn("update_time", F.timestamp_seconds("t")).drop("t")
    ev = spark.createDataFrame([(1, "fav", 99), (2, "fav", 100), (3, "buy", 10), (4, None, 10), (5, "fav", None)], "seq int, behavior string, ts long")
    got = {(r.seq, r.c_name) for r in as_of_join(ev, hist, "behavior", "e_name", F.timestamp_seconds("ts"), "id", "update_time").collect()}
    assert got == {(1, "old"), (2, "new"), (3, None), (4, None), (5, None)}


def test_tag_duplicates_one_first_per_new_key(spark):
    rows = [(1, "u1"), (1, "u1"), (2, "u1"), (3, "u2"), (4, "")]
    df = spark.createDataFrame(rows, "seq long, rowkey string")
    seen = spark.createDataFrame([("u2",)], "rowkey string")
    got = Counter(tuple(r) for r in tag_duplicates(df, "rowkey", "seq", seen).collect())
    assert got == Counter([(1, "u1", -1), (1, "u1", 1), (2, "u1", 1), (3, "u2", 1), (4, "", -1)])


def test_round_robin_fails_when_the_input_changes_between_reads(spark):
    drawn = F.udf(lambda: random.random() < 0.5, "boolean").asNondeterministic()
    df = spark.range(4000, numPartitions=40).withColumn("kept", drawn()).where("kept")
    with pytest.raises(Exception, match="changed between counting and placing"):
        round_robin_partitions(df, 4).collect()


def test_round_robin_is_balanced(spark):
    df = spark.range(0, 1003, numPartitions=7)
    counts = [r[1] for r in round_robin_partitions(df, 4).groupBy("partition").count().collect()]
    assert len(counts) == 4 and max(counts) - min(counts) <= 1 and sum(counts) == 1003


def _envelopes(spark, values):
    return spark.createDataFrame(
        [(v.encode(), "canal_orders", 0, i) for i, v in enumerate(values)],
        "value binary, topic string, partition int, offset long",
    )


def test_canal_decode_keeps_null_apart_from_unchanged(spark):
    # made-up change envelopes for the test
    msgs = _envelopes(spark, [
        '{"data":[{"id":"1","status":"b","remark":"r"}],"old":[{"status":null}],"type":"UPDATE","es":1,"id":5}',
        '{"data":[{"id":"2","status":"x"}],"old":null,"type":"DELETE","es":2,"id":6}',
        '{"data":null,"type":"ALTER","es":3,"id":7}',
        '{"data":[{"id":"3"',
    ])
    decoded = decode_canal(msgs, "canal_orders")
    got = sorted((r._op, r.id, r.status, r.remark) for r in decoded.rows.collect())
    assert got == [("+U", 1, "b", "r"), ("-D", 2, "x", None), ("-U", 1, None, "r")]
    assert decoded.quarantine.count() == 1


def test_canal_round_trip_keeps_the_table(spark):
    msgs = _envelopes(spark, [
        '{"data":[{"id":"1","status":"a","amount":"1.50","update_time":"2026-03-01 00:00:01"}],"type":"INSERT","es":1,"id":1}',
        '{"data":[{"id":"1","status":"b","amount":"2.00","update_time":"2026-03-01 00:00:02"}],"old":[{"status":"a"}],"type":"UPDATE","es":2,"id":2}',
        '{"data":[{"id":"2","status":"c"}],"type":"INSERT","es":3,"id":3}',
        '{"data":[{"id":"2","status":"c"}],"type":"DELETE","es":4,"id":4}',
    ])
    changes = decode_canal(msgs, "canal_orders").rows
    cols = ["id", "user_id", "status", "amount", "remark", "update_time"]
    encoded = encode_canal(changes, cols)
    types = Counter(r.type for r in encoded.collect())
    assert types == Counter({"INSERT": 3, "DELETE": 2})
    again = spark.createDataFrame(
        [(r.value.encode(), "canal_orders", 0, r.offset * 10 + r.element * 2 + (1 if r._op in ("+U", "+I") else 0)) for r in encoded.collect()],
        "value binary, topic string, partition int, offset long",
    )
    redecoded = decode_canal(again, "canal_orders").rows
    order = ["offset"]
    before = apply_keyed(changes.select("id", "offset", "element", "_op", *cols[1:]), ["id"], ["offset", "element"])
    after = apply_keyed(redecoded.select("id", "offset", "_op", *cols[1:]), ["id"], order)
    assert {tuple(r) for r in before.select(*cols).collect()} == {tuple(r) for r in after.select(*cols).collect()}
