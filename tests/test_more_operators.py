"""Smaller operators: delimited scans, replay modes, routing modes, time arithmetic, maxima,
flattening and table aggregates."""

import datetime as dt
import os

import pandas as pd
from pyspark.sql import functions as F

from eddyline import schemas
from eddyline.functions.scalars import processing_time, shift_seconds
from eddyline.operators.aggregates import group_max
from eddyline.operators.changelog import flatten, upserts_only
from eddyline.operators.routing import custom_partitions, fixed_partitions
from eddyline.operators.topk import group_top_k, table_aggregate
from eddyline.sources.files import csv_scan
from eddyline.sources.topics import replay_from, starting_offsets_json


def test_csv_scan_binds_by_position_with_declared_schema(spark, scratch_dir):
    path = os.path.join(scratch_dir, "behavior.csv")
    with open(path, "w") as f:
        # made-up behaviour rows for the test, one with a bad number and one short line
        f.write("1,543462,1715,1464116,pv,1511658000\n2,x,1715,1464116, PV ,1511658001\n3,7,8,9\n")
    rows = csv_scan(spark, path, schemas.BEHAVIOR_FILE).orderBy("event_seq").collect()
    assert rows[0].user_id == 543462 and rows[0].behavior == "pv" and rows[0].ts == 1511658000
    assert rows[1].user_id is None and rows[1].behavior == " PV "
    assert rows[2].behavior is None and rows[2].ts is None


def _log(spark):
    data = [(b"m", "t", p, o) for p in range(2) for o in range(5)]
    return spark.createDataFrame(data, "value binary, topic string, partition int, offset long")


def test_replay_modes(spark):
    log = _log(spark)
    assert replay_from(log, "t", "earliest").count() == 10
    assert replay_from(log, "t", "latest").count() == 0
    some = replay_from(log, "t", "specific-offsets", {0: 3})
    assert sorted((r.partition, r.offset) for r in some.collect()) == [(0, 3), (0, 4)] + [(1, o) for o in range(5)]
    assert replay_from(log, "t", "specific-offsets", default_offset=4).count() == 2
    assert starting_offsets_json("t", {1: 4, 0: 3}) == '{"t":{"0":3,"1":4}}'


def test_fixed_and_custom_routing(spark):
    df = spark.range(0, 100, numPartitions=3)
    fixed = fixed_partitions(df, 4)
    per_task = fixed.select(F.spark_partition_id().alias("task"), "partition").distinct().groupBy("task").count()
    assert all(r["count"] == 1 for r in per_task.collect())
    custom = custom_partitions(df, F.col("id"), 4)
    assert {r.partition for r in custom.collect()} == {0, 1, 2, 3}


def test_time_arithmetic_and_processing_time(spark):
    df = spark.createDataFrame([(dt.datetime(2017, 11, 26, 1, 0, 0),)], "t timestamp")
    r = df.select(shift_seconds(F.col("t"), 10).alias("a"), shift_seconds(F.col("t"), -10).alias("b"), processing_time().alias("now")).first()
    assert r.a == dt.datetime(2017, 11, 26, 1, 0, 10) and r.b == dt.datetime(2017, 11, 26, 0, 59, 50)
    assert r.now is not None


def test_max_flatten_and_upserts(spark):
    # a running count forwarded with its retractions, folded back by max per key
    ch = spark.createDataFrame([("+I", "pv", 1), ("-U", "pv", 1), ("+U", "pv", 2)], "_op string, k string, n long")
    flat = flatten(ch)
    assert flat.columns == ["k", "n"] and flat.count() == 3
    assert [tuple(r) for r in group_max(flat, ["k"], "n").collect()] == [("pv", 2)]
    assert sorted(r.n for r in upserts_only(ch).collect()) == [1, 2]


def test_table_aggregate_matches_native_top2(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("a", 100), ("b", 5), ("b", 5), ("c", None)], "name string, cnt int")

    def top2(pdf: pd.DataFrame) -> pd.DataFrame:
        vals = pdf["cnt"].dropna().sort_values(ascending=False).head(2).astype(int).tolist()
        return pd.DataFrame({
            "name": pd.Series([pdf["name"].iloc[0]] * len(vals), dtype="object"),
            "cnt": pd.Series(vals, dtype="int32"),
            "rank": pd.Series(range(1, len(vals) + 1), dtype="int32"),
        })

    py = table_aggregate(df, ["name"], top2, "name string, cnt int, rank int")
    assert sorted(tuple(r) for r in py.collect()) == sorted(tuple(r) for r in group_top_k(df, "name", "cnt", 2).collect())


def test_fan_out_routes_one_result(spark, scratch_dir):
    from eddyline.sinks.fanout import fan_out
    from eddyline.sinks.tables import BatchLog

    df = spark.createDataFrame([(1, -1), (2, 1), (3, 1)], "id int, tag int")
    all_rows, firsts = BatchLog(spark, os.path.join(scratch_dir, "all")), BatchLog(spark, os.path.join(scratch_dir, "new"))
    counts = fan_out(df, {
        "all": (None, lambda d: all_rows.write_batch(d, 0)),
        "new": (F.col("tag") == -1, lambda d: firsts.write_batch(d, 0)),
    })
    assert counts == {"all": 3, "new": 1}
    assert all_rows.read().count() == 3 and firsts.read().count() == 1


def test_flagship_from_delimited_files(spark, scratch_dir):
    import pyarrow.csv as pacsv
    import pyarrow.parquet as pq

    from eddyline.plans import behavior
    from tests.compare import rows_of_spark
    from tests.conftest import data_root

    src = os.path.join(data_root(), "odd")
    feed = os.path.join(scratch_dir, "feed")
    os.makedirs(feed)
    pq.write_table(pq.read_table(os.path.join(src, "behavior_dim.parquet")), os.path.join(feed, "behavior_dim.parquet"))
    events = pq.read_table(os.path.join(src, "user_behavior.parquet"))
    pacsv.write_csv(events, os.path.join(feed, "user_behavior.csv"), pacsv.WriteOptions(include_header=False))
    from_csv = behavior.distinct_users_per_behavior(spark, feed)
    from_parquet = behavior.distinct_users_per_behavior(spark, src)
    # delimited text cannot tell an empty string from a missing value, so compare the other groups
    assert rows_of_spark(from_csv.where("e_name <> ''")) == rows_of_spark(from_parquet.where("e_name <> ''"))
