"""Scalar functions: the split, UTF-16 lengths, the scaled product, time parsing."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eddyline.functions.scalars import (
    click_time,
    concat_key,
    epoch_seconds_to_timestamp,
    scaled_product,
    scaled_product_of_array,
    split_pieces,
)
from eddyline.operators.joins import lateral_split


def _pieces(spark, text):
    df = spark.createDataFrame([(text,)], "t string")
    row = df.select(split_pieces(F.col("t")).alias("p")).first()
    return [(p.word, p.length) for p in row.p]


def test_split_follows_java_rules(spark):
    assert _pieces(spark, None) == [(None, 0)]
    assert _pieces(spark, "") == [(None, 0)]
    assert _pieces(spark, ",") == []
    assert _pieces(spark, "a,,b,,") == [("a", 1), ("", 0), ("b", 1)]
    assert _pieces(spark, ",a") == [("", 0), ("a", 1)]
    assert _pieces(spark, "aa,b,cdd,dfsfdg,exxxxx") == [("aa", 2), ("b", 1), ("cdd", 3), ("dfsfdg", 6), ("exxxxx", 6)]
    assert _pieces(spark, " a , b") == [(" a ", 3), (" b", 2)]


def test_length_counts_utf16_units(spark):
    assert _pieces(spark, "\U0001F600,é") == [("\U0001F600", 2), ("é", 1)]


def test_lateral_split_inner_and_left(spark):
    df = spark.createDataFrame([(1, "a,,b,,"), (2, ","), (3, None)], "id int, t string")
    inner = sorted(tuple(r) for r in lateral_split(df, "t").drop("t").collect())
    left = sorted((tuple(r) for r in lateral_split(df, "t", keep_empty=True).drop("t").collect()), key=str)
    assert inner == [(1, 0, "a", 1), (1, 1, "", 0), (1, 2, "b", 1), (3, 0, None, 0)]
    assert (2, None, None, None) in left and len(left) == 5


def test_scaled_product_overloads_and_overflow(spark):
    df = spark.createDataFrame([(2, 3, 3, 2_000_000)], "a int, b int, c int, big int")
    r = df.select(
        scaled_product().alias("none"),
        scaled_product(F.col("a")).alias("one"),
        scaled_product(F.col("a"), F.col("b"), F.col("c")).alias("three"),
        scaled_product(F.col("big")).alias("big"),
    ).first()
    assert (r.none, r.one, r.three, r.big) == (2020, 4040, 36360, 4_040_000_000)
    arr = spark.createDataFrame([([1, 2, 3, 4],), ([],), ([1, None],), (None,)], "p array<int>")
    got = [r[0] for r in arr.select(scaled_product_of_array(F.col("p"))).collect()]
    assert got == [48480, 2020, None, None]
    huge = spark.createDataFrame([([2_000_000_000, 2_000_000_000, 2_000_000_000],)], "p array<int>")
    with pytest.raises(Exception):
        huge.select(scaled_product_of_array(F.col("p"))).collect()


def test_epoch_and_click_times(spark):
    df = spark.createDataFrame(
        [(1511658000, "2026-03-01 00:03:44"), (1772323215000, "2026-03-01T00:03:44"), (None, "2026-03-01"), (0, " 2026-03-01 00:03:44")],
        "s long, r string",
    )
    rows = df.select(epoch_seconds_to_timestamp(F.col("s")).alias("t"), click_time(F.col("r")).alias("c")).collect()
    assert rows[0].t == dt.datetime(2017, 11, 26, 1, 0, 0)
    assert rows[1].t is None and rows[1].c == dt.datetime(2026, 3, 1, 0, 3, 44)
    assert rows[2].c is None and rows[3].c is None


def test_concat_key(spark):
    df = spark.createDataFrame([(1, 23), (12, 3)], "a int, b int")
    keys = [r[0] for r in df.select(concat_key("", F.col("a"), F.col("b"))).collect()]
    assert keys == ["123", "123"]  # why grouping uses the real columns, never this key
