"""Exact distinct counts that merge: the set of ids of a group as bitmaps, one for each range of 32,768 ids.

A bitmap takes 4 KB before compression, so ids should be dense (numbered accounts, not hashes).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def id_bitmaps(rows: DataFrame, keys: Sequence[str], id_column: str) -> DataFrame:
    """``bucket`` and ``ids`` (a bitmap) for each group and range of ids. Rows with a null id give the
    group a bitmap without ids."""
    return rows.groupBy(*keys, F.bitmap_bucket_number(id_column).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(id_column)).alias("ids")
    )


def merged(bitmaps: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One bitmap for each group and range, whatever batches they come from."""
    return bitmaps.groupBy(*keys, "bucket").agg(F.bitmap_or_agg("ids").alias("ids"))


def distinct_ids(bitmaps: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """The number of distinct ids in each group of merged bitmaps."""
    return bitmaps.groupBy(*keys).agg(F.sum(F.bitmap_count("ids")).alias(name))


def rolling_distinct_ids(bitmaps: DataFrame, day: str, key: str, days: int) -> DataFrame:
    """Distinct ids per key on each ``day`` that has rows: ``on_day``, ``in_days`` (that day and the ones before
    it, ``days`` in all) and ``to_date``."""
    daily = merged(bitmaps, [day, key])
    on_day = distinct_ids(daily, [day, key], "on_day")
    later = F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
    reaching = daily.withColumn("_after", later).withColumn(day, F.date_add(day, F.col("_after"))).drop("_after")
    in_days = distinct_ids(merged(reaching, [day, key]), [day, key], "in_days")
    # Ids that a range has for the first time on a day, summed up over the days.
    so_far = Window.partitionBy(key, "bucket").orderBy(day)
    held = daily.withColumn("_held", F.bitmap_count(F.bitmap_or_agg("ids").over(so_far)))
    new = held.withColumn("_new", F.col("_held") - F.lag("_held", 1, 0).over(so_far)).groupBy(day, key).agg(F.sum("_new").alias("_new"))
    to_date = new.withColumn("to_date", F.sum("_new").over(Window.partitionBy(key).orderBy(day))).drop("_new")
    return on_day.join(in_days, [day, key]).join(to_date, [day, key])
