"""Assigning output partitions to messages (fixed, round-robin or a caller's rule)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fixed_partitions(df: DataFrame, n: int, col: str = "partition") -> DataFrame:
    """Each writing task sends all its rows to one partition (its task number modulo ``n``)."""
    return df.withColumn(col, F.pmod(F.spark_partition_id(), F.lit(n)).cast("int"))


def custom_partitions(df: DataFrame, rule: Column, n: int, col: str = "partition") -> DataFrame:
    """A caller's rule, taken modulo ``n``."""
    return df.withColumn(col, F.pmod(rule, F.lit(n)).cast("int"))


def round_robin_partitions(df: DataFrame, n: int, col: str = "partition") -> DataFrame:
    """Spread rows over ``n`` partitions so that any two partitions' counts differ by <= 1.

    Each row gets its global position: its index inside its Spark partition plus the number of
    rows in the partitions before it. Only the per-partition counts (one row per Spark
    partition) are combined, through a small broadcast table, so the rows themselves are
    never shuffled or gathered.

    The input is read twice (counts, then placement), so it must be deterministic: a file scan
    or a checkpointed DataFrame, not the unsorted output of a shuffle. Where the second read finds
    other partitions than the first, the job fails rather than lose rows or the balance.
    """
    mid = F.monotonically_increasing_id()
    tagged = df.withColumn("_rid", mid)
    tagged = tagged.withColumn("_pid", F.shiftright(F.col("_rid"), 33)).withColumn(
        "_idx", F.col("_rid").bitwiseAND(F.lit((1 << 33) - 1))
    )
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_start",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    )
    placed = tagged.join(F.broadcast(offsets), "_pid", "left")
    # With as many rows as before, any change leaves some partition with more than were counted.
    place = F.when(F.col("_idx") < F.col("_n"), F.col("_start") + F.col("_idx")).otherwise(
        F.raise_error(F.lit("the input's partitions changed between counting and placing its rows")).cast("long")
    )
    return placed.withColumn(col, F.pmod(place, F.lit(n)).cast("int")).drop("_rid", "_pid", "_idx", "_start", "_n")
