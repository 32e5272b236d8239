"""Grouped aggregates: exact and estimated distinct counts, maxima, first and last values and
the retractable sum. All aggregate partially before the shuffle, so a hot key is combined on
the map side instead of landing whole on one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Log2 of the number of buckets of the distinct-count sketch. 2^16 buckets give a relative
# standard error of about 0.4%, so a 2% bound holds with five standard errors of margin; the
# sketch is exact for small groups and at most 64 KB for large ones.
SKETCH_LG_K = 16


def count_distinct_by(df: DataFrame, keys: Sequence[str], col: str, name: str) -> DataFrame:
    """Exact number of distinct non-null ``col`` per group; null keys form one group.

    Spark plans this as a two-level aggregate: (keys, col) pairs are deduplicated map-side,
    shuffled on both columns, then counted, so one hot value of ``keys`` is spread out.
    On a stream, distinct state is unbounded; use :func:`approx_count_distinct_by` there.
    """
    return df.groupBy(*keys).agg(F.count_distinct(F.col(col)).alias(name))


def distinct_sketches(df: DataFrame, keys: Sequence[str], col: str, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """A mergeable HyperLogLog sketch (binary) of the distinct non-null ``col`` per group.

    Sketches of separate batches or partitions combine with ``hll_union_agg``, so a stream
    or an incremental job keeps one bounded sketch per group instead of every distinct value.
    """
    return df.groupBy(*keys).agg(F.hll_sketch_agg(F.col(col), lg_k).alias("sketch"))


def approx_count_distinct_by(
    df: DataFrame, keys: Sequence[str], col: str, name: str, lg_k: int = SKETCH_LG_K
) -> DataFrame:
    """Estimated distinct non-null ``col`` per group, as a double.

    State per group is a bounded sketch, so this works on streams and at volumes where exact
    distinct state is too large. Repeated rows never change a sketch; a group with no
    non-null value estimates 0.
    """
    sketches = distinct_sketches(df, keys, col, lg_k)
    return sketches.select(
        *keys, F.coalesce(F.hll_sketch_estimate("sketch"), F.lit(0)).cast("double").alias(name)
    )


def group_max(df: DataFrame, keys: Sequence[str], col: str, name: str | None = None) -> DataFrame:
    """Maximum of ``col`` per group."""
    return df.groupBy(*keys).agg(F.max(col).alias(name or col))


def _ordered_pick(seq: Column, value: Column, first: bool) -> Column:
    picked = F.when(value.isNotNull(), F.struct(seq.alias("s"), value.alias("v")))
    return (F.min(picked) if first else F.max(picked))["v"]


def first_values(df: DataFrame, key: str, seq: str, cols: Sequence[str]) -> DataFrame:
    """Per key, the first non-null value of each column by ``seq``, column by column.

    Values in one output row may come from different input rows. Rows whose column is null
    are skipped for that column only; a column null in every row stays null.
    """
    return df.groupBy(key).agg(
        *[_ordered_pick(F.col(seq), F.col(c), True).alias(c) for c in cols]
    )


def last_values(df: DataFrame, key: str, seq: str, cols: Sequence[str]) -> DataFrame:
    """Per key, the last non-null value of each column by ``seq``, column by column."""
    return df.groupBy(key).agg(
        *[_ordered_pick(F.col(seq), F.col(c), False).alias(c) for c in cols]
    )


def retractable_sum(
    changes: DataFrame, keys: Sequence[str], value: Column, op_col: str = "_op", name: str = "sum"
) -> DataFrame:
    """Sum over a changelog: ``+I``/``+U`` rows add ``value``, ``-U``/``-D`` rows subtract it.

    A null value adds 0 and a group whose changes cancel shows 0 (the sum starts at 0 and
    is never null). Arithmetic is BIGINT, and overflow raises under ANSI mode.
    """
    sign = F.when(F.col(op_col).isin("+I", "+U"), F.lit(1)).when(
        F.col(op_col).isin("-U", "-D"), F.lit(-1)
    ).otherwise(F.lit(0))
    contribution = sign.cast("bigint") * F.coalesce(value.cast("bigint"), F.lit(0).cast("bigint"))
    return changes.groupBy(*keys).agg(F.sum(contribution).alias(name)).withColumn(
        name, F.coalesce(F.col(name), F.lit(0).cast("bigint"))
    )
