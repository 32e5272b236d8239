"""Top-k per group and user-defined table aggregates."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def group_top_k(df: DataFrame, key: str, value: str, k: int = 2, rank_col: str = "rank") -> DataFrame:
    """The ``k`` largest values per key with ranks 1..k; equal values take separate ranks.

    Nulls are skipped, so a group with one non-null value gives one row and a group with none
    gives no row. ``row_number() <= k`` lets Spark insert a per-task group limit before the
    shuffle, so a hot key sends at most ``k`` rows per task across the network.
    """
    ranked = df.where(F.col(value).isNotNull()).select(key, value).withColumn(
        rank_col, F.row_number().over(Window.partitionBy(key).orderBy(F.col(value).desc()))
    )
    return ranked.where(F.col(rank_col) <= k).withColumn(rank_col, F.col(rank_col).cast("int"))


def table_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    fn: Callable,
    schema: StructType | str,
) -> DataFrame:
    """Apply an aggregate that returns several rows per group (a pandas function per group).

    This is the slow path: each group travels whole to one Python worker through Arrow. Use it
    only for logic that native aggregates cannot express, and never on a group that can hold
    an unbounded share of the data; :func:`group_top_k` covers the common case natively.
    """
    return df.groupBy(*keys).applyInPandas(fn, schema)
