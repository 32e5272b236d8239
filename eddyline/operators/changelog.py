"""Changelogs: rows carry ``_op`` (``+I`` insert, ``-U`` update-before, ``+U`` update-after,
``-D`` delete) and, where order matters, a sortable ``_seq``.

Spark passes no retractions between operators, so changes are materialised as rows: a diff of
two snapshots produces them, and folding them (per key, or as a multiset) gives a table back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ADDS = ("+I", "+U")
WITHDRAWALS = ("-U", "-D")


def op_rank(op: Column) -> Column:
    """Order of change kinds at the same position: a withdrawal precedes its replacement."""
    return F.when(op == "-U", 0).when(op == "+U", 1).when(op == "-D", 2).otherwise(1)


def changelog_diff(
    old: DataFrame, new: DataFrame, keys: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Changes that turn snapshot ``old`` into ``new``, keyed by ``keys``.

    New keys give ``+I``, vanished keys ``-D``, changed values a ``-U`` (old row) then ``+U``
    (new row); equal rows give nothing. Keys and values compare null-safely.
    """
    o = old.select(*[F.col(k).alias(f"_k_{k}") for k in keys], *[F.col(v).alias(f"_o_{v}") for v in values]).withColumn("_in_old", F.lit(True))
    n = new.select(*[F.col(k).alias(f"_n_{k}") for k in keys], *[F.col(v).alias(f"_n_{v}") for v in values]).withColumn("_in_new", F.lit(True))
    cond = None
    for k in keys:
        c = o[f"_k_{k}"].eqNullSafe(n[f"_n_{k}"])
        cond = c if cond is None else cond & c
    j = o.join(n, cond, "full_outer")
    in_old = F.coalesce(F.col("_in_old"), F.lit(False))
    in_new = F.coalesce(F.col("_in_new"), F.lit(False))
    same = F.lit(True)
    for v in values:
        same = same & F.col(f"_o_{v}").eqNullSafe(F.col(f"_n_{v}"))

    def image(prefix: str, op: str) -> Column:
        key_src = "_k_" if prefix == "_o_" else "_n_"
        return F.struct(
            F.lit(op).alias("_op"),
            *[F.col(f"{key_src}{k}").alias(k) for k in keys],
            *[F.col(f"{prefix}{v}").alias(v) for v in values],
        )

    changes = (
        F.when(in_new & ~in_old, F.array(image("_n_", "+I")))
        .when(in_old & ~in_new, F.array(image("_o_", "-D")))
        .when(~same, F.array(image("_o_", "-U"), image("_n_", "+U")))
    )
    return j.select(F.explode(changes).alias("c")).select("c.*")


def flatten(changes: DataFrame, op_col: str = "_op") -> DataFrame:
    """Drop the change kind and keep every row, withdrawals included."""
    return changes.drop(op_col)


def last_changes(
    changes: DataFrame, keys: Sequence[str], order: Sequence[str], op_col: str = "_op"
) -> DataFrame:
    """The last change of each key by ``order``, deletes included.

    At equal positions ``-U`` sorts before ``+U``. The pick is a max over a struct, aggregated
    partially before the shuffle.
    """
    data_cols = [c for c in changes.columns if c not in keys and c != op_col]
    packed = F.struct(
        *[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
        op_rank(F.col(op_col)).alias("_rank"),
        F.col(op_col).alias(op_col),
        *[F.col(c) for c in data_cols if c not in order],
        *[F.col(c).alias(f"_d_{c}") for c in data_cols if c in order],
    )
    last = changes.groupBy(*keys).agg(F.max(packed).alias("_last"))
    kept = [(F.col(f"_last._d_{c}") if c in order else F.col(f"_last.{c}")).alias(c) for c in data_cols]
    return last.select(*keys, *kept, F.col(f"_last.{op_col}").alias(op_col))


def apply_keyed(
    changes: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    op_col: str = "_op",
) -> DataFrame:
    """Fold changes into the current table: per key, the last change by ``order`` wins.

    A key whose last change is a withdrawal is absent.
    """
    return last_changes(changes, keys, order, op_col).where(F.col(op_col).isin(*ADDS)).drop(op_col)


def apply_keyless(changes: DataFrame, op_col: str = "_op") -> DataFrame:
    """Fold a keyless changelog as a multiset: each distinct row appears (adds - withdrawals)
    times. Rows whose count does not stay positive are absent."""
    data_cols = [c for c in changes.columns if c != op_col]
    sign = F.when(F.col(op_col).isin(*ADDS), 1).otherwise(-1)
    counted = changes.groupBy(*data_cols).agg(F.sum(sign).alias("_n")).where(F.col("_n") > 0)
    return counted.select(
        *data_cols, F.explode(F.array_repeat(F.lit(1), F.col("_n").cast("int"))).alias("_x")
    ).drop("_x")


def upserts_only(changes: DataFrame, op_col: str = "_op") -> DataFrame:
    """Keep inserts and update-afters: what an append-only log such as a topic can take.

    Withdrawals and deletes are lost; use a change-data-capture encoding when they matter.
    """
    return changes.where(F.col(op_col).isin(*ADDS))
