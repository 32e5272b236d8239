"""Deduplication: redelivered copies, first or last row per key, duplicate tags and keys
already seen by earlier runs.

The per-key picks are a min or max over a struct led by the sequence column, which Spark
aggregates partially on the map side: a crawler account holding a tenth of all rows is
reduced to one candidate per task before the shuffle, unlike a window over the whole key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def drop_redeliveries(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """One row per ``key``; copies with the same key are whole-row equal, so any one is kept."""
    return df.dropDuplicates(list(key))


def _pick_row(df: DataFrame, key: str, seq: str, first: bool) -> DataFrame:
    others = [c for c in df.columns if c not in (seq,)]
    packed = F.struct(F.col(seq), *[F.col(c) for c in others])
    agg = F.min(packed) if first else F.max(packed)
    picked = df.groupBy(F.col(key).alias("_k")).agg(agg.alias("_r"))
    return picked.select(*[F.col(f"_r.{c}").alias(c) for c in df.columns])


def keep_first_row(df: DataFrame, key: str, seq: str) -> DataFrame:
    """Each key's earliest row by ``seq``, whole and unchanged; null keys form one group."""
    return _pick_row(df, key, seq, first=True)


def keep_last_row(df: DataFrame, key: str, seq: str) -> DataFrame:
    """Each key's latest row by ``seq``, whole and unchanged; null keys form one group."""
    return _pick_row(df, key, seq, first=False)


def user_rowkey(user_id: Column) -> Column:
    """The store key of a user: its id as decimal text, or '' for a null id."""
    return F.coalesce(user_id.cast("string"), F.lit(""))


def first_sightings(df: DataFrame, rowkey: str, seq: str, seen_keys: DataFrame) -> DataFrame:
    """``(rowkey, first_seq)`` for every key not in ``seen_keys`` (a one-column key table).

    The minimum is aggregated partially before the shuffle; the anti join runs against the
    key store, which grows with the data and is therefore never broadcast blindly.
    """
    firsts = df.groupBy(rowkey).agg(F.min(seq).alias("_first_seq"))
    seen = seen_keys.select(F.col(seen_keys.columns[0]).alias(rowkey))
    return firsts.join(seen, rowkey, "left_anti")


def tag_duplicates(df: DataFrame, rowkey: str, seq: str, seen_keys: DataFrame) -> DataFrame:
    """Add ``is_duplicate``: -1 for exactly one row per new key (its smallest ``seq``), else 1.

    Keys in ``seen_keys`` are never new. When the first row of a key was redelivered, one copy
    gets -1 and the others 1. The join is on ``(rowkey, seq)``, so a hot key does not skew it,
    and the tie-break window reuses the join's partitioning.
    """
    firsts = first_sightings(df, rowkey, seq, seen_keys).withColumnRenamed("_first_seq", seq)
    marked = df.join(firsts.withColumn("_new", F.lit(True)), [rowkey, seq], "left")
    copy_rank = F.row_number().over(Window.partitionBy(rowkey, seq).orderBy(F.lit(1)))
    tag = F.when(F.col("_new") & (copy_rank == 1), F.lit(-1)).otherwise(F.lit(1))
    return marked.withColumn("is_duplicate", tag.cast("int")).select(*df.columns, "is_duplicate")


def first_rows_of_new_keys(df: DataFrame, rowkey: str, seq: str, seen_keys: DataFrame) -> DataFrame:
    """For each key not in ``seen_keys``, its row with the smallest ``seq``, once."""
    firsts = keep_first_row(df, rowkey, seq)
    seen = seen_keys.select(F.col(seen_keys.columns[0]).alias(rowkey))
    return firsts.join(seen, rowkey, "left_anti").select(*df.columns)
