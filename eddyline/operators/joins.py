"""Joins: stream-to-stream (unbounded, left as a changelog, time-bounded), lookups against
dimensions and stores, the event-time as-of join and lateral splits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eddyline.functions.scalars import split_pieces


def suffix_clashes(taken: Sequence[str], right: DataFrame, suffix: str = "0") -> DataFrame:
    """Rename the columns of ``right`` whose names ``taken`` already holds: ``a`` to ``a0``.

    Spark would keep both ``a`` columns and make later references ambiguous.
    """
    used = set(taken)
    renames = {}
    for c in right.columns:
        if c in used:
            n, new = 0, f"{c}{suffix}"
            while new in used or new in right.columns:
                n += 1
                new = f"{c}{n}"
            renames[c] = new
            used.add(new)
    return right.withColumnsRenamed(renames) if renames else right


def equi_join(
    left: DataFrame, right: DataFrame, keys: Sequence[tuple[str, str]], how: str = "inner"
) -> DataFrame:
    """Join on pairs of (left column, right column), keeping both sides' columns.

    Clashing names on the right get a numeric suffix; the pairs name the right column before
    renaming. Works on streams (inner, and outer with watermarks) and tables alike.
    """
    renamed = suffix_clashes(left.columns, right)
    mapping = dict(zip(right.columns, renamed.columns))
    cond = None
    for lcol, rcol in keys:
        c = left[lcol] == renamed[mapping[rcol]]
        cond = c if cond is None else cond & c
    return left.join(renamed, cond, how)


def interval_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[tuple[str, str]],
    left_time: str,
    right_time: str,
    lower_seconds: int,
    upper_seconds: int,
) -> DataFrame:
    """Inner equi-join where the right time lies within [left + lower, left + upper], inclusive.

    Times may be timestamps or epoch seconds. On streams both sides need a watermark; Spark
    then evicts state older than the bound and the output stays append-only. A row is dropped
    as late when it is behind the watermark of the previous micro-batch, so a stream equals
    the batch join whenever no row arrives more than the watermark delay behind its side.
    """
    renamed = suffix_clashes(left.columns, right)
    mapping = dict(zip(right.columns, renamed.columns))
    cond = None
    for lcol, rcol in keys:
        c = left[lcol] == renamed[mapping[rcol]]
        cond = c if cond is None else cond & c
    lt, rt = left[left_time], renamed[mapping[right_time]]
    if dict(left.dtypes)[left_time] == "timestamp":
        lo = lt + F.make_dt_interval(secs=F.lit(lower_seconds))
        hi = lt + F.make_dt_interval(secs=F.lit(upper_seconds))
    else:
        lo, hi = lt + F.lit(lower_seconds), lt + F.lit(upper_seconds)
    return left.join(renamed, cond & rt.between(lo, hi), "inner")


def lookup_join(
    events: DataFrame,
    dim: DataFrame,
    event_key: str,
    dim_key: str,
    how: str = "left",
) -> DataFrame:
    """Enrich events from a dimension as it stands now (left join by default).

    Spark broadcasts the dimension when its bytes stay under ``spark.sql.autoBroadcastJoinThreshold``
    and shuffles both sides otherwise. Null keys never match. Output rows are never revised later.
    """
    return events.join(dim, events[event_key] == dim[dim_key], how)


def kv_lookup(
    events: DataFrame,
    probe: Column,
    store: DataFrame,
    key_col: str = "key",
    value_col: str = "value",
    miss_value: str | None = "",
) -> DataFrame:
    """Probe a key-value store; adds ``probe_key``, ``kv_key`` and ``kv_value``.

    A miss echoes the probe key with ``miss_value`` (empty text by default, so a miss looks
    like a stored empty value); a null probe gives nulls in all three columns.
    """
    probed = events.withColumn("probe_key", probe)
    side = store.select(F.col(key_col).alias("_kv_key"), F.col(value_col).alias("_kv_value"))
    joined = probed.join(side, probed["probe_key"] == side["_kv_key"], "left")
    hit = F.col("_kv_key").isNotNull()
    has_probe = F.col("probe_key").isNotNull()
    return joined.withColumn(
        "kv_key", F.when(hit, F.col("_kv_key")).when(has_probe, F.col("probe_key"))
    ).withColumn(
        "kv_value", F.when(hit, F.col("_kv_value")).when(has_probe, F.lit(miss_value))
    ).drop("_kv_key", "_kv_value")


def version_intervals(history: DataFrame, id_col: str, version_col: str) -> DataFrame:
    """Add ``_valid_from`` and ``_valid_to`` to each version of a dimension row.

    A version is in effect from its own time until the next version of the same id; the
    last one has no end (null).
    """
    nxt = F.lead(version_col).over(Window.partitionBy(id_col).orderBy(version_col))
    return history.withColumn("_valid_from", F.col(version_col)).withColumn("_valid_to", nxt)


def as_of_join(
    events: DataFrame,
    history: DataFrame,
    event_key: str,
    dim_key: str,
    event_time: Column,
    id_col: str,
    version_col: str,
) -> DataFrame:
    """Left-join each event to the dimension versions in effect at the event's own time.

    For each dimension id the version in effect is its latest at or before the event time.
    The join is an equi-join on the key plus a range condition on validity intervals, so no
    event is compared with versions of other keys.
    """
    intervals = version_intervals(history, id_col, version_col)
    timed = events.withColumn("_event_time", event_time)
    cond = (
        (timed[event_key] == intervals[dim_key])
        & (intervals["_valid_from"] <= timed["_event_time"])
        & (intervals["_valid_to"].isNull() | (timed["_event_time"] < intervals["_valid_to"]))
    )
    return timed.join(intervals, cond, "left").drop("_event_time", "_valid_from", "_valid_to")


def lateral_split(
    df: DataFrame, text: str, separator: str = ",", keep_empty: bool = False
) -> DataFrame:
    """Pair each row with the pieces of ``text`` split on a regex: ``pos``, ``word``, ``length``.

    With ``keep_empty`` (a left lateral join) a row whose text yields no piece stays once, with
    null ``pos``, ``word`` and ``length``; otherwise it is dropped.
    """
    pieces = split_pieces(F.col(text), separator)
    gen = F.posexplode_outer(pieces) if keep_empty else F.posexplode(pieces)
    out = df.select("*", gen.alias("pos", "_piece"))
    return out.select(
        *df.columns,
        F.col("pos").cast("int").alias("pos"),
        F.col("_piece.word").alias("word"),
        F.col("_piece.length").cast("int").alias("length"),
    )


def left_join_changelog(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[tuple[str, str]],
    left_arrival: Sequence[str],
    right_arrival: Sequence[str],
    left_cols: Sequence[str],
    right_cols: Sequence[str],
) -> DataFrame:
    """The changelog an eager left join emits over arrival order, computed in one batch.

    A left row with no earlier right match emits a null-padded ``+I`` at once; when its first
    match arrives, the padded row is withdrawn (``-U``) and replaced (``+U``); every other pair
    is ``+I`` when its later side arrives. ``_seq`` (a struct of arrival columns and a step,
    withdrawal first) orders the changes. Folding them gives the left join.
    """
    la = F.struct(*[F.col(c) for c in left_arrival])
    ra = F.struct(*[F.col(c) for c in right_arrival])
    l = left.select(*left_cols, la.alias("_la"))
    r = suffix_clashes(left_cols, right.select(*right_cols, ra.alias("_ra")))
    left_keys = [lk for lk, _ in keys]
    right_keys = [r.columns[list(right_cols).index(rk)] for _, rk in keys]
    right_out = [c for c in r.columns if c != "_ra"]

    found = [f"_k{i}" for i in range(len(keys))]
    first_match = r.groupBy(*(F.col(k).alias(f) for k, f in zip(right_keys, found))).agg(F.min("_ra").alias("_first"))
    lf = l.join(first_match, [l[k] == first_match[f] for k, f in zip(left_keys, found)], "left").drop(*found)

    nulls = [F.lit(None).cast(t).alias(c) for c, t in r.select(*right_out).dtypes]
    padded_needed = F.col("_first").isNull() | (F.col("_first") > F.col("_la"))
    padded = lf.where(padded_needed)
    add_padded = padded.select(
        *left_cols, *nulls, F.lit("+I").alias("_op"),
        F.struct(F.col("_la").alias("at"), F.lit(1).alias("step")).alias("_seq"),
    )
    withdraw = padded.where(F.col("_first").isNotNull()).select(
        *left_cols, *nulls, F.lit("-U").alias("_op"),
        F.struct(F.col("_first").alias("at"), F.lit(0).alias("step")).alias("_seq"),
    )
    pairs = lf.join(r, [lf[a] == r[b] for a, b in zip(left_keys, right_keys)], "inner")
    replaces = F.col("_first").isNotNull() & (F.col("_first") > F.col("_la")) & (F.col("_ra") == F.col("_first"))
    at = F.greatest(F.col("_la"), F.col("_ra"))
    joined = pairs.select(
        *left_cols, *right_out,
        F.when(replaces, F.lit("+U")).otherwise(F.lit("+I")).alias("_op"),
        F.struct(at.alias("at"), F.lit(1).alias("step")).alias("_seq"),
    )
    return add_padded.unionByName(withdraw).unionByName(joined)
