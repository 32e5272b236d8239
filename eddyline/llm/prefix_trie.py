"""The trie of all beginnings that conversations share, in van Emde Boas order.

Sequences are cut at half their depth, and halves again, down to single turns. Each cut names the
beginning above it, which is the root of the lower trees that hang there; upper and lower parts are then
worked on side by side, so that a conversation of a million turns takes twenty steps. Totals travel the
other way: the trees below a cut hand theirs to all nodes of the part above, for ever larger parts.
No step brings more than two halves, or one beginning, together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eddyline.session import run_dir

ROOT = b"\0"


def digest(*parts: Column) -> Column:
    return F.unhex(F.md5(F.concat(*parts)))


def numbered(turns: DataFrame, path: str) -> DataFrame:
    """Adds ``at``, each turn's place in its conversation. Turns are sorted over all tasks at once, so that
    a long conversation spreads over many."""
    order = ["conv_id", "turn", "digest"]
    turns.repartitionByRange(*order).withColumn("part", F.spark_partition_id()).write.parquet(path)
    turns = turns.sparkSession.read.parquet(path)
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = turns.groupBy("conv_id", "part").count().withColumn("start", F.coalesce(F.sum("count").over(earlier), F.lit(0)))
    here = F.row_number().over(Window.partitionBy("conv_id", "part").orderBy("turn", "digest"))
    return (
        turns.withColumn("here", here).join(starts, ["conv_id", "part"])
        .select("conv_id", (F.col("start") + F.col("here") - 1).alias("at"), "digest", "size")
    )


def named_beginnings(pieces: DataFrame, longest: int, path: str) -> DataFrame:
    """For each piece (``conv_id``, ``at``, ``digest``) the ``name`` of everything before it.

    Pairs of neighbours are the halves of larger pieces. Once those are named, the first half has the name
    of its pair, and the second adds the first half to it.
    """
    if longest == 0:
        return pieces.select("conv_id", "at", F.lit(ROOT).alias("name"))
    second = F.col("at") % 2 == 1
    halves = F.max(F.when(~second, F.col("digest"))), F.max(F.when(second, F.col("digest")))
    pairs = pieces.groupBy("conv_id", F.shiftright("at", 1).alias("at")).agg(halves[0].alias("upper"), halves[1].alias("lower"))
    pairs.withColumn("digest", digest("upper", "lower")).drop("lower").write.parquet(path)
    pairs = pieces.sparkSession.read.parquet(path)
    above = named_beginnings(pairs.select("conv_id", "at", "digest"), longest // 2, f"{path}_")
    cut = pairs.join(above, ["conv_id", "at"]).select("conv_id", F.col("at").alias("pair"), "upper", "name")
    return (
        pieces.select("conv_id", "at", F.shiftright("at", 1).alias("pair")).join(cut, ["conv_id", "pair"])
        .select("conv_id", "at", F.when(F.col("at") % 2 == 1, digest("name", "upper")).otherwise(F.col("name")).alias("name"))
    )


def hashes_of_ends(ends: DataFrame) -> DataFrame:
    """``ends_sha256`` of each ``name``: the SHA-256 of its ``conv_id``s in numeric order, joined by commas.
    Ids stream through one at a time, however many conversations are the same."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, state = None, None
        for batch in batches:
            names, out = batch.column("name").to_pylist(), ([], [])
            for following, conv_id in zip(names, batch.column("conv_id").to_pylist()):
                if following == name:
                    state.update(b",%d" % conv_id)
                    continue
                if state:
                    out[0].append(name)
                    out[1].append(state.hexdigest())
                name, state = following, hashlib.sha256(b"%d" % conv_id)
            yield pa.RecordBatch.from_arrays([pa.array(out[0], pa.binary()), pa.array(out[1], pa.string())], ["name", "ends_sha256"])
        if state:
            yield pa.RecordBatch.from_arrays([pa.array([name], pa.binary()), pa.array([state.hexdigest()])], ["name", "ends_sha256"])

    return ends.repartition("name").sortWithinPartitions("name", "conv_id").mapInArrow(run, "name binary, ends_sha256 string")


def grafted_totals(nodes: DataFrame, places: DataFrame, deepest: int, path: str) -> DataFrame:
    """``n_leaves`` and ``saved`` of each ``name``, summed over everything below it.

    ``places`` has the node of every conversation at every depth. Parts of ``size`` levels are complete
    before they are joined in pairs: the trees of the lower part then add their totals to each node on
    their way up through the upper one.
    """
    spark, size = nodes.sparkSession, 1
    columns = ["name", "depth", "conv_id", "n_leaves", "saved"]
    sums = F.min("conv_id").alias("conv_id"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved").alias("saved")
    nodes.select(columns).write.parquet(f"{path}/size=0")
    while size <= deepest:
        complete = spark.read.schema(nodes.select(columns).schema).parquet(path)
        lower = complete.filter(F.col("depth") % (2 * size) == size).groupBy("name", "depth").agg(*sums)
        lower = lower.select("conv_id", (F.col("depth") / size - 1).cast("long").alias("part"), "n_leaves", "saved")
        upper = places.select("conv_id", F.floor(F.col("depth") / size).alias("part"), "name", "depth")
        grafts = upper.join(lower, ["conv_id", "part"]).groupBy("name", "depth").agg(*sums)
        grafts.select(columns).write.parquet(f"{path}/size={size}")
        size *= 2
    return spark.read.schema(nodes.select(columns).schema).parquet(path).groupBy("name").agg(*sums[1:])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of the conversations, from the empty one (depth 0).

    ``turns`` has ``conv_id``, ``turn`` (their order, nulls first), ``role`` and ``text``; null roles and
    texts are empty ones. ``conversations`` may name by ``conv_id`` those without turns. Columns:
    ``conv_id`` (the smallest conversation that begins so), ``depth`` (turns), ``parent_conv_id``,
    ``n_convs`` (conversations that begin so), ``n_children``, ``n_leaves`` (beginnings below or at this
    one that nothing continues), ``saved_tokens`` (characters of last turns, below and here, that need not
    be read again when equal beginnings are read once) and ``ends_sha256`` (hash of the ids of the
    conversations that end here).

    Turns of equal order are sorted by content; repeated rows are turns of their own. Rows without a
    ``conv_id`` take no part, other columns are ignored, and an empty table gives an empty one.
    """
    spark, path = turns.sparkSession, run_dir(turns.sparkSession, "prefix_trie")
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    content = digest(F.char_length(role).cast("string"), F.lit(":"), role, text)
    slim = turns.filter("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", content.alias("digest"), F.char_length(text).cast("long").alias("size")
    )
    placed = numbered(slim, f"{path}/turns")
    # The place after a turn knows that turn's size; the last one has no turn of its own.
    after = placed.select("conv_id", (F.col("at") + 1).alias("at"), F.lit(None).cast("binary").alias("digest"), "size")
    named = turns.select("conv_id") if conversations is None else turns.select("conv_id").union(conversations.select("conv_id"))
    first = named.filter("conv_id IS NOT NULL").distinct().selectExpr("cast(conv_id AS long) conv_id", "0L at", "cast(null AS binary) digest", "0L size")
    merged = placed.withColumn("size", F.lit(None).cast("long")).union(after).union(first).groupBy("conv_id", "at")
    merged.agg(F.max("digest").alias("digest"), F.max("size").alias("size")).write.parquet(f"{path}/pieces")
    pieces = spark.read.parquet(f"{path}/pieces")
    deepest = pieces.agg(F.max("at")).first()[0] or 0
    names = named_beginnings(pieces.select("conv_id", "at", "digest"), deepest, f"{path}/pairs")
    names.join(pieces, ["conv_id", "at"]).select(
        "conv_id", F.col("at").alias("depth"), "name", "size", F.col("digest").isNull().alias("ends")
    ).write.parquet(f"{path}/places")
    places = spark.read.parquet(f"{path}/places")

    own = places.groupBy("name", "depth").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("size").alias("size"))
    up = places.select("conv_id", (F.col("depth") + 1).alias("depth"), F.col("name").alias("parent"))
    own.join(up, ["conv_id", "depth"], "left").write.parquet(f"{path}/nodes")
    nodes = spark.read.parquet(f"{path}/nodes")
    children = nodes.filter("parent IS NOT NULL").groupBy(F.col("parent").alias("name")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, "name", "left").fillna(0, ["n_children"])
    weighed = nodes.withColumns(
        {"n_leaves": (F.col("n_children") == 0).cast("long"), "saved": (F.col("n_convs") - 1) * F.col("size")}
    )
    totals = grafted_totals(weighed, places, deepest, f"{path}/totals")
    parents = nodes.select(F.col("name").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (
        nodes.join(totals, "name")
        .join(hashes_of_ends(places.filter("ends").select("name", "conv_id")), "name", "left")
        .join(parents, "parent", "left")
        .select(
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            "n_children",
            "n_leaves",
            F.col("saved").alias("saved_tokens"),
            F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
        )
    )
