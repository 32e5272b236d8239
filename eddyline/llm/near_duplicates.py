"""Join texts whose sets of word n-grams are alike, by indexed combinations of n-grams.

Sets are ordered from rare to frequent n-grams. Two sets that are similar enough share several of
their first n-grams, provided the prefixes are extended accordingly. A shared rare n-gram is indexed
by itself. Frequent ones are dealt into a few classes, fewer than the n-grams that must be shared, so
that two shared ones fall into one class: they are indexed as pairs within a class, which far fewer
texts have in common than either. What meets in the index is verified on the texts.

Texts with equal sets are one node from the start. Where a key has few nodes, their pairs are
verified. Nodes that meet at larger keys, such as a large group of near copies, are compared in
blocks inside tasks, which return what belongs together and no pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eddyline.llm.components import connected_components
from eddyline.llm.words import LOWER, Words, distinct, mixed, run_hashes, slices
from eddyline.session import run_dir

CELLS = 1 << 22  # counters of the frequency sketch
BLOCKS = 64
TOKEN_BITS = 50  # an n-gram's hash, below the number of its text in a slice
TOKEN = np.uint64((1 << TOKEN_BITS) - 1)
TEXTS = 1 << (64 - TOKEN_BITS)
FEW_NODES = 128  # of a key, whose pairs are verified one by one, in a corpus without noise
LEAST_FREQUENT = 6  # the rank of frequent n-grams in such a corpus
BLOCK_NODES = 1000  # of a group, compared with those of another block at a time
COLUMNS = 2048  # n-grams that a block is multiplied over at a time
FEW_ROWS = 1_000_000  # of three numbers each, that may be broadcast
NO_ID = (1 << 63) - 1
SLICE_BYTES = 6 << 20


class Shingles:
    """The distinct word n-grams of each text of a slice: ``tokens`` with ``starts`` for each text.
    A text of fewer words has its whole sequence as the only one."""

    def __init__(self, texts: pa.Array, n: int):
        words = Words(texts, LOWER)
        hashes, counts = words.hashes()[words.ids], words.counts
        grams = run_hashes(hashes, n)
        text = words.text_of()
        inside = text[: len(grams)] == text[n - 1 :] if len(grams) else np.zeros(0, bool)
        keys = [(text[: len(grams)][inside].astype(np.uint64) << np.uint64(TOKEN_BITS)) | (grams[inside] & TOKEN)]
        for size in range(1, n):
            short = np.flatnonzero(counts == size)
            whole = np.zeros(len(short), np.uint64)
            for i in range(size):
                whole = mixed(whole * np.uint64(0x9E3779B97F4A7C15) + hashes[words.starts[short] + i])
            keys.append((short.astype(np.uint64) << np.uint64(TOKEN_BITS)) | (whole & TOKEN))
        self.keys = distinct(np.concatenate(keys))
        self.text = (self.keys >> np.uint64(TOKEN_BITS)).astype(np.int64)
        self.tokens = self.keys & TOKEN
        self.counts = np.bincount(self.text, minlength=len(words))
        self.starts = np.concatenate([[0], np.cumsum(self.counts)])

    def nodes(self) -> np.ndarray:
        """A 64-bit name for each set."""
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(self.tokens), dtype=np.uint64)])
        return mixed(sums[self.starts[1:]] - sums[self.starts[:-1]] + self.counts.astype(np.uint64)).view(np.int64)


def parts(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, TEXTS):
            yield from slices(batch.slice(start, TEXTS), column, SLICE_BYTES)


def cell_of(tokens: np.ndarray) -> np.ndarray:
    return (tokens % np.uint64(CELLS)).astype(np.int64)


def frequency_ranks(docs: DataFrame, n: int) -> tuple[np.ndarray, int]:
    """A byte for each cell of n-gram hashes: how many texts hold them, as a logarithm; and the rank
    from which an n-gram stands out from the noise of its cell and counts as frequent."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CELLS, np.int64)
        for part in parts(batches):
            total += np.bincount(cell_of(Shingles(part.column("text"), n).tokens), minlength=CELLS)
        packed = [zstandard.compress(block.tobytes(), 1) for block in total.reshape(BLOCKS, -1)]
        yield pa.RecordBatch.from_arrays([pa.array(range(BLOCKS), pa.int32()), pa.array(packed)], ["block", "counts"])

    def add(rows: pa.Table) -> pa.Table:
        total = np.zeros(CELLS // BLOCKS, np.int64)
        for packed in rows.column("counts").to_pylist():
            total += np.frombuffer(zstandard.decompress(packed), np.int64)
        packed = zstandard.compress(total.tobytes(), 1)
        return pa.table({"block": rows.column("block")[:1], "total": pa.array([int(total.sum())]), "counts": pa.array([packed])})

    counts = docs.select("text").mapInArrow(count, "block int, counts binary").groupBy("block")
    # A fixed number of counters, whatever the corpus; they stay packed but for one block at a time.
    blocks = counts.applyInArrow(add, "block int, total long, counts binary").collect()
    noise = sum(row["total"] for row in blocks) / CELLS
    ranks = np.zeros((BLOCKS, CELLS // BLOCKS), np.uint8)
    for row in blocks:
        above = np.frombuffer(zstandard.decompress(row["counts"]), np.int64) - noise
        ranks[row["block"]] = np.log2(np.maximum(above, 1))
    return ranks.ravel(), int(np.log2(32 + 6 * noise**0.5)) + 1


def least_overlap(sizes: np.ndarray, percent: int) -> np.ndarray:
    """The n-grams that a set of this size shares at least with any similar one."""
    return -(-sizes * percent // 100)


def bands(sizes: np.ndarray, percent: int) -> list[np.ndarray]:
    """The size bands (powers of two) that partners of sets of these sizes can lie in, -1 for none."""
    low = np.log2(np.maximum(sizes * percent // 100, 1)).astype(np.int64)
    high = np.log2(np.maximum(sizes * 100 // percent, 1)).astype(np.int64)
    most = int((high - low).max(initial=0))
    return [np.where(low + i <= high, low + i, -1) for i in range(most + 1)]


def classes_of(band: np.ndarray, percent: int) -> np.ndarray:
    """The classes that frequent n-grams are dealt into in a band."""
    return 1 + (2 ** np.maximum(band, 0)) * (100 - percent) // 400


def signatures(
    sets: Shingles, ranks: np.ndarray, frequent: int, percent: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Index keys with the text of each: its rare prefix n-grams, and pairs of frequent ones; and how
    many frequent n-grams each text's prefix holds."""
    rank = ranks[cell_of(sets.tokens)].astype(np.uint64)
    order = np.argsort((sets.text.astype(np.uint64) << np.uint64(50)) | (rank << np.uint64(44)) | (sets.tokens >> np.uint64(6)), kind="stable")
    tokens, text, rank = sets.tokens[order], sets.text[order], rank[order]
    place = np.arange(len(tokens)) - sets.starts[text]
    prefix = sets.counts - least_overlap(sets.counts, percent) + 1
    reached = bands(sets.counts, percent)
    longest = prefix + np.max([np.where(b >= 0, classes_of(b, percent), 0) for b in reached], axis=0)
    rare = (rank < frequent) & (place < longest[text])
    out_text, out_key = [text[rare]], [mixed(tokens[rare])]
    held = np.bincount(text[(rank >= frequent) & (place < longest[text])], minlength=len(sets.counts))
    for band in reached:
        classes = classes_of(band, percent)
        chosen = (rank >= frequent) & (place < (prefix + classes)[text]) & (band[text] >= 0)
        t, token = text[chosen], tokens[chosen]
        group = t * (1 << 32) + (mixed(token) % classes[t].astype(np.uint64)).astype(np.int64)
        by_group = np.lexsort([token, group])
        t, token, group = t[by_group], token[by_group], group[by_group]
        for step in range(1, len(t)):  # pairs within a class, by their distance in it
            near = group[step:] == group[:-step]
            if not near.any():
                break
            pair = mixed(token[:-step][near] * np.uint64(0x9E3779B97F4A7C15) + token[step:][near])
            out_text.append(t[step:][near])
            out_key.append(mixed(pair + band[t[step:][near]].astype(np.uint64)))
    return np.concatenate(out_text), np.concatenate(out_key).view(np.int64), held


def profiles(docs: DataFrame, n: int, percent: int) -> tuple[DataFrame, int]:
    """Each row's ``node`` (null without words), set size and index keys; and how many nodes a key may
    have whose pairs are verified one by one. A node that a slice repeats gives its keys once.

    That number lies above what a rare n-gram can have, and so grows with the corpus: otherwise n-grams
    that unlike texts happen to share would tie most of a large corpus into one group."""
    ranks, frequent = frequency_ranks(docs, n)

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches):
            sets = Shingles(part.column("text"), n)
            nodes = sets.nodes()
            text, keys, held = signatures(sets, ranks, frequent, percent)
            first = np.zeros(len(nodes), bool)
            first[np.unique(nodes, return_index=True)[1]] = True
            text, keys = text[first[text]], keys[first[text]]
            keys = keys[np.argsort(text, kind="stable")]
            ends = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=len(nodes)))])
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("id"),
                    part.column("copy"),
                    pa.array(nodes, mask=sets.counts == 0),
                    pa.array(sets.counts, pa.int64()),
                    pa.array(held, pa.int64()),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(keys)),
                ],
                ["id", "copy", "node", "size", "frequent", "keys"],
            )

    rows = docs.mapInArrow(profile, "id long, copy long, node long, size long, frequent long, keys array<long>")
    return rows, FEW_NODES << max(0, frequent - LEAST_FREQUENT)


def verified(pairs: DataFrame, texts: DataFrame, n: int, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose sets are similar."""
    rows = pairs.join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
    rows = rows.join(texts.select(F.col("node").alias("b"), "text"), "b")

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches):
            one = part.column("text_a").dictionary_encode()
            hub, other = Shingles(one.dictionary, n), Shingles(part.column("text"), n)
            which = one.indices.to_numpy()
            held = hub.counts[which]
            rows = np.repeat(np.arange(len(which)), held)
            inner = np.arange(len(rows)) - np.repeat(np.cumsum(held) - held, held)
            tokens = hub.tokens[hub.starts[which][rows] + inner]
            keys = (rows.astype(np.uint64) << np.uint64(TOKEN_BITS)) | tokens
            common = np.intersect1d(keys, other.keys, assume_unique=True)
            shared = np.bincount((common >> np.uint64(TOKEN_BITS)).astype(np.int64), minlength=len(which))
            good = pa.array(100 * shared >= percent * (held + other.counts - shared))
            yield part.select(["a", "b"]).filter(good)

    return rows.select("a", "b", "text", "text_a").mapInArrow(check, "a long, b long")


def classes_at(size: Column, percent: int) -> Column:
    """The classes of the band that a set of this size lies in."""
    return 1 + F.floor(F.pow(F.lit(2), F.floor(F.log2(size) + 1e-9)) * (100 - percent) / 400)


def key_pairs(index: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The pairs of nodes that share enough keys and whose sizes allow them to be similar. N-grams and
    keys that are not in this index (``unseen``) count as shared."""
    index = index.select("key", "node").join(nodes.select("node", "size", (F.col("frequent") + F.col("large")).alias("unseen")), "node")
    side = lambda s: index.select("key", *(F.col(c).alias(f"{c}_{s}") for c in ("node", "size", "unseen")))
    alike = F.least("size_a", "size_b") * 100 >= F.greatest("size_a", "size_b") * percent
    met = side("a").join(side("b"), "key").filter((F.col("node_a") < F.col("node_b")) & alike)
    least = classes_at(F.greatest("size_a", "size_b"), percent) - F.least("unseen_a", "unseen_b")
    pairs = met.groupBy(F.col("node_a").alias("a"), F.col("node_b").alias("b")).agg(F.count("*").alias("shared"), F.max(least).alias("least"))
    return pairs.filter("shared > least").select("a", "b")


def blocks_of(index: DataFrame) -> DataFrame:
    """Nodes that large keys tie together, with every ``block`` of two parts of their group that they
    are to be compared in. A group that fits is one block."""
    hubs = index.groupBy("key").agg(F.min("node").alias("a"))
    roots = connected_components(index.join(hubs, "key").select("a", F.col("node").alias("b")))
    sizes = roots.groupBy("root").agg(F.ceil(F.count("*") / BLOCK_NODES).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("node", F.lit(1)), F.col("parts")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda p: (p != F.col("part")) | (F.col("parts") == 1))
    paired = roots.join(sizes, "root").withColumn("part", part).select("node", "root", "part", F.explode(others).alias("other"))
    return paired.select("node", F.struct("root", F.least("part", "other").alias("a"), F.greatest("part", "other").alias("b")).alias("block"))


def linked_in_block(rows: pa.Table, n: int, percent: int) -> pa.Table:
    """Ties each text of a block to the first one that links lead to, if that is another."""
    sets = Shingles(rows.column("text").combine_chunks(), n)
    count = len(sets.counts)
    # Products of indicator columns count what two sets share; n-grams of one text alone add nothing.
    _, column, held = np.unique(sets.tokens, return_inverse=True, return_counts=True)
    text = sets.text[held[column] > 1]
    _, column = np.unique(column[held[column] > 1], return_inverse=True)
    order = np.argsort(column, kind="stable")
    text, column = text[order], column[order]
    shared = np.zeros((count, count), np.float32)
    for start in range(0, int(column.max(initial=-1)) + 1, COLUMNS):
        low, high = np.searchsorted(column, [start, start + COLUMNS])
        has = np.zeros((count, COLUMNS), np.float32)
        has[text[low:high], column[low:high] - start] = 1
        shared += has @ has.T
    union = sets.counts[:, None] + sets.counts[None, :] - shared
    root = np.arange(count)
    for i, links in enumerate(100 * shared >= percent * union):
        met = np.unique(root[np.append(np.flatnonzero(links), i)])
        root[np.isin(root, met)] = met[0]
    nodes = rows.column("node").to_numpy()
    moved = np.flatnonzero(root != np.arange(count))
    return pa.table({"a": pa.array(nodes[root[moved]]), "b": pa.array(nodes[moved])})


def with_enough_keys(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The pairs that share as many prefix n-grams as similar sets must: one more than the classes of
    the larger set's band. Shared frequent ones may not show as keys, so all of them count as shared."""
    side = lambda s: nodes.select(*(F.col(c).alias(f"{c}_{s}") for c in ("node", "size", "frequent", "keys")))
    both = pairs.join(side("a"), F.col("a") == F.col("node_a")).join(side("b"), F.col("b") == F.col("node_b"))
    shared = F.size(F.array_intersect("keys_a", "keys_b")) + F.least("frequent_a", "frequent_b")
    return both.filter(shared > classes_at(F.greatest("size_a", "size_b"), percent)).select("a", "b")


def texts_of(needed: DataFrame, nodes: DataFrame, rows: DataFrame) -> DataFrame:
    """One text for each of the nodes. The rows to take are broadcast while they are few enough."""
    needed = needed.distinct().join(nodes.select("node", "place.*"), "node")
    if needed.count() <= FEW_ROWS:
        needed = F.broadcast(needed)
    return rows.withColumn("id", F.coalesce("id", F.lit(NO_ID))).join(needed, ["id", "copy"]).select("node", "text")


def near_duplicate_groups(
    docs: DataFrame, n: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row for each text: its id, ``n_shingles`` and ``component_id``, the smallest id among the
    texts that links lead to, its own included.

    Two texts link when the shared part of their sets of ``n``-word shingles is ``percent`` of the
    union or more. Words are split at white space with A-Z lowered; a text of fewer words is one
    shingle. Null and empty texts have none and link with nothing. Ids are whole numbers; rows that
    repeat an id each get a result, and a null id names a component only where no other is in it (as
    null). Other columns are ignored, and an empty table gives an empty one.
    """
    if percent < 67:
        raise ValueError("below 67 percent, similar sets may share a single shingle, which pairs do not index")
    spark, path = docs.sparkSession, run_dir(docs.sparkSession, "near_duplicates")
    rows = docs.select(
        F.col(id_column).cast("long").alias("id"), F.xxhash64(text_column).alias("copy"), F.col(text_column).alias("text")
    )
    profile, few_nodes = profiles(rows, n, percent)
    profile.write.parquet(f"{path}/profiles")
    profile = spark.read.parquet(f"{path}/profiles")

    # Keep the index keys that different nodes share; a key's extremes tell.
    index = profile.select("node", "size", F.explode("keys").alias("key"))
    shared = index.groupBy("key").agg(F.min("node").alias("low"), F.max("node").alias("high"), F.count("*").alias("held"))
    index.join(shared.filter("low < high").select("key", "held"), "key").distinct().write.parquet(f"{path}/index")
    index = spark.read.parquet(f"{path}/index")

    place = F.struct(F.coalesce("id", F.lit(NO_ID)).alias("id"), "copy")
    nodes = (
        index.groupBy("node").agg(F.collect_list("key").alias("keys"), F.count_if(F.col("held") > few_nodes).alias("large"))
        .join(profile.groupBy("node").agg(F.min(place).alias("place"), F.first("size").alias("size"), F.first("frequent").alias("frequent")), "node")
    )
    nodes.write.parquet(f"{path}/nodes")
    nodes = spark.read.parquet(f"{path}/nodes")

    blocks_of(index.filter(F.col("held") > few_nodes)).write.parquet(f"{path}/blocks")
    blocks = spark.read.parquet(f"{path}/blocks")
    few = key_pairs(index.filter(F.col("held") <= few_nodes), nodes, percent)
    with_enough_keys(few, nodes, percent).write.parquet(f"{path}/pairs")
    pairs = spark.read.parquet(f"{path}/pairs")
    needed = pairs.select(F.explode(F.array("a", "b")).alias("node")).union(blocks.select("node"))
    texts_of(needed, nodes, rows).write.parquet(f"{path}/texts")
    texts = spark.read.parquet(f"{path}/texts")

    verified(pairs, texts, n, percent).write.parquet(f"{path}/links/0")
    in_blocks = blocks.join(texts, "node").groupBy("block").applyInArrow(lambda t: linked_in_block(t, n, percent), "a long, b long")
    in_blocks.write.parquet(f"{path}/links/1")
    roots = connected_components(spark.read.parquet(f"{path}/links/0", f"{path}/links/1"))

    names = profile.filter("node IS NOT NULL").groupBy("node").agg(F.min("id").alias("id"))
    names = names.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    lowest = names.groupBy("root").agg(F.min("id").alias("component_id"))
    return (
        profile.select("id", "node", "size")
        .join(names.select("node", "root").join(lowest, "root").drop("root"), "node", "left")
        .select(
            F.col("id").alias(id_column),
            F.col("size").alias("n_shingles"),
            F.when(F.col("node").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id"),
        )
    )
