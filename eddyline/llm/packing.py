"""Pack tokenized documents into fixed training windows with little padding.

The lengths to pack form a histogram over a fixed number of length classes. Shallow combinations of
classes that fill a window exactly are enumerated, non-negative least squares finds how often each
must repeat to use the histogram up, and what rounding leaves is packed greedily. The plan depends on
the histogram alone, so it stays small; pieces find their place in it by their rank in their class.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eddyline.llm.words import LOWER, Memo, Words, slices
from eddyline.session import run_dir

WINDOW = 4096
CLASSES = 256  # length classes; a piece wastes less than WINDOW / CLASSES tokens


class WordTokens:
    """Token ids of single words, as little-endian 32-bit bytes.

    The vocabulary splits texts at white space before merging, so a text's ids are those of its
    words in order. Plain ASCII words skip the general normalizer: they are lowered, split into
    letters, single digits and signs, and each part is merged on its own.
    """

    PARTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^a-z0-9]+")

    def __init__(self, tokenizer_file: str):
        self.whole = Tokenizer.from_file(tokenizer_file)
        self.special = tuple(t.content for t in self.whole.get_added_tokens_decoder().values())
        self.merge = self.whole.model.tokenize
        self.parts: dict[str, bytes] = {}

    def part(self, text: str) -> bytes:
        found = self.parts.get(text)
        if found is None:
            if len(self.parts) > 300_000:
                self.parts = {}
            found = self.parts[text] = ids_bytes([t.id for t in self.merge(text)])
        return found

    def __call__(self, words: list[str]) -> list[bytes]:
        plain = [w.isascii() and w.isprintable() and not any(s in w for s in self.special) for w in words]
        rest = self.whole.encode_batch_fast([w for w, p in zip(words, plain) if not p], add_special_tokens=False)
        others = iter(rest)
        part, find = self.part, self.PARTS.findall
        return [b"".join(map(part, find(w.lower()))) if p else ids_bytes(next(others).ids) for w, p in zip(words, plain)]


def ids_bytes(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


@lru_cache(maxsize=2)
def word_tokens(tokenizer_file: str) -> Memo:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    return Memo(WordTokens(tokenizer_file), limit=300_000)


def tokenized(texts: pa.Array, memo: Memo) -> Iterator[bytes]:
    """The token ids of each text, as little-endian 32-bit bytes."""
    # Case is dropped by the vocabulary, except in its special tokens, which start with "<|".
    marked = pc.any(pc.match_substring(texts, "<|")).as_py()
    words = Words(texts, None if marked else LOWER)
    tokens = np.empty(len(words.distinct), object)
    tokens[:] = memo(words.distinct.to_pylist())
    flat = tokens[words.ids]
    for start, end in pairwise(words.starts):
        yield b"".join(flat[start:end])


def tokenize_pieces(
    docs: DataFrame, tokenizer_file: str, end_id: int, window: int, id_column: str, text_column: str
) -> DataFrame:
    """Each document's ids with ``end_id`` behind them, cut at every ``window`` ids: the pieces'
    ``start``, ``length`` and CRC-32, and the document's ``doc_tokens``."""
    docs.sparkSession.sparkContext.addFile(tokenizer_file)
    name = os.path.basename(tokenizer_file)
    end = ids_bytes([end_id])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = word_tokens(SparkFiles.get(name))
        for batch in batches:
            for part in slices(batch, "text"):
                row, start, length, crc, total = [], [], [], [], []
                for i, ids in enumerate(tokenized(part.column("text"), memo)):
                    ids += end
                    for at in range(0, len(ids), 4 * window):
                        piece = ids[at : at + 4 * window]
                        row.append(i)
                        start.append(at // 4)
                        length.append(len(piece) // 4)
                        crc.append(zlib.crc32(piece))
                        total.append(len(ids) // 4)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id").take(pa.array(row, pa.int64())), *(pa.array(x, pa.int64()) for x in (start, length, crc, total))],
                    [id_column, "start", "length", "ids_crc32", "doc_tokens"],
                )

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(
        cut, f"`{id_column}` {kind}, start long, length long, ids_crc32 long, doc_tokens long"
    )


def combinations(classes: int) -> np.ndarray:
    """Every way to fill a window with one to three classes, as counts by class (columns)."""
    ways = [(classes,)]
    for a in range(1, classes // 2 + 1):
        ways.append((a, classes - a))
        ways += [(a, b, classes - a - b) for b in range(a, (classes - a) // 2 + 1)]
    out = np.zeros((classes + 1, len(ways)), np.float64)
    for column, way in enumerate(ways):
        for c in way:
            out[c, column] += 1
    return out


def nonnegative_least_squares(a: np.ndarray, b: np.ndarray, steps: int = 400) -> np.ndarray:
    """x >= 0 that brings a @ x close to b, by accelerated projected gradient steps."""
    scale = b.max() or 1.0
    step = 1.0 / np.linalg.norm(a @ a.T, 2)
    x = ahead = np.zeros(a.shape[1])
    t = 1.0
    for _ in range(steps):
        new = np.maximum(0, ahead - step * (a.T @ (a @ ahead - b / scale)))
        t_new = (1 + (1 + 4 * t * t) ** 0.5) / 2
        ahead = new + (t - 1) / t_new * (new - x)
        x, t = new, t_new
    return x * scale


def packing_plan(histogram: np.ndarray) -> list[tuple[int, dict[int, int]]]:
    """Window recipes ``(repeats, {class: count})`` that use every piece of the histogram once.

    ``histogram[c]`` counts the pieces of class c; a recipe's classes sum to the last class at most.
    """
    classes = len(histogram) - 1
    left = histogram.astype(np.int64).copy()
    plan = []
    ways = combinations(classes)
    ways = ways[:, ~(ways[left == 0] > 0).any(axis=0)]
    if ways.shape[1]:
        repeats = nonnegative_least_squares(ways, left.astype(np.float64))
        for column in np.argsort(-repeats, kind="stable"):
            used = ways[:, column].astype(np.int64)
            held = np.flatnonzero(used)
            n = int(min(round(repeats[column]), (left[held] // used[held]).min()))
            if n > 0:
                left -= n * used
                plan.append((n, {int(c): int(used[c]) for c in held}))
    # Residuals: the longest piece first, then whatever longest piece still fits; repeated as often
    # as the pieces last, so that each recipe uses up a class or nearly so.
    while left.any():
        room, recipe = classes, {}
        for c in np.flatnonzero(left)[::-1]:
            n = int(min(room // c, left[c]))
            if n:
                recipe[int(c)] = n
                room -= n * int(c)
        n = int(min(left[c] // k for c, k in recipe.items()))
        for c, k in recipe.items():
            left[c] -= n * k
        plan.append((n, recipe))
    return plan


class Places:
    """Finds the window of a piece from its class and its rank in the class."""

    def __init__(self, plan: list[tuple[int, dict[int, int]]]):
        used: dict[int, int] = {}
        keys, self.first, self.repeats = [], [], []
        window = 0
        for repeats, recipe in plan:
            for c, k in recipe.items():
                for _ in range(k):
                    keys.append((c << 48) + used.get(c, 0))
                    self.first.append(window)
                    used[c] = used.get(c, 0) + repeats
            window += repeats
        order = np.argsort(np.array(keys, np.int64), kind="stable")
        self.keys, self.first = np.array(keys, np.int64)[order], np.array(self.first, np.int64)[order]

    def __call__(self, classes: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        keys = (classes.astype(np.int64) << 48) + ranks
        at = np.searchsorted(self.keys, keys, side="right") - 1
        return self.first[at] + keys - self.keys[at]


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int = 2,
    window: int = WINDOW,
    id_column: str = "doc_id",
    text_column: str = "text",
    parts: int | None = None,
) -> DataFrame:
    """One row for each piece of a document: where it lies in the document (``start``, ``length``)
    and in the training windows (``sequence_id``, ``offset``), ``ids_crc32`` and ``doc_tokens``.

    Documents are cut at multiples of ``window`` only. Null and empty texts hold the end token alone.
    Repeated rows and null ids are packed like any others, other columns are ignored, and an empty
    table gives an empty one. ``parts`` spreads each length class over so many ranking groups.
    """
    spark = docs.sparkSession
    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    width = -(-window // CLASSES)
    path = run_dir(spark, "packing")
    length_class = F.ceil(F.col("length") / width).cast("int")
    tokenize_pieces(docs, tokenizer_file, end_id, window, id_column, text_column).withColumns(
        {"class": length_class, "part": F.pmod(F.xxhash64(id_column, "start", "ids_crc32"), F.lit(parts)).cast("int")}
    ).write.parquet(path)
    pieces = spark.read.parquet(path)

    counts = pieces.groupBy("class", "part").count()
    histogram = np.zeros(-(-window // width) + 1, np.int64)
    for row in counts.groupBy("class").agg(F.sum("count").alias("n")).collect():  # a row for each class
        histogram[row["class"]] = row["n"]
    place = Places(packing_plan(histogram))

    earlier = Window.partitionBy("class").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("class", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    in_part = Window.partitionBy("class", "part").orderBy(id_column, "start")
    ranked = pieces.withColumn("rank", F.row_number().over(in_part) - 1).join(before, ["class", "part"])

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ranks, classes = batch.column("rank").to_numpy(), batch.column("class").to_numpy()
            kept = batch.select([c for c in batch.schema.names if c not in ("rank", "class")])
            yield kept.append_column("sequence_id", pa.array(place(classes, ranks), pa.int64()))

    columns = [id_column, "start", "length", "ids_crc32", "doc_tokens"]
    rows = ranked.select(*columns, "class", (F.col("rank") + F.col("before")).cast("long").alias("rank"))
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields if f.name in columns)
    in_window = Window.partitionBy("sequence_id").orderBy(F.desc("length"), id_column, "start")
    sums = in_window.rowsBetween(Window.unboundedPreceding, -1)
    return rows.mapInArrow(placed, f"{kinds}, sequence_id long").withColumn(
        "offset", F.coalesce(F.sum("length").over(sums), F.lit(0)).cast("long")
    )
