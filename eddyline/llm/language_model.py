"""Score texts by a word n-gram automaton that is learned from the corpus itself.

Every word, pair and triple of words in the training texts is part of the model, however large it
becomes. A word's probability after a context is its share of what followed the context, where the
probability after the shorter context counts as ``PRIOR`` further occurrences.

The model is never in one place. Texts are packed into groups once, as numbers of words; each group
sends its distinct n-grams as short sorted fingerprints to shards, where equal ones meet, and gets back
how often each occurs in the corpus. These n-grams are the states and arcs of the group's automaton:
each of its texts is read once from left to right, along an arc where the next word was learned after
the current state, and along failure arcs to shorter contexts where it was not.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eddyline.llm.words import LOWER, Words, mixed, slices, word_hashes
from eddyline.session import run_dir

END = word_hashes(pa.array([" "]))  # no word holds a space
PRIOR = 100.0  # the best of powers of ten for texts held out
GROUP_BYTES = 4 << 20  # text in a group, about 700,000 words
SHARD_TOKENS = 1 << 20
# Fingerprints have so many bits beyond those that number all n-grams: one n-gram in 65,000 shares its own.
SPARE_BITS = 16

GROUP = "part long, ids array<{}>, held_out array<boolean>, sizes array<int>, tokens long, words binary, line binary"
ASKED = "part long, kind string, shard long, keys binary, n binary"
ANSWER = "part long, kind string, shard long, n binary, learned long"


def packed(values: np.ndarray) -> bytes:
    """64-bit values without their common leading zero bytes, all first bytes first, compressed."""
    size = max((int(values.max()).bit_length() + 7) // 8, 1) if len(values) else 1
    planes = np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :size].T)
    return bytes([size]) + zstandard.compress(planes.tobytes(), 1)


def unpacked(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data[1:]), np.uint8).reshape(data[0], -1)
    out = np.zeros((planes.shape[1], 8), np.uint8)
    out[:, : data[0]] = planes.T
    return out.view("<u8").ravel()


def packed_keys(keys: np.ndarray) -> bytes:
    """Sorted values as the steps between them."""
    return packed(np.diff(keys, prepend=np.uint64(0)))


def unpacked_keys(data: bytes) -> np.ndarray:
    return np.cumsum(unpacked(data), dtype=np.uint64)


def grouped_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Groups of whole texts, one row each: the words of all texts as numbers, frequent words first."""
    made = 0
    for batch in batches:
        for part in slices(batch, "text", GROUP_BYTES):
            words = Words(part.column("text"), LOWER)
            often = np.argsort(-np.bincount(words.ids, minlength=len(words.distinct)), kind="stable")
            number = np.empty_like(often)
            number[often] = np.arange(len(often))
            every = pa.array([0, part.num_rows], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([(TaskContext.get().partitionId() << 32) + made]),
                    pa.ListArray.from_arrays(every, part.column("id")),
                    pa.ListArray.from_arrays(every, part.column("held_out")),
                    pa.ListArray.from_arrays(every, pa.array(words.counts, pa.int32())),
                    pa.array([len(words.ids) + part.num_rows]),
                    pa.array([packed(words.hashes()[often])], pa.binary()),
                    pa.array([packed(number[words.ids])], pa.binary()),
                ],
                ["part", "ids", "held_out", "sizes", "tokens", "words", "line"],
            )
            made += 1


class Grams:
    """The words and the distinct pairs and triples of words in a group of texts.

    Each text has an end (word 0) before its first word and one after its last. ``pair_at`` and
    ``triple_at`` have the number of the n-gram that begins at each place of ``line``.
    """

    def __init__(self, group: dict):
        self.hashes = np.concatenate([END, unpacked(group["words"])])
        self.sizes = np.array(group["sizes"], np.int64)
        self.held_out = np.array(group["held_out"], bool)
        self.text = np.repeat(np.arange(len(self.sizes)), self.sizes + 2)
        self.line = np.zeros(len(self.text), np.int64)
        inner = np.ones(len(self.text), bool)
        self.ends = np.cumsum(self.sizes + 2)
        inner[self.ends - 1] = inner[self.ends - self.sizes - 2] = False
        self.line[inner] = unpacked(group["line"]).astype(np.int64) + 1
        line, count = self.line, len(self.hashes)
        self.pairs = np.flatnonzero(self.text[:-1] == self.text[1:])
        self.triples = np.flatnonzero(self.text[:-2] == self.text[2:])
        self.pair_at, self.triple_at = np.zeros((2, len(line)), np.int64)
        self.pair_at[self.pairs], pairs = pd.factorize(line[self.pairs] * count + line[self.pairs + 1])
        self.triple_at[self.triples], triples = pd.factorize(self.pair_at[self.triples] * count + line[self.triples + 2])
        self.first, self.second = np.divmod(pairs, count)
        self.start, self.third = np.divmod(triples, count)  # a triple is a pair and a word

    def fingerprints(self, bits: int) -> np.ndarray:
        """A hash for each pair, then for each triple."""
        two = mixed(mixed(self.hashes[self.first]) + self.hashes[self.second])
        three = mixed(mixed(two[self.start] + np.uint64(1)) + self.hashes[self.third])
        return np.concatenate([two, three]) >> np.uint64(64 - bits)

    def counts(self) -> tuple[np.ndarray, np.ndarray]:
        """How often each word, and each pair and triple, occurs in the training texts of the group."""
        counted = ~self.held_out[self.text]
        tokens = self.pairs + 1
        words = np.bincount(self.line[tokens], counted[tokens], len(self.hashes))
        pairs = np.bincount(self.pair_at[self.pairs], counted[self.pairs], len(self.first))
        triples = np.bincount(self.triple_at[self.triples], counted[self.triples], len(self.start))
        return words.astype(np.int64), np.concatenate([pairs, triples]).astype(np.int64)


class Automaton:
    """The part of the model that a group of texts can reach.

    State 0 has no context; each word is a state, and so is each pair of words. ``arcs`` has the number
    of the arc that leaves a state with a word. Its ``weight`` is the log10 probability of the word there
    and its ``target`` the longest context that ends with the word. ``back`` is the weight of a state's
    failure arc, which leads to ``fail``, the context without its first word.
    """

    def __init__(self, grams: Grams, words: np.ndarray, longer: np.ndarray, alone: np.ndarray):
        """``words`` and ``longer`` count each word and each pair and triple in the whole corpus; ``alone``
        is the probability of each word without a context."""
        self.size = size = len(words)
        pairs, triples = longer[: len(grams.first)], longer[len(grams.first) :]
        after_one = (pairs + PRIOR * alone[grams.second]) / (words[grams.first] + PRIOR)
        ending = np.zeros(len(triples), np.int64)  # the pair that each triple ends with
        ending[grams.triple_at[grams.triples]] = grams.pair_at[grams.triples + 1]
        after_two = (triples + PRIOR * after_one[ending]) / (pairs[grams.start] + PRIOR)
        learned = longer > 0
        state = np.concatenate([1 + grams.first, 1 + size + grams.start])[learned]
        word = np.concatenate([grams.second, grams.third])[learned]
        self.arcs = dict(zip((state * size + word).tolist(), range(len(state))))
        # Arrays take a quarter of the memory that lists of numbers do.
        self.weight = array("d", np.log10(np.concatenate([after_one, after_two])[learned]).tobytes())
        self.target = array("q", (1 + size + np.concatenate([np.arange(len(pairs)), ending])[learned]).tobytes())
        self.back = array("d", np.log10(PRIOR / (np.concatenate([[0], words, pairs]) + PRIOR)).tobytes())
        self.fail = array("q", np.concatenate([np.zeros(1 + size, np.int64), 1 + grams.second]).tobytes())
        self.alone = array("d", np.log10(alone).tobytes())

    def read(self, words: list[int]) -> float:
        """The log10 probability of the words of one text, from its start mark to its end."""
        arcs, weight, target, back, fail, size = self.arcs, self.weight, self.target, self.back, self.fail, self.size
        state, total = 1 + words[0], 0.0
        for word in words[1:]:
            arc = arcs.get(state * size + word)
            while arc is None and state:
                total += back[state]
                state = fail[state]
                arc = arcs.get(state * size + word)
            if arc is None:
                total += self.alone[word]
                state = 1 + word
            else:
                total += weight[arc]
                state = target[arc]
        return total


def asked_counts(part: int, kind: str, keys: np.ndarray, bits: int, n: np.ndarray, shards: int) -> Iterator[tuple]:
    """A group's distinct n-grams for each shard that has any of them, so never more messages than n-grams."""
    order = np.argsort(keys)
    keys, n = keys[order], n[order]
    shard = (keys >> np.uint64(bits - 32)) * np.uint64(shards) >> np.uint64(32)
    edges = np.flatnonzero(np.diff(shard)) + 1
    for a, b in zip([0, *edges], [*edges, len(keys)]):
        if b > a:
            yield part, kind, int(shard[a]), packed_keys(keys[a:b]), packed(n[a:b])


def summed_counts(asked: pa.Table) -> pa.Table:
    """Answer every group that asked a shard with the sums over all groups, in the order that it asked."""
    keys = [unpacked_keys(x) for x in asked.column("keys").to_pylist()]
    n = np.concatenate([unpacked(x) for x in asked.column("n").to_pylist()])
    edges = np.cumsum([0, *map(len, keys)])
    number, distinct = pd.factorize(np.concatenate(keys))
    total = np.bincount(number, n, len(distinct)).astype(np.int64)
    n, rows = total[number], asked.num_rows
    return pa.table(
        {
            **{c: asked.column(c) for c in ("part", "kind", "shard")},
            "n": pa.array([packed(n[a:b]) for a, b in zip(edges[:-1], edges[1:])], pa.binary()),
            "learned": pa.array([int((total > 0).sum())] + [0] * (rows - 1), pa.int64()),
        }
    )


def score_texts(
    docs: DataFrame, held_out: Column, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row for each text with its log10 probability, learned from the rows that are not ``held_out``.

    Columns: the id, ``held_out``, ``n_tokens`` (the end included), ``n_known`` (tokens that occur in
    the training texts), ``train_tokens``, ``base_score`` (word by word, each count raised by a half)
    and ``score`` (each word after the two before it). Words are split at white space with A-Z lowered.
    Null and empty texts hold the end alone; a null ``held_out`` counts as false. Repeated rows each get
    a result, a null id stays null, other columns are ignored, and an empty table gives an empty one.
    """
    spark, path = docs.sparkSession, run_dir(docs.sparkSession, "language_model")
    kind = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(
        F.col(id_column).alias("id"),
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        F.col(text_column).alias("text"),
    )
    # Written, so that a repeated task finds the same groups.
    rows.mapInArrow(grouped_texts, GROUP.format(kind)).write.parquet(f"{path}/groups")
    groups = spark.read.parquet(f"{path}/groups")
    tokens = groups.agg(F.coalesce(F.sum("tokens"), F.lit(0))).first()[0]
    shards = tokens // SHARD_TOKENS + 1
    bits = min(max(int(2 * tokens).bit_length() + SPARE_BITS, 40), 64)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in batch.to_pylist():
                grams = Grams(group)
                words, longer = grams.counts()
                for row in (
                    *asked_counts(group["part"], "word", grams.hashes, 64, words, shards // 8 + 1),
                    *asked_counts(group["part"], "longer", grams.fingerprints(bits), bits, longer, shards),
                ):
                    yield pa.RecordBatch.from_arrays([pa.array([x]) for x in row], ["part", "kind", "shard", "keys", "n"])

    asked = groups.select("part", "held_out", "sizes", "words", "line").mapInArrow(ask, ASKED)
    asked.groupBy("kind", "shard").applyInArrow(summed_counts, ANSWER).write.parquet(f"{path}/answers")
    answers = spark.read.parquet(f"{path}/answers")
    distinct = answers.filter("kind = 'word'").agg(F.coalesce(F.sum("learned"), F.lit(0))).first()[0]
    total = groups.select(F.explode(F.arrays_zip("held_out", "sizes")).alias("t")).filter("NOT t.held_out")
    total = total.agg(F.coalesce(F.sum(F.col("t.sizes") + F.lit(1).cast("long")), F.lit(0))).first()[0]
    spread = total + 0.5 * (distinct + 1)

    def score(group: pa.Table, answers: pa.Table) -> pa.Table:
        ids = group.column("ids").combine_chunks().flatten()
        grams = Grams(group.drop_columns(["ids"]).to_pylist()[0])
        found = {"word": [], "longer": []}
        for row in answers.sort_by("shard").to_pylist():
            found[row["kind"]].append(unpacked(row["n"]))
        words, longer = np.zeros(len(grams.hashes)), np.zeros(len(grams.first) + len(grams.start))
        words[np.argsort(grams.hashes)] = np.concatenate(found["word"])
        longer[np.argsort(grams.fingerprints(bits))] = np.concatenate(found["longer"])
        alone = (words + 0.5) / spread
        model = Automaton(grams, words, longer, alone)
        said, owner, size = grams.line[grams.pairs + 1], grams.text[grams.pairs], len(grams.sizes)
        likely = [model.read(grams.line[end - n - 2 : end].tolist()) for end, n in zip(grams.ends, grams.sizes)]
        return pa.table(
            {
                id_column: ids,
                "held_out": pa.array(grams.held_out),
                "n_tokens": pa.array(grams.sizes + 1, pa.int64()),
                "n_known": pa.array(np.bincount(owner[words[said] > 0], minlength=size), pa.int64()),
                "train_tokens": pa.array([total] * size, pa.int64()),
                "base_score": pa.array(np.bincount(owner, np.log10(alone)[said], size)),
                "score": pa.array(likely, pa.float64()),
            }
        )

    return (
        groups.drop("tokens")
        .groupBy("part")
        .cogroup(answers.drop("learned").groupBy("part"))
        .applyInArrow(
            score,
            f"`{id_column}` {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
        )
    )
