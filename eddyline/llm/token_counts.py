"""Count the tokens of texts under a byte-pair vocabulary without producing the tokens."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from eddyline.llm.words import Memo, slices, utf8

SPACE = "▁"  # how the vocabulary writes a space


class PieceCounter:
    """Byte-pair merging over a linked list of symbols, driven by a heap of adjacent pairs.

    Pieces are merged in the order of their rank (ties: leftmost first). A text has as many tokens
    as it has initial symbols less the merges done; a character outside the vocabulary stays alone
    and counts as its UTF-8 bytes.
    """

    def __init__(self, model_file: str):
        model = SentencePieceProcessor(model_file=model_file)
        pieces = range(model.get_piece_size())
        mergeable = [i for i in pieces if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        self.rank = {model.id_to_piece(i): int(-model.get_score(i)) for i in mergeable}

    def count(self, text: str) -> int:
        """Tokens of a text whose spaces are already written as the vocabulary writes them."""
        rank = self.rank.get
        n = len(text)
        symbols = list(text)
        heap = [(r, i, pair) for i, pair in enumerate(map(add, text, text[1:])) if (r := rank(pair)) is not None]
        heapify(heap)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        left = n
        while heap:
            _, i, pair = heappop(heap)
            j = after[i]
            # A stale entry names a pair of which one side has been merged since.
            if j == n or symbols[i] + symbols[j] != pair or not symbols[i]:
                continue
            symbols[i], symbols[j] = pair, ""
            left -= 1
            k = after[i] = after[j]
            if k < n:
                before[k] = i
                joined = pair + symbols[k]
                if (r := rank(joined)) is not None:
                    heappush(heap, (r, i, joined))
            h = before[i]
            if h >= 0:
                joined = symbols[h] + pair
                if (r := rank(joined)) is not None:
                    heappush(heap, (r, h, joined))
        if left and not (text.isascii() and text.isprintable()):
            left += sum(len(s.encode()) - 1 for s in symbols if s and s not in self.rank)
        return left

    def count_words(self, words: list[str]) -> list[int]:
        """Tokens of each word after one space. No piece crosses a line break, so lines are counted
        apart, each break being one token."""
        out = []
        for word in words:
            first, *rest = (SPACE + word).split("\n")
            out.append(self.count(first) + sum(1 + self.count(x) for x in rest))
        return out


@lru_cache(maxsize=2)
def word_memo(model_file: str) -> Memo:
    return Memo(PieceCounter(model_file).count_words)


def count_texts(texts: pa.Array, memo: Memo) -> np.ndarray:
    """Tokens of each text. A piece never holds a space behind another character, so the text
    falls apart into words with the spaces before them, and distinct words are counted once."""
    texts = pc.replace_substring(utf8(texts), SPACE, " ")  # both are written alike
    lists = pc.split_pattern(texts, " ")
    coded = lists.flatten().dictionary_encode()
    ids = coded.indices.to_numpy(zero_copy_only=False)
    words = coded.dictionary.to_pylist()
    sizes = np.array(memo(words), np.int64)[ids] if words else np.zeros(0, np.int64)
    offsets = lists.offsets.to_numpy().astype(np.int64)
    # A run of empty words and the word after it are one unit: several spaces, then the word.
    empty = np.array([not w for w in words], bool)[ids] if words else np.zeros(0, bool)
    if empty.any():
        last = np.zeros(len(ids), bool)
        last[offsets[1:] - 1] = True
        open_before = np.concatenate([[False], (empty & ~last)[:-1]])
        starts = np.flatnonzero(empty & ~open_before)
        ends = np.flatnonzero((~empty | last) & (open_before | empty))
        units = [SPACE * int(e - s) + words[ids[e]] for s, e in zip(starts, ends)]
        for (s, e), n in zip(zip(starts, ends), memo(units)):
            sizes[s : e + 1] = 0
            sizes[e] = n
    totals = np.concatenate([[0], np.cumsum(sizes)])
    counts = totals[offsets[1:]] - totals[offsets[:-1]]
    return np.where(pc.binary_length(texts).to_numpy(zero_copy_only=False) > 0, counts, 0)


def count_tokens(
    docs: DataFrame, model_file: str, limit: int = 4096, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """For each row its id, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit``).

    Rows are independent: repeated rows each get a result, a null or empty text has no bytes and no
    tokens, a null id stays null, other columns are ignored, and an empty table gives an empty one.
    The model file is sent to the executors by Spark.
    """
    docs.sparkSession.sparkContext.addFile(model_file)
    name = os.path.basename(model_file)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = word_memo(SparkFiles.get(name))
        for batch in batches:
            for part in slices(batch, "text"):
                n = count_texts(part.column("text"), memo)
                size = pc.binary_length(part.column("text")).fill_null(0).cast(pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), size, pa.array(n, pa.int64()), pa.array(n > limit)],
                    [id_column, "n_bytes", "n_tokens", "over_limit"],
                )

    kind = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(counted, f"`{id_column}` {kind}, n_bytes long, n_tokens long, over_limit boolean")
