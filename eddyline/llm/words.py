"""Words of whole Arrow string columns, for operators that work on batches inside tasks.

A batch is cut into slices of bounded size, each slice is split into words at once, and every
distinct word is kept once with the positions that hold it. Work that depends on a word alone
(hashing, tokenizing) is then done once for each distinct word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 16 << 20


def byte_table(keep: str, lower: bool) -> np.ndarray:
    """A 256-entry byte map: ASCII bytes outside ``keep`` become spaces; A-Z may be lowered."""
    table = np.arange(256, dtype=np.uint8)
    if keep:
        kept = np.zeros(256, bool)
        kept[128:] = True
        kept[[ord(c) for c in keep]] = True
        table[~kept] = 32
    if lower:
        letters = np.arange(ord("A"), ord("Z") + 1)
        table[letters] = letters + 32
    return table


LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
DIGITS = "0123456789"
LOWER = byte_table("", lower=True)
# ASCII letters, digits and everything beyond ASCII make words; the rest separates them.
LOWER_ALNUM = byte_table(LETTERS + DIGITS, lower=True)


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in consecutive row ranges of about ``limit`` text bytes; one row is never cut."""
    sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // limit
    edges = np.flatnonzero(np.diff(part)) + 1
    for start, end in zip([0, *edges], [*edges, batch.num_rows]):
        if end > start:
            yield batch.slice(start, end - start)


def utf8(texts: pa.Array) -> pa.StringArray:
    """The texts as a plain string array without nulls or a slice offset."""
    texts = texts.cast(pa.string()).fill_null("")
    return pa.concat_arrays([texts, pa.array([""], pa.string())]).slice(0, len(texts))


def mapped(texts: pa.StringArray, table: np.ndarray) -> pa.StringArray:
    """Every byte of the texts replaced through a 256-entry table."""
    _, offsets, data = utf8(texts).buffers()
    if data is None:
        return texts
    return pa.StringArray.from_buffers(len(texts), offsets, pa.py_buffer(table[np.frombuffer(data, np.uint8)]))


class Words:
    """The words of a string array: ``ids`` (one for each word, in order) into ``distinct``, and
    ``starts`` (the first word of each text, with the total at the end)."""

    def __init__(self, texts: pa.Array, table: np.ndarray | None = None):
        texts = utf8(texts) if table is None else mapped(utf8(texts), table)
        lists = pc.ascii_split_whitespace(texts)
        values = lists.flatten()
        real = pc.greater(pc.binary_length(values), 0)
        counted = np.concatenate([[0], np.cumsum(real.to_numpy(zero_copy_only=False), dtype=np.int64)])
        offsets = lists.offsets.to_numpy().astype(np.int64)
        self.starts = counted[offsets - offsets[0]]
        coded = values.filter(real).dictionary_encode()
        self.ids = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        self.distinct = coded.dictionary

    def __len__(self) -> int:
        return len(self.starts) - 1

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.starts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash for each distinct word, the same in every task."""
        return word_hashes(self.distinct)

    def text_of(self) -> np.ndarray:
        """The index of its text for each word."""
        return np.repeat(np.arange(len(self)), self.counts)


def word_hashes(words: pa.Array) -> np.ndarray:
    if len(words) == 0:
        return np.zeros(0, np.uint64)
    return pd.util.hash_array(words.to_numpy(zero_copy_only=False).astype(object), categorize=False)


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in order. Sorting takes a fraction of the time that np.unique's hash table does."""
    values = np.sort(values)
    return values[np.diff(values, prepend=~values[:1]) != 0]


def run_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` consecutive 64-bit values."""
    if len(values) < length:
        return np.zeros(0, np.uint64)
    out = np.zeros(len(values) - length + 1, np.uint64)
    for i in range(length):
        out = mixed(out * np.uint64(0x9E3779B97F4A7C15) + values[i : i + len(out)])
    return out


class Memo:
    """Results of a function of one word, remembered across the batches of a worker process.

    At most ``limit`` results are kept; a full store starts anew, which costs time and nothing else.
    """

    def __init__(self, compute: Callable[[list[str]], list], limit: int = 1_000_000):
        self.compute, self.limit, self.known = compute, limit, {}

    def __call__(self, words: list[str]) -> list:
        known = self.known
        missing = [w for w in words if w not in known]
        if missing:
            fresh = dict(zip(missing, self.compute(missing)))
            if len(known) + len(fresh) > self.limit:
                found = {w: known[w] for w in words if w in known}
                self.known = dict(list(fresh.items())[: self.limit])
                return [fresh[w] if w in fresh else found[w] for w in words]
            known.update(fresh)
        return [known[w] for w in words]
