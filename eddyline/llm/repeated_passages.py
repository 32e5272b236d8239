"""Remove passages that an earlier document, or an earlier place, already holds word for word.

Every run of ``k`` words is a window. Consecutive windows that share their minimiser (the smallest
hash among the short word runs inside) travel together as one packed string to the bucket of that
minimiser, so a text is sent about three times instead of ``k`` times. Equal windows have equal
minimisers and meet in one bucket, where sorting finds all but the first of each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddyline.llm.words import Words, mixed, slices

PLACE = [("id", "<i8"), ("copy", "<i4"), ("start", "<i8"), ("end", "<i8")]
SLICE_BYTES = 6 << 20  # text whose windows are held at once
NO_ID = np.iinfo(np.int64).max  # rows without an id count as the last document


def joined_hashes(left: np.ndarray, right: np.ndarray, step: int) -> np.ndarray:
    """Hashes of runs that consist of one of ``left`` and, ``step`` words on, one of ``right``."""
    n = min(len(left), len(right) - step)
    return mixed(left[: max(n, 0)] * np.uint64(0x9E3779B97F4A7C15) + right[step : step + max(n, 0)])


class Windows:
    """All windows of ``k`` words inside the texts of a slice, in text order."""

    SHORT = 4  # words in the runs that minimisers are chosen from

    def __init__(self, words: Words, k: int):
        self.words, self.k = words, k
        runs = {1: words.hashes()[words.ids]}
        size = 1
        while size * 2 <= k:
            runs[size * 2] = joined_hashes(runs[size], runs[size], size)
            size *= 2
        whole, length = runs[size], size
        for part in sorted((s for s in runs if s < size and (k - size) & s), reverse=True):
            whole = joined_hashes(whole, runs[part], length)
            length += part
        ends = np.repeat(words.starts[1:], words.counts)
        self.at = np.flatnonzero(np.arange(len(whole)) + k <= ends[: len(whole)])
        self.hashes = whole[self.at]
        self.short = runs[min(self.SHORT, size)]

    def minimisers(self) -> np.ndarray:
        span = self.k - min(self.SHORT, self.k) + 1
        low, width = self.short, 1
        while width < span:
            step = min(width, span - width)
            low = np.minimum(low[: len(low) - step], low[step:])
            width += step
        return low[self.at]

    def repeats(self, document: np.ndarray, start: np.ndarray) -> np.ndarray:
        """For each window whether an equal one comes before it at another place. ``document`` and
        ``start`` say for each text which document it is from and at which word it starts there."""
        text = np.searchsorted(self.words.starts, self.at, side="right") - 1
        place = np.stack([document[text], start[text] + self.at - self.words.starts[text]])
        order = np.argsort(self.hashes, kind="stable")
        ordered = self.hashes[order]
        same = np.flatnonzero(ordered[1:] == ordered[:-1]) + 1
        out = np.zeros(len(order), bool)
        if len(same):
            opens = np.concatenate([[True], ordered[1:] != ordered[:-1]])
            first = order[np.maximum.accumulate(np.where(opens, np.arange(len(order)), 0))[same]]
            again = order[same]
            ids, a, b = self.words.ids, self.at[first], self.at[again]
            equal = np.ones(len(same), bool)
            for i in range(self.k):
                equal &= ids[a + i] == ids[b + i]
            out[again] = equal & (place[:, first] != place[:, again]).any(axis=0)
            if not equal.all():  # different windows with one hash: compare the words themselves
                clash = np.flatnonzero(np.isin(self.hashes, self.hashes[again[~equal]]))
                seen: dict[tuple, tuple] = {}
                for w in clash:
                    here = tuple(place[:, w])
                    out[w] = seen.setdefault(tuple(ids[self.at[w] : self.at[w] + self.k]), here) != here
        return out

    def covered(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The maximal word ranges that the chosen windows cover; none reaches into another text."""
        begin = self.at[chosen]
        change = np.bincount(begin, minlength=len(self.words.ids) + 1) - np.bincount(
            begin + self.k, minlength=len(self.words.ids) + 1
        )
        inside = np.cumsum(change) > 0
        opens = inside & ~np.concatenate([[False], inside[:-1]])
        text_start = self.words.starts[:-1][self.words.counts > 0]
        opens[text_start] |= inside[text_start]
        starts = np.flatnonzero(opens)
        closes = np.flatnonzero(~inside)
        ends = closes[np.searchsorted(closes, starts)]
        return starts, np.minimum(ends, np.append(starts[1:], len(inside)))


def document_numbers(ids: np.ndarray, copies: np.ndarray) -> np.ndarray:
    """Numbers for ordered rows that change where the document does."""
    return np.cumsum((np.diff(ids, prepend=ids[:1]) != 0) | (np.diff(copies, prepend=copies[:1]) != 0))


def places(ids: np.ndarray, copies: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> bytes:
    out = np.empty(len(ids), PLACE)
    out["id"], out["copy"], out["start"], out["end"] = ids, copies, starts, ends
    return out.tobytes()


def pack(ids: np.ndarray, copies: np.ndarray, starts: np.ndarray, texts: list[bytes]) -> bytes:
    """Strings of words with the document and word position that each one starts at."""
    parts = [np.diff(ids, prepend=0).astype("<i8"), copies.astype("<i4"), starts.astype("<i4")]
    head = np.array([len(texts)], "<i8").tobytes()
    return zstandard.compress(head + b"".join(p.tobytes() for p in parts) + b"\n".join(texts), 5)


def unpack(packed: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[bytes]]:
    data = zstandard.decompress(packed)
    n = int(np.frombuffer(data, "<i8", 1)[0])
    ids = np.cumsum(np.frombuffer(data, "<i8", n, 8))
    copies = np.frombuffer(data, "<i4", n, 8 + 8 * n)
    starts = np.frombuffer(data, "<i4", n, 8 + 12 * n)
    return ids, copies, starts, data[8 + 16 * n :].split(b"\n")


def spread(rows: pa.RecordBatch, k: int, buckets: int) -> Iterator[tuple[int, bytes, bytes]]:
    """Per bucket the packed strings of the slice's windows. A window that repeats inside the slice
    is known to be removed and does not travel, so a passage that fills the corpus sends one copy
    for each slice."""
    ids = rows.column("id").fill_null(NO_ID).to_numpy()
    copies = rows.column("copy").to_numpy()
    order = np.lexsort([copies, ids])
    ids, copies = ids[order], copies[order]
    words = Words(rows.column("text").take(pa.array(order)))
    windows = Windows(words, k)
    if not len(windows.at):
        return
    text_of = words.text_of()
    again = windows.repeats(document_numbers(ids, copies), np.zeros(len(ids), np.int64))
    begin, end = windows.covered(again)
    doc = text_of[begin]
    local = places(ids[doc], copies[doc], begin - words.starts[doc], end - words.starts[doc])

    at, low = windows.at[~again], windows.minimisers()[~again]
    doc = text_of[at]
    new = np.ones(len(at), bool)
    new[1:] = (low[1:] != low[:-1]) | (at[1:] != at[:-1] + 1) | (doc[1:] != doc[:-1])
    opens = np.flatnonzero(new)
    first, last = at[opens], at[np.append(opens[1:], len(at)) - 1] + k
    doc, bucket = doc[opens], (low[opens] % np.uint64(buckets)).astype(np.int64)

    sizes = pc.binary_length(words.distinct).to_numpy(zero_copy_only=False).astype(np.int64)[words.ids]
    offsets = np.concatenate([[0], np.cumsum(sizes + 1)])
    every = words.distinct.take(pa.array(words.ids))
    line = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(every)], pa.int32()), every), " ")[0]
    text = line.as_buffer().to_pybytes()

    by_bucket = np.argsort(bucket, kind="stable")
    bounds = np.searchsorted(bucket[by_bucket], np.arange(buckets + 1))
    a, b = offsets[first].tolist(), (offsets[last] - 1).tolist()
    for i in range(buckets):
        mine = by_bucket[bounds[i] : bounds[i + 1]]
        if len(mine) or local:
            strings = [text[a[j] : b[j]] for j in mine.tolist()]
            d = doc[mine]
            yield i, pack(ids[d], copies[d], first[mine] - words.starts[d], strings), local
            local = b""


def repeated_places(rows: pa.Table, k: int) -> pa.Table:
    """The word ranges of a bucket's documents that repeat an earlier window."""
    found = [np.frombuffer(x, PLACE) for x in rows.column("known").to_pylist()]
    sent = [unpack(x) for x in rows.column("packed").to_pylist()]
    ids, copies, starts = (np.concatenate([s[i] for s in sent]) for i in range(3))
    texts = np.array([t for s in sent for t in s[3] if t], object)
    order = np.lexsort([starts, copies, ids])
    if len(order):
        words = Words(pa.array(texts[order], pa.binary()).cast(pa.string()))
        windows = Windows(words, k)
        again = windows.repeats(document_numbers(ids[order], copies[order]), starts[order])
        begin, end = windows.covered(again)
        text = np.searchsorted(words.starts, begin, side="right") - 1
        row, shift = order[text], words.starts[text]
        found.append(
            np.frombuffer(places(ids[row], copies[row], starts[row] + begin - shift, starts[row] + end - shift), PLACE)
        )
    out = np.concatenate(found)
    return pa.table({name: pa.array(np.ascontiguousarray(out[name])) for name, _ in PLACE})


def kept_text(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Each text's word count, removed words, and remaining words joined by one space."""
    words = Words(rows.column("text"))
    ranges = rows.column("ranges")
    flat, held = ranges.flatten(), pc.list_value_length(ranges).fill_null(0).to_numpy(zero_copy_only=False)
    base = np.repeat(words.starts[:-1], held)
    n = len(words.ids) + 1
    opens = np.bincount(flat.field("start").to_numpy() + base, minlength=n)
    change = opens - np.bincount(flat.field("end").to_numpy() + base, minlength=n)
    keep = np.cumsum(change)[:-1] == 0
    before = np.concatenate([[0], np.cumsum(keep)])
    kept = before[words.starts]
    values = words.distinct.take(pa.array(words.ids[keep]))
    joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(kept, pa.int32()), values), " ")
    return words.counts, words.counts - np.diff(kept), joined


def remove_repeated_passages(
    docs: DataFrame,
    k: int = 20,
    id_column: str = "doc_id",
    text_column: str = "text",
    buckets: int | None = None,
    carried: tuple[str, ...] = (),
    respace: bool = True,
) -> DataFrame:
    """One row for each input row: its id, the ``carried`` columns, ``n_words``, ``n_removed`` and the
    remaining ``text``, its words joined by one space. Without ``respace``, texts that lose nothing
    stay as they are.

    A word goes when a window of ``k`` words around it starts earlier elsewhere: in a document with a
    smaller id, or before in the same one. Windows are judged on the input. Ids are whole numbers.
    Rows equal in id and text are one document and never remove each other's words; rows that share
    an id only are ordered by a hash of their texts. A null id counts as the largest. Null and empty
    texts have no words, other columns are ignored, and an empty table gives an empty one.
    ``buckets`` (default: four for each shuffle partition) sets how much one task holds at a time.
    """
    buckets = buckets or 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    kind = docs.schema[id_column].dataType
    rows = docs.select(
        F.col(id_column).cast("long").alias("id"),
        F.hash(text_column).alias("copy"),
        F.col(text_column).alias("text"),
        *([F.struct(*carried).alias("rest")] if carried else []),
    )

    def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                if out := list(spread(part, k, buckets)):
                    columns = zip(*out)
                    kinds = (pa.int32(), pa.binary(), pa.binary())
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], ["bucket", "packed", "known"])

    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                n_words, n_removed, text = kept_text(part)
                if not respace:
                    text = pc.if_else(pa.array(n_removed == 0), part.column("text"), text)
                rest = [c for c in part.schema.names if c == "rest"]
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), *map(part.column, rest), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), text],
                    ["id", *rest, "n_words", "n_removed", "text"],
                )

    ranges = (
        rows.drop("rest").mapInArrow(sent, "bucket int, packed binary, known binary")
        .groupBy("bucket")
        .applyInArrow(lambda t: repeated_places(t, k), "id long, copy int, start long, end long")
        .groupBy(F.col("id").alias("range_id"), F.col("copy").alias("range_copy"))
        .agg(F.collect_list(F.struct("start", "end")).alias("ranges"))
    )
    same = (F.coalesce("id", F.lit(int(NO_ID))) == F.col("range_id")) & (F.col("copy") == F.col("range_copy"))
    kinds = "id long, " + (f"rest {rows.schema['rest'].dataType.simpleString()}, " if carried else "")
    return (
        rows.join(ranges, same, "left")
        .drop("copy", "range_id", "range_copy")
        .mapInArrow(cleaned, kinds + "n_words long, n_removed long, text string")
        .select(F.col("id").cast(kind).alias(id_column), *(f"rest.{c}" for c in carried), "n_words", "n_removed", "text")
    )
