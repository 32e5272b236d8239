"""Find licence statements by the rare words of known notices and where those words stand.

A notice is filed under its words of the highest inverse document frequency. Each such word in a text
votes for the place at which the notice would have to start; where enough votes meet, the notice's
mandatory key phrases decide.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddyline.llm.license_texts import NOTICES, PHRASES
from eddyline.llm.words import LOWER_ALNUM, Words, slices

SLACK = 6  # words that may be put into or left out of a notice between its rare words
ENOUGH = 0.6  # share of a notice's rare words that must be in place


def plain_words(text: str) -> list[str]:
    words = Words(pa.array([text]), LOWER_ALNUM)
    return words.distinct.take(pa.array(words.ids)).to_pylist()


class LicenseIndex:
    """The notices' words by number, and each notice's rare words with their positions."""

    def __init__(self, phrases: dict[str, str], notices: list[tuple[str, str, list[str]]]):
        self.notices = [(label, plain_words(text), [plain_words(k) for k in keys]) for label, text, keys in notices]
        self.phrases = [(plain_words(text), label) for text, label in phrases.items()]
        texts = [w for w, _ in self.phrases] + [w for _, w, _ in self.notices] + [k for *_, keys in self.notices for k in keys]
        self.words = sorted({w for text in texts for w in text})
        self.number = {w: i for i, w in enumerate(self.words)}
        self.rare: list[list[tuple[int, int]]] = []

    def file_under(self, idf: np.ndarray) -> None:
        """Keep for each notice the places of the third of its words (two at least) with the highest IDF."""
        for _, words, _ in self.notices:
            ranked = sorted(set(words), key=lambda w: (-idf[self.number[w]], w))
            kept = set(ranked[: max(2, len(ranked) // 3)])
            self.rare.append([(self.number[w], i) for i, w in enumerate(words) if w in kept])

    def terms(self, words: Words) -> np.ndarray:
        """The number of each word of the texts, -1 for words that no notice holds."""
        found = pc.index_in(words.distinct, pa.array(self.words)).fill_null(-1).to_numpy(zero_copy_only=False)
        return found[words.ids] if len(found) else np.zeros(0, np.int64)

    def places(self, phrase: list[str], terms: np.ndarray, text: np.ndarray) -> np.ndarray:
        """Where the phrase's words stand one after the other in one text."""
        at = np.flatnonzero(terms == self.number[phrase[0]])
        at = at[at + len(phrase) <= len(terms)]
        at = at[text[at] == text[at + len(phrase) - 1]]
        for step, word in enumerate(phrase[1:], 1):
            at = at[terms[at + step] == self.number[word]]
        return at

    def matches(self, notice: int, terms: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The texts that hold the notice, and the share of its rare words found in place."""
        _, words, keys = self.notices[notice]
        rare = self.rare[notice]
        at, start, which = [], [], []
        for i, (number, place) in enumerate(rare):
            here = np.flatnonzero(terms == number)
            at.append(here)
            start.append(here - place)
            which.append(np.full(len(here), i))
        at, start, which = np.concatenate(at), np.concatenate(start), np.concatenate(which)
        order = np.lexsort([start, text[at]])
        start, which, text_at = start[order], which[order], text[at][order]
        # Each vote opens a span of SLACK places; distinct rare words that vote inside it count.
        span = text_at.astype(np.int64) * (len(terms) + 2 * len(words) + 2 * SLACK + 2) + start
        last = np.searchsorted(span, span + SLACK, side="right")
        many = np.flatnonzero(last - np.arange(len(span)) >= math.ceil(ENOUGH * len(rare)))
        share = np.array([len(set(which[i : last[i]].tolist())) / len(rare) for i in many.tolist()])
        good = share >= ENOUGH if len(many) else np.zeros(0, bool)
        many, share = many[good], share[good]
        for key in keys:
            where = self.places(key, terms, text)
            own = np.searchsorted(text, text_at[many])  # the first word of the notice's text
            low = np.searchsorted(where, np.maximum(start[many] - SLACK, own))
            inside = low < len(where)
            inside[inside] = where[low[inside]] <= start[many][inside] + len(words) + SLACK
            inside[inside] &= text[where[low[inside]]] == text_at[many][inside]
            many, share = many[inside], share[inside]
        return text_at[many], share


def scan_licenses(
    docs: DataFrame,
    phrases: dict[str, str] = PHRASES,
    notices: list[tuple[str, str, list[str]]] = NOTICES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row for each text: its id, ``n_words``, the places of the phrases (``n_base``, their
    smallest and largest start ``first_word`` and ``last_word``, null without any), ``base_labels`` by
    phrase, ``labels`` by phrase or notice, and ``score``, the best share of a notice's rare words.

    Labels are sorted and joined by commas, "" without any. Document frequencies are counted over all
    texts. Null and empty texts have no words. Rows are independent: repeated rows each get a result,
    a null id stays null, other columns are ignored, and an empty table gives an empty one.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    index = LicenseIndex(phrases, notices)
    size = len(index.words)

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, texts = np.zeros(size, np.int64), 0
        for batch in batches:
            for part in slices(batch, "text"):
                words = Words(part.column("text"), LOWER_ALNUM)
                terms = index.terms(words)
                here = terms >= 0
                pairs = np.unique(words.text_of()[here] * size + terms[here])
                held += np.bincount(pairs % size, minlength=size)
                texts += part.num_rows
        yield pa.RecordBatch.from_arrays([pa.array(range(-1, size)), pa.array([texts, *held])], ["word", "n"])

    counts = np.zeros(size + 1)
    for row in rows.select("text").mapInArrow(frequencies, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect():
        counts[row["word"] + 1] = row["n"]  # one row for each notice word
    index.file_under(np.log((1 + counts[0]) / (1 + counts[1:])))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield scanned(part, index)

    kind = docs.schema[id_column].dataType.simpleString()
    return rows.mapInArrow(
        scan,
        "id " + kind + ", n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double",
    ).withColumnRenamed("id", id_column)


def scanned(part: pa.RecordBatch, index: LicenseIndex) -> pa.RecordBatch:
    n = part.num_rows
    words = Words(part.column("text"), LOWER_ALNUM)
    terms, text = index.terms(words), words.text_of()
    base: dict[int, set[str]] = {}
    extra: dict[int, set[str]] = {}
    count, first, last = np.zeros(n, np.int64), np.full(n, np.iinfo(np.int64).max), np.full(n, -1)
    for phrase, label in index.phrases:
        at = index.places(phrase, terms, text)
        where = text[at]
        count += np.bincount(where, minlength=n)
        np.minimum.at(first, where, at - words.starts[where])
        np.maximum.at(last, where, at - words.starts[where])
        for t in np.unique(where).tolist():
            base.setdefault(t, set()).add(label)
    score = np.zeros(n)
    for notice, (label, *_) in enumerate(index.notices):
        where, share = index.matches(notice, terms, text)
        np.maximum.at(score, where, share)
        for t in np.unique(where).tolist():
            extra.setdefault(t, set()).add(label)
    none = count == 0
    return pa.RecordBatch.from_arrays(
        [
            part.column("id"),
            pa.array(words.counts, pa.int64()),
            pa.array(count),
            pa.array(first, pa.int64(), mask=none),
            pa.array(last, pa.int64(), mask=none),
            pa.array([",".join(sorted(base.get(t, ()))) for t in range(n)], pa.string()),
            pa.array([",".join(sorted(base.get(t, set()) | extra.get(t, set()))) for t in range(n)], pa.string()),
            pa.array(score),
        ],
        ["id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"],
    )
