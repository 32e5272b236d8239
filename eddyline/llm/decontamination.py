"""Find benchmark passages in training documents with a positional inverted index.

Each run of ``window`` benchmark words is looked up by its rarest word. The index holds the postings
of those words only: the document, the position, and the benchmark passages that expect the word
there. Laying passage and document over each other at a posting gives the exact phrase matches, and
postings of one item that agree on its position without an exact match are proximity matches.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eddyline.llm.columns import words_of

BLOCK_WORDS = 500_000  # benchmark words whose index entries are broadcast at once
PIECE_WORDS = 128  # a document's postings carry the words of such a piece, not the whole text
END = ""  # a mark that every document has once, so that all give a row


def window_words(items: DataFrame, window: int) -> DataFrame:
    """Every word of every window: the item, the window's number, the word and its position."""
    size = F.least(F.lit(window), F.size("item_words"))
    return (
        items.filter(F.size("item_words") > 0)
        .withColumn("at", F.explode(F.sequence(F.lit(0), F.size("item_words") - size)))
        .select("*", F.posexplode(F.slice("item_words", F.col("at") + 1, size)).alias("step", "term"))
        .withColumn("place", F.col("at") + F.col("step"))
    )


def index_entries(docs: DataFrame, items: DataFrame, window: int) -> DataFrame:
    """For the rarest word of each window: the item and the words around it that windows reach.

    Words that no document holds have no postings and are passed over."""
    parts = window_words(items, window)
    terms = parts.select("term").distinct()
    counts = (
        docs.select(F.explode("words").alias("term")).join(F.broadcast(terms), "term").groupBy("term").count()
    )
    rarest = Window.partitionBy("item_key", "at").orderBy("count", "term", "place")
    first = F.greatest(F.col("place") - (window - 1), F.lit(0))
    return (
        parts.join(F.broadcast(counts), "term")  # left to itself, Spark may broadcast the windows' words instead
        .withColumn("rank", F.row_number().over(rarest))
        .filter("rank = 1")
        .dropDuplicates(["item_key", "place"])
        .select(
            "term",
            "item_id",
            "place",
            (F.col("place") - first).alias("before"),
            F.slice("item_words", first + 1, F.col("place") - first + window).alias("passage"),
            F.least(F.lit(window), F.size("item_words")).alias("size"),
        )
    )


def pieces(docs: DataFrame, window: int) -> DataFrame:
    """The documents cut into pieces of consecutive words (``own``, the first at ``start``). ``around`` holds
    them with the words next to them that a window may reach, the first at ``base``."""
    margin = window - 1
    start = F.sequence(F.lit(0), F.size("words"), F.lit(PIECE_WORDS))

    def piece(at: Column) -> Column:
        base = F.greatest(at - margin, F.lit(0))
        return F.struct(
            at.alias("start"),
            base.alias("base"),
            F.slice("words", at + 1, PIECE_WORDS).alias("own"),
            F.slice("words", base + 1, at - base + (PIECE_WORDS + margin)).alias("around"),
        )

    return docs.select("id", "copy", F.size("words").alias("length"), F.inline(F.transform(start, piece)))


def postings(docs: DataFrame, entries: DataFrame, window: int) -> DataFrame:
    """The index joined with what it is asked: for each posting the document words (``hits``) that
    lie in an exact match around it. One posting of the end mark carries the document's length."""
    marks = F.struct(F.lit(END).alias("term"), *(F.lit(None).alias(c) for c in entries.columns[1:]))
    mark = docs.sparkSession.range(1).select(F.inline(F.array(marks)))
    terms = F.when(F.col("start") == 0, F.concat("own", F.array(F.lit(END)))).otherwise(F.col("own"))
    spots = pieces(docs, window).select("id", "copy", "length", "start", "base", "around", F.posexplode(terms).alias("at", "term"))
    spots = spots.withColumn("position", F.col("start") + F.col("at"))
    found = spots.join(F.broadcast(entries.unionByName(mark)), "term")
    begin, last = F.greatest(F.col("before") - F.col("position"), F.lit(0)), F.size("passage") - F.col("size")
    starts = F.when(begin <= last, F.sequence(begin, last)).otherwise(F.array().cast("array<int>"))
    origin = F.col("position") - F.col("before")
    exact = F.filter(
        starts,
        lambda s: F.slice("around", origin + s - F.col("base") + 1, F.col("size")) == F.slice("passage", s + 1, F.col("size")),
    )
    covered = F.flatten(F.transform(exact, lambda s: F.sequence(origin + s, origin + s + F.col("size") - 1)))
    return found.select(
        "id",
        "copy",
        "item_id",
        F.when(F.col("term") == END, F.col("length")).alias("n_words"),
        "place",
        (F.col("position") - F.col("place")).alias("shift"),
        F.array_distinct(covered).alias("hits"),
    )


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    slack: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_text_column: str = "text",
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """One row for each document: its id, ``n_words``, ``n_hit`` (words inside exact matches),
    ``items`` (sorted ids, as strings, of the items with exact matches) and ``near_items`` (those of
    which three index words or more, but no whole window, lie in place to within ``slack`` words).

    An item shorter than ``window`` is one window; items without words match nothing. Null and empty
    texts have no words. Rows equal in id and text give one row, rows that share an id only one each,
    and a null id is kept. Matches of items without an id count as hits and are not listed. Other
    columns are ignored, and empty tables are allowed. A benchmark of more than ``block_words`` words
    is looked up in blocks, each by a pass over the documents.
    """
    text = F.col(text_column)
    words = F.explode(F.array(words_of(text)))  # as a row of its own, so that Spark splits each text once
    docs = docs.select(F.col(id_column).alias("id"), F.xxhash64(text).alias("copy"), words.alias("words"))
    items = benchmark.select(
        F.col(item_id_column).cast("string").alias("item_id"), words_of(F.col(item_text_column)).alias("item_words")
    ).distinct()
    items = items.withColumn("item_key", F.xxhash64("item_id", "item_words"))
    total = items.agg(F.sum(F.size("item_words"))).first()[0] or 0
    blocks = -(-total // block_words) or 1
    found = reduce(
        DataFrame.unionByName,
        (
            postings(docs, index_entries(docs, items.filter(F.pmod("item_key", F.lit(blocks)) == b), window), window)
            for b in range(blocks)
        ),
    )
    shifts = F.array_sort(F.collect_set(F.struct("shift", "place")))
    # Sorted by shift, three lie close together where one and the next but one do.
    spans = F.transform("shifts", lambda a, i: F.get("shifts", i + 2)["shift"] - a["shift"])
    aligned = F.coalesce(F.exists(spans, lambda span: span <= slack), F.lit(False))
    by_item = found.groupBy("id", "copy", "item_id").agg(
        F.max("n_words").alias("n_words"),
        F.array_distinct(F.flatten(F.collect_list("hits"))).alias("hits"),
        shifts.alias("shifts"),
    )
    exact = F.size("hits") > 0
    return (
        by_item.groupBy("id", "copy")
        .agg(
            F.max("n_words").cast("long").alias("n_words"),
            F.size(F.array_distinct(F.flatten(F.collect_list("hits")))).cast("long").alias("n_hit"),
            F.sort_array(F.collect_set(F.when(exact, F.col("item_id")))).alias("items"),
            F.sort_array(F.collect_set(F.when(~exact & aligned, F.col("item_id")))).alias("near_items"),
        )
        .drop("copy")
        .withColumnRenamed("id", id_column)
    )
