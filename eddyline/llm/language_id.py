"""Decide each document's language by fusing what its text, markup and address say.

The text gives a likelihood for each language (hashed byte trigrams). How far declared languages are
to be believed is counted over the corpus, and so is the mix of languages by host: each host's mix is
smoothed towards that of its domain, then its address suffix, then the whole corpus, so that a host
with few pages follows the levels above it. Bayes' rule joins the evidence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eddyline.llm.words import LETTERS, byte_table, mapped, slices, utf8
from eddyline.session import run_dir

CELLS = 1 << 16
LETTERS_ONLY = byte_table(LETTERS, lower=True)
SLICE_BYTES = 2 << 20  # of text at a time; trigrams take some thirty times as much memory
SMOOTHING = 20.0  # documents that a level above weighs against those of the level itself


def trigram_cells(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashed cell of every byte trigram with a letter in the middle, and its text."""
    texts = mapped(utf8(texts), LETTERS_ONLY)
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int32)[: len(texts) + 1].astype(np.int64)
    codes = np.frombuffer(data, np.uint8)[: ends[-1]].astype(np.uint32) if data else np.zeros(0, np.uint32)
    if len(codes) < 3:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    cells = ((codes[:-2] * 961 + codes[1:-1]) * 961 + codes[2:]) * np.uint32(2654435769) >> np.uint32(16)
    text = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(ends))
    real = (codes[1:-1] != 32) & (text[:-2] == text[2:])
    return cells[real], text[:-2][real]


def language_tables(docs: DataFrame, label: str, languages: list[str], sample_rows: int) -> np.ndarray:
    """Log-likelihood of each trigram cell by language against an even spread, learned from about
    ``sample_rows`` labelled documents that a hash of the id picks."""
    labelled = docs.filter(F.col(label).isin(*languages))
    share = min(1.0, sample_rows / max(labelled.count(), 1))
    picked = labelled.filter(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(share * 1_000_000))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(languages), CELLS), np.int64)
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                cells, text = trigram_cells(part.column("text"))
                label_of = pc.index_in(part.column(label), pa.array(languages)).to_numpy(zero_copy_only=False)
                np.add.at(totals, (label_of[text].astype(np.int64), cells), 1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(len(languages)), pa.int32()), pa.array([t.tobytes() for t in totals])], ["language", "counts"]
        )

    def add(rows: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(c, np.int64) for c in rows.column("counts").to_pylist())
        return pa.table({"language": rows.column("language")[:1], "counts": pa.array([zstandard.compress(total.tobytes(), 1)])})

    schema = "language int, counts binary"
    table = np.zeros((len(languages), CELLS))
    for row in picked.select("text", label).mapInArrow(count, schema).groupBy("language").applyInArrow(add, schema).collect():
        table[row["language"]] = np.frombuffer(zstandard.decompress(row["counts"]), np.int64)  # one row a language
    spread = (table + 0.5) / (table + 0.5).sum(axis=1, keepdims=True)
    return np.log(spread * CELLS).astype(np.float32)


def text_evidence(docs: DataFrame, tables: np.ndarray) -> DataFrame:
    """Adds ``fit`` (mean log-likelihood by language) and ``trigrams`` in place of the text."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                cells, text = trigram_cells(part.column("text"))
                n = np.bincount(text, minlength=part.num_rows)
                fit = [np.bincount(text, t[cells], part.num_rows) / np.maximum(n, 1) for t in tables]
                flat = pa.array(np.stack(fit, axis=1).ravel(), pa.float64())
                lists = pa.ListArray.from_arrays(pa.array(np.arange(part.num_rows + 1) * len(tables), pa.int32()), flat)
                rest = [c for c in part.schema.names if c != "text"]
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in rest), lists, pa.array(n, pa.int64())], [*rest, "fit", "trigrams"]
                )

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields if f.name != "text")
    return docs.mapInArrow(score, f"{kinds}, fit array<double>, trigrams long")


def softmax(logs: Column) -> Column:
    shifted = F.transform(logs, lambda x: F.exp(x - F.array_max(logs)))
    total = F.aggregate(shifted, F.lit(0.0), lambda a, x: a + x)
    return F.transform(shifted, lambda x: x / total)


def smoothed(own: str, above: str) -> Column:
    """The level's mean of ``own`` (sums by language) drawn towards ``above`` (shares)."""
    held = F.aggregate(own, F.lit(0.0), lambda a, x: a + x)
    return F.transform(F.arrays_zip(own, above), lambda x: (x[own] + SMOOTHING * x[above]) / (held + SMOOTHING))


def sums(n: int, column: str = "belief") -> Column:
    return F.array(*(F.sum(F.get(column, F.lit(i))) for i in range(n)))


def host_priors(scored: DataFrame, n: int) -> DataFrame:
    """The language mix of each host, smoothed level by level from the whole corpus downwards."""
    hosts = scored.groupBy("host").agg(sums(n).alias("own"))
    hosts = hosts.withColumns(
        {
            "domain": F.regexp_extract("host", r"([^.]+\.)?[^.]*$", 0),
            "suffix": F.regexp_extract("host", r"\.([^.]*)$", 1),
        }
    )
    roll = lambda rows, *keys: rows.groupBy(*keys).agg(sums(n, "own").alias("own"))
    even = F.array(*[F.lit(1.0 / n)] * n)
    everything = roll(hosts).withColumn("even", even).select(smoothed("own", "even").alias("above")).first()
    corpus = F.array(*(F.lit(x if x is not None else 1.0 / n) for x in (everything["above"] or [None] * n)))
    suffixes = roll(hosts, "suffix").withColumn("above", corpus).select("suffix", smoothed("own", "above").alias("above"))
    domains = roll(hosts, "domain", "suffix").join(suffixes, "suffix").select("domain", smoothed("own", "above").alias("above"))
    return hosts.join(domains, "domain").select("host", smoothed("own", "above").alias("prior"))


def identify_languages(
    docs: DataFrame,
    languages: list[str],
    evidence: DataFrame | None = None,
    label_column: str = "lang",
    host_column: str = "source",
    id_column: str = "doc_id",
    text_column: str = "text",
    sample_rows: int = 4000,
    least_fit: float = 0.3,
    salts: int = 16,
    sure_after: int = 40,
) -> DataFrame:
    """One row for each document: its id, ``language``, ``confidence``, ``declared``, ``host`` and ``keep``.

    ``label_column`` serves to learn the text model from about ``sample_rows`` rows and for nothing
    else. ``evidence`` may hold, by id, the ``address`` a document was read from and the language its
    markup ``declared``; without it the host is ``host_column`` and nothing is declared. A document is
    not kept, and its language is ``und``, when its text has no letters or fits every language
    worse than ``least_fit`` a trigram.

    Null and empty texts are such documents. Null ids and hosts are allowed, repeated rows each get a
    result, only the first evidence of an id counts, other columns are ignored, and an empty table
    gives an empty one. ``salts`` spreads the documents of a large host over so many tasks. A text's whole mean
    counts, as evidence of ``sure_after`` trigrams at most: neighbouring trigrams depend on each other.
    """
    n = len(languages)
    path = run_dir(docs.sparkSession, "language_id")
    rows = docs.select(
        F.col(id_column).alias("id"),
        F.col(text_column).alias("text"),
        F.coalesce(F.lower(host_column), F.lit("")).alias("host"),
        F.col(label_column).alias("label"),
    )
    tables = language_tables(rows, "label", languages, sample_rows)
    scored = text_evidence(rows.drop("label"), tables)
    if evidence is None:
        scored = scored.withColumn("declared", F.lit(None).cast("string"))
    else:
        first = evidence.groupBy(F.col(id_column).alias("id")).agg(F.min(F.struct("address", "declared")).alias("page"))
        site = F.lower(F.regexp_extract("page.address", r"^(?:[^/?#]*://)?([^/?#:]*)", 1))
        scored = scored.join(first, "id", "left").withColumns(
            {
                "host": F.when(F.length(site) > 0, site).otherwise(F.col("host")),
                "declared": F.substring(F.lower("page.declared"), 1, 2),
            }
        )
    certainty = F.least(F.col("trigrams"), F.lit(sure_after))
    scored = scored.withColumn("text_logs", F.transform("fit", lambda x: x * certainty)).withColumn("belief", softmax(F.col("text_logs")))
    scored.write.parquet(path)  # all that follows reads the joined evidence several times
    scored = docs.sparkSession.read.parquet(path)

    # How often each language is declared as which: declared languages are believed accordingly.
    declared = scored.filter(F.col("declared").isin(*languages)).groupBy("declared").agg(sums(n).alias("own")).collect()
    said = np.full((n, n), 0.5)
    for row in declared:
        said[languages.index(row["declared"])] += row["own"]
    logs = np.log(said / said.sum(axis=0))
    by_code = F.create_map(*(x for i, code in enumerate(languages) for x in (F.lit(code), F.array(*map(F.lit, logs[i].tolist())))))
    none = F.array(*[F.lit(0.0)] * n)

    priors = host_priors(scored, n).withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    salted = scored.withColumn("salt", F.pmod(F.xxhash64("id", "trigrams"), F.lit(salts)).cast("int"))
    fused = F.transform(
        F.arrays_zip("text_logs", "markup_logs", "prior"), lambda x: x["text_logs"] + x["markup_logs"] + F.log(x["prior"])
    )
    known = (F.col("trigrams") > 0) & (F.array_max("fit") >= least_fit)
    best = F.array_position("posterior", F.array_max("posterior")).cast("int") - 1
    return (  # every host has a prior; a left join keeps the documents' order, whichever side is ready first
        salted.join(priors, ["host", "salt"], "left")
        .withColumn("markup_logs", F.coalesce(F.try_element_at(by_code, F.col("declared")), none))
        .withColumn("posterior", softmax(fused))
        .select(
            F.col("id").alias(id_column),
            F.when(known, F.get(F.array(*map(F.lit, languages)), best)).otherwise("und").alias("language"),
            F.array_max("posterior").alias("confidence"),
            "declared",
            "host",
            known.alias("keep"),
        )
    )
