"""From raw documents to packed training sequences, in stages that each pass on what they keep.

Every stage takes all documents that the one before kept and returns the same columns (``doc_id``,
``text``, ``lang``, ``source``, ``n_chars``); the last returns where each document's tokens lie.
Decisions are made by ``doc_id``: rows that repeat an id stand or fall together, and rows without one
are not dropped. An empty table passes through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddyline.llm.decontamination import find_benchmark_passages
from eddyline.llm.near_duplicates import near_duplicate_groups
from eddyline.llm.packing import pack_documents
from eddyline.llm.queries import languages_of, table, tokenizer
from eddyline.llm.repeated_passages import remove_repeated_passages
from eddyline.session import run_dir

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    return docs.join(rejected.select("doc_id").distinct(), "doc_id", "left_anti").select(COLUMNS)


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters and those in none of the languages."""
    return without(docs, languages_of(spark, docs, data_dir).filter("NOT keep"))


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents that share 80 percent of their five-word shingles, keep the smallest id."""
    return without(docs, near_duplicate_groups(docs, n=5, percent=80).filter("doc_id <> component_id"))


def without_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 20 words or more that stand earlier; documents with nothing left go."""
    cleaned = remove_repeated_passages(docs, k=20, carried=("lang", "source"), respace=False)
    left = cleaned.filter("n_removed = 0 OR n_removed < n_words")
    return left.withColumn("n_chars", F.char_length("text").cast("long")).select(COLUMNS)


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold ten words in a row of a benchmark item."""
    return without(docs, find_benchmark_passages(docs, table(spark, data_dir, "benchmark"), window=10).filter("n_hit > 0"))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize what is left and pack it into sequences of 4096 tokens."""
    return pack_documents(docs, tokenizer("word_bpe_49k.json"), end_id=2, window=4096)


STAGES = [
    ("language ID", known_language),
    ("n-gram Jaccard join", one_of_near_duplicates),
    ("substring dedup", without_repeated_passages),
    ("benchmark decontamination", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder, each written to the shared folder."""
    path = run_dir(spark, "corpus_pipeline")
    docs = table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
