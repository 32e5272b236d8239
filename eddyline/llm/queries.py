"""Jobs that apply each text operator to its whole table with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddyline.llm.cell_join import best_inner_products
from eddyline.llm.decontamination import find_benchmark_passages
from eddyline.llm.language_id import identify_languages
from eddyline.llm.language_model import score_texts
from eddyline.llm.license_scan import scan_licenses
from eddyline.llm.near_duplicates import near_duplicate_groups
from eddyline.llm.packing import pack_documents
from eddyline.llm.repeated_passages import remove_repeated_passages
from eddyline.llm.token_counts import count_tokens
from eddyline.llm.url_filters import CONTENT_RULES, judge_urls, site_rule
from eddyline.llm.vector_search import nearest_vectors


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer(name: str) -> str:
    """A public vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


LANGUAGES = ["de", "en", "es", "fr"]


def page_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """The address and declared language of the pages that documents were taken from: a page's
    address carries its document's number as the last number of the path."""
    return table(spark, data_dir, "pages").select(
        F.regexp_extract("url", r"://[^/?#]+/[^?#]*?(\d+)[^\d?#]*(?:[?#]|$)", 1).try_cast("long").alias("doc_id"),
        F.col("url").alias("address"),
        F.regexp_extract("html", r"""(?i)<html\b[^>]*\blang\s*=\s*["']?([a-z]{2})""", 1).alias("declared"),
    ).filter("doc_id IS NOT NULL")


def languages_of(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return identify_languages(docs, LANGUAGES, page_evidence(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, from its text, its page's markup and its host."""
    return languages_of(spark, table(spark, data_dir, "documents"), data_dir)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a 4096-token context."""
    return count_tokens(table(spark, data_dir, "documents"), tokenizer("piece_bpe_32k.model"), limit=4096)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in training sequences of 4096 tokens."""
    return pack_documents(table(spark, data_dir, "documents"), tokenizer("word_bpe_49k.json"), end_id=2, window=4096)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats 20 words or more from earlier ones, and the hash of what
    is left."""
    cleaned = remove_repeated_passages(table(spark, data_dir, "documents"), k=20)
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words of every document that lie in ten-word runs of benchmark items, and those items."""
    found = find_benchmark_passages(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"), window=10)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.concat_ws(",", "near_items").alias("near_items"),
    )


# Sites that the crawl keeps or leaves out whatever their addresses look like.
SITE_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether every page's address may be used. A site rule decides where one fits; elsewhere
    addresses of pages without prose are blocked, and ``reason`` names the pattern."""
    rules = [*(site_rule(site, verdict) for site, verdict in SITE_RULES.items()), *CONTENT_RULES]
    judged = judge_urls(table(spark, data_dir, "pages"), rules)
    by_site = F.col("rule").isin(*SITE_RULES)
    return judged.select("page_id", "host", "path", F.when(by_site, F.col("rule")).alias("rule"), "verdict", F.col("rule").alias("reason"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that every document states, and where."""
    return scan_licenses(table(spark, data_dir, "documents"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return nearest_vectors(table(spark, data_dir, "embeddings"), "vec_id % 20 = 0", k=20)


def best_embedding_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector, in whole numbers and without approximation."""
    return best_inner_products(table(spark, data_dir, "embeddings"), "vec_id % 50 = 0", k=5)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to: three-word shingles, 90 percent alike."""
    return near_duplicate_groups(table(spark, data_dir, "documents"), n=3, percent=90)


def document_lm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log10 probability of every document under a model learned from four fifths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    return score_texts(table(spark, data_dir, "documents"), held_out)
