"""Readers of the shop feeds shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eddyline import schemas
from eddyline.session import apply_recommended_conf, run_dir
from eddyline.sources.database import current_versions
from eddyline.sources.files import read_table


def prepare(spark: SparkSession) -> None:
    """Pin the session settings the jobs rely on (UTC above all)."""
    apply_recommended_conf(spark)


def behavior_events(
    spark: SparkSession, data_dir: str, streaming: bool = False, files_per_batch: int | None = None
) -> DataFrame:
    """The behaviour log as delivered in files, with its declared schema."""
    return read_table(spark, data_dir, "user_behavior", schemas.BEHAVIOR_FILE, streaming, files_per_batch)


def topic_log(
    spark: SparkSession, data_dir: str, streaming: bool = False, files_per_batch: int | None = None
) -> DataFrame:
    """The stored topic log in Kafka's reader layout."""
    return read_table(spark, data_dir, "topic_log", schemas.TOPIC_MESSAGE, streaming, files_per_batch)


def theme_clicks(
    spark: SparkSession, data_dir: str, streaming: bool = False, files_per_batch: int | None = None
) -> DataFrame:
    return read_table(spark, data_dir, "theme_click_log", schemas.THEME_CLICK, streaming, files_per_batch)


def purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "purchase_log", schemas.PURCHASE)


def behavior_dim_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The behaviour label table with its history (the database dimension)."""
    return read_table(spark, data_dir, "behavior_dim", schemas.BEHAVIOR_DIM)


def behavior_dim_now(spark: SparkSession, data_dir: str) -> DataFrame:
    """The behaviour labels as they stand now: per id, the latest version."""
    return current_versions(behavior_dim_history(spark, data_dir), "id", "update_time")


def kv_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "kv_store", schemas.KV_STORE)


def wide_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "wide_rows", schemas.WIDE_ROWS)


def seen_rowkeys(spark: SparkSession, data_dir: str, streaming: bool = False) -> DataFrame:
    return read_table(spark, data_dir, "seen_rowkeys", schemas.SEEN_ROWKEYS, streaming)


def output_dir(spark: SparkSession, job: str, out_dir: str | None) -> str:
    """Where a job writes: the caller's folder, or a fresh run folder in the shared folder."""
    return out_dir.rstrip("/") if out_dir else run_dir(spark, job)


FEEDS = {
    "user_behavior": schemas.BEHAVIOR_FILE,
    "topic_log": schemas.TOPIC_MESSAGE,
    "theme_click_log": schemas.THEME_CLICK,
    "purchase_log": schemas.PURCHASE,
    "behavior_dim": schemas.BEHAVIOR_DIM,
    "kv_store": schemas.KV_STORE,
    "wide_rows": schemas.WIDE_ROWS,
    "seen_rowkeys": schemas.SEEN_ROWKEYS,
}


def register_feed_views(spark: SparkSession, data_dir: str) -> list[str]:
    """Expose every feed of a data folder as a temporary view under its own name, with its
    declared schema, so that jobs can also be written in Spark SQL."""
    for name, schema in FEEDS.items():
        read_table(spark, data_dir, name, schema).createOrReplaceTempView(name)
    return list(FEEDS)
