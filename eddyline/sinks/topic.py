"""Publishing rows as topic messages (JSON values) to Kafka or to a stored topic log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eddyline.operators.changelog import upserts_only

JSON_KEEP_NULLS = {"ignoreNullFields": "false"}


def json_value(cols: Sequence[str], time_format: str | None = None) -> Column:
    """A JSON object of the given columns; nulls are written as JSON null, not left out.

    Timestamps are written in ``time_format`` when given (ISO-8601 otherwise).
    """
    options = dict(JSON_KEEP_NULLS)
    if time_format:
        options["timestampFormat"] = time_format
    return F.to_json(F.struct(*[F.col(c) for c in cols]), options)


def as_messages(rows: DataFrame, value: Column, key: Column | None = None) -> DataFrame:
    """Kafka writer columns: binary ``key`` (null unless given) and binary ``value``."""
    key_col = key.cast("binary") if key is not None else F.lit(None).cast("binary")
    rest = [c for c in rows.columns if c not in ("key", "value")]
    return rows.select(key_col.alias("key"), value.cast("binary").alias("value"), *rest)


def upsert_messages(
    changes: DataFrame, cols: Sequence[str], op_col: str = "_op", time_format: str | None = None
) -> DataFrame:
    """Messages for an append-only topic fed by an updating result: inserts and update-afters
    are published, withdrawals and deletes are lost (the topic has no tombstones)."""
    kept = upserts_only(changes, op_col)
    return kept.withColumn("value", json_value(cols, time_format))


def write_kafka(messages: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Publish messages to a live topic (needs the Kafka connector on the classpath)."""
    (
        messages.select("key", "value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .save()
    )
