"""Topic sources in Kafka's column layout, and the decoders that turn messages into rows.

Decoders take any DataFrame with Kafka's reader columns (key, value, topic, partition, offset,
timestamp), so a live ``readStream.format("kafka")`` source and a stored topic log share them.
Each decoder returns ``(rows, quarantine)``: messages that cannot be decoded are never dropped
silently; they go to the quarantine with their position and raw value.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eddyline.functions.scalars import epoch_seconds_to_timestamp, to_bigint, to_int

QUARANTINE_COLUMNS = ["topic", "partition", "offset", "value"]


@dataclass(frozen=True)
class Decoded:
    """Rows decoded from a topic and the messages that could not be decoded."""

    rows: DataFrame
    quarantine: DataFrame


def kafka_stream(
    spark: SparkSession, bootstrap_servers: str, topics: str, starting_offsets: str = "earliest"
) -> DataFrame:
    """Subscribe to live topics; needs the Kafka connector on the classpath."""
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topics)
        .option("startingOffsets", starting_offsets)
        .load()
    )


def select_topic(messages: DataFrame, topic: str) -> DataFrame:
    """Messages of one topic, with the value as UTF-8 text.

    The topic filter is a plain equality on a column, so Catalyst pushes it into the Parquet
    scan of a stored log.
    """
    return messages.where(F.col("topic") == F.lit(topic)).withColumn(
        "text", F.col("value").cast("string")
    )


def starting_offsets_json(topic: str, offsets: dict[int, int]) -> str:
    """The ``startingOffsets`` option of Kafka's reader for given per-partition offsets."""
    inner = ",".join(f'"{p}":{o}' for p, o in sorted(offsets.items()))
    return f'{{"{topic}":{{{inner}}}}}'


def replay_from(
    messages: DataFrame,
    topic: str,
    mode: str = "earliest",
    offsets: dict[int, int] | None = None,
    default_offset: int | None = None,
) -> DataFrame:
    """Messages of a stored topic log from a start position per partition.

    ``mode`` is ``earliest`` (offset 0), ``latest`` (nothing that exists now) or
    ``specific-offsets``: ``offsets`` maps partitions to their first offset and
    ``default_offset`` applies to every partition not in the map; partitions with neither start
    at the earliest. The starts become one expression over the partition column, so the
    filter runs inside the scan stage with no join.
    """
    rows = select_topic(messages, topic)
    if mode == "earliest":
        return rows
    if mode == "latest":
        return rows.where(F.lit(False))
    if mode != "specific-offsets":
        raise ValueError(f"unknown start mode {mode!r}")
    start: Column = F.lit(default_offset if default_offset is not None else 0).cast("bigint")
    for partition, offset in sorted((offsets or {}).items()):
        start = F.when(F.col("partition") == partition, F.lit(offset).cast("bigint")).otherwise(start)
    return rows.where(F.col("offset") >= start)


def _quarantine(rows: DataFrame, bad: Column) -> DataFrame:
    return rows.where(bad).select(*QUARANTINE_COLUMNS)


STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json_object(text: Column) -> Column:
    """Whether the whole text is one valid JSON object in UTF-8, with only white space around it.

    Spark's parser stops at the end of the first value. Between brackets and with a zero behind it, the
    text gives two elements only if nothing else follows the object.
    """
    elements = F.from_json(F.concat(F.lit("["), text, F.lit(",0]")), "array<string>", STRICT_JSON)
    return F.coalesce(F.is_valid_utf8(text) & F.regexp_like(text, F.lit(r"^\s*\{")) & (F.size(elements) == 2), F.lit(False))


def decode_json_objects(messages: DataFrame, topic: str, text_schema: StructType) -> tuple[DataFrame, DataFrame]:
    """Parse each message of a topic as one JSON object with a schema of text leaves.

    Returns the parsed rows (with a struct column ``j``) and the quarantine of messages that
    are not a JSON object (truncated records, arrays, bare values, several objects).
    """
    parsed = select_topic(messages, topic).withColumn("j", F.from_json("text", text_schema, STRICT_JSON))
    good = is_json_object(F.col("text")) & F.col("j").isNotNull()
    return parsed.where(good), _quarantine(parsed, ~good)


# A full date and time in UTC; a time alone would be taken for today's.
ISO_TIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z$"

BEHAVIOR_JSON_TEXT = StructType().add("user_id", "string").add("item_id", "string").add(
    "category_id", "string"
).add("behavior", "string").add("ts", "string")


def decode_behavior_json(messages: DataFrame, topic: str = "user_behavior") -> Decoded:
    """Behaviour events from JSON messages, fields matched by name.

    Integers are accepted bare or in quotes; ``ts`` is ISO-8601 text (UTC when it carries
    ``Z``). A field that cannot be converted is null on its own; the message stays.
    """
    ok, bad = decode_json_objects(messages, topic, BEHAVIOR_JSON_TEXT)
    rows = ok.select(
        "partition",
        "offset",
        to_bigint(F.col("j.user_id")).alias("user_id"),
        to_bigint(F.col("j.item_id")).alias("item_id"),
        F.col("j.behavior").alias("behavior"),
        to_bigint(F.col("j.category_id")).alias("category_id"),
        F.when(F.regexp_like("j.ts", F.lit(ISO_TIME)), F.col("j.ts").try_cast("timestamp")).alias("ts"),
    )
    return Decoded(rows, bad)


def decode_csv_fields(
    messages: DataFrame, topic: str, names: list[str], delimiter: str = ",", keep: list[str] | None = None
) -> Decoded:
    """Integer CSV messages split by position into ``names``, spaces around fields trimmed.

    A message with another number of fields, or an empty or non-integer field, goes to the
    quarantine.
    """
    rows = select_topic(messages, topic).withColumn(
        "_parts", F.split(F.col("text"), delimiter, -1)
    )
    values = [to_bigint(F.trim(F.col("_parts")[i])) for i in range(len(names))]
    good = F.size("_parts") == len(names)
    for v in values:
        good = good & v.isNotNull()
    typed = rows.select("*", *[v.alias(n) for v, n in zip(values, names)])
    ok = typed.where(good).select("partition", "offset", *names, *(keep or []))
    return Decoded(ok, _quarantine(typed, ~good))


def decode_timed_csv(
    messages: DataFrame, topic: str, names: list[str], watermark: str = "5 seconds", keep: list[str] | None = None
) -> Decoded:
    """CSV events whose last field is epoch seconds; adds ``event_time`` with a watermark.

    ``keep`` carries message columns (such as the append ``timestamp``) into the rows.
    """
    decoded = decode_csv_fields(messages, topic, names, keep=keep)
    rows = decoded.rows.withColumn("event_time", epoch_seconds_to_timestamp(F.col(names[-1])))
    return Decoded(rows.withWatermark("event_time", watermark), decoded.quarantine)


def decode_orders_csv(messages: DataFrame, topic: str = "order_csv", keep: list[str] | None = None) -> Decoded:
    """Order events ``user_id,order_id,ts`` with event time and a 5 s watermark."""
    return decode_timed_csv(messages, topic, ["user_id", "order_id", "ts"], keep=keep)


def decode_order_items_csv(messages: DataFrame, topic: str = "order_item_csv", keep: list[str] | None = None) -> Decoded:
    """Order-item events ``order_id,item_id,ts`` with event time and a 5 s watermark."""
    return decode_timed_csv(messages, topic, ["order_id", "item_id", "ts"], keep=keep)


# Parents are read as text first and parsed by themselves.
NESTED_CHANGE_TEXT = StructType().add("afterColumns", "string").add("beforeColumns", "string").add(
    "tableVersion", "string"
).add("touchTime", "string")
TABLE_VERSION_TEXT = "binlogFile string, binlogPosition string, version string"


def decode_nested_change(messages: DataFrame, topic: str = "table_change") -> Decoded:
    """Nested change records: structs, an int array with quoted numbers, nulls at any depth.

    Leaves are parsed as text and converted afterwards, so ``[1, "2"]`` becomes ``[1, 2]``
    instead of nulling the array. A missing parent, or one of another type, gives null children.
    """
    ok, bad = decode_json_objects(messages, topic, NESTED_CHANGE_TEXT)
    after = F.from_json("j.afterColumns", "created string, extra string, parameter string")
    ok = ok.withColumn("after", after).withColumn("version", F.from_json("j.tableVersion", TABLE_VERSION_TEXT))
    rows = ok.select(
        "partition",
        "offset",
        F.col("after.created").alias("created"),
        F.from_json("after.extra", "canGiving string")["canGiving"].try_cast("boolean").alias("can_giving"),
        F.transform(F.from_json("after.parameter", "array<string>"), to_int).alias("parameter"),
        F.col("j.beforeColumns").alias("before_columns"),
        F.col("version.binlogFile").alias("binlog_file"),
        to_int(F.col("version.binlogPosition")).alias("binlog_position"),
        to_int(F.col("version.version")).alias("version"),
        to_bigint(F.col("j.touchTime")).alias("touch_time"),
    )
    return Decoded(rows, bad)
