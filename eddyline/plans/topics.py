"""Jobs over the topic log: decoding behaviour, order and change topics, offset replay,
resumable landing, order/item stream joins and lookups of decoded records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eddyline.functions.scalars import scaled_product, scaled_product_of_array
from eddyline.operators.changelog import apply_keyless
from eddyline.operators.joins import (
    equi_join,
    interval_join,
    lateral_split,
    left_join_changelog,
    lookup_join,
)
from eddyline.plans.common import output_dir, prepare, topic_log, wide_rows
from eddyline.sinks.tables import BatchLog
from eddyline.sources.arrivals import arrive_in_parts, arrived
from eddyline.sources.topics import (
    Decoded,
    decode_behavior_json,
    decode_nested_change,
    decode_order_items_csv,
    decode_orders_csv,
    is_json_object,
    replay_from,
    select_topic,
)

ORDER_COLUMNS = ["user_id", "order_id", "ts"]
ITEM_COLUMNS = ["order_id", "item_id", "ts"]
JOINED_COLUMNS = ["user_id", "order_id", "ts", "order_id0", "item_id", "ts0"]
BEHAVIOR_ROW = ["user_id", "item_id", "behavior", "category_id", "ts"]


# ---------------------------------------------------------------- behaviour topic


POSITION = ["partition", "offset"]


def not_held(rows: DataFrame, log: BatchLog, keys: list[str]) -> DataFrame:
    """The rows whose keys no earlier batch of the log holds."""
    return rows.join(log.read().select(*keys), keys, "left_anti") if log.committed_batches() else rows


def rows_and_quarantine(spark: SparkSession, decoded: Decoded, job: str, out_dir: str | None) -> DataFrame:
    """The decoded rows; undecodable messages not held yet are added to the job's quarantine."""
    quarantine = BatchLog(spark, f"{output_dir(spark, job, out_dir)}/quarantine")
    quarantine.add(not_held(decoded.quarantine, quarantine, POSITION))
    return decoded.rows


def behavior_topic_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Decode JSON behaviour messages, quarantine the undecodable, append rows to the sink.

    The sink stands in for the database table (a JDBC target takes the same batch through
    :func:`eddyline.sinks.tables.jdbc_append`, flushing every 5,000 rows; a stream adds a 2 s
    trigger). A later run appends the messages whose offsets the sink lacks. Returns the sink's rows.
    """
    prepare(spark)
    out = output_dir(spark, "behavior_topic_ingest", out_dir)
    decoded = decode_behavior_json(topic_log(spark, data_dir))
    quarantine = BatchLog(spark, f"{out}/quarantine")
    quarantine.add(not_held(decoded.quarantine, quarantine, POSITION))
    sink = BatchLog(spark, f"{out}/behavior_sink")
    sink.add(not_held(decoded.rows, sink, POSITION))
    return sink.read().drop("batch_id")


def behavior_topic_one_row_to_database(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, n: int = 1
) -> DataFrame:
    """Copy at most ``n`` decoded behaviour rows, any of them, into the database table."""
    prepare(spark)
    out = output_dir(spark, "behavior_topic_one_row_to_database", out_dir)
    rows = decode_behavior_json(topic_log(spark, data_dir)).rows.select(*BEHAVIOR_ROW).limit(n)
    sink = BatchLog(spark, f"{out}/behavior_sink")
    return sink.add(rows)


def topic_offset_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """The behaviour topic from offset 100 in every partition (specific-offsets mode)."""
    prepare(spark)
    rows = replay_from(topic_log(spark, data_dir), "user_behavior", "specific-offsets", default_offset=100)
    return rows.select("partition", "offset", F.col("text").alias("value"), "timestamp")


# ---------------------------------------------------------------- order and item streams


def order_stream_parse(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed order events with event time and a 5 s watermark; other messages are quarantined."""
    prepare(spark)
    return rows_and_quarantine(spark, decode_orders_csv(topic_log(spark, data_dir)), "order_stream_parse", out_dir)


def order_item_stream_parse(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed order-item events with event time and a 5 s watermark; other messages are quarantined."""
    prepare(spark)
    decoded = decode_order_items_csv(topic_log(spark, data_dir))
    return rows_and_quarantine(spark, decoded, "order_item_stream_parse", out_dir)


def _orders_and_items(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    log = topic_log(spark, data_dir)
    return decode_orders_csv(log).rows, decode_order_items_csv(log).rows


def order_item_inner_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders joined to their items on order id, with no time bound (append-only on streams)."""
    prepare(spark)
    orders, items = _orders_and_items(spark, data_dir)
    return equi_join(
        orders.select(*ORDER_COLUMNS), items.select(*ITEM_COLUMNS), [("order_id", "order_id")]
    ).select(*JOINED_COLUMNS)


def order_item_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final table of the eager left join: every pair, plus padded orders with no item."""
    prepare(spark)
    orders, items = _orders_and_items(spark, data_dir)
    return equi_join(
        orders.select(*ORDER_COLUMNS), items.select(*ITEM_COLUMNS), [("order_id", "order_id")], "left"
    ).select(*JOINED_COLUMNS)


def order_item_left_join_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eager left join as a changelog in arrival order (message time, partition, offset).

    A padded row is emitted at once, withdrawn (``-U``) on its order's first item and replaced
    (``+U``); other pairs are ``+I``. Folding the changes gives :func:`order_item_left_join`.
    """
    prepare(spark)
    log = topic_log(spark, data_dir)
    arrival = ["timestamp", "partition", "offset"]
    orders = decode_orders_csv(log, keep=["timestamp"]).rows
    items = decode_order_items_csv(log, keep=["timestamp"]).rows
    return left_join_changelog(
        orders, items, [("order_id", "order_id")], arrival, arrival, ORDER_COLUMNS, ITEM_COLUMNS
    ).select(*JOINED_COLUMNS, "_op", "_seq")


def order_item_left_join_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The eager left join from a stream that takes the messages in as they arrived, stopped and restarted
    between parts. Its changes, folded, are the rows of :func:`order_item_left_join`."""
    from eddyline.streaming.stateful import eager_left_join_stream

    prepare(spark)
    out = output_dir(spark, "order_item_left_join_stream", out_dir)
    log = topic_log(spark, data_dir).where(F.col("topic").isin(*CSV_TOPICS))

    def take_in() -> None:
        feed = arrived(log, f"{out}/feed")
        orders, items = (decode(feed, keep=["timestamp"]).rows for decode in (decode_orders_csv, decode_order_items_csv))
        query = (
            eager_left_join_stream(orders, items).writeStream.format("parquet").option("path", f"{out}/changes")
            .option("checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True).start()
        )
        query.awaitTermination()

    arrive_in_parts(log, "timestamp", f"{out}/feed", take_in)
    return apply_keyless(spark.read.parquet(f"{out}/changes").select(*JOINED_COLUMNS, "_op"))


def matched_within_ten_seconds(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders with the items of theirs whose event time lies within ten seconds of their own.

    Both sides keep their event time and its watermark, so a stream drops what can no longer match.
    """
    return _timed_pairs(orders, items).select(*JOINED_COLUMNS)


def _timed_pairs(orders: DataFrame, items: DataFrame) -> DataFrame:
    return interval_join(
        orders.select(*ORDER_COLUMNS, "event_time"), items.select(*ITEM_COLUMNS, "event_time"),
        [("order_id", "order_id")], "event_time", "event_time", -10, 10,
    )


def order_item_interval_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders joined to items whose event time lies within ten seconds of the order's."""
    prepare(spark)
    return matched_within_ten_seconds(*_orders_and_items(spark, data_dir))


def matches_per_minute(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Distinct orders and order items matched within ten seconds, per minute of order time.

    Items are gathered per order first, so no task holds all matches of a minute.
    """
    by_order = (
        _timed_pairs(orders, items).groupBy(F.window("event_time", "1 minute"), "order_id")
        .agg(F.size(F.collect_set(F.struct("item_id"))).alias("n"))
    )
    return (
        by_order.groupBy(F.window(F.window_time("window"), "1 minute").alias("minute"))
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("n").alias("order_items"))
        .select(F.col("minute.start").alias("window_start"), "orders", "order_items")
    )


def matched_items_per_minute(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Matched orders and items per minute, each minute emitted once by a stream when it is complete.

    The stream ends with its input; the minutes that it still held open are counted from the same log.
    """
    prepare(spark)
    out = output_dir(spark, "matched_items_per_minute", out_dir)
    log = topic_log(spark, data_dir, streaming=True)
    counted = matches_per_minute(decode_orders_csv(log).rows, decode_order_items_csv(log).rows)
    query = (
        counted.writeStream.format("parquet").option("path", f"{out}/minutes")
        .option("checkpointLocation", f"{out}/checkpoint")
        .outputMode("append").trigger(availableNow=True).start()
    )
    query.awaitTermination()
    emitted = spark.read.schema(counted.schema).parquet(f"{out}/minutes")
    whole = matches_per_minute(*_orders_and_items(spark, data_dir))
    return emitted.unionByName(whole.join(emitted.select("window_start"), "window_start", "left_anti"))


def items_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item messages per order id seen on the order topic, 0 for orders without items.

    Items are counted per order id first (partial aggregation), so only one row per order
    crosses the shuffle to meet the distinct order ids.
    """
    prepare(spark)
    orders, items = _orders_and_items(spark, data_dir)
    counts = items.groupBy("order_id").agg(F.count(F.lit(1)).alias("item_messages"))
    ids = orders.select("order_id").distinct()
    return ids.join(counts, "order_id", "left").select(
        "order_id", F.coalesce("item_messages", F.lit(0)).cast("bigint").alias("item_messages")
    )


# ---------------------------------------------------------------- nested change records


def nested_change_parse(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed nested change records (quoted numbers converted, nulls kept where they occur); messages
    that are no JSON objects are quarantined."""
    prepare(spark)
    decoded = decode_nested_change(topic_log(spark, data_dir))
    return rows_and_quarantine(spark, decoded, "nested_change_parse", out_dir)


def parameter_scaled_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scaled product of each record's parameter list with no, one and all arguments."""
    prepare(spark)
    rows = decode_nested_change(topic_log(spark, data_dir)).rows
    first = F.try_element_at(F.col("parameter"), F.lit(1))
    return rows.select(
        "partition",
        "offset",
        scaled_product().alias("scaled_none"),
        F.when(first.isNotNull(), scaled_product(first)).alias("scaled_first"),
        scaled_product_of_array(F.col("parameter")).alias("scaled_all"),
    )


def nested_change_wide_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each change record with the wide-column row keyed by its ``created`` field."""
    prepare(spark)
    rows = decode_nested_change(topic_log(spark, data_dir)).rows
    store = wide_rows(spark, data_dir)
    return lookup_join(rows, store, "created", "rowkey").select(
        "partition", "offset", "created", "can_giving", "parameter", "touch_time", "rowkey", "f1"
    )


# ---------------------------------------------------------------- audit

JSON_TOPICS = ("user_behavior", "table_change", "canal_orders")
CSV_TOPICS = ("order_csv", "order_item_csv")


def undecodable(topic: Column, value: Column) -> Column:
    """Whether a message breaks its topic's format; null for topics without a known one."""
    text = value.cast("string")
    fields = F.transform(F.split(text, ",", -1), lambda x: F.trim(x).try_cast("bigint").isNotNull())
    return F.when(topic.isin(*JSON_TOPICS), ~is_json_object(text)).when(
        topic.isin(*CSV_TOPICS), (F.size(fields) != 3) | F.array_contains(fields, False)
    )


def topic_feed_audit(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per topic partition: messages, missing offsets, repeated and undecodable messages, latest time.

    Messages are first counted per value, so a long partition is summed up by many tasks. Undecodable
    ones go to the quarantine with their position.
    """
    prepare(spark)
    log = topic_log(spark, data_dir)
    quarantine = BatchLog(spark, f"{output_dir(spark, 'topic_feed_audit', out_dir)}/quarantine")
    bad = log.where(undecodable(F.col("topic"), F.col("value"))).select("topic", *POSITION, "value")
    quarantine.add(not_held(bad, quarantine, ["topic", *POSITION]))
    values = log.groupBy("topic", "partition", "value").agg(
        F.count("*").alias("n"), F.min("offset").alias("first"), F.max("offset").alias("last"), F.max("timestamp").alias("time")
    )
    values = values.withColumn("bad", undecodable(F.col("topic"), F.col("value")).cast("bigint"))
    return values.groupBy("topic", "partition").agg(
        F.sum("n").alias("messages"),
        (F.max("last") - F.min("first") + 1 - F.sum("n")).alias("missing_offsets"),
        F.sum(F.col("n") - 1).alias("repeated"),
        F.sum(F.col("bad") * F.col("n")).alias("undecodable"),
        F.max("time").alias("last_time"),
    )


# ---------------------------------------------------------------- word split


def _item_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_topic(topic_log(spark, data_dir), "order_item_csv").select("partition", "offset", "text")


def split_order_item_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order-item message paired with each comma-separated piece and its length."""
    prepare(spark)
    return lateral_split(_item_messages(spark, data_dir), "text", ",").drop("text")


def split_order_item_fields_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same split as a left lateral join: messages without pieces stay, with nulls."""
    prepare(spark)
    return lateral_split(_item_messages(spark, data_dir), "text", ",", keep_empty=True).drop("text")


# ---------------------------------------------------------------- resumable landing


def resumable_topic_landing(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land every topic message in a table through a checkpointed stream, stopped and resumed.

    Runs the landing stream to the end of the available input, then starts it again from its
    checkpoint (the second run finds nothing new). Returns the landed table.
    """
    from eddyline.streaming.landing import land_topic_stream

    prepare(spark)
    out = output_dir(spark, "resumable_topic_landing", out_dir)
    for _ in range(2):
        land_topic_stream(spark, topic_log(spark, data_dir, streaming=True), out, available_now=True)
    return spark.read.parquet(f"{out}/messages").select("topic", "partition", "offset", "value", "timestamp")


# ---------------------------------------------------------------- reference SQL (DuckDB)
# What several jobs return, as plain SQL over the topic log registered as a view.

_TIMED_CSV_CTE = """
{name} AS (
    SELECT "partition", "offset", TRY_CAST(trim(p[1]) AS BIGINT) AS {c1},
           TRY_CAST(trim(p[2]) AS BIGINT) AS {c2}, TRY_CAST(trim(p[3]) AS BIGINT) AS ts
    FROM (SELECT "partition", "offset", string_split(decode(value), ',') AS p
          FROM topic_log WHERE topic = '{topic}')
    WHERE len(p) = 3
      AND TRY_CAST(trim(p[1]) AS BIGINT) IS NOT NULL
      AND TRY_CAST(trim(p[2]) AS BIGINT) IS NOT NULL
      AND TRY_CAST(trim(p[3]) AS BIGINT) IS NOT NULL
)"""

ORDERS_CTE = _TIMED_CSV_CTE.format(name="orders", c1="user_id", c2="order_id", topic="order_csv")
ITEMS_CTE = _TIMED_CSV_CTE.format(name="items", c1="order_id", c2="item_id", topic="order_item_csv")

ORDER_ITEM_PAIRS_SQL = f"""
WITH {ORDERS_CTE}, {ITEMS_CTE}
SELECT o.user_id, o.order_id, o.ts, i.order_id AS order_id0, i.item_id, i.ts AS ts0
FROM orders o JOIN items i ON o.order_id = i.order_id
"""

ORDER_ITEM_LEFT_PAIRS_SQL = f"""
WITH {ORDERS_CTE}, {ITEMS_CTE}
SELECT o.user_id, o.order_id, o.ts, i.order_id AS order_id0, i.item_id, i.ts AS ts0
FROM orders o LEFT JOIN items i ON o.order_id = i.order_id
"""

ORDER_ITEM_WITHIN_TEN_SECONDS_SQL = f"""
WITH {ORDERS_CTE}, {ITEMS_CTE}
SELECT o.user_id, o.order_id, o.ts, i.order_id AS order_id0, i.item_id, i.ts AS ts0
FROM orders o JOIN items i
  ON o.order_id = i.order_id AND i.ts BETWEEN o.ts - 10 AND o.ts + 10
"""

MATCHED_ITEMS_PER_MINUTE_SQL = f"""
WITH {ORDERS_CTE}, {ITEMS_CTE}
SELECT make_timestamp((o.ts - o.ts % 60) * 1000000) AS window_start,
  count(DISTINCT o.order_id) AS orders, count(DISTINCT (o.order_id, i.item_id)) AS order_items
FROM orders o JOIN items i
  ON o.order_id = i.order_id AND i.ts BETWEEN o.ts - 10 AND o.ts + 10
GROUP BY 1
"""

ITEMS_PER_ORDER_SQL = f"""
WITH {ORDERS_CTE}, {ITEMS_CTE}
SELECT o.order_id, count(i.order_id) AS item_messages
FROM (SELECT DISTINCT order_id FROM orders) o LEFT JOIN items i ON o.order_id = i.order_id
GROUP BY o.order_id
"""

ORDER_EVENTS_SQL = f"""
WITH {ORDERS_CTE}
SELECT "partition", "offset", user_id, order_id, ts, make_timestamp(ts * 1000000) AS event_time FROM orders
"""

ORDER_ITEM_EVENTS_SQL = f"""
WITH {ITEMS_CTE}
SELECT "partition", "offset", order_id, item_id, ts, make_timestamp(ts * 1000000) AS event_time FROM items
"""

BEHAVIOR_TOPIC_FROM_OFFSET_100_SQL = """
SELECT "partition", "offset", decode(value) AS value, "timestamp"
FROM topic_log WHERE topic = 'user_behavior' AND "offset" >= 100
"""

ALL_TOPIC_MESSAGES_SQL = """
SELECT topic, "partition", "offset", value, "timestamp" FROM topic_log
"""
