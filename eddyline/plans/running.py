"""Jobs that keep a result current while their feed arrives, without reading old events again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eddyline.operators.bitmaps import id_bitmaps, rolling_distinct_ids
from eddyline.operators.cdc import decode_canal
from eddyline.plans.behavior import clean_code, daily_codes
from eddyline.plans.common import behavior_events, output_dir, prepare, topic_log
from eddyline.plans.orders_cdc import CHANGE_TOPIC
from eddyline.streaming.partials import partials_of_feed
from eddyline.streaming.stateful import moved_amounts_stream

SLOT = 300  # seconds between two windows of the hot items
SLOTS = 12  # slots in a window


def once(events: DataFrame) -> DataFrame:
    """Each event of a stream once, also across batches: copies share their sequence number."""
    return events.dropDuplicates(["event_seq"])


def rolling_users_per_behavior(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Distinct users per behaviour code on each day, in the seven days up to it, and so far.

    Each batch stores the users of its days as bitmaps, which merge exactly. Late events add to the day
    they belong to and so to every count that includes it.
    """
    prepare(spark)
    out = output_dir(spark, "rolling_users_per_behavior", out_dir)
    stored = partials_of_feed(
        behavior_events(spark, data_dir), "event_seq", daily_codes, lambda batch: id_bitmaps(batch, ["day", "code"], "user_id"), out
    )
    return rolling_distinct_ids(stored, "day", "code", 7).select(
        "day", "code", F.col("on_day").alias("users_1d"), F.col("in_days").alias("users_7d"), F.col("to_date").alias("users_to_date")
    )


def user_profile_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One profile per user: the first and the latest event, and how many events and purchases."""
    prepare(spark)
    out = output_dir(spark, "user_profile_stream", out_dir)
    event = F.struct("event_seq", "behavior", "item_id", "ts")

    def summarise(batch: DataFrame) -> DataFrame:
        bought = F.count(F.when(clean_code(F.col("behavior")) == "buy", 1))
        return batch.groupBy("user_id").agg(
            F.min(event).alias("first"), F.max(event).alias("latest"), F.count("*").alias("events"), bought.alias("purchases")
        )

    stored = partials_of_feed(
        behavior_events(spark, data_dir), "event_seq", lambda rows: once(rows).where("user_id IS NOT NULL"), summarise, out
    )
    profiles = stored.groupBy("user_id").agg(
        F.min("first").alias("first"), F.max("latest").alias("latest"), F.sum("events").alias("events"), F.sum("purchases").alias("purchases")
    )
    return profiles.selectExpr(
        "user_id", "first.event_seq first_seq", "first.behavior first_behavior", "first.ts first_ts",
        "latest.event_seq latest_seq", "latest.behavior latest_behavior", "latest.item_id latest_item_id", "latest.ts latest_ts",
        "events", "purchases",
    )


def hot_items_last_hour(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The three most viewed items of every hour that starts at a full five minutes.

    Views are stored as counts per item and five minutes, and an hour is the sum of twelve of them, so late
    views reach every hour they belong to.
    """
    prepare(spark)
    out = output_dir(spark, "hot_items_last_hour", out_dir)

    def views(rows: DataFrame) -> DataFrame:
        timed = F.col("ts").between(0, 253402300799) & F.col("item_id").isNotNull()
        slot = (F.col("ts") - F.col("ts") % SLOT).alias("slot")
        return once(rows.where(timed & (clean_code(F.col("behavior")) == "pv")).select("event_seq", "item_id", slot))

    stored = partials_of_feed(
        behavior_events(spark, data_dir), "event_seq", views, lambda batch: batch.groupBy("slot", "item_id").agg(F.count("*").alias("views")), out
    )

    def best_three(hours: DataFrame, *same: str) -> DataFrame:
        best = Window.partitionBy(*same).orderBy(F.desc("views"), "item_id")
        return hours.withColumn("rank", F.row_number().over(best)).where("rank <= 3")

    # Runs that start and end together cover the same hours, so only the best three of them are spread over their hours.
    runs = best_three(hourly_runs(stored), "start", "until")
    starts = F.explode(F.sequence("start", F.col("until") - SLOT, F.lit(SLOT)))
    return best_three(runs.select(starts.alias("start"), "item_id", "views"), "start").select(
        F.timestamp_seconds("start").alias("window_start"), "rank", "item_id", "views"
    )


def hourly_runs(slots: DataFrame) -> DataFrame:
    """Each item's ``views`` in the hours that start from ``start`` to before ``until``, from its views per slot.

    A slot's views join the hours at the first one that holds the slot and leave them after the last; in
    between, an item's sum stays the same.
    """
    views = F.col("views")
    changes = F.stack(F.lit(2), F.col("slot") - SLOT * (SLOTS - 1), views, F.col("slot") + SLOT, -views).alias("start", "change")
    item = Window.partitionBy("item_id").orderBy("start")
    runs = slots.repartition("item_id").select("item_id", changes).select(
        "item_id", "start", F.lead("start").over(item).alias("until"), F.sum("change").over(item).alias("views")
    )
    return runs.where("until > start AND views > 0")


def order_status_board(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Orders and their worth per status, as orders change, move on and are deleted.

    The stream remembers each order's current version. A newer one takes the old amount off its status and
    adds the new amount to its own; the board sums up these movements.
    """
    prepare(spark)
    out = output_dir(spark, "order_status_board", out_dir)
    log = topic_log(spark, data_dir).where(F.col("topic") == CHANGE_TOPIC)

    def movements(rows: DataFrame) -> DataFrame:
        changes = decode_canal(rows, CHANGE_TOPIC).rows.where("id IS NOT NULL AND es IS NOT NULL AND canal_id IS NOT NULL")
        return moved_amounts_stream(changes, "id", ["es", "canal_id", "element"], "status", "amount")

    sums: list[Column] = [F.sum("n").alias("n"), F.sum("cents").alias("cents")]
    stored = partials_of_feed(log, "timestamp", movements, lambda batch: batch.groupBy("status").agg(*sums), out)
    return stored.groupBy("status").agg(*sums).where("n > 0").select(
        "status", F.col("n").alias("orders"), (F.col("cents").cast("decimal(22,0)") / 100).cast("decimal(22,2)").alias("amount")
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)

ROLLING_USERS_SQL = r"""
WITH events AS (
    SELECT CAST(make_timestamp(ts * 1000000) AS DATE) AS day, lower(regexp_replace(behavior, '^\s+|\s+$', '', 'g')) AS code, user_id
    FROM user_behavior WHERE ts <= 253402300799 AND behavior IS NOT NULL
),
kept AS (SELECT DISTINCT * FROM events WHERE code <> ''),
days AS (SELECT DISTINCT day, code FROM kept)
SELECT d.day, d.code, count(DISTINCT k.user_id) FILTER (WHERE k.day = d.day) AS users_1d,
       count(DISTINCT k.user_id) FILTER (WHERE k.day > d.day - 7) AS users_7d, count(DISTINCT k.user_id) AS users_to_date
FROM days d JOIN kept k ON k.code = d.code AND k.day <= d.day
GROUP BY d.day, d.code
"""

USER_PROFILES_SQL = r"""
WITH events AS (SELECT DISTINCT * FROM user_behavior WHERE user_id IS NOT NULL)
SELECT user_id, min(event_seq) AS first_seq, arg_min_null(behavior, event_seq) AS first_behavior, arg_min_null(ts, event_seq) AS first_ts,
       max(event_seq) AS latest_seq, arg_max_null(behavior, event_seq) AS latest_behavior,
       arg_max_null(item_id, event_seq) AS latest_item_id, arg_max_null(ts, event_seq) AS latest_ts, count(*) AS events,
       count(*) FILTER (WHERE lower(regexp_replace(behavior, '^\s+|\s+$', '', 'g')) = 'buy') AS purchases
FROM events GROUP BY user_id
"""

HOT_ITEMS_SQL = r"""
WITH views AS (
    SELECT DISTINCT event_seq, item_id, ts FROM user_behavior
    WHERE item_id IS NOT NULL AND ts BETWEEN 0 AND 253402300799 AND lower(regexp_replace(behavior, '^\s+|\s+$', '', 'g')) = 'pv'
),
counted AS (
    SELECT ts - ts % 300 - 300 * back AS start, item_id, count(*) AS views
    FROM views, range(12) r(back) GROUP BY ALL
)
SELECT make_timestamp(start * 1000000) AS window_start, row_number() OVER (PARTITION BY start ORDER BY views DESC, item_id) AS rank, item_id, views
FROM counted QUALIFY rank <= 3
"""
