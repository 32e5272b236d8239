"""Reports that bring several feeds together: from views to purchases, from clicks to purchases, and
the history of every order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eddyline.functions.scalars import click_time, epoch_seconds_to_timestamp, pay_time
from eddyline.functions.sql import register_functions
from eddyline.operators.changelog import ADDS
from eddyline.operators.dedup import drop_redeliveries
from eddyline.plans.behavior import clean_code
from eddyline.plans.common import behavior_events, output_dir, prepare, purchases, register_feed_views, theme_clicks
from eddyline.plans.orders_cdc import order_changes
from eddyline.schemas import MAX_EPOCH_SECOND, ORDER_COLUMNS
from eddyline.sinks.tables import BatchLog


def category_view_to_buy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category the users who viewed, who bought, and who bought at or after their first view.

    Behaviour codes are trimmed and lower-cased; events without user, category or a readable time
    are left out. Each user is first reduced to one row per category, so a popular category is
    counted by many tasks.
    """
    prepare(spark)
    code = F.lower(F.regexp_replace("behavior", r"(?U)^\s+|\s+$", ""))
    events = behavior_events(spark, data_dir).where(
        F.col("user_id").isNotNull()
        & F.col("category_id").isNotNull()
        & epoch_seconds_to_timestamp(F.col("ts")).isNotNull()
        & code.isin("pv", "buy")
    )
    users = events.groupBy("category_id", "user_id").agg(
        F.min(F.when(code == "pv", F.col("ts"))).alias("viewed"), F.max(F.when(code == "buy", F.col("ts"))).alias("bought")
    )
    return users.groupBy("category_id").agg(
        F.count("viewed").alias("viewers"),
        F.count("bought").alias("buyers"),
        F.count(F.when(F.col("viewed") <= F.col("bought"), 1)).alias("viewed_then_bought"),
    )


def theme_purchase_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per theme its clicking users and the purchases credited to it, with their buyers.

    A purchase goes to the theme of the buyer's latest click on the item until then, among equally
    late ones to the smallest theme; purchases without such a click share the row without a theme.
    Clicks and purchases of a user and item are laid into one timeline, so no pairs are formed.
    """
    prepare(spark)
    clicks = theme_clicks(spark, data_dir)
    timed = clicks.select("user_id", "item_id", "theme_id", click_time(F.col("reach_time")).alias("at"))
    seen = timed.where("at IS NOT NULL").groupBy("user_id", "item_id", "at").agg(F.min("theme_id").alias("theme_id"))
    bought = purchases(spark, data_dir).distinct()
    bought = bought.select("user_id", "item_id", pay_time(F.col("paytime")).alias("at"), F.lit(True).alias("bought"))
    timeline = seen.unionByName(bought.where("at IS NOT NULL"), allowMissingColumns=True)
    until_now = Window.partitionBy("user_id", "item_id").orderBy("at", F.col("bought").asc_nulls_first())
    credited = (
        timeline.withColumn("theme_id", F.last("theme_id", ignorenulls=True).over(until_now.rowsBetween(Window.unboundedPreceding, 0)))
        .where("bought")
        .select("theme_id", "user_id")
        .unionByName(bought.where("at IS NULL").select(F.lit(None).cast("string").alias("theme_id"), "user_id"))
    )
    # Users are first brought to one row per theme; then everything is a plain sum.
    clicked = clicks.select("theme_id", "user_id").distinct().select("*", F.lit(1).alias("clicked"), F.lit(0).alias("n"))
    users = clicked.unionByName(credited.groupBy("theme_id", "user_id").agg(F.count("*").alias("n")), allowMissingColumns=True)
    return users.groupBy("theme_id").agg(
        F.count("clicked").alias("click_users"), F.sum("n").alias("purchases"), F.count(F.when(F.col("n") > 0, 1)).alias("buyers")
    )


def order_versions(changes: DataFrame) -> DataFrame:
    """Every version of every row with the time span in which it was current, from its change rows."""
    known = changes.where("id IS NOT NULL AND es IS NOT NULL AND canal_id IS NOT NULL AND _op <> '-U'")
    once = known.dropDuplicates(["canal_id", "element", "_op"])
    by_time = Window.partitionBy("id").orderBy("es", "canal_id", "element")
    adds = F.col("_op").isin(*ADDS)
    return (
        once.withColumn("version", F.sum(adds.cast("bigint")).over(by_time.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("valid_to", F.lead("es").over(by_time))
        .where(adds)
        .select("id", "version", *[c for c in ORDER_COLUMNS if c != "id"], F.col("es").alias("valid_from"), "valid_to")
    )


def recommended_items_per_user(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """The items bought most by people who share purchases with a buyer, best first.

    An item's score sums, over the items that the buyer has, how many users bought both; what the buyer
    has is left out, and ties go to the smaller item id. Items are paired within each user's purchases
    and counted before they meet the buyers, so what moves then is one row for each pair of items.
    """
    prepare(spark)
    bought = purchases(spark, data_dir).select("user_id", "item_id").dropna().distinct()
    other = bought.select("user_id", F.col("item_id").alias("other"))
    shared = bought.join(other, "user_id").where("item_id <> other").groupBy("item_id", "other").agg(F.count("*").alias("users"))
    offers = bought.join(shared, "item_id").select("user_id", F.col("other").alias("item_id"), "users")
    # Owned items join the sum as rows without a count, which spares a join to leave them out.
    owned = bought.withColumn("users", F.lit(None).cast("long"))
    scored = offers.unionByName(owned).groupBy("user_id", "item_id").agg(
        F.sum("users").alias("score"), F.count_if(F.col("users").isNull()).alias("owned")
    )
    best = Window.partitionBy("user_id").orderBy(F.desc("score"), "item_id")
    ranked = scored.where("owned = 0").select("user_id", "item_id", "score", F.row_number().over(best).alias("rank"))
    return ranked.where(F.col("rank") <= count)


def order_versions_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history table of shop.orders: each version of an order, from when until when it held."""
    prepare(spark)
    return order_versions(order_changes(spark, data_dir).rows)


CATEGORY_WORDS = r"""
WITH words AS (
    SELECT DISTINCT store.key, piece.word
    FROM kv_store AS store, LATERAL split_words(store.value, ' ') AS piece
    WHERE piece.word <> ''
),
events AS (SELECT DISTINCT event_seq, user_id, CAST(category_id AS STRING) AS key, behavior FROM user_behavior WHERE category_id IS NOT NULL),
users AS (
    SELECT key, user_id, count(*) AS events, bool_or(lower(regexp_replace(behavior, '(?U)^\\s+|\\s+$', '')) = 'buy') AS bought
    FROM events GROUP BY key, user_id
)
SELECT word, count(DISTINCT words.key) AS categories, coalesce(sum(events), 0) AS events,
       count(DISTINCT CASE WHEN bought THEN user_id END) AS buyers
FROM words LEFT JOIN users ON words.key = users.key
GROUP BY word
"""


def category_word_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per word in category names the categories that have it, their events and their buyers.

    The query is SQL text over the feeds' views and calls the library's split function by name. Events are
    first counted per category and user, so a popular word is summed up by many tasks.
    """
    prepare(spark)
    register_feed_views(spark, data_dir)
    register_functions(spark)
    return spark.sql(CATEGORY_WORDS)


SESSION_GAP = 1800


def timed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Behaviour events with a user and a time in epoch seconds, without redelivered copies."""
    events = behavior_events(spark, data_dir).where(F.col("user_id").isNotNull() & F.col("ts").between(0, MAX_EPOCH_SECOND))
    return drop_redeliveries(events, ["event_seq"])


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's visits: runs of events with no gap above half an hour.

    Events within one half hour of the clock always belong together, so they are reduced to one row per user
    and half hour before visits are cut. A crawler thus brings no more rows to a task than anybody else.
    """
    prepare(spark)
    bought = F.count(F.when(clean_code(F.col("behavior")) == "buy", 1))
    slot = F.floor(F.col("ts") / SESSION_GAP).alias("slot")
    items = timed_events(spark, data_dir).groupBy("user_id", slot, "item_id").agg(
        F.min("ts").alias("first"), F.max("ts").alias("last"), F.count("*").alias("events"), bought.alias("purchases")
    )
    slots = items.groupBy("user_id", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    by_time = Window.partitionBy("user_id").orderBy("slot")
    before = F.lag("last").over(by_time)
    begins = F.when(before.isNull() | (F.col("first") - before > SESSION_GAP), F.col("first"))
    slots = slots.withColumn("begins", begins).select(
        "user_id", "slot", F.last("begins", ignorenulls=True).over(by_time).alias("start")
    )
    return items.join(slots, ["user_id", "slot"]).groupBy("user_id", "start").agg(
        F.timestamp_seconds(F.max("last")).alias("session_end"),
        F.sum("events").alias("events"),
        F.countDistinct("item_id").alias("items"),
        F.sum("purchases").alias("purchases"),
    ).select("user_id", F.timestamp_seconds("start").alias("session_start"), "session_end", "events", "items", "purchases")


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """For the users who first appeared on each day, how many were active again so many days later."""
    prepare(spark)
    timed = behavior_events(spark, data_dir).where(F.col("user_id").isNotNull() & F.col("ts").between(0, MAX_EPOCH_SECOND))
    days = timed.select("user_id", F.to_date(F.timestamp_seconds("ts")).alias("day")).distinct()
    days = days.withColumn("first_day", F.min("day").over(Window.partitionBy("user_id")))
    counted = days.groupBy("first_day", F.datediff("day", "first_day").alias("days_after")).agg(F.count("*").alias("active_users"))
    everyone = F.max("active_users").over(Window.partitionBy("first_day"))  # all are active on their first day
    return counted.select("first_day", "days_after", everyone.alias("first_day_users"), "active_users")


def behavior_events_cleaned(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The behaviour log as a clean event table; events that cannot be used are quarantined with a reason.

    Codes are trimmed and lower-cased, times in milliseconds recognised, and each item gets the category
    that most of its events carry. A rerun replaces table and quarantine by its own.
    """
    prepare(spark)
    out = output_dir(spark, "behavior_events_cleaned", out_dir)
    events = drop_redeliveries(behavior_events(spark, data_dir), ["event_seq"])
    code, ts = clean_code(F.col("behavior")), F.col("ts")
    time = F.when(ts.between(0, MAX_EPOCH_SECOND), F.timestamp_seconds(ts)).when(
        ts.between(MAX_EPOCH_SECOND + 1, MAX_EPOCH_SECOND * 1000 + 999), F.timestamp_millis(ts)
    )
    missing = [F.when(F.col(c).isNull(), F.lit(f"no {c}")) for c in ("user_id", "item_id", "behavior")]
    reason = F.coalesce(*missing, F.when(code == "", F.lit("empty behavior")), F.when(time.isNull(), F.lit("no time")))
    judged = BatchLog(spark, f"{out}/judged").add(events.withColumns({"reason": reason, "code": code, "event_time": time}))

    votes = judged.where("item_id IS NOT NULL AND category_id IS NOT NULL").groupBy("item_id", "category_id").count()
    usual = votes.groupBy("item_id").agg(F.max(F.struct("count", (-F.col("category_id")).alias("least"))).alias("vote"))
    usual = usual.select("item_id", (-F.col("vote.least")).alias("category_id"))
    BatchLog(spark, f"{out}/quarantine").add(judged.where("reason IS NOT NULL").drop("code", "event_time"))
    clean = judged.where("reason IS NULL").drop("category_id", "behavior").withColumnRenamed("code", "behavior").join(usual, "item_id", "left")
    return BatchLog(spark, f"{out}/events").add(
        clean.select("event_seq", "user_id", "item_id", "behavior", "category_id", "event_time")
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)

RECOMMENDED_ITEMS_SQL = """
WITH bought AS (SELECT DISTINCT user_id, item_id FROM purchase_log WHERE user_id IS NOT NULL AND item_id IS NOT NULL),
shared AS (
    SELECT a.item_id AS i, b.item_id AS j, count(*) AS users
    FROM bought a JOIN bought b ON a.user_id = b.user_id AND a.item_id <> b.item_id GROUP BY ALL
),
scored AS (
    SELECT user_id, j AS item_id, CAST(sum(users) AS BIGINT) AS score
    FROM bought JOIN shared ON item_id = i GROUP BY ALL
)
SELECT user_id, item_id, score,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) AS INTEGER) AS rank
FROM scored ANTI JOIN bought USING (user_id, item_id)
QUALIFY rank <= 10
"""

CATEGORY_VIEW_TO_BUY_SQL = r"""
WITH events AS (
    SELECT category_id, user_id, ts, lower(regexp_replace(behavior, '^\s+|\s+$', '', 'g')) AS code
    FROM user_behavior
    WHERE user_id IS NOT NULL AND category_id IS NOT NULL AND ts <= 253402300799
),
users AS (
    SELECT category_id, user_id, min(ts) FILTER (WHERE code = 'pv') AS viewed, max(ts) FILTER (WHERE code = 'buy') AS bought
    FROM events WHERE code IN ('pv', 'buy') GROUP BY category_id, user_id
)
SELECT category_id, count(viewed) AS viewers, count(bought) AS buyers,
       count(*) FILTER (WHERE viewed <= bought) AS viewed_then_bought
FROM users GROUP BY category_id
"""

THEME_PURCHASE_ATTRIBUTION_SQL = r"""
WITH clicks AS (
    SELECT user_id, item_id, theme_id,
           CASE WHEN regexp_matches(reach_time, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}$')
                THEN try_strptime(replace(reach_time, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS at
    FROM theme_click_log
),
bought AS (
    SELECT *, row_number() OVER () AS n,
           CASE WHEN regexp_matches(paytime, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$')
                THEN try_strptime(paytime, '%Y-%m-%d %H:%M:%S') END AS at
    FROM (SELECT DISTINCT * FROM purchase_log)
),
credited AS (
    SELECT b.n, b.user_id, c.theme_id
    FROM bought b LEFT JOIN clicks c ON c.user_id = b.user_id AND c.item_id = b.item_id AND c.at <= b.at
    QUALIFY row_number() OVER (PARTITION BY b.n ORDER BY c.at DESC NULLS LAST, c.theme_id) = 1
),
sold AS (SELECT theme_id, count(*) AS purchases, count(DISTINCT user_id) AS buyers FROM credited GROUP BY theme_id),
seen AS (SELECT theme_id, count(DISTINCT user_id) AS click_users FROM theme_click_log GROUP BY theme_id)
SELECT coalesce(seen.theme_id, sold.theme_id) AS theme_id, coalesce(click_users, 0) AS click_users,
       coalesce(purchases, 0) AS purchases, coalesce(buyers, 0) AS buyers
FROM seen FULL JOIN sold ON seen.theme_id = sold.theme_id
"""

CATEGORY_WORDS_SQL = r"""
WITH words AS (SELECT DISTINCT key, unnest(string_split(value, ' ')) AS word FROM kv_store),
events AS (SELECT DISTINCT * FROM user_behavior WHERE category_id IS NOT NULL)
SELECT w.word, count(DISTINCT w.key) AS categories, count(e.event_seq) AS events,
       count(DISTINCT e.user_id) FILTER (WHERE lower(regexp_replace(e.behavior, '^\s+|\s+$', '', 'g')) = 'buy') AS buyers
FROM words w LEFT JOIN events e ON CAST(e.category_id AS VARCHAR) = w.key
WHERE w.word <> '' GROUP BY w.word
"""

USER_SESSIONS_SQL = r"""
WITH events AS (SELECT DISTINCT * FROM user_behavior WHERE user_id IS NOT NULL AND ts BETWEEN 0 AND 253402300799),
gaps AS (SELECT *, ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts, event_seq) AS gap FROM events),
numbered AS (
    SELECT *, count(*) FILTER (WHERE gap IS NULL OR gap > 1800) OVER (PARTITION BY user_id ORDER BY ts, event_seq) AS session FROM gaps
)
SELECT user_id, make_timestamp(min(ts) * 1000000) AS session_start, make_timestamp(max(ts) * 1000000) AS session_end, count(*) AS events,
       count(DISTINCT item_id) AS items, count(*) FILTER (WHERE lower(regexp_replace(behavior, '^\s+|\s+$', '', 'g')) = 'buy') AS purchases
FROM numbered GROUP BY user_id, session
"""

USER_RETENTION_SQL = r"""
WITH days AS (
    SELECT DISTINCT user_id, CAST(make_timestamp(ts * 1000000) AS DATE) AS day
    FROM user_behavior WHERE user_id IS NOT NULL AND ts BETWEEN 0 AND 253402300799
),
firsts AS (SELECT user_id, min(day) AS first_day FROM days GROUP BY user_id),
sizes AS (SELECT first_day, count(*) AS first_day_users FROM firsts GROUP BY first_day)
SELECT first_day, CAST(day - first_day AS INTEGER) AS days_after, first_day_users, count(*) AS active_users
FROM days JOIN firsts USING (user_id) JOIN sizes USING (first_day) GROUP BY ALL
"""

CLEANED_EVENTS_SQL = r"""
WITH events AS (SELECT DISTINCT * FROM user_behavior),
votes AS (SELECT item_id, category_id, count(*) AS n FROM events WHERE category_id IS NOT NULL GROUP BY ALL),
usual AS (SELECT item_id, category_id FROM votes QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY n DESC, category_id) = 1)
SELECT event_seq, user_id, e.item_id, lower(regexp_replace(e.behavior, '^\s+|\s+$', '', 'g')) AS behavior, u.category_id,
       make_timestamp(CASE WHEN ts <= 253402300799 THEN ts * 1000000 ELSE ts * 1000 END) AS event_time
FROM events e LEFT JOIN usual u ON u.item_id = e.item_id
WHERE user_id IS NOT NULL AND e.item_id IS NOT NULL AND regexp_replace(e.behavior, '^\s+|\s+$', '', 'g') <> '' AND ts BETWEEN 0 AND 253402300799999
"""
