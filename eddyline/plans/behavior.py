"""Jobs over the behaviour log: distinct users per behaviour (the flagship), labels, first and
last rows, duplicate tagging and keyed upserts."""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eddyline import schemas
from eddyline.functions.scalars import epoch_seconds_to_timestamp
from eddyline.operators.aggregates import (
    approx_count_distinct_by,
    count_distinct_by,
    first_values,
    last_values,
)
from eddyline.operators.dedup import (
    drop_redeliveries,
    first_rows_of_new_keys,
    keep_first_row,
    keep_last_row,
    tag_duplicates,
    user_rowkey,
)
from eddyline.operators.joins import as_of_join, kv_lookup, lookup_join
from eddyline.plans.common import (
    behavior_dim_history,
    behavior_dim_now,
    behavior_events,
    kv_store,
    output_dir,
    prepare,
    seen_rowkeys,
)
from eddyline.sinks.keystore import SeenKeyStore
from eddyline.sinks.tables import BatchLog, KeyedTable
from eddyline.sinks.topic import json_value
from eddyline.sources.arrivals import arrive_in_parts, arrived
from eddyline.sources.database import current_versions, jdbc_scan

EVENT_COLUMNS = ["event_seq", "user_id", "item_id", "category_id", "behavior", "ts"]
USER_VALUE_COLUMNS = ["item_id", "behavior", "category_id", "ts"]
# Snapshot boundary of the behaviour-count diff: 2026-03-04 12:00 UTC in epoch seconds.
COUNT_SNAPSHOT_BOUNDARY = 1772625600


# ---------------------------------------------------------------- distinct users per behaviour


def label_counts(counts: DataFrame, labels_now: DataFrame) -> DataFrame:
    """Attach the label of each behaviour code: ``(behavior=label, count_unique_user, e_name)``."""
    joined = lookup_join(counts, labels_now.select("e_name", "c_name"), "behavior", "e_name")
    return joined.select(
        F.col("c_name").alias("behavior"),
        F.col("count_unique_user"),
        counts["behavior"].alias("e_name"),
    )


def distinct_users_counts(events: DataFrame) -> DataFrame:
    """Distinct non-null users per exact behaviour value; null behaviour is one group."""
    return count_distinct_by(events, ["behavior"], "user_id", "count_unique_user")


def distinct_users_per_behavior(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """The flagship: distinct users per behaviour, labelled, upserted into the result table.

    Reads the behaviour files with their declared schema, counts distinct users per exact
    behaviour value, joins the current label of the code, and upserts the rows into a table
    keyed by ``e_name``. Returns the table's content after the run. The streaming form, with
    restart from a checkpoint, is :func:`eddyline.streaming.flagship.run_distinct_users_stream`.
    """
    prepare(spark)
    out = output_dir(spark, "distinct_users_per_behavior", out_dir)
    rows = label_counts(distinct_users_counts(behavior_events(spark, data_dir)), behavior_dim_now(spark, data_dir))
    table = result_table(spark, out)
    table.upsert(rows)
    return table.current().select("behavior", "count_unique_user", "e_name")


def distinct_users_per_behavior_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """The flagship run as a stream over the behaviour files, stopped and restarted.

    The first run processes the files present and stops; the second resumes from the
    checkpoint and finds nothing new, leaving the result table unchanged. Returns the table.
    """
    from eddyline.streaming.flagship import current_result, run_distinct_users_stream

    prepare(spark)
    out = output_dir(spark, "distinct_users_per_behavior_stream", out_dir)
    run_distinct_users_stream(spark, data_dir, out)
    run_distinct_users_stream(spark, data_dir, out)
    return current_result(spark, out)


def result_table(spark: SparkSession, out: str) -> KeyedTable:
    """The flagship's result table, keyed by code. A running distinct count never falls, so
    the largest count is the current one, whatever order batches are replayed in."""
    return KeyedTable(spark, f"{out}/result", keys=["e_name"], order=["count_unique_user"])


def clean_code(behavior: Column) -> Column:
    """A behaviour code without white space around it, lower-cased."""
    return F.lower(F.regexp_replace(behavior, r"(?U)^\s+|\s+$", ""))


def daily_codes(events: DataFrame) -> DataFrame:
    """``day`` (UTC), cleaned ``code`` and ``user_id`` of each event.

    Rows with a null or out-of-range ``ts`` (milliseconds sent as seconds) and rows whose code
    is null or empty after cleaning are left out.
    """
    day = F.to_date(epoch_seconds_to_timestamp(F.col("ts")))
    return events.select(day.alias("day"), clean_code(F.col("behavior")).alias("code"), "user_id").where(
        F.col("day").isNotNull() & F.col("code").isNotNull() & (F.col("code") != "")
    )


def distinct_users_per_behavior_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users per UTC day and cleaned behaviour code (trimmed, lower-cased)."""
    prepare(spark)
    cleaned = daily_codes(behavior_events(spark, data_dir))
    return count_distinct_by(cleaned, ["day", "code"], "user_id", "count_unique_user")


def approx_distinct_users_per_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users per exact behaviour value (HyperLogLog++, within 2%)."""
    prepare(spark)
    return approx_count_distinct_by(
        behavior_events(spark, data_dir), ["behavior"], "user_id", "approx_count_unique_user"
    )


def behavior_count_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change between two snapshots of distinct users per behaviour.

    Snapshot A covers events before the boundary, B all events. Both come from one scan and
    one shuffle of distinct pairs; behaviours new in B give ``+I``, changed counts a
    ``-U``/``+U`` pair.
    """
    prepare(spark)
    ev = behavior_events(spark, data_dir)
    in_a = (F.col("ts").isNotNull() & (F.col("ts") < COUNT_SNAPSHOT_BOUNDARY)).cast("int")
    # One pass to distinct (behaviour, user) pairs, each flagged when it occurs before the
    # boundary; both snapshots are then plain counts over those pairs (no row expansion).
    pairs = ev.groupBy("behavior", "user_id").agg(F.max(in_a).alias("in_a"))
    snap = pairs.groupBy("behavior").agg(
        F.count(F.when(F.col("in_a") == 1, F.col("user_id"))).alias("a"),
        F.max("in_a").alias("in_a"),
        F.count("user_id").alias("b"),
    )
    change = lambda op, n: F.struct(F.lit(op).alias("op"), F.col("behavior"), F.col(n).alias("count_unique_user"))
    changes = (
        F.when(F.col("in_a") == 0, F.array(change("+I", "b")))
        .when(F.col("a") != F.col("b"), F.array(change("-U", "a"), change("+U", "b")))
    )
    return snap.select(F.explode(changes).alias("c")).select("c.*")


# ---------------------------------------------------------------- ingest and enrichment


def behavior_dim_snapshot(
    spark: SparkSession,
    data_dir: str,
    jdbc_url: str | None = None,
    jdbc_table: str = "behavior_dim",
    jdbc_properties: dict[str, str] | None = None,
) -> DataFrame:
    """The behaviour label table as it stands now: per id, its row with the latest update time.

    The table is read with its declared schema, from the database when ``jdbc_url`` is given
    (only the declared columns are selected), otherwise from the data folder's copy.
    """
    prepare(spark)
    if jdbc_url:
        history = jdbc_scan(spark, jdbc_url, jdbc_table, schemas.BEHAVIOR_DIM, jdbc_properties)
    else:
        history = behavior_dim_history(spark, data_dir)
    return current_versions(history, "id", "update_time").select("id", "c_name", "e_name", "update_time")


def file_ingest_rows(events: DataFrame) -> DataFrame:
    """Behaviour rows in the sink's column order with ``ts`` as event time (seconds, UTC)."""
    return events.select(
        "event_seq",
        "user_id",
        "item_id",
        "behavior",
        "category_id",
        epoch_seconds_to_timestamp(F.col("ts")).alias("ts"),
    )


def behavior_file_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the behaviour files and write them to the behaviour sink table.

    Columns bind to the sink by position in its order. A rerun into the same folder replaces the
    table's content with the files as they are then. Returns the written table.
    """
    prepare(spark)
    out = output_dir(spark, "behavior_file_ingest", out_dir)
    sink = BatchLog(spark, f"{out}/behavior_sink")
    return sink.add(file_ingest_rows(behavior_events(spark, data_dir)))


def behavior_label_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each behaviour event with the current label of its code (null when none matches)."""
    prepare(spark)
    ev = behavior_events(spark, data_dir)
    labels = behavior_dim_now(spark, data_dir).select("e_name", "c_name")
    return lookup_join(ev, labels, "behavior", "e_name").select(*EVENT_COLUMNS, "c_name")


def label_as_of_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each behaviour event with the label version in effect at the event's own time."""
    prepare(spark)
    ev = behavior_events(spark, data_dir)
    history = behavior_dim_history(spark, data_dir).select("id", "e_name", "c_name", "update_time")
    joined = as_of_join(
        ev, history, "behavior", "e_name", F.timestamp_seconds(F.col("ts")), "id", "update_time"
    )
    return joined.select(*EVENT_COLUMNS, "c_name")


def category_lookup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events probed against the key-value store by category id (kept with their user)."""
    ev = behavior_events(spark, data_dir)
    return kv_lookup(ev, F.col("category_id").cast("string"), kv_store(spark, data_dir))


def category_kv_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event with the category name stored under its category id ('' on a miss)."""
    prepare(spark)
    return category_lookup_rows(spark, data_dir).select(
        "event_seq", "category_id", "probe_key", "kv_key", "kv_value"
    )


def category_name_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and distinct users per looked-up category name."""
    prepare(spark)
    rows = category_lookup_rows(spark, data_dir)
    # Rows are first counted per (name, user), then per name: one shuffle of partial counts,
    # no row expansion for mixing a distinct count with a plain one.
    pairs = rows.groupBy(F.col("kv_value").alias("category_name"), "user_id").agg(F.count(F.lit(1)).alias("n"))
    return pairs.groupBy("category_name").agg(
        F.sum("n").alias("events"), F.count("user_id").alias("distinct_users")
    )


# ---------------------------------------------------------------- first and last rows


def redelivery_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per arrival sequence number: redelivered copies dropped."""
    prepare(spark)
    return drop_redeliveries(behavior_events(spark, data_dir), ["event_seq"])


def keep_first_row_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's earliest arriving event, whole (null users form one group)."""
    prepare(spark)
    return keep_first_row(behavior_events(spark, data_dir), "user_id", "event_seq")


def keep_last_row_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's latest arriving event, whole (null users form one group)."""
    prepare(spark)
    return keep_last_row(behavior_events(spark, data_dir), "user_id", "event_seq")


def first_value_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, the first non-null value of each column in arrival order."""
    prepare(spark)
    return first_values(behavior_events(spark, data_dir), "user_id", "event_seq", USER_VALUE_COLUMNS)


def last_value_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, the last non-null value of each column in arrival order."""
    prepare(spark)
    return last_values(behavior_events(spark, data_dir), "user_id", "event_seq", USER_VALUE_COLUMNS)


# ---------------------------------------------------------------- dedup across runs


def _run_number() -> int:
    return int(time.time() * 1000)


def dedup_tag_users(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_id: int | None = None,
    batch_id: int = 0,
) -> DataFrame:
    """Tag every event -1 on its user key's first sighting ever, else 1, and fan out.

    The tagging runs once and is written to the first output (all rows); the second output
    (the -1 rows) and the new keys for the store are read from that written result, so every
    output agrees on which row was first. Returns the first output.
    """
    prepare(spark)
    out = output_dir(spark, "dedup_tag_users", out_dir)
    run_id = run_id if run_id is not None else _run_number()
    store = SeenKeyStore(spark, f"{out}/seen_keys", seen_rowkeys(spark, data_dir))
    ev = behavior_events(spark, data_dir).withColumn("rowkey", user_rowkey(F.col("user_id")))
    tagged = tag_duplicates(ev, "rowkey", "event_seq", store.keys_before(run_id, batch_id))
    all_rows = BatchLog(spark, f"{out}/tagged_all/run_id={run_id}")
    all_rows.write_batch(tagged, batch_id)
    written = all_rows.read_batch(batch_id)
    firsts = written.where(F.col("is_duplicate") == -1)
    BatchLog(spark, f"{out}/tagged_new/run_id={run_id}").write_batch(firsts, batch_id)
    store.add(firsts.select("rowkey"), run_id, batch_id)
    return written.select(*EVENT_COLUMNS, "rowkey", "is_duplicate")


def dedup_tag_users_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The same tags from a stream that takes the log in as it arrived, stopped and restarted between parts.

    Keys are remembered across batches, restarts and runs. Returns the first output.
    """
    from eddyline.streaming.dedup import run_dedup_tag_stream

    prepare(spark)
    out = output_dir(spark, "dedup_tag_users_stream", out_dir)
    log = behavior_events(spark, data_dir)

    def take_in() -> None:
        run_dedup_tag_stream(spark, arrived(log, f"{out}/feed"), seen_rowkeys(spark, data_dir, streaming=True), out, run_id=0)

    arrive_in_parts(log, "event_seq", f"{out}/feed", take_in)
    return BatchLog(spark, f"{out}/tagged_all").read().select(*EVENT_COLUMNS, "rowkey", "is_duplicate")


def behavior_counts_flattened_max(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Running distinct users per behaviour forwarded as a flat stream, then labelled and recovered.

    The flat rows carry no change kind: each count appears when it is published and again when a
    newer one withdraws it. As a count never falls, the largest is the current one. Written to the
    result table, whose rows are returned.
    """
    from eddyline.streaming.flagship import run_flat_counts_stream

    prepare(spark)
    out = output_dir(spark, "behavior_counts_flattened_max", out_dir)
    run_flat_counts_stream(spark, data_dir, out).createOrReplaceTempView("flat_behavior_counts")
    behavior_dim_now(spark, data_dir).createOrReplaceTempView("current_behavior_labels")
    labelled = spark.sql(
        """
        SELECT l.c_name AS behavior, max(c.count_unique_user) AS count_unique_user, c.behavior AS e_name
        FROM flat_behavior_counts c LEFT JOIN current_behavior_labels l ON c.behavior = l.e_name
        GROUP BY l.c_name, c.behavior
        """
    )
    return BatchLog(spark, f"{out}/result").add(labelled)


def dedup_across_runs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_id: int | None = None,
    batch_id: int = 0,
) -> DataFrame:
    """The first event of each user key never seen before, by this run or earlier ones.

    New keys are stored with this run's id and batch id. A retried batch excludes only its own
    stored keys, so it repeats its output; a later run on the same input outputs nothing.
    """
    prepare(spark)
    out = output_dir(spark, "dedup_across_runs", out_dir)
    run_id = run_id if run_id is not None else _run_number()
    store = SeenKeyStore(spark, f"{out}/seen_keys", seen_rowkeys(spark, data_dir))
    ev = behavior_events(spark, data_dir).withColumn("rowkey", user_rowkey(F.col("user_id")))
    new_rows = first_rows_of_new_keys(ev, "rowkey", "event_seq", store.keys_before(run_id, batch_id))
    log = BatchLog(spark, f"{out}/output/run_id={run_id}")
    log.write_batch(new_rows, batch_id)
    written = log.read_batch(batch_id)
    store.add(written.select("rowkey"), run_id, batch_id)
    return written.select(*EVENT_COLUMNS, "rowkey")


# ---------------------------------------------------------------- keyed upserts


def latest_rows(events: DataFrame) -> DataFrame:
    """The latest event per non-null user as upsert changes, ordered by ``event_seq``."""
    users = events.where(F.col("user_id").isNotNull())
    return keep_last_row(users, "user_id", "event_seq").withColumn("_op", F.lit("+U"))


def user_latest_row_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Keep one current row per user (the latest event) in a keyed table; each run adds what is new."""
    prepare(spark)
    out = output_dir(spark, "user_latest_row_upsert", out_dir)
    table = KeyedTable(spark, f"{out}/user_latest", keys=["user_id"], order=["event_seq"])
    table.upsert(latest_rows(behavior_events(spark, data_dir)))
    return table.current().select("user_id", "item_id", "behavior", "category_id", "ts")


DOCUMENT_FIELDS = ["user_id", "item_id", "behavior", "category_id", "ts"]


def user_documents(events: DataFrame) -> DataFrame:
    """One JSON document per user: ``doc_id`` (the id as text) and the latest event as body."""
    return latest_rows(events).select(
        F.col("user_id").cast("string").alias("doc_id"),
        json_value(DOCUMENT_FIELDS).alias("body"),
        "event_seq",
        "_op",
    )


def user_latest_document_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Keep one JSON document per user in a document index, upserted in bulk by ``doc_id``.

    The index here is a keyed table; ``BulkPolicy`` carries the bulk settings (flush after
    1 action, 1 MB or 1 s; 3 retries 1 s apart) used for a search-engine connector.
    """
    from eddyline.sinks.documents import BulkPolicy, upsert_documents

    prepare(spark)
    out = output_dir(spark, "user_latest_document_upsert", out_dir)
    index = KeyedTable(spark, f"{out}/user_index", keys=["doc_id"], order=["event_seq"])
    upsert_documents(index, user_documents(behavior_events(spark, data_dir)), index.log.next_batch(), BulkPolicy())
    docs = index.current()
    body_schema = "user_id bigint, item_id bigint, behavior string, category_id bigint, ts bigint"
    parsed = docs.select("doc_id", F.from_json("body", body_schema).alias("b"))
    return parsed.select("doc_id", *[F.col(f"b.{c}").alias(c) for c in DOCUMENT_FIELDS])


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Plain SQL statements of what several jobs return, over the feeds registered as views under
# their own names. The tests run them in DuckDB and compare with the Spark jobs.

CURRENT_LABELS_CTE = """
current_labels AS (
    SELECT * FROM behavior_dim
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY update_time DESC) = 1
)"""

DISTINCT_USERS_PER_BEHAVIOR_SQL = f"""
WITH {CURRENT_LABELS_CTE},
counts AS (
    SELECT behavior, count(DISTINCT user_id) AS count_unique_user
    FROM user_behavior GROUP BY behavior
)
SELECT l.c_name AS behavior, c.count_unique_user, c.behavior AS e_name
FROM counts c LEFT JOIN current_labels l ON c.behavior = l.e_name
"""

DISTINCT_USERS_PER_DAY_SQL = r"""
WITH cleaned AS (
    SELECT CAST(make_timestamp(ts * 1000000) AS DATE) AS day,
           lower(regexp_replace(behavior, '^\s+|\s+$', '', 'g')) AS code,
           user_id
    FROM user_behavior
    WHERE ts IS NOT NULL AND ts <= 253402300799
)
SELECT day, code, count(DISTINCT user_id) AS count_unique_user
FROM cleaned WHERE code IS NOT NULL AND code <> ''
GROUP BY day, code
"""

BEHAVIOR_COUNT_CHANGES_SQL = """
WITH snap AS (
    SELECT behavior,
           count(DISTINCT CASE WHEN ts < 1772625600 THEN user_id END) AS a,
           max(CASE WHEN ts < 1772625600 THEN 1 ELSE 0 END) AS in_a,
           count(DISTINCT user_id) AS b
    FROM user_behavior GROUP BY behavior
)
SELECT '+I' AS op, behavior, b AS count_unique_user FROM snap WHERE in_a = 0
UNION ALL SELECT '-U', behavior, a FROM snap WHERE in_a = 1 AND a <> b
UNION ALL SELECT '+U', behavior, b FROM snap WHERE in_a = 1 AND a <> b
"""

BEHAVIOR_DIM_SNAPSHOT_SQL = """
SELECT id, c_name, e_name, update_time FROM behavior_dim
QUALIFY row_number() OVER (PARTITION BY id ORDER BY update_time DESC) = 1
"""

BEHAVIOR_FILE_INGEST_SQL = """
SELECT event_seq, user_id, item_id, behavior, category_id,
       CASE WHEN ts <= 253402300799 THEN make_timestamp(ts * 1000000) END AS ts
FROM user_behavior
"""

LABEL_LOOKUP_SQL = f"""
WITH {CURRENT_LABELS_CTE}
SELECT e.event_seq, e.user_id, e.item_id, e.category_id, e.behavior, e.ts, l.c_name
FROM user_behavior e LEFT JOIN current_labels l ON e.behavior = l.e_name
"""

LABEL_AS_OF_EVENT_TIME_SQL = """
WITH versions AS (
    SELECT e_name, c_name, update_time AS valid_from,
           lead(update_time) OVER (PARTITION BY id ORDER BY update_time) AS valid_to
    FROM behavior_dim
)
SELECT e.event_seq, e.user_id, e.item_id, e.category_id, e.behavior, e.ts, v.c_name
FROM user_behavior e LEFT JOIN versions v
  ON e.behavior = v.e_name
 AND v.valid_from <= to_timestamp(e.ts)
 AND (v.valid_to IS NULL OR to_timestamp(e.ts) < v.valid_to)
"""

CATEGORY_LOOKUP_CTE = """
probed AS (
    SELECT e.event_seq, e.user_id, e.category_id,
           CAST(e.category_id AS VARCHAR) AS probe_key,
           CASE WHEN k.key IS NOT NULL THEN k.key
                WHEN e.category_id IS NOT NULL THEN CAST(e.category_id AS VARCHAR) END AS kv_key,
           CASE WHEN k.key IS NOT NULL THEN k.value
                WHEN e.category_id IS NOT NULL THEN '' END AS kv_value
    FROM user_behavior e LEFT JOIN kv_store k ON CAST(e.category_id AS VARCHAR) = k.key
)"""

CATEGORY_KV_LOOKUP_SQL = f"""
WITH {CATEGORY_LOOKUP_CTE}
SELECT event_seq, category_id, probe_key, kv_key, kv_value FROM probed
"""

CATEGORY_NAME_EVENT_COUNTS_SQL = f"""
WITH {CATEGORY_LOOKUP_CTE}
SELECT kv_value AS category_name, count(*) AS events, count(DISTINCT user_id) AS distinct_users
FROM probed GROUP BY kv_value
"""

REDELIVERY_DEDUP_SQL = "SELECT DISTINCT * FROM user_behavior"

FIRST_ROW_PER_USER_SQL = """
SELECT * FROM user_behavior
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY event_seq) = 1
"""

LAST_ROW_PER_USER_SQL = """
SELECT * FROM user_behavior
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY event_seq DESC) = 1
"""

FIRST_VALUES_PER_USER_SQL = """
SELECT user_id,
       arg_min(item_id, event_seq) FILTER (WHERE item_id IS NOT NULL) AS item_id,
       arg_min(behavior, event_seq) FILTER (WHERE behavior IS NOT NULL) AS behavior,
       arg_min(category_id, event_seq) FILTER (WHERE category_id IS NOT NULL) AS category_id,
       arg_min(ts, event_seq) FILTER (WHERE ts IS NOT NULL) AS ts
FROM user_behavior GROUP BY user_id
"""

LAST_VALUES_PER_USER_SQL = """
SELECT user_id,
       arg_max(item_id, event_seq) FILTER (WHERE item_id IS NOT NULL) AS item_id,
       arg_max(behavior, event_seq) FILTER (WHERE behavior IS NOT NULL) AS behavior,
       arg_max(category_id, event_seq) FILTER (WHERE category_id IS NOT NULL) AS category_id,
       arg_max(ts, event_seq) FILTER (WHERE ts IS NOT NULL) AS ts
FROM user_behavior GROUP BY user_id
"""

TAGGED_USERS_SQL = """
WITH keyed AS (
    SELECT *, coalesce(CAST(user_id AS VARCHAR), '') AS rowkey,
           row_number() OVER (PARTITION BY coalesce(CAST(user_id AS VARCHAR), '') ORDER BY event_seq) AS rn
    FROM user_behavior
)
SELECT event_seq, user_id, item_id, category_id, behavior, ts, rowkey,
       CAST(CASE WHEN rn = 1 AND rowkey NOT IN (SELECT rowkey FROM seen_rowkeys) THEN -1 ELSE 1 END AS INTEGER)
           AS is_duplicate
FROM keyed
"""

NEW_KEYS_FIRST_ROWS_SQL = """
SELECT event_seq, user_id, item_id, category_id, behavior, ts, rowkey
FROM (SELECT *, coalesce(CAST(user_id AS VARCHAR), '') AS rowkey FROM user_behavior)
WHERE rowkey NOT IN (SELECT rowkey FROM seen_rowkeys)
QUALIFY row_number() OVER (PARTITION BY rowkey ORDER BY event_seq) = 1
"""

USER_LATEST_ROW_SQL = """
SELECT user_id, item_id, behavior, category_id, ts FROM user_behavior
WHERE user_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY event_seq DESC) = 1
"""

USER_LATEST_DOCUMENT_SQL = """
SELECT CAST(user_id AS VARCHAR) AS doc_id, user_id, item_id, behavior, category_id, ts FROM user_behavior
WHERE user_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY event_seq DESC) = 1
"""
