"""Jobs over the order table's change-data-capture topic: decoding, re-encoding, mirroring the
table through upserts and deletes, a retracting sum and an upsert-only topic feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddyline.operators.aggregates import retractable_sum
from eddyline.operators.cdc import SQL_TIME_FORMAT, decode_canal, encode_canal
from eddyline.plans.common import output_dir, prepare, topic_log
from eddyline.plans.topics import rows_and_quarantine
from eddyline.schemas import ORDER_COLUMNS
from eddyline.sinks.tables import BatchLog, KeyedTable
from eddyline.sinks.topic import as_messages, upsert_messages
from eddyline.sources.topics import Decoded

CHANGE_TOPIC = "canal_orders"
POSITION = ["partition", "offset", "element"]


def order_changes(spark: SparkSession, data_dir: str) -> Decoded:
    """Change rows of shop.orders decoded from the change topic (column ``_op``)."""
    return decode_canal(topic_log(spark, data_dir), CHANGE_TOPIC)


def canal_decode(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Change rows: inserts, before and after images of updates, and deletes.

    Malformed envelopes are skipped: they go to the quarantine, and :func:`skipped_envelopes` counts them.
    """
    prepare(spark)
    return rows_and_quarantine(spark, order_changes(spark, data_dir), "canal_decode", out_dir).withColumnRenamed("_op", "op")


def skipped_envelopes(spark: SparkSession, out_dir: str) -> DataFrame:
    """How many malformed envelopes of each topic partition a run of :func:`canal_decode` has skipped."""
    return BatchLog(spark, f"{out_dir}/quarantine").read().groupBy("topic", "partition").agg(F.count("*").alias("skipped"))


def canal_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One change envelope per change row (DELETE for withdrawals, INSERT otherwise)."""
    prepare(spark)
    rows = order_changes(spark, data_dir).rows
    return encode_canal(rows, ORDER_COLUMNS).select(*POSITION, F.col("_op").alias("op"), "type", "value")


# The order in which one id's changes apply: execution time, envelope id, element.
CHANGE_ORDER = ["es", "canal_id", "element"]


def orders_mirror_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Keep a table equal to shop.orders by applying its changes as upserts and deletes.

    Changes are recorded per batch (a replayed batch is skipped) and folded per id by
    (es, canal_id, element, -U before +U); an id whose last change is a delete is absent.
    Returns the mirrored table.
    """
    prepare(spark)
    out = output_dir(spark, "orders_mirror_upsert", out_dir)
    changes = order_changes(spark, data_dir).rows.where(F.col("id").isNotNull())
    table = KeyedTable(spark, f"{out}/orders_mirror", keys=["id"], order=CHANGE_ORDER)
    table.upsert(changes.select("id", *CHANGE_ORDER, "_op", *[c for c in ORDER_COLUMNS if c != "id"]))
    return table.current().select(*ORDER_COLUMNS)


def order_amount_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running order amount per user in cents, retracting old values on update and delete.

    Envelopes repeated by producer retries (same envelope id) count once.
    """
    prepare(spark)
    changes = order_changes(spark, data_dir).rows
    unidentified = F.when(F.col("canal_id").isNull(), F.struct("partition", "offset"))  # counts as it is
    once = changes.withColumn("_place", unidentified).dropDuplicates(["canal_id", "_place", "element", "_op"])
    cents = (F.col("amount") * F.lit(100)).cast("bigint")
    return retractable_sum(once, ["user_id"], cents, name="amount_cents")


def order_status_topic_sink(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the current-state order changes (inserts and update-afters) as JSON messages.

    Withdrawals and deletes publish nothing, so deletes are lost on this topic. Times are
    written as ``yyyy-MM-dd HH:mm:ss``, as the change topic carries them. Returns the
    published messages with their source position.
    """
    prepare(spark)
    out = output_dir(spark, "order_status_topic_sink", out_dir)
    changes = order_changes(spark, data_dir).rows
    msgs = upsert_messages(changes, ORDER_COLUMNS, time_format=SQL_TIME_FORMAT)
    published = as_messages(msgs.select(*POSITION, "id", "status", "value"), F.col("value"))
    log = BatchLog(spark, f"{out}/order_status_topic")
    return log.add(published).select(*POSITION, "id", "status", F.col("value").cast("string").alias("value"))
