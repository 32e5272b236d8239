"""Feeds as SQL views, and per-user latest rows maintained by a streaming aggregation."""

import os

from pyspark.sql import functions as F

from eddyline.operators.dedup import keep_last_row
from eddyline.plans import behavior
from eddyline.plans.common import behavior_events, register_feed_views
from eddyline.sinks.tables import KeyedTable
from tests.compare import rows_of_spark, split_table
from tests.conftest import data_root


def test_flagship_in_spark_sql_over_views(spark):
    data_dir = os.path.join(data_root(), "odd")
    register_feed_views(spark, data_dir)
    sql = spark.sql(
        """
        WITH labels AS (
            SELECT id, max_by(c_name, update_time) AS c_name, max_by(e_name, update_time) AS e_name
            FROM behavior_dim GROUP BY id
        ),
        counts AS (SELECT behavior, count(DISTINCT user_id) AS count_unique_user FROM user_behavior GROUP BY behavior)
        SELECT l.c_name AS behavior, c.count_unique_user, c.behavior AS e_name
        FROM counts c LEFT JOIN labels l ON c.behavior = l.e_name
        """
    )
    assert rows_of_spark(sql) == rows_of_spark(behavior.distinct_users_per_behavior(spark, data_dir))


def test_latest_row_per_user_as_streaming_aggregation(spark, scratch_dir):
    src = os.path.join(data_root(), "odd")
    feed = os.path.join(scratch_dir, "feed")
    os.makedirs(feed)
    split_table(os.path.join(src, "user_behavior.parquet"), feed, "user_behavior", 3)
    table = KeyedTable(spark, os.path.join(scratch_dir, "latest"), keys=["user_id"], order=["event_seq"])
    latest = keep_last_row(behavior_events(spark, feed, streaming=True, files_per_batch=1), "user_id", "event_seq")
    q = (
        latest.writeStream.outputMode("update")
        .foreachBatch(lambda df, b: table.upsert_batch(df.withColumn("_op", F.lit("+U")), b))
        .option("checkpointLocation", os.path.join(scratch_dir, "ck"))
        .trigger(availableNow=True).start()
    )
    q.awaitTermination()
    assert rows_of_spark(table.current().select(*behavior.EVENT_COLUMNS)) == rows_of_spark(
        behavior.keep_last_row_per_user(spark, src)
    )
