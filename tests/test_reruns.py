"""Jobs that write take in all of a changed input when they run again into the same folder, and
written tables stay exact under repeated attempts, deletes and existing catalog tables."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from eddyline import schemas
from eddyline.plans import behavior, orders_cdc, topics
from eddyline.sinks.keystore import SeenKeyStore
from eddyline.sinks.tables import BatchLog, KeyedTable
from eddyline.sources.database import register_parquet_table
from eddyline.sources.files import read_table
from tests.compare import rows_of_spark
from tests.conftest import data_root


@pytest.fixture()
def growing(scratch_dir):
    """A data folder whose feeds hold their first part; the function adds the second."""
    source, feeds = os.path.join(data_root(), "sf0.001"), ("user_behavior", "topic_log")
    tables = {name: pq.read_table(os.path.join(source, f"{name}.parquet")) for name in (*feeds, "behavior_dim")}
    folder = os.path.join(scratch_dir, "data")

    def put(name, part, rows):
        os.makedirs(os.path.join(folder, f"{name}.parquet"), exist_ok=True)
        pq.write_table(rows, os.path.join(folder, f"{name}.parquet", f"part-{part}.parquet"))

    put("behavior_dim", 0, tables["behavior_dim"])
    for name in feeds:
        put(name, 0, tables[name].slice(0, 500))
    return folder, lambda: [put(name, 1, tables[name].slice(500)) for name in feeds]


@pytest.mark.parametrize(
    "job",
    [
        behavior.distinct_users_per_behavior,
        behavior.distinct_users_per_behavior_stream,
        behavior.behavior_file_ingest,
        behavior.user_latest_row_upsert,
        behavior.user_latest_document_upsert,
        topics.behavior_topic_ingest,
        topics.resumable_topic_landing,
        orders_cdc.orders_mirror_upsert,
        orders_cdc.order_status_topic_sink,
    ],
)
def test_second_run_takes_in_new_input(spark, scratch_dir, growing, job):
    folder, grow = growing
    out = os.path.join(scratch_dir, "out")
    first = rows_of_spark(job(spark, folder, out))
    grow()
    second = rows_of_spark(job(spark, folder, out))
    assert second != first
    assert second == rows_of_spark(job(spark, folder, os.path.join(scratch_dir, "fresh")))


def test_two_finished_attempts_count_once(spark, scratch_dir):
    log = BatchLog(spark, scratch_dir)
    for _ in range(2):  # as if both had started before either finished
        spark.range(5).write.parquet(f"{log.batch_path(3)}/attempt={_}")
    assert log.read().count() == 5 == log.read_batch(3).count()
    assert log.next_batch() == 4


def test_deletes_outlive_compaction(spark, scratch_dir):
    table = KeyedTable(spark, scratch_dir, keys=["k"], order=["at"])
    row = lambda at, op: spark.createDataFrame([(1, at, "x", op)], "k int, at int, v string, _op string")
    table.upsert(row(5, "+I"))
    table.upsert(row(9, "-D"))
    assert table.compact(1)
    table.upsert(row(7, "+U"))  # older than the delete, and late
    assert table.current().count() == 0
    table.upsert(row(10, "+I"))
    assert table.current().count() == 1


def test_key_store_reads_any_number_of_times(spark, scratch_dir):
    store = SeenKeyStore(spark, scratch_dir)
    store.add(spark.createDataFrame([("a",)], "rowkey string"), 1, 0)
    assert [len(store.stored().columns) for _ in range(3)] == [4, 4, 4]


def test_catalog_registration_leaves_tables_and_views_alone(spark, scratch_dir):
    path = os.path.join(data_root(), "sf0.001", "purchase_log.parquet")
    spark.range(3).createOrReplaceTempView("purchase_log")
    spark.sql(f"CREATE TABLE IF NOT EXISTS default.purchase_log (n BIGINT) USING parquet LOCATION '{scratch_dir}/own'")
    spark.sql("INSERT OVERWRITE default.purchase_log VALUES (7)")
    try:
        name = register_parquet_table(spark, "purchase_log", path, schemas.PURCHASE)
        assert register_parquet_table(spark, "purchase_log", path, schemas.PURCHASE) == name
        assert spark.table(name).count() == spark.read.parquet(path).count()
        assert spark.table("purchase_log").count() == 3
        assert [r.n for r in spark.table("default.purchase_log").collect()] == [7]
    finally:
        spark.catalog.dropTempView("purchase_log")
        spark.sql("DROP TABLE default.purchase_log")


def test_feed_in_both_formats_is_read_whole_and_alone(spark, scratch_dir):
    events = spark.read.parquet(os.path.join(data_root(), "sf0.001", "user_behavior.parquet")).select(
        *[F.col(f.name) for f in schemas.BEHAVIOR_FILE.fields]
    )
    events.limit(30).write.parquet(f"{scratch_dir}/user_behavior.parquet")
    events.limit(20).write.csv(f"{scratch_dir}/user_behavior.csv")
    events.limit(10).write.parquet(f"{scratch_dir}/user_behavior_backup.parquet")
    assert read_table(spark, scratch_dir, "user_behavior", schemas.BEHAVIOR_FILE).count() == 50
    stream = read_table(spark, scratch_dir, "user_behavior", schemas.BEHAVIOR_FILE, streaming=True)
    query = stream.writeStream.format("parquet").option("checkpointLocation", f"{scratch_dir}/_c")
    query.trigger(availableNow=True).start(f"{scratch_dir}/copy").awaitTermination()
    assert spark.read.parquet(f"{scratch_dir}/copy").count() == 50
