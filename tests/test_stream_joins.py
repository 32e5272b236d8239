"""Stream-to-stream joins: the unbounded inner join equals its batch result, and the interval
join with 5 s watermarks drops a row that arrives behind the watermark."""

import os
import random

import pyarrow as pa
import pyarrow.parquet as pq

from eddyline.operators.joins import equi_join
from eddyline.plans import topics
from eddyline.plans.common import topic_log
from eddyline.sources.topics import decode_order_items_csv, decode_orders_csv
from tests.compare import rows_of_spark, split_table
from tests.conftest import data_root


def _run(df, scratch_dir, name):
    out = os.path.join(scratch_dir, name)
    q = (
        df.writeStream.format("parquet").option("path", out)
        .option("checkpointLocation", os.path.join(scratch_dir, f"{name}_ck"))
        .outputMode("append").trigger(availableNow=True).start()
    )
    q.awaitTermination()
    return df.sparkSession.read.parquet(out)


def test_inner_stream_join_equals_batch(spark, scratch_dir):
    src = os.path.join(data_root(), "sf0.001")
    feed = os.path.join(scratch_dir, "feed")
    os.makedirs(feed)
    split_table(os.path.join(src, "topic_log.parquet"), feed, "topic_log", 3)
    log = topic_log(spark, feed, streaming=True, files_per_batch=1)
    orders = decode_orders_csv(log).rows.select(*topics.ORDER_COLUMNS)
    items = decode_order_items_csv(log).rows.select(*topics.ITEM_COLUMNS)
    joined = equi_join(orders, items, [("order_id", "order_id")]).select(*topics.JOINED_COLUMNS)
    got = _run(joined, scratch_dir, "inner")
    assert rows_of_spark(got) == rows_of_spark(topics.order_item_inner_join(spark, src))


def _csv_messages(rows, topic):
    return {
        "key": pa.array([None] * len(rows), pa.binary()),
        "value": pa.array([r.encode() for r in rows], pa.binary()),
        "topic": [topic] * len(rows),
        "partition": pa.array([0] * len(rows), pa.int32()),
        "offset": pa.array(range(len(rows)), pa.int64()),
        "timestamp": pa.array([0] * len(rows), pa.timestamp("us", tz="UTC")),
        "timestampType": pa.array([0] * len(rows), pa.int32()),
    }


def test_interval_join_drops_rows_behind_the_watermark(spark, scratch_dir):
    feed = os.path.join(scratch_dir, "feed")
    os.makedirs(os.path.join(feed, "topic_log.parquet"))
    # Both sides see second 1000 first, then (one batch later) 900 and 997, each with its own
    # order id. Spark drops rows behind the watermark of the previous batch, so the late rows
    # come in the third batch, after a neutral second batch.
    steps = [
        (["1,1,1000"], ["1,11,1000"]),
        (["4,4,1001"], ["4,44,1001"]),
        (["2,2,900", "3,3,997"], ["2,22,900", "3,33,997"]),
    ]
    for i, (orders, items) in enumerate(steps):
        table = pa.table({k: list(a) + list(b) for (k, a), (_, b) in zip(
            _csv_messages(orders, "order_csv").items(), _csv_messages(items, "order_item_csv").items())})
        path = os.path.join(feed, "topic_log.parquet", f"part-{i}.parquet")
        pq.write_table(table, path)
        os.utime(path, (1_000_000 + i * 10, 1_000_000 + i * 10))
    log = topic_log(spark, feed, streaming=True, files_per_batch=1)
    joined = topics.matched_within_ten_seconds(decode_orders_csv(log).rows, decode_order_items_csv(log).rows)
    got = sorted(r.order_id for r in _run(joined.select("order_id", "item_id"), scratch_dir, "interval").collect())
    assert got == [1, 3, 4]


def test_interval_stream_equals_batch_when_rows_are_in_time(spark, scratch_dir):
    """Made-up messages, each at most four seconds behind the newest one."""
    rng, feed = random.Random(4), os.path.join(scratch_dir, "feed")
    os.makedirs(os.path.join(feed, "topic_log.parquet"))
    for batch in range(5):
        times = sorted(1000 + 20 * batch + rng.randrange(20) for _ in range(60))
        late = lambda t: t - rng.randrange(5)
        orders = [f"1,{rng.randrange(40)},{late(t)}" for t in times]
        items = [f"{rng.randrange(40)},{i},{late(t)}" for i, t in enumerate(times)]
        sides = [_csv_messages(orders, "order_csv"), _csv_messages(items, "order_item_csv")]
        table = pa.table({k: [x for side in sides for x in list(side[k])] for k in sides[0]})
        path = os.path.join(feed, "topic_log.parquet", f"part-{batch}.parquet")
        pq.write_table(table, path)
        os.utime(path, (1_000_000 + batch * 10, 1_000_000 + batch * 10))
    log = topic_log(spark, feed, streaming=True, files_per_batch=1)
    joined = topics.matched_within_ten_seconds(decode_orders_csv(log).rows, decode_order_items_csv(log).rows)
    streamed = rows_of_spark(_run(joined, scratch_dir, "in_time"))
    assert streamed == rows_of_spark(topics.order_item_interval_join(spark, feed)) and len(streamed) > 50
