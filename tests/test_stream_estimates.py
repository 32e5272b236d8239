"""Distinct-user estimates kept as bounded sketches on a stream end where the batch job ends."""

import os

from eddyline.operators.aggregates import approx_count_distinct_by
from eddyline.plans import behavior
from eddyline.plans.common import behavior_events
from tests.compare import rows_of_spark, split_table
from tests.conftest import data_root


def test_streaming_estimates_equal_batch(spark, scratch_dir):
    src = os.path.join(data_root(), "sf0.01")
    feed = os.path.join(scratch_dir, "feed")
    os.makedirs(feed)
    split_table(os.path.join(src, "user_behavior.parquet"), feed, "user_behavior", 3)
    est = approx_count_distinct_by(
        behavior_events(spark, feed, streaming=True, files_per_batch=1), ["behavior"], "user_id", "approx_count_unique_user"
    )
    q = (
        est.writeStream.outputMode("complete").format("memory").queryName("estimates")
        .option("checkpointLocation", os.path.join(scratch_dir, "ck"))
        .trigger(availableNow=True).start()
    )
    q.awaitTermination()
    assert len(q.recentProgress) >= 3
    assert rows_of_spark(spark.table("estimates")) == rows_of_spark(
        behavior.approx_distinct_users_per_behavior(spark, src)
    )
