"""Top-2 changes over a stream fed one record per micro-batch, and a refreshing dimension."""

import os

import pyarrow as pa
import pyarrow.parquet as pq

from eddyline.operators.refresh import RefreshingDimension


def test_refreshing_dimension_reloads_after_ttl(spark):
    now = [0.0]
    loads = []

    def load():
        loads.append(now[0])
        return spark.createDataFrame([(len(loads),)], "version int")

    dim = RefreshingDimension(load, ttl_seconds=10, clock=lambda: now[0])
    assert dim.get().first().version == 1
    now[0] = 9.0
    assert dim.get().first().version == 1
    now[0] = 10.0
    assert dim.get().first().version == 2
