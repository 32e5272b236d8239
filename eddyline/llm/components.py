"""Connected components of a graph whose edges never leave Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddyline.session import run_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (its component's smallest node) for every node of the edges ``a``, ``b``.

    In turn, each node's larger neighbours and its smaller ones are tied to the smallest neighbour,
    until nothing changes; long chains shrink to stars in a few rounds. Each round is written to the
    shared folder, so a lost executor costs one round at most.
    """
    spark, path = edges.sparkSession, run_dir(edges.sparkSession, "components")
    links = edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links.write.parquet(f"{path}/0")
    turn, before = 0, None
    while True:
        links = spark.read.parquet(f"{path}/{turn}")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                links.select("b", "b").distinct()
            )
        before = state
        both = links.union(links.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.join(low, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.filter("a <> b").distinct()
        down = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(down, "a").select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
        small.select("e.*").filter("a <> b").distinct().write.parquet(f"{path}/{turn + 1}")
        turn += 1
