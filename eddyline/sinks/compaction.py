"""Move the many small minute partitions of a landed table into one partition per day.

A day with newly committed minutes, or with late rows in minutes already moved, is written anew as a
whole into a folder of its own; then the catalog's partition is pointed at it. Readers see the old day
or the new one, and a run that fails on the way leaves the old one in place. Folders of replaced days
stay until their owner clears them.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddyline.session import new_run_id
from eddyline.sinks.partitioned import PARTITION_COLUMNS, MinuteLanding
from eddyline.sinks.tables import BatchLog
from eddyline.sources.database import DATABASE


class DayTable:
    """A catalog table with the committed rows of a landing, partitioned by ``dt`` alone."""

    def __init__(self, landing: MinuteLanding, path: str):
        self.landing, self.spark, self.path = landing, landing.spark, path.rstrip("/")
        self.table = f"{DATABASE}.days_{hashlib.sha256(self.path.encode()).hexdigest()[:12]}"
        self.moves = BatchLog(self.spark, f"{self.path}_moves")

    def moved(self) -> DataFrame:
        """Each minute ever moved with the rows it had then, and the folder its day was written to."""
        if not self.moves.committed_batches():
            return self.spark.createDataFrame([], "dt string, hr string, mi string, row_count bigint, folder string")
        return self.moves.read().select(*PARTITION_COLUMNS, "row_count", "folder")

    def compact(self) -> list[str]:
        """Write the days whose committed minutes have changed since they were moved; returns them."""
        committed = self.landing.committed()
        changed = committed.join(self.moved(), [*PARTITION_COLUMNS, "row_count"], "left_anti")
        days = sorted(r.dt for r in changed.select("dt").distinct().collect())
        if days:
            minutes = committed.where(F.col("dt").isin(days))
            rows = self.landing.landed().where(F.col("dt").isin(days)).join(minutes, list(PARTITION_COLUMNS), "left_semi")
            # Small days fill a file each, large ones are spread over files of even size.
            folder = f"{self.path}/{self.moves.next_batch():08d}-{new_run_id()}"
            rows.hint("rebalance", F.col("dt")).write.partitionBy("dt").parquet(folder)
            self.moves.add(minutes.withColumn("folder", F.lit(folder)))
        self.register()
        return days

    def register(self) -> None:
        """Point the catalog at the newest folder of every day, whatever an earlier run or session left."""
        fields = [f for f in self.landing.schema.fields if f.name != "dt"]
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {DATABASE}")
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} ({columns}, dt string) USING parquet "
            f"PARTITIONED BY (dt) LOCATION '{self.path}_table'"
        )
        for day in self.moved().groupBy("dt").agg(F.max("folder").alias("folder")).collect():
            partition, place = f"PARTITION (dt='{day.dt}')", f"'{day.folder}/dt={day.dt}'"
            self.spark.sql(f"ALTER TABLE {self.table} ADD IF NOT EXISTS {partition} LOCATION {place}")
            self.spark.sql(f"ALTER TABLE {self.table} {partition} SET LOCATION {place}")
        self.spark.catalog.refreshTable(self.table)

    def read(self) -> DataFrame:
        return self.spark.table(self.table).select(*self.landing.schema.fieldNames())
