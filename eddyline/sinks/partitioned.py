"""Time-partitioned Parquet landing with partition commit.

A stream lands rows under ``dt=/hr=/mi=`` folders through Spark's own file sink, whose log of
finished batches makes a crash or restart neither lose nor double a row. A partition is committed
once the watermark (the largest event time landed, less a delay) passes its minute's start plus a
commit delay: it is registered in the catalog, then marked with a ``_SUCCESS`` file. Rows that
arrive after a commit have the partition committed again. Only partition names pass through the
driver; it moves no data file.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eddyline.sinks.files import touch_all
from eddyline.sinks.tables import BatchLog
from eddyline.sources.database import DATABASE

PARTITION_COLUMNS = ("dt", "hr", "mi")
# Partitions that one catalog statement registers.
REGISTER_AT_ONCE = 1000


class MinuteLanding:
    """A table landed under ``path``, partitioned by day, hour and minute strings.

    ``event_time`` gives a landed row's time. The catalog table's name follows from the path, so
    every run into one folder works on the same table and the same commit records.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        event_time: Column,
        watermark_delay_s: int = 5,
        commit_delay_s: int = 60,
    ):
        self.spark, self.path, self.event_time = spark, path.rstrip("/"), event_time
        self.watermark_delay_s, self.commit_delay_s = watermark_delay_s, commit_delay_s
        self.schema = StructType(list(schema.fields))
        for c in PARTITION_COLUMNS:
            self.schema = self.schema.add(c, "string")
        self.table = f"{DATABASE}.landed_{hashlib.sha256(self.path.encode()).hexdigest()[:12]}"
        self.commits = BatchLog(spark, f"{self.path}_commits")
        self._counted: DataFrame | None = None

    def land(self, rows: DataFrame, trigger_interval: str | None = None):
        """Land a stream of rows that carry the table's columns; returns the query.

        Without an interval it lands what there is and stops. Rows are dealt over the writing tasks
        by ranges of their minute and a hash of the row: small minutes share a task and a file each,
        a large one, or the many rows without a time, spread over several.
        """
        self.forget_counts()
        columns = self.schema.fieldNames()
        tasks = self.spark.sparkContext.defaultParallelism * 4
        dealt = rows.select(*columns).repartitionByRange(tasks, *PARTITION_COLUMNS, F.xxhash64(*columns))
        writer = (
            dealt.writeStream.format("parquet")
            .partitionBy(*PARTITION_COLUMNS)
            .option("path", self.path)
            .option("checkpointLocation", f"{self.path}_checkpoint")
        )
        if trigger_interval:
            return writer.trigger(processingTime=trigger_interval).start()
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query

    def landed(self) -> DataFrame:
        """Every row of finished batches, committed or not, partitions as strings."""
        return self.spark.read.schema(self.schema).parquet(self.path)

    def forget_counts(self) -> None:
        """Have the partitions counted anew, as rows land."""
        if self._counted is not None:
            self._counted.unpersist()
        self._counted = None

    def counts(self) -> DataFrame:
        """Rows and latest time of each partition, counted once after a landing: a row for each partition."""
        if self._counted is None:
            held = self.landed().groupBy(*PARTITION_COLUMNS)
            held = held.agg(F.count(F.lit(1)).alias("row_count"), F.max(self.event_time).alias("last_time"))
            self._counted = held.where(F.col("dt").isNotNull()).persist()
        return self._counted

    def partitions(self) -> DataFrame:
        """Each minute partition with its ``row_count`` and whether it is ``due`` at the watermark."""
        held = self.counts()
        newest = held.agg(F.max("last_time")).first()[0]
        seconds = lambda n: F.make_dt_interval(secs=F.lit(n))
        start = F.to_timestamp(F.concat_ws(" ", "dt", F.concat_ws(":", "hr", "mi")), "yyyy-MM-dd HH:mm")
        due = F.lit(newest) - seconds(self.watermark_delay_s) > start + seconds(self.commit_delay_s)
        return held.select(*PARTITION_COLUMNS, "row_count", F.coalesce(due, F.lit(False)).alias("due"))

    def committed(self) -> DataFrame:
        """Committed partitions, each with the rows it had when last committed."""
        if not self.commits.committed_batches():
            return self.spark.createDataFrame([], "dt string, hr string, mi string, row_count bigint")
        return self.commits.read().groupBy(*PARTITION_COLUMNS).agg(F.max("row_count").alias("row_count"))

    def commit_due(self, all_partitions: bool = False) -> list[tuple[str, str, str]]:
        """Register and mark every due partition that has rows since its last commit; returns them.

        ``all_partitions`` commits the rest too: the watermark never passes the last minutes of an
        input that has ended. A crash in between leaves the records as they were, and the next call
        does the same partitions again, which changes nothing.
        """
        wanted = self.partitions().where(F.lit(all_partitions) | F.col("due")).drop("due")
        pending = wanted.join(self.committed(), [*PARTITION_COLUMNS, "row_count"], "left_anti").collect()
        if not pending:
            return []
        names = [(r.dt, r.hr, r.mi) for r in pending]
        # A catalog that lives no longer than its session has forgotten what earlier ones committed.
        forgotten = [] if self.spark.catalog.tableExists(self.table) else self.committed().collect()
        self.create_table()
        self.register([*names, *((r.dt, r.hr, r.mi) for r in forgotten)])
        touch_all(self.spark, self.path, [f"dt={d}/hr={h}/mi={m}/_SUCCESS" for d, h, m in names])
        self.commits.add(self.spark.createDataFrame(pending, "dt string, hr string, mi string, row_count bigint"))
        return names

    def register(self, names: list[tuple[str, str, str]]) -> None:
        """Add partitions to the catalog table; those it has stay as they are."""
        for i in range(0, len(names), REGISTER_AT_ONCE):
            specs = (
                f"PARTITION (dt='{d}', hr='{h}', mi='{m}') LOCATION '{self.path}/dt={d}/hr={h}/mi={m}'"
                for d, h, m in names[i : i + REGISTER_AT_ONCE]
            )
            self.spark.sql(f"ALTER TABLE {self.table} ADD IF NOT EXISTS {' '.join(specs)}")

    def create_table(self) -> None:
        """Make the external catalog table that committed partitions are added to, if it is missing.

        Its own folder stays empty: the landed one holds the file sink's log, and partitions that are
        not committed yet.
        """
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.schema.fields)
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {DATABASE}")
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} ({columns}) USING parquet "
            f"PARTITIONED BY ({', '.join(PARTITION_COLUMNS)}) LOCATION '{self.path}_table'"
        )
