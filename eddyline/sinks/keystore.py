"""A store of keys seen by deduplication runs, for exactly-once "first sighting" across runs.

Keys are appended per (run id, batch id), each attempt in its own folder; only committed
attempts count. A batch reads every key stored before it except its
own, so a retried batch produces the same output as its first attempt, while a later run sees
everything earlier runs stored.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from eddyline.sinks.files import first_attempts

STORED = StructType(
    [
        StructField("rowkey", StringType()),
        StructField("first_seen", TimestampType()),
        StructField("run_id", LongType()),
        StructField("batch_id", LongType()),
    ]
)


class SeenKeyStore:
    def __init__(self, spark: SparkSession, path: str, earlier: DataFrame | None = None):
        """``earlier`` holds keys stored by earlier systems (``rowkey`` first column)."""
        self.spark = spark
        self.path = path.rstrip("/")
        self.earlier = earlier

    def _folder(self, run_id: int, batch_id: int) -> str:
        return f"{self.path}/run_id={run_id}/batch_id={batch_id}"

    def _committed(self, pattern: str) -> list[str]:
        return first_attempts(self.spark, f"{self.path}/{pattern}/attempt=*")

    def keys_before(self, run_id: int, batch_id: int) -> DataFrame:
        """Keys seen before this batch: earlier stores plus this store minus this batch's own."""
        parts = []
        if self.earlier is not None:
            parts.append(self.earlier.select(F.col(self.earlier.columns[0]).alias("rowkey")))
        if self._committed("run_id=*/batch_id=*"):
            stored = self.stored()
            parts.append(
                stored.where(~((F.col("run_id") == run_id) & (F.col("batch_id") == batch_id))).select("rowkey")
            )
        if not parts:
            return self.spark.createDataFrame([], "rowkey string")
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def add(self, keys: DataFrame, run_id: int, batch_id: int) -> bool:
        """Store the new keys of one batch (column ``rowkey``); a committed batch is kept."""
        folder = self._folder(run_id, batch_id)
        if first_attempts(self.spark, f"{folder}/attempt=*"):
            return False
        keys.select("rowkey", F.current_timestamp().alias("first_seen")).write.mode(
            "errorifexists"
        ).parquet(f"{folder}/attempt={uuid.uuid4().hex}")
        return True

    def stored(self) -> DataFrame:
        """Every committed key with the run and batch that stored it."""
        attempts = self._committed("run_id=*/batch_id=*")
        schema = StructType([*STORED.fields, StructField("attempt", StringType())])
        return self.spark.read.schema(schema).option("basePath", self.path).parquet(*attempts).drop("attempt")
