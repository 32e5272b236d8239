"""Database and catalog tables used as dimensions."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def jdbc_scan(
    spark: SparkSession,
    url: str,
    table: str,
    schema: StructType,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read a database table with its declared schema.

    Only the declared columns are selected (``customSchema`` pins their Spark types), and a
    large table is read in parallel ranges of ``partition_column``.
    """
    reader = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("customSchema", ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields))
    )
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions or 8))
        )
    return reader.load().select(*[F.col(f.name) for f in schema.fields])


def catalog_table(spark: SparkSession, name: str) -> DataFrame:
    """An existing catalog table by name."""
    return spark.table(name)


# Tables that jobs register for themselves live here, apart from those of the catalog's users.
DATABASE = "eddyline"


def register_parquet_table(spark: SparkSession, name: str, path: str, schema: StructType) -> str:
    """Expose a Parquet path as an external catalog table; returns its qualified name.

    The name carries a hash of the path, so a table is made once for each path and nothing that
    exists is ever dropped or replaced.
    """
    table = f"{DATABASE}.{name}_{hashlib.sha256(path.encode()).hexdigest()[:12]}"
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {DATABASE}")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({cols}) USING parquet LOCATION '{path}'")
    spark.catalog.refreshTable(table)
    return table


def current_versions(history: DataFrame, key: str, version_col: str) -> DataFrame:
    """The row with the latest ``version_col`` per ``key``: the dimension as it stands now.

    Written as a max over a struct led by the version, so it aggregates partially before the
    shuffle and a key with a long history never lands whole on one task.
    """
    cols = [c for c in history.columns]
    picked = history.groupBy(key).agg(
        F.max(F.struct(F.col(version_col).alias("_v"), *[F.col(c) for c in cols if c != key])).alias("_r")
    )
    return picked.select(*[F.col(key) if c == key else F.col(f"_r.{c}").alias(c) for c in cols])


def bucketed_table(rows: DataFrame, name: str, keys: Sequence[str], path: str) -> DataFrame:
    """Store rows under the new folder ``path`` as a catalog table dealt into buckets by ``keys``.

    Joins on the keys then leave these rows where they are and move the other side only, which pays when
    many small batches look them up. The table's name follows from ``name`` and the folder.
    """
    spark = rows.sparkSession
    table = f"{DATABASE}.{name}_{hashlib.sha256(path.encode()).hexdigest()[:12]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {DATABASE}")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))  # fewer would have Spark deal both sides anew
    dealt = rows.repartition(buckets, *keys)  # one file for each bucket
    dealt.write.bucketBy(buckets, *keys).sortBy(*keys).option("path", path).saveAsTable(table)
    return spark.table(table)
