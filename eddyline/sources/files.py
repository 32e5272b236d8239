"""File sources with declared schemas (delimited text and Parquet), batch or streaming."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eddyline.sinks.files import exists


def csv_scan(
    spark: SparkSession,
    path: str,
    schema: StructType,
    delimiter: str = ",",
    streaming: bool = False,
    header: bool = False,
    **options: str,
) -> DataFrame:
    """Read delimited text into typed columns by position, with the declared schema.

    Malformed fields become null (PERMISSIVE) rather than failing the whole job; the schema is
    never inferred, so a file with an extra or missing column cannot change the table's type.
    """
    reader = spark.readStream if streaming else spark.read
    return (
        reader.schema(schema)
        .option("sep", delimiter)
        .option("header", str(header).lower())
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .options(**options)
        .csv(path)
    )


def parquet_scan(
    spark: SparkSession, path: str, schema: StructType, streaming: bool = False, **options: str
) -> DataFrame:
    """Read Parquet with a declared schema; as a stream, new files are picked up as they land."""
    reader = spark.readStream if streaming else spark.read
    reader = reader.schema(schema)
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.parquet(path)


def table_path(data_dir: str, name: str) -> str:
    """Location of one feed or store inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    schema: StructType,
    streaming: bool = False,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a named feed of a data folder with its declared schema.

    ``files_per_batch`` bounds a stream's micro-batches; by default one takes every new file.
    The feed is ``<name>.parquet`` or delimited text ``<name>.csv`` (no header, columns by
    position), each a file or a folder of files; where both exist, their rows are read together.
    """
    base = f"{data_dir.rstrip('/')}/{name}"
    options = {"maxFilesPerTrigger": str(files_per_batch)} if streaming and files_per_batch else {}
    delimited = exists(spark, f"{base}.csv")
    parts = []
    # A stream takes a folder or a pattern, not a file: a pattern that only the feed fits reads either.
    if exists(spark, f"{base}.parquet") or not delimited:
        parts.append(parquet_scan(spark, f"{base}.parque[t]" if streaming else f"{base}.parquet", schema, streaming, **options))
    if delimited:
        parts.append(csv_scan(spark, f"{base}.cs[v]" if streaming else f"{base}.csv", schema, streaming=streaming, **options))
    return reduce(DataFrame.unionByName, parts)


def partition_stream(
    spark: SparkSession,
    root: str,
    schema: StructType,
    start: str,
    partition_col: str = "dt",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Follow a partitioned Parquet table as partitions appear, from ``start`` on.

    ``schema`` includes the partition columns, which stay strings (``hr=09`` is not turned
    into 9). Rows in partitions before ``start``, or in the null partition, are never read.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(root).where(F.col(partition_col) >= F.lit(start))
