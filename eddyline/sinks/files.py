"""Small file-system helpers for commit markers, on whatever file system a path names."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists."""
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def touch_all(spark: SparkSession, folder: str, names: list[str]) -> None:
    """Create (or replace) empty marker files below a folder, many at a time."""
    fs, base = _fs_path(spark, folder)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    with ThreadPoolExecutor(max_workers=16) as pool:
        list(pool.map(lambda name: fs.create(path(base, name), True).close(), names))


def first_attempts(spark: SparkSession, pattern: str) -> list[str]:
    """Of the attempt folders that match a glob pattern, the one of each parent folder that was
    committed first (by its ``_SUCCESS`` marker), so that every reader takes the same attempt.

    One glob call lists them all; only metadata passes through the driver.
    """
    fs, p = _fs_path(spark, f"{pattern.rstrip('/')}/_SUCCESS")
    first: dict[str, tuple[int, str]] = {}
    for status in fs.globStatus(p) or []:
        attempt = status.getPath().getParent()
        mine = (status.getModificationTime(), str(attempt.toString()))
        parent = str(attempt.getParent().toString())
        first[parent] = min(first.get(parent, mine), mine)
    return sorted(attempt for _, attempt in first.values())
