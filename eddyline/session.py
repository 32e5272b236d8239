"""Session settings and the shared work folder that sinks and checkpoints live in."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession

# Settings every job in this library assumes: UTC wall clock, adaptive execution with
# skew-join splitting, and Arrow transfer for the few Python operators.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "eddyline", **conf: str) -> SparkSession:
    """Create or fetch a session with the library's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_recommended_conf(spark: SparkSession) -> None:
    """Pin the runtime settings the operators rely on (time zone above all)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The folder that the driver and all executors share, for checkpoints and written tables.

    It is ``spark.checkpoint.dir``, or the context's checkpoint directory; a session that names
    neither uses ``spark.sql.warehouse.dir``, where its tables live.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return (base or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")


def new_run_id() -> str:
    """A sortable, unique id for one run of a job."""
    return time.strftime("%Y%m%dT%H%M%S", time.gmtime()) + "-" + uuid.uuid4().hex[:8]


def run_dir(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A folder owned by one run of one job under the shared folder."""
    return f"{shared_dir(spark)}/eddyline/{job}/{run_id or new_run_id()}"


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (off the JVM heap, spilled to local disk, checkpointed
    incrementally). Exact distinct and join state grows with the data, so it must not live
    in executor memory. Applies to queries started afterwards with new checkpoints."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    spark.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
