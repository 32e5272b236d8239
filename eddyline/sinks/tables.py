"""Tables written by micro-batch, safe to replay.

``BatchLog`` stores each batch under its own ``batch_id`` folder (one sub-folder per attempt)
and skips a batch that is already committed, so a retried or replayed batch never doubles rows. ``KeyedTable`` builds an
upsert target on it: every batch appends its changes, and the current table is the fold of
all changes per key (the last change by the given order wins, deletes remove the key). Folding
by order, not by arrival, makes a replay of any old batch a no-op.

With a real database, ``jdbc_append`` writes in JDBC batches; a keyed database target would
take the same per-batch changes through a staging table and its own MERGE statement.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddyline.operators.changelog import apply_keyed, last_changes
from eddyline.sinks.files import first_attempts


class BatchLog:
    """An append-only table of micro-batches, idempotent per batch id.

    Each attempt at a batch writes a new folder ``batch_id=<b>/attempt=<id>``; the first
    attempt that commits (its ``_SUCCESS`` marker exists) is the batch, later attempts are
    skipped, and an attempt that died is ignored by readers. Nothing is ever deleted.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def batch_path(self, batch_id: int) -> str:
        return f"{self.path}/batch_id={batch_id}"

    def committed_attempt(self, batch_id: int) -> str | None:
        found = first_attempts(self.spark, f"{self.batch_path(batch_id)}/attempt=*")
        return found[0] if found else None

    def committed_batches(self) -> dict[int, str]:
        """The committed attempt of each batch."""
        found = first_attempts(self.spark, f"{self.path}/batch_id=*/attempt=*")
        return {int(f.rsplit("/batch_id=", 1)[1].split("/", 1)[0]): f for f in found}

    def next_batch(self) -> int:
        """A batch id after all committed ones, for a run that is not part of a stream."""
        return max(self.committed_batches(), default=-1) + 1

    def write_batch(self, rows: DataFrame, batch_id: int) -> bool:
        """Write one batch; returns False when that batch was already committed."""
        if self.committed_attempt(batch_id) is not None:
            return False
        rows.write.mode("errorifexists").parquet(f"{self.batch_path(batch_id)}/attempt={uuid.uuid4().hex}")
        return True

    def add(self, rows: DataFrame) -> DataFrame:
        """Write rows as a batch of their own, for a run that is not part of a stream; returns them."""
        batch_id = self.next_batch()
        self.write_batch(rows, batch_id)
        return self.read_batch(batch_id)

    def read_batch(self, batch_id: int) -> DataFrame:
        """The committed rows of one batch."""
        attempt = self.committed_attempt(batch_id)
        if attempt is None:
            raise FileNotFoundError(f"batch {batch_id} of {self.path} is not committed")
        return self.spark.read.parquet(attempt)

    def read(self, schema=None) -> DataFrame:
        """All committed rows, with the ``batch_id`` they came in."""
        attempts = list(self.committed_batches().values())
        if not attempts:
            raise FileNotFoundError(f"no committed batch in {self.path}")
        reader = self.spark.read.option("basePath", self.path)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(*attempts).drop("attempt")


class KeyedTable:
    """An upsert target keyed by ``keys``; the order columns decide which change is current."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        order: Sequence[str],
        op_col: str = "_op",
    ):
        self.log = BatchLog(spark, path)
        self.keys = list(keys)
        self.order = list(order)
        self.op_col = op_col

    def upsert_batch(self, changes: DataFrame, batch_id: int) -> bool:
        """Record one batch of changes (rows with ``_op``); replays are skipped."""
        if self.op_col not in changes.columns:
            changes = changes.withColumn(self.op_col, F.lit("+U"))
        return self.log.write_batch(changes, batch_id)

    def upsert(self, changes: DataFrame) -> None:
        """Record changes as a batch of their own, for a run that is not part of a stream."""
        self.upsert_batch(changes, self.log.next_batch())

    @property
    def snapshots_path(self) -> str:
        return f"{self.log.path}/_snapshots"

    def _latest_snapshot(self) -> tuple[int, str] | None:
        found = first_attempts(self.log.spark, f"{self.snapshots_path}/upto=*/attempt=*")
        if not found:
            return None
        upto = lambda f: int(f.rsplit("/upto=", 1)[1].split("/", 1)[0])
        best = max(found, key=upto)
        return upto(best), best

    def _changes_after(self, upto: int | None) -> DataFrame:
        changes = self.log.read()
        if upto is not None:
            changes = changes.where(F.col("batch_id") > upto)
        return changes.drop("batch_id")

    def current(self) -> DataFrame:
        """The table as it stands after every recorded batch.

        Reads the latest compacted snapshot (if any) plus the batches recorded after it, and
        folds them per key.
        """
        snap = self._latest_snapshot()
        changes = self._changes_after(snap[0] if snap else None)
        if snap:
            base = self.log.spark.read.parquet(snap[1]).select(*changes.columns)
            changes = base.unionByName(changes)
        return apply_keyed(changes, self.keys, self.order, self.op_col)

    def compact(self, upto_batch: int) -> bool:
        """Fold every batch up to ``upto_batch`` into a snapshot that later reads start from.

        Reads then cost the last change of each key plus the newer batches, not the whole history.
        Deletes stay in the snapshot, so an older change that arrives later brings no row back. Batches
        stay in place (a replayed old batch is still recognised and skipped); a snapshot that
        already covers ``upto_batch`` is kept.
        """
        snap = self._latest_snapshot()
        if snap and snap[0] >= upto_batch:
            return False
        changes = self.log.read().where(F.col("batch_id") <= upto_batch)
        if snap:
            changes = changes.where(F.col("batch_id") > snap[0])
        changes = changes.drop("batch_id")
        if snap:
            changes = self.log.spark.read.parquet(snap[1]).select(*changes.columns).unionByName(changes)
        rows = last_changes(changes, self.keys, self.order, self.op_col).select(*changes.columns)
        target = f"{self.snapshots_path}/upto={upto_batch}/attempt={uuid.uuid4().hex}"
        rows.write.mode("errorifexists").parquet(target)
        return True


def jdbc_append(
    rows: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    batch_rows: int = 5000,
) -> None:
    """Append rows to a database table, flushing every ``batch_rows`` rows per task."""
    writer = rows.write.format("jdbc").option("url", url).option("dbtable", table).option(
        "batchsize", str(batch_rows)
    )
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.mode("append").save()
