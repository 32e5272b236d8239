"""Whiten vectors: turn them to their strongest directions and give each of these the variance one.

The directions are eigenvectors of the vectors' covariance, which is never built. A block of trial
directions is sent through the data again and again: each pass multiplies it by the centred vectors
and back, and a Chebyshev recurrence over the passes shrinks everything outside the wanted part of the
spectrum. QR and a Rayleigh-Ritz step then sort the block, until the residuals certify it. A pass
returns one small matrix, whatever the number of vectors.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddyline.llm.vectors import finite_vectors, matrix_of
from eddyline.session import run_dir

DEGREE = 10  # passes between two Rayleigh-Ritz steps
SPARE = 24  # trial directions beyond the wanted ones: more of them need fewer passes
FAN_IN = 64  # partial matrices that one task adds up
CERTAIN = 1e-12  # residual, as a share of the largest eigenvalue, at which a direction is exact
ENOUGH = 1e-8  # residual that must be reached when rounding stops all progress


@dataclass
class Centre:
    """The mean of ``count`` vectors. ``near`` is one of them and ``total`` the sum of all distances from it,
    so that sums and means of whole numbers are free of rounding."""

    count: int
    width: int
    near: np.ndarray
    total: np.ndarray

    def centred(self, column: pa.Array) -> np.ndarray:
        """Each vector less the mean of all."""
        return matrix_of(column, self.width) - self.near - self.total / self.count

    def deviations(self, column: pa.Array) -> pa.Array:
        """The squared distance of each vector from the mean, times the squared number of vectors."""
        scaled = np.rint(self.count * (matrix_of(column, self.width) - self.near) - self.total)
        if not len(scaled) or (scaled**2).sum(axis=1).max() < 2**62:
            return pa.array((scaled.astype(np.int64) ** 2).sum(axis=1)).cast(pa.decimal128(38, 0))
        return pa.array([Decimal(sum(int(x) ** 2 for x in row)) for row in scaled], pa.decimal128(38, 0))


@dataclass
class Vectors:
    """A written table of vectors (``id``, ``vector``), read by so many ``tasks``."""

    rows: DataFrame
    tasks: int
    centre: Centre

    def sum_of(self, part: Callable[[pa.Array], np.ndarray], shape: tuple[int, ...]) -> np.ndarray:
        """The sum of ``part`` over all batches of vectors, added up in a tree of tasks."""

        def packed(parts: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
            yield pa.RecordBatch.from_arrays([pa.array([sum(parts, np.zeros(shape)).tobytes()])], ["part"])

        def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            yield from packed(part(b.column("vector")) for b in batches)

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            yield from packed(np.frombuffer(x).reshape(shape) for b in batches for x in b.column("part").to_pylist())

        parts, count = self.rows.select("vector").mapInArrow(first, "part binary"), self.tasks
        while count > FAN_IN:
            count = -(-count // FAN_IN)
            parts = parts.repartition(count).mapInArrow(add, "part binary")
        return sum((np.frombuffer(r["part"]).reshape(shape) for r in parts.collect()), np.zeros(shape))

    def covariance_times(self, block: np.ndarray) -> np.ndarray:
        centre = self.centre

        def both_ways(column: pa.Array) -> np.ndarray:
            x = centre.centred(column)
            return x.T @ (x @ block)

        return self.sum_of(both_ways, block.shape) / centre.count


def written_vectors(rows: DataFrame, id_column: str, vector_column: str) -> Vectors | None:
    path = run_dir(rows.sparkSession, "whitening")
    usable = finite_vectors(rows, vector_column)
    usable.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("vector")).write.parquet(path)
    saved = rows.sparkSession.read.parquet(path)
    sizes = saved.select(F.size("vector").alias("size"), F.spark_partition_id().alias("task"))
    count, width, last = sizes.agg(F.count("*"), F.max("size"), F.max("task")).first()
    if not width:
        return None
    near = np.resize(saved.filter(F.size("vector") == width).first()["vector"], width)
    vectors = Vectors(saved, last + 1, Centre(count, width, near, np.zeros(width)))
    vectors.centre.total = vectors.sum_of(lambda column: (matrix_of(column, width) - near).sum(axis=0), (width,))
    return vectors


def strongest_directions(vectors: Vectors, wanted: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors (as columns) of the covariance; those without variance
    are left out."""
    width = vectors.centre.width
    size = min(width, wanted + SPARE)
    block = np.linalg.qr(np.random.default_rng(seed).normal(size=(width, size)))[0]
    best = math.inf
    while True:
        image = vectors.covariance_times(block)
        inner = block.T @ image
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, image = block @ turn, image @ turn
        residual = np.linalg.norm(image - block * values, axis=0)[:wanted].max() / max(values[0], 1e-300)
        if residual < CERTAIN or size == width or (residual < ENOUGH and residual > best / 2):
            real = values[:wanted] > 1e-12 * max(values[0], 0)
            return values[:wanted][real], block[:, :wanted][:, real]
        best = min(best, residual)
        block = np.linalg.qr(filtered(vectors, block, image, edge=values[-1], top=values[0]))[0]


def filtered(vectors: Vectors, block: np.ndarray, image: np.ndarray, edge: float, top: float) -> np.ndarray:
    """The block under a Chebyshev polynomial of the covariance that stays small from 0 to ``edge`` and
    grows fast above; it is scaled to about 1 at ``top``. ``image`` is the covariance times the block."""
    half = max(edge, 1e-6 * top) / 2
    scale = first = half / (top - half)
    before, now = block, (image - half * block) * (scale / half)
    for _ in range(DEGREE - 1):
        following = 1 / (2 / first - scale)
        before, now = now, (vectors.covariance_times(now) - half * now) * (2 * following / half) - scale * following * before
        scale = following
    return now


def whitened_components(rows: DataFrame, components: int = 8, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """A row for each vector and component: the id, ``component`` (from 1, strongest first), ``n`` (vectors),
    ``deviation`` (squared distance from the mean, times n squared), ``whitened`` (the vector's place along
    the component, in standard deviations), ``explained`` (the component's share of all variance) and
    ``identity_error`` (how far the covariance of the whitened values is from the identity, at most).

    ``deviation`` is exact for whole numbers. Vectors that are null or hold a null or non-finite entry are
    dropped; shorter vectors end in zeros. Repeated rows and null ids count like any others, and other
    columns are ignored. Components without variance are left out, so equal vectors, a single one and an
    empty table give no rows.
    """
    spark = rows.sparkSession
    kind = rows.schema[id_column].dataType.simpleString()
    names = [id_column, "component", "n", "deviation", "whitened", "explained", "identity_error"]
    kinds = [kind, "int", "long", "decimal(38,0)", "double", "double", "double"]
    schema = ", ".join(f"`{name}` {kind}" for name, kind in zip(names, kinds))
    vectors = written_vectors(rows, id_column, vector_column)
    if not vectors:
        return spark.createDataFrame([], schema)
    values, directions = strongest_directions(vectors, min(components, vectors.centre.width))
    found = len(values)
    if not found:
        return spark.createDataFrame([], schema)
    centre, weights = vectors.centre, directions / np.sqrt(values)

    def spread(column: pa.Array) -> np.ndarray:
        x = centre.centred(column)
        seen = x @ weights
        return np.vstack([seen.T @ seen, seen.sum(axis=0), np.full(found, (x**2).sum())])

    moments = vectors.sum_of(spread, (found + 2, found)) / centre.count
    covariance = moments[:found] - np.outer(moments[found], moments[found])
    error = float(np.abs(covariance - np.eye(found)).max())
    explained = values / moments[-1, 0]

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, vector = batch.num_rows, batch.column("vector")
            each = pa.array(np.repeat(np.arange(size), found))
            columns = [
                batch.column("id").take(each),
                pa.array(np.tile(np.arange(1, found + 1, dtype=np.int32), size)),
                pa.array(np.full(size * found, centre.count)),
                centre.deviations(vector).take(each),
                pa.array((centre.centred(vector) @ weights).ravel()),
                pa.array(np.tile(explained, size)),
                pa.array(np.full(size * found, error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, names)

    return vectors.rows.mapInArrow(whiten, schema)
