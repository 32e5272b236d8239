"""Exact nearest vectors by inner product, through a join of Voronoi cells.

Some vectors serve as pivots, and every vector belongs to the cell of its nearest pivot. What is known
of the cells (pivot, radius, the smallest distances in it) bounds what any query of a cell must find at
least, and what any vector can give it at most. A vector thus travels only to those groups of queries
that may need it, where blocks of both are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eddyline.llm.vectors import finite_vectors, matrix_of
from eddyline.session import run_dir

MOST_PIVOTS = 1024
EXACT = 2.0**53  # whole numbers below are exact as doubles


def squared_distances(x: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.maximum((x**2).sum(axis=1)[:, None] - 2 * x @ pivots.T + (pivots**2).sum(axis=1), 0)


class QueryGroups:
    """What the driver knows of the cells that hold queries, and which groups these queries form.

    ``least`` is the score that the k-th best answer of every query in a cell reaches. Neighbouring cells
    share a group of about ``size`` queries; a cell with more of them is dealt over several groups.
    """

    def __init__(self, pivots: np.ndarray, queries: np.ndarray, radius: np.ndarray, near: list[list[float]], k: int, size: int):
        self.cells = nearest_neighbour_order(pivots, np.flatnonzero(queries))
        self.pivots, self.radius = pivots[self.cells], radius[self.cells]
        cell = np.repeat(np.arange(len(near)), [len(d) for d in near])
        distance = np.array([x for d in near for x in d])
        reach = np.linalg.norm(pivots, axis=1)[cell] + distance
        self.least = np.full(len(self.cells), -np.inf)
        for i, (pivot, r) in enumerate(zip(self.pivots, self.radius)):
            bounds = (pivots @ pivot)[cell] - np.linalg.norm(pivot) * distance - r * reach
            if len(bounds) >= k:
                self.least[i] = np.partition(bounds, len(bounds) - k)[len(bounds) - k]
        self.least -= 1e-9 * (1 + np.abs(self.least))  # bounds are rounded, scores are not
        held = queries[self.cells]
        self.parts = -(-held // size)
        start = np.cumsum(held) - held
        large = self.parts > 1
        new = np.append(True, (start[1:] // size != start[:-1] // size) | large[1:] | large[:-1])[: len(held)]
        self.first = np.cumsum(np.where(new, np.append(0, self.parts[:-1])[: len(held)].clip(1), 0)) - 1
        self.place = np.full(len(pivots), -1)
        self.place[self.cells] = np.arange(len(self.cells))

    def groups_of(self, x: np.ndarray) -> list[np.ndarray]:
        """For each vector the groups with a query that it may be an answer to."""
        most = x @ self.pivots.T + np.linalg.norm(x, axis=1)[:, None] * self.radius
        most += 1e-9 * (1 + np.abs(most))
        spans = [np.arange(f, f + p) for f, p in zip(self.first, self.parts)]
        return [np.unique(np.concatenate([spans[i] for i in np.flatnonzero(row)] or [np.zeros(0, int)])) for row in most >= self.least]

    def group_of(self, cells: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """The one group that each query belongs to."""
        at = self.place[cells]
        return self.first[at] + ids % self.parts[at]


def nearest_neighbour_order(pivots: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """The cells in a walk that always goes on to the nearest pivot left."""
    left, order = list(cells), []
    while left:
        here = 0 if not order else int(np.argmin(((pivots[left] - pivots[order[-1]]) ** 2).sum(axis=1)))
        order.append(left.pop(here))
    return np.array(order, dtype=int)


def products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers, in Python's integers where doubles would round."""
    longest = lambda x: np.sqrt((x**2).sum(axis=1).max())
    if longest(queries) * longest(vectors) < EXACT:
        return queries @ vectors.T
    whole = np.frompyfunc(int, 1, 1)
    return whole(queries) @ whole(vectors).T


def best_of_block(asking: pa.Table, held: pa.Table, k: int, width: int) -> pa.Table:
    """For each query of a group its ``k`` best of a block of vectors, ties to smaller ids."""
    kinds = {"query_id": pa.int64(), "query_version": pa.int32(), "vec_id": pa.int64(), "score": pa.int64()}
    out: dict[str, list] = {name: [] for name in kinds}
    if asking.num_rows and held.num_rows:
        held = held.sort_by([("id", "ascending"), ("version", "ascending")])
        vectors, queries = (matrix_of(t.column("vector").combine_chunks(), width) for t in (held, asking))
        ids, versions = held.column("id").to_numpy(), held.column("version").to_numpy()
        names, least = list(zip(asking.column("id").to_pylist(), asking.column("version").to_pylist())), asking.column("least").to_numpy()
        own = {name: at for at, name in enumerate(zip(ids.tolist(), versions.tolist()))}
        for start in range(0, len(queries), 64):
            for i, row in enumerate(products(queries[start : start + 64], vectors), start):
                if names[i] in own:
                    row[own[names[i]]] = -np.inf
                bound = np.partition(row, len(row) - k)[len(row) - k] if k < len(row) else -np.inf
                top = np.flatnonzero((row >= max(bound, least[i])) & (row > -np.inf))
                top = top[np.argsort(-row[top], kind="stable")][:k]
                out["query_id"] += [names[i][0]] * len(top)
                out["query_version"] += [names[i][1]] * len(top)
                out["vec_id"] += ids[top].tolist()
                out["score"] += [int(x) for x in row[top]]
    return pa.table({name: pa.array(out[name], kind) for name, kind in kinds.items()})


def best_inner_products(
    vectors: DataFrame,
    is_query: str,
    k: int = 5,
    scale: int = 256,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    group_queries: int = 20_000,
    block_rows: int = 50_000,
    least_blocks: int = 16,
) -> DataFrame:
    """The ``k`` vectors of the largest inner product with each query: ``query_id``, ``rank`` (from 1),
    ``vec_id`` and ``score``, ties to the smaller id. The result is exact.

    Scores are whole numbers, so that they are the same in any order of summing: every component x counts
    as floor(``scale`` * x). Queries are the rows for which the SQL condition ``is_query`` holds; all other
    rows are candidates, of which there may be fewer than ``k``. Rows without an id, and vectors that are
    null or hold a null or non-finite component, take no part. Shorter vectors end in zeros. Repeated rows
    count once; rows that share an id but not the vector are each a query and a candidate of their own.
    Other columns are ignored, and an empty table gives an empty one. A score beyond a long is an error.

    A task compares at most about ``group_queries`` queries with a block of ``block_rows`` vectors; smaller
    tables are still cut into ``least_blocks``.
    """
    spark, path = vectors.sparkSession, run_dir(vectors.sparkSession, "cell_join")
    rows = finite_vectors(vectors, vector_column).select(
        F.col(id_column).cast("long").alias("id"),
        F.col(vector_column).cast("array<double>").alias("vector"),
        F.coalesce(F.expr(is_query), F.lit(False)).alias("asks"),
    ).filter("id IS NOT NULL")
    count, width = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not count:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")

    wanted = min(MOST_PIVOTS, int(np.ceil(np.sqrt(count))))
    share = F.pmod(F.xxhash64("vector"), F.lit(1_000_000)) < max(1_000_000 * wanted // count, 1)
    picked = rows.filter(share).select("vector").distinct().limit(2 * MOST_PIVOTS).collect() or [rows.first()]
    pivots = np.zeros((len(picked), width))
    for pivot, row in zip(pivots, picked):
        pivot[: len(row["vector"])] = row["vector"]
    pivots = np.floor(scale * pivots)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.floor(scale * matrix_of(batch.column("vector"), width))
            apart = squared_distances(x, pivots)
            cell = apart.argmin(axis=1)
            distance = np.sqrt(apart[np.arange(len(x)), cell]) * (1 + 1e-9) + 1e-3  # never too small
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1, dtype=np.int32) * width), pa.array(x.ravel()))
            kept = [batch.column(c) for c in ("id", "version", "asks")]
            yield pa.RecordBatch.from_arrays([*kept, lists, pa.array(cell, pa.int32()), pa.array(distance)], dealt)

    dealt = ["id", "version", "asks", "vector", "cell", "distance"]
    versions = F.dense_rank().over(Window.partitionBy("id").orderBy("vector"))
    distinct = rows.withColumn("version", versions).dropDuplicates(["id", "version"]).select("id", "version", "asks", "vector")
    kinds = "id long, version int, asks boolean, vector array<double>, cell int, distance double"
    distinct.mapInArrow(deal, kinds).write.parquet(path)
    cells = spark.read.parquet(path)

    # One more than k, as a query may itself be among the closest.
    closest = F.row_number().over(Window.partitionBy("cell").orderBy("distance"))
    near = cells.select("cell", "distance").withColumn("n", closest).filter(F.col("n") <= k + 1)
    known_near = {r["cell"]: r["near"] for r in near.groupBy("cell").agg(F.collect_list("distance").alias("near")).collect()}
    asked = np.zeros(len(pivots), np.int64)
    radius = np.zeros(len(pivots))
    for r in cells.filter("asks").groupBy("cell").agg(F.count("*").alias("n"), F.max("distance").alias("radius")).collect():
        asked[r["cell"]], radius[r["cell"]] = r["n"], r["radius"]
    groups = QueryGroups(pivots, asked, radius, [known_near.get(c, []) for c in range(len(pivots))], k + 1, group_queries)

    def needed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            to = groups.groups_of(matrix_of(batch.column("vector"), width))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(to, pa.list_(pa.int32()))], [*batch.schema.names, "groups"])

    def grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell, ids = (batch.column(c).to_numpy() for c in ("cell", "id"))
            columns = [batch.column(c) for c in ("id", "version", "vector")]
            columns += [pa.array(groups.group_of(cell, ids), pa.int32()), pa.array(groups.least[groups.place[cell]])]
            yield pa.RecordBatch.from_arrays(columns, ["id", "version", "vector", "group", "least"])

    blocks = max(least_blocks, -(-count // block_rows))
    entry = "id long, version int, vector array<double>"
    held = (
        cells.select("id", "version", "vector").mapInArrow(needed, f"{entry}, groups array<int>")
        .select("id", "version", "vector", F.explode("groups").alias("group"))
        .withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)))
    )
    asking = (
        cells.filter("asks").select("id", "version", "vector", "cell").mapInArrow(grouped, f"{entry}, group int, least double")
        .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    )
    found = asking.groupBy("group", "block").cogroup(held.groupBy("group", "block")).applyInArrow(
        lambda a, b: best_of_block(a, b, k, width), "query_id long, query_version int, vec_id long, score long"
    )
    best = Window.partitionBy("query_id", "query_version").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(best))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
