"""Approximate nearest neighbours by inner product, through a tree of k-means clusters.

A tree fitted on a bounded sample deals every vector to a leaf. A query walks the tree best branch
first, with a priority queue, and visits as many leaves as a calibration on the sample found to be
needed for the recall asked for, and more while those hold too few vectors. Equal vectors are
searched once: of each, only the smallest ids can be among the nearest.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eddyline.session import run_dir


def k_means(points: np.ndarray, k: int, rng: np.random.Generator, rounds: int = 12) -> np.ndarray:
    """The cluster of each point. Centres start far apart; clusters without points are dropped."""
    centres = points[rng.integers(len(points))][None]
    apart = ((points - centres[0]) ** 2).sum(axis=1)
    while len(centres) < k and apart.sum() > 0:
        centres = np.vstack([centres, points[rng.choice(len(points), p=apart / apart.sum())]])
        apart = np.minimum(apart, ((points - centres[-1]) ** 2).sum(axis=1))
    k = len(centres)
    for _ in range(rounds):
        near = nearest(points, centres)
        total = np.zeros_like(centres)
        np.add.at(total, near, points)
        held = np.bincount(near, minlength=k)
        centres = total[held > 0] / held[held > 0, None]
        k = len(centres)
    return nearest(points, centres)


def nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres**2).sum(axis=1) - 2 * points @ centres.T, axis=1)


class ClusterTree:
    """Nodes with a centre each; ``children`` of a leaf are empty."""

    def __init__(self, sample: np.ndarray, branching: int = 4, leaf_size: int = 1500, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.centres, self.children = [sample.mean(axis=0)], [[]]
        open_nodes = [(0, sample)]
        while open_nodes:
            node, points = open_nodes.pop()
            if len(points) <= leaf_size:
                continue
            near = k_means(points, min(branching, len(points)), rng)
            groups = [points[near == c] for c in np.unique(near)]
            if len(groups) < 2:  # equal points cannot be told apart
                continue
            for group in groups:
                self.children[node].append(len(self.centres))
                self.centres.append(group.mean(axis=0))
                self.children.append([])
                open_nodes.append((self.children[node][-1], group))
        self.centres = np.array(self.centres)
        self.leaves = sum(not c for c in self.children)

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        out = np.zeros(len(vectors), np.int64)
        todo = [(0, np.arange(len(vectors)))]
        while todo:
            node, rows = todo.pop()
            out[rows] = node
            if self.children[node] and len(rows):
                below = np.array(self.children[node])
                near = nearest(vectors[rows], self.centres[below])
                todo += [(int(below[c]), rows[near == c]) for c in np.unique(near)]
        return out

    def visits(self, queries: np.ndarray, leaves: int, held: np.ndarray | None = None, least: int = 0) -> Iterator[list[int]]:
        """For each query its best leaves in order, found best branch first: ``leaves`` of them, and more
        until they hold ``least`` vectors, where ``held`` has the number for each node."""
        for closeness in -(queries @ self.centres.T):
            queue, found, seen = [(0.0, 0)], [], 0
            while queue and (len(found) < leaves or seen < least):
                _, node = heapq.heappop(queue)
                if not self.children[node]:
                    found.append(node)
                    seen += 0 if held is None else held[node]
                for child in self.children[node]:
                    heapq.heappush(queue, (closeness[child], child))
            yield found

    def leaves_for_recall(self, sample: np.ndarray, queries: np.ndarray, k: int, recall: float) -> int:
        """How many leaves to visit so that ``recall`` of the sample's nearest vectors are seen."""
        leaf = self.leaf_of(sample)
        scores = queries @ sample.T
        k = min(k, len(sample))
        best = np.argpartition(-scores, k - 1, axis=1)[:, :k]
        needed = []
        for order, rows in zip(self.visits(queries, self.leaves), best):
            rank = {node: i for i, node in enumerate(order)}
            needed += [rank[x] + 1 for x in leaf[rows].tolist()]
        return int(np.quantile(needed, recall, method="higher"))


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def best_in_block(asking: pa.Table, held: pa.Table, k: int) -> pa.Table:
    """For each query its best k of a block's vectors, each with its smallest ids."""
    out: list[list] = [[], [], []]
    if asking.num_rows and held.num_rows:
        vectors, ids = matrix(held.column("vector")), held.column("ids").to_pylist()
        first = np.array([i[0] for i in ids])
        by_id = np.argsort(first, kind="stable")
        vectors, ids = vectors[by_id], [ids[i] for i in by_id]
        queries = matrix(asking.column("vector"))
        names = asking.column("query").to_pylist()
        for start in range(0, len(queries), 256):
            scores = queries[start : start + 256] @ vectors.T
            for name, row in zip(names[start : start + 256], scores):
                top = np.arange(len(row))
                if k < len(row):
                    least = np.partition(row, len(row) - k)[len(row) - k]
                    top = np.flatnonzero(row >= least)
                for i in top[np.argsort(-row[top], kind="stable")][:k].tolist():
                    out[0] += [name] * len(ids[i])
                    out[1] += ids[i]
                    out[2] += [row[i]] * len(ids[i])
    return pa.table([pa.array(out[0], pa.int64()), pa.array(out[1], pa.int64()), pa.array(out[2], pa.float64())], ["query", "vec_id", "score"])


def nearest_vectors(
    vectors: DataFrame,
    is_query: str,
    k: int = 20,
    recall: float = 0.95,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    sample_rows: int = 20_000,
    block_rows: int = 50_000,
) -> DataFrame:
    """The ``k`` vectors of the largest inner product with each query: ``query_id``, ``rank`` (from 1),
    ``vec_id`` and ``score`` (the inner product in double precision), ties to the smaller id.

    Queries are the rows for which the SQL condition ``is_query`` holds; a query's own id is no answer
    to it. The tree is fitted and calibrated on about ``sample_rows`` rows that a hash of the id picks;
    every row is indexed. Vectors take no part when they are null, zero, hold a null or non-finite
    component, or have another length than most; nor do rows without an id. Repeated rows count once,
    other columns are ignored, and an empty table gives an empty one. ``block_rows`` bounds how many
    vectors of one leaf a task compares at a time.
    """
    spark = vectors.sparkSession
    finite = F.forall(vector_column, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    usable = vectors.filter(F.col(id_column).isNotNull() & finite & F.exists(vector_column, lambda x: x != 0))
    sizes = usable.groupBy(F.size(vector_column).alias("size")).count().orderBy(F.desc("count"), "size").first()
    usable = usable.filter(F.size(vector_column) == (sizes["size"] if sizes else 0))
    rows = usable.select(
        F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"), F.expr(is_query).alias("asks")
    )
    result = "query_id long, rank int, vec_id long, score double"
    if not sizes:
        return spark.createDataFrame([], result)

    # Of equal vectors only the k + 1 smallest ids can be among the nearest k of any query.
    smallest = Window.partitionBy("vector").orderBy("id")
    distinct = (
        rows.select("id", "vector").withColumn("n", F.dense_rank().over(smallest)).filter(F.col("n") <= k + 1)
        .groupBy("vector").agg(F.sort_array(F.collect_set("id")).alias("ids"))
    )
    asking = rows.filter("asks").groupBy("vector").agg(F.min("id").alias("query"))

    share = min(1.0, sample_rows / sizes["count"])
    picked = rows.filter(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < max(int(share * 1_000_000), 1)).select("vector").distinct()
    sample = np.array([r["vector"] for r in picked.collect()] or [rows.first()["vector"]])  # about sample_rows rows
    sample = sample[np.lexsort(sample.T)]
    tree = ClusterTree(sample)
    some = sample[:: max(1, len(sample) // 500)]
    leaves = tree.leaves_for_recall(sample, some, k + 1, recall)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("leaf", pa.array(tree.leaf_of(matrix(batch.column("vector")))))

    path = run_dir(spark, "vector_search")
    distinct.mapInArrow(deal, "vector array<double>, ids array<long>, leaf long").write.parquet(path)
    held = spark.read.parquet(path)
    sizes = np.zeros(len(tree.children), np.int64)
    for row in held.groupBy("leaf").agg(F.sum(F.size("ids")).alias("n")).collect():  # a sample's tree has few leaves
        sizes[row["leaf"]] = row["n"]

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            visited = list(tree.visits(matrix(batch.column("vector")), leaves, sizes, k + 1))
            yield batch.append_column("leaves", pa.array(visited, pa.list_(pa.int64())))

    blocks = held.groupBy("leaf").agg(F.ceil(F.count("*") / block_rows).cast("int").alias("blocks"))
    held = held.join(F.broadcast(blocks), "leaf").withColumn("block", F.pmod(F.xxhash64("ids"), F.col("blocks")))
    asked = (
        asking.mapInArrow(visit, "vector array<double>, query long, leaves array<long>")
        .select("vector", "query", F.explode("leaves").alias("leaf"))
        .join(F.broadcast(blocks), "leaf")  # a row for each leaf; a sample's tree has few
        .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks").cast("long") - 1)))
    )
    found = (
        asked.select("leaf", "block", "query", "vector").groupBy("leaf", "block")
        .cogroup(held.select("leaf", "block", "vector", "ids").groupBy("leaf", "block"))
        .applyInArrow(lambda a, b: best_in_block(a, b, k + 1), "query long, vec_id long, score double")
    )
    best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    found = found.withColumn("n", F.row_number().over(best)).filter(F.col("n") <= k + 1)
    # Each query gets what its vector found, without itself.
    names = rows.filter("asks").select("vector", F.col("id").alias("query_id")).distinct().join(asking, "vector").drop("vector")
    mine = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        names.join(found, "query").filter(F.col("vec_id") != F.col("query_id"))
        .withColumn("rank", F.row_number().over(mine)).filter(F.col("rank") <= k)
        .select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")
    )
