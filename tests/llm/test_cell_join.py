import math

import numpy as np
import pytest

from eddyline.llm.cell_join import best_inner_products

KINDS = "vec_id long, embedding array<double>, rank string"


def brute_force(rows, is_query, k, scale):
    good = sorted({(i, tuple(v)) for i, v, *_ in rows if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)})
    whole = [(i, [math.floor(scale * x) for x in v]) for i, v in good]
    out = []
    for at, (i, q) in enumerate(whole):
        if is_query(i):
            scores = sorted((-sum(a * b for a, b in zip(q, v)), j) for n, (j, v) in enumerate(whole) if n != at)
            out += [(i, rank, j, -s) for rank, (s, j) in enumerate(scores[:k], 1)]
    return sorted(out)


def result(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("clustered", [True, False])
def test_equals_brute_force(spark, clustered):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(9, 6)) * (5 if clustered else 0)
    rows = [(i, (centres[i % 9] + rng.normal(size=6)).tolist(), "") for i in range(900)]
    rows += [(i, [2.0] * 6, "") for i in range(900, 1300)]  # one very common vector
    rows += [(1400, None, ""), (1407, [None] * 6, ""), (1414, [float("nan")] * 6, ""), (1421, [], ""), (1428, [1.0, -1.0], "x"), (None, [1.0] * 6, "")]
    rows += [rows[7], (7, [1.0] * 6, "other vector")]
    df = spark.createDataFrame(rows, KINDS).repartition(4)
    got = result(best_inner_products(df, "vec_id % 7 = 0", k=4, scale=16, group_queries=30, block_rows=200, least_blocks=2))
    assert got == brute_force(rows, lambda i: i % 7 == 0, 4, 16)


def test_vectors_stay_away_from_groups_that_cannot_need_them():
    from eddyline.llm.cell_join import QueryGroups

    pivots = np.array([[100.0, 0.0], [0.0, 100.0], [-100.0, 0.0]])
    groups = QueryGroups(pivots, np.array([5, 50, 0]), np.array([1.0, 1.0, 0.0]), [[1.0] * 3] * 3, 3, 20)
    assert groups.parts.tolist() == [1, 3]
    assert [g.tolist() for g in groups.groups_of(np.array([[99.0, 0.0], [0.0, 99.0], [-99.0, 0.0]]))] == [[0], [1, 2, 3], []]
    assert set(groups.group_of(np.array([1, 1, 1, 0]), np.array([0, 1, 2, 3])).tolist()) == {0, 1, 2, 3}


def test_few_rows_none_and_large_numbers(spark):
    few = [(0, [3e9, 1.0], ""), (1, [2e9 + 1, 1.0], ""), (2, [2e9, 3.0], "")]
    df = spark.createDataFrame(few, KINDS)
    assert result(best_inner_products(df, "vec_id = 0", scale=1)) == brute_force(few, lambda i: i == 0, 5, 1)
    assert best_inner_products(df.filter("vec_id = 1"), "true").collect() == []
    assert best_inner_products(df, "false").collect() == []
    assert best_inner_products(df.filter("false"), "true").collect() == []
