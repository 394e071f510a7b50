"""Nearest neighbours and exact top-k against brute force."""

import math

import numpy as np
import pytest
from pyspark.errors import PythonException

from acctstrata.llm.neighbours import nearest_neighbours
from acctstrata.llm.top_k import top_inner_products

SCHEMA = "vec_id long, embedding array<float>, rank int, score double"


def table(spark, vectors):
    odd = [None, [0.0] * 8, [float("nan")] * 8, [float("inf")] + [0.0] * 7, [None] + [1.0] * 7, [1.0]]
    rows = [(i, v, 1, 2.0) for i, v in enumerate(vectors.tolist())] + [(10000 + i, v, 1, 2.0) for i, v in enumerate(odd)]
    return spark.createDataFrame(rows, SCHEMA)


def vectors(count=1500):
    made = np.random.default_rng(1).normal(size=(count, 8)).astype(np.float32)
    made[200:700] = made[200]
    return made


def test_top_inner_products_are_exact(spark):
    made = vectors()
    rows = table(spark, made)
    got = top_inner_products(rows, rows.where("vec_id % 50 = 0"), 5).collect()
    whole = np.vstack([np.floor(256 * made.astype(float)), np.zeros((1, 8))])
    ids = np.array([*range(len(made)), 10001])
    for q in range(0, len(made), 50):
        scores = whole @ whole[q]
        scores[q] = -np.inf
        best = np.lexsort((ids, -scores))[:5]
        mine = sorted((r["rank"], r["vec_id"], r["score"]) for r in got if r["query_id"] == q)
        assert mine == [(i + 1, ids[b], int(scores[b])) for i, b in enumerate(best)]
    assert top_inner_products(rows.limit(0), rows.limit(0), 5).count() == 0


@pytest.mark.parametrize("size", [1e5, 1e6, 4e6])
def test_large_components_are_scored_exactly(spark, size):
    made = np.random.default_rng(2).uniform(-size, size, (60, 3))
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(made.tolist())], "vec_id long, embedding array<double>")
    whole = [[math.floor(256 * x) for x in v] for v in made.tolist()]
    expected = []
    for q in (0, 50):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in enumerate(whole) if i != q)
        expected += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:5], 1)]
    assert sorted(map(tuple, top_inner_products(rows, rows.where("vec_id % 50 = 0"), 5).collect())) == expected


def test_scores_beyond_a_long_are_an_error(spark):
    rows = spark.createDataFrame([(0, [1e9]), (1, [1e9])], "vec_id long, embedding array<double>")
    with pytest.raises(PythonException, match="does not fit"):
        top_inner_products(rows, rows, 1).collect()


def test_repeated_query_rows_are_answered_once(spark):
    rows = table(spark, vectors()[:100])
    asked = rows.where("vec_id = 50")
    once, twice = (sorted(map(tuple, top_inner_products(rows, q, 5).collect())) for q in (asked, asked.unionByName(asked)))
    assert once == twice and len({r[2] for r in twice}) == 5


def test_neighbour_graph_finds_nearly_all_and_breaks_ties_by_id(spark):
    made = vectors()
    got = nearest_neighbours(table(spark, made), "vec_id % 100 = 0", k=10).collect()
    hits = 0
    for q in range(0, len(made), 100):
        away = np.sqrt(((made.astype(float) - made[q].astype(float)) ** 2).sum(1))
        away[q] = np.inf
        best = np.lexsort((np.arange(len(made)), away))[:10]
        mine = sorted((r["rank"], r["vec_id"], r["score"]) for r in got if r["query_id"] == q)
        assert len(mine) == 10 and all(abs(away[v] - s) < 1e-9 for _, v, s in mine)
        hits += len({v for _, v, _ in mine} & set(best.tolist()))
        if 200 <= q < 700:
            assert [v for _, v, _ in mine] == best.tolist()
    assert hits >= 0.9 * 10 * 15
    assert nearest_neighbours(table(spark, made[:3]), "vec_id = 0", k=10).count() == 2
    assert nearest_neighbours(table(spark, made).limit(0), "vec_id = 0").count() == 0
