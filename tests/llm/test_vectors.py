"""Vector search against brute force, on small made-up vectors with odd rows."""

from __future__ import annotations

import numpy as np
import pytest

from salesmart.llm import inner_products, nearest

ODD = [(900, None), (950, [0.0] * 8), (901, [float("nan")] * 8), (902, [None] * 8), (903, [1.0]), (None, [1.0] * 8)]


@pytest.fixture(scope="module")
def vectors():
    x = np.random.default_rng(3).normal(size=(600, 8)).round(3)
    x[100:300] = x[100]  # one vector holds a third of all rows
    return x


def _frame(spark, x):
    return spark.createDataFrame([(i, v.tolist(), "clash") for i, v in enumerate(x)] + [(i, v, None) for i, v in ODD], "vec_id long, embedding array<double>, score string")


def test_nearest_by_cosine_finds_what_brute_force_finds(spark, vectors):
    got = nearest.nearest_by_cosine(_frame(spark, vectors), rows_per_block=100, queries_per_block=3).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 600, 50):
        scores = (unit @ unit[q]).round(12)
        want = [i for i in np.lexsort((np.arange(600), -scores)) if i != q][:5]
        mine = sorted((r for r in got if r.query_id == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in mine] == [1, 2, 3, 4, 5]
        assert all(abs(r.score - scores[r.vec_id]) < 1e-9 for r in mine)
        hits += len({r.vec_id for r in mine} & set(want))
    assert hits >= 0.9 * 60 and {r.query_id for r in got} == set(range(0, 600, 50))


def test_inner_products_are_exact(spark, vectors):
    got = inner_products.top_inner_products(_frame(spark, vectors), lead=3, rows_per_block=150, queries_per_block=4).collect()
    whole = np.floor(vectors * 256).astype(int)
    whole, ids = np.vstack([whole, np.zeros((1, 8), int)]), np.append(np.arange(600), 950)
    want = []
    for q in [*range(0, 600, 50), 600]:
        scores = whole @ whole[q]
        order = [i for i in np.lexsort((ids, -scores)) if i != q][:5]
        want += [(ids[q], n + 1, ids[i], scores[i]) for n, i in enumerate(order)]
    assert sorted(tuple(r) for r in got) == sorted(want)


@pytest.mark.parametrize("search", [nearest.nearest_by_cosine, inner_products.top_inner_products])
def test_rows_sharing_an_id_are_candidates_and_one_longer_vector_changes_nothing(spark, search):
    rows = [(0, [1.0, 0.0]), (1, [0.5, 0.5]), (7, [1.0, 0.25]), (7, [0.0, 1.0]), (7, [0.0, 1.0]), (8, [2.0, 2.0, 2.0])]
    got = search(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), k=4).orderBy("rank").collect()
    assert [(r.query_id, r.vec_id) for r in got] == [(0, 7), (0, 1), (0, 7), (0, 7)]
    twice = search(spark.createDataFrame([(0, [1.0, 0.0]), (0, [1.0, 0.0]), (3, [0.0, 1.0])], "vec_id long, embedding array<double>"), k=1)
    assert [(r.query_id, r["rank"], r.vec_id) for r in twice.collect()] == [(0, 1, 0)] * 2


@pytest.mark.parametrize("search", [nearest.nearest_by_cosine, inner_products.top_inner_products])
def test_few_and_no_vectors(spark, search):
    kind = "vec_id long, embedding array<float>"
    assert search(spark.createDataFrame([], kind)).collect() == []
    few = spark.createDataFrame([(0, [1.0, 0.0]), (1, [-1.0, 0.0]), (2, [0.0, 1.0])], kind)
    assert [r.vec_id for r in search(few).orderBy("rank").collect()] == [2, 1]
