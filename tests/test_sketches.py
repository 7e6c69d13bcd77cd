"""Approximate queries against exact brute force, and the stratified sample's laws."""

from __future__ import annotations

import collections
import math

import pytest

from salesmart.operators import sketches
from salesmart.plans import jobs
from salesmart.sources import tables as t
from tests.conftest import duck


@pytest.mark.parametrize("folder_name", ["small", "odd"])
def test_distinct_products_within_five_percent(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    exact = dict(duck(folder).execute(sketches.APPROX_DISTINCT_PRODUCTS_BY_DAY_SQL).fetchall())
    got = {r.data: r.produtos for r in jobs.approx_distinct_products_by_day(spark, folder).collect()}
    assert got.keys() == exact.keys()
    for d, v in got.items():
        assert abs(v - exact[d]) <= 0.05 * exact[d]


def _positions_ok(values, got, f):
    values = sorted(values)
    n = len(values)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(r / n - f) <= max(0.01, 1.0 / n) for r in ranks)


def test_quantiles_are_values_at_the_right_rank(spark, odd):
    rows = duck(odd).execute(
        "SELECT produto, CAST(quantidade * preco_unitario AS DOUBLE) FROM vendas "
        "WHERE produto IS NOT NULL AND quantidade IS NOT NULL AND preco_unitario IS NOT NULL"
    ).fetchall()
    by = collections.defaultdict(list)
    for p, v in rows:
        by[p].append(v)
    got = {r.produto: r for r in jobs.approx_line_revenue_quantiles(spark, odd).collect()}
    assert got.keys() == by.keys()
    for p, r in got.items():
        assert r.linhas == len(by[p])
        assert _positions_ok(by[p], r.p50, 0.5) and _positions_ok(by[p], r.p90, 0.9)


@pytest.mark.parametrize("folder_name", ["small", "odd"])
def test_frequent_products_bounds(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    con = duck(folder)
    n = con.execute("SELECT COUNT(*) FROM vendas").fetchone()[0]
    exact = dict(con.execute("SELECT produto, COUNT(*) FROM vendas WHERE produto IS NOT NULL GROUP BY 1").fetchall())
    got = {r.produto: r.linhas_aprox for r in jobs.frequent_products(spark, folder).collect()}
    for p, c in exact.items():
        if c > 0.01 * n:
            assert p in got
        if c < 0.005 * n:
            assert p not in got
    for p, v in got.items():
        assert abs(v - exact[p]) <= 0.001 * n


def test_stratified_sample_sizes_and_membership(spark, odd):
    sample = jobs.stratified_sales_sample(spark, odd, seed=7)
    rows = [tuple(r) for r in sample.collect()]
    full = collections.Counter(tuple(r) for r in t.sales(spark, odd).collect())
    per = collections.Counter(r[2] for r in full.elements() if r[2] is not None)
    got = collections.Counter(rows)
    assert all(got[r] <= full[r] for r in got)
    sizes = collections.Counter(r[2] for r in rows)
    assert sizes == {p: math.ceil(c / 100) for p, c in per.items()}
    again = collections.Counter(tuple(r) for r in jobs.stratified_sales_sample(spark, odd, seed=7).collect())
    assert again == got
    other = collections.Counter(tuple(r) for r in jobs.stratified_sales_sample(spark, odd, seed=8).collect())
    assert other != got


def test_stratified_sample_falls_back_when_the_band_misses(spark, monkeypatch):
    monkeypatch.setattr(sketches, "BAND_SIGMAS", -100.0)
    df = spark.createDataFrame([(i, None, "hot" if i % 3 else "cold", 1, None, "f", None) for i in range(2500)],
                               "id long, data date, produto string, quantidade long, preco_unitario decimal(18,2), arquivo string, recebido_em timestamp")
    got = collections.Counter(r.produto for r in sketches.stratified_sample(df, seed=1).collect())
    assert got == {"hot": math.ceil(1666 / 100), "cold": math.ceil(834 / 100)}


def test_stratified_sample_drops_rows_of_large_products_before_the_join(spark, monkeypatch, capsys):
    plans = []
    monkeypatch.setattr(sketches, "freeze", lambda df, keep=sketches.freeze: (df.explain(), plans.append(capsys.readouterr().out), keep(df))[-1])
    monkeypatch.setattr(sketches, "broadcast_if_small", lambda small: small.hint("merge"))
    df = spark.range(3000).selectExpr(
        "id", "null AS data", "if(id % 3 = 0, concat('p', id), 'hot') AS produto", "1L AS quantidade", "null AS preco_unitario", "'f' AS arquivo", "null AS recebido_em")
    got = collections.Counter(r.produto == "hot" for r in sketches.stratified_sample(df, seed=1, row_key=["id"]).collect())
    assert got == {True: 20, False: 1000}
    joined = next(p for p in plans if "SortMergeJoin" in p)
    assert "BroadcastHashJoin" in joined[joined.index("SortMergeJoin"):]
