"""Target change feed: merge, history, attainment after merge, and the distributed next-row helper."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from salesmart.operators import sequence, targets
from salesmart.plans import jobs
from tests.conftest import assert_matches_sql

CASES = [
    (jobs.upsert_targets, targets.UPSERT_TARGETS_SQL),
    (jobs.target_history, targets.TARGET_HISTORY_SQL),
    (jobs.attainment_after_upserts, targets.ATTAINMENT_AFTER_UPSERTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder_name", ["small", "odd"])
def test_change_feed_matches_reference_sql(spark, request, job, sql, folder_name):
    folder = request.getfixturevalue(folder_name)
    assert_matches_sql(job(spark, folder), folder, sql)


def test_with_next_matches_brute_force_on_a_hot_key(spark):
    rnd = random.Random(7)
    rows = [("hot" if rnd.random() < 0.5 else f"k{rnd.randint(0, 30)}", rnd.randint(0, 500), i) for i in range(3000)]
    rows += [(None, 1, 10_000), (None, 2, 10_001)]
    df = spark.createDataFrame(rows, "k string, t int, id int")
    got = {r.id: (r.next_t, r.next_id) for r in sequence.with_next(df, "k", ["t", "id"], ["t", "id"], partitions=7).collect()}
    by_key = {}
    for k, t, i in rows:
        by_key.setdefault(k, []).append((t, i))
    want = {}
    for k, items in by_key.items():
        items.sort()
        for a, b in zip(items, items[1:] + [(None, None)]):
            want[a[1]] = b if k is not None else (None, None)
    assert got == want


def test_late_change_does_not_overwrite_newer(spark):
    t0 = dt.datetime(2026, 3, 1)
    base = spark.createDataFrame([("A", "1.00"), ("A", "2.00"), ("B", "5.00"), (None, "9.00")], "produto string, meta_receita string").selectExpr(
        "produto", "cast(meta_receita as decimal(18,2)) meta_receita")
    changes = spark.createDataFrame(
        [
            (1, "A", "upsert", "10.00", t0 + dt.timedelta(days=2)),
            (2, "A", " UPSERT ", "7.00", t0 + dt.timedelta(days=1)),
            (2, "A", " UPSERT ", "7.00", t0 + dt.timedelta(days=1)),
            (3, "B", "delete", None, t0),
            (4, "B", "merge", "1.00", t0 + dt.timedelta(days=5)),
            (5, "C", "upsert", None, t0),
        ],
        "alteracao_id long, produto string, operacao string, meta_receita string, alterado_em timestamp",
    ).selectExpr("alteracao_id", "produto", "operacao", "cast(meta_receita as decimal(18,2)) meta_receita", "alterado_em")
    got = sorted((r.produto or "", None if r.meta_receita is None else str(r.meta_receita)) for r in targets.upsert_targets(base, changes).collect())
    assert got == [("", "9.00"), ("A", "10.00"), ("C", None)]
    hist = sorted((r.alteracao_id, r.valido_ate) for r in targets.target_history(changes).collect())
    assert hist == [(1, None), (2, t0 + dt.timedelta(days=2)), (5, None)]
