"""Property tests: random small tables with odd rows against a pure-Python brute force."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from salesmart.operators import calendar, revenue
from tests.test_revenue import SALES_SCHEMA, TARGET_SCHEMA

NAMES = st.sampled_from(["Pão", "Pao", "pão", "Camisa", "Camisa ", "Tênis", None])
QTY = st.one_of(st.none(), st.integers(min_value=-5, max_value=500))
PRICE = st.one_of(st.none(), st.decimals(min_value=Decimal("0.00"), max_value=Decimal("999.99"), places=2))
DAY = st.one_of(st.none(), st.dates(min_value=dt.date(2026, 1, 1), max_value=dt.date(2026, 1, 20)))
SALE = st.tuples(DAY, NAMES, QTY, PRICE)
TARGET = st.tuples(NAMES, st.one_of(st.none(), st.decimals(min_value=Decimal("0.00"), max_value=Decimal("5000.00"), places=2)))


def _revenue(sales):
    out = {}
    for _, p, q, pr in sales:
        if p is None:
            continue
        out.setdefault(p, None)
        if q is not None and pr is not None:
            out[p] = (out[p] or Decimal(0)) + q * pr
    return out


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(sales=st.lists(SALE, max_size=40), goals=st.lists(TARGET, max_size=8))
def test_attainment_equals_brute_force(spark, sales, goals):
    sdf = spark.createDataFrame([(i, d, p, q, pr) for i, (d, p, q, pr) in enumerate(sales)], SALES_SCHEMA)
    tdf = spark.createDataFrame(goals, TARGET_SCHEMA)
    rev = _revenue(sales)
    want = []
    for p, m in goals:
        if p is not None and p in rev:
            r = rev[p]
            verdict = "SIM" if r is not None and m is not None and r >= m else "NAO"
            want.append((p, None if r is None else float(r), None if m is None else float(m), verdict))
    got = [tuple(r) for r in revenue.target_attainment(sdf, tdf).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(sales=st.lists(SALE, max_size=40))
def test_running_and_rolling_revenue_equal_brute_force(spark, sales):
    sdf = spark.createDataFrame([(i, d, p, q, pr) for i, (d, p, q, pr) in enumerate(sales)], SALES_SCHEMA)
    days = {}
    for d, p, q, pr in sales:
        if p is None or d is None:
            continue
        days.setdefault((p, d), None)
        if q is not None and pr is not None:
            days[(p, d)] = (days[(p, d)] or Decimal(0)) + q * pr

    def window_sum(p, lo, hi):
        vals = [v for (pp, dd), v in days.items() if pp == p and lo <= dd <= hi and v is not None]
        return sum(vals, Decimal(0)) if vals else None

    running = {(r.produto, r.data): r.receita_acumulada for r in calendar.cumulative_revenue_by_product(sdf).collect()}
    rolling = {(r.produto, r.data): r.receita_7d for r in calendar.rolling_7day_revenue(sdf).collect()}
    assert running.keys() == days.keys() == rolling.keys()
    for (p, d) in days:
        assert running[(p, d)] == window_sum(p, dt.date.min, d)
        assert rolling[(p, d)] == window_sum(p, d - dt.timedelta(days=6), d)
