"""Revenue, attainment and the reports built on them, checked against reference SQL."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.operators import audit, calendar, ranking, revenue
from salesmart.plans import jobs
from tests.conftest import assert_matches_sql

CASES = [
    (jobs.line_revenue, revenue.LINE_REVENUE_SQL),
    (jobs.revenue_by_product, revenue.REVENUE_BY_PRODUCT_SQL),
    (jobs.join_targets, revenue.JOIN_TARGETS_SQL),
    (jobs.target_attainment, revenue.TARGET_ATTAINMENT_SQL),
    (jobs.report_columns, revenue.TARGET_ATTAINMENT_SQL),
    (jobs.target_flag, revenue.TARGET_FLAG_SQL),
    (jobs.attainment_summary, revenue.ATTAINMENT_SUMMARY_SQL),
    (jobs.target_gap, revenue.TARGET_GAP_SQL),
    (jobs.targets_without_sales, revenue.TARGETS_WITHOUT_SALES_SQL),
    (jobs.sales_without_targets, revenue.SALES_WITHOUT_TARGETS_SQL),
    (jobs.attainment_reconciliation, revenue.ATTAINMENT_RECONCILIATION_SQL),
    (jobs.revenue_share_by_product, revenue.REVENUE_SHARE_BY_PRODUCT_SQL),
    (jobs.revenue_by_product_month, calendar.REVENUE_BY_PRODUCT_MONTH_SQL),
    (jobs.revenue_by_day, calendar.REVENUE_BY_DAY_SQL),
    (jobs.revenue_by_weekday, calendar.REVENUE_BY_WEEKDAY_SQL),
    (jobs.cumulative_revenue_by_product, calendar.CUMULATIVE_REVENUE_BY_PRODUCT_SQL),
    (jobs.rolling_7day_revenue, calendar.ROLLING_7DAY_REVENUE_SQL),
    (jobs.target_reached_date, calendar.TARGET_REACHED_DATE_SQL),
    (jobs.top_products_by_revenue, ranking.TOP_PRODUCTS_BY_REVENUE_SQL),
    (jobs.attainment_rank, ranking.ATTAINMENT_RANK_SQL),
    (jobs.refunds_by_product, audit.REFUNDS_BY_PRODUCT_SQL),
    (jobs.exact_duplicate_sales, audit.EXACT_DUPLICATE_SALES_SQL),
    (jobs.revenue_without_repeats, audit.REVENUE_WITHOUT_REPEATS_SQL),
    (jobs.id_collisions, audit.ID_COLLISIONS_SQL),
    (jobs.price_history_by_product, audit.PRICE_HISTORY_BY_PRODUCT_SQL),
    (jobs.revenue_by_source_file, audit.REVENUE_BY_SOURCE_FILE_SQL),
    (jobs.late_arrivals, audit.LATE_ARRIVALS_SQL),
    (jobs.duplicate_targets, audit.DUPLICATE_TARGETS_SQL),
    (jobs.sales_column_profile, audit.SALES_COLUMN_PROFILE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder_name", ["small", "odd"])
def test_job_matches_reference_sql(spark, request, job, sql, folder_name):
    folder = request.getfixturevalue(folder_name)
    assert_matches_sql(job(spark, folder), folder, sql)


@pytest.mark.parametrize(
    "job,sql",
    [(jobs.revenue_trend_forecast, calendar.REVENUE_TREND_FORECAST_SQL), (jobs.forecast_attainment, calendar.FORECAST_ATTAINMENT_SQL)],
    ids=["revenue_trend_forecast", "forecast_attainment"],
)
def test_forecast_matches_brute_force_sql(spark, small, job, sql):
    assert_matches_sql(job(spark, small), small, sql, rel=1e-6, abs_tol=1e-4)


SALES_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("data", T.DateType()),
        T.StructField("produto", T.StringType()),
        T.StructField("quantidade", T.LongType()),
        T.StructField("preco_unitario", T.DecimalType(18, 2)),
    ]
)
TARGET_SCHEMA = T.StructType([T.StructField("produto", T.StringType()), T.StructField("meta_receita", T.DecimalType(18, 2))])


def _sales(spark, rows):
    d = dt.date(2026, 5, 1)
    return spark.createDataFrame([(i, d, p, q, None if pr is None else Decimal(pr)) for i, (p, q, pr) in enumerate(rows)], SALES_SCHEMA)


def _targets(spark, rows):
    return spark.createDataFrame([(p, None if m is None else Decimal(m)) for p, m in rows], TARGET_SCHEMA)


def test_golden_sample(spark):
    sales = [("Camisa", 2, "79.90"), ("Calça", 1, "129.90"), ("Camisa", 3, "79.90"), ("Tênis", 1, "249.90"),
             ("Calça", 2, "129.90"), ("Camisa", 1, "79.90"), ("Camisa", 4, "79.90"), ("Tênis", 2, "199.90"),
             ("Calça", 1, "129.90"), ("Camisa", 2, "79.90")]
    targets = [("Camisa", "800.00"), ("Calça", "500.00"), ("Tênis", "700.00")]
    got = sorted(tuple(r) for r in revenue.target_attainment(_sales(spark, sales), _targets(spark, targets)).collect())
    assert got == [("Calça", 519.6, 500.0, "SIM"), ("Camisa", 958.8, 800.0, "SIM"), ("Tênis", 649.7, 700.0, "NAO")]


def test_edge_cases(spark):
    # Made-up products, one per rule.
    sales = [("tie", 3, "0.70"), ("short", 1, "9.99"), ("part_null", 2, "5.00"), ("part_null", None, "5.00"),
             ("all_null", 1, None), ("null_target", 1, "5.00"), ("refund", 3, "4.00"), ("refund", -1, "4.00"),
             ("dup", 1, "10.00"), ("no_target", 1, "1.00"), (None, 1, "1.00"), ("Pão", 1, "1.00")]
    targets = [("tie", "2.10"), ("short", "10.00"), ("part_null", "10.00"), ("all_null", "0.00"), ("null_target", None),
               ("refund", "10.00"), ("dup", "15.00"), ("dup", "15.00"), ("no_sales", "0.00"), (None, "1.00"),
               ("Pao", "1.00"), ("pão", "1.00")]
    got = sorted(tuple(r) for r in revenue.target_attainment(_sales(spark, sales), _targets(spark, targets)).collect())
    assert got == sorted([
        ("tie", 2.1, 2.1, "SIM"), ("short", 9.99, 10.0, "NAO"), ("part_null", 10.0, 10.0, "SIM"),
        ("all_null", None, 0.0, "NAO"), ("null_target", 5.0, None, "NAO"), ("refund", 8.0, 10.0, "NAO"),
        ("dup", 10.0, 15.0, "NAO"), ("dup", 10.0, 15.0, "NAO"),
    ], key=lambda r: (r[0], r[1] or 0))


def test_raising_a_target_never_turns_nao_into_sim(spark, small):
    from salesmart.sources import tables as t

    sales, targets = t.sales(spark, small), t.targets(spark, small)
    base = {r.produto: r.atingiu_meta for r in revenue.target_attainment(sales, targets).collect()}
    raised = targets.withColumn("meta_receita", (targets.meta_receita + 1).cast("decimal(18,2)"))
    for r in revenue.target_attainment(sales, raised).collect():
        if base.get(r.produto) == "NAO":
            assert r.atingiu_meta == "NAO"


def test_row_order_and_partitioning_do_not_matter(spark, small):
    from salesmart.sources import tables as t

    sales, targets = t.sales(spark, small), t.targets(spark, small)
    a = sorted(map(tuple, revenue.target_attainment(sales, targets).collect()), key=repr)
    b = sorted(map(tuple, revenue.target_attainment(sales.repartition(3).orderBy("recebido_em"), targets.repartition(5)).collect()), key=repr)
    assert a == b


def test_rank_descending_ties_across_partitions(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate([5, 5, 4, 9, 9, 9, 1, None, 4, 7])], "k int, v int")
    got = {r.k: r.posicao for r in ranking.rank_descending(df, "v", partitions=4).collect()}
    assert got == {3: 1, 4: 1, 5: 1, 9: 4, 0: 5, 1: 5, 2: 7, 8: 7, 6: 9}


def test_flagship_plan_aggregates_before_join_without_python(spark, small):
    plan = jobs.target_attainment(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "BatchEvalPython" not in plan
    optimized = jobs.target_attainment(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    assert optimized.index("Join") < optimized.index("Aggregate")


def test_zero_total_revenue_gives_null_shares(spark):
    sales = _sales(spark, [("a", 1, "5.00"), ("a", -1, "5.00"), ("b", None, "1.00")])
    got = sorted((r.produto, r.receita_total, r.participacao) for r in revenue.revenue_share_by_product(sales).collect())
    assert got == [("a", 0.0, None), ("b", None, None)]


def test_flat_daily_revenue_has_zero_slope(spark):
    rows = [(i, dt.date(2026, 12, 29 + i), "p", 1, Decimal("10.00")) for i in range(2)]
    sales = spark.createDataFrame(rows, SALES_SCHEMA)
    got = calendar.revenue_trend_forecast(sales).first()
    assert got.inclinacao == 0.0 and got.receita_projetada == 20.0 + 10.0 * 1


def test_attainment_rank_orders_ratios_exactly(spark):
    # Ratios that agree to many decimals, large targets, ties and negative revenue.
    pairs = [
        ("a", "1.00", "3.00"), ("b", "333333333333.33", "999999999999.99"), ("c", "2.00", "6.00"),
        ("d", "10000000.00", "30000000.01"), ("e", "-5.00", "10.00"), ("f", "-5.00", "20.00"), ("g", "0.00", "1.00"),
        ("h", "99999999999999.99", "99999999999999.98"),
    ]
    sales = _sales(spark, [(p, 1, r) for p, r, _ in pairs])
    targets = _targets(spark, [(p, m) for p, _, m in pairs])
    got = {r.produto: r.posicao for r in ranking.attainment_rank(sales, targets).collect()}
    exact = {p: Decimal(r) / Decimal(m) for p, r, m in pairs}
    from fractions import Fraction

    frac = {p: Fraction(Decimal(r)) / Fraction(Decimal(m)) for p, r, m in pairs}
    want = {p: 1 + sum(1 for q in frac if frac[q] > frac[p]) for p in frac}
    assert got == want, (got, want, exact)


def test_whole_rows_are_grouped_in_even_parts(spark):
    """One task reads all rows, half of them copies of one; no task may group them all."""
    key = F.greatest(F.col("id") - 10_000, F.lit(0))
    day = F.lit("2026-01-01")
    rows = spark.range(0, 20_000, 1, 1).select(
        key.alias("id"), day.cast("date").alias("data"), F.lit("p").alias("produto"), F.lit(1).cast("long").alias("quantidade"),
        F.lit(2).cast("decimal(18,2)").alias("preco_unitario"), F.lit("f.csv").alias("arquivo"), day.cast("timestamp").alias("recebido_em"))
    joined = "spark.sql.adaptive.coalescePartitions.enabled"  # else parts as small as these become one
    before = spark.conf.get(joined)
    spark.conf.set(joined, "false")
    try:
        parts = audit.in_even_parts(rows).groupBy(F.spark_partition_id()).count().collect()
        copies = audit.exact_duplicate_sales(rows).select("id", "copias").collect()
    finally:
        spark.conf.set(joined, before)
    assert sum(p["count"] for p in parts) == 20_000 and max(p["count"] for p in parts) < 5_000
    assert [tuple(r) for r in copies] == [(0, 10_001)]
