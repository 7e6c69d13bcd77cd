"""Rules at the edges: strict replies, comments in models, exact sums, trimmed operations. All rows are made up for the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from salesmart.operators import calendar, keys, prompts, replies, sketches, targets
from salesmart.plans import flow, models

GOOD = '{"sql": "SELECT 1", "explanation": "x"}'


@pytest.mark.parametrize("text, outcome", [
    (GOOD, "accepted"), (f"  {GOOD}\n", "accepted"), (f"{GOOD} texto", "invalid_contract"), (f"{GOOD}{GOOD}", "invalid_contract"),
    (f"{GOOD}\n```", "invalid_contract"), (f"{GOOD}, {GOOD}", "invalid_contract"), (f"{GOOD}] x", "invalid_contract"), ("", "invalid_contract"),
])
def test_a_reply_holds_one_object_and_nothing_else(spark, text, outcome):
    df = spark.createDataFrame([([text],)], "choices array<string>")
    assert df.select(replies.reply_outcome()).first()[0] == outcome


def test_comments_and_hints_stay_in_a_model(spark):
    goals = spark.createDataFrame([("a",)], "produto string")
    sql = "SELECT /*+ COALESCE(1) */ produto/* nome */FROM raw_metas WHERE produto <> ';' ; -- fim;"
    assert [r[0] for r in models.sql_model(spark, sql, {"raw_metas": goals}).collect()] == ["a"]


def test_refused_sql_is_found_before_any_file_is_read(spark):
    with pytest.raises(models.RefusedSQL):
        flow.run_flow(spark, "/no/such/folder", sql="DROP TABLE raw_vendas")


def test_forecast_sums_are_exact(spark):
    rows = [(dt.date(2026, 12, 30), "a", 1, Decimal("0.70")), (dt.date(2026, 12, 31), "a", 1, Decimal("0.10"))]
    sales = spark.createDataFrame(rows, "data date, produto string, quantidade long, preco_unitario decimal(18,2)")
    assert calendar.revenue_trend_forecast(sales).first().receita_projetada == 0.8


def test_operations_are_trimmed_of_all_white_space(spark):
    df = spark.createDataFrame([("UPSERT\n",), ("\tdelete ",)], "operacao string")
    assert [r[0] for r in df.select(targets.operation()).collect()] == ["upsert", "delete"]


def test_names_with_a_target_of_their_own_are_no_variants(spark):
    sales = spark.createDataFrame([(n, 1, Decimal("2.00")) for n in ("Pão", "Pao", "PAO")], "produto string, quantidade long, preco_unitario decimal(18,2)")
    goals = spark.createDataFrame([("Pão", Decimal(1)), ("Pao", Decimal(1))], "produto string, meta_receita decimal(18,2)")
    got = {r.produto_meta: (r.receita_variantes, r.nomes_variantes) for r in keys.variant_revenue_at_risk(sales, goals).collect()}
    assert got == {"Pão": (Decimal(2), 1), "Pao": (Decimal(2), 1)}


def test_few_distinct_products_are_counted_within_five_percent(spark):
    sales = spark.range(15_000).selectExpr("date_add(date'2026-01-01', int(id div 15)) AS data", "concat('p', id) AS produto")
    assert sketches.approx_distinct_products_by_day(sales).where("abs(produtos - 15) > 0.75").count() == 0


def test_generator_calls_are_spread_over_tasks(spark):
    asked = spark.range(40).selectExpr("id AS request_id", "'x' AS prompt").coalesce(1)
    assert prompts.generate(asked, lambda: lambda prompt: [prompt], tasks=4).rdd.getNumPartitions() == 4
