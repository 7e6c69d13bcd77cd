"""Attainment of targets that hold for a month or a period, and as it was known at earlier dates.

Sales are reduced to one row per product and month, day or date of knowledge before
any join, so a hot product's raw rows never meet the targets.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.money import as_double, line_revenue, reached
from salesmart.operators.audit import utc_date
from salesmart.operators.calendar import daily_product_revenue, revenue_by_product_month
from salesmart.operators.targets import operation


def _verdict_columns() -> list[Column]:
    return [
        as_double("receita_total").alias("receita_total"),
        as_double("meta_receita").alias("meta_receita"),
        reached("receita_total", "meta_receita").alias("atingiu_meta"),
    ]


def monthly_target_attainment(sales: DataFrame, monthly_targets: DataFrame) -> DataFrame:
    """Revenue per product and month against the target of that month, one row per matching target row.

    A target holds for the calendar month of its ``mes``, whatever the day.
    """
    revenue = revenue_by_product_month(sales).select("produto", "mes", F.col("receita").alias("receita_total"))
    goals = monthly_targets.select("produto", F.trunc("mes", "month").alias("mes"), "meta_receita")
    return revenue.join(goals, on=["produto", "mes"]).select("produto", "mes", *_verdict_columns())


def period_target_attainment(sales: DataFrame, period_targets: DataFrame) -> DataFrame:
    """Revenue within each target's own period, both ends included, for targets with at least one sale.

    A null ``fim`` means no end.  Periods may overlap: a sale counts for each of them.
    The join meets one row per product and day, so a target adds up at most its days.
    """
    days = daily_product_revenue(sales)
    goals = period_targets.select("meta_id", "produto", "inicio", "fim", "meta_receita")
    inside = (F.col("data") >= F.col("inicio")) & (F.col("fim").isNull() | (F.col("data") <= F.col("fim")))
    per_target = goals.join(days, on="produto").where(inside).groupBy("meta_id", "produto", "inicio", "fim", "meta_receita")
    return per_target.agg(F.sum("receita_dia").alias("receita_total")).select("meta_id", "produto", "inicio", "fim", *_verdict_columns())


def attainment_as_known(sales: DataFrame, targets: DataFrame, changes: DataFrame, dates: list[dt.date]) -> DataFrame:
    """Attainment at each of ``dates``, from the sales and target changes that had arrived before that day (UTC).

    Rows are first combined by the earliest date that knows them; only these
    sums, and the newest change of each such date, are repeated for later dates.
    """
    all_dates = F.array(*[F.lit(d) for d in sorted(set(dates))])
    first_known = F.array_min(F.filter(all_dates, lambda d: d > utc_date("recebido_em"))).alias("desde")
    from_then_on = F.explode(F.filter(all_dates, lambda d: d >= F.col("desde"))).alias("data_base")

    known = sales.where(F.col("produto").isNotNull()).select("produto", first_known, line_revenue().alias("receita"))
    known = known.groupBy("produto", "desde").agg(F.sum("receita").alias("receita"))
    revenue = known.select("produto", "receita", from_then_on).groupBy("data_base", "produto").agg(F.sum("receita").alias("receita_total"))

    valid = changes.select("produto", first_known, "alterado_em", "alteracao_id", operation().alias("operacao"), "meta_receita")
    newest = F.max(F.struct("alterado_em", "alteracao_id", "operacao", "meta_receita")).alias("w")
    valid = valid.where(F.col("operacao").isin("upsert", "delete")).groupBy("produto", "desde").agg(newest)
    winners = valid.select("produto", "w.*", from_then_on).groupBy("data_base", "produto").agg(newest)
    stored = targets.select(F.explode(all_dates).alias("data_base"), "produto", "meta_receita")
    goals = stored.join(winners, on=["data_base", "produto"], how="left_anti").unionByName(
        winners.where("w.operacao = 'upsert'").select("data_base", "produto", "w.meta_receita")
    )
    return revenue.join(goals, on=["data_base", "produto"]).select("data_base", "produto", *_verdict_columns())


_VERDICT_SQL = """CAST(receita_total AS DOUBLE) AS receita_total, CAST(meta_receita AS DOUBLE) AS meta_receita,
       CASE WHEN receita_total >= meta_receita THEN 'SIM' ELSE 'NAO' END AS atingiu_meta"""

MONTHLY_TARGET_ATTAINMENT_SQL = f"""
WITH r AS (SELECT produto, CAST(date_trunc('month', data) AS DATE) AS mes, SUM(quantidade * preco_unitario) AS receita_total
           FROM vendas WHERE produto IS NOT NULL AND data IS NOT NULL GROUP BY 1, 2)
SELECT r.produto, r.mes, {_VERDICT_SQL}
FROM r JOIN metas_mensais m ON m.produto = r.produto AND date_trunc('month', m.mes) = r.mes
"""

PERIOD_TARGET_ATTAINMENT_SQL = f"""
WITH r AS (SELECT m.meta_id, SUM(quantidade * preco_unitario) AS receita_total
           FROM metas_periodos m JOIN vendas v
             ON v.produto = m.produto AND v.data >= m.inicio AND v.data <= coalesce(m.fim, DATE '9999-12-31')
           GROUP BY m.meta_id)
SELECT meta_id, produto, inicio, fim, {_VERDICT_SQL} FROM r JOIN metas_periodos USING (meta_id)
"""

# For the first day of each month from February 2026 to January 2027.
ATTAINMENT_AS_KNOWN_SQL = f"""
WITH d AS (SELECT CAST(unnest(range(DATE '2026-02-01', DATE '2027-01-02', INTERVAL 1 MONTH)) AS DATE) AS data_base),
r AS (SELECT data_base, produto, SUM(quantidade * preco_unitario) AS receita_total
      FROM d JOIN vendas ON timezone('UTC', recebido_em) < data_base WHERE produto IS NOT NULL GROUP BY 1, 2),
c AS (SELECT data_base, produto, lower(trim(operacao)) AS operacao, meta_receita
      FROM d JOIN metas_alteracoes ON timezone('UTC', recebido_em) < data_base
      WHERE lower(trim(operacao)) IN ('upsert', 'delete')
      QUALIFY row_number() OVER (PARTITION BY data_base, produto ORDER BY alterado_em DESC, alteracao_id DESC) = 1),
t AS (SELECT d.data_base, m.produto, m.meta_receita FROM d CROSS JOIN metas m
      WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.data_base = d.data_base AND c.produto = m.produto)
      UNION ALL SELECT data_base, produto, meta_receita FROM c WHERE operacao = 'upsert')
SELECT r.data_base, r.produto, {_VERDICT_SQL}
FROM r JOIN t ON t.data_base = r.data_base AND t.produto = r.produto
"""
