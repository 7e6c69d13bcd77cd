"""Revenue over the calendar: months, days, weekdays, running and rolling sums.

Every operator first reduces the raw sales to one row per (product, day) with
a partial aggregation, so the per-product windows below run over at most one
row per calendar day of the product - never over the raw rows of a hot
product.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.money import as_double, line_revenue, reached


def daily_product_revenue(sales: DataFrame) -> DataFrame:
    """One row per non-null (produto, data): revenue of the day (null if no line has both factors)."""
    return (
        sales.where(F.col("produto").isNotNull() & F.col("data").isNotNull())
        .groupBy("produto", "data")
        .agg(F.sum(line_revenue()).alias("receita_dia"))
    )


def revenue_by_product_month(sales: DataFrame) -> DataFrame:
    """Revenue and units per product and calendar month (first day of month)."""
    return (
        sales.where(F.col("produto").isNotNull() & F.col("data").isNotNull())
        .groupBy("produto", F.trunc("data", "month").alias("mes"))
        .agg(F.sum(line_revenue()).alias("receita"), F.sum("quantidade").alias("unidades"))
    )


def revenue_by_day(sales: DataFrame) -> DataFrame:
    """Daily revenue, all rows of the day, and distinct non-null products."""
    return (
        sales.where(F.col("data").isNotNull())
        .groupBy("data")
        .agg(
            F.sum(line_revenue()).alias("receita"),
            F.count(F.lit(1)).alias("linhas"),
            F.countDistinct("produto").alias("produtos"),
        )
    )


def revenue_by_weekday(sales: DataFrame) -> DataFrame:
    """Revenue and rows by ISO weekday of the sale date (1 Monday .. 7 Sunday)."""
    weekday = ((F.dayofweek("data") + 5) % 7 + 1).cast("int")
    return (
        sales.where(F.col("data").isNotNull())
        .groupBy(weekday.alias("dia_semana"))
        .agg(F.sum(line_revenue()).alias("receita"), F.count(F.lit(1)).alias("linhas"))
    )


def cumulative_revenue_by_product(sales: DataFrame) -> DataFrame:
    """Daily revenue per product and its running total up to that day."""
    daily = daily_product_revenue(sales)
    running = Window.partitionBy("produto").orderBy("data").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select("produto", "data", "receita_dia", F.sum("receita_dia").over(running).alias("receita_acumulada"))


def rolling_7day_revenue(sales: DataFrame) -> DataFrame:
    """Revenue of each product over its sale date and the six calendar days before."""
    daily = daily_product_revenue(sales).withColumn("_day", F.unix_date("data"))
    week = Window.partitionBy("produto").orderBy("_day").rangeBetween(-6, 0)
    return daily.select("produto", "data", F.sum("receita_dia").over(week).alias("receita_7d"))


def target_reached_date(sales: DataFrame, targets: DataFrame) -> DataFrame:
    """First sale date on which a product's running revenue reached each of its targets.

    Running revenue is computed on the per-day reduction; the first reaching
    day is a conditional ``min`` per product and target row, so a later drop
    below the target does not move it.
    """
    daily = cumulative_revenue_by_product(sales).select("produto", "data", "receita_acumulada")
    goals = (
        targets.where(F.col("produto").isNotNull())
        .select("produto", "meta_receita")
        .withColumn("_target_row", F.monotonically_increasing_id())
    )
    hit = F.when(F.col("receita_acumulada") >= F.col("meta_receita"), F.col("data"))
    return (
        goals.join(daily, on="produto", how="inner")
        .groupBy("_target_row", "produto", "meta_receita")
        .agg(F.min(hit).alias("data_atingida"))
        .select("produto", as_double("meta_receita").alias("meta_receita"), "data_atingida")
    )


# Year-end horizon of the linear revenue projection, and its day zero.
FORECAST_START = _dt.date(2026, 1, 1)
FORECAST_END = _dt.date(2026, 12, 31)


def revenue_trend_forecast(sales: DataFrame, start: _dt.date = FORECAST_START, end: _dt.date = FORECAST_END) -> DataFrame:
    """Least-squares linear trend of daily revenue and its projection to ``end``.

    y(d) is the product's revenue on each calendar day from its first to its
    last sale date (zero on days without sales); t counts days from
    ``start``.  The fit needs only n, sum t, sum t^2 (closed forms over the
    day range) and sum y, sum t*y (aggregates of the per-day reduction), so it
    is one aggregation per product with no per-product Python.  The projection
    adds max(0, a + b t) for every day after the last sale up to ``end``,
    summed in closed form over the days where the line is positive.
    """
    t0 = (start - _dt.date(1970, 1, 1)).days
    t_end = (end - start).days
    daily = daily_product_revenue(sales).select(
        "produto",
        (F.unix_date("data") - F.lit(t0)).alias("t"),
        F.coalesce(F.col("receita_dia").cast("decimal(28,2)"), F.lit(0)).cast("decimal(28,2)").alias("y"),
    )
    per = daily.groupBy("produto").agg(
        F.min("t").cast("double").alias("t1"),
        F.max("t").cast("double").alias("t2"),
        F.count(F.lit(1)).alias("dias"),
        # Summed as decimals, so equal sales give equal sums in any order.
        as_double(F.sum("y")).alias("sy"),
        as_double(F.sum(F.col("t").cast("decimal(7,0)") * F.col("y"))).alias("sty"),
    ).where(F.col("dias") >= 2)
    t1, t2 = F.col("t1"), F.col("t2")
    n = t2 - t1 + 1
    st = (t1 + t2) * n / 2
    # sum of t^2 over t1..t2 via k(k+1)(2k+1)/6 differences
    def sq(k):
        return k * (k + 1) * (2 * k + 1) / 6

    stt = sq(t2) - sq(t1 - 1)
    b = (n * F.col("sty") - st * F.col("sy")) / (n * stt - st * st)
    a = (F.col("sy") - b * st) / n
    # Days after the last sale up to the horizon where a + b t > 0.
    lo = t2 + 1
    hi = F.lit(float(t_end))
    root = F.try_divide(-a, b)
    pos_lo = F.when(b > 0, F.greatest(lo, F.floor(root) + 1)).when(b < 0, lo).otherwise(F.when(a > 0, lo))
    pos_hi = F.when(b > 0, hi).when(b < 0, F.least(hi, F.ceil(root) - 1)).otherwise(F.when(a > 0, hi))
    k = pos_hi - pos_lo + 1
    tail = F.when(k > 0, a * k + b * (pos_lo + pos_hi) * k / 2).otherwise(F.lit(0.0))
    tail = F.coalesce(tail, F.lit(0.0))
    return (
        per.select("produto", b.alias("_b"), (F.col("sy") + tail).alias("_p"))
        .select("produto", F.col("_b").alias("inclinacao"), F.col("_p").alias("receita_projetada"))
    )


def forecast_attainment(sales: DataFrame, targets: DataFrame) -> DataFrame:
    """Whether each product's projected year-end revenue reaches each of its targets."""
    projected = revenue_trend_forecast(sales).select("produto", "receita_projetada")
    return projected.join(targets.select("produto", "meta_receita"), on="produto", how="inner").select(
        "produto",
        "receita_projetada",
        as_double("meta_receita").alias("meta_receita"),
        reached(F.col("receita_projetada"), as_double("meta_receita")).alias("atingira"),
    )


REVENUE_BY_PRODUCT_MONTH_SQL = """
SELECT produto, CAST(date_trunc('month', data) AS DATE) AS mes,
       CAST(SUM(quantidade * preco_unitario) AS DECIMAL(38,2)) AS receita, CAST(SUM(quantidade) AS BIGINT) AS unidades
FROM vendas WHERE produto IS NOT NULL AND data IS NOT NULL GROUP BY 1, 2
"""

REVENUE_BY_DAY_SQL = """
SELECT data, CAST(SUM(quantidade * preco_unitario) AS DECIMAL(38,2)) AS receita, COUNT(*) AS linhas,
       COUNT(DISTINCT produto) AS produtos
FROM vendas WHERE data IS NOT NULL GROUP BY data
"""

REVENUE_BY_WEEKDAY_SQL = """
SELECT CAST(isodow(data) AS INTEGER) AS dia_semana,
       CAST(SUM(quantidade * preco_unitario) AS DECIMAL(38,2)) AS receita, COUNT(*) AS linhas
FROM vendas WHERE data IS NOT NULL GROUP BY 1
"""

DAILY_PRODUCT_REVENUE_SQL = """
SELECT produto, data, CAST(SUM(quantidade * preco_unitario) AS DECIMAL(38,2)) AS receita_dia
FROM vendas WHERE produto IS NOT NULL AND data IS NOT NULL GROUP BY produto, data
"""

CUMULATIVE_REVENUE_BY_PRODUCT_SQL = f"""
WITH d AS ({DAILY_PRODUCT_REVENUE_SQL})
SELECT produto, data, receita_dia,
       CAST(SUM(receita_dia) OVER (PARTITION BY produto ORDER BY data) AS DECIMAL(38,2)) AS receita_acumulada
FROM d
"""

ROLLING_7DAY_REVENUE_SQL = f"""
WITH d AS ({DAILY_PRODUCT_REVENUE_SQL})
SELECT a.produto, a.data, CAST(SUM(b.receita_dia) AS DECIMAL(38,2)) AS receita_7d
FROM d a JOIN d b ON a.produto = b.produto AND b.data BETWEEN a.data - INTERVAL 6 DAY AND a.data
GROUP BY a.produto, a.data
"""

TARGET_REACHED_DATE_SQL = f"""
WITH c AS ({CUMULATIVE_REVENUE_BY_PRODUCT_SQL}),
m AS (SELECT row_number() OVER () AS k, produto, meta_receita FROM metas WHERE produto IS NOT NULL)
SELECT m.produto, CAST(m.meta_receita AS DOUBLE) AS meta_receita,
       MIN(CASE WHEN c.receita_acumulada >= m.meta_receita THEN c.data END) AS data_atingida
FROM m JOIN c ON c.produto = m.produto
GROUP BY m.k, m.produto, m.meta_receita
"""

_TREND_CTE = """
d AS (SELECT produto, CAST(data - DATE '2026-01-01' AS DOUBLE) AS t,
             coalesce(CAST(SUM(quantidade * preco_unitario) AS DOUBLE), 0.0) AS y
      FROM vendas WHERE produto IS NOT NULL AND data IS NOT NULL GROUP BY produto, data),
days AS (SELECT produto, MIN(t) AS t1, MAX(t) AS t2 FROM d GROUP BY produto HAVING COUNT(*) >= 2),
grid AS (SELECT days.produto, CAST(g.t AS DOUBLE) AS t FROM days, generate_series(CAST(days.t1 AS BIGINT), CAST(days.t2 AS BIGINT)) AS g(t)),
full_y AS (SELECT grid.produto, grid.t, coalesce(d.y, 0.0) AS y FROM grid LEFT JOIN d ON d.produto = grid.produto AND d.t = grid.t),
fit AS (SELECT produto, regr_slope(y, t) AS b, regr_intercept(y, t) AS a, SUM(y) AS sy, MAX(t) AS t2 FROM full_y GROUP BY produto),
proj AS (SELECT fit.produto, fit.b AS inclinacao,
                fit.sy + coalesce((SELECT SUM(greatest(0.0, fit.a + fit.b * f.t))
                                   FROM generate_series(CAST(fit.t2 AS BIGINT) + 1, 364) AS f(t)), 0.0) AS receita_projetada
         FROM fit)
"""

REVENUE_TREND_FORECAST_SQL = f"WITH {_TREND_CTE} SELECT produto, inclinacao, receita_projetada FROM proj"

FORECAST_ATTAINMENT_SQL = f"""
WITH {_TREND_CTE}
SELECT p.produto, p.receita_projetada, CAST(m.meta_receita AS DOUBLE) AS meta_receita,
       CASE WHEN p.receita_projetada >= CAST(m.meta_receita AS DOUBLE) THEN 'SIM' ELSE 'NAO' END AS atingira
FROM proj p JOIN metas m ON p.produto = m.produto
"""
