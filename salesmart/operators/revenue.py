"""Revenue per product and the target-attainment report.

The flagship plan is: line revenue -> sum per product (partial aggregation on
the map side, one shuffle on ``produto``) -> inner join to the targets ->
verdict -> four report columns.  Revenue is summed *before* the join so a
product with two target rows repeats its revenue instead of doubling it, and
the aggregated side is one row per product, so the join never sees the hot
product's raw rows.  Spark broadcasts the targets when AQE measures them
small and falls back to a sort-merge join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.money import as_double, line_revenue, reached


def sales_lines(sales: DataFrame) -> DataFrame:
    """Every sales row as read, plus ``receita_linha`` = quantity x price."""
    return sales.select(
        "id", "data", "produto", "quantidade", "preco_unitario",
        line_revenue().alias("receita_linha"),
    )


def revenue_by_product(sales: DataFrame) -> DataFrame:
    """Exact revenue per non-null product over all dates.

    Rows with a null factor add nothing; a product whose rows all have one
    gets a null total.  Repeated rows and refunds count.
    """
    return (
        sales.where(F.col("produto").isNotNull())
        .groupBy("produto")
        .agg(F.sum(line_revenue()).alias("receita_total"))
    )


def join_targets(revenue: DataFrame, targets: DataFrame) -> DataFrame:
    """Inner equi-join of per-product revenue to target rows on ``produto``.

    Names match exactly (case, accents, spaces, Unicode form); a null key
    never matches.  One row per matching target row.
    """
    return revenue.join(targets.select("produto", "meta_receita"), on="produto", how="inner").select(
        "produto", "receita_total", "meta_receita"
    )


def report_columns(joined: DataFrame) -> DataFrame:
    """Shape revenue/target pairs into the four report columns, money as double."""
    return joined.select(
        "produto",
        as_double("receita_total").alias("receita_total"),
        as_double("meta_receita").alias("meta_receita"),
        reached("receita_total", "meta_receita").alias("atingiu_meta"),
    )


def target_attainment(sales: DataFrame, targets: DataFrame) -> DataFrame:
    """Which products reached their revenue target (SIM / NAO)."""
    return report_columns(join_targets(revenue_by_product(sales), targets))


def target_flag(sales: DataFrame, targets: DataFrame) -> DataFrame:
    """Product and verdict only, one row per matching target row."""
    joined = join_targets(revenue_by_product(sales), targets)
    return joined.select("produto", reached("receita_total", "meta_receita").alias("atingiu_meta"))


def attainment_summary(sales: DataFrame, targets: DataFrame) -> DataFrame:
    """One row: matched products, verdict counts, revenue and target totals.

    Revenue counts each matched product once even when it has two target
    rows; the target total sums every matched target row.
    """
    joined = join_targets(revenue_by_product(sales), targets).withColumn(
        "atingiu_meta", reached("receita_total", "meta_receita")
    )
    per_product = joined.groupBy("produto").agg(
        F.first("receita_total").alias("receita"),
        F.count(F.lit(1)).alias("pares"),
        F.sum(F.when(F.col("atingiu_meta") == "SIM", 1).otherwise(0)).alias("sim"),
        F.sum("meta_receita").alias("metas"),
    )
    return per_product.agg(
        F.count(F.lit(1)).alias("produtos"),
        F.coalesce(F.sum("sim"), F.lit(0)).cast("bigint").alias("sim"),
        F.coalesce(F.sum(F.col("pares") - F.col("sim")), F.lit(0)).cast("bigint").alias("nao"),
        as_double(F.sum("receita")).alias("receita_total"),
        as_double(F.sum("metas")).alias("meta_total"),
    )


def target_gap(sales: DataFrame, targets: DataFrame) -> DataFrame:
    """Money still missing to the target and revenue as a percentage of it."""
    j = join_targets(revenue_by_product(sales), targets)
    gap = F.col("meta_receita") - F.col("receita_total")
    return j.select(
        "produto",
        F.when(gap > 0, as_double(gap)).when(gap.isNotNull(), F.lit(0.0)).alias("falta"),
        F.when(F.col("meta_receita") != 0, as_double(F.col("receita_total")) * 100.0 / as_double(F.col("meta_receita"))).alias(
            "percentual"
        ),
    )


def targets_without_sales(sales: DataFrame, targets: DataFrame) -> DataFrame:
    """Target rows whose product never appears in the sales (left anti-join)."""
    # Distinct names first: partial aggregation shuffles one row per name and task.
    sold = sales.where(F.col("produto").isNotNull()).select("produto").distinct()
    return (
        targets.where(F.col("produto").isNotNull())
        .join(sold, on="produto", how="left_anti")
        .select("produto", "meta_receita")
    )


def sales_without_targets(sales: DataFrame, targets: DataFrame) -> DataFrame:
    """Products that sell but have no target, with revenue and row count."""
    per_product = (
        sales.where(F.col("produto").isNotNull())
        .groupBy("produto")
        .agg(F.sum(line_revenue()).alias("receita_total"), F.count(F.lit(1)).alias("linhas"))
    )
    return per_product.join(targets.select("produto"), on="produto", how="left_anti")


def attainment_reconciliation(sales: DataFrame, targets: DataFrame) -> DataFrame:
    """Every product of sales or targets: SIM, NAO, sem_meta or sem_vendas."""
    revenue = revenue_by_product(sales).withColumn("_sold", F.lit(True))
    goals = targets.where(F.col("produto").isNotNull()).select("produto", "meta_receita", F.lit(True).alias("_goal"))
    j = revenue.join(goals, on="produto", how="full_outer")
    status = (
        F.when(F.col("_goal").isNull(), F.lit("sem_meta"))
        .when(F.col("_sold").isNull(), F.lit("sem_vendas"))
        .otherwise(reached("receita_total", "meta_receita"))
    )
    return j.select(
        "produto",
        as_double("receita_total").alias("receita_total"),
        as_double("meta_receita").alias("meta_receita"),
        status.alias("situacao"),
    )


def revenue_share_by_product(sales: DataFrame) -> DataFrame:
    """Each product's share of the total of all non-null product revenues.

    The grand total is an uncorrelated scalar subquery, evaluated once and
    used as a constant, so no single task ever holds every product.  When
    refunds cancel all revenue the total is zero and shares are null.
    """
    revenue = revenue_by_product(sales)
    total = revenue.agg(as_double(F.sum("receita_total"))).scalar()
    return revenue.select(
        "produto",
        as_double("receita_total").alias("receita_total"),
        F.try_divide(as_double("receita_total"), total).alias("participacao"),
    )


# Reference SQL (DuckDB, tables registered as views under their names).
LINE_REVENUE_SQL = """
SELECT id, data, produto, quantidade, preco_unitario,
       CAST(quantidade * preco_unitario AS DECIMAL(38,2)) AS receita_linha
FROM vendas
"""

REVENUE_BY_PRODUCT_SQL = """
SELECT produto, CAST(SUM(quantidade * preco_unitario) AS DECIMAL(38,2)) AS receita_total
FROM vendas WHERE produto IS NOT NULL GROUP BY produto
"""

JOIN_TARGETS_SQL = f"""
WITH r AS ({REVENUE_BY_PRODUCT_SQL})
SELECT r.produto, r.receita_total, m.meta_receita FROM r JOIN metas m ON r.produto = m.produto
"""

TARGET_ATTAINMENT_SQL = f"""
WITH j AS ({JOIN_TARGETS_SQL})
SELECT produto, CAST(receita_total AS DOUBLE) AS receita_total, CAST(meta_receita AS DOUBLE) AS meta_receita,
       CASE WHEN receita_total >= meta_receita THEN 'SIM' ELSE 'NAO' END AS atingiu_meta
FROM j
"""

TARGET_FLAG_SQL = f"""
WITH j AS ({JOIN_TARGETS_SQL})
SELECT produto, CASE WHEN receita_total >= meta_receita THEN 'SIM' ELSE 'NAO' END AS atingiu_meta FROM j
"""

ATTAINMENT_SUMMARY_SQL = f"""
WITH j AS ({JOIN_TARGETS_SQL}),
p AS (SELECT produto, any_value(receita_total) AS receita FROM j GROUP BY produto)
SELECT (SELECT COUNT(*) FROM p) AS produtos,
       (SELECT COUNT(*) FROM j WHERE receita_total >= meta_receita) AS sim,
       (SELECT COUNT(*) FROM j WHERE NOT coalesce(receita_total >= meta_receita, false)) AS nao,
       (SELECT CAST(SUM(receita) AS DOUBLE) FROM p) AS receita_total,
       (SELECT CAST(SUM(meta_receita) AS DOUBLE) FROM j) AS meta_total
"""

TARGET_GAP_SQL = f"""
WITH j AS ({JOIN_TARGETS_SQL})
SELECT produto,
       CASE WHEN meta_receita - receita_total > 0 THEN CAST(meta_receita - receita_total AS DOUBLE)
            WHEN meta_receita IS NOT NULL AND receita_total IS NOT NULL THEN 0.0 END AS falta,
       CASE WHEN meta_receita <> 0 THEN CAST(receita_total AS DOUBLE) * 100.0 / CAST(meta_receita AS DOUBLE) END
         AS percentual
FROM j
"""

TARGETS_WITHOUT_SALES_SQL = """
SELECT produto, meta_receita FROM metas m
WHERE produto IS NOT NULL AND NOT EXISTS (SELECT 1 FROM vendas v WHERE v.produto = m.produto)
"""

SALES_WITHOUT_TARGETS_SQL = """
SELECT produto, CAST(SUM(quantidade * preco_unitario) AS DECIMAL(38,2)) AS receita_total, COUNT(*) AS linhas
FROM vendas v
WHERE produto IS NOT NULL AND NOT EXISTS (SELECT 1 FROM metas m WHERE m.produto = v.produto)
GROUP BY produto
"""

ATTAINMENT_RECONCILIATION_SQL = f"""
WITH r AS ({REVENUE_BY_PRODUCT_SQL}), m AS (SELECT * FROM metas WHERE produto IS NOT NULL)
SELECT coalesce(r.produto, m.produto) AS produto,
       CAST(r.receita_total AS DOUBLE) AS receita_total, CAST(m.meta_receita AS DOUBLE) AS meta_receita,
       CASE WHEN m.produto IS NULL THEN 'sem_meta' WHEN r.produto IS NULL THEN 'sem_vendas'
            WHEN r.receita_total >= m.meta_receita THEN 'SIM' ELSE 'NAO' END AS situacao
FROM r FULL OUTER JOIN m ON r.produto = m.produto
"""

REVENUE_SHARE_BY_PRODUCT_SQL = f"""
WITH r AS ({REVENUE_BY_PRODUCT_SQL})
SELECT produto, CAST(receita_total AS DOUBLE) AS receita_total,
       CAST(receita_total AS DOUBLE) / CAST((SELECT SUM(receita_total) FROM r) AS DOUBLE) AS participacao
FROM r
"""
