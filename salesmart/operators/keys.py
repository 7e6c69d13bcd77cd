"""Matching sales and targets whose product names differ only in spelling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.keys import normalized_key
from salesmart.functions.money import as_double, reached
from salesmart.operators.revenue import revenue_by_product


def key_variant_matches(sales: DataFrame, targets: DataFrame) -> DataFrame:
    """Distinct (sales name, target name) pairs that differ but share the normalized key.

    Names are deduplicated before the key is computed, so the Python step sees
    each distinct name once.
    """
    sold = sales.where(F.col("produto").isNotNull()).select(F.col("produto").alias("produto_vendas")).distinct()
    goal = targets.where(F.col("produto").isNotNull()).select(F.col("produto").alias("produto_metas")).distinct()
    sold = sold.withColumn("chave", normalized_key("produto_vendas"))
    goal = goal.withColumn("chave", normalized_key("produto_metas"))
    return sold.join(goal, on="chave", how="inner").where(F.col("produto_vendas") != F.col("produto_metas")).select(
        "produto_vendas", "produto_metas", "chave"
    )


def normalized_key_attainment(sales: DataFrame, targets: DataFrame) -> DataFrame:
    """Target attainment with names matched on the normalized key.

    Revenue is summed per exact name first (one row per name), then per key,
    then joined to the target rows by key; one row per matching target row.
    """
    per_key = (
        revenue_by_product(sales)
        .withColumn("chave", normalized_key("produto"))
        .groupBy("chave")
        .agg(F.sum("receita_total").alias("receita_total"))
    )
    goals = targets.where(F.col("produto").isNotNull()).select(normalized_key("produto").alias("chave"), "meta_receita")
    j = per_key.join(goals, on="chave", how="inner")
    return j.select(
        "chave",
        as_double("receita_total").alias("receita_total"),
        as_double("meta_receita").alias("meta_receita"),
        reached("receita_total", "meta_receita").alias("atingiu_meta"),
    )


# White space here is Unicode white space (no-break spaces included).
def variant_revenue_at_risk(sales: DataFrame, targets: DataFrame) -> DataFrame:
    """Per target product name: revenue under its exact spelling and under other spellings.

    The exact join of attainment counts only the first; the second is
    revenue that the target's product earns under variant names (case,
    accents, spacing, Unicode form) and that an exact match misses.  Only
    target names with at least one variant spelling in the sales are listed.
    Revenue is reduced to one row per sales name before the names are folded.
    """
    sold = revenue_by_product(sales).withColumn("chave", normalized_key("produto"))
    goal = (
        targets.where(F.col("produto").isNotNull())
        .select(F.col("produto").alias("produto_meta"))
        .distinct()
        .withColumn("chave", normalized_key("produto_meta"))
    )
    # A sales name that is itself a target name is found by the exact join, so it is no variant.
    has_target = goal.select(F.col("produto_meta").alias("produto"), F.lit(True).alias("tem_meta"))
    j = goal.join(sold.join(has_target, on="produto", how="left"), on="chave", how="inner")
    exact = F.col("produto") == F.col("produto_meta")
    j = j.where(exact | F.col("tem_meta").isNull())
    return (
        j.groupBy("produto_meta", "chave")
        .agg(
            F.sum(F.when(exact, F.col("receita_total"))).alias("receita_exata"),
            F.sum(F.when(~exact, F.col("receita_total"))).alias("receita_variantes"),
            F.count(F.when(~exact, F.lit(1))).alias("nomes_variantes"),
        )
        .where(F.col("nomes_variantes") > 0)
    )


_KEY = "regexp_replace(regexp_replace(lower(strip_accents({c})), '^[\\s\\pZ]+|[\\s\\pZ]+$', '', 'g'), '[\\s\\pZ]+', ' ', 'g')"

KEY_VARIANT_MATCHES_SQL = f"""
WITH v AS (SELECT DISTINCT produto AS produto_vendas, {_KEY.format(c="produto")} AS chave FROM vendas WHERE produto IS NOT NULL),
m AS (SELECT DISTINCT produto AS produto_metas, {_KEY.format(c="produto")} AS chave FROM metas WHERE produto IS NOT NULL)
SELECT produto_vendas, produto_metas, v.chave FROM v JOIN m ON v.chave = m.chave WHERE produto_vendas <> produto_metas
"""

NORMALIZED_KEY_ATTAINMENT_SQL = f"""
WITH r AS (SELECT {_KEY.format(c="produto")} AS chave, SUM(quantidade * preco_unitario) AS receita_total
           FROM vendas WHERE produto IS NOT NULL GROUP BY 1),
m AS (SELECT {_KEY.format(c="produto")} AS chave, meta_receita FROM metas WHERE produto IS NOT NULL)
SELECT r.chave, CAST(r.receita_total AS DOUBLE) AS receita_total, CAST(m.meta_receita AS DOUBLE) AS meta_receita,
       CASE WHEN r.receita_total >= m.meta_receita THEN 'SIM' ELSE 'NAO' END AS atingiu_meta
FROM r JOIN m ON r.chave = m.chave
"""

VARIANT_REVENUE_AT_RISK_SQL = f"""
WITH r AS (SELECT produto, SUM(quantidade * preco_unitario) AS receita, {_KEY.format(c="produto")} AS chave
           FROM vendas WHERE produto IS NOT NULL GROUP BY produto),
m AS (SELECT DISTINCT produto AS produto_meta, {_KEY.format(c="produto")} AS chave FROM metas WHERE produto IS NOT NULL)
SELECT m.produto_meta, m.chave,
       CAST(SUM(CASE WHEN r.produto = m.produto_meta THEN r.receita END) AS DECIMAL(38,2)) AS receita_exata,
       CAST(SUM(CASE WHEN r.produto <> m.produto_meta THEN r.receita END) AS DECIMAL(38,2)) AS receita_variantes,
       COUNT(CASE WHEN r.produto <> m.produto_meta THEN 1 END) AS nomes_variantes
FROM m JOIN r ON r.chave = m.chave AND (r.produto = m.produto_meta OR r.produto NOT IN (SELECT produto_meta FROM m))
GROUP BY m.produto_meta, m.chave
HAVING COUNT(CASE WHEN r.produto <> m.produto_meta THEN 1 END) > 0
"""
