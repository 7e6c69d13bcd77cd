"""Competition ranks (1 + number of strictly greater values) without a global window.

``rank().over(Window.orderBy(...))`` with no partition moves every row into
one task.  Here the distinct values are range-partitioned in descending
order, each range partition ranks its own values locally, and a prefix sum of
the per-partition row counts (one row per partition, so its size is bounded
by the partition count) turns local ranks into global ones.  Equal values
always land in the same range partition, so ties are ranked correctly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.functions.money import as_double
from salesmart.operators.revenue import join_targets, revenue_by_product
from salesmart.session import freeze


def rank_descending(df: DataFrame, value: str, rank_col: str = "posicao", partitions: int | None = None) -> DataFrame:
    """Add ``rank_col`` = 1 + number of rows of ``df`` with a strictly greater ``value``.

    Rows with a null ``value`` are dropped.  The others are stored once, since counting,
    range bounds and the result all read them.
    """
    spark = df.sparkSession
    df = freeze(df.where(F.col(value).isNotNull()))
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    # The range bounds are sampled at run time; freezing keeps one partition
    # layout for both uses below, also when tasks are retried.
    ordered = freeze(counts.repartitionByRange(n, F.col(value).desc()).withColumn("_part", F.spark_partition_id()))
    local = Window.partitionBy("_part").orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranked_local = ordered.withColumn("_before", F.coalesce(F.sum("_n").over(local), F.lit(0)))
    totals = ordered.groupBy("_part").agg(F.sum("_n").alias("_total"))
    offsets = totals.select(
        "_part",
        F.coalesce(
            F.sum("_total").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    ranks = ranked_local.join(F.broadcast(offsets), "_part").select(
        value, (F.col("_offset") + F.col("_before") + 1).alias(rank_col)
    )
    return df.join(ranks, on=value, how="inner")


# Length of the top list; ties at the boundary are all kept.
TOP_PRODUCTS = 10


def top_products_by_revenue(sales: DataFrame, top: int = TOP_PRODUCTS) -> DataFrame:
    """Products whose revenue rank is at most ``top`` (ties may give more rows)."""
    ranked = rank_descending(revenue_by_product(sales), "receita_total")
    return ranked.where(F.col("posicao") <= top).select(
        F.col("posicao").cast("int").alias("posicao"), "produto", as_double("receita_total").alias("receita_total")
    )


_WHOLE = T.DecimalType(38, 0)
_SHIFT = 10**18


def _divmod(num, den):
    """(floor(num / den), remainder) of non-negative whole decimals, exactly.

    Spark's decimal division rounds its quotient, so its floor can be one too
    high; the remainder's sign corrects it.
    """
    q0 = F.floor(num / den).cast(_WHOLE)
    r0 = (num - q0 * den).cast(_WHOLE)
    q = F.when(r0 < 0, q0 - 1).otherwise(q0).cast(_WHOLE)
    r = F.when(r0 < 0, r0 + den).otherwise(r0).cast(_WHOLE)
    return q, r


def attainment_ratio(revenue: str = "receita_total", target: str = "meta_receita"):
    """An exact sort key for revenue / target (positive target, non-negative revenue).

    The key is (integer part, first 18 decimals, next 18 decimals) of the
    quotient, computed by long division on whole cents.  Targets are below
    10^16 with two decimals, so two different ratios differ by at least
    10^-36 and 36 truncated decimals order them exactly.  Negative revenue
    (refunds above sales) gets the negated key of its absolute value.
    """
    cents = (F.abs(F.col(revenue)) * 100).cast(_WHOLE)
    goal = (F.col(target) * 100).cast(_WHOLE)
    whole, rest = _divmod(cents, goal)
    first, rest = _divmod((rest * F.lit(_SHIFT)).cast(_WHOLE), goal)
    second, _ = _divmod((rest * F.lit(_SHIFT)).cast(_WHOLE), goal)
    sign = F.when(F.col(revenue) < 0, F.lit(-1)).otherwise(F.lit(1))
    return F.struct((sign * whole).alias("q"), (sign * first).alias("f1"), (sign * second).alias("f2"))


def attainment_rank(sales: DataFrame, targets: DataFrame) -> DataFrame:
    """Rank product/target pairs by revenue over target (positive targets only)."""
    pairs = join_targets(revenue_by_product(sales), targets).where(
        F.col("receita_total").isNotNull() & (F.col("meta_receita") > 0)
    )
    keyed = pairs.withColumn("_chave", attainment_ratio())
    ranked = rank_descending(keyed, "_chave")
    return ranked.select(
        "produto",
        # Whole cents convert to double exactly, so the ratio is one correctly rounded division.
        ((F.col("receita_total") * 100).cast("double") / (F.col("meta_receita") * 100).cast("double")).alias("razao"),
        F.col("posicao").cast("bigint").alias("posicao"),
    )


TOP_PRODUCTS_BY_REVENUE_SQL = """
WITH r AS (SELECT produto, SUM(quantidade * preco_unitario) AS receita
           FROM vendas WHERE produto IS NOT NULL GROUP BY produto HAVING receita IS NOT NULL),
k AS (SELECT produto, receita, CAST(rank() OVER (ORDER BY receita DESC) AS INTEGER) AS posicao FROM r)
SELECT posicao, produto, CAST(receita AS DOUBLE) AS receita_total FROM k WHERE posicao <= 10
"""

ATTAINMENT_RANK_SQL = """
WITH r AS (SELECT produto, SUM(quantidade * preco_unitario) AS receita
           FROM vendas WHERE produto IS NOT NULL GROUP BY produto),
p AS (SELECT r.produto, CAST(r.receita * 100 AS HUGEINT) AS rc, CAST(m.meta_receita * 100 AS HUGEINT) AS mc
      FROM r JOIN metas m ON r.produto = m.produto
      WHERE r.receita IS NOT NULL AND m.meta_receita > 0)
SELECT a.produto, CAST(a.rc AS DOUBLE) / CAST(a.mc AS DOUBLE) AS razao,
       1 + (SELECT COUNT(*) FROM p b WHERE b.rc * a.mc > a.rc * b.mc) AS posicao
FROM p a
"""
