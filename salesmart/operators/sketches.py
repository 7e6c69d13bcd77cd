"""Approximate answers in bounded memory, and a per-product random sample.

* distinct products per day: HyperLogLog sketches (``hll_sketch_agg``);
* line-revenue quantiles: Greenwald-Khanna summaries (``percentile_approx``);
* frequent products: mergeable top-k sketches (``approx_top_k_accumulate``);
* stratified sample: exact per-product sizes without ranking whole products.

All of them aggregate partial states on the map side, so a product holding
a third of the rows is summarised by many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.money import as_double, line_revenue
from salesmart.operators.joins import broadcast_if_small
from salesmart.session import freeze
from salesmart.sources.tables import SALES_COLUMNS

# Base-2 logarithm of the distinct-count sketch's buckets.
DISTINCT_BUCKETS_LOG2 = 14
# Rank accuracy of the quantile summary: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_products_by_day(sales: DataFrame, buckets_log2: int = DISTINCT_BUCKETS_LOG2) -> DataFrame:
    return (
        sales.where(F.col("data").isNotNull())
        .groupBy("data")
        .agg(F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("produto", buckets_log2)), F.lit(0)).cast("double").alias("produtos"))
    )


def approx_line_revenue_quantiles(sales: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact count, approximate median and 90th percentile of line revenue per product."""
    lines = sales.where(F.col("produto").isNotNull()).select("produto", line_revenue().alias("v")).where(F.col("v").isNotNull())
    q = F.percentile_approx("v", [0.5, 0.9], accuracy)
    return lines.groupBy("produto").agg(F.count(F.lit(1)).alias("linhas"), q.alias("_q")).select(
        "produto", "linhas", as_double(F.col("_q")[0]).alias("p50"), as_double(F.col("_q")[1]).alias("p90")
    )


# Products tracked by each heavy-hitter sketch, and groups of tasks whose
# sketches are combined before the last step.
TRACKED = 10_000
SKETCH_GROUPS = 64


def frequent_products(sales: DataFrame, report_share: float = 0.0075, tracked: int = TRACKED) -> DataFrame:
    """Products whose estimated row count exceeds ``report_share`` of all rows.

    Each task keeps at most ``tracked`` counters, and sketches are combined in
    two steps, so memory is bounded for any number of products.  Every product
    above 1 % of the rows is reported, none below 0.5 %, and each estimate is
    within 0.05 % of the row count.
    """
    total = sales.agg(F.count(F.lit(1)).cast("double")).scalar()
    named = sales.where(F.col("produto").isNotNull()).select("produto", (F.spark_partition_id() % SKETCH_GROUPS).alias("_g"))
    sketches = named.groupBy("_g").agg(F.expr(f"approx_top_k_accumulate(produto, {tracked})").alias("_s"))
    at_most = int(1 / report_share) + 1
    top = sketches.agg(F.expr(f"approx_top_k_combine(_s, {tracked})").alias("_s")).select(
        F.explode(F.expr(f"approx_top_k_estimate(_s, {at_most})")).alias("_t")
    )
    estimates = top.select(F.col("_t.item").alias("produto"), F.col("_t.count").cast("double").alias("linhas_aprox"))
    return estimates.where(F.col("linhas_aprox") > total * F.lit(report_share))


# One row in SAMPLE_PER of each product is sampled (rounded up).
SAMPLE_PER = 100
# Half-width, in standard deviations, of the band of draws that is ranked.
BAND_SIGMAS = 8.0
# Products with more than one in LARGE_SHARE of all rows; there are fewer than that.
LARGE_SHARE = 10_000


def uniform_draw(seed: int, *key: Column) -> Column:
    """A draw in [0, 1) from a 64-bit hash of the seed and a stable row key."""
    h = F.xxhash64(F.lit(seed), *key)
    return (h.bitwiseAND(F.lit((1 << 53) - 1))).cast("double") / F.lit(float(1 << 53))


def stratified_sample(sales: DataFrame, per: int = SAMPLE_PER, seed: int = 42, row_key: list[str] | None = None) -> DataFrame:
    """Exactly ceil(n / per) rows of each product's n rows, chosen uniformly at random.

    Each row gets a pseudo-random draw from the seed and a stable row key
    (for a Parquet scan, file and row index; otherwise rows are frozen with
    an id).  The sample is the k smallest draws of each product.  Instead of
    ranking every row of a product in one task, rows whose draw lies below a
    band around k/n are taken directly, and only the band - a few standard
    deviations of the k-th order statistic, about 16 sqrt(k) rows - is ranked.
    A product whose counts fall outside the band is ranked in full, so the
    size is always exact.
    """
    base = sales.where(F.col("produto").isNotNull())
    if row_key is None:
        base = freeze(base.withColumn("_rid", F.monotonically_increasing_id()))
        row_key = ["_rid"]
    rows = base.withColumn("_u", uniform_draw(seed, *[F.col(c) for c in row_key]))
    n = F.col("_n")
    k = ((n + per - 1) / per).cast("long")
    half = F.lit(BAND_SIGMAS) * F.sqrt(k.cast("double")) + 2.0
    # Per-product tables are frozen (they are small and reused) and broadcast
    # to the rows when their measured size allows, so rows are not shuffled.
    sizes = freeze(
        rows.groupBy("produto").agg(F.count(F.lit(1)).alias("_n")).select(
            "produto",
            "_n",
            k.alias("_k"),
            ((k - half) / n).alias("_lo"),
            ((k + half) / n).alias("_hi"),
        )
    )
    # Most rows of large products are dropped where they are read, so none fills a task of the join that follows.
    total = sizes.agg(F.sum("_n")).scalar()
    large = sizes.where(n * LARGE_SHARE > total).select("produto", F.col("_hi").alias("_most"))
    sizes = sizes.drop("_n")
    low = rows.join(F.broadcast(large), on="produto", how="left").where("_most is null or _u < _most").drop("_most")
    # Few rows lie below the band's upper end; they are stored once for all steps that follow.
    near = freeze(low.join(broadcast_if_small(sizes), on="produto", how="inner").where(F.col("_u") < F.col("_hi")))
    counts = near.groupBy("produto").agg(F.count_if(F.col("_u") < F.col("_lo")).alias("_below"), F.count(F.lit(1)).alias("_near"))
    inside = (F.col("_below") <= F.col("_k")) & (F.col("_near") >= F.col("_k"))
    bounds = freeze(sizes.join(counts, on="produto", how="left").select("produto", "_k", "_below", F.coalesce(inside, F.lit(False)).alias("_inside")))
    held = near.drop("_k").join(broadcast_if_small(bounds.where("_inside").drop("_inside")), on="produto", how="inner")
    taken = held.where(F.col("_u") < F.col("_lo")).select(*SALES_COLUMNS)
    band = held.where(F.col("_u") >= F.col("_lo")).drop("_lo", "_hi")
    missed = bounds.where("not _inside").select("produto", "_k", F.lit(0).cast("long").alias("_below"))
    if not missed.isEmpty():
        band = band.unionByName(rows.join(broadcast_if_small(missed), on="produto", how="inner"))
    order = Window.partitionBy("produto").orderBy("_u", *[F.col(c) for c in row_key])
    ranked = band.withColumn("_r", F.row_number().over(order)).where(F.col("_r") <= F.col("_k") - F.col("_below"))
    return taken.unionByName(ranked.select(*SALES_COLUMNS))


APPROX_DISTINCT_PRODUCTS_BY_DAY_SQL = """
SELECT data, CAST(COUNT(DISTINCT produto) AS DOUBLE) AS produtos FROM vendas WHERE data IS NOT NULL GROUP BY data
"""
