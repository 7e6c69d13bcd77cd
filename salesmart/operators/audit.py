"""Load auditing and data-quality reports over the stored sales and targets.

All of these are grouped aggregations.  Spark combines on the map side before
the shuffle, so a group that holds a third of all rows (the hot product, one
large landing file, one row copied many times) is reduced to one partial row
per task before it moves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.money import line_revenue
from salesmart.sources.tables import SALES_COLUMNS

_DAY_US = 86_400_000_000


def utc_day_number(ts: str | Column) -> Column:
    """Days since 1970-01-01 of the UTC date of a timestamp (session time zone independent)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(c) / F.lit(_DAY_US)).cast("int")


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(utc_day_number(ts))


def refunds_by_product(sales: DataFrame) -> DataFrame:
    """Refund rows (negative quantity), units and value returned per product."""
    refunds = sales.where(F.col("produto").isNotNull() & (F.col("quantidade") < 0))
    return refunds.groupBy("produto").agg(
        F.count(F.lit(1)).alias("devolucoes"),
        F.sum(-F.col("quantidade")).alias("unidades"),
        F.sum(line_revenue(-F.col("quantidade"), F.col("preco_unitario"))).alias("valor"),
    )


def in_even_parts(sales: DataFrame) -> DataFrame:
    """The sales columns, dealt over parts of about the session's advisory partition size.

    Grouping whole rows combines next to nothing, so a task holds nearly every row it reads; a
    part bounds that, however large the file behind it.  Copies of a row spread over all parts.
    """
    numbered = sales.select(*SALES_COLUMNS, F.monotonically_increasing_id().alias("_row"))
    return numbered.hint("rebalance", F.col("_row")).drop("_row")


def exact_duplicate_sales(sales: DataFrame) -> DataFrame:
    """Rows stored two or more times with all seven columns identical (nulls equal)."""
    return (
        in_even_parts(sales).groupBy(*SALES_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copias"))
        .where(F.col("copias") >= 2)
    )


def revenue_without_repeats(sales: DataFrame) -> DataFrame:
    """Revenue per product counting each fully identical row once."""
    distinct_rows = in_even_parts(sales.where(F.col("produto").isNotNull())).distinct()
    return distinct_rows.groupBy("produto").agg(F.sum(line_revenue()).alias("receita_total"))


def id_collisions(sales: DataFrame) -> DataFrame:
    """Ids carried by two or more distinct rows: distinct versions and all rows."""
    versions = (
        in_even_parts(sales.where(F.col("id").isNotNull()))
        .groupBy(*SALES_COLUMNS)
        .agg(F.count(F.lit(1)).alias("_copies"))
    )
    return (
        versions.groupBy("id")
        .agg(F.count(F.lit(1)).alias("versoes"), F.sum("_copies").alias("linhas"))
        .where(F.col("versoes") >= 2)
    )


def price_history_by_product(sales: DataFrame) -> DataFrame:
    """Distinct prices, price range and first/last sale date per product."""
    return (
        sales.where(F.col("produto").isNotNull())
        .groupBy("produto")
        .agg(
            F.countDistinct("preco_unitario").alias("precos"),
            F.min("preco_unitario").alias("preco_min"),
            F.max("preco_unitario").alias("preco_max"),
            F.min("data").alias("primeira_venda"),
            F.max("data").alias("ultima_venda"),
        )
    )


def revenue_by_source_file(sales: DataFrame) -> DataFrame:
    """Rows, revenue and arrival window per landing file of the stored sales."""
    return sales.groupBy("arquivo").agg(
        F.count(F.lit(1)).alias("linhas"),
        F.sum(line_revenue()).alias("receita"),
        F.min("recebido_em").alias("primeiro_recebido"),
        F.max("recebido_em").alias("ultimo_recebido"),
    )


# A sale is late when it arrives more than this many hours after the UTC
# midnight that starts its sale date.
LATE_AFTER_HOURS = 72


def late_arrivals(sales: DataFrame, hours: int = LATE_AFTER_HOURS) -> DataFrame:
    """Rows that arrived more than ``hours`` after the start of their sale date (UTC)."""
    limit_us = (F.unix_date("data").cast("long") * F.lit(_DAY_US)) + F.lit(hours * 3_600_000_000)
    late = sales.where(F.col("data").isNotNull() & (F.unix_micros("recebido_em") > limit_us))
    return late.select(
        "id", "data", "produto", "arquivo", "recebido_em",
        (utc_day_number("recebido_em") - F.unix_date("data")).cast("int").alias("atraso_dias"),
    )


def duplicate_targets(targets: DataFrame) -> DataFrame:
    """Products with two or more target rows and whether those rows disagree.

    Rows disagree when their values are not all equal, a null counting as
    different from any value.
    """
    return (
        targets.where(F.col("produto").isNotNull())
        .groupBy("produto")
        .agg(
            F.count(F.lit(1)).alias("linhas"),
            F.countDistinct("meta_receita").alias("valores"),
            F.count("meta_receita").alias("_filled"),
        )
        .where(F.col("linhas") >= 2)
        .select(
            "produto", "linhas", "valores",
            ((F.col("valores") > 1) | ((F.col("_filled") > 0) & (F.col("_filled") < F.col("linhas")))).alias("conflito"),
        )
    )


def _utc_text(ts: Column) -> Column:
    """Timestamp as 'yyyy-MM-dd HH:mm:ss.SSSSSS' in UTC whatever the session zone."""
    day = F.date_format(utc_date(ts), "yyyy-MM-dd")
    us = F.pmod(F.unix_micros(ts), F.lit(_DAY_US))
    h = F.lpad((us / 3_600_000_000).cast("long").cast("string"), 2, "0")
    m = F.lpad(((us / 60_000_000).cast("long") % 60).cast("string"), 2, "0")
    s = F.lpad(((us / 1_000_000).cast("long") % 60).cast("string"), 2, "0")
    f = F.lpad((us % 1_000_000).cast("string"), 6, "0")
    return F.concat(day, F.lit(" "), h, F.lit(":"), m, F.lit(":"), s, F.lit("."), f)


def _as_text(name: str, value: Column) -> Column:
    if name == "data":
        return F.date_format(value, "yyyy-MM-dd")
    if name == "recebido_em":
        return _utc_text(value)
    return value.cast("string")


def sales_column_profile(sales: DataFrame) -> DataFrame:
    """Null count, distinct count, minimum and maximum (as text) of every sales column.

    One small aggregation per column, unioned: each branch scans a single
    Parquet column, and the distinct count shuffles only that column's
    partially-deduplicated values.
    """
    parts = []
    for name in SALES_COLUMNS:
        c = F.col(name)
        parts.append(
            sales.select(c).agg(
                F.lit(name).alias("coluna"),
                (F.count(F.lit(1)) - F.count(c)).alias("nulos"),
                F.countDistinct(c).alias("distintos"),
                _as_text(name, F.min(c)).alias("minimo"),
                _as_text(name, F.max(c)).alias("maximo"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


REFUNDS_BY_PRODUCT_SQL = """
SELECT produto, COUNT(*) AS devolucoes, CAST(SUM(-quantidade) AS BIGINT) AS unidades,
       CAST(SUM(-quantidade * preco_unitario) AS DECIMAL(38,2)) AS valor
FROM vendas WHERE produto IS NOT NULL AND quantidade < 0 GROUP BY produto
"""

EXACT_DUPLICATE_SALES_SQL = """
SELECT id, data, produto, quantidade, preco_unitario, arquivo, recebido_em, COUNT(*) AS copias
FROM vendas GROUP BY ALL HAVING COUNT(*) >= 2
"""

REVENUE_WITHOUT_REPEATS_SQL = """
SELECT produto, CAST(SUM(quantidade * preco_unitario) AS DECIMAL(38,2)) AS receita_total
FROM (SELECT DISTINCT * FROM vendas WHERE produto IS NOT NULL) GROUP BY produto
"""

ID_COLLISIONS_SQL = """
SELECT id, COUNT(*) AS versoes, CAST(SUM(n) AS BIGINT) AS linhas
FROM (SELECT id, data, produto, quantidade, preco_unitario, arquivo, recebido_em, COUNT(*) AS n
      FROM vendas WHERE id IS NOT NULL GROUP BY ALL)
GROUP BY id HAVING COUNT(*) >= 2
"""

PRICE_HISTORY_BY_PRODUCT_SQL = """
SELECT produto, COUNT(DISTINCT preco_unitario) AS precos, MIN(preco_unitario) AS preco_min,
       MAX(preco_unitario) AS preco_max, MIN(data) AS primeira_venda, MAX(data) AS ultima_venda
FROM vendas WHERE produto IS NOT NULL GROUP BY produto
"""

REVENUE_BY_SOURCE_FILE_SQL = """
SELECT arquivo, COUNT(*) AS linhas, CAST(SUM(quantidade * preco_unitario) AS DECIMAL(38,2)) AS receita,
       MIN(recebido_em) AS primeiro_recebido, MAX(recebido_em) AS ultimo_recebido
FROM vendas GROUP BY arquivo
"""

LATE_ARRIVALS_SQL = """
SELECT id, data, produto, arquivo, recebido_em,
       CAST(CAST(timezone('UTC', recebido_em) AS DATE) - data AS INTEGER) AS atraso_dias
FROM vendas
WHERE data IS NOT NULL AND timezone('UTC', recebido_em) > CAST(data AS TIMESTAMP) + INTERVAL 72 HOUR
"""

DUPLICATE_TARGETS_SQL = """
SELECT produto, COUNT(*) AS linhas, COUNT(DISTINCT meta_receita) AS valores,
       (COUNT(DISTINCT meta_receita) > 1 OR (COUNT(meta_receita) > 0 AND COUNT(meta_receita) < COUNT(*))) AS conflito
FROM metas WHERE produto IS NOT NULL GROUP BY produto HAVING COUNT(*) >= 2
"""

SALES_COLUMN_PROFILE_SQL = """
SELECT 'id' AS coluna, COUNT(*) - COUNT(id) AS nulos, COUNT(DISTINCT id) AS distintos,
       CAST(MIN(id) AS VARCHAR) AS minimo, CAST(MAX(id) AS VARCHAR) AS maximo FROM vendas
UNION ALL SELECT 'data', COUNT(*) - COUNT(data), COUNT(DISTINCT data),
       strftime(MIN(data), '%Y-%m-%d'), strftime(MAX(data), '%Y-%m-%d') FROM vendas
UNION ALL SELECT 'produto', COUNT(*) - COUNT(produto), COUNT(DISTINCT produto), MIN(produto), MAX(produto) FROM vendas
UNION ALL SELECT 'quantidade', COUNT(*) - COUNT(quantidade), COUNT(DISTINCT quantidade),
       CAST(MIN(quantidade) AS VARCHAR), CAST(MAX(quantidade) AS VARCHAR) FROM vendas
UNION ALL SELECT 'preco_unitario', COUNT(*) - COUNT(preco_unitario), COUNT(DISTINCT preco_unitario),
       CAST(MIN(preco_unitario) AS VARCHAR), CAST(MAX(preco_unitario) AS VARCHAR) FROM vendas
UNION ALL SELECT 'arquivo', COUNT(*) - COUNT(arquivo), COUNT(DISTINCT arquivo), MIN(arquivo), MAX(arquivo) FROM vendas
UNION ALL SELECT 'recebido_em', COUNT(*) - COUNT(recebido_em), COUNT(DISTINCT recebido_em),
       strftime(timezone('UTC', MIN(recebido_em)), '%Y-%m-%d %H:%M:%S.%f'),
       strftime(timezone('UTC', MAX(recebido_em)), '%Y-%m-%d %H:%M:%S.%f') FROM vendas
"""
