"""SQL models: SELECT text supplied at run time, evaluated against the raw tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.sql_text import not_in_distinct, sql_verdict, without_semicolons


class RefusedSQL(ValueError):
    """The text is not a single read-only query."""


def check_sql(spark: SparkSession, sql: str) -> str:
    """Return the text ready to run, comments and hints included, or raise :class:`RefusedSQL` with the verdict."""
    verdict = spark.range(1).select(sql_verdict(F.lit(sql))).first()[0]
    if verdict != "query":
        raise RefusedSQL(f"refused SQL text ({verdict})")
    return without_semicolons(sql)


def _rows(spark: SparkSession, query: str) -> DataFrame:
    return spark.sql(f"SELECT * FROM (\n{query}\n) AS model")


def sql_model(spark: SparkSession, sql: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows of ``sql`` with each DataFrame of ``tables`` visible under its name.

    The text is refused before anything runs unless it is a single read-only
    query; it is then wrapped as a subquery, so a command cannot parse.
    Reading files directly from SQL and ``${...}`` substitution are switched
    off while the text is analysed.  This guards against mistakes, not
    against a hostile author.
    """
    query = check_sql(spark, sql)
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    saved = {k: spark.conf.get(k, None) for k in ("spark.sql.runSQLOnFiles", "spark.sql.variable.substitute")}
    spark.conf.set("spark.sql.runSQLOnFiles", "false")
    spark.conf.set("spark.sql.variable.substitute", "false")
    try:
        return _rows(spark, not_in_distinct(query))
    except AnalysisException:  # a subquery may hold what has no distinct rows, such as maps; any other error comes again
        return _rows(spark, query)
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


# The model query used when the flow runs without generated SQL: revenue per
# product against its target, as one SELECT over the raw tables.
TARGET_ATTAINMENT_MODEL_SQL = """
SELECT r.produto,
       CAST(r.receita_total AS DOUBLE) AS receita_total,
       CAST(m.meta_receita AS DOUBLE) AS meta_receita,
       CASE WHEN r.receita_total >= m.meta_receita THEN 'SIM' ELSE 'NAO' END AS atingiu_meta
FROM (SELECT produto, SUM(CAST(quantidade AS DECIMAL(20,0)) * preco_unitario) AS receita_total
      FROM raw_vendas WHERE produto IS NOT NULL GROUP BY produto) r
JOIN raw_metas m ON r.produto = m.produto
"""
