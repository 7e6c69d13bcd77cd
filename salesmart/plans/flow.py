"""The whole flow: landing CSV files in, a described result table out.

1. load the sales files into ``raw_vendas`` and the target files into
   ``raw_metas`` (whole files; refused files are listed).  The two loads are
   independent, so they are submitted as concurrent Spark jobs and share the
   cluster;
2. run the model: the given SELECT text, or target attainment when none;
3. store the result as ``vendas_agregadas`` with its description.

Every step raises on failure.  Tables are replaced only after all steps have
written their rows, and then in one step, so a failed run leaves all of them as they
were and can simply be run again.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators.prompts import Generator, build_prompts, generate
from salesmart.operators.replies import parse_replies, reply_outcome
from salesmart.operators.revenue import target_attainment
from salesmart.plans.ingest import write_sales, write_targets
from salesmart.plans.models import check_sql, sql_model
from salesmart.plans.store import publish_all, store_table, write_version

RESULT_TABLE = "vendas_agregadas"
DEFAULT_DESCRIPTION = (
    "Receita total por produto (quantidade x preço unitário) comparada à meta de receita; "
    "atingiu_meta é 'SIM' quando a receita é maior ou igual à meta e 'NAO' caso contrário."
)


@dataclass
class FlowResult:
    result: DataFrame
    refused_sales_files: DataFrame
    refused_target_files: DataFrame


def run_flow(
    spark: SparkSession,
    landing_root: str,
    database: str | None = None,
    sql: str | None = None,
    description: str | None = None,
    table: str = RESULT_TABLE,
) -> FlowResult:
    if sql is not None:
        check_sql(spark, sql)  # refused text must not cost the stored tables
    with ThreadPoolExecutor(max_workers=2) as pool:
        sales_job = pool.submit(write_sales, spark, landing_root, database)
        goals_job = pool.submit(write_targets, spark, landing_root, database)
        sales, goals = sales_job.result(), goals_job.result()
    if sql is None:
        model = target_attainment(sales.rows.rows, goals.rows.rows)
    else:
        model = sql_model(spark, sql, {"raw_vendas": sales.rows.rows, "raw_metas": goals.rows.rows})
    report = write_version(model, table, description if description is not None else DEFAULT_DESCRIPTION, database)
    result, _, refused_sales, _, refused_goals = publish_all([report, sales.rows, sales.rejected, goals.rows, goals.rejected])
    return FlowResult(result, refused_sales, refused_goals)


def requirement_to_report(
    spark: SparkSession,
    requirement: str,
    generator_factory: Callable[[], Generator],
    tables: Mapping[str, DataFrame],
    database: str | None = None,
    table: str = RESULT_TABLE,
) -> DataFrame:
    """Turn a requirement into SQL and a description, and store the result as the described ``table``.

    The generator sees the schemas of ``tables``, which the SQL may read by their names.  A
    reply without a valid model, or SQL that is not one read-only query, raises an error;
    the table then keeps its rows and description.
    """
    request = spark.createDataFrame([(1, requirement)], "request_id long, requisito string")
    prompts = build_prompts(request, {name: df.schema for name, df in tables.items()})
    replies = spark.createDataFrame(generate(prompts, generator_factory, tasks=1).collect(), "request_id long, choices array<string>")
    reply = replies.withColumn("tentativa", F.lit(1))
    model = parse_replies(reply).first()
    if model is None:
        raise ValueError(f"the generator's reply holds no model ({reply.select(reply_outcome()).first()[0]})")
    return store_table(sql_model(spark, model.sql, tables), table, model.explanation, database)
