"""Batch jobs over a folder of stored tables.

Each job takes ``(spark, tables_dir)``, reads the Parquet tables it needs
from ``tables_dir`` and returns a lazy DataFrame; nothing is computed until
the caller writes or collects it.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators import audit, calendar, keys, landing_csv, periods, prompts, ranking, replies, revenue, sketches, targets
from salesmart.plans.flow import DEFAULT_DESCRIPTION, RESULT_TABLE
from salesmart.plans.models import sql_model as run_sql_model
from salesmart.plans.store import read_stored, store_table
from salesmart.session import checkpoint_dir
from salesmart.sources import tables as t


def line_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sales row with its exact line revenue (quantity x unit price)."""
    return revenue.sales_lines(t.sales(spark, tables_dir))


def revenue_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact revenue per product over all dates (null products left out)."""
    return revenue.revenue_by_product(t.sales(spark, tables_dir))


def join_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-product revenue joined to every matching target row."""
    return revenue.join_targets(revenue.revenue_by_product(t.sales(spark, tables_dir)), t.targets(spark, tables_dir))


def target_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product and SIM/NAO verdict for every product/target pair."""
    return revenue.target_flag(t.sales(spark, tables_dir), t.targets(spark, tables_dir))


def report_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four report columns of the attainment report, money as double."""
    return revenue.report_columns(join_targets(spark, tables_dir))


def target_attainment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which products reached their revenue target: revenue, target and SIM/NAO."""
    return revenue.target_attainment(t.sales(spark, tables_dir), t.targets(spark, tables_dir))


def attainment_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: matched products, SIM/NAO counts, revenue and target totals."""
    return revenue.attainment_summary(t.sales(spark, tables_dir), t.targets(spark, tables_dir))


def target_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Money still missing to each target and revenue as a percentage of it."""
    return revenue.target_gap(t.sales(spark, tables_dir), t.targets(spark, tables_dir))


def targets_without_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Target rows whose product never appears in the sales."""
    return revenue.targets_without_sales(t.sales(spark, tables_dir), t.targets(spark, tables_dir))


def sales_without_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products that sell but have no target, with revenue and rows."""
    return revenue.sales_without_targets(t.sales(spark, tables_dir), t.targets(spark, tables_dir))


def attainment_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every product of sales or targets: SIM, NAO, sem_meta or sem_vendas."""
    return revenue.attainment_reconciliation(t.sales(spark, tables_dir), t.targets(spark, tables_dir))


def revenue_share_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each product's share of the total revenue."""
    return revenue.revenue_share_by_product(t.sales(spark, tables_dir))


def revenue_by_product_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and units per product and calendar month."""
    return calendar.revenue_by_product_month(t.sales(spark, tables_dir))


def revenue_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily revenue, rows and distinct products sold."""
    return calendar.revenue_by_day(t.sales(spark, tables_dir))


def revenue_by_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and rows by ISO weekday of the sale date."""
    return calendar.revenue_by_weekday(t.sales(spark, tables_dir))


def cumulative_revenue_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily revenue per product with its running total."""
    return calendar.cumulative_revenue_by_product(t.sales(spark, tables_dir))


def rolling_7day_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per product over each sale date and the six days before it."""
    return calendar.rolling_7day_revenue(t.sales(spark, tables_dir))


def target_reached_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First sale date on which running revenue reached each target."""
    return calendar.target_reached_date(t.sales(spark, tables_dir), t.targets(spark, tables_dir))


def revenue_trend_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linear trend of daily revenue per product and its year-end projection."""
    return calendar.revenue_trend_forecast(t.sales(spark, tables_dir))


def forecast_attainment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the projected year-end revenue reaches each target."""
    return calendar.forecast_attainment(t.sales(spark, tables_dir), t.targets(spark, tables_dir))


def top_products_by_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The products ranked in the top ten by revenue, ties kept."""
    return ranking.top_products_by_revenue(t.sales(spark, tables_dir))


def attainment_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product/target pairs ranked by revenue over target."""
    return ranking.attainment_rank(t.sales(spark, tables_dir), t.targets(spark, tables_dir))


def refunds_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refund rows, units and value per product."""
    return audit.refunds_by_product(t.sales(spark, tables_dir))


def exact_duplicate_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales rows stored more than once, with their number of copies."""
    return audit.exact_duplicate_sales(t.sales(spark, tables_dir))


def revenue_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per product counting each identical row once."""
    return audit.revenue_without_repeats(t.sales(spark, tables_dir))


def id_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sale ids carried by rows that differ in content."""
    return audit.id_collisions(t.sales(spark, tables_dir))


def price_history_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct prices, price range and first/last sale date per product."""
    return audit.price_history_by_product(t.sales(spark, tables_dir))


def revenue_by_source_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, revenue and arrival window per landing file of the stored sales."""
    return audit.revenue_by_source_file(t.sales(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales rows that arrived more than three days after their sale date."""
    return audit.late_arrivals(t.sales(spark, tables_dir))


def duplicate_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products with several target rows and whether those rows disagree."""
    return audit.duplicate_targets(t.targets(spark, tables_dir))


def sales_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls, distinct values, minimum and maximum of every sales column."""
    return audit.sales_column_profile(t.sales(spark, tables_dir))


def table_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row and column of the stored sales table."""
    return t.sales(spark, tables_dir).select(*t.SALES_COLUMNS)


def materialize_model(spark: SparkSession, tables_dir: str, database: str | None = None, description: str | None = None) -> DataFrame:
    """Store target attainment as ``vendas_agregadas`` with a description and read it back."""
    result = revenue.target_attainment(t.sales(spark, tables_dir), t.targets(spark, tables_dir))
    return store_table(result, RESULT_TABLE, DEFAULT_DESCRIPTION if description is None else description, database)


def read_report_later(spark: SparkSession, tables_dir: str, storage: str | None = None) -> DataFrame:
    """Store target attainment in a shared folder and read it as any later process does, by folder and table name.

    Without ``storage`` a new folder beside the session's checkpoints is used.
    """
    storage = storage or f"{checkpoint_dir(spark)}/relatorios-{uuid.uuid4().hex}"
    store_table(target_attainment(spark, tables_dir), RESULT_TABLE, DEFAULT_DESCRIPTION, storage=storage)
    return read_stored(spark, storage, RESULT_TABLE)


def sql_model(spark: SparkSession, tables_dir: str, sql: str) -> DataFrame:
    """Rows of a SELECT text over the stored sales and targets, seen as raw_vendas and raw_metas."""
    return run_sql_model(spark, sql, {"raw_vendas": t.sales(spark, tables_dir), "raw_metas": t.targets(spark, tables_dir)})


def file_reupload_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing files stored more than once under different names with identical content."""
    return landing_csv.reuploaded_files(t.landing_lines(spark, tables_dir))


def header_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each stored landing file's header differs from the declared columns."""
    return landing_csv.header_drift(t.landing_lines(spark, tables_dir))


def revenue_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per sales channel over the stored landing lines of sales files that load whole."""
    return landing_csv.revenue_by_channel(t.landing_lines(spark, tables_dir))


def parse_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted generator replies with their decoded SQL and explanation."""
    return replies.parse_replies(t.replies(spark, tables_dir))


def reject_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Generator replies set aside, with the reason."""
    return replies.reject_replies(t.replies(spark, tables_dir))


def reply_outcomes_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Generator replies per arrival day and outcome."""
    return replies.reply_outcomes_by_day(t.replies(spark, tables_dir))


def guard_model_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every accepted reply, whether its SQL is a single read-only query."""
    return replies.guard_model_sql(t.replies(spark, tables_dir))


def latest_accepted_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per request, the latest accepted reply whose SQL may run."""
    return replies.latest_accepted_model(t.requests(spark, tables_dir), t.replies(spark, tables_dir))


def repeated_requirements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request texts asked more than once, with their ids."""
    return replies.repeated_requirements(t.requests(spark, tables_dir))


def raw_table_schemas(spark: SparkSession, tables_dir: str) -> dict:
    """Stored schemas of the tables a model may read, under their model names."""
    return {"raw_vendas": t.sales(spark, tables_dir).schema, "raw_metas": t.targets(spark, tables_dir).schema}


def build_prompts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One generator prompt per request, with the stored schemas and reply rules."""
    return prompts.build_prompts(t.requests(spark, tables_dir), raw_table_schemas(spark, tables_dir))


def upsert_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Targets after merging the change feed: latest valid change per product wins."""
    return targets.upsert_targets(t.targets(spark, tables_dir), t.target_changes(spark, tables_dir))


def target_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity intervals of every product's target from the change feed."""
    return targets.target_history(t.target_changes(spark, tables_dir))


def attainment_after_upserts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Target attainment against the targets after merging the change feed."""
    return targets.attainment_after_upserts(t.sales(spark, tables_dir), t.targets(spark, tables_dir), t.target_changes(spark, tables_dir))


def key_variant_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales and target names that differ only in case, accents, spacing or Unicode form."""
    return keys.key_variant_matches(t.sales(spark, tables_dir), t.targets(spark, tables_dir))


def normalized_key_attainment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Target attainment with names matched on their folded key."""
    return keys.normalized_key_attainment(t.sales(spark, tables_dir), t.targets(spark, tables_dir))


def variant_revenue_at_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per target name, revenue under its exact spelling and under variant spellings the exact join misses."""
    return keys.variant_revenue_at_risk(t.sales(spark, tables_dir), t.targets(spark, tables_dir))


def approx_distinct_products_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct products sold per day."""
    return sketches.approx_distinct_products_by_day(t.sales(spark, tables_dir))


def approx_line_revenue_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of line revenue per product."""
    return sketches.approx_line_revenue_quantiles(t.sales(spark, tables_dir))


def frequent_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products with a large share of the sales rows, found in bounded memory."""
    return sketches.frequent_products(t.sales(spark, tables_dir))


def stratified_sales_sample(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """About one percent of each product's rows; the Parquet file and row index seed each row's draw."""
    sales = t.sales(spark, tables_dir).select(
        *t.SALES_COLUMNS, F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row")
    )
    return sketches.stratified_sample(sales, seed=seed, row_key=["_file", "_row"])


def monthly_target_attainment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which products reached their target of each month."""
    return periods.monthly_target_attainment(t.sales(spark, tables_dir), t.read_table(spark, tables_dir, "metas_mensais"))


def period_target_attainment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which targets with a validity period were reached by the sales within it."""
    return periods.period_target_attainment(t.sales(spark, tables_dir), t.read_table(spark, tables_dir, "metas_periodos"))


# Month ends of the sales year, as the day that follows.
MONTH_ENDS = [dt.date(2026, month, 1) for month in range(2, 13)] + [dt.date(2027, 1, 1)]


def attainment_as_known(spark: SparkSession, tables_dir: str, dates: list[dt.date] = MONTH_ENDS) -> DataFrame:
    """Every verdict as it stood at each date, from what had arrived by then."""
    return periods.attainment_as_known(t.sales(spark, tables_dir), t.targets(spark, tables_dir), t.target_changes(spark, tables_dir), dates)


def share_accepted_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model serving each request: its own, one of an equal request, or none."""
    return replies.share_accepted_models(t.requests(spark, tables_dir), t.replies(spark, tables_dir))
