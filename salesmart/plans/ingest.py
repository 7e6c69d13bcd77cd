"""Loading landing CSV folders into the raw tables.

A landing folder holds ``vendas/<day>/<file>.csv`` and ``metas/<day>/<file>.csv``.
Whole-file loads replace the raw table and list the refused files; line-by-line
loads append the passing lines and quarantine the rest.  The per-file header
table and the typed lines are persisted for the duration of one load, so the
outputs share one parse; lost cached blocks are recomputed from the files.
The header table is broadcast to the lines when its measured size allows.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from salesmart.operators import landing_csv as lc
from salesmart.operators.joins import broadcast_if_small
from salesmart.plans.store import Version, append_table, publish_all, write_version
from salesmart.sources.landing import read_heads_and_lines

SALES_TABLE = "raw_vendas"
TARGETS_TABLE = "raw_metas"


@dataclass
class LoadResult:
    """The stored table after the load, and the files or lines set aside."""

    table: DataFrame
    rejected: DataFrame


@contextmanager
def _checked_lines(
    spark: SparkSession, landing_root: str, folder: str,
    bind: Callable[[DataFrame], DataFrame], check: Callable[[DataFrame, DataFrame], DataFrame],
):
    """(per-file headers, typed lines) of one landing folder, persisted while in use."""
    first, lines = read_heads_and_lines(spark, landing_root, folder)
    heads = bind(first).persist()
    checked = check(lines, broadcast_if_small(heads)).persist()
    try:
        yield heads, checked
    finally:
        checked.unpersist()
        heads.unpersist()


@dataclass
class WrittenLoad:
    """A load whose tables are written but not shown yet."""

    rows: Version
    rejected: Version

    def publish(self) -> LoadResult:
        return LoadResult(*publish_all([self.rows, self.rejected]))


def write_sales(spark: SparkSession, landing_root: str, database: str | None = None, table: str = SALES_TABLE) -> WrittenLoad:
    """The load of :func:`ingest_sales` without replacing any table yet."""
    with _checked_lines(spark, landing_root, "vendas", lc.sales_headers, partial(lc.check_sales_lines, extras=True)) as (heads, checked):
        rejected = write_version(lc.failed_files(checked, heads), f"{table}_arquivos_recusados", "Arquivos de vendas recusados e o motivo", database)
        loaded = lc.rows_of_passing_files(checked, broadcast_if_small(rejected.rows.select("arquivo")), lc.SALES_STORED)
        return WrittenLoad(write_version(loaded, table, "Vendas carregadas dos arquivos CSV de entrada", database), rejected)


def write_targets(spark: SparkSession, landing_root: str, database: str | None = None, table: str = TARGETS_TABLE) -> WrittenLoad:
    """The load of :func:`ingest_targets` without replacing any table yet."""
    with _checked_lines(spark, landing_root, "metas", lc.target_headers, lc.check_target_lines) as (heads, checked):
        rejected = write_version(lc.failed_files(checked, heads), f"{table}_arquivos_recusados", "Arquivos de metas recusados e o motivo", database)
        loaded = lc.rows_of_passing_files(checked, broadcast_if_small(rejected.rows.select("arquivo")), lc.TARGET_OUTPUT)
        return WrittenLoad(write_version(loaded, table, "Metas de receita carregadas dos arquivos CSV de entrada", database), rejected)


def ingest_sales(spark: SparkSession, landing_root: str, database: str | None = None, table: str = SALES_TABLE) -> LoadResult:
    """Replace ``table`` with every line of the sales files that hold no bad value.

    A file with a missing declared column, a line of the wrong field count
    or any value that does not fit loads no row; it is listed in
    ``<table>_arquivos_recusados`` with its first failing line and reason.
    Columns that are not declared are kept as text in the map ``extras``, by name.
    If the load itself fails the previous tables are kept.
    """
    return write_sales(spark, landing_root, database, table).publish()


def ingest_targets(spark: SparkSession, landing_root: str, database: str | None = None, table: str = TARGETS_TABLE) -> LoadResult:
    """Replace ``table`` with the target files that hold no bad value (see :func:`ingest_sales`)."""
    return write_targets(spark, landing_root, database, table).publish()


def quarantine_sales(
    spark: SparkSession, landing_root: str, database: str | None = None, table: str = SALES_TABLE,
    quarantine: str = "quarentena_vendas",
) -> LoadResult:
    """Append the passing sales lines to ``table``; append failing lines, with reason, to ``quarantine``."""
    with _checked_lines(spark, landing_root, "vendas", lc.sales_headers, partial(lc.check_sales_lines, extras=True)) as (_, checked):
        passing, failing = lc.split_passing(checked, lc.SALES_STORED)
        return LoadResult(append_table(passing, table, database), append_table(failing, quarantine, database))


def quarantine_targets(
    spark: SparkSession, landing_root: str, database: str | None = None, table: str = TARGETS_TABLE,
    quarantine: str = "quarentena_metas",
) -> LoadResult:
    """Append the passing target lines to ``table``; append failing lines to ``quarantine``."""
    with _checked_lines(spark, landing_root, "metas", lc.target_headers, lc.check_target_lines) as (_, checked):
        passing, failing = lc.split_passing(checked, lc.TARGET_OUTPUT)
        return LoadResult(append_table(passing, table, database), append_table(failing, quarantine, database))


def infer_csv_types(spark: SparkSession, landing_root: str) -> DataFrame:
    """Inferred type of every header column of every landing file."""
    first, lines = read_heads_and_lines(spark, landing_root)
    return lc.infer_column_types(lines, first)
