"""Stored tables of the sales mart, one Parquet dataset per table.

Tables are read lazily; each job selects the columns it needs, so the Parquet
scan reads only those columns and receives the job's filters.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# The stored tables and their columns, as the jobs expect them.
SALES_COLUMNS = ["id", "data", "produto", "quantidade", "preco_unitario", "arquivo", "recebido_em"]
TARGET_COLUMNS = ["produto", "meta_receita"]


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` inside ``folder`` (``<folder>/<name>.parquet``)."""
    return os.path.join(folder, f"{name}.parquet") if "://" not in folder else f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stored table from ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def sales(spark: SparkSession, folder: str) -> DataFrame:
    """Raw sales lines (``vendas``)."""
    return read_table(spark, folder, "vendas")


def targets(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue targets per product (``metas``)."""
    return read_table(spark, folder, "metas")


def target_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Change feed of targets (``metas_alteracoes``)."""
    return read_table(spark, folder, "metas_alteracoes")


def landing_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Landing CSV files stored one row per text line (``arquivos_csv``)."""
    return read_table(spark, folder, "arquivos_csv")


def requests(spark: SparkSession, folder: str) -> DataFrame:
    """Plain-language requests for SQL models (``requisitos``)."""
    return read_table(spark, folder, "requisitos")


def replies(spark: SparkSession, folder: str) -> DataFrame:
    """Text-generator replies, one row per call (``respostas``)."""
    return read_table(spark, folder, "respostas")


def stored_table(spark: SparkSession, name: str) -> DataFrame:
    """Every row and column of a catalog table or view, in no set order."""
    return spark.table(name)


# Reference SQL of the table scan: every row and column of the stored sales.
TABLE_SCAN_SQL = "SELECT id, data, produto, quantidade, preco_unitario, arquivo, recebido_em FROM vendas"
