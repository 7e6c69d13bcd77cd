"""Applying the target change feed to the stored targets table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart.operators.targets import upsert_targets
from salesmart.plans.store import read_table, store_table

TARGETS_TABLE = "raw_metas"


def merge_target_changes(spark: SparkSession, changes: DataFrame, database: str | None = None, table: str = TARGETS_TABLE) -> DataFrame:
    """Merge ``changes`` into ``table``: the latest valid change per product wins.

    The merged rows are written as a new version of the table and the
    catalog entry switched to it, so a failed merge leaves the old targets.
    """
    current = read_table(spark, table, database)
    return store_table(upsert_targets(current, changes), table, "Metas de receita após aplicar as alterações", database)
