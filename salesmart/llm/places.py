"""Numbering rows within groups, however large a group is."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.operators.joins import broadcast_if_small
from salesmart.session import freeze


ROWS_PER_PARTITION = 100_000


def gathered(df: DataFrame) -> DataFrame:
    """``df`` frozen, in no more partitions than its rows need, for tables far smaller than those they come from."""
    frozen = freeze(df)
    return frozen.coalesce(1 + frozen.count() // ROWS_PER_PARTITION)


def numbered(df: DataFrame, within: str, order: list[str]) -> DataFrame:
    """``df`` with ``at``, a row's place from 0 in its group, and ``n``, the rows of the group.

    Rows with the same ``within`` (never null) form a group, sorted by ``order`` with nulls
    first.  They are range-partitioned, which splits large groups over tasks; the rows of
    each group in earlier partitions give the place at which a partition begins.
    """
    sorted_rows = df.repartitionByRange(within, *order).sortWithinPartitions(within, *order)
    rows = freeze(sorted_rows.select("*", F.monotonically_increasing_id().alias("_row")).withColumn("_task", F.expr("_row div 8589934592")))
    runs = gathered(rows.groupBy(within, "_task").agg(F.min("_row").alias("_first"), F.count("*").alias("_rows")))
    group = Window.partitionBy(within)
    earlier = F.coalesce(F.sum("_rows").over(group.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    runs = gathered(runs.select(within, "_task", (F.col("_first") - earlier).alias("_first"), F.sum("_rows").over(group).alias("n")))
    placed = rows.join(broadcast_if_small(runs), [within, "_task"])
    return placed.select(*df.columns, (F.col("_row") - F.col("_first")).alias("at"), "n")
