"""The next row of the same key in a given order, without one task per key.

``lead().over(Window.partitionBy(key).orderBy(...))`` puts every row of a key
in one task; a key holding a third of the data would make that task the whole
job.  Here rows are range-partitioned on (key, order), which splits a hot key
across consecutive partitions.  ``lead`` then runs inside each (partition,
key) group, and the last row of a group takes its successor from the first
row of the next non-empty partition - a table with one row per partition,
so its size is bounded by the partition count and it is broadcast safely.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.session import freeze


def with_next(df: DataFrame, key: str, order: list[str], carry: list[str], prefix: str = "next_", partitions: int | None = None) -> DataFrame:
    """Add ``prefix + c`` for each ``c`` in ``carry``: the value on the next row of the same ``key``.

    Rows are ordered by ``order`` within a key; the order must be total
    (unique per key) for the result to be deterministic.  The last row of a
    key gets nulls.  Rows with a null key get nulls.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = freeze(df.repartitionByRange(n, key, *order).withColumn("_part", F.spark_partition_id()))
    w = Window.partitionBy("_part", key).orderBy(*order)
    local = keyed.select(
        "*",
        *[F.lead(c).over(w).alias(prefix + c) for c in carry],
        F.lead(F.lit(True)).over(w).isNull().alias("_last"),
    )
    head_fields = list(dict.fromkeys([key, *order, *carry]))
    heads = keyed.groupBy("_part").agg(F.min(F.struct(*head_fields)).alias("_head"))
    following = heads.select(
        "_part", F.lead("_head").over(Window.orderBy("_part")).alias("_nexthead")
    )
    joined = local.join(F.broadcast(following), on="_part", how="left")
    same_key = F.col("_last") & (F.col("_nexthead")[key] == F.col(key))
    out = joined.select(
        *[F.col(c) for c in df.columns],
        *[
            F.when(F.col(key).isNull(), F.lit(None))
            .when(same_key, F.col("_nexthead")[c])
            .otherwise(F.col(prefix + c))
            .alias(prefix + c)
            for c in carry
        ],
    )
    return out
