"""Vectors in Spark columns: which ones count, and dense matrices inside a task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.session import freeze


def usable(vector: Column, zero_ok: bool) -> Column:
    """True for a vector without null, NaN or infinite components (and, unless ``zero_ok``, not all zero)."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    some = F.size(vector) > 0 if zero_ok else F.exists(vector, lambda x: x != 0)
    return F.coalesce(vector.isNotNull() & ~odd & some, F.lit(False))


def prepared(df: DataFrame, id_col: str, vector_col: str, zero_ok: bool = False) -> tuple[DataFrame, int]:
    """``(row, vec_id, vector)`` of the rows that can be compared, and their common length.

    Rows with a null id and vectors that are not ``usable`` take no part.
    Vectors of different lengths cannot be compared; the most frequent length in the
    table counts (of equally frequent ones the greatest) and other lengths take no part.
    ``row`` is a number of its own for every row, so rows sharing an id stay apart.
    The length is 0 when no row is left.
    """
    rows = df.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("vector"))
    rows = rows.where(F.col("vec_id").isNotNull() & usable(F.col("vector"), zero_ok))
    most = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    length = most["length"] if most else 0
    # Stored, so that every later reading sees the same numbers.
    return freeze(rows.where(F.size("vector") == length).select(F.monotonically_increasing_id().alias("row"), "vec_id", "vector")), length


def matrix(column: pa.ChunkedArray | pa.Array, length: int) -> np.ndarray:
    """A column of equally long vectors as a float64 matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), length)


def best_of_row(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores, highest first, equal scores by smaller id."""
    return np.lexsort((ids, -scores))[:k]
