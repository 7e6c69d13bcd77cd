"""Exact top-k search by integer inner product over norm-sorted vectors.

Vectors are ordered by descending length and cut into blocks.  The block of the
longest vectors is searched first and gives every query a score it can already
reach.  Later blocks only receive the queries that could still improve: by the
Cauchy-Schwarz inequality no score exceeds the product of the two lengths.

Inside a block, vectors are turned so that their first coordinates carry most
of the length (the singular vectors of the whole table).  A partial sum over
those coordinates plus the product of the remaining lengths bounds the score;
only pairs whose bound reaches the query's current k-th score are summed in full.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.llm.vectors import best_of_row, matrix, prepared
from salesmart.session import freeze
from salesmart.sources.tables import read_table

FOUND = "query_row long, query_id long, vec_id long, score long"


def singular_directions(rows: DataFrame, length: int) -> np.ndarray:
    """Right singular vectors of the whole table, strongest first, from its summed outer products."""

    def outer(batches):
        total = np.zeros((length, length))
        for batch in batches:
            x = matrix(batch["vector"], length)
            total += x.T @ x
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(length * length)), pa.array(total.ravel())], ["cell", "value"])

    sums = rows.mapInArrow(outer, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value")).collect()
    gram = np.zeros(length * length)
    for cell, value in sums:
        gram[cell] = value
    return np.linalg.eigh(gram.reshape(length, length))[1][:, ::-1].copy()


def _search(cells: DataFrame, by: list[str], length: int, k: int, turn: np.ndarray, lead: int, chunk: int = 2048) -> DataFrame:
    """Best ``k`` rows per query and cell; ``floor`` is a score each query has already reached ``k`` times."""

    def best(cell: pa.Table) -> pa.Table:
        asks = cell["asks"].to_numpy()
        own, ids, x = cell["row"].to_numpy(), cell["vec_id"].to_numpy(), matrix(cell["vector"], length)
        floor = cell["floor"].to_numpy()[asks]
        q_own, q_ids, q, own, ids, x = own[asks], ids[asks], x[asks], own[~asks], ids[~asks], x[~asks]
        longest = np.argsort(-(x * x).sum(axis=1), kind="stable")
        own, ids, x = own[longest], ids[longest], x[longest]
        q_turned, x_turned = q @ turn, x @ turn
        q_rest, x_rest = (np.sqrt((v[:, lead:] ** 2).sum(axis=1)) for v in (q_turned, x_turned))
        q_long, x_long = (np.sqrt((v * v).sum(axis=1)) for v in (q, x))
        floor = floor.astype(np.float64)  # null floors become NaN
        floor[np.isnan(floor)] = -np.inf
        scores, owners = np.full((len(q), k), -np.inf), np.full((len(q), k), np.iinfo(np.int64).max)
        for start in range(0, len(x), chunk):
            part = slice(start, start + chunk)
            open_ = np.flatnonzero(q_long * x_long[start] * (1 + 1e-9) + 0.5 >= floor)
            if not len(open_):
                break
            bound = q_turned[open_, :lead] @ x_turned[part, :lead].T + np.outer(q_rest[open_], x_rest[part])
            slack = 0.5 + 1e-9 * q_long[open_, None] * x_long[start]
            for i, may in zip(open_, bound + slack >= floor[open_, None]):
                at = start + np.flatnonzero(may)
                at = at[own[at] != q_own[i]]
                # Whole numbers below 2^53 add up exactly in float64.
                all_scores = np.concatenate([scores[i], x[at] @ q[i]])
                all_ids = np.concatenate([owners[i], ids[at]])
                top = best_of_row(all_scores, all_ids, k)
                scores[i], owners[i] = all_scores[top], all_ids[top]
                floor[i] = max(floor[i], scores[i, -1])
        row, col = np.nonzero(scores > -np.inf)
        return pa.table({"query_row": q_own[row], "query_id": q_ids[row], "vec_id": owners[row, col], "score": scores[row, col].astype(np.int64)})

    return cells.groupBy(*by).applyInArrow(best, FOUND)


def top_inner_products(
    df: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    every: int = 50,
    k: int = 5,
    scale: int = 256,
    lead: int = 16,
    rows_per_block: int = 20_000,
    queries_per_block: int = 2_000,
) -> DataFrame:
    """The ``k`` highest inner products for every row whose id is divisible by ``every``.

    Components become ``floor(scale * x)``.  Returns (query_id, rank, vec_id,
    score), highest first, equal scores by smaller id; a query never finds its own
    row.  The search is exact for scores below 2^53.  Null and non-finite vectors and
    rows without an id take no part, nor do vectors of another length than most have; zero
    vectors do.  Every row counts by itself, also where ids repeat; an empty table gives
    an empty result.  Other columns are ignored.
    """
    rows, length = prepared(df, id_col, vector_col, zero_ok=True)
    whole = F.transform("vector", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    rows = rows.select("row", "vec_id", whole.alias("vector"))
    rows = rows.withColumn("norm", F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)))
    total = rows.count()
    turn = singular_directions(rows, length)

    # Range partitions of descending length are the blocks; the stored copy fixes them.
    n_blocks = max(1, -(-total // rows_per_block))
    ranked = rows.repartitionByRange(n_blocks, F.desc("norm"), F.xxhash64("row"))
    ranked = freeze(ranked.withColumn("block", F.spark_partition_id()))
    query_blocks = max(1, -(-total // (every * queries_per_block)))
    query_block = F.pmod(F.xxhash64("row"), F.lit(query_blocks)).cast("int").alias("query_block")
    queries = ranked.where(F.col("vec_id") % every == 0).select("row", "vec_id", "vector", "norm", query_block)
    longest_in = ranked.groupBy("block").agg(F.max("norm").alias("longest"))
    first, last = ranked.agg(F.min("block"), F.max("block")).first()
    first, last = first or 0, last or 0

    def cells(blocks: DataFrame, asking: DataFrame) -> DataFrame:
        # Rows only go where a query still asks for their block.
        here = blocks.join(asking.select("block", "query_block").distinct(), "block")
        here = here.select("block", "query_block", F.lit(False).alias("asks"), "row", "vec_id", "vector", F.lit(None).cast("long").alias("floor"))
        return here.unionByName(asking.select("block", "query_block", F.lit(True).alias("asks"), "row", "vec_id", "vector", "floor"))

    by = ["block", "query_block"]
    asked_first = queries.select("*", F.lit(first).alias("block"), F.lit(None).cast("long").alias("floor"))
    start = freeze(_search(cells(ranked.where(F.col("block") == first), asked_first), by, length, k, turn, lead))
    reached = start.groupBy("query_row").agg(F.min("score").alias("floor"), F.count("*").alias("n")).where(F.col("n") == k)
    asking = queries.join(reached.select(F.col("query_row").alias("row"), "floor"), "row", "left")
    found = start
    if last > first:
        in_reach = F.col("floor").isNull() | (F.col("longest") * F.col("norm") * (1 + 1e-9) + 0.5 >= F.col("floor"))
        later = asking.select("*", F.explode(F.sequence(F.lit(first + 1), F.lit(last))).alias("block"))
        later = later.join(longest_in, "block").where(in_reach)
        found = start.unionByName(_search(cells(ranked.where(F.col("block") != first), later), by, length, k, turn, lead))
    order = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def top_embedding_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five highest inner products of every fiftieth stored embedding with all others."""
    return top_inner_products(read_table(spark, tables_dir, "embeddings"))
