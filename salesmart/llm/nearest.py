"""Approximate nearest neighbours by cosine, with cross-polytope hashing.

Each hash table turns unit vectors by a fast pseudo-random rotation (three
rounds of random signs and a Hadamard transform) and files a vector under the
signed axis it then lies closest to.  A query looks not only under its own axis
but under its ``probes`` closest ones, in every table.  The rows filed there are
its candidates, and their cosines are computed in full from the stored vectors.

Rows and queries that meet under one axis are cut into blocks of bounded size,
so an axis holding a third of all vectors is spread over many tasks.  Queries
that find fewer than ``k`` rows this way are compared with every row, in blocks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.llm.vectors import best_of_row, matrix, prepared
from salesmart.session import freeze
from salesmart.sources.tables import read_table

FOUND = "query_row long, query_id long, row long, vec_id long, score double"
PAIR = ["query_row", "query_id", "row", "vec_id"]


def hadamard(rows: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of each row; the row length is a power of two."""
    n, width = rows.shape
    step = 1
    while step < width:
        pairs = rows.reshape(n, width // (2 * step), 2, step)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(n, width)
        step *= 2
    return rows / np.sqrt(width)


def signed_axes(unit: np.ndarray, tables: int, seed: int) -> list[np.ndarray]:
    """For each table, every row's coordinates along the axes and their opposites after that table's rotation."""
    width = 1 << max(1, unit.shape[1] - 1).bit_length()
    padded = np.zeros((len(unit), width))
    padded[:, : unit.shape[1]] = unit
    random = np.random.default_rng(seed)
    turned = []
    for _ in range(tables):
        y = padded
        for _ in range(3):
            y = hadamard(y * random.choice([-1.0, 1.0], width))
        turned.append(np.concatenate([y, -y], axis=1))
    return turned


def _hashed(rows: DataFrame, length: int, every: int, tables: int, probes: int, seed: int) -> DataFrame:
    """Add the axes a row is filed under and, for queries, the axes to probe."""

    def run(batches):
        for batch in batches:
            x = matrix(batch["vector"], length)
            x = x / np.abs(x).max(axis=1, keepdims=True)
            turned = signed_axes(x / np.linalg.norm(x, axis=1, keepdims=True), tables, seed)
            width = turned[0].shape[1] if turned else 0
            filed = np.stack([y.argmax(axis=1) + t * width for t, y in enumerate(turned)], axis=1)
            asks = batch["vec_id"].to_numpy() % every == 0
            looks: list = [None] * len(x)
            near = np.concatenate([np.argsort(-y[asks], axis=1, kind="stable")[:, :probes] + t * width for t, y in enumerate(turned)], axis=1)
            for i, axes in zip(np.flatnonzero(asks), near):
                looks[i] = axes
            yield pa.RecordBatch.from_arrays(
                [batch["row"], batch["vec_id"], batch["vector"], pa.array(list(filed), pa.list_(pa.int32())), pa.array(looks, pa.list_(pa.int32()))],
                ["row", "vec_id", "vector", "filed", "looks"],
            )

    kind = rows.schema["vector"].dataType.simpleString()
    return rows.mapInArrow(run, f"row long, vec_id long, vector {kind}, filed array<int>, looks array<int>")


def _compare(rows: DataFrame, queries: DataFrame, length: int, k: int, rows_per_block: int, queries_per_block: int) -> DataFrame:
    """The ``k`` best rows of each bucket and block for every query sent to that bucket.

    ``rows`` and ``queries`` hold (bucket, row, vec_id, vector).  The number of
    buckets is fixed by the hash tables, so the table of block counts is small.
    """
    here = rows.groupBy("bucket").agg(F.ceil(F.count("*") / rows_per_block).cast("int").alias("row_blocks"))
    asked = queries.groupBy("bucket").agg(F.ceil(F.count("*") / queries_per_block).cast("int").alias("query_blocks"))
    blocks = F.broadcast(here.join(asked, "bucket"))

    def spread(df: DataFrame, own: str, other: str, is_query: bool) -> DataFrame:
        mine = F.pmod(F.xxhash64("row"), F.col(f"{own}_blocks")).cast("int").alias(f"{own}_block")
        every_other = F.explode(F.sequence(F.lit(0), F.col(f"{other}_blocks") - 1)).alias(f"{other}_block")
        return df.join(blocks, "bucket").select("bucket", mine, every_other, F.lit(is_query).alias("asks"), "row", "vec_id", "vector")

    def best(cell: pa.Table) -> pa.Table:
        asks = cell["asks"].to_numpy()
        own, ids, x = cell["row"].to_numpy(), cell["vec_id"].to_numpy(), matrix(cell["vector"], length)
        x = x / np.abs(x).max(axis=1, keepdims=True)
        q_own, q_ids, q, own, ids, x = own[asks], ids[asks], x[asks], own[~asks], ids[~asks], x[~asks]
        q_norm, x_norm = np.sqrt((q * q).sum(axis=1)), np.sqrt((x * x).sum(axis=1))
        found = []
        for start in range(0, len(q), 256):
            part = slice(start, start + 256)
            rough = (q[part] @ x.T) / q_norm[part, None] / x_norm
            rough[q_own[part, None] == own] = -np.inf
            kth = -np.partition(-rough, min(k, len(x)) - 1, axis=1)[:, min(k, len(x)) - 1] if len(x) else np.zeros(len(rough))
            for i, row in enumerate(rough):
                near = np.flatnonzero((row >= kth[i] - 1e-9) & (row > -np.inf))
                # Summed row by row in one fixed order, so equal vectors get equal scores.
                exact = (x[near] * q[start + i]).sum(axis=1) / (x_norm[near] * q_norm[start + i])
                top = best_of_row(exact, ids[near], k)
                found.append((np.full(len(top), q_own[start + i]), np.full(len(top), q_ids[start + i]), own[near][top], ids[near][top], exact[top]))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.array([], t) for t in ("int64", "int64", "int64", "int64", "float64")]
        return pa.table(dict(zip((*PAIR, "score"), columns)))

    cells = spread(rows, "row", "query", False).unionByName(spread(queries, "query", "row", True))
    return cells.groupBy("bucket", "row_block", "query_block").applyInArrow(best, FOUND)


def nearest_by_cosine(
    df: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    every: int = 50,
    k: int = 5,
    tables: int = 12,
    probes: int = 12,
    rows_per_block: int = 20_000,
    queries_per_block: int = 2_000,
    seed: int = 7,
) -> DataFrame:
    """The ``k`` rows nearest by cosine for every row whose id is divisible by ``every``.

    Returns (query_id, rank, vec_id, score), nearest first, equal scores by
    smaller id; a query never finds its own row.  More ``tables`` and ``probes``
    raise recall and cost.  Null, zero and non-finite vectors and rows without an
    id take no part, nor do vectors of another length than most have.  Every other row counts by
    itself, also where ids repeat; an empty table gives an empty result.  Other columns are ignored.
    """
    rows, length = prepared(df, id_col, vector_col)
    hashed = _hashed(rows, length, every, tables, probes, seed)
    filed = hashed.select(F.explode("filed").alias("bucket"), "row", "vec_id", "vector")
    looks = hashed.where(F.col("looks").isNotNull()).select(F.explode("looks").alias("bucket"), "row", "vec_id", "vector")
    found = freeze(_compare(filed, looks, length, k, rows_per_block, queries_per_block).groupBy(*PAIR).agg(F.max("score").alias("score")))

    enough = found.groupBy("query_row").count().where(F.col("count") >= k)
    short = rows.where(F.col("vec_id") % every == 0).join(enough, F.col("row") == F.col("query_row"), "left_anti")
    if not short.isEmpty():
        whole = F.lit(0).alias("bucket")
        rest = _compare(rows.select(whole, "*"), short.select(whole, "*"), length, k, rows_per_block, queries_per_block)
        found = found.unionByName(rest).groupBy(*PAIR).agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five nearest neighbours of every fiftieth stored embedding."""
    return nearest_by_cosine(read_table(spark, tables_dir, "embeddings"))
