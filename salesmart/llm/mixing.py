"""Mixing sources to target weights by pivotal rounding of copies.

A source's target divided by its size is the number of copies that each of its documents
should get on average.  The whole part is taken as it is.  The fractions are rounded in
pairs: of two documents, one gains what the other loses in words, at random and without
bias, until one of them has a whole number of copies; the other meets the next one left
over.  So the words taken from a source stay as they are in every step.  Blocks of
documents do this side by side.  Each leaves one document over at most, and these meet in
a tree of further blocks until one per source is left, which is rounded alone.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.places import numbered
from salesmart.operators.joins import broadcast_if_small
from salesmart.session import freeze
from salesmart.sources.tables import read_table

WORDS = r"[^\x20\x09-\x0D]+"
BLOCK = 20_000  # documents rounded together
SMALLEST = 64  # documents of a block that are rounded last


def _transfer(sizes: np.ndarray, shares: np.ndarray, a: np.ndarray, b: np.ndarray, draws: np.random.Generator) -> None:
    """Move words between the documents ``a`` and ``b`` of each pair until one of them has a share of 0 or 1."""
    x, y, ratio = shares[a], shares[b], sizes[a] / sizes[b]
    up, down = np.minimum(1 - x, y / ratio), np.minimum(x, (1 - y) / ratio)
    rise = draws.random(len(a)) * (up + down) < down  # keeps both shares as they are on average
    # One of the two reaches its bound exactly; the other takes over the words.
    full, empty = 1 - x <= y / ratio, x <= (1 - y) / ratio
    first = np.where(rise, np.where(full, 1.0, x + up), np.where(empty, 0.0, x - down))
    second = np.where(rise, np.where(full, y - up * ratio, 0.0), np.where(empty, y + down * ratio, 1.0))
    shares[a], shares[b] = first, np.clip(second, 0, 1)


def pair_up(sizes: np.ndarray, shares: np.ndarray, draws: np.random.Generator) -> np.ndarray:
    """Round ``shares`` (0 to 1) of documents with ascending ``sizes`` in pairs; at most one stays between 0 and 1.

    The smallest documents come last, so the one left over is small as a rule.
    """
    shares = shares.copy()
    unsettled = lambda at: at[(shares[at] > 0) & (shares[at] < 1)]
    left = unsettled(np.arange(len(shares)))
    smallest, left = left[:SMALLEST], left[SMALLEST:]
    while len(left) > 1:
        a, b = left[: len(left) // 2 * 2].reshape(-1, 2).T
        _transfer(sizes, shares, a, b, draws)
        left = unsettled(left)
    for following in smallest[::-1]:
        if len(left):
            _transfer(sizes, shares, left, np.array([following]), draws)
        left = unsettled(np.append(left, following))
    return shares


def _rounded(rows: DataFrame, level: int) -> DataFrame:
    """The rows with ``share`` rounded within each (source, block)."""

    def run(block: pa.Table) -> pa.Table:
        block = block.sort_by([("size", "ascending"), ("doc_id", "ascending"), ("tie", "ascending")])
        draws = np.random.default_rng([level, block["block"][0].as_py(), len(block), int(block["tie"][0].as_py()) & 0xFFFFFFFF])
        shares = pair_up(block["size"].to_numpy(), block["share"].to_numpy(), draws)
        return block.set_column(block.schema.get_field_index("share"), "share", pa.array(shares))

    return freeze(rows.groupBy("source_key", "block").applyInArrow(run, rows.schema))


def source_targets(sizes: DataFrame, weights: list[int], share: float, most: int) -> DataFrame:
    """(source_key, source_size, target) from (source_key, source_size).

    Sources in order take turns with the ``weights`` and divide ``share`` times all words;
    none gets more than ``most`` times its size, and the others divide what it leaves.
    """
    ranked = numbered(sizes.withColumn("all", F.lit(0)), "all", ["source_key"])
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("at") % len(weights) + 1).cast("int"))
    ranked = freeze(ranked.select("source_key", "source_size", weight.alias("weight")))
    limit = F.col("source_size") * F.lit(float(most))
    wanted, per_weight = None, 0.0
    while True:
        full = limit <= F.col("weight") * F.lit(per_weight)
        total, taken, open_weight = ranked.agg(F.sum("source_size"), F.sum(F.when(full, limit)), F.sum(F.when(~full, F.col("weight")))).first()
        wanted = share * (total or 0)
        following = (wanted - (taken or 0.0)) / open_weight if open_weight else per_weight
        if following <= per_weight:
            break
        per_weight = following  # rises until no further source reaches its limit
    return ranked.select("source_key", "source_size", F.least(limit, F.col("weight") * F.lit(per_weight)).alias("target"))


def mix(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5, most: int = 2) -> DataFrame:
    """How many words a mix takes of each document: (doc_id, source, size, source_size, target, taken).

    ``size`` counts the words of the text and ``taken`` those of all its copies, ``most``
    at most.  Sources by name, null last, take turns with the ``weights``; see
    :func:`source_targets`.  A source's taken words differ from its target by half
    a document at most.  Equal input gives equal results.  Null and wordless texts have size 0 and give nothing;
    null and repeated ids and repeated rows are documents of their own; an empty table gives
    no rows; other columns are ignored.
    """
    # A key that sorts like the name, with a missing name last.
    key = F.coalesce(F.concat(F.lit("0"), F.col(source_col)), F.lit("1"))
    docs = df.select(
        F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), key.alias("source_key"),
        F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORDS)), F.lit(0)).cast("long").alias("size"), F.xxhash64(id_col, text_col).alias("tie"),
    )
    docs = freeze(docs)
    sources = docs.groupBy("source_key").agg(F.sum("size").alias("source_size"), F.count("*").alias("docs"))
    targets = freeze(source_targets(sources.select("source_key", "source_size"), list(weights), share, most).join(sources.select("source_key", "docs"), "source_key"))

    copies = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    blocks = F.ceil(F.col("docs") / BLOCK)
    rows = docs.join(broadcast_if_small(targets), "source_key").withColumn("whole", F.floor(copies))
    rows = rows.select("doc_id", "source", "source_key", "size", "tie", "source_size", "target", "whole", (copies - F.col("whole")).alias("share"), F.pmod("tie", blocks).alias("block"))
    done, level = _rounded(rows, 0), 0
    left = done.where("share > 0 and share < 1")
    most_blocks = targets.agg(F.max(F.ceil(F.col("docs") / BLOCK))).first()[0] or 1
    while most_blocks > 1:
        most_blocks, level = -(-most_blocks // BLOCK), level + 1
        merged = _rounded(left.withColumn("block", F.expr(f"block div {BLOCK}")), level)
        done = done.where("share = 0 or share = 1").unionByName(merged)
        left = merged.where("share > 0 and share < 1")
    return done.select("doc_id", "source", "size", "source_size", "target", (F.col("size") * (F.col("whole") + F.round("share").cast("long"))).alias("taken"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A mix of one and a half times all stored words, with sources weighted 5, 2 and 1 in turn."""
    return mix(read_table(spark, tables_dir, "documents"))
