"""A Merkle manifest of a dataset: one root digest, and proofs that single documents belong to it.

The documents of a source are the leaves of its tree, and the roots of all sources those of
one more tree.  Aligned blocks of leaves are handled by one builder each, which appends the
digests of all nodes in the order in which they are completed: children before parents.
The place of any node in such a log follows from the sizes of the subtrees before it, so a
proof picks the siblings of a path by their places.  Trees with more leaves than a block
have the blocks' roots as leaves of a further layer, which is built in the same way.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from salesmart.llm.places import gathered, numbered
from salesmart.session import freeze

FANOUT = 3
BLOCK_LEVELS = 7  # levels that one builder completes over its 2187 leaves
PATH = "array<struct<before:binary,after:binary>>"  # siblings on each level, from the leaf upwards


def digest(parts: bytes) -> bytes:
    return sha256(parts).hexdigest().encode()


def level_sizes(leaves: int, whole: bool, height: int) -> list[int]:
    """Nodes on each level of a block; a ``whole`` tree ends with its root, a part of one always has its full ``height``."""
    sizes = [leaves]
    while len(sizes) <= height and (sizes[-1] > 1 or not whole):
        sizes.append(-(-sizes[-1] // FANOUT))
    return sizes


def place(level: int, node, leaves: int, levels: int):
    """Place in the log of a block with this many ``leaves`` and ``levels`` of the given ``node`` of a ``level``."""
    start = node * FANOUT**level
    end = np.minimum(start + FANOUT**level, leaves)
    completed = sum(-(-end // FANOUT**i) for i in range(level + 1))
    return completed + sum(start // FANOUT**i for i in range(level + 1, levels)) - 1


def append_log(leaves: list[bytes], whole: bool, height: int) -> list[bytes]:
    """Digests of all nodes over the ``leaves``, in the order of their completion."""
    sizes = level_sizes(len(leaves), whole, height)
    log, level = [b""] * sum(sizes), leaves
    for depth in range(len(sizes)):
        if depth:
            level = [digest(b"".join(level[i : i + FANOUT])) for i in range(0, len(level), FANOUT)]
        for at, node in zip(place(depth, np.arange(len(level)), len(leaves), len(sizes)).tolist(), level):
            log[at] = node
    return log


def siblings(log: list[bytes], leaf: int, leaves: int, whole: bool, height: int) -> list[tuple[bytes, bytes]]:
    """For each level of a block, the joined digests before and after the path from ``leaf`` upwards."""
    found, node, sizes = [], leaf, level_sizes(leaves, whole, height)
    for level, size in enumerate(sizes[:-1]):
        first = node - node % FANOUT
        run = [log[place(level, i, leaves, len(sizes))] for i in range(first, min(first + FANOUT, size))]
        found.append((b"".join(run[: node - first]), b"".join(run[node - first + 1 :])))
        node //= FANOUT
    return found


def fold(leaf: bytes, path: list[tuple[bytes, bytes]]) -> bytes:
    """The root that follows from a leaf and its siblings."""
    for before, after in path:
        leaf = digest(before + leaf + after)
    return leaf


def as_rows(path: list[tuple[bytes, bytes]]) -> list[dict]:
    return [{"before": before, "after": after} for before, after in path]


@dataclass(frozen=True)
class Layer:
    """One layer of some trees: its leaves (tree, at, n, digest) and its blocks (tree, block, leaves, n, whole, log)."""

    leaves: DataFrame
    blocks: DataFrame


def build(leaves: DataFrame, height: int) -> list[Layer]:
    """All layers over the ``leaves`` (tree, at, n, digest), where ``n`` counts the leaves of a tree.

    A block covers ``height`` levels.
    """
    span, layers = FANOUT**height, []

    def run(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("at")
        whole = rows["n"][0].as_py() <= span
        log = append_log(rows["digest"].to_pylist(), whole, height)
        return pa.table({"tree": rows["tree"][:1], "block": [rows["at"][0].as_py() // span], "leaves": [len(rows)], "n": rows["n"][:1], "whole": [whole], "log": pa.array([log], pa.list_(pa.binary()))})

    while True:
        of_block = leaves.select("tree", "at", "n", "digest").groupBy("tree", F.expr(f"at div {span}"))
        layers.append(Layer(leaves, gathered(of_block.applyInArrow(run, "tree string, block long, leaves long, n long, whole boolean, log array<binary>"))))
        partial = layers[-1].blocks.where("not whole")
        if partial.isEmpty():
            return layers
        leaves = partial.select("tree", F.col("block").alias("at"), F.ceil(F.col("n") / span).alias("n"), F.element_at("log", -1).alias("digest"))


def roots(layers: list[Layer]) -> DataFrame:
    """(tree, root) of every tree."""
    return reduce(DataFrame.unionByName, [layer.blocks.where("whole").select("tree", F.element_at("log", -1).alias("root")) for layer in layers])


def with_paths(layers: list[Layer], height: int, above: DataFrame, columns: str, use) -> DataFrame:
    """``use(leaf row, path, roots)`` for every leaf of the first layer, as rows with these ``columns``.

    A path goes from the leaf to the root of its tree and on along the tree's own path in
    ``above`` (tree, path, roots).  Upper layers come first and hand their paths down to the blocks.
    """

    def extract(make, schema):
        def run(rows: pa.Table, block: pa.Table) -> pa.Table:
            held = block.to_pylist()[0]
            upper = [(p["before"], p["after"]) for p in held["path"]]
            path = lambda leaf: siblings(held["log"], leaf % span, held["leaves"], held["whole"], height) + upper
            return pa.Table.from_pylist([make(row, path(row["at"]), held["roots"]) for row in rows.to_pylist()], schema)

        return run

    span = FANOUT**height
    hand_down = lambda row, path, roots: {"tree": row["tree"], "block": row["at"], "path": as_rows(path), "roots": roots}
    inner = None
    for depth in range(len(layers) - 1, -1, -1):
        layer = layers[depth]
        blocks = layer.blocks.where("whole").join(above, "tree")
        if inner is not None:
            blocks = blocks.unionByName(layer.blocks.where("not whole").join(gathered(inner), ["tree", "block"]))
        schema, make = (columns, use) if depth == 0 else (f"tree string, block long, path {PATH}, roots array<string>", hand_down)
        pairs = layer.leaves.withColumn("block", F.expr(f"at div {span}")).groupBy("tree", "block").cogroup(blocks.groupBy("tree", "block"))
        inner = pairs.applyInArrow(extract(make, to_arrow_schema(StructType.fromDDL(schema))), schema)
    return inner


def leaf_digest(columns: list[Column]) -> Column:
    """Digest of a row: each value's length in bytes and the value itself, a dash for a null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def audited(df: DataFrame, columns: list[str], received: dict[str, str] | None = None, id_col: str = "doc_id", source_col: str = "source", height: int = BLOCK_LEVELS) -> DataFrame:
    """Build the manifest of ``df`` and check each row against it by its proof.

    ``columns`` enter the digest of a row.  ``received`` names, for some of them, another column that
    holds the value as it came back, from a mirror or a later copy; that value is checked.
    Returns (doc_id, leaf, subroot, root, proof_sha256, folded_root, verified): the digests
    of the row, its source's tree and the whole dataset, a digest of all siblings, the root
    that follows from the received row, and whether it is the right one.  Rows of a source
    are ordered by id, null first, and equal ids by their digests.  A null source comes
    first.  Nulls have a digest of their own, so an empty text differs from a null; an
    empty table gives no rows; other columns are ignored.
    """
    tree = F.coalesce(F.concat(F.lit("1"), F.col(source_col)), F.lit("0"))  # sorts like the source, null first
    came = [F.col((received or {}).get(c, c)) for c in columns]
    rows = df.select(F.col(id_col).alias("doc_id"), tree.alias("tree"), leaf_digest([F.col(c) for c in columns]).alias("leaf"), leaf_digest(came).alias("received"))
    leaves = numbered(freeze(rows), "tree", ["doc_id", "leaf"]).withColumn("digest", F.col("leaf").cast("binary"))
    sources = build(leaves, height)

    top = roots(sources).select(F.lit("").alias("tree"), F.col("tree").alias("source"), F.col("root").alias("digest"))
    dataset = build(numbered(top, "tree", ["source"]), height)
    whole = roots(dataset).first()
    end = whole.root.decode() if whole else ""
    path_rows = f"tree string, path {PATH}, roots array<string>"
    above = df.sparkSession.createDataFrame([("", [], [])], path_rows)
    paths = with_paths(dataset, height, above, path_rows, lambda row, path, _: {"tree": row["source"], "path": as_rows(path), "roots": [row["digest"].decode(), end]})

    def check(row, path, ends):
        proof = digest(b"".join(before + after for before, after in path)).decode()
        folded = fold(row["received"].encode(), path).decode()
        return {**row, "subroot": ends[0], "root": ends[1], "proof_sha256": proof, "folded_root": folded, "verified": folded == ends[1]}

    kind = df.schema[id_col].dataType.simpleString()
    columns = f"doc_id {kind}, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
    return with_paths(sources, height, gathered(paths), columns, check)
