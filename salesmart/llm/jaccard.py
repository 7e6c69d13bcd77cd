"""Near-duplicate documents: an exact Jaccard join on word n-grams with PartEnum signatures.

Two sets with a Jaccard similarity of at least ``percent`` differ in at most k
elements, where k follows from their size.  So if the domain of all n-grams is cut
into more than k parts, the sets agree completely on at least one part (for small k,
on a pair of parts).  Each document's signatures are the contents of its parts; every
pair of similar documents shares one.  Sizes fall into bands, and a set signs for
its own band and the next, so that sets of nearly equal size meet.

Documents with equal sets count once.  Where many documents share a signature, no
list of all pairs is made: each document is first checked against one neighbour, then
the likeliest links between parts that are still separate, and last all pairs that could
still join two parts.  Sketches bound the difference of two sets from below and rule
out most pairs; every link is confirmed on the full sets.
"""

from __future__ import annotations

import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.components import connected
from salesmart.llm.membership import bitmap_of, may_hold
from salesmart.llm.places import gathered
from salesmart.llm.words import in_slices, mixed, shingle_hashes, word_hashes
from salesmart.session import freeze
from salesmart.sources.tables import read_table

SKETCH = 256  # counters per sketch
CELL = 1000  # documents compared with each other at once


def differing(sizes, percent: int):
    """Most elements in which two sets with these summed ``sizes`` can differ and still reach ``percent``."""
    return sizes * (100 - percent) // (100 + percent)


def band_limits(percent: int) -> np.ndarray:
    """Largest set size of each band; a set's similar partners lie in its own or a neighbouring band."""
    limits = [1]
    while limits[-1] < 1 << 40:
        limits.append(max(limits[-1] + 1, limits[-1] * 100 // percent))
    return np.array(limits)


class Signatures:
    """PartEnum signatures for one similarity threshold."""

    def __init__(self, percent: int):
        self.percent, self.limits, self.plans = percent, band_limits(percent), {}

    def plan(self, band: int) -> tuple[np.ndarray, int, int, np.ndarray | None]:
        """Part borders, spare parts, how many empty parts are signed together, and the pairs of parts to sign.

        With at most two differences there are pairs, and their number stands for the spare parts;
        otherwise single parts are signed.
        """
        if band not in self.plans:
            k = int(differing(2 * int(self.limits[band]), self.percent))
            if k <= 2:
                parts, spare, together, pairs = k + 2, k, 0, np.array(list(combinations(range(k + 2), 2)))
            else:
                # With `spare` more parts than needed, as many agreeing parts may go unsigned.
                spare, pairs = max(2, k // 8), None
                parts = k + 1 + spare
                empty = parts * np.exp(-int(self.limits[max(0, band - 2)]) / parts)  # in the smallest sets, on average
                together = 3 if empty + 5 * np.sqrt(empty) - spare < 30 else 1
            borders = np.array([i * (1 << 64) // parts for i in range(1, parts)], np.uint64)
            self.plans[band] = borders, spare, together, pairs
        return self.plans[band]

    def of(self, elements: np.ndarray) -> np.ndarray:
        """Signatures of a sorted set of hashes, for its own band and the next."""
        own, found = int(np.searchsorted(self.limits, len(elements))), []
        joined = lambda hashes, which: mixed(hashes[np.array(list(which), int)].sum(axis=1, dtype=np.uint64))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(elements), dtype=np.uint64)])
        for band in (own, own + 1):
            borders, spare, together, pairs = self.plan(band)
            at = np.concatenate([[0], np.searchsorted(elements, borders), [len(elements)]])
            number = np.arange(len(at) - 1, dtype=np.uint64) + np.uint64(band << 32)
            parts = mixed(sums[at[1:]] - sums[at[:-1]] + mixed(number))
            filled = at[1:] > at[:-1]
            empty = np.flatnonzero(~filled)
            # Parts that are empty in many sets say little, so they are never signed alone or in pairs.
            if pairs is not None:
                some = pairs[filled[pairs].any(axis=1)]
                found.append(mixed(parts[some[:, 0]]) + parts[some[:, 1]])
                if len(empty) > 1:
                    # The equal parts may all be empty: sign what is left without any `spare` elements.
                    for gone in range(min(spare, len(elements) - 1) + 1):
                        found.append(joined(mixed(elements + mixed(number[:1])), combinations(range(len(elements)), len(elements) - gone)))
            else:
                found.append(parts[filled])
                over = len(empty) - spare
                if over > 0:
                    # If only empty parts agree, they are more than the spare ones, so the first of them meet here.
                    found.append(joined(parts, combinations(empty[: over + together - 1], together)))
        return np.concatenate(found)


def _sets(texts: pa.Array, size: int):
    """Sorted distinct n-gram hashes of each text, and a 64-bit number naming the set (None for no words)."""
    words, starts = word_hashes(texts)
    for a, b in zip(starts[:-1], starts[1:]):
        elements = np.unique(shingle_hashes(words[a:b], size))
        yield elements, int(mixed(mixed(elements).sum(keepdims=True) + np.uint64(len(elements))).view(np.int64)[0]) if len(elements) else None


def _profile(docs: DataFrame, size: int) -> DataFrame:
    def run(batches):
        for batch in in_slices(batches):
            found = [(len(e), node) for e, node in _sets(batch["text"], size)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array([n for n, _ in found], pa.int64()), pa.array([x for _, x in found], pa.int64())], ["doc_id", "n_shingles", "node"])

    return docs.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_shingles long, node long")


def _signed(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """(signature, node); a task signs equal sets once."""

    def run(batches):
        signatures, seen = Signatures(percent), set()
        for batch in in_slices(batches):
            nodes, found = [], []
            for elements, node in _sets(batch["text"], size):
                if node is not None and node not in seen:
                    seen.add(node)
                    found.append(signatures.of(elements))
                    nodes.append(np.full(len(found[-1]), node))
            if nodes:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found).view(np.int64)), pa.array(np.concatenate(nodes))], ["signature", "node"])

    return docs.select("text").mapInArrow(run, "signature long, node long")


def _needed_sets(docs: DataFrame, size: int, nodes: DataFrame, least: DataFrame, whole: bool) -> DataFrame:
    """The named sets, from one more reading of the texts: (node, held) if ``whole``, else (node, n, sketch, fine).

    ``least`` names one document of each set.  A bitmap tells tasks which documents to cut
    into words; the few others that slip through are dropped by the join.
    """
    sent = bitmap_of(nodes.join(least, "node").select(F.xxhash64("least")))

    def run(batches):
        seen = set()
        for batch in batches:
            wanted = batch.filter(pa.array(may_hold(sent.value, batch["key"].to_numpy())))
            for part in in_slices([wanted]):
                rows = []
                for elements, node in _sets(part["text"], size):
                    if node is not None and node not in seen:
                        seen.add(node)
                        rows.append((node, elements.tobytes()) if whole else (node, len(elements), zlib.compress(_counters(elements, SKETCH), 1), _counters(elements, fine_width(len(elements)))))
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    types, names = ([pa.int64(), pa.binary()], ["node", "held"]) if whole else ([pa.int64(), pa.int64(), pa.binary(), pa.binary()], ["node", "n", "sketch", "fine"])
    found = docs.select(F.xxhash64("doc_id").alias("key"), "text").mapInArrow(run, "node long, held binary" if whole else "node long, n long, sketch binary, fine binary")
    return found.join(nodes, "node", "left_semi").groupBy("node").agg(*[F.first(c).alias(c) for c in names[1:]])


def fine_width(n: int) -> int:
    """Counters of a fine sketch: about one for every two to four elements."""
    return max(SKETCH, 1 << max(0, (n - 1).bit_length() - 2))


def _counters(elements: np.ndarray, width: int) -> bytes:
    """How many elements fall on each counter, at most 255."""
    return np.minimum(np.bincount((elements % np.uint64(width)).astype(np.int64), minlength=width), 255).astype(np.uint8).tobytes()


def least_difference(x: np.ndarray, y: np.ndarray) -> int:
    """Lower bound of the elements in which two sets differ, from their sketches; the wider one is folded."""
    x, y = sorted((x, y), key=len)
    folded = np.minimum(y.reshape(-1, len(x)).sum(axis=0, dtype=np.int64), 255)
    return int(np.abs(folded - x).sum())


def _kept_pairs(pairs: DataFrame, sets: DataFrame, columns: list[str], keep) -> DataFrame:
    """The pairs (a, b) for which ``keep`` holds, given the ``columns`` of both sets."""

    def run(batches):
        for batch in in_slices(batches, 100):
            sides = [[batch[side + c].to_pylist() for c in columns] for side in "ab"]
            kept = pa.array([keep(x, y) for x, y in zip(zip(*sides[0]), zip(*sides[1]))], pa.bool_())
            yield pa.RecordBatch.from_arrays([batch["a"].filter(kept), batch["b"].filter(kept)], ["a", "b"])

    of = lambda side: sets.select(F.col("node").alias(side), *[F.col(c).alias(side + c) for c in columns])
    return pairs.select("a", "b").join(of("a"), "a").join(of("b"), "b").mapInArrow(run, "a long, b long")


def _confirmed(docs: DataFrame, size: int, pairs: DataFrame, sketches: DataFrame, least: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets reach the similarity; full sets are read only where fine sketches leave it open."""

    def near(x, y):
        return least_difference(np.frombuffer(x[1], np.uint8), np.frombuffer(y[1], np.uint8)) <= differing(x[0] + y[0], percent)

    def similar(x, y):
        x, y = np.frombuffer(x[0], np.uint64), np.frombuffer(y[0], np.uint64)
        both = len(np.intersect1d(x, y, assume_unique=True))
        return 100 * both >= percent * (len(x) + len(y) - both)

    pairs = gathered(_kept_pairs(pairs, sketches, ["n", "fine"], near))
    nodes = gathered(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct())
    return gathered(_kept_pairs(pairs, freeze(_needed_sets(docs, size, nodes, least, whole=True)), ["held"], similar))


def _likely(cells: DataFrame, percent: int, rest: bool) -> DataFrame:
    """(cell, a, b): pairs worth confirming in each cell, whose documents fall into ``part``s known to be connected.

    First the likeliest links that connect as many parts of the cell as possible; with
    ``rest``, all pairs from different parts that the sketches do not rule out.  A cell
    without any such pair has no row in either case.
    """

    def run(rows: pa.Table) -> pa.Table:
        found = [np.zeros((0, 3), np.int64)]
        cell, node, n, part = (rows[c].to_numpy() for c in ("cell", "node", "n", "part"))
        sketch = np.frombuffer(b"".join(map(zlib.decompress, rows["sketch"].to_pylist())), np.uint8).reshape(-1, SKETCH).astype(np.int16)
        order = np.lexsort((node, cell))
        for own in np.split(order, np.flatnonzero(np.diff(cell[order])) + 1):
            far = np.empty((len(own), len(own)), np.int64)
            for i, row in enumerate(own):
                far[i] = np.abs(sketch[own] - sketch[row]).sum(axis=1)
            ruled_out, joined = far > differing(n[own][:, None] + n[own], percent), part[own][:, None] == part[own]
            if rest:
                left, right = np.nonzero(np.triu(~(ruled_out | joined), 1))
                found.append(np.column_stack([cell[own[left]], node[own[left]], node[own[right]]]))
                continue
            far[ruled_out], far[joined] = 1 << 40, -1
            # Grow a tree by its nearest outside member; begin a new one when none is in reach.
            near, link, outside = np.full(len(own), 1 << 40), np.zeros(len(own), int), np.ones(len(own), bool)
            for _ in own:
                new = int(np.where(outside, near, 1 << 41).argmin())
                if 0 <= near[new] < 1 << 40:
                    found.append(np.array([[cell[own[new]], *sorted((node[own[link[new]]], node[own[new]]))]]))
                outside[new] = False
                closer = far[new] < near
                near[closer], link[closer] = far[new][closer], new
        return pa.table(dict(zip(("cell", "a", "b"), np.concatenate(found).T)))

    load = F.pmod("cell", F.lit(max(1, cells.count() // (20 * CELL))))
    return gathered(cells.groupBy(load.alias("load")).applyInArrow(run, "cell long, a long, b long"))


def _open_cells(cells: DataFrame, groups: DataFrame, sketches: DataFrame) -> DataFrame:
    """The rows of all cells whose documents are not in one of the ``groups`` (node, root) yet, with their part and sketch."""
    parted = cells.join(groups, "node", "left").select("cell", "node", F.coalesce("root", "node").alias("part"))
    ends = F.expr("min(part) over (partition by cell)").alias("p"), F.expr("max(part) over (partition by cell)").alias("q")
    rows = parted.select("*", *ends).where("p < q").select("cell", "node", "part")
    return gathered(rows.join(sketches.select("node", "n", "sketch"), "node"))


def near_duplicates(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """The group of near-duplicates each document belongs to.

    A document's set holds its distinct runs of ``size`` words (white-space separated, A-Z
    lower-cased); a shorter text is one run.  Two documents are linked when
    100 * |common| >= percent * |all|.  Returns (doc_id, n_shingles, component_id), where
    component_id is the smallest id reachable over links.  Null texts and texts without
    words have an empty set and no links.  Equal texts are linked; repeated rows stay; an
    empty table gives an empty result; other columns are ignored.
    """
    docs = df.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    profile = freeze(_profile(docs, size))
    least = freeze(profile.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("least")))

    # Each signature's distinct documents, in order, with what identifies the group they form.
    rows = _signed(docs, size, percent).select("*", *[F.expr(f"{f}(node) over (partition by signature order by node)").alias(c) for f, c in (("lag", "prev"), ("lead", "next"))])
    rows = rows.where("(prev is null or prev < node) and (prev is not null or next is not null)").drop("next")
    whole = {"low": "min(node)", "high": "max(node)", "n": "count(*)", "mix": "bit_xor(xxhash64(node))"}
    shared = freeze(rows.select("*", *[F.expr(f"{e} over (partition by signature)").alias(c) for c, e in whole.items()]).where("low < high"))
    sketches = freeze(_needed_sets(docs, size, shared.select("node").distinct(), least, whole=False))

    # Most links come from one pair per document: the neighbour it follows under most signatures.
    follows = shared.where("prev is not null").groupBy("node", "prev").agg(F.count("*").alias("times"))
    first = follows.groupBy("node").agg(F.max(F.struct("times", "prev")).alias("best")).select(F.col("best.prev").alias("a"), F.col("node").alias("b"))
    united = gathered(connected(_confirmed(docs, size, first, sketches, least, percent)))

    # The rest is compared in cells of bounded size: every block of a group with every other.
    # Groups with the same members say the same, so one signature stands for all of them.
    blocks = F.ceil(F.col("n") / CELL).cast("int").alias("blocks")
    groups = shared.where("node = low").groupBy("low", "high", "n", "mix").agg(F.min("signature").alias("signature")).select("signature", blocks)
    mine = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    rows = shared.select("signature", "node").join(groups, "signature")
    rows = rows.select("signature", "node", mine.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    cells = gathered(rows.select(F.xxhash64("signature", F.least("own", "other"), F.greatest("own", "other")).alias("cell"), "node"))
    for rest in (False, True):
        more = _likely(_open_cells(cells, united, sketches), percent, rest)
        if more.isEmpty():
            break
        links = _confirmed(docs, size, more.select("a", "b").distinct(), sketches, least, percent)
        united = gathered(connected(united.toDF("a", "b").unionByName(links)))  # only groups that were still apart meet here
        cells = gathered(cells.join(more.select("cell").distinct(), "cell", "left_semi"))

    named = least.join(united, "node", "left").select("node", F.coalesce("root", "node").alias("root"), "least")
    group_of = named.join(named.groupBy("root").agg(F.min("least").alias("component_id")), "root").select("node", "component_id")
    return profile.join(group_of, "node", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of stored documents that share at least 90 % of their three-word runs."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), size=3, percent=90)
