"""Corpus-wide line dedup that can be undone: exact counts behind sharded cuckoo filters.

For every line the number of documents holding it is kept in a table of exact
reference counts.  Lines found in many documents are also entered in cuckoo
filters, one per shard of the key space, which take a few bytes per line and are
what a task looks at while it reads documents.  Both follow later changes:
inserting documents adds to the counts, deleting documents subtracts, and lines that
cross the threshold enter or leave the filters.

A filter alone may take a rare line for a frequent one.  The count table names these
few lines, so decisions are exact.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.words import in_slices
from salesmart.session import freeze
from salesmart.sources.tables import read_table

BLANK = b" \t\n\v\f\r"
# Frequent lines per filter shard, and shards whose filters are sent to the tasks together (about 50 MB).
LINES_PER_SHARD = 50_000
SHARDS_PER_PASS = 200


class CuckooFilter:
    """Approximate set of 16-byte digests with deletion; what finds no room is kept aside in full."""

    SLOTS = 4

    def __init__(self, expected: int = 0, packed: bytes | None = None):
        if packed is None:
            self.table = np.zeros((1 << max(1, int(expected / self.SLOTS / 0.85)).bit_length(), self.SLOTS), "<u4")
            self.aside: set[bytes] = set()
        else:
            rows = int.from_bytes(packed[:8], "little")
            end = 8 + rows * self.SLOTS * 4
            self.table = np.frombuffer(packed[8:end], "<u4").reshape(rows, self.SLOTS).copy()
            self.aside = {packed[i : i + 16] for i in range(end, len(packed), 16)}

    def packed(self) -> bytes:
        return len(self.table).to_bytes(8, "little") + self.table.tobytes() + b"".join(sorted(self.aside))

    def _spots(self, digests: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Mark, first bucket and second bucket of each digest; the marks are never 0, which means empty."""
        parts = np.frombuffer(b"".join(digests), "<u8").reshape(-1, 2)
        marks = (parts[:, 1] & np.uint64(0xFFFFFFFF)).astype("<u4")
        marks[marks == 0] = 1
        first = (parts[:, 0] >> np.uint64(32) & np.uint64(len(self.table) - 1)).astype(np.int64)
        return marks, first, self._other(first, marks)

    def _other(self, bucket, mark):
        """The other bucket of a mark; applying it twice gives the first again."""
        return bucket ^ (np.asarray(mark, np.uint64) * np.uint64(0x5BD1E995) >> np.uint64(7) & np.uint64(len(self.table) - 1)).astype(np.int64)

    def add(self, digests: list[bytes]) -> None:
        random = np.random.default_rng(len(digests))
        for digest, mark, *buckets in zip(digests, *self._spots(digests)) if digests else ():
            moves = []
            bucket = next((b for b in buckets if (self.table[b] == 0).any()), buckets[0])
            while not (self.table[bucket] == 0).any() and len(moves) < 200:
                slot = int(random.integers(self.SLOTS))
                moves.append((bucket, slot, self.table[bucket, slot]))
                self.table[bucket, slot], mark = mark, self.table[bucket, slot]
                bucket = int(self._other(np.int64(bucket), mark))
            if (self.table[bucket] == 0).any():
                self.table[bucket, np.flatnonzero(self.table[bucket] == 0)[0]] = mark
            else:  # full: undo the moves and keep the digest itself
                for b, s, m in reversed(moves):
                    self.table[b, s] = m
                self.aside.add(digest)

    def remove(self, digests: list[bytes]) -> None:
        """Take out digests that were added before."""
        for digest, mark, *buckets in zip(digests, *self._spots(digests)) if digests else ():
            if digest in self.aside:
                self.aside.remove(digest)
                continue
            for b in buckets:
                at = np.flatnonzero(self.table[b] == mark)
                if len(at):
                    self.table[b, at[0]] = 0
                    break

    def holds(self, digests: list[bytes]) -> np.ndarray:
        if not digests:
            return np.zeros(0, bool)
        marks, first, second = self._spots(digests)
        found = (self.table[first] == marks[:, None]).any(axis=1) | (self.table[second] == marks[:, None]).any(axis=1)
        return found | np.array([d in self.aside for d in digests]) if self.aside else found


def line_key(line: bytes, min_chars: int = 1) -> bytes | None:
    """Digest of a line without outer white space and with A-Z lower-cased; None for keys under ``min_chars`` characters."""
    key = line.strip(BLANK).lower()
    if len(key) < min_chars or (min_chars > 1 and len(key.decode()) < min_chars):
        return None
    return hashlib.blake2b(key, digest_size=16).digest()


def _texts(column: pa.Array) -> list[bytes]:
    return [text or b"" for text in column.cast(pa.binary()).to_pylist()]


def line_counts(df: DataFrame, text_col: str = "text", min_chars: int = 1) -> DataFrame:
    """(key, docs): for every distinct line, the number of documents holding it; each row of ``df`` is a document."""

    def run(batches):
        counts: Counter = Counter()

        def flushed():
            yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], ["key", "docs"])
            counts.clear()

        for batch in batches:
            for text in _texts(batch["text"]):
                counts.update({key for line in set(text.split(b"\n")) if (key := line_key(line, min_chars))})
                if len(counts) > 200_000:
                    yield from flushed()
        yield from flushed()

    return df.select(F.col(text_col).alias("text")).mapInArrow(run, "key binary, docs long").groupBy("key").agg(F.sum("docs").alias("docs"))


def document_lines(df: DataFrame, id_col: str, text_col: str = "text", min_chars: int = 1) -> DataFrame:
    """(id, key): the distinct lines of every document."""

    def run(batches):
        for batch in in_slices(batches):
            keys = [list({key for line in set(text.split(b"\n")) if (key := line_key(line, min_chars))}) for text in _texts(batch["text"])]
            ids = batch["id"].take(pa.array(np.repeat(np.arange(len(keys)), [len(k) for k in keys])))
            yield pa.RecordBatch.from_arrays([ids, pa.array(chain.from_iterable(keys), pa.binary())], ["id", "key"])

    docs = df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return docs.mapInArrow(run, f"id {docs.schema['id'].dataType.simpleString()}, key binary")


def changed_counts(counts: DataFrame, inserted: DataFrame | None = None, deleted: DataFrame | None = None) -> DataFrame:
    """Reference counts after documents with the given ``line_counts`` were inserted or deleted."""
    for change, sign in ((inserted, 1), (deleted, -1)):
        if change is not None:
            counts = counts.unionByName(change.select("key", (F.col("docs") * sign).alias("docs")))
    return counts.groupBy("key").agg(F.sum("docs").alias("docs")).where("docs > 0")


def _shard(shards: int) -> F.Column:
    """Shard of ``key`` by its first four bytes, as ``shard_of`` finds it."""
    return (F.conv(F.hex(F.substring("key", 1, 4)), 16, 10).cast("long") % shards).cast("int").alias("shard")


def shard_of(keys: list[bytes], shards: int) -> np.ndarray:
    return np.frombuffer(b"".join([key[:4] for key in keys]), ">u4").astype(np.int64) % shards


def line_filters(counts: DataFrame, min_docs: int, shards: int) -> DataFrame:
    """(shard, filter): a packed cuckoo filter of the lines found in at least ``min_docs`` documents."""

    def build(rows: pa.Table) -> pa.Table:
        keys = rows["key"].to_pylist()
        filled = CuckooFilter(len(keys))
        filled.add(keys)
        return pa.table({"shard": rows["shard"][:1], "filter": pa.array([filled.packed()], pa.binary())})

    return counts.where(F.col("docs") >= min_docs).select("key", _shard(shards)).groupBy("shard").applyInArrow(build, "shard int, filter binary")


def changed_filters(filters: DataFrame, before: DataFrame, after: DataFrame, min_docs: int, shards: int) -> DataFrame:
    """Filters after the reference counts went from ``before`` to ``after``, without building them anew.

    Only lines that crossed ``min_docs`` are entered or taken out.
    """
    old, new = (c.where(F.col("docs") >= min_docs).select("key") for c in (before, after))
    gone, come = old.join(new, "key", "left_anti"), new.join(old, "key", "left_anti")
    moves = come.select("key", F.lit(True).alias("enters")).unionByName(gone.select("key", F.lit(False).alias("enters"))).select("*", _shard(shards))

    def change(stored: pa.Table, lines: pa.Table) -> pa.Table:
        shard = (stored if len(stored) else lines)["shard"][0].as_py()
        enters = [k for k, e in zip(lines["key"].to_pylist(), lines["enters"].to_pylist()) if e]
        leaves = [k for k, e in zip(lines["key"].to_pylist(), lines["enters"].to_pylist()) if not e]
        current = CuckooFilter(packed=stored["filter"][0].as_py()) if len(stored) else CuckooFilter(len(enters))
        current.remove(leaves)
        current.add(enters)
        return pa.table({"shard": pa.array([shard], pa.int32()), "filter": pa.array([current.packed()], pa.binary())})

    return filters.groupBy("shard").cogroup(moves.groupBy("shard")).applyInArrow(change, "shard int, filter binary")


def _known(spark: SparkSession, counts: DataFrame, filters: DataFrame, min_docs: int, shards: int, first: int):
    """One pass's filters for the tasks, and the rare lines these would take for frequent ones."""
    here = F.col("shard").between(first, first + SHARDS_PER_PASS - 1)
    sent = spark.sparkContext.broadcast({r["shard"]: bytes(r["filter"]) for r in filters.where(here).collect()})

    def wrong(batches):
        held = {shard: CuckooFilter(packed=packed) for shard, packed in sent.value.items()}
        for batch in batches:
            owners = batch["shard"].to_numpy()
            for shard in set(owners.tolist()) & held.keys():
                keys = batch["key"].filter(pa.array(owners == shard))
                yield pa.RecordBatch.from_arrays([keys.filter(pa.array(held[shard].holds(keys.to_pylist())))], ["key"])

    # Marks have 32 bits, so about one rare line in 500 million is listed here.
    rare = counts.where(F.col("docs") < min_docs).select("key", _shard(shards)).where(here)
    return sent, {bytes(r[0]) for r in rare.mapInArrow(wrong, "key binary").collect()}


def drop_frequent_lines(df: DataFrame, text_col: str = "text", min_docs: int = 10, min_chars: int = 1, keep_text: bool = True, counts: DataFrame | None = None) -> DataFrame:
    """Remove every line found in at least ``min_docs`` documents, wherever it stands.

    Lines are compared without outer white space and with A-Z lower-cased; keys shorter
    than ``min_chars`` characters always stay.  Returns the columns of ``df`` with the
    remaining lines in ``text_col`` (left out unless ``keep_text``) and n_lines (before),
    n_dropped and kept_sha256; columns of these names are replaced.  A null text counts
    as one empty line and becomes empty; each row is a document, so repeated rows count;
    an empty table gives an empty result.  ``counts`` (key, docs) of all lines, if given, is
    used instead of counting the rows of ``df``.
    """
    spark, added = df.sparkSession, ["n_lines", "n_dropped", "kept_sha256"]
    counts = freeze(line_counts(df, text_col, min_chars)) if counts is None else counts
    shards = -(-counts.where(F.col("docs") >= min_docs).count() // LINES_PER_SHARD) or 1
    filters = line_filters(counts, min_docs, shards)
    if shards > SHARDS_PER_PASS:
        filters = freeze(filters)
    carried = [c for c in df.columns if c not in (*added, text_col)]
    rows = df.select(*carried, F.col(text_col).cast("string").alias(text_col), F.array().cast("array<int>").alias("dropped lines"))

    def marking(sent, rare, last):
        def run(batches):
            held = {shard: CuckooFilter(packed=packed) for shard, packed in sent.value.items()}
            for batch in batches:
                texts, marked = _texts(batch[text_col]), batch["dropped lines"].to_pylist()
                where, keys = [], []
                for i, text in enumerate(texts):
                    for n, line in enumerate(text.split(b"\n")):
                        if key := line_key(line, min_chars):
                            where.append((i, n))
                            keys.append(key)
                hit = np.zeros(len(keys), bool)
                owners = shard_of(keys, shards)
                for shard, cuckoo in held.items():
                    at = np.flatnonzero(owners == shard)
                    hit[at] = cuckoo.holds([keys[j] for j in at])
                for j in np.flatnonzero(hit):
                    if keys[j] not in rare:
                        marked[where[j][0]].append(where[j][1])
                columns = [batch[c] for c in carried]
                if not last:
                    yield pa.RecordBatch.from_arrays([*columns, batch[text_col], pa.array(marked, pa.list_(pa.int32()))], [*carried, text_col, "dropped lines"])
                    continue
                lines = [text.split(b"\n") for text in texts]
                kept = []
                for all_lines, drop in zip(lines, map(set, marked)):
                    kept.append(b"\n".join([line for n, line in enumerate(all_lines) if n not in drop]) if drop else b"\n".join(all_lines))
                columns += [pa.array(kept, pa.binary()).cast(pa.string())] if keep_text else []
                columns += [pa.array(map(len, lines), pa.int64()), pa.array(map(len, marked), pa.int64()), pa.array([hashlib.sha256(t).hexdigest() for t in kept])]
                yield pa.RecordBatch.from_arrays(columns, [*carried, *[text_col] * keep_text, *added])

        return run

    for first in range(0, shards, SHARDS_PER_PASS):
        last = first + SHARDS_PER_PASS >= shards
        sent, rare = _known(spark, counts, filters, min_docs, shards, first)
        schema = [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name in carried]
        text = [f"`{text_col}` string"]
        schema += text * keep_text + ["n_lines long", "n_dropped long", "kept_sha256 string"] if last else text + ["`dropped lines` array<int>"]
        rows = rows.mapInArrow(marking(sent, rare, last), ", ".join(schema))
        if not last:
            rows = freeze(rows)
    return rows.select(*[c for c in df.columns if c in carried or (c == text_col and keep_text)], *added)


def documents_without_frequent_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line counts and digest of every stored document after corpus-wide line dedup."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return drop_frequent_lines(docs, keep_text=False)
