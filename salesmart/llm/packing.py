"""Best-fit packing of documents into training sequences with conflicts.

Every document goes to the open sequence that it fills best, that is the one with
the least room left that is still enough.  A sequence takes at most one document of
a source and one of a group of duplicates, so it carries a bitmap of the sources
and one of the duplicate groups it holds.  If all sequences with the closest room
conflict, the search goes on to the next larger room until one is compatible.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.words import in_slices, mixed, word_hashes
from salesmart.sources.tables import read_table

INDEXED = 64  # the most frequent sources, for which sequences without them are found by index


class OpenSequences:
    """Sequences with room, found by room left and compatibility.

    Sources are numbers, the most frequent ones first.  No sequence ever holds source 0, so its
    index has all rooms; rarer sources, which few sequences hold, are looked up there too.
    """

    def __init__(self, capacity: int):
        self.at: list[dict[int, list[list]]] = [{} for _ in range(capacity + 1)]  # room -> source bitmap -> sequences
        self.free_of = [[0] * (capacity + 1) for _ in range(INDEXED)]  # source -> room -> sequences without it
        self.rooms = [0] * INDEXED  # source -> bitmap of rooms with such a sequence

    def put(self, sequence: list) -> None:
        self._count(sequence, 1)
        self.at[sequence[1]].setdefault(sequence[2], []).append(sequence)

    def _count(self, sequence: list, change: int) -> None:
        _, room, sources, _ = sequence
        for bit in range(INDEXED):
            if not sources >> bit & 1:
                self.free_of[bit][room] += change
                if self.free_of[bit][room] == (change > 0):
                    self.rooms[bit] ^= 1 << room

    def take(self, size: int, source: int, group: int) -> list | None:
        """Remove and return the tightest compatible sequence: [number, room, sources, groups]."""
        rooms = self.rooms[source if source < INDEXED else 0] >> size << size
        while rooms:
            room = (rooms & -rooms).bit_length() - 1
            for sources, sequences in self.at[room].items():
                if not sources >> source & 1:
                    for i in range(len(sequences) - 1, -1, -1):
                        if not sequences[i][3] & group:
                            found = sequences.pop(i)
                            if not sequences:
                                del self.at[room][sources]
                            self._count(found, -1)
                            return found
            rooms &= rooms - 1  # all conflict: on to the next larger room
        return None


def pack_group(sizes: np.ndarray, sources: np.ndarray, groups: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each document; ``sizes`` are from 0 to ``capacity``, longest first."""
    names, held = np.unique(pd.factorize(sources, use_na_sentinel=False)[0], return_inverse=True, return_counts=True)[1:]
    # Sources of a single document cannot conflict: they are all 0 and need no bit.
    numbers = np.where(held > 1, np.argsort(np.argsort(-held, kind="stable")) + 1, 0)[names]
    codes, counts = np.unique(groups, return_inverse=True, return_counts=True)[1:]
    repeated = np.cumsum(counts > 1) - 1  # bits only for groups that occur more than once here
    bits = [1 << int(repeated[c]) if counts[c] > 1 else 0 for c in codes]
    open_, number, offset, used = OpenSequences(capacity), np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64), 0
    for i, (size, source, bit) in enumerate(zip(sizes.tolist(), numbers.tolist(), bits)):
        found = open_.take(size, source, bit)
        if found is None:
            found, used = [used, capacity, 0, 0], used + 1
        number[i], offset[i] = found[0], capacity - found[1]
        open_.put([found[0], found[1] - size, found[2] | (1 << source if source else 0), found[3] | bit])
    return number, offset


def measured(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """(doc_id, source, size, duplicates): words per text plus one end mark, and a number shared by texts of equal words."""

    def run(batches):
        for batch in in_slices(batches):
            words, starts = word_hashes(batch["text"])
            place = mixed(np.arange(len(words), dtype=np.uint64) - np.repeat(starts[:-1], np.diff(starts)).astype(np.uint64))
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(words ^ place), dtype=np.uint64)])
            same = mixed(sums[starts[1:]] - sums[starts[:-1]]).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["source"], pa.array(np.diff(starts) + 1), pa.array(same)], ["doc_id", "source", "size", "duplicates"])

    rows = df.select(F.col(id_col).alias("doc_id"), F.col(source_col).cast("string").alias("source"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, source string, size long, duplicates long")


def pack(docs: DataFrame, capacity: int = 2048, docs_per_group: int = 10_000) -> DataFrame:
    """Place every document of (doc_id, source, size, duplicates) in sequences of ``capacity``.

    Returns one row per piece: (doc_id, piece, start, size, sequence, offset).  A document longer
    than a sequence fills whole sequences of its own first; its last piece is packed with
    others.  No text is cut off or left out.  Documents are dealt into groups of about
    ``docs_per_group`` by a hash, and each group is packed by itself, so one source or one
    group of duplicates never meets in a single task.  Null sources count as one source, null
    ``duplicates`` as one group; repeated rows are packed each; an empty table gives an empty result.
    """
    groups = max(1, -(-docs.count() // docs_per_group))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(rows: pa.Table) -> pa.Table:
        frame = rows.to_pandas()
        frame = frame.sort_values("duplicates", kind="stable")
        whole, last = (frame["size"] - 1) // capacity, (frame["size"] - 1) % capacity + 1
        frame = frame.assign(whole=whole.clip(lower=0), last=last).sort_values("last", ascending=False, kind="stable").reset_index(drop=True)
        number, offset = pack_group(frame["last"].to_numpy(), frame["source"].to_numpy(), frame["duplicates"].fillna(0).to_numpy(), capacity)
        at = np.repeat(np.arange(len(frame)), frame["whole"])
        piece = np.arange(len(at)) - np.repeat(np.cumsum(frame["whole"]) - frame["whole"], frame["whole"]).to_numpy()
        own = number.max() + 1 + np.arange(len(at))
        ids = rows.schema.field("doc_id").type
        base = int(frame["load"].iloc[0]) << 32
        columns = {
            "doc_id": pa.array(frame["doc_id"].to_numpy()[np.concatenate([np.arange(len(frame)), at])], ids, from_pandas=True),
            "piece": np.concatenate([frame["whole"], piece]), "start": np.concatenate([frame["whole"], piece]) * capacity,
            "size": np.concatenate([frame["last"], np.full(len(at), capacity)]),
            "sequence": base + np.concatenate([number, own]), "offset": np.concatenate([offset, np.zeros(len(at), np.int64)]),
        }
        return pa.table({name: pa.array(c).cast(pa.int64()) if name != "doc_id" else c for name, c in columns.items()})

    load = F.pmod(F.xxhash64("doc_id", "duplicates", "size"), F.lit(groups)).alias("load")
    return docs.select("doc_id", "source", "size", "duplicates", load).groupBy("load").applyInArrow(
        run, f"doc_id {kind}, piece long, start long, size long, sequence long, offset long"
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places of all stored documents in sequences of 2,048 words."""
    return pack(measured(read_table(spark, tables_dir, "documents")))
