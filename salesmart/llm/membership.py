"""A compact answer to "may this hash be among those?" that every task can hold."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_BITS = 1 << 29  # 64 MB; a fuller map only answers "maybe" more often
CHUNK_BITS = 1 << 19


def bitmap_of(hashes: DataFrame) -> Broadcast:
    """Bitmap of the only column of ``hashes`` (well-mixed 64-bit numbers), sent to all tasks.

    It has 16 to 32 bits for every hash, within fixed bounds.  Tasks build it in chunks, and one
    job brings them all back; fetched partition by partition, each would need a job of its own.
    """
    keys = hashes.toDF("key")
    bits = min(MOST_BITS, max(CHUNK_BITS, 1 << (16 * keys.count()).bit_length()))
    slots = keys.select(F.col("key").bitwiseAND(F.lit(bits - 1)).alias("slot"))

    def mark(rows: pa.Table) -> pa.Table:
        slot = rows["slot"].to_numpy()
        marks = np.zeros(CHUNK_BITS, bool)
        marks[slot % CHUNK_BITS] = True
        return pa.table({"chunk": [int(slot[0]) // CHUNK_BITS], "marks": [np.packbits(marks, bitorder="little").tobytes()]})

    bitmap = np.zeros((bits // CHUNK_BITS, CHUNK_BITS // 8), np.uint8)
    for chunk, marks in slots.groupBy(F.expr(f"slot div {CHUNK_BITS}")).applyInArrow(mark, "chunk long, marks binary").collect():
        bitmap[chunk] = np.frombuffer(marks, np.uint8)
    return hashes.sparkSession.sparkContext.broadcast(bitmap.reshape(-1))


def may_hold(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """For each of the ``hashes``: false if it was surely not among those of the bitmap."""
    slots = hashes.view(np.uint64) & np.uint64(8 * len(bitmap) - 1)
    return bitmap[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8) & 1 > 0
