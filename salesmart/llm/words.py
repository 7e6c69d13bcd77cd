"""Words of whole texts as 64-bit hashes, many documents at a time."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa


def in_slices(batches: Iterable[pa.RecordBatch], rows: int = 500, size: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in order, in batches of at most ``rows`` rows and ``size`` bytes (or one row).

    Words and sets as Python objects take many times the size of their column.
    """
    for batch in batches:
        parts = [batch]
        while parts:
            part = parts.pop()
            if part.num_rows > 1 and (part.num_rows > rows or part.nbytes > size):
                half = part.num_rows // 2
                parts += [part.slice(half), part.slice(0, half)]
            elif part.num_rows:
                yield part


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, document after document, and the position where each document's words start.

    Words are runs of characters other than ASCII white space, with A-Z lower-cased.
    The second array has one entry more than there are texts; null texts have no words.
    """
    words = [text.lower().split() if text else [] for text in texts.cast(pa.binary()).to_pylist()]
    starts = np.zeros(len(words) + 1, np.int64)
    np.cumsum([len(w) for w in words], out=starts[1:])
    flat = np.empty(starts[-1], object)
    for start, own in zip(starts, words):
        flat[start : start + len(own)] = own
    return pd.util.hash_array(flat, categorize=False).astype(np.uint64) if len(flat) else np.zeros(0, np.uint64), starts


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit hashes over all others."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words; of the whole sequence if it is shorter."""
    size = min(size, len(words))
    if not size:
        return words
    runs = words[: len(words) - size + 1]
    for k in range(1, size):
        runs = mixed(runs) + words[k : len(words) - size + 1 + k]
    return mixed(runs)
