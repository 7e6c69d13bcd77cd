"""Quality selection by importance resampling between two hashed n-gram models.

One bag-of-n-grams model is counted over the target text (documents labelled
good), one over all documents.  A document's log weight is the log ratio of its
probability under the two.  Documents are drawn without replacement in
proportion to their weights by adding Gumbel noise and keeping the top k.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.words import in_slices, mixed, word_hashes
from salesmart.session import freeze
from salesmart.sources.tables import read_table


def _features(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words and word pairs of each text, and where each text's features start."""
    words, starts = word_hashes(texts)
    pairs = mixed(mixed(words[:-1]) + words[1:]) if len(words) else words
    # A pair may not reach into the next document, so each document's last word stands alone.
    both = np.empty((len(words), 2), np.int64)
    both[:, 0] = mixed(words) % np.uint64(buckets)
    both[:, 1] = both[:, 0]
    both[: len(pairs), 1] = pairs % np.uint64(buckets)
    last = starts[1:][starts[1:] > starts[:-1]] - 1
    both[last, 1] = both[last, 0]
    return both.ravel(), starts * 2


def bucket_counts(df: DataFrame, text_col: str, buckets: int) -> np.ndarray:
    """How often each feature bucket occurs in all texts of ``df``; ``buckets`` bounds what reaches the driver."""

    def run(batches):
        total = np.zeros(buckets, np.int64)
        for batch in in_slices(batches):
            total += np.bincount(_features(batch["text"], buckets)[0], minlength=buckets)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["bucket", "n"])

    counts = np.zeros(buckets)
    rows = df.select(F.col(text_col).alias("text")).mapInArrow(run, "bucket long, n long")
    for bucket, n in rows.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[bucket] = n
    return counts


def log_weights(df: DataFrame, target: np.ndarray, raw: np.ndarray, text_col: str = "text") -> DataFrame:
    """Add ``log_weight``: log probability under the target counts minus that under the raw counts."""
    ratio = np.log((target + 1) / (target + 1).sum()) - np.log((raw + 1) / (raw + 1).sum())
    others = [c for c in df.columns if c != "log_weight"]

    def run(batches):
        for batch in in_slices(batches):
            buckets, starts = _features(batch[text_col], len(ratio))
            sums = np.concatenate([[0.0], np.cumsum(ratio[buckets])])
            weight = pa.array(sums[starts[1:]] - sums[starts[:-1]])
            yield pa.RecordBatch.from_arrays([*[batch[c] for c in others], weight], [*others, "log_weight"])

    schema = [f"`{f.name}` {f.dataType.simpleString()}" for f in df.select(*others).schema]
    return df.select(*others).mapInArrow(run, ", ".join([*schema, "log_weight double"]))


def kth_largest(df: DataFrame, column: str, k: int, bins: int = 4096) -> float:
    """The ``k``-th largest value of ``column`` (k from 1), by counting in ever narrower ranges."""
    low, high = df.agg(F.min(column), F.max(column)).first()
    while low < high:
        width = (high - low) / bins
        inside = df.where(F.col(column).between(low, high))
        at = F.least(F.lit(bins - 1), F.floor((F.col(column) - low) / width)).cast("int")
        ranges = inside.groupBy(at.alias("bin")).agg(F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high"))
        for row in sorted(ranges.collect(), key=lambda r: -r["bin"]):
            if k <= row["n"]:
                low, high = row["low"], row["high"]
                break
            k -= row["n"]
        if width == 0:
            break
    return low


def weight_cut(labelled: DataFrame, loss: float = 8.0) -> float:
    """The log weight that best tells good from bad labelled documents: the middle of the best gap.

    Losing a share of the good documents counts ``loss`` times as much as keeping that share of the bad.
    """
    pairs = sorted((w, good) for w, good in labelled.select("log_weight", "good").collect())
    weights, good = np.array([w for w, _ in pairs]), np.array([g for _, g in pairs], bool)
    if good.all() or not good.any():
        return -np.inf
    # Share of bad documents dropped and good ones kept when everything from position i on is kept.
    right = np.append(0, np.cumsum(~good)) / (~good).sum() + loss * np.append(np.cumsum(good[::-1])[::-1], 0) / good.sum()
    best = int(right.argmax())
    return -np.inf if best == 0 else float(weights[best - 1] + weights[min(best, len(weights) - 1)]) / 2


def resample(
    df: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    keep: int | None = None, buckets: int = 16_384, labelled_rows: int = 50_000, seed: int = 11,
) -> DataFrame:
    """Score every document and mark the resampled ones: adds ``log_weight`` and ``kept``.

    ``labels`` has (doc_id, quality); documents of quality 1 are the target.  The target
    model and the cut are learned from about ``labelled_rows`` labelled documents chosen by a
    hash of their id; the raw model counts every document.  ``keep`` is the number to
    draw; by default it is the number of documents on the good side of the cut that best
    separates the labelled ones.  Empty and null texts weigh 0; without usable labels
    everything is kept.  Columns named like the added ones are replaced; repeated rows
    share their noise and so their fate; an empty table gives an empty result.
    """
    known = labels.where(F.col("quality").isin(0, 1) & F.col(id_col).isNotNull()).groupBy(id_col).agg(F.max("quality").alias("good"))
    share = max(1, -(-known.count() // labelled_rows))
    known = known.where(F.pmod(F.xxhash64(F.lit(seed), id_col), F.lit(share)) == 0)
    learned = freeze(df.select(id_col, text_col).join(known, id_col))
    target, raw = bucket_counts(learned.where("good = 1"), text_col, buckets), bucket_counts(df, text_col, buckets)
    columns = [c for c in df.columns if c not in ("log_weight", "kept")]
    if not target.any():
        return df.select(*columns, F.lit(0.0).alias("log_weight"), F.lit(True).alias("kept"))
    # Gumbel noise from the id, so a rerun draws the same documents.
    uniform = (F.pmod(F.xxhash64(F.lit(seed), id_col), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    noisy = (F.col("log_weight") - F.log(-F.log(uniform))).alias("noisy")
    scores = freeze(log_weights(df.select(id_col, text_col), target, raw, text_col).select("log_weight", noisy))
    if keep is None:
        cut = weight_cut(log_weights(learned.select(text_col, "good"), target, raw, text_col))
        keep = scores.where(F.col("log_weight") > cut).count()
    least = kth_largest(scores, "noisy", keep) if keep else float("inf")
    return log_weights(df.select(*columns), target, raw, text_col).select(*columns, "log_weight", (noisy >= least).alias("kept"))


def resampled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(doc_id, log_weight, kept) of every stored document."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    return resample(docs.select("doc_id", "text"), labels).select("doc_id", "log_weight", "kept")
