"""Phrases whose words occur together far more often than apart, per language.

Every run of words gets a Rabin-Karp fingerprint: with prefix sums of a polynomial over
word hashes, one subtraction gives the fingerprint of any run.  Fingerprints are counted
first, shortest runs first; a longer run is only counted where both runs inside it that
are one word shorter are frequent.  Then the texts are read once more.  A task keeps, for
each frequent fingerprint, a pointer to its first occurrence and compares all others with
it word by word.  Only these phrases are written out as text and counted again, so two
phrases that share a fingerprint never share a count.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.llm.membership import bitmap_of, may_hold
from salesmart.llm.words import mixed
from salesmart.session import freeze
from salesmart.sources.tables import read_table

BREAKS = b".,;:!?\n\x0b\x0c\r"  # end a piece; no phrase runs across them
BREAK = b"\xff"  # stands for each of them; no UTF-8 text holds this byte
TO_BREAK = bytes.maketrans(BREAKS, BREAK * len(BREAKS))
BASE = 0x9E3779B97F4A7C15
SLICE_BYTES = 1 << 20  # text handled at once
FOUND = ["lang", "phrase", "words", "f"]
HELD = 1 << 20  # fingerprints a task gathers before it sends their counts


def _slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of bounded text size; a longer text comes alone."""
    for batch in batches:
        size = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            end = int(np.searchsorted(size, (size[start - 1] if start else 0) + SLICE_BYTES, "right"))
            end = max(end, start + 1)
            yield batch.slice(start, end - start)
            start = end


class Runs:
    """All words of some texts, and the fingerprints of their runs."""

    def __init__(self, batch: pa.RecordBatch):
        self.langs = batch["lang"].to_pylist()
        split = [[*(t or b"").lower().translate(TO_BREAK).replace(BREAK, b" \xff ").split(), BREAK] for t in batch["text"].cast(pa.binary()).to_pylist()]
        words = pa.array(list(chain.from_iterable(split)), pa.binary()).dictionary_encode()
        self.words, self.code = words.dictionary.to_pylist(), words.indices.to_numpy()
        self.doc = np.repeat(np.arange(len(split)), [len(s) for s in split])
        values = np.empty(len(self.words), object)
        values[:] = self.words
        hashes = pd.util.hash_array(values, categorize=False)[self.code] if len(self.code) else np.zeros(0, np.uint64)
        self.salt = pd.util.hash_array(np.array(self.langs, object), categorize=False)
        # The polynomial over all words so far, and the factor that moves a run's part of it to the start.
        powers = np.multiply.accumulate(np.full(len(hashes), BASE, np.uint64))
        self.back = np.multiply.accumulate(np.full(len(hashes), pow(BASE, -1, 1 << 64), np.uint64))
        self.prefix = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers, dtype=np.uint64)])
        ends = np.array([w == BREAK for w in self.words], bool)[self.code] if len(self.code) else np.zeros(0, bool)
        self.breaks = np.concatenate([np.zeros(1, np.int64), np.cumsum(ends)])

    def starts(self, n: int) -> np.ndarray:
        """Where runs of ``n`` words start that cross no break."""
        return np.flatnonzero(self.breaks[n:] == self.breaks[: max(0, len(self.breaks) - n)])

    def fingerprints(self, at: np.ndarray, n: int) -> np.ndarray:
        """Of the runs of ``n`` words starting ``at``; equal runs of two languages differ."""
        run = (self.prefix[at + n] - self.prefix[at]) * self.back[at]
        return mixed(mixed(run + np.uint64(n)) + self.salt[self.doc[at]])


def _frequent(docs: DataFrame, sizes: tuple[int, ...], min_count: int, shorter) -> DataFrame:
    """Fingerprints of runs with these ``sizes`` that occur often; with ``shorter``, only runs made of runs found there."""

    def counted(held):
        keys, counts = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], ["key", "n"])

    def run(batches):
        held, size = [], 0
        for batch in _slices(batches):
            runs = Runs(batch)
            for n in sizes:
                at = runs.starts(n)
                if shorter is not None:
                    for k in (0, 1):
                        at = at[may_hold(shorter.value, runs.fingerprints(at + k, n - 1))]
                held.append(runs.fingerprints(at, n))
                size += len(at)
            if size > HELD:
                yield counted(held)
                held, size = [], 0
        if size:
            yield counted(held)

    return freeze(docs.mapInArrow(run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count).select("key"))


def _first_places(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each distinct key occurs first, and for every key the number of its distinct key."""
    own = pa.array(keys).dictionary_encode().indices.to_numpy()  # numbered as they appear
    newest = np.maximum.accumulate(own)
    return np.flatnonzero(np.diff(newest, prepend=-1)), own


def located_phrases(runs: Runs, wanted: np.ndarray, longest: int) -> Iterator[pa.RecordBatch]:
    """(lang, phrase, words, f) of the runs whose fingerprints are ``wanted``, and of all words under an empty phrase."""

    def rows(doc, phrase, n, counts):
        return pa.RecordBatch.from_arrays([langs.take(pa.array(doc)), phrase.cast(pa.string()), pa.array(np.full(len(doc), n, np.int32)), pa.array(counts.astype(np.int64))], FOUND)

    langs, words = pa.array(runs.langs, pa.string()), pa.array(runs.words, pa.binary())
    every = np.arange(len(runs.langs))
    yield rows(every, pa.array([b""] * len(every), pa.binary()), 0, np.bincount(runs.doc[runs.starts(1)], minlength=len(every)))
    for n in range(1, longest + 1):
        at = runs.starts(n)
        keys = runs.fingerprints(at, n)
        held = may_hold(wanted, keys)
        at, keys = at[held], keys[held]
        while len(at):
            first, own = _first_places(keys)
            pointer = at[first]
            same = runs.salt[runs.doc[at]] == runs.salt[runs.doc[pointer[own]]]
            for k in range(n):
                same &= runs.code[at + k] == runs.code[pointer[own] + k]
            phrase = pc.binary_join_element_wise(*[words.take(pa.array(runs.code[pointer + k])) for k in range(n)], b" ")
            yield rows(runs.doc[pointer], phrase, n, np.bincount(own[same], minlength=len(pointer)))
            at, keys = at[~same], keys[~same]  # other phrases under the same fingerprint


def located(runs: Runs, wanted: np.ndarray, longest: int) -> list[tuple[str, str, int, int]]:
    """The rows of :func:`located_phrases` as tuples."""
    return [tuple(row.values()) for batch in located_phrases(runs, wanted, longest) for row in batch.to_pylist()]


def phrase_counts(docs: DataFrame, longest: int = 3, min_count: int = 10) -> DataFrame:
    """(lang, phrase, words, f): exact counts of all runs of up to ``longest`` words found ``min_count`` times or more.

    A row with an empty phrase holds the number of all words of its language.
    """
    frequent = _frequent(docs, (1, 2), min_count, None)
    newest = frequent
    for n in range(3, longest + 1):
        newest = _frequent(docs, (n,), min_count, bitmap_of(newest))
        frequent = frequent.unionByName(newest)
    wanted = bitmap_of(frequent)

    def run(batches):
        for batch in _slices(batches):
            yield from located_phrases(Runs(batch), wanted.value, longest)

    counts = docs.mapInArrow(run, "lang string, phrase string, words int, f long").groupBy("lang", "phrase", "words").agg(F.sum("f").alias("f"))
    return freeze(counts.where((F.col("f") >= min_count) | (F.col("words") == 0)))


def _part(first, length) -> F.Column:
    """Words ``first`` (from 1) and following of the phrase, as text."""
    return F.array_join(F.slice("split", first, length), " ")


def collocations(df: DataFrame, text_col: str = "text", lang_col: str = "lang", longest: int = 3, min_count: int = 10, covered: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words of each language, strongest first.

    Returns (lang, rank, phrase, a, l, r, n, score): the phrase's occurrences a, those of the
    two parts of its weakest cut, all words of the language, and floor(1000000 * a * a / (l * r)).
    A phrase goes if a longer one that holds it has ``covered`` percent of its occurrences.  A-Z
    are lower-cased; phrases stay within pieces between punctuation marks and line breaks.
    Ties: more occurrences first, then by the phrase's bytes.  A null language counts as
    ``und``; null and empty texts have no words; repeated rows count each time; an empty
    table gives no rows; other columns are ignored.
    """
    docs = df.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    counts = phrase_counts(docs, longest, min_count)
    found = counts.where("words > 1").select("lang", "phrase", "words", F.col("f").alias("a"), F.split("phrase", " ").alias("split"))

    cuts = found.select("lang", "phrase", "words", "a", "split", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "words", "a", "k", _part(F.lit(1), F.col("k")).alias("left"), _part(F.col("k") + 1, F.col("words") - F.col("k")).alias("right"))
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.where("words > 0").select("lang", F.col("phrase").alias(side), F.col("f").alias(count)), ["lang", side])
    whole = {c: F.col(c).cast("decimal(15,0)") for c in "alr"}  # products need up to 38 digits
    cuts = cuts.select("*", (whole["a"] * whole["a"] * F.lit(1000000)).alias("above"), (whole["l"] * whole["r"]).alias("below"))
    scored = cuts.groupBy("lang", "phrase", "words", "a").agg(F.min(F.struct(F.expr("above div below").alias("score"), "k", "l", "r")).alias("cut"))

    # Every shorter phrase inside a phrase, with the most occurrences of a phrase that holds it.
    inner = found.where("words > 2").select("lang", "a", "split", "words", F.explode(F.expr("sequence(2, words - 1)")).alias("size"))
    inner = inner.select("lang", "a", "split", "size", F.explode(F.expr("sequence(1, words - size + 1)")).alias("first"))
    holders = inner.select("lang", _part(F.col("first"), F.col("size")).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("held"))
    kept = scored.join(holders, ["lang", "phrase"], "left").where(f"held is null or 100 * held < {covered} * a")

    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = kept.select("lang", F.row_number().over(order).alias("rank"), "phrase", "a", "cut").where(F.col("rank") <= top)
    totals = counts.where("words = 0").select("lang", F.col("f").alias("n"))
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 strongest phrases of two or three words in each language of the stored documents."""
    return collocations(read_table(spark, tables_dir, "documents"))


# Reference SQL (DuckDB) of the same report.
DOCUMENT_COLLOCATIONS_SQL = r"""
WITH pieces AS (
  SELECT coalesce(lang, 'und') AS lang, unnest(string_split_regex(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]')) AS piece
  FROM documents),
words AS (SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS w FROM pieces),
runs AS (
  SELECT lang, n, unnest(list_transform(range(1, len(w) - n + 2), lambda i: array_to_string(w[i:i + n - 1], ' '))) AS phrase
  FROM words, (SELECT unnest([1, 2, 3]) AS n) WHERE len(w) >= n),
counts AS (SELECT lang, n, phrase, count(*) AS f FROM runs GROUP BY ALL),
totals AS (SELECT lang, sum(f)::BIGINT AS n FROM counts WHERE n = 1 GROUP BY lang),
found AS (SELECT lang, n, phrase, f AS a, string_split(phrase, ' ') AS w FROM counts WHERE n > 1 AND f >= 10),
cuts AS (
  SELECT lang, phrase, a, k, array_to_string(w[1:k], ' ') AS x, array_to_string(w[k + 1:], ' ') AS y
  FROM (SELECT *, unnest(range(1, n)) AS k FROM found)),
scored AS (
  SELECT c.lang, c.phrase, c.a, c.k, l.f AS l, r.f AS r, (1000000::HUGEINT * c.a * c.a // (l.f::HUGEINT * r.f))::BIGINT AS score
  FROM cuts c JOIN counts l ON l.lang = c.lang AND l.phrase = c.x JOIN counts r ON r.lang = c.lang AND r.phrase = c.y),
weakest AS (SELECT * FROM scored QUALIFY row_number() OVER (PARTITION BY lang, phrase ORDER BY score, k) = 1),
holders AS (
  SELECT lang, phrase, max(a) AS held
  FROM (SELECT lang, a, unnest([array_to_string(w[1:2], ' '), array_to_string(w[2:3], ' ')]) AS phrase FROM found WHERE n = 3) GROUP BY ALL),
kept AS (
  SELECT s.* FROM weakest s LEFT JOIN holders h ON h.lang = s.lang AND h.phrase = s.phrase
  WHERE h.held IS NULL OR 100 * h.held < 50 * s.a)
SELECT k.lang, row_number() OVER (PARTITION BY k.lang ORDER BY score DESC, a DESC, encode(k.phrase)) AS rank, k.phrase, a, l, r, t.n, score
FROM kept k JOIN totals t ON t.lang = k.lang
QUALIFY rank <= 2000
"""
