"""Language identification from known words, backing off to character n-grams.

A word seen in training is scored by its log frequency in each language.  An
unseen word is scored by its character n-grams, beginning with the longest and
going to shorter ones until some are known.  The language with the best total wins.
Words and n-grams are known by their hashes, so the model is a few plain arrays.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.words import in_slices, mixed
from salesmart.session import freeze
from salesmart.sources.tables import read_table

WORD = regex.compile(r"\p{L}[\p{L}\p{M}]*")  # letters with their marks, such as vowel signs
UNKNOWN = "und"
LONGEST = 5
AT_ONCE = 20_000  # words cut into n-grams together

# Sorted hashes of words (first) and of n-grams of each size; for all of them in that order, the log frequency
# per language and whether the language has it.  The last row, all zero, is for what is unknown.
Model = tuple[list[np.ndarray], np.ndarray, np.ndarray]


def hashed_parts(words: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Hashes of all words (first) and of their n-grams of each size, each with the position of its word.

    N-grams of two or more characters see the ends of the word; single characters stand alone.
    """
    chars = mixed(np.frombuffer("".join(f"<{word}>" for word in words).encode("utf-32-le"), np.uint32).astype(np.uint64))
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 2
    starts, owner = np.cumsum(sizes) - sizes, np.repeat(np.arange(len(words)), sizes)
    place = np.arange(len(chars)) - starts[owner]
    found = [(mixed(np.add.reduceat(mixed(chars + place.astype(np.uint64)), starts)), np.arange(len(words)))]
    inner = (place > 0) & (place < sizes[owner] - 1)
    found.append((chars[inner], owner[inner]))
    runs = chars
    for size in range(2, LONGEST + 1):
        runs = mixed(runs[:-1]) + chars[size - 1 :]
        inside = owner[: len(runs)] == owner[size - 1 :]
        found.append((runs[inside], owner[: len(runs)][inside]))
    return found


def learn(labelled: DataFrame, entries: int = 100_000) -> tuple[list[str], Model]:
    """Languages, and the log frequency per language of known words and n-grams.

    ``labelled`` has (text, lang).  The model has ``entries`` words and as many n-grams of
    each size, which bounds it for any amount of text.  Those with the largest share of any
    one language's text come first, so languages with little text have theirs too.
    """

    def count(batches):
        seen: dict[str, Counter] = defaultdict(Counter)

        def flushed():
            for lang, counter in seen.items():
                words, often = list(counter), np.fromiter(counter.values(), float)
                for start in range(0, len(words), AT_ONCE):
                    for size, (hashes, owner) in enumerate(hashed_parts(words[start : start + AT_ONCE])):
                        tokens, which = np.unique(hashes, return_inverse=True)
                        n = np.bincount(which, often[start + owner], len(tokens)).astype(np.int64)
                        yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(n), pa.string()), "size": np.full(len(n), size, np.int32), "token": tokens.view(np.int64), "n": n})
            seen.clear()

        for batch in in_slices(batches):
            for text, lang in zip(batch["text"].to_pylist(), batch["lang"].to_pylist()):
                seen[lang].update(WORD.findall((text or "").lower()))
            if sum(map(len, seen.values())) > 5 * AT_ONCE:
                yield from flushed()
        yield from flushed()

    counts = labelled.select("text", "lang").mapInArrow(count, "lang string, size int, token long, n long")
    counts = freeze(counts.groupBy("size", "token", "lang").agg(F.sum("n").alias("n")))
    whole = counts.groupBy("size", "lang").agg(F.sum("n").alias("whole"))
    langs = sorted(row["lang"] for row in whole.where("size = 1").collect())
    per_lang = [F.sum(F.when(F.col("lang") == lang, F.col("n")).otherwise(0)) for lang in langs]
    shares = counts.join(F.broadcast(whole), ["size", "lang"]).groupBy("size", "token")
    per_token = freeze(shares.agg(F.max(F.col("n") / F.col("whole")).alias("share"), F.array(*per_lang).cast("array<long>").alias("by_lang")))
    known, logs, seen = [], [], []
    for size in range(LONGEST + 1):
        top = per_token.where(F.col("size") == size).orderBy(F.desc("share"), "token").limit(entries).select("token", "by_lang").toArrow()
        tokens = top["token"].to_numpy().view(np.uint64)
        order = np.argsort(tokens)
        table = top["by_lang"].combine_chunks().flatten().to_numpy().astype(float).reshape(len(top), len(langs))[order]
        known.append(tokens[order])
        logs.append(np.log((table + 0.1) / (table.sum(axis=0) + 0.1 * (len(top) + 1))))
        seen.append((table > 0).astype(np.float32))
    return langs, (known, *(np.concatenate([*rows, np.zeros((1, len(langs)), rows[0].dtype)]) for rows in (logs, seen)))


def _means(table: np.ndarray, rows: np.ndarray, owner: np.ndarray, words: int) -> np.ndarray:
    """Mean of the table's ``rows`` that belong to each word; zero for words without any."""
    sums = np.empty((words, table.shape[1]))
    for lang in range(table.shape[1]):
        sums[:, lang] = np.bincount(owner, table[rows, lang], words)
    return sums / np.maximum(np.bincount(owner, minlength=words), 1)[:, None]


def word_evidence(words: list[str], model: Model) -> tuple[np.ndarray, np.ndarray]:
    """Per word and language: the score, and the share of the word that the language is known to have.

    A known word is scored by itself, another by its longest n-grams of which any is known.
    The share is that of the word itself or of its longest n-grams.
    """
    known, logs, seen = model
    scores, shares = np.zeros((2, len(words), logs.shape[1]))
    parts, firsts, left = hashed_parts(words), np.cumsum([0, *map(len, known)]), np.ones(len(words), bool)
    for size in (0, *range(LONGEST, 0, -1)):
        hashes, owner = (column[left[parts[size][1]]] for column in parts[size])
        at = np.searchsorted(known[size], hashes)
        here = np.append(known[size], np.uint64(0))[at] == hashes
        here &= at < len(known[size])
        rows = np.where(here, firsts[size] + at, len(logs) - 1)
        if size in (0, LONGEST):
            shares += _means(seen, rows, owner, len(words))
        scores += _means(logs, rows[here], owner[here], len(words))
        left[owner[here]] = False
    return scores, shares


def identify(df: DataFrame, langs: list[str], model: Model, text_col: str = "text", remembered: int = 100_000) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``familiar``.

    ``score`` is the probability (0 to 1) of the language among the learned ones.  ``familiar`` is
    the share of the text's words that this language is known to have, where an unknown word
    counts by the share of its longest n-grams; it is low for languages that were not learned.

    A text that is null or has no letter gets ``und`` with both 0, as does every text
    when nothing was learned; a text with letters but nothing known gets the first
    language with an even score.  Whole texts count.  Columns named like the added ones
    are replaced; repeated rows stay.  A task keeps the evidence of about ``remembered`` words.
    """
    sent = df.sparkSession.sparkContext.broadcast(model)
    others = [c for c in df.columns if c not in ("lang_pred", "score", "familiar")]

    def run(batches):
        known: dict[str, int] = {}
        scores = shares = np.zeros((0, len(langs)))
        for batch in in_slices(batches):
            best, score, familiar = [UNKNOWN] * batch.num_rows, np.zeros(batch.num_rows), np.zeros(batch.num_rows)
            counts = [Counter(WORD.findall((text or "").lower())) for text in batch[text_col].to_pylist()]
            texts = [i for i, words in enumerate(counts) if words and langs]
            if texts:
                new = list(set().union(*counts) - known.keys())
                if len(known) + len(new) > remembered:
                    known, scores, shares, new = {}, scores[:0], shares[:0], list(set().union(*counts))
                known.update(zip(new, range(len(known), len(known) + len(new))))
                found = [word_evidence(new[start : start + AT_ONCE], sent.value) for start in range(0, len(new), AT_ONCE)]
                scores, shares = (np.concatenate([old, *more]) for old, more in zip((scores, shares), zip(*found) if found else ((), ())))
                sizes = np.array([len(counts[i]) for i in texts])
                often = np.fromiter(chain.from_iterable(counts[i].values() for i in texts), float, sizes.sum())[:, None]
                rows = np.fromiter((known[word] for i in texts for word in counts[i]), np.int64, sizes.sum())
                total, share = (np.add.reduceat(table[rows] * often, np.cumsum(sizes) - sizes) for table in (scores, shares))
                chance = np.exp(total - total.max(axis=1, keepdims=True))
                score[texts] = 1 / chance.sum(axis=1)
                familiar[texts] = share[np.arange(len(texts)), total.argmax(axis=1)] / [counts[i].total() for i in texts]
                for i, lang in zip(texts, total.argmax(axis=1)):
                    best[i] = langs[lang]
            yield pa.RecordBatch.from_arrays([*[batch[c] for c in others], pa.array(best, pa.string()), pa.array(score), pa.array(familiar)], [*others, "lang_pred", "score", "familiar"])

    schema = [f"`{f.name}` {f.dataType.simpleString()}" for f in df.select(*others).schema]
    return df.select(*others).mapInArrow(run, ", ".join([*schema, "lang_pred string", "score double", "familiar double"]))


def learn_from_documents(df: DataFrame, labelled_rows: int = 20_000) -> tuple[list[str], Model]:
    """Learn from (doc_id, text, lang), using about ``labelled_rows`` rows of each language, chosen by a hash of the id; all rows of smaller ones."""
    labelled = df.where(F.col("lang").isNotNull())
    one_in = F.lit(1)
    for lang, n in labelled.groupBy("lang").count().where(F.col("count") > labelled_rows).collect():
        one_in = F.when(F.col("lang") == lang, -(-n // labelled_rows)).otherwise(one_in)
    return learn(labelled.where(F.pmod(F.xxhash64("doc_id"), one_in) == 0))


def held_out(doc_id: str = "doc_id") -> F.Column:
    """A third of the documents, by a checksum of their id, is kept out of training."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every stored document, learned from those not held out."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    langs, model = learn_from_documents(docs.where(~held_out()))
    found = identify(docs.select("doc_id", "text"), langs, model)
    return found.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "lang_pred", "score")
