"""Phrase mining against a plain count, and against reference SQL on stored documents."""

from __future__ import annotations

from collections import Counter
import re

import numpy as np

from salesmart.llm import phrases
from tests.conftest import assert_matches_sql


def _brute(rows, longest, min_count, covered, top):
    found = []
    for lang in {lang or "und" for lang, _ in rows}:
        counts = Counter()
        for own, text in rows:
            if (own or "und") == lang:
                lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
                for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
                    words = re.findall(r"[^\x20\x09]+", piece)
                    counts.update(tuple(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1))
        total = sum(c for p, c in counts.items() if len(p) == 1)
        often = {p: c for p, c in counts.items() if len(p) > 1 and c >= min_count}
        own = []
        for p, a in often.items():
            if any(100 * c >= covered * a and any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1)) for q, c in often.items() if len(q) > len(p)):
                continue
            score, _, left, right = min((1000000 * a * a // (counts[p[:k]] * counts[p[k:]]), k, counts[p[:k]], counts[p[k:]]) for k in range(1, len(p)))
            own.append((-score, -a, " ".join(p).encode(), left, right))
        found += [(lang, i + 1, p.decode(), -a, left, right, total, -s) for i, (s, a, p, left, right) in enumerate(sorted(own)[:top])]
    return sorted(found)


def test_equals_a_plain_count_on_odd_texts(spark):
    draw = np.random.default_rng(5)
    words = np.array(["new", "York", "new york", "é", "a,b", "x\ty", "end.\nNew", " z", "q\x0bw", "York!"])
    rows = [(["en", "de", None][i % 3], " ".join(draw.choice(words, 40))) for i in range(60)]
    rows += [("en", None), ("en", ""), ("fr", "..."), (None, "new york city " * 400)] + [("en", "new york city")] * 30  # nulls, wordless, long and repeated texts
    df = spark.createDataFrame([(lang, text, 1) for lang, text in rows], "lang string, text string, a int")
    for longest, top in ((3, 2000), (4, 5)):
        got = sorted(tuple(r) for r in phrases.collocations(df, longest=longest, top=top).collect())
        assert got == _brute(rows, longest, 10, 50, top)


def test_phrases_under_one_fingerprint_are_counted_apart(spark, monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(phrases.Runs, "fingerprints", lambda self, at, n: np.full(len(at), n, np.uint64))
    rows = phrases.located(phrases.Runs(pa.RecordBatch.from_pydict({"lang": ["en", "de"], "text": ["a b a b c d", "a b"]})), np.full(1 << 16, 255, np.uint8), 2)
    assert sorted(rows) == sorted([("en", "", 0, 6), ("de", "", 0, 2), ("en", "a", 1, 2), ("en", "b", 1, 2), ("en", "c", 1, 1), ("en", "d", 1, 1), ("de", "a", 1, 1), ("de", "b", 1, 1),
                                   ("en", "a b", 2, 2), ("en", "b a", 2, 1), ("en", "b c", 2, 1), ("en", "c d", 2, 1), ("de", "a b", 2, 1)])


def test_phrases_leave_as_columns_not_row_by_row():
    import pyarrow as pa

    runs = phrases.Runs(pa.RecordBatch.from_pydict({"lang": ["pt", None], "text": ["São Paulo, são paulo São Paulo", None]}))
    found = list(phrases.located_phrases(runs, np.full(1 << 16, 255, np.uint8), 2))
    assert all(isinstance(batch, pa.RecordBatch) for batch in found) and len(found) == 3
    assert sorted(zip(*found[2].to_pydict().values())) == [("pt", "paulo são", 2, 1), ("pt", "são paulo", 2, 3)]


def test_empty_table_has_no_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).collect() == []


def test_stored_documents_match_reference_sql(spark, odd):
    assert_matches_sql(phrases.document_collocations(spark, odd), odd, phrases.DOCUMENT_COLLOCATIONS_SQL)
