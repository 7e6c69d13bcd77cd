"""Mixing sources: targets against a plain calculation, sums kept, no bias, odd rows."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from salesmart.llm import mixing


def _targets(sizes, weights=(5, 2, 1), share=1.5, most=2):
    """Sources reach their limit one after the other, the fullest first."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, found = share * sum(sizes.values()), {}
    for s in sorted(names, key=lambda s: sizes[s] / weight[s]):
        found[s] = min(most * sizes[s], left * weight[s] / sum(weight[x] for x in names if x not in found))
        left -= found[s]
    return found


def test_targets_are_met_and_documents_stay_within_their_limit(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK", 40)  # several blocks and two levels of the tree
    draw = np.random.default_rng(1)
    rows = [(i, ["hot", "b", "é", None, "tiny"][min(4, int(draw.integers(12)) // 2 if i % 3 else 0)], "w " * int(draw.integers(1, 60))) for i in range(3000)]
    rows += [(None, "b", "x y z")] * 5 + [(7, "b", "x y")] * 3 + [(5000, "b", None), (5001, "b", " \n"), (5002, "empty", "")]
    df = spark.createDataFrame([(i, s, t, 0) for i, s, t in rows], "doc_id long, source string, text string, size int").repartition(7)
    got = mixing.mix(df).collect()
    assert sorted(map(repr, got)) == sorted(map(repr, mixing.mix(df.repartition(3)).collect()))
    by = defaultdict(list)
    for r in got:
        assert r.taken % r.size == 0 and r.taken <= 2 * r.size if r.size else r.taken == 0
        by[r.source].append(r)
    assert len(got) == len(rows)
    want = _targets({s: sum(r.size for r in own) for s, own in by.items()})
    for source, own in by.items():
        assert own[0].target == pytest.approx(want[source])
        assert own[0].source_size == sum(r.size for r in own)
        assert abs(sum(r.taken for r in own) - want[source]) <= max(r.size for r in own) / 2 + 1e-6


def test_rounding_keeps_the_sum_and_has_no_bias():
    sizes, shares = np.sort(np.random.default_rng(2).integers(1, 50, 201)), np.random.default_rng(3).random(201)
    total = np.zeros(201)
    for seed in range(3000):
        rounded = mixing.pair_up(sizes, shares, np.random.default_rng(seed))
        assert ((rounded > 0) & (rounded < 1)).sum() <= 1
        assert rounded @ sizes == pytest.approx(shares @ sizes)
        total += rounded
    assert np.abs(total / 3000 - shares).max() < 0.05


def test_empty_table_gives_no_rows(spark):
    assert mixing.mix(spark.createDataFrame([], "doc_id long, source string, text string")).collect() == []
