"""Signatures of near-duplicate sets: no link is lost, and unrelated sets rarely share one."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from salesmart.llm.jaccard import Signatures


@pytest.mark.parametrize("percent", [50, 80, 90])
def test_similar_sets_share_a_signature(percent):
    draw, signatures = np.random.default_rng(1), Signatures(percent)
    for n in [*range(1, 40), 75, 200]:
        for _ in range(60):
            both = draw.integers(0, 1 << 64, n, dtype=np.uint64)
            most = n * (100 - percent) // percent  # elements that only one of the two has
            own = int(draw.integers(0, most + 1))
            a = np.unique(np.concatenate([both, draw.integers(0, 1 << 64, own, dtype=np.uint64)]))
            b = np.unique(np.concatenate([both, draw.integers(0, 1 << 64, most - own, dtype=np.uint64)]))
            assert np.isin(signatures.of(a), signatures.of(b)).any(), (n, own, most)


@pytest.mark.parametrize("percent", [80, 90])
@pytest.mark.parametrize("n", [2, 5, 12, 20, 60, 200])
def test_unrelated_sets_rarely_share_a_signature(percent, n):
    draw, signatures, shared = np.random.default_rng(2), Signatures(percent), Counter()
    for _ in range(5000):
        shared.update(set(signatures.of(np.unique(draw.integers(0, 1 << 64, n, dtype=np.uint64))).tolist()))
    assert max(shared.values()) <= 5000 / 1000
