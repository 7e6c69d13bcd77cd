"""The dataset manifest against a recursive tree, with changed and odd rows."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256

import pytest

from salesmart.llm import manifest

COLUMNS = ["doc_id", "source", "text"]


def _h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def _leaf(values):
    return _h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def _tree(nodes):
    """Root of the nodes and each node's siblings, level by level."""
    if len(nodes) == 1:
        return nodes[0], [[]]
    runs = [nodes[i : i + 3] for i in range(0, len(nodes), 3)]
    root, upper = _tree([_h(*run) for run in runs])
    return root, [[("".join(run[:k]), "".join(run[k + 1 :]))] + path for run, path in zip(runs, upper) for k in range(len(run))]


def _brute(rows):
    by = defaultdict(list)
    for row in rows:
        by[row[1]].append(row)
    names = sorted(by, key=lambda s: (s is not None, (s or "").encode()))
    for name in names:
        by[name].sort(key=lambda r: (r[0] is not None, r[0] or 0, _leaf(r[:3])))
    trees = [_tree([_leaf(r[:3]) for r in by[name]]) for name in names]
    root, tops = _tree([subroot for subroot, _ in trees])
    for name, (subroot, paths), top in zip(names, trees, tops):
        for row, path in zip(by[name], paths):
            folded = _leaf([row[0], row[1], row[3]])
            for before, after in path + top:
                folded = _h(before, folded, after)
            yield row[0], _leaf(row[:3]), subroot, root, _h(*[b + a for b, a in path + top]), folded, folded == root


@pytest.mark.parametrize("height", [1, 2, 7])
def test_equals_a_recursive_tree(spark, height):
    rows = [(i, "hot" if i % 3 else f"s{i % 7}", f"text {i}\n", f"text {i}\n" if i % 5 else "changed") for i in range(100)]
    rows += [(None, None, None, None), (3, "lone", "", None), (None, "é", "x", "x"), (1, "hot", "again", "again"), (1, "hot", "again", "again")]
    df = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, source string, text string, back string, leaf string")
    got = manifest.audited(df, COLUMNS, {"text": "back"}, height=height).collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, _brute(rows)))


def test_places_follow_the_order_of_completion():
    for leaves in range(1, 30):
        sizes = manifest.level_sizes(leaves, True, 7)
        ends = {(min((node + 1) * 3**level, leaves), level): (level, node) for level, size in enumerate(sizes) for node in range(size)}
        order = [ends[key] for key in sorted(ends)]
        assert [int(manifest.place(level, node, leaves, len(sizes))) for level, node in order] == list(range(sum(sizes)))


def test_empty_table_gives_no_rows(spark):
    assert manifest.audited(spark.createDataFrame([], "doc_id long, source string, text string"), COLUMNS).collect() == []
