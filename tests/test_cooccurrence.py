"""Counting pairs in blocks, with groups that are split into parts."""

from collections import Counter
from itertools import combinations

import pytest

from storelens.operators import cooccurrence


@pytest.mark.parametrize("part, pairs", [(3, 50), (2_000, 50), (7, 4_000_000)])
def test_split_groups_count_like_whole_ones(spark, monkeypatch, part, pairs):
    monkeypatch.setattr(cooccurrence, "PART", part)
    monkeypatch.setattr(cooccurrence, "PAIRS", pairs)
    # Group 0 holds every item, group 9 a single one.
    groups = {g: [i - 4 for i in range(40) if g == 0 or (i * 7 + g) % (g + 2) == 0] for g in range(9)} | {9: [5]}
    rows = [(scope, g, i) for scope in ("a", "b") for g, items in groups.items() for i in items if scope == "a" or g % 2]
    expected = Counter()
    for scope in ("a", "b"):
        for g, items in groups.items():
            if scope == "a" or g % 2:
                expected.update((scope, *pair) for pair in combinations(items, 2))
    entries = spark.createDataFrame(rows, "scope string, `group` long, item long")
    found = {(r.scope, r.item_a, r.item_b): r.n for r in cooccurrence.shared_groups(entries).collect()}
    assert found == dict(expected)


def test_no_entries_give_no_pairs(spark):
    entries = spark.createDataFrame([], "scope string, `group` long, item long")
    assert cooccurrence.shared_groups(entries).count() == 0


def test_tasks_grow_with_the_pairs(spark, monkeypatch):
    monkeypatch.setattr(cooccurrence, "PAIRS", 50)
    entries = spark.createDataFrame([("", g, i) for g in range(40) for i in range(g % 3, 9)], "scope string, `group` long, item long")
    pairs = sum(n * (n - 1) // 2 for n in (9 - g % 3 for g in range(40)))
    assert cooccurrence.shared_groups(entries).rdd.getNumPartitions() == pairs // 50 + 1 > 8
