"""Hard negatives against an exhaustive search."""

from __future__ import annotations

import math

import numpy as np

from glucoscope.llm import hard_negatives
from glucoscope.llm.hard_negatives import mine_negatives

SCHEMA = "vec_id long, label int, embedding array<float>"


def exhaustive(rows, anchors, positives=5, negatives=10):
    ids, labels = (np.array([r[c] for r in rows]) for c in (0, 1))
    whole = np.floor(256 * np.array([r[2] for r in rows], np.float32).astype(float)).astype(np.int64)
    found = []
    for a in anchors:
        score = whole @ whole[a]
        order = [j for j in np.lexsort((ids, -score)) if j != a]
        for p in [j for j in order if labels[j] == labels[a]][:positives]:
            fine = [j for j in order if labels[j] != labels[a] and 30 * score[p] <= 100 * score[j] <= 90 * score[p]]
            found += [(ids[a], ids[p], n, ids[j], score[p], score[j]) for n, j in enumerate(fine[:negatives], 1)]
    return sorted(found)


def made_rows(n, seed=5):
    """Vectors of several lengths around a few centres, with copies."""
    r = np.random.default_rng(seed)
    x = r.normal(size=(6, 12))[r.integers(0, 6, n)] + r.normal(size=(n, 12)) * r.uniform(0.1, 1, (n, 1))
    x[n // 2 : n // 2 + n // 4] = x[0]
    return [(k, int(k * 7 % 4), list(map(float, v))) for k, v in enumerate(x)]


def test_same_as_exhaustive_search(spark, monkeypatch):
    rows = made_rows(700)
    odd = [(700, 1, None), (701, 1, [math.nan] * 12), (702, None, [1.0] * 12), (None, 1, [1.0] * 12), (703, 0, [None] * 12), (704, 2, [math.inf] * 12)]
    table = spark.createDataFrame(rows + odd, SCHEMA)
    expected = exhaustive(rows, range(0, 700, 50))
    assert sorted(map(tuple, mine_negatives(table, table.where("vec_id % 50 = 0")).collect())) == expected and len(expected) > 300
    # Small blocks, and a tree fitted on few rows.
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", 5)
    monkeypatch.setattr(hard_negatives, "SAMPLE", 40)
    assert sorted(map(tuple, mine_negatives(table, table.where("vec_id % 50 = 0")).collect())) == expected


def test_subtrees_are_left_out():
    r = np.random.default_rng(8)
    x = (256 * (6 * r.normal(size=(40, 12))[r.integers(0, 40, 3000)] + r.normal(size=(3000, 12)))).astype(np.int64)
    length = float(np.sqrt((x * x).sum(axis=1).max()))
    tree = hard_negatives.Tree(x[:500], length)
    leaf = np.zeros(len(x), np.int64)
    for node, rows, way, away in tree.descend(x):
        leaf[rows] = node * hard_negatives.WAYS + 1 + way
        for w in np.unique(way):
            tree.low[node, :, w] = np.minimum(tree.low[node, :, w], away[way == w].min(axis=0))
            tree.high[node, :, w] = np.maximum(tree.high[node, :, w], away[way == w].max(axis=0))
    score = x @ x[3]
    low, high = np.array([np.sort(score)[-20]]), np.array([score.max()])
    search = hard_negatives.Search(tree, np.array([3]), np.array([0]), x[3:4], np.array([0]), low, high, 5, True)
    kept = [n for n in np.unique(leaf).tolist() if tree.reached(n, search.away, search.anchor, search.radius(high), search.radius(low))[0]]
    assert set(leaf[(score >= low) & (score <= high)]) <= set(kept)
    assert len(kept) < len(np.unique(leaf)) / 2


def test_few_or_no_rows(spark):
    table = spark.createDataFrame(made_rows(3), SCHEMA)
    assert mine_negatives(table.where("vec_id < 0"), table.where("vec_id < 0")).count() == 0
    assert mine_negatives(table, table.where("vec_id < 0")).count() == 0
    assert mine_negatives(table.where("vec_id = 0"), table.where("vec_id = 0")).count() == 0
    # Short vectors, a label of one row only, and other columns of any name.
    rows = [(0, 0, [1.0]), (1, 0, [1.0, 5.0]), (2, 1, [0.5]), (3, 1, [0.95])]
    table = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as score", "2 as id", "3 as slot")
    assert [tuple(r) for r in mine_negatives(table, table.where("vec_id = 0")).collect()] == [(0, 1, 1, 2, 65536, 32768)]
