"""Counts of the quality rules against plain ones, and the boosted trees."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa

from glucoscope.llm import quality_rules, texts
from glucoscope.llm.quality_rules import COUNTS, FEATURES, boost, judge, learn, measure
from tests.llm.helpers import ODD_TEXTS, documents, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    words = WORD.findall(text or "")
    runs = Counter(zip(words, words[1:], words[2:]))
    inside = {i + k for i, run in enumerate(zip(words, words[1:], words[2:])) if runs[run] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(inside)]


def made_texts():
    """Texts made up for the test: prose, symbols, repeated lines and words."""
    good = [prose(k, 55 + k % 20) for k in range(80)]
    bad = [" ".join(w + "###" for w in prose(k, 60).split()) for k in range(100, 140)] + ["\n".join([prose(k, 6)] * 12) for k in range(200, 240)]
    return good, bad


def test_counts(monkeypatch):
    good, bad = made_texts()
    every = [*ODD_TEXTS, *good[:9], *bad[::9], "a b c a b c", "a a a a", "a b\n a b\na b\r\na b\n\n \n", "x\ty\x0bz\x0c* <b>|"]
    expected = [plain_counts(t) for t in every]
    assert measure(pa.array(every))[0].tolist() == expected
    # The same if long texts are read in small pieces.
    monkeypatch.setattr(quality_rules, "pieces", lambda text, end: texts.pieces(text, end, 7))
    assert measure(pa.array(every))[0].tolist() == expected


def test_trees_are_monotonic():
    r = np.random.default_rng(1)
    x = r.uniform(size=(3000, 3))
    good = r.uniform(size=3000) < np.where(x[:, 0] > 0.5, 0.2, 0.8) * np.where(x[:, 1] > 0.7, 0.5, 1) + 0.1 * np.sin(20 * x[:, 0])
    trees = boost(x, good, np.array([-1, -1, 0]))
    assert ((trees.score(x) > 0.5) == good).mean() > 0.7
    for f in (0, 1):
        at = np.repeat(r.uniform(size=(50, 3)), 101, axis=0)
        at[:, f] = np.tile(np.linspace(0, 1, 101), 50)
        assert (np.diff(trees.score(at).reshape(50, 101), axis=1) <= 1e-12).all()
    assert (boost(x[:9], good[:9] | True, np.zeros(3)).score(x) > 0.5).all()
    assert (boost(x[:0], good[:0], np.zeros(3)).score(x) == 0.5).all()


def test_verdicts(spark):
    good, bad = made_texts()
    docs = documents(spark, good + bad + ODD_TEXTS).selectExpr("*", "0 as score", "0 as n_words", "0 as quality")
    labels = spark.createDataFrame([(k, int(k < 80)) for k in range(160) if k % 3] + [(0, None), (None, 1), (999, 1)], "doc_id long, quality int")
    trees = learn(docs, labels)
    found = {r.doc_id: r for r in judge(docs, trees).collect()}
    assert len(found) == docs.count() and set(found[0].asDict()) == {"doc_id", *COUNTS, "score", "base_failed", "kept"}
    assert all(found[k].kept for k in range(80)) and not any(found[k].kept for k in range(80, 160))
    assert [found[k].base_failed for k in (0, 80, 120, 160, 168)] == [False, False, True, True, True]
    assert (learn(docs, labels.limit(0)).score(np.zeros((1, len(FEATURES)))) == 0.5).all()
    assert judge(docs.where("doc_id < 0"), trees).count() == 0
