"""Ranked lexical search against scores computed one document at a time."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from glucoscope.llm import lexical
from glucoscope.llm.lexical import rank_documents
from tests.llm.helpers import ODD_TEXTS, documents, prose

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def one_by_one(docs, items, k=20):
    terms = [(d, TERM.findall((t or "").translate(LOWER))) for d, t in docs]
    counts = [(d, len(t), Counter(t)) for d, t in terms]
    n_docs, n_all = sum(n > 0 for _, n, _ in counts), sum(n for _, n, _ in counts)
    held = Counter(w for _, _, c in counts for w in c)
    found = []
    for i, text in items:
        ranked = []
        for d, n, c in counts:
            m = 100 - 25 + (25 * n * n_docs) // max(1, n_all)
            weights = ((math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[w] + 1))), c[w]) for w in TERM.findall((text or "").translate(LOWER)))
            ranked.append((-sum(w * ((10**9 * tf) // (1000 * tf + 12 * m)) for w, tf in weights), d))
        found += [(i, r, d, -s) for r, (s, d) in enumerate(sorted(x for x in ranked if x[0] < 0)[:k], 1)]
    return found


def test_same_as_one_by_one(spark, monkeypatch):
    r = random.Random(2)
    words = prose(1, 60).split()
    texts = [" ".join(r.choices(words, weights=range(1, 61), k=r.choice([0, 3, 40, 400]))) + r.choice(["", "?", "\nÉté"]) for _ in range(400)]
    docs = list(enumerate(texts + ODD_TEXTS + texts[:30]))
    items = [(k, " ".join(r.choices(words, k=r.choice([1, 5, 40])))) for k in range(12)] + [(12, None), (13, "?!"), (14, "THE End"), (15, "zzz unknown")]
    expected = one_by_one(docs, items)
    table, asked = documents(spark, [t for _, t in docs]), spark.createDataFrame(items, "item_id long, text string")
    assert sorted(map(tuple, rank_documents(table, asked).collect())) == expected
    # Several blocks of items, no first documents, and a repeated item.
    monkeypatch.setattr(lexical, "ITEM_BLOCK", 6)
    monkeypatch.setattr(lexical, "FIRST", 0)
    assert sorted(map(tuple, rank_documents(table, asked.union(asked.limit(2))).collect())) == expected


def test_few_or_no_rows(spark):
    docs = documents(spark, ["a b", "a", "b c"]).selectExpr("*", "1 as terms", "2 as item_id", "3 as score")
    items = spark.createDataFrame([(None, "A"), (1, "c"), (1, "b")], "item_id long, text string")
    found = rank_documents(docs, items).select("item_id", "rank", "doc_id").collect()
    assert sorted(map(tuple, found), key=str) == [(1, 1, 0), (1, 1, 2), (1, 2, 2), (None, 1, 1), (None, 2, 0)]
    assert rank_documents(docs.where("doc_id < 0"), items).count() == 0
    assert rank_documents(docs, items.where("item_id = 0")).count() == 0
