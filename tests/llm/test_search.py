"""Benchmark items and inner products against exhaustive searches."""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import functions as F

from glucoscope.llm import contamination, inner_products
from glucoscope.llm.contamination import Pattern, drop_leaked, find_leaks
from glucoscope.llm.inner_products import top_inner_products
from glucoscope.llm.store import stored
from tests.llm.helpers import ODD_TEXTS, documents, prose


def plain_distance(item: str, text: str) -> int:
    row = [0] * (len(text) + 1)
    for i, c in enumerate(item, 1):
        new = [i]
        for j, d in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (c != d)))
        row = new
    return min(row)


def test_distances():
    r = random.Random(3)
    for _ in range(500):
        item, text = ("".join(r.choice("abc") for _ in range(r.randint(a, 20))) for a in (1, 0))
        assert Pattern(item, 0.1).distance(text) == plain_distance(item, text)


def test_leaks(spark):
    items = [prose(k, 30) for k in range(3)]
    edited = items[1].replace(" ", "  ").upper()[:60] + "qq" + items[1][61:]
    docs = documents(spark, [f"{prose(50, 40)}\n{items[0]}. {prose(51, 9)}", edited, prose(52, 90), items[2][: len(items[2]) // 2], *ODD_TEXTS])
    benchmark = spark.createDataFrame([*enumerate(items), (7, items[0]), (8, None), (9, "")], "item_id long, text string")
    assert sorted((r.doc_id, r.item_id) for r in find_leaks(docs, benchmark).collect()) == [(0, 0), (0, 7), (1, 1)]
    assert drop_leaked(docs, benchmark).count() == docs.count() - 2
    assert drop_leaked(docs, benchmark.where("item_id < 0")).count() == docs.count()


def test_short_items_match_whole_words(spark):
    docs = documents(spark, ["So: what is the capital of FRANCE?", "What is the capital of Frances", "what is the capitol of france", "x", "The end", "the ending", None])
    items = [(0, "What is the capital of France"), (1, "the end"), (2, None), (3, "?!"), (4, "The end."), (4, "The end.")]
    found = find_leaks(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, found.collect())) == [(0, 0, 0), (4, 1, 0), (4, 4, 0)]


def test_leaks_equal_those_of_all_pairs(spark, monkeypatch):
    # Small blocks of items against texts of few letters, where near matches abound.
    monkeypatch.setattr(contamination, "BLOCK_CHARS", 200)
    items = [(k, prose(k, 12, "ab")[: 34 + k]) for k in range(12)]
    texts = [prose(100 + k, 25, "ab") + " " + items[k % 12][1].replace("ab", "b", k % 5) for k in range(40)]
    expected = []
    for d, text in enumerate(texts):
        for i, item in items:
            item = contamination.plain(item)
            best = plain_distance(item, f" {text} ")
            expected += [(d, i, best)] if best <= int(len(item) * contamination.ERROR_RATE) else []
    found = find_leaks(documents(spark, texts), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, found.collect())) == expected and len(expected) > 20


def test_copies_of_a_vector_are_spread(spark, monkeypatch):
    sizes = {}

    def counted(df, name):
        sizes[name] = [r["count"] for r in df.groupBy(F.spark_partition_id()).count().collect()]
        return stored(df, name)

    monkeypatch.setattr(inner_products, "stored", counted)
    vectors = spark.createDataFrame([(k, [1.0, 2.0] if k % 2 else [float(k), 1.0]) for k in range(800)], "vec_id long, embedding array<float>")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        top_inner_products(vectors, vectors.where("vec_id = 0"), 3)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sum(sizes["norm-sorted"]) == 800 and max(sizes["norm-sorted"]) < 200


def test_top_inner_products(spark, monkeypatch):
    r = np.random.default_rng(4)
    vectors = [list(map(float, x * s)) for x, s in zip(r.normal(size=(300, 24)), r.uniform(0.1, 3, 300))]
    rows = [(k, v) for k, v in enumerate(vectors)] + [(300, vectors[0]), (301, vectors[0]), (302, None), (303, [math.nan] * 24), (304, [None] * 24), (305, [math.inf] * 24)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = top_inner_products(table, table.where("vec_id % 50 = 0"), 10).collect()
    whole = np.floor(1024 * np.array(vectors + [vectors[0]] * 2, np.float32).astype(float)).astype(np.int64)
    expected = []
    for q in range(0, 302, 50):
        score = whole @ whole[q]
        best = [k for k in np.lexsort((np.arange(302), -score)) if k != q][:10]
        expected += [(q, n, k, score[k]) for n, k in enumerate(best, 1)]
    assert sorted(map(tuple, found)) == expected
    monkeypatch.setattr(inner_products, "QUERY_BLOCK", 3)
    monkeypatch.setattr(inner_products, "FIRST", 5)
    assert sorted(map(tuple, top_inner_products(table, table.where("vec_id % 50 = 0"), 10).collect())) == expected
    assert top_inner_products(table, table.where("vec_id < 0"), 10).count() == 0
    assert top_inner_products(table.where("vec_id < 3"), table.where("vec_id = 0"), 10).count() == 2


def test_large_scores_are_exact(spark):
    rows = [(0, [2.0**21, 1.0]), (1, [2.0**21, 3.0]), (2, [2.0**21, 2.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = top_inner_products(table, table.where("vec_id = 0"), 2).collect()
    assert [(r.vec_id, r.score) for r in found] == [(1, 2**62 + 3 * 2**20), (2, 2**62 + 2 * 2**20)]
