"""Language, quality, scoring and page models on held-out texts made up for the tests."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from glucoscope.llm import context_tree, language, pages, quality
from glucoscope.llm.page_layouts import Layouts
from tests.llm.helpers import ODD_TEXTS, documents, prose

LETTERS = {"aa": "abcdeno", "bb": "éèuvwxy", "cc": "rstülmk"}


def test_languages_of_held_out_texts(spark):
    rows = [(k, prose(k, 40, letters), lang) for k in range(30) for lang, letters in LETTERS.items()]
    known = language.learn_filter(spark.createDataFrame([*rows, (0, None, "aa"), (0, "x", None)], "doc_id long, text string, lang string"))
    test = documents(spark, [prose(100 + k, 10, v) for k in range(5) for v in LETTERS.values()] + ODD_TEXTS)
    found = {r.doc_id: r for r in language.with_languages(test, known).collect()}
    assert [found[i].lang_pred for i in range(15)] == [*LETTERS] * 5
    assert all(0 <= r.score <= 1 for r in found.values())
    assert [found[15 + k].lang_pred for k in range(4)] == ["und"] * 4 and len(found) == 15 + len(ODD_TEXTS)
    nothing = language.learn_filter(test.where("doc_id < 0").withColumn("lang", F.lit("aa")))
    assert {r.lang_pred for r in language.with_languages(test, nothing).collect()} == {"und"}


def test_quality_learns_from_every_label(spark):
    # Made-up texts with more and more shouting; a third of them is labelled bad, the labels of some are wrong.
    texts = [" ".join(w.upper() if i % 120 < k else w for i, w in enumerate(prose(k, 60).split())) for k in range(120)]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(k, int((k < 80) != (k % 20 == 7))) for k in range(120)], "doc_id long, quality int")
    bad = labels.where("quality = 0").count()
    scores = [r.score for r in quality.with_scores(docs, quality.learn(docs, labels, 25)).collect()]
    assert sum(s < quality.THRESHOLD for s in scores) == bad


def test_quality_of_held_out_texts(spark):
    good, bad = [prose(k, 60) for k in range(40)], [prose(k, 60).upper().replace(" ", "!! ") for k in range(40)]
    docs = documents(spark, [*good, *bad, *ODD_TEXTS])
    labels = spark.createDataFrame([(k, int(k < 40)) for k in range(80) if k % 4] + [(81, None), (None, 1)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in quality.with_scores(docs, quality.learn(docs, labels)).collect()}
    assert all((scores[k] >= quality.THRESHOLD) == (k < 40) for k in range(0, 80, 4))
    assert all(0 <= s <= 1 for s in scores.values()) and len(scores) == 80 + len(ODD_TEXTS)
    kept = quality.keep_good(docs, labels.where("quality = 1"))
    assert kept.columns == docs.columns and kept.count() == docs.count()
    assert quality.keep_good(docs, labels.where("doc_id < 0")).count() == docs.count()


def test_probabilities_of_next_bytes_add_up():
    texts = [prose(k, 30).encode() for k in range(20)]
    strings, n = context_tree.counted(context_tree.byte_strings(texts)[0], np.ones(sum(map(len, texts)) + len(texts), np.int64))
    tree = context_tree.ContextTree.build({d: context_tree.counted(strings & (1 << 8 * d + 8) - 1, n) for d in range(context_tree.DEPTH + 1)})
    for context in (strings[5] >> 8, strings[900] >> 8, 0x0102030405):
        assert math.isclose((10 ** tree.code((context << 8) + np.arange(256))).sum(), 1, rel_tol=1e-5)
    seen, mixed = tree.score([texts[0], bytes(sorted(texts[0]))])
    assert seen > mixed


def test_scores_and_word_frequencies(spark):
    texts = ODD_TEXTS + [prose(k % 20, 30) for k in range(40)]
    docs = documents(spark, texts)
    rows = {r.doc_id: r for r in context_tree.score_documents(docs.withColumn("score", F.lit(0)), docs.where("doc_id % 3 > 0")).collect()}
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    tokens = [[*re.findall(r"[^\x20\x09-\x0D]+", lower(t)), None] for t in texts]
    count = Counter(w for k, t in enumerate(tokens) if k % 3 for w in t)
    total, distinct = sum(count.values()), len(count)
    for k, t in enumerate(tokens):
        base = sum(math.log10((count[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in t)
        assert math.isclose(rows[k].base_score, base, rel_tol=1e-9)
        assert (rows[k].n_tokens, rows[k].n_known, rows[k].train_tokens) == (len(t), sum(w in count for w in t), total)
        assert rows[k].score < 0
    assert context_tree.score_documents(docs.where("doc_id < 0"), docs.where("doc_id < 0")).count() == 0


def test_scores_use_every_context(spark, monkeypatch):
    texts = [prose(k, 40) for k in range(30)]
    docs = documents(spark, texts)
    raw = [t.encode() for t in texts]
    strings = context_tree.byte_strings(raw[10:])[0]
    tree = context_tree.ContextTree.build({d: context_tree.counted(strings & (1 << 8 * d + 8) - 1, np.ones_like(strings)) for d in range(context_tree.DEPTH + 1)})
    expected = tree.score(raw)
    monkeypatch.setattr(context_tree, "HEAD_STRINGS", 50)
    rows = context_tree.score_documents(docs, docs.where("doc_id >= 10")).collect()
    assert len(rows) == len(texts)
    assert all(math.isclose(r.score, expected[r.doc_id], rel_tol=1e-5) for r in rows)


def test_blocks_hold_whole_subtrees():
    strings = np.unique(context_tree.byte_strings([prose(1, 300).encode()])[0])
    strings = strings[np.argsort(strings >> 8 & 0xFFFFFF, kind="stable")]
    ones = np.ones_like(strings)
    batches = [pa.RecordBatch.from_arrays([pa.array(c[a : a + 40]) for c in (strings, ones, ones)], ["string", "n", "times"]) for a in range(0, len(strings), 40)]
    blocks = [string for string, *_ in context_tree._subtrees(iter(batches), 100)]
    assert len(blocks) > 5 and (np.concatenate(blocks) == strings).all()
    contexts = [set((b >> 8 & 0xFFFFFF).tolist()) for b in blocks]
    assert sum(map(len, contexts)) == len(set().union(*contexts))


def test_main_text_of_pages(spark):
    layouts = Layouts()
    model = pages.train([layouts.page() for _ in range(400)])
    unseen = pages.Forest.of([Layouts(5).page() for _ in range(1)] + [Layouts(k).page() for k in range(20, 220)])
    right = (model.beliefs(unseen)[0] > 0.5) == unseen.mark
    assert right[unseen.leaf].mean() > 0.95
    page = """<html><head><title>x</title><script>var a = "</p>";</script></head><body><nav><ul><li><a href="/">Home</a></li></ul></nav>
      <article><h1>A  title &amp;\n more</h1><p><b>First words, unclosed.<br><p>Second&nbsp;paragraph of the text, a longer one.</article>
      <section class="comments"><p>Nice, I liked reading this.</p></section><footer>&copy; 2020</footer></body></html>"""
    table = spark.createDataFrame([(1, page, "old"), (2, None, None), (3, "", None), (4, "<", None)], "page_id long, html string, text string")
    rows = {r.page_id: r for r in pages.with_main_text(table, model).collect()}
    assert rows[1].text == "A title & more\nFirst words, unclosed.\nSecond paragraph of the text, a longer one."
    assert rows[1].n_chars == len(rows[1].text) and rows[2].text == rows[3].text == "" and len(rows) == 4


def test_optional_tags_and_formulas_keep_their_text():
    def blocks(html):
        return [t for t in pages.Tree(html).text if t is not None]

    assert blocks("<html><head><title>x</title><meta charset=utf-8><p>First.<p>Second.") == ["First.", "Second."]
    assert blocks("<head><title>x</title>\n<template><p>no</p></template>Plain <b>text</b>") == ["Plain text"]
    assert blocks("<article><svg/>One.<p>Two.</p><math/>Three.</article>") == ["One.", "Two.", "Three."]
    formula = "<math><semantics><mrow><mi>a</mi><mo>=</mo><mspace/><mn>2</mn></mrow><annotation>a = 2</annotation></semantics></math>"
    assert blocks(f"<p>Let {formula} hold.</p>") == ["Let a=2 hold."]


def test_odd_markup_is_no_text():
    def blocks(html):
        return [t for t in pages.Tree(html).text if t is not None]

    assert blocks("<p>One <![foo[x]]>two<![]> three<![endif]> four</p>") == ["One two three four"]
    assert blocks("<p>One.<!-- two <p>three") == ["One."]
    assert blocks("<p>One.</p><![if") == ["One."]


def test_deep_pages_keep_their_text():
    model = pages.PageModel(np.eye(1, pages.N_FEATURES)[0], np.zeros((2, 2)))
    for n in (3, 100_000):
        assert model.extract(["<div>" * n + "Deep." + "</div>" * n + "<p>After."]) == ["Deep.\nAfter."]


def test_beliefs_equal_sums_over_all_labellings():
    r = np.random.default_rng(3)
    f = pages.Forest.of(["<div class=nav><p>a<p>b, c</div><article><h1>d</h1>e.</article>", "<p>x"])
    model = pages.PageModel(r.normal(size=pages.N_FEATURES), r.normal(size=(2, 2)))
    child = np.flatnonzero(f.parent >= 0)
    weight = np.zeros(len(f.parent))
    for labels in np.ndindex(*[2] * len(f.parent)):
        labels = np.array(labels)
        weight += labels * math.exp(labels @ (f.features @ model.own) + model.pair[labels[f.parent[child]], labels[child]].sum())
    total = sum(math.exp(np.array(v) @ (f.features @ model.own) + model.pair[np.array(v)[f.parent[child]], np.array(v)[child]].sum()) for v in np.ndindex(*[2] * len(f.parent)))
    assert np.allclose(weight / total, model.beliefs(f)[0])


def test_pages_from_an_empty_table(spark):
    model = pages.PageModel(np.zeros(pages.N_FEATURES), np.zeros((2, 2)))
    assert pages.with_main_text(spark.createDataFrame([], "page_id long, html string"), model).count() == 0
