"""Repeated passages against a window-by-window search."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from glucoscope.llm import repeats
from glucoscope.llm.suffixes import suffix_order
from tests.llm.helpers import ODD_TEXTS, documents, prose


def plain(texts, length=100):
    seen, out = set(), []
    for t in texts:
        b = (t or "").encode()
        gone = np.zeros(len(b) + 1, bool)
        for p in range(len(b) - length + 1):
            w = b[p : p + length]
            gone[p : p + length] |= w in seen
            seen.add(w)
        runs = int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum())
        out.append((len(b), int(gone.sum()), runs, hashlib.sha256(bytes(c for c, g in zip(b, gone) if not g)).hexdigest()))
    return out


def texts():
    r = random.Random(5)
    shared = [prose(k, r.randint(15, 60)) for k in range(8)]
    made = [" ".join(r.choice(shared) if r.random() < 0.5 else prose(r.random(), 20) for _ in range(r.randint(0, 6))) for _ in range(80)]
    return [t and t[:3000] for t in ODD_TEXTS] + ["a" * 99, "a" * 100, "ab" * 200, "x" + "a" * 150] + made + [made[3], made[4] + "z"]


def digests(spark):
    found = repeats.repeat_digests(repeats.with_repeats(documents(spark, texts()))).collect()
    return [tuple(r)[1:] for r in sorted(found)]


def test_equals_the_plain_search(spark):
    assert digests(spark) == plain(texts())


def test_crowded_anchors_give_the_same(spark, monkeypatch):
    monkeypatch.setattr(repeats, "CROWD", 2)
    assert digests(spark) == plain(texts())


def test_suffix_order():
    r = random.Random(3)
    for _ in range(500):
        s = [r.randint(1, r.choice([1, 2, 300, 2_000_000])) for _ in range(r.randint(1, 40))]
        assert suffix_order(np.array(s)).tolist() == sorted(range(len(s)), key=lambda i: s[i:])


def test_cut_texts_stay_text(spark):
    docs = documents(spark, ["日本語" * 50, "x" + "日本語" * 50, None, ""])
    rows = {r.doc_id: r.text for r in repeats.cut_repeats(docs).collect()}
    assert rows[0].startswith("日本語") and len(rows[1]) < 20 and rows[2] is None and rows[3] == ""
    assert repeats.cut_repeats(docs.where("doc_id < 0")).count() == 0


def test_long_texts_and_several_batches_give_the_same(spark, monkeypatch):
    # Texts longer than a piece, which are hashed in pieces, and many small batches in each task.
    monkeypatch.setattr(repeats, "HASHED_BYTES", 700)
    assert digests(spark) == plain(texts())


def test_a_common_passage_sends_few_rows_from_each_task():
    import pyarrow as pa

    passage = prose(1, 60)
    docs = pa.record_batch({"doc_id": list(range(400)), "text": [f"{prose(k + 9, 20)} {passage}" for k in range(400)]})
    batches = [docs.slice(a, 20) for a in range(0, 400, 20)]
    found = pa.Table.from_batches(repeats._hash_stretches(100)(iter(batches))).to_pandas()
    assert found[~found.known].groupby(["anchor", "content"]).size().max() == 1
    assert found.known.sum() >= 399
