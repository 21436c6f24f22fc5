"""Fingerprints against a plain computation, groups against all pairs."""

from __future__ import annotations

import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from glucoscope.llm.simhash import drop_near_copies, near_groups, near_links, with_fingerprints
from tests.llm.helpers import ODD_TEXTS, documents, prose


def plain_fingerprint(text: str | None) -> int:
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").translate({c: " " for c in (*range(9, 14),)}).split(" ")
    words = [w for w in words if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(values: np.ndarray, ids: np.ndarray, bits: int) -> list[int]:
    near = np.bitwise_count(values[:, None] ^ values[None]) <= bits
    label = ids.copy()
    while (new := np.where(near, label[None], ids.max() + 1).min(axis=1)).tolist() != label.tolist():
        label = new
    return label.tolist()


def test_fingerprints(spark):
    rows = with_fingerprints(documents(spark, ODD_TEXTS + [prose(k, 50) for k in range(20)])).collect()
    texts = ODD_TEXTS + [prose(k, 50) for k in range(20)]
    assert all(r.fingerprint % (1 << 64) == plain_fingerprint(texts[r.doc_id]) for r in rows)


def test_groups_equal_all_pairs(spark):
    r = random.Random(2)
    seeds = [r.getrandbits(64) for _ in range(30)]
    values = np.array([0, 0] + [s ^ sum(1 << b for b in r.sample(range(64), r.randint(0, 4))) for s in seeds for _ in range(12)], np.uint64)
    ids = np.arange(len(values)) + 5
    df = spark.createDataFrame(list(zip(ids.tolist(), values.view(np.int64).tolist())), "doc_id long, fingerprint long")
    got = {x.doc_id: x.component_id for x in near_groups(df, "doc_id").collect()}
    assert [got[i] for i in ids.tolist()] == components(values, ids, 3)


def test_long_lists_are_split_without_losing_links(spark):
    # Every value differs from the next in one bit, so all of them are one group.
    values, x = [], 0
    for k in range(200):
        x ^= 1 << k % 20
        values.append(x)
    df = spark.createDataFrame([(v,) for v in sorted(set(values))], "fingerprint long")
    links = {frozenset(r) for r in near_links(df, 1, block=16).collect()}
    reached, todo = {values[0]}, [values[0]]
    while todo:
        at = todo.pop()
        new = {b for link in links if at in link for b in link} - reached
        reached |= new
        todo += new
    assert reached == set(values)


def test_one_of_each_group_stays(spark):
    texts = [prose(1, 80), prose(2, 80), prose(1, 80), None, "", prose(3, 80)]
    docs = documents(spark, texts).withColumn("fingerprint", F.lit("own"))
    kept = drop_near_copies(docs)
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 3, 5] and kept.columns == docs.columns
    assert drop_near_copies(docs.where("doc_id < 0")).count() == 0
