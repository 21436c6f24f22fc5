"""The jobs on whole tables and the corpus pipeline, on small tables of texts made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import pytest

import corpus_pipeline
from glucoscope.llm import (
    contamination,
    context_tree,
    inner_products,
    language,
    lexical,
    pages,
    piece_counts,
    quality,
    quality_rules,
    repeats,
    simhash,
    word_bpe,
)
from tests.llm.helpers import ODD_TEXTS, prose
from tests.llm.test_repeats import plain

GOOD = [prose(k, 80 + k % 30) for k in range(90)]
BAD = [prose(k, 60).upper().replace(" ", "!! ") for k in range(200, 240)]
ITEM = prose(900, 40)
SHARED = prose(901, 60)
#: Good texts with one small change, with a benchmark item, and with a passage that they share.
CHANGED = GOOD[3][:-4] + "zzzz"
SPECIAL = [GOOD[2], CHANGED, f"{prose(902, 60)} {ITEM} {prose(903, 30)}", f"{prose(904, 90)} {SHARED}", f"{prose(905, 90)} {SHARED}"]
TEXTS = GOOD + BAD + SPECIAL + ODD_TEXTS
FIRST_SPECIAL = len(GOOD) + len(BAD)


def crc(key: int, folds: int) -> int:
    return zlib.crc32(str(key).encode()) % folds


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    lang = lambda k: "aa" if k % 2 else None
    docs = [(k, t, lang(k), "made", -1, 0.5) for k, t in enumerate(TEXTS)]
    r = random.Random(1)
    made = {
        "documents": (docs, "doc_id long, text string, lang string, source string, repeats int, score double"),
        "labels": ([(k, int(k < len(GOOD)), 0) for k in range(FIRST_SPECIAL)], "doc_id long, quality int, toxic int"),
        "benchmark": ([(5, ITEM), (6, None)], "item_id long, text string"),
        "embeddings": ([(k, [r.gauss(0, 1) for _ in range(8)], k % 3) for k in range(250)], "vec_id long, embedding array<float>, label int"),
        "pages": ([(1, "u", "<nav><a href=x>Home</a></nav><article><p>A longer paragraph of the article, with words.</p></article>"), (2, None, None)], "page_id long, url string, html string"),
    }
    for name, (rows, schema) in made.items():
        spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder


def by_doc(df, *columns):
    assert df.columns[: len(columns)] == list(columns)
    rows = {r.doc_id: r for r in df.collect()}
    assert sorted(rows) == list(range(len(TEXTS)))
    return [rows[k] for k in range(len(TEXTS))]


def test_scores(spark, tables):
    rows = by_doc(context_tree.document_scores(spark, tables), "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
    assert all(r.held_out == (crc(r.doc_id, 5) == 1) and r.score < 0 and r.base_score < 0 for r in rows)
    assert rows[0].train_tokens == sum(r.n_tokens for r in rows if not r.held_out)


def test_languages(spark, tables):
    rows = by_doc(language.document_languages(spark, tables), "doc_id", "held_out", "lang_pred", "score")
    assert all(r.held_out == (crc(r.doc_id, 3) == 1) and 0 <= r.score <= 1 for r in rows)
    assert {r.lang_pred for r in rows[: len(GOOD)]} == {"aa"} and rows[FIRST_SPECIAL + len(SPECIAL)].lang_pred == "und"


def test_near_groups(spark, tables):
    rows = by_doc(simhash.document_groups(spark, tables), "doc_id", "fingerprint", "component_id")
    assert all(len(r.fingerprint) == 16 and int(r.fingerprint, 16) >= 0 and r.fingerprint == r.fingerprint.lower() for r in rows)
    assert rows[FIRST_SPECIAL].component_id == 2 and rows[FIRST_SPECIAL].fingerprint == rows[2].fingerprint and rows[5].component_id == 5


def test_leaks_and_search(spark, tables):
    leaked = contamination.leaked_documents(spark, tables).collect()
    assert [(r.doc_id, r.item_id, r.distance) for r in leaked] == [(FIRST_SPECIAL + 2, 5, 0)]
    ranked = sorted(lexical.benchmark_documents(spark, tables).collect(), key=lambda r: r["rank"])
    assert [r["rank"] for r in ranked] == list(range(1, len(ranked) + 1)) and ranked[0].doc_id == FIRST_SPECIAL + 2


def test_tokens(spark, tables):
    import sentencepiece
    import tokenizers

    folder = os.environ["TOKENIZER_DIR"]
    pieces = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    for r, text in zip(by_doc(piece_counts.document_token_counts(spark, tables), "doc_id", "n_bytes", "n_tokens", "over_limit"), TEXTS):
        n = len(pieces.encode(text or ""))
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len((text or "").encode()), n, n > 4096)
    words = tokenizers.Tokenizer.from_file(f"{folder}/word_bpe_49k.json")
    digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
    for r, text in zip(by_doc(word_bpe.document_round_trips(spark, tables), "doc_id", "n_tokens", "ids_sha256", "decoded_sha256"), TEXTS):
        ids = words.encode(text or "", add_special_tokens=False).ids
        assert tuple(r)[1:] == (len(ids), digest(" ".join(map(str, ids))), digest(words.decode(ids, skip_special_tokens=False)))


def test_quality(spark, tables):
    rows = by_doc(quality.document_quality(spark, tables), "doc_id", "held_out", "score", "predicted")
    assert all(r.held_out == (crc(r.doc_id, 5) == 0) and 0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows)
    assert all(r.predicted == (r.doc_id < len(GOOD)) for r in rows[:FIRST_SPECIAL])
    rows = by_doc(quality_rules.document_rules(spark, tables), "doc_id", *quality_rules.COUNTS)
    assert all(r.kept == (r.doc_id < len(GOOD)) for r in rows[:FIRST_SPECIAL])


def test_repeats(spark, tables):
    rows = by_doc(repeats.document_repeats(spark, tables), "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")
    assert [tuple(r)[1:] for r in rows] == plain(TEXTS)


def test_vectors_and_pages(spark, tables):
    found = inner_products.nearest_embeddings(spark, tables)
    assert found.columns == ["query_id", "rank", "vec_id", "score"] and found.count() == 3 * 10
    rows = {r.page_id: r for r in pages.page_texts(spark, tables).collect()}
    assert rows[1].text == "A longer paragraph of the article, with words." and rows[1].n_chars == len(rows[1].text)
    assert (rows[2].url, rows[2].text, rows[2].n_chars) == (None, "", 0)


def test_pipeline(spark, tables):
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, tables).collect()}
    # Bad texts, later near copies and the leaked item go.
    assert not set(range(len(GOOD), FIRST_SPECIAL + 3)) & set(found) and set(range(len(GOOD))) <= set(found)
    assert SHARED in found[FIRST_SPECIAL + 3].decoded.replace(" ,", ",") or found[FIRST_SPECIAL + 3].n_tokens > found[FIRST_SPECIAL + 4].n_tokens
    # Columns that share a helper's name stay as they were.
    assert {(r.repeats, r.score) for r in found.values()} == {(-1, 0.5)}
