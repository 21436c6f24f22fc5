"""Token counts and encodings equal those of the vocabulary files' own libraries."""

from __future__ import annotations

import hashlib
import os
import random

import sentencepiece
from tokenizers import Tokenizer

from glucoscope.llm.piece_counts import count_tokens
from glucoscope.llm.word_bpe import encode_texts
from tests.llm.helpers import ODD_TEXTS, documents, prose

PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def texts() -> list[str | None]:
    r = random.Random(1)
    noise = ["".join(r.choice(" \n\tabthe'sÉ日.,<>_019क्षि▁Σ|") for _ in range(r.randint(1, 40))) for _ in range(400)]
    return ODD_TEXTS + noise + [prose(k, 60) for k in range(20)] + ["again", "again"]


def test_counts_equal_the_library(spark):
    model = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    rows = count_tokens(documents(spark, texts()), PIECES).collect()
    assert [(r.doc_id, r.n_tokens) for r in rows if r.n_tokens != len(model.encode(r.text or ""))] == []
    assert len(rows) == len(texts())


def test_round_trips_equal_the_library(spark):
    library = Tokenizer.from_file(WORDS)
    rows = encode_texts(documents(spark, texts()), WORDS).collect()
    assert len(rows) == len(texts())
    for r in rows:
        ids = library.encode(r.text or "", add_special_tokens=False).ids
        assert (r.n_tokens, r.ids) == (len(ids), " ".join(map(str, ids))), r.text
        assert r.decoded == library.decode(ids, skip_special_tokens=False)


def test_clashing_columns_and_empty_tables(spark):
    clash = spark.createDataFrame([(1, "some text", "old", 7)], "doc_id long, text string, ids string, n_tokens int")
    row = encode_texts(clash, WORDS, digest=True).first()
    assert row.ids == "old" and row.n_tokens == 2 and len(row.ids_sha256) == len(hashlib.sha256().hexdigest())
    assert count_tokens(clash, PIECES).columns == ["doc_id", "text", "ids", "n_tokens"]
    assert count_tokens(clash.where("doc_id > 1"), PIECES).count() == encode_texts(clash.where("doc_id > 1"), WORDS).count() == 0
