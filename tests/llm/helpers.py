"""Texts made up for the tests, and small tables of them."""

from __future__ import annotations

import random

#: Null, empty, white space, other scripts, special strings and very long texts.
ODD_TEXTS = [
    None, "", " ", "\n\n", "a", "A.", "  two  spaces ", "Ünïcode ÄÖ ß", "日本語のテキスト", "😀 😀", "a\x00b\x1cc", "<s> </s> <|endoftext|>x",
    "the end " * 4000, "x" * 30_000, "don't I'LL 123 ½", "İstanbul ΑΣ", "▁a▁▁b", "é é",
]


def prose(seed: int, words: int, letters: str = "abcdeéinorst") -> str:
    """Invented words."""
    r = random.Random(seed)
    return " ".join("".join(r.choice(letters) for _ in range(r.randint(2, 8))) for _ in range(words))


def documents(spark, texts, start: int = 0):
    """A table ``doc_id, text`` over several partitions."""
    return spark.createDataFrame([(start + i, t) for i, t in enumerate(texts)], "doc_id long, text string").repartition(3)
