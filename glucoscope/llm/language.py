"""Language identification with Bloom filters that answer for all languages at once.

Texts are read as overlapping n-grams of bytes, small letters and other characters as they
are, everything else as a space.  A language holds an n-gram whose rate there is at least
``contrast`` times its highest rate in any language and not below ``least_rate``, which
bounds the n-grams of a language to ``1 / least_rate``.

The filter has one row of language bits for each slot.  An n-gram sets its languages' bits
in ``HASHES`` slots, and the rows of its slots, combined by AND, give every language that
holds it.  A text's language is the one with the most n-grams, counted bit by bit and
corrected for the share that the filter reports by chance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from glucoscope.llm.store import fold, stored, table
from glucoscope.llm.texts import slices

GRAM = 4
SLOTS = 1 << 21
HASHES = 3
UNKNOWN = "und"
MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)

LETTERS = np.full(256, 32, np.uint8)
LETTERS[97:123] = LETTERS[65:91] = np.arange(97, 123)
LETTERS[128:] = np.arange(128, 256)


def grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """N-grams of every text, a space before and after it, and the row each belongs to."""
    parts = [t or b"" for t in texts.cast(pa.large_binary()).to_pylist()]
    data = LETTERS[np.frombuffer(b" " + b"  ".join(parts) + b" ", np.uint8)].astype(np.uint32)
    row = np.repeat(np.arange(len(parts)), [len(t) + 2 for t in parts])
    count = max(0, len(data) - GRAM + 1)
    packed = np.zeros(count, np.uint32)
    for k in range(GRAM):
        packed = packed << np.uint32(8) | data[k : k + count]
    blank = data == 32
    # Leave out n-grams that cross texts or hold two spaces in a row.
    gaps = np.concatenate([[0], np.cumsum(blank[1:] & blank[:-1])])
    keep = (row[:count] == row[GRAM - 1 :]) & (gaps[GRAM - 1 :] == gaps[:count]) if count else np.zeros(0, bool)
    return packed[keep], row[:count][keep]


def slots_of(packed: np.ndarray, slots: int) -> list[np.ndarray]:
    """The slots of every n-gram; ``slots`` is a power of two."""
    shift = np.uint64(64 - slots.bit_length() + 1)
    return [((packed.astype(np.uint64) + np.uint64(1)) * m >> shift).astype(np.int64) for m in MULTIPLIERS[:HASHES]]


@dataclass
class LanguageFilter:
    """Language bits of every slot; ``languages``, the commonest first, are in the order of the bits."""

    languages: list[str]
    bits: np.ndarray

    def __post_init__(self):
        full = np.unpackbits(self.bits, axis=1, bitorder="little")[:, : len(self.languages)]
        self.chance = full.mean(axis=0) ** HASHES

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """Language of every text and its share of all languages' n-grams."""
        n = len(texts)
        letters = [any(map(str.isalpha, t or "")) for t in texts.to_pylist()]
        if not self.languages:
            return [UNKNOWN] * n, np.zeros(n)
        packed, row = grams(texts)
        first, *rest = slots_of(packed, len(self.bits))
        held = self.bits[first]
        for slot in rest:
            held &= self.bits[slot]
        total = np.bincount(row, minlength=n)
        hits = np.stack([np.bincount(row, held[:, k // 8] >> k % 8 & 1, n) for k in range(len(self.languages))], axis=1)
        true = np.clip((hits - total[:, None] * self.chance) / np.maximum(1 - self.chance, 1e-9), 0, None)
        best = true.argmax(axis=1)
        share = true[np.arange(n), best] / np.maximum(true.sum(axis=1), 1e-9)
        names = [self.languages[b] if ok else UNKNOWN for b, ok in zip(best.tolist(), letters)]
        return names, np.where(letters, np.clip(share, 0, 1), 0.0)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """N-gram counts by language within a task."""
    names, code, keys, counts = [], {}, np.zeros(0, np.uint64), np.zeros(0, np.int64)
    for part in slices(batches):
        own = np.array([code.setdefault(x, len(code)) for x in part.column("lang").to_pylist()], np.uint64)
        names = list(code)
        packed, row = grams(part.column("text"))
        new = np.sort(own[row] << np.uint64(32) | packed)
        first = np.flatnonzero(np.concatenate([[True], new[1:] != new[:-1]])) if len(new) else np.zeros(0, np.int64)
        keys = np.concatenate([keys, new[first]])
        counts = np.concatenate([counts, np.diff(np.append(first, len(new)))])
        keys, back = np.unique(keys, return_inverse=True)
        counts = np.bincount(back, counts, len(keys)).astype(np.int64)
    for a in range(0, len(keys), 100_000):
        k = keys[a : a + 100_000]
        lang = pa.array([names[i] for i in (k >> np.uint64(32)).tolist()], pa.string())
        gram = pa.array((k & np.uint64(0xFFFFFFFF)).astype(np.int64))
        yield pa.RecordBatch.from_arrays([lang, gram, pa.array(counts[a : a + 100_000])], ["lang", "gram", "n"])


def _to_slots(slots: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            for slot in slots_of(part.column("gram").to_numpy().astype(np.uint64), slots):
                yield pa.RecordBatch.from_arrays([part.column("lang"), pa.array(slot)], ["lang", "slot"])

    return run


def learn_filter(texts: DataFrame, contrast: float = 0.4, least_rate: float = 1e-6, slots: int = SLOTS) -> LanguageFilter:
    """Build the filter from ``text`` and ``lang``; rows without either are left out.

    The counts are summed on the cluster; what reaches the driver is the filter itself, at
    most one row for each slot.
    """
    known = texts.select("text", "lang").where("text is not null and lang is not null")
    counts = stored(known.mapInArrow(_count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")), "language-grams")
    rates = counts.join(F.broadcast(counts.groupBy("lang").agg(F.sum("n").alias("total"))), "lang").withColumn("rate", F.col("n") / F.col("total"))
    held = rates.withColumn("top", F.max("rate").over(Window.partitionBy("gram"))).where(
        (F.col("rate") >= contrast * F.col("top")) & (F.col("rate") >= least_rate)
    )
    by_slot = held.select("lang", "gram").mapInArrow(_to_slots(slots), "lang string, slot long").groupBy("slot").agg(F.collect_set("lang").alias("langs"))
    totals = counts.groupBy("lang").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "lang")
    languages = [r["lang"] for r in totals.toLocalIterator()]
    rows = by_slot.toArrow()
    bit = {name: k for k, name in enumerate(languages)}
    bits = np.zeros((slots, max(1, (len(languages) + 7) // 8)), np.uint8)
    langs = rows.column("langs").combine_chunks()
    at = np.repeat(rows.column("slot").to_numpy(), langs.value_lengths().to_numpy(zero_copy_only=False))
    k = np.array([bit[x] for x in langs.flatten().to_pylist()], np.int64)
    np.bitwise_or.at(bits, (at, k // 8), (1 << k % 8).astype(np.uint8))
    return LanguageFilter(languages, bits)


def with_languages(texts: DataFrame, known: LanguageFilter, text: str = "text") -> DataFrame:
    """Every row with ``lang_pred`` and ``score``, replacing columns of these names.

    A null text and one without letters are ``und`` with score 0.  A text none of whose
    n-grams is known gets the language with the most training text, with score 0.
    """
    added = [StructField("lang_pred", StringType()), StructField("score", DoubleType())]
    kept = [f for f in texts.schema if f.name not in ("lang_pred", "score")]
    shared = texts.sparkSession.sparkContext.broadcast(known)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text):
            names, score = shared.value.predict(part.column(text))
            yield pa.RecordBatch.from_arrays(
                [part.column(f.name) for f in kept] + [pa.array(names, pa.string()), pa.array(score)],
                [f.name for f in kept + added],
            )

    return texts.mapInArrow(run, StructType(kept + added))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learnt from the labelled ones outside the held-out third."""
    docs = table(spark, tables_dir, "documents", "doc_id", "text", "lang")
    known = learn_filter(docs.where(fold("doc_id", 3) != 1))
    return with_languages(docs.select("doc_id", "text"), known).select(
        "doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score"
    )
