"""Test items that occur in documents, exactly or with a few edits.

Texts are compared by their lower-cased letters and digits with single spaces between.  An
item of length n may differ by ``error_rate * n`` edits, rounded down.  Cut into one piece
more than that budget, at least one piece survives any such set of edits untouched
(pigeonhole), so an Aho-Corasick automaton of all pieces finds every place where an item
can lie.  Myers' bit-parallel algorithm then computes the edit distance there.

A short item leaves too little to tell edits from other words, so it must occur as it is, from
the start of a word to the end of one.

Items are taken in blocks of bounded size against all documents, each of which stays in its
partition; there is no shuffle of texts.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from glucoscope.llm.store import in_blocks, stored_in_turn, table
from glucoscope.llm.texts import as_strings, slices

ERROR_RATE = 0.08
#: Items with fewer letters, digits and spaces between them must match exactly.
SHORT = 30
BLOCK_CHARS = 2_000_000
BETWEEN_WORDS = re.compile(r"[\W_]+")


def plain(text: str) -> str:
    """Lower-cased letters and digits of a text, words separated by one space."""
    return BETWEEN_WORDS.sub(" ", text.lower()).strip()


class Pattern:
    """One item prepared for approximate search."""

    def __init__(self, text: str, error_rate: float):
        self.text, self.budget, self.exact = text, int(len(text) * error_rate), len(text) < SHORT
        self.masks: dict[str, int] = defaultdict(int)
        for i, c in enumerate(text):
            self.masks[c] |= 1 << i

    def pieces(self) -> Iterator[tuple[int, str]]:
        """Start and text of ``budget + 1`` pieces of nearly equal length."""
        if self.exact:
            yield 0, f" {self.text} "  # whole words
            return
        n, k = len(self.text), self.budget + 1
        for i in range(k):
            yield n * i // k, self.text[n * i // k : n * (i + 1) // k]

    def distance(self, text: str) -> int:
        """Fewest edits between the item and any part of ``text`` (Myers 1999)."""
        size = len(self.text)
        full, last = (1 << size) - 1, 1 << size - 1
        up, down, now = full, 0, size
        best, masks = size, self.masks
        for c in text:
            match = masks.get(c, 0)
            level = match | down
            match = ((match & up) + up ^ up) | match
            rise, fall = down | full & ~(match | up), up & match
            if rise & last:
                now += 1
            elif fall & last:
                now -= 1
                best = min(best, now)
            rise, fall = rise << 1 & full, fall << 1 & full
            up, down = fall | full & ~(level | rise), rise & level
        return best


def _search(items: dict[str, list[int]], error_rate: float):
    """Batches of ``doc_id, item_id, distance`` from batches of texts."""
    schema = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("distance", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import ahocorasick

        if not items:
            return
        patterns = [Pattern(t, error_rate) for t in items]
        places: dict[str, list[tuple[int, int]]] = defaultdict(list)
        for k, p in enumerate(patterns):
            for start, piece in p.pieces():
                places[piece].append((k, start + len(piece) - 1))
        finder = ahocorasick.Automaton()
        for piece, where in places.items():
            finder.add_word(piece, where)
        finder.make_automaton()
        ids = list(items.values())
        for part in slices(batches):
            rows = []
            for doc_id, text in zip(part.column("doc_id").to_pylist(), as_strings(part.column("text"))):
                text = f" {plain(text)} "
                starts = defaultdict(set)
                for end, where in finder.iter(text):
                    for k, offset in where:
                        starts[k].add(end - offset)
                for k, found in starts.items():
                    p, best, until, begin = patterns[k], len(patterns[k].text), -1, 0
                    if p.exact:
                        rows += [(doc_id, i, 0) for i in ids[k]]
                        continue
                    # Overlapping places are searched as one.
                    for s in [*sorted(found), None]:
                        a = None if s is None else max(0, s - p.budget)
                        if until >= 0 and (a is None or a > until):
                            best, until = min(best, p.distance(text[begin:until])), -1
                        if a is not None:
                            begin, until = (a if until < 0 else begin), s + len(p.text) + p.budget
                    if best <= p.budget:
                        rows += [(doc_id, i, best) for i in ids[k]]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*rows)], schema=schema)

    return run


def find_leaks(docs: DataFrame, benchmark: DataFrame, error_rate: float = ERROR_RATE) -> DataFrame:
    """``doc_id``, ``item_id`` and ``distance`` for every document that holds an item.

    Items without a letter or digit, empty and null ones among them, match nothing.  Different items with
    equal texts are all reported, a repeated row of ``benchmark`` once; documents with equal
    keys each give their own rows.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").distinct()
    size = items.agg(F.count("*"), F.sum(F.length("text"))).first()
    rows = max(1, int(size[0] * BLOCK_CHARS / max(1, size[1] or 0)))
    out = StructType([StructField(n, LongType()) for n in ("doc_id", "item_id", "distance")])
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def found(blocks: Iterator[pa.Table]) -> Iterator[DataFrame]:
        for part in blocks:
            block: dict[str, list[int]] = defaultdict(list)
            for r in part.to_pylist():
                if text := plain(r["text"] or ""):
                    block[text].append(r["item_id"])
            yield texts.mapInArrow(_search(dict(block), error_rate), out)

    return stored_in_turn(found(in_blocks(items, rows, "benchmark")), "leaks")


def leaked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and its distance."""
    return find_leaks(table(spark, tables_dir, "documents", "doc_id", "text"), table(spark, tables_dir, "benchmark", "item_id", "text"))


def drop_leaked(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that hold a benchmark item."""
    return docs.join(find_leaks(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)
