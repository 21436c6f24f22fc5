"""Ranked lexical search, one term at a time with a limited number of accumulators.

The documents are read once for an index of the terms that the items use.  Every task then
ranks its own documents for all items: the rarest term of an item comes first and gives each
document that holds it an accumulator.  As soon as the terms still to come cannot lift a new
document to the k-th best partial score, no accumulator is created any more, and the existing
ones alone are brought to their exact scores.  The best k of each task meet in one last ranking.

Items go to the tasks in blocks of bounded size, each block against all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from glucoscope.llm.store import in_blocks, stored, stored_in_turn, table
from glucoscope.llm.texts import as_bytes, pieces, slices

ITEM_BLOCK = 5_000
#: Documents that are ranked before all others, so that every task starts with a bound.
FIRST = 2_000

#: A-Z become a-z; every ASCII character that is neither letter nor digit becomes a space.
FOLDED = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


def term_lists(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a UTF-8 text in order, in lists of bounded size."""
    return (part.split() for part in pieces(text.translate(FOLDED), b" "))


def term_counts(texts: pa.Array, vocabulary: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Number of terms of each text; then text, term and count of each term of the vocabulary in it."""
    data, at = as_bytes(texts)
    raw, found = data.tobytes(), [np.zeros(0, np.int64)]
    sizes = np.zeros(len(texts), np.int64)
    for i, (a, b) in enumerate(zip(at[:-1].tolist(), at[1:].tolist())):
        for words in term_lists(raw[a:b]):
            found.append(np.fromiter(map(vocabulary.get, words, repeat(-1)), np.int64, len(words)))
            sizes[i] += len(words)
    term = np.concatenate(found)
    place = (np.repeat(np.arange(len(texts)), sizes) * len(vocabulary) + term)[term >= 0]
    place, count = np.unique(place, return_counts=True)
    return sizes, place // max(1, len(vocabulary)), place % max(1, len(vocabulary)), count


def index_terms(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``doc_id``, the number of its ``terms`` and, as arrays, its terms of the vocabulary and their counts."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            sizes, row, term, count = term_counts(part.column("text"), shared.value)
            ends = pa.array(np.searchsorted(row, np.arange(len(sizes) + 1)), pa.int32())
            lists = (pa.ListArray.from_arrays(ends, pa.array(x, pa.int32())) for x in (term, count))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(sizes), *lists], ["doc_id", "terms", "term", "count"])

    return docs.mapInArrow(run, "doc_id long, terms long, term array<int>, count array<int>")


@dataclass
class Items:
    """Terms of every item, rarest first, with their weight times their number in the item."""

    terms: list[np.ndarray]
    weights: list[np.ndarray]
    docs: int
    all_terms: int
    size: int

    @classmethod
    def weigh(cls, texts: list[str | None], vocabulary: dict[bytes, int], held: np.ndarray, docs: int, all_terms: int) -> Items:
        """``held``: how many of the ``docs`` documents hold each term; ``all_terms``: the length of all documents."""
        weight = np.floor(1000 * np.log((2 * docs + 2) / (2 * held + 1))).astype(np.int64)
        terms, weights = [], []
        for text in texts:
            codes = [vocabulary[w] for words in term_lists((text or "").encode()) for w in words]
            term, count = np.unique(np.array(codes, np.int64), return_counts=True)
            order = np.argsort(held[term], kind="stable")
            terms.append(term[order])
            weights.append((weight[term] * count)[order])
        return cls(terms, weights, docs, all_terms, len(vocabulary))


class Postings:
    """The documents of one batch of the index by term, with each term's share of a score."""

    def __init__(self, part: pa.RecordBatch, items: Items):
        self.ids = part.column("doc_id").to_numpy()
        length = part.column("terms").to_numpy()
        norm = 100 - 25 + (25 * length * items.docs) // max(1, items.all_terms)
        doc = np.repeat(np.arange(len(self.ids)), np.asarray(part.column("term").value_lengths()))
        term, count = (part.column(c).flatten().to_numpy().astype(np.int64) for c in ("term", "count"))
        order = np.argsort(term, kind="stable")
        self.doc, term, count = doc[order], term[order], count[order]
        self.share = (1_000_000_000 * count) // (1000 * count + 12 * norm[self.doc])
        self.start = np.searchsorted(term, np.arange(items.size + 1))
        self.most = np.zeros(items.size, np.int64)
        np.maximum.at(self.most, term, self.share)

    def best(self, terms: np.ndarray, weights: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows and scores of documents for one item: the best ``k`` with a score of ``least`` or more are among them."""
        reach = weights * self.most[terms]
        to_come = np.append(np.cumsum(reach[::-1])[::-1], 0)
        score, alive = np.zeros(len(self.ids), np.int64), None
        for n, (term, weight) in enumerate(zip(terms.tolist(), weights.tolist())):
            # While more is to come than was seen, a document without an accumulator can still win.
            if alive is None and (to_come[n] < least or 2 * to_come[n] < to_come[0]):
                bar = max(least, int(np.partition(score, -k)[-k]) if len(score) > k else 0)
                if to_come[n] < bar:
                    alive = np.flatnonzero((score > 0) & (score + to_come[n] >= bar))
            a, b = self.start[term], self.start[term + 1]
            if alive is None:
                score[self.doc[a:b]] += weight * self.share[a:b]
            elif not len(alive):
                break
            elif a < b:
                place = np.minimum(np.searchsorted(self.doc[a:b], alive), b - a - 1) + a
                score[alive] += np.where(self.doc[place] == alive, weight * self.share[place], 0)
        rows = np.flatnonzero(score) if alive is None else alive
        rows = rows[score[rows] >= max(1, least)]
        return rows, score[rows]


class Ranking:
    """The ``k`` best documents of every item so far; ``least`` holds scores that each must reach."""

    def __init__(self, items: Items, k: int, least: np.ndarray | None = None):
        self.items, self.k = items, k
        self.least = np.ones(len(items.terms), np.int64) if least is None else least.copy()
        self.ids = [np.zeros(0, np.int64)] * len(items.terms)
        self.scores = list(self.ids)

    def see(self, part: pa.RecordBatch) -> None:
        """Take in a batch of the index."""
        postings = Postings(part, self.items)
        for i, (terms, weights) in enumerate(zip(self.items.terms, self.items.weights)):
            rows, score = postings.best(terms, weights, self.k, int(self.least[i]))
            if len(rows):
                ids, score = np.append(self.ids[i], postings.ids[rows]), np.append(self.scores[i], score)
                order = np.lexsort((ids, -score))[: self.k]
                self.ids[i], self.scores[i] = ids[order], score[order]
                if len(order) == self.k:
                    self.least[i] = self.scores[i][-1]


def _ranked(docs: DataFrame, block: pa.Table, k: int) -> Iterator[DataFrame]:
    """The ``k`` best documents for each item of the block."""
    ids, texts = (block.column(c).to_pylist() for c in ("item_id", "text"))
    vocabulary = {w: n for n, w in enumerate(sorted({w for t in texts for words in term_lists((t or "").encode()) for w in words}))}
    index = stored(index_terms(docs, vocabulary), "terms")
    whole = index.agg(F.count_if(F.col("terms") > 0), F.coalesce(F.sum("terms"), F.lit(0))).first()
    counted = index.select(F.explode("term").alias("term")).groupBy("term").count().toArrow()
    held = np.zeros(len(vocabulary), np.int64)
    held[counted.column("term").to_numpy()] = counted.column("count").to_numpy()
    items = Items.weigh(texts, vocabulary, held, *whole)
    first = Ranking(items, k)
    for part in pa.Table.from_pylist([r.asDict() for r in index.take(FIRST)], _ARROW).to_batches():
        first.see(part)
    shared = docs.sparkSession.sparkContext.broadcast((items, first.least, ids))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, least, ids = shared.value
        ranking = Ranking(items, k, least)
        for part in batches:
            ranking.see(part)
        item = np.repeat(np.arange(len(ids)), [len(x) for x in ranking.ids])
        yield pa.RecordBatch.from_arrays(
            [pa.array(item), pa.array([ids[i] for i in item.tolist()], pa.int64()), *(pa.array(np.concatenate([np.zeros(0, np.int64), *x])) for x in (ranking.ids, ranking.scores))],
            ["item", "item_id", "doc_id", "score"],
        )

    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    found = index.mapInArrow(run, "item long, item_id long, doc_id long, score long")
    yield found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
    shared.destroy()


_ARROW = pa.schema([("doc_id", pa.int64()), ("terms", pa.int64()), ("term", pa.list_(pa.int32())), ("count", pa.list_(pa.int32()))])


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """``item_id``, ``rank`` from 1, ``doc_id`` and ``score`` of the ``k`` best documents for each item.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``; keys are integers.
    Terms are runs of ASCII letters and digits and of any other characters beyond ASCII, A-Z in
    lower case.  Rare terms weigh more, repeated ones count with diminishing effect, and long
    documents less.  Equal scores rank by smaller ``doc_id``; documents with a score of 0 are not
    returned, so an item without terms gets none.

    Rows of ``docs`` without a key take no part, repeated ones count each.  Repeated rows of
    ``items`` count once; different texts under one key are ranked each on its own.
    """
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    asked = items.select(F.col("item_id").cast("long").alias("item_id"), "text").distinct()
    return stored_in_turn((df for block in in_blocks(asked, ITEM_BLOCK, "items") for df in _ranked(docs, block, k)), "ranked")


def benchmark_documents(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` documents that match each benchmark item best."""
    return rank_documents(table(spark, tables_dir, "documents", "doc_id", "text"), table(spark, tables_dir, "benchmark", "item_id", "text"), k)
