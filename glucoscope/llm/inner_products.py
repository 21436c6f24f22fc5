"""Exact top-k search by inner product over norm-sorted vectors.

Vectors are range-partitioned and sorted by descending length.  Queries and vectors are
rotated to the singular vectors of the whole table, which puts most of an inner product into
its first ``HEAD`` coordinates.  For a query with a k-th best score so far, a vector can be
skipped if the partial sum over the head plus the product of the two remaining lengths
(Cauchy-Schwarz) stays below it; the rest of a partition can be skipped if the product of
the full lengths does.  What is left is computed exactly, in integers.

Queries go to the tasks in blocks of bounded size, one after the other, each against all vectors.
The longest vectors are searched first, so every task starts with a bound; it returns at most k
rows for each query.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from glucoscope.llm.store import in_blocks, stored, stored_in_turn, table
from glucoscope.llm.vectors import integer_parts, matrix, squared_length

HEAD = 16
STEP = 1024
QUERY_BLOCK = 5_000
FIRST = 2_000
PAIR_SCHEMA = "query_id long, vec_id long, score long"


def _moments(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for part in batches:
            x = matrix(part.column("parts"), width).astype(float)
            total += x.T @ x
        yield pa.RecordBatch.from_arrays([pa.array(range(width), pa.int32()), pa.array(list(total))], ["i", "row"])

    return run


@dataclass
class Best:
    """The ``k`` best vectors of every query so far."""

    ids: np.ndarray
    queries: np.ndarray
    rotation: np.ndarray
    k: int
    #: Scores that the ``k`` best of all tasks reach at least.
    least: np.ndarray | None = None

    def __post_init__(self):
        self.turned = self.queries @ self.rotation
        self.length = np.linalg.norm(self.queries, axis=1)
        self.rest = np.linalg.norm(self.turned[:, HEAD:], axis=1)
        self.least = np.full(len(self.ids), np.iinfo(np.int64).min) if self.least is None else self.least.copy()
        self.q, self.v, self.s = (np.zeros(0, np.int64) for _ in range(3))

    def see(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Take in vectors sorted by descending length."""
        if not len(vectors):
            return
        length = np.linalg.norm(vectors, axis=1)
        live = np.flatnonzero(self.length * length.max() * (1 + 1e-9) + 1 >= self.least)
        if not len(live):
            return
        turned = vectors @ self.rotation
        rest = np.linalg.norm(turned[:, HEAD:], axis=1)
        bound = self.turned[live, :HEAD] @ turned[:, :HEAD].T
        bound += self.rest[live, None] * rest
        # The one covers rounding of the rotated coordinates; scores are integers.
        i, j = np.nonzero(bound * (1 + np.sign(bound) * 1e-9) + 1 >= self.least[live, None])
        i = live[i]
        other = self.ids[i] != ids[j]
        i, j = i[other], j[other]
        score = np.concatenate(
            [np.zeros(0, np.int64)] + [np.einsum("ij,ij->i", self.queries[i[a : a + 100_000]], vectors[j[a : a + 100_000]]) for a in range(0, len(i), 100_000)]
        )
        good = score >= self.least[i]
        self.q, self.v, self.s = (np.concatenate(x) for x in ((self.q, i[good]), (self.v, ids[j[good]]), (self.s, score[good])))
        order = np.lexsort((self.v, -self.s, self.q))
        self.q, self.v, self.s = self.q[order], self.v[order], self.s[order]
        start = np.searchsorted(self.q, np.arange(len(self.ids) + 1))
        place = np.arange(len(self.q)) - start[self.q]
        last = place == self.k - 1
        self.least[self.q[last]] = self.s[last]
        keep = place < self.k
        self.q, self.v, self.s = self.q[keep], self.v[keep], self.s[keep]


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int, key: str = "vec_id", scale: int = 1024) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` of the ``k`` best vectors for each query.

    Both tables have ``key`` and ``embedding``; a vector is never its own query's result.  Equal
    scores rank by smaller ``vec_id``, a query with fewer than ``k`` others gets them all.
    Rows with a null key, a null vector or a component that is null or not finite take no
    part; shorter vectors count as filled up with zeros.  Scores must stay below 2^63.  A repeated
    vector takes a rank for each copy, a repeated query is asked once.
    """
    def prepared(df: DataFrame) -> DataFrame:
        return df.select(F.col(key).cast("long").alias("id"), integer_parts("embedding", scale).alias("parts")).where("id is not null and parts is not null")

    # The id spreads copies of a vector, which have one norm, over several partitions.
    everything = prepared(vectors).withColumn("norm", squared_length("parts")).repartitionByRange(F.desc("norm"), "id").sortWithinPartitions(F.desc("norm"))
    index = stored(everything, "norm-sorted")
    asked = prepared(queries).groupBy("id").agg(F.min("parts").alias("parts"))
    width = max(1, index.agg(F.max(F.size("parts"))).first()[0] or 1)
    moments = np.zeros((width, width))
    sums = index.select("parts").mapInArrow(_moments(width), "i int, row array<double>").groupBy("i").agg(
        F.array(*[F.sum(F.col("row")[n]) for n in range(width)]).alias("row")
    )
    for r in sums.toLocalIterator():
        moments[r["i"]] = r["row"]
    # Eigenvectors of the second moments are the right singular vectors of the table.
    rotation = np.linalg.eigh(moments)[1][:, ::-1]

    # The longest vectors score highest as a rule: their k-th scores are a bound for every task.
    longest = index.orderBy(F.desc("norm")).limit(FIRST).toArrow()

    def found(blocks: Iterator[pa.Table]) -> Iterator[DataFrame]:
        for block in blocks:
            ids, parts = block.column("id").to_numpy(), matrix(block.column("parts"), width)
            best = Best(ids, parts, rotation, k)
            best.see(longest.column("id").to_numpy(), matrix(longest.column("parts"), width))
            shared = index.sparkSession.sparkContext.broadcast((ids, parts, rotation, k, best.least))

            def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
                best = Best(*shared.value)
                for part in batches:
                    own, x = part.column("id").to_numpy(), matrix(part.column("parts"), width)
                    for a in range(0, len(own), STEP):
                        best.see(own[a : a + STEP], x[a : a + STEP])
                yield pa.RecordBatch.from_arrays([pa.array(best.ids[best.q]), pa.array(best.v), pa.array(best.s)], ["query_id", "vec_id", "score"])

            order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
            hits = index.select("id", "parts").mapInArrow(run, PAIR_SCHEMA)
            yield hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
            shared.destroy()

    return stored_in_turn(found(in_blocks(asked, QUERY_BLOCK, "queries")), "top-products")


def nearest_embeddings(spark: SparkSession, tables_dir: str, k: int = 10, every: int = 100) -> DataFrame:
    """The ``k`` largest inner products for every embedding whose id is divisible by ``every``."""
    vectors = table(spark, tables_dir, "embeddings", "vec_id", "embedding")
    return top_inner_products(vectors, vectors.where(F.col("vec_id") % every == 0), k)
