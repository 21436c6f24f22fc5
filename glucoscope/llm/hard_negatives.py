"""Hard negatives: for an anchor and a similar row of its own label, similar rows of other labels.

Rows lie in a multiway hyperplane tree: every node has up to ``WAYS`` split points, and a row
goes with the nearest one.  Each split point stores the smallest and largest distance to the
rows of each of its siblings' subtrees.  A search asks for rows whose inner product with the
anchor lies in a window.  One more coordinate gives all rows the same length, so the window is
an annulus around the anchor: a subtree is left out if, seen from any of its sibling split
points, its range of distances misses that annulus.  In the leaves that remain, inner products
are computed exactly, in integers.

The split points come from a sample of at most ``SAMPLE`` rows; the tree holds every row and its
ranges cover all of them.  Anchors go to the tasks in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from glucoscope.llm.store import in_blocks, stored, stored_in_turn
from glucoscope.llm.vectors import integer_parts, matrix, products, squared_length

WAYS = 16
LEVELS = 2
SAMPLE = 8_000
ANCHOR_BLOCK = 2_000
#: Rows and windows compared at once.
STEP = 1_024
SLOTS = 512
NONE = -(2**62)


class Tree:
    """Split points of a complete tree, and their ranges of distances to the sibling subtrees.

    Node ``n`` has the children ``n * WAYS + 1`` and following; the last level's children are the leaves.
    """

    def __init__(self, sample: np.ndarray, length: float):
        self.length = length
        self.nodes = (WAYS**LEVELS - 1) // (WAYS - 1)
        sample = self.lifted(sample if len(sample) else np.zeros((1, sample.shape[1])))
        self.points = np.zeros((self.nodes, WAYS, sample.shape[1]))
        self.low = np.full((self.nodes, WAYS, WAYS), np.inf)
        self.high = -self.low
        below = {0: sample}
        for node in range(self.nodes):
            rows = below.pop(node)
            self.points[node] = self._spread(rows)
            nearest = self.distances(rows, node).argmin(axis=1)
            for way in range(WAYS):
                own = rows[nearest == way]
                below[node * WAYS + 1 + way] = own if len(own) else rows[:1]

    def lifted(self, x: np.ndarray) -> np.ndarray:
        """Rows with one more coordinate that gives all of them the tree's length."""
        x = x.astype(float)
        return np.column_stack([x, np.sqrt(np.maximum(self.length**2 - (x * x).sum(axis=1), 0))])

    def _spread(self, rows: np.ndarray) -> np.ndarray:
        """Rows far from one another, picked one by one among the first few."""
        rows = rows[: 8 * WAYS]
        chosen, away = [0], np.full(len(rows), np.inf)
        while len(chosen) < WAYS:
            away = np.minimum(away, ((rows - rows[chosen[-1]]) ** 2).sum(axis=1))
            chosen.append(int(away.argmax()))
        return rows[chosen]

    def distances(self, x: np.ndarray, node: int) -> np.ndarray:
        """From rows with the extra coordinate to the node's split points."""
        p = self.points[node]
        return np.sqrt(np.maximum((x * x).sum(axis=1)[:, None] + (p * p).sum(axis=1) - 2 * x @ p.T, 0))

    def descend(self, x: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """For every node on the way of some rows: these rows, their nearest split point and their distance to each."""
        x, node = self.lifted(x), np.zeros(len(x), np.int64)
        for _ in range(LEVELS):
            for n in np.unique(node).tolist():
                rows = np.flatnonzero(node == n)
                away = self.distances(x[rows], n)
                way = away.argmin(axis=1)
                node[rows] = n * WAYS + 1 + way
                yield n, rows, way, away

    def reached(self, leaf: int, away: np.ndarray, anchor: np.ndarray, inner: np.ndarray, outer: np.ndarray) -> np.ndarray:
        """Which annuli can hold rows of the leaf.

        ``away`` has the distance of each anchor to each split point of each node; ``anchor`` is the centre of each annulus.
        """
        slack, fine = 1e-6 * self.length + 1e-6, np.ones(len(anchor), bool)
        while leaf:
            node, way = divmod(leaf - 1, WAYS)
            low, high, d = self.low[node, :, way], self.high[node, :, way], away[:, node]
            nearest = np.maximum(low - d, d - high).max(axis=1)
            farthest = (high + d).min(axis=1)
            fine &= (nearest[anchor] <= outer + slack) & (farthest[anchor] >= inner - slack)
            leaf = node
        return fine


@dataclass
class Search:
    """Windows of inner products around anchors, and the best rows found in each.

    ``anchor`` says whose window it is; ``low`` and ``high`` bound its scores, both ends included.
    Rows must have the anchor's label if ``same``, another one otherwise.
    """

    tree: Tree
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    anchor: np.ndarray
    low: np.ndarray
    high: np.ndarray
    k: int
    same: bool

    def __post_init__(self):
        self.score = np.full((len(self.anchor), self.k), NONE)
        self.found = np.full((len(self.anchor), self.k), NONE)
        centres = np.column_stack([self.vectors.astype(float), np.zeros(len(self.ids))])
        self.away = np.stack([self.tree.distances(centres, n) for n in range(self.tree.nodes)], axis=1)
        self.square = (centres**2).sum(axis=1) + self.tree.length**2

    def radius(self, score: np.ndarray) -> np.ndarray:
        """Distance from the anchor at which rows have the score."""
        return np.sqrt(np.maximum(self.square[self.anchor] - 2.0 * score, 0))

    def see(self, ids: np.ndarray, labels: np.ndarray, x: np.ndarray, leaf: int | None = None) -> None:
        """Take in rows in order of their ids, all of one leaf if that is given."""
        least = np.maximum(self.low, self.score[:, -1])
        live = least <= self.high
        if leaf is not None:
            live &= self.tree.reached(leaf, self.away, self.anchor, self.radius(self.high), self.radius(least))
        live = np.flatnonzero(live)
        for slots in np.split(live, range(SLOTS, len(live), SLOTS)) if len(ids) else []:
            owner, own = np.unique(self.anchor[slots], return_inverse=True)
            other = (labels == self.labels[owner, None]) == self.same
            other &= ids != self.ids[owner, None]
            score = np.where(other, products(self.vectors[owner], x), NONE)[own]
            score[(score < least[slots, None]) | (score > self.high[slots, None])] = NONE
            hit = np.flatnonzero((score > NONE).any(axis=1))
            slots, score = slots[hit], score[hit]
            scores, found = [self.score[slots]], [self.found[slots]]
            for _ in range(self.k):
                best = score.argmax(axis=1)  # the first, so the smallest id, of equal ones
                scores.append(score[np.arange(len(hit)), best][:, None])
                found.append(ids[best][:, None])
                score[np.arange(len(hit)), best] = NONE
            score, found = np.hstack(scores), np.hstack(found)
            order = np.lexsort((found, -score), axis=1)[:, : self.k]
            self.score[slots] = np.take_along_axis(score, order, axis=1)
            self.found[slots] = np.take_along_axis(found, order, axis=1)

    def start_from(self, ids: np.ndarray, labels: np.ndarray, x: np.ndarray) -> Search:
        """The same search, its windows cut to scores that the best rows can have, judged by some of all rows."""
        self.see(ids, labels, x)
        return replace(self, low=np.maximum(self.low, self.score[:, -1]))


def _best(index: DataFrame, shared: Broadcast, k: int) -> DataFrame:
    """``slot`` (the window), ``rank``, ``id`` and ``score`` of the best ``k`` rows in each window of a search."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = replace(shared.value)
        for part in batches:
            leaf, ids, labels = (part.column(c).to_numpy() for c in ("leaf", "id", "label"))
            x = matrix(part.column("parts"), search.vectors.shape[1])
            cuts = np.unique(np.concatenate([np.arange(0, len(leaf), STEP), np.flatnonzero(np.diff(leaf)) + 1, [len(leaf)]]))
            for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
                search.see(ids[a:b], labels[a:b], x[a:b], int(leaf[a]))
        slot, place = np.nonzero(search.score > NONE)
        yield pa.RecordBatch.from_arrays([pa.array(v) for v in (slot, search.found[slot, place], search.score[slot, place])], ["slot", "id", "score"])

    order = Window.partitionBy("slot").orderBy(F.desc("score"), "id")
    found = index.mapInArrow(run, "slot long, id long, score long")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _grow(rows: DataFrame, sample: np.ndarray, length: float) -> tuple[Tree, DataFrame]:
    """The tree over all rows, and the rows by leaf."""
    tree, width = Tree(sample, length), sample.shape[1]
    shared = rows.sparkSession.sparkContext.broadcast(tree)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            leaf = np.zeros(part.num_rows, np.int64)
            for node, own, way, _ in shared.value.descend(matrix(part.column("parts"), width)):
                leaf[own] = node * WAYS + 1 + way
            yield part.append_column("leaf", pa.array(leaf))

    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        low = np.full((shared.value.nodes, WAYS, WAYS), np.inf)
        high = -low
        for part in batches:
            for node, _, way, away in shared.value.descend(matrix(part.column("parts"), width)):
                for w in np.unique(way).tolist():
                    low[node, :, w] = np.minimum(low[node, :, w], away[way == w].min(axis=0))
                    high[node, :, w] = np.maximum(high[node, :, w], away[way == w].max(axis=0))
        cell = np.flatnonzero(high >= 0)
        yield pa.RecordBatch.from_arrays([pa.array(v) for v in (cell, low.ravel()[cell], high.ravel()[cell])], ["cell", "low", "high"])

    # The id spreads copies of one vector, which share a leaf, over several partitions.
    placed = rows.mapInArrow(place, "id long, label long, parts array<long>, leaf long")
    index = stored(placed.repartitionByRange("leaf", "id").sortWithinPartitions("leaf", "id"), "leaves")
    found = index.select("parts").mapInArrow(ranges, "cell long, low double, high double").groupBy("cell").agg(F.min("low").alias("low"), F.max("high").alias("high")).toArrow()
    cell = found.column("cell").to_numpy()
    tree.low.ravel()[cell], tree.high.ravel()[cell] = found.column("low").to_numpy(), found.column("high").to_numpy()
    return tree, index


def mine_negatives(
    vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90, scale: int = 256
) -> DataFrame:
    """For each anchor and each of its positives, the best rows of other labels within a window.

    Both tables have integer ``vec_id`` and ``label``, and ``embedding``; components count as
    ``floor(scale * x)`` and scores are integer inner products with the anchor.  The positives of an
    anchor are the ``positives`` best other rows of its label.  For each of them, the ``negatives``
    best rows of other labels with ``least`` to ``most`` per cent of the positive's score are
    returned, as ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.
    Equal scores rank by smaller id.  With a negative positive score no row is within the window.

    Rows with a null key, label or vector, or a component that is null or not finite, take no part.
    Shorter vectors count as filled up with zeros.  Repeated rows count each as candidates, but
    one anchor per key is used, the one with the smallest label and vector.
    """

    def prepared(df: DataFrame) -> DataFrame:
        rows = df.select(F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), integer_parts("embedding", scale).alias("parts"))
        return rows.where("id is not null and label is not null and parts is not null")

    rows = prepared(vectors)
    total, width, square = rows.agg(F.count("*"), F.max(F.size("parts")), F.max(squared_length("parts"))).first()
    width = max(1, width or 1)
    # A little more than the sample passes the hash, so the exact limit sorts few rows.
    place = F.pmod(F.xxhash64("id"), F.lit(1 << 32))
    share = min(1.0, 1.2 * (SAMPLE + 100) / max(1, total))
    sample = rows.where(place <= int(share * (1 << 32))).orderBy(place, "id").limit(SAMPLE).toArrow()
    sample = [sample.column("id").to_numpy(), sample.column("label").to_numpy(), matrix(sample.column("parts"), width)]
    tree, index = _grow(rows, sample[2], float(square or 0) ** 0.5)
    by_id = np.argsort(sample[0], kind="stable")
    sample = [x[by_id] for x in sample]
    share_out = index.sparkSession.sparkContext.broadcast

    def mined(blocks: Iterator[pa.Table]) -> Iterator[DataFrame]:
        for block in blocks:
            ids, labels, parts = block.column("id").to_numpy(), block.column("label").to_numpy(), matrix(block.column("parts"), width)
            search = Search(tree, ids, labels, parts, np.arange(len(ids)), np.full(len(ids), NONE + 1), np.full(len(ids), -NONE), positives, True)
            shared = share_out(search.start_from(*sample))
            found = _best(index, shared, positives).select("slot", "id", "score").distinct().toArrow()
            shared.destroy()
            slot, positive, score = (found.column(c).to_numpy() for c in ("slot", "id", "score"))
            search = Search(tree, ids, labels, parts, slot, -(-least * score // 100), most * score // 100, negatives, False)
            shared = share_out(search.start_from(*sample))
            window = [pa.array(x, pa.int64()) for x in (np.arange(len(slot)), ids[slot], positive, score)]
            windows = index.sparkSession.createDataFrame(pa.Table.from_arrays(window, ["slot", "anchor_id", "positive_id", "positive_score"]))
            yield _best(index, shared, negatives).join(F.broadcast(windows), "slot").select(
                "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
            )
            shared.destroy()

    asked = prepared(anchors).groupBy("id").agg(F.min(F.struct("label", "parts")).alias("row")).select("id", "row.*")
    return stored_in_turn(mined(in_blocks(asked, ANCHOR_BLOCK, "anchors")), "negatives")

