"""Connected components of a graph given as edge rows (Kiveris et al., SoCC 2014)."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def star_links(u: np.ndarray, v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Edges ``(node, root)`` linking every node of the graph ``u-v`` to its component's smallest node."""
    nodes = np.unique(np.concatenate([u, v]))
    a, b = np.searchsorted(nodes, u), np.searchsorted(nodes, v)
    label = np.arange(len(nodes))
    while True:
        nxt = label.copy()
        np.minimum.at(nxt, a, label[b])
        np.minimum.at(nxt, b, label[a])
        nxt = nxt[nxt]
        if np.array_equal(nxt, label):
            break
        label = nxt
    keep = label != np.arange(len(nodes))
    return nodes[keep], nodes[label[keep]]


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node that has an edge; root is the smallest node of its component.

    ``edges`` has columns ``a, b`` (undirected).  Alternates large-star and small-star
    until the edge set is a star forest (every non-root points only at its root), which
    takes a number of rounds that grows with the logarithm of the nodes.
    """
    e = edges.select(F.least("a", "b").alias("v"), F.greatest("a", "b").alias("u")).where("u != v").distinct().checkpoint()
    while True:
        # Large star: connect every larger neighbour of u to the minimum of u's neighbourhood.
        both = e.select(F.col("u").alias("x"), F.col("v").alias("y")).unionAll(e.select(F.col("v").alias("x"), F.col("u").alias("y")))
        m = both.groupBy("x").agg(F.least(F.min("y"), F.col("x")).alias("m"))
        large = both.join(m, "x").where(F.col("y") > F.col("x")).select(F.col("y").alias("u"), F.col("m").alias("v")).distinct()
        # Small star: connect u and its smaller neighbours to the smallest of them.
        ms = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (
            large.join(ms, "u")
            .select(F.explode(F.array(F.col("u"), F.col("v"))).alias("u"), "m")
            .where(F.col("u") != F.col("m"))
            .select("u", F.col("m").alias("v"))
            .distinct()
        )
        e = small.checkpoint()
        multi_parent = e.groupBy("u").agg(F.count(F.lit(1)).alias("c")).where("c > 1").limit(1).count()
        chained = e.select("v").distinct().join(e.select(F.col("u").alias("v")), "v", "left_semi").limit(1).count()
        if multi_parent == 0 and chained == 0:
            roots = e.select("v").distinct().select(F.col("v").alias("node"), F.col("v").alias("root"))
            return e.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(roots)
