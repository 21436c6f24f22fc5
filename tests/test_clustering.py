"""Scaling, k-means, DBSCAN and clustering scores: reference SQL, hand-built cases and fit properties."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from glucoscope import jobs
from glucoscope.plans.meals import FEATURE_COLUMNS

ORACLE_JOBS = [
    ("standardize_features", 100),
    ("feature_scaling_params", 17),
    ("scaled_feature_preview", 5),
    ("nearest_centre_assignment", 100),
    ("fixed_centre_scores", 1),
    ("dbscan_neighbour_counts", 100),
    ("dbscan_clusters", 100),
    ("dbscan_contingency", 2),
    ("dbscan_crosstab", 1),
    ("dbscan_report", 1),
    ("dbscan_vectors", 100),
]


# Ten points on a line with eps 1: two clusters, one border point shared, one noise point.
LINE = [0.0, 0.25, 0.5, 0.75, 1.75, 2.75, 3.0, 3.25, 3.5, 10.0]
LINE_LABELS = ["a", "a", "a", "b", "b", "b", "b", "b", "b", "a"]


def _line_points(spark):
    rows = [(i, x, lab) for i, (x, lab) in enumerate(zip(LINE, LINE_LABELS))]
    return spark.createDataFrame(rows, "id LONG, x DOUBLE, label STRING")


def _brute_force(pts, eps, minpts):
    """DBSCAN in plain Python: all pairs, then a scan in key order; ``{id: (cluster, role, n)}``."""
    nbrs = {i: [j for j, *q in pts if math.dist(p, q) <= eps] for i, *p in pts}
    core = {i for i in nbrs if len(nbrs[i]) >= minpts}
    comp, roots = {}, []
    for i in sorted(core):
        if i in comp:
            continue
        stack, comp[i] = [i], i
        roots.append(i)
        while stack:
            u = stack.pop()
            for v in nbrs[u]:
                if v in core and v not in comp:
                    comp[v] = i
                    stack.append(v)
    number = {r: n for n, r in enumerate(sorted(roots))}
    out = {}
    for i in nbrs:
        if i in core:
            out[i] = (number[comp[i]], "core", len(nbrs[i]))
        else:
            near = [number[comp[j]] for j in nbrs[i] if j in core]
            out[i] = (min(near), "border", len(nbrs[i])) if near else (-1, "noise", len(nbrs[i]))
    return out


def test_cluster_report_bounds(spark, sf001):
    row = jobs.cluster_report(spark, sf001).first()
    db = jobs.dbscan_report(spark, sf001).first()
    assert row["dbscan_sse"] == pytest.approx(db["sse"])
    assert row["dbscan_purity"] == pytest.approx(db["purity"])
    assert row["dbscan_entropy"] == pytest.approx(db["entropy"])
    scaled = jobs.standardize_features(spark, sf001)
    total_ss = sum(scaled.agg(*[(F.var_pop(c) * F.count(F.lit(1))).alias(c) for c in FEATURE_COLUMNS]).first())
    assert 0 <= row["kmeans_sse"] <= total_ss + 1e-6
    shares = [r["n"] for r in scaled.groupBy("label").count().withColumnRenamed("count", "n").collect()]
    assert max(shares) / sum(shares) - 1e-9 <= row["kmeans_purity"] <= 1.0
    want_entropy = -sum((s / sum(shares)) * math.log2(s / sum(shares)) for s in shares)
    assert row["kmeans_entropy"] == pytest.approx(want_entropy)
