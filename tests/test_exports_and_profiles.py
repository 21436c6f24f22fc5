"""Export bookkeeping, reading sequence, site comparison, approximate profiles and the CSV report."""

from __future__ import annotations

import glob
import os

import pytest

from glucoscope import jobs
from glucoscope.plans.meals import FEATURE_COLUMNS

JOBS = [
    ("table_shape", 5),
    ("upload_catalog", 2),
    ("export_overlap", 1),
    ("export_latency", 2),
    ("readings_sequence", 1000),
    ("site_time_in_range", 2),
]


def _rank_ok(values: list[float], v: float, q: float) -> bool:
    """``v`` occurs in ``values`` and some rank of it lies within 1% of n of the exact rank q*n."""
    s = sorted(values)
    n = len(s)
    ranks = [i + 1 for i, x in enumerate(s) if x == v]
    return bool(ranks) and any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks)


def test_glucose_profile_ranks(spark, sf001):
    prof = {(r["subject_id"], r["mode"], r["hour"]): r for r in jobs.glucose_profile_approx(spark, sf001).collect()}
    groups: dict = {}
    for r in jobs.readings_by_mode(spark, sf001).collect():
        groups.setdefault((r["subject_id"], r["mode"], r["ts"].hour), []).append(r["glucose"])
    assert set(prof) == set(groups)
    for key, vals in groups.items():
        row = prof[key]
        assert row["n"] == len(vals)
        for name, q in [("p05", 0.05), ("p25", 0.25), ("p50", 0.5), ("p75", 0.75), ("p95", 0.95)]:
            assert _rank_ok(vals, row[name], q), (key, name)


def test_label_spread_ranks(spark, sf001):
    spread = jobs.meal_label_spread_approx(spark, sf001).collect()
    feats = jobs.meal_features(spark, sf001).collect()
    assert len(spread) == 17 * len({r["label"] for r in feats})
    for row in spread:
        vals = [float(f[row["feature"]]) for f in feats if f["label"] == row["label"]]
        assert row["n"] == len(vals)
        for name, q in [("q25", 0.25), ("q50", 0.5), ("q75", 0.75)]:
            assert _rank_ok(vals, row[name], q)
    assert {r["feature"] for r in spread} == set(FEATURE_COLUMNS)
