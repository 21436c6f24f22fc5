"""Approximate distribution summaries that stay cheap over very large reading volumes.

``percentile_approx`` keeps a mergeable quantile sketch per group, combined
map-side before the shuffle, so even a group holding a large share of all rows
costs one small sketch per task.  With accuracy ``A`` the rank error is at most
``n / A``; the default of 10,000 keeps it far inside one percent of ``n``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PROFILE_QUANTILES = (0.05, 0.25, 0.5, 0.75, 0.95)
QUARTILES = (0.25, 0.5, 0.75)
ACCURACY = 10000


def glucose_profile(by_mode: DataFrame, quantiles=PROFILE_QUANTILES, accuracy: int = ACCURACY) -> DataFrame:
    """Per subject, mode and hour of day: exact count and approximate glucose percentiles."""
    q = F.percentile_approx("glucose", list(quantiles), accuracy)
    names = [f"p{int(round(p * 100)):02d}" for p in quantiles]
    grouped = by_mode.groupBy("subject_id", "mode", F.hour("ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q")
    )
    return grouped.select("subject_id", "mode", "hour", "n", *[F.get("_q", i).alias(n) for i, n in enumerate(names)])


def label_spread(features: DataFrame, columns: list[str], quantiles=QUARTILES, accuracy: int = ACCURACY) -> DataFrame:
    """Per label and feature: the number of meals and approximate quartiles of that feature."""
    long = features.select(
        "label",
        F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in columns])).alias("f"),
    ).select("label", "f.feature", "f.value")
    grouped = long.groupBy("label", "feature").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("value", list(quantiles), accuracy).alias("_q")
    )
    names = [f"q{int(round(p * 100))}" for p in quantiles]
    return grouped.select("label", "feature", "n", *[F.get("_q", i).alias(n) for i, n in enumerate(names)])
