"""Whole days of a subject against one another: who got worse, when control shifted, which days are alike.

Readings are folded to one row per subject and day before anything else.  What follows is
grouped by subject, but over days: even an account with a large share of all readings
has no more of them than the calendar.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from glucoscope.operators.ranges import EXPECTED_PER_DAY, sparse_flag
from glucoscope.operators.sequence import ordinal

REVIEW_DAYS = 14
LEAST_RUN_DAYS = 14
# Values that differ by less are ties.
DIGITS = 6
# Squared differences of daily means below this are rounding errors of equal ones.
NO_SPREAD = 1e-18
ALIKE = "subject_id BIGINT, day DATE, nearest_day DATE, distance DOUBLE"


def covered_days(readings: DataFrame) -> DataFrame:
    """Days with enough readings for the range report: their mean glucose and the readings in range and below 70."""
    g = F.col("glucose")
    days = readings.where("glucose is not null").groupBy("subject_id", F.to_date("ts").alias("day")).agg(
        F.count(g).alias("n_readings"), F.avg(g).alias("mean"), F.count_if(g.between(70, 180)).alias("in_range"), F.count_if(g < 70).alias("hypo")
    )
    return days.where(~sparse_flag(F.col("n_readings")))


def clinic_review_list(readings: DataFrame, span: int = REVIEW_DAYS) -> DataFrame:
    """Each subject's latest ``span`` days against the ``span`` before, in the order in which a clinic should call.

    Both spans are calendar days and count back from the subject's last covered day.  Percentages
    are of a full day's readings.  ``place`` 1 has lost most time in range; subjects without a
    covered day in the earlier span come last.
    """
    days = covered_days(readings).withColumn("last_day", F.max("day").over(Window.partitionBy("subject_id")))
    age = F.date_diff("last_day", "day")
    spans = {"recent": age < span, "previous": (age >= span) & (age < 2 * span)}
    counts = [F.count_if(chosen).alias(f"days_{name}") for name, chosen in spans.items()]
    hits = [F.sum(F.when(chosen, F.col(band))).alias(f"{band}_{name}") for band in ("in_range", "hypo") for name, chosen in spans.items()]
    compared = days.where(age < 2 * span).groupBy("subject_id", "last_day").agg(*counts, *hits)
    # Hits are summed as whole numbers and divided once, so their order cannot matter.
    shares = {
        f"{band}_{name}": F.try_divide(F.col(f"{band}_{name}") * 100.0, F.col(f"days_{name}") * EXPECTED_PER_DAY)
        for band in ("in_range", "hypo") for name in spans
    }
    listed = compared.withColumns(shares).withColumn("change", F.col("in_range_recent") - F.col("in_range_previous"))
    rank = F.struct(F.col("change").isNull(), F.round("change", DIGITS).cast(f"decimal(18,{DIGITS})"), "subject_id")
    listed = listed.withColumn("_rank", rank).checkpoint()
    return listed.join(ordinal(listed, "_rank", "_place"), "_rank").select(
        "subject_id", "last_day", "days_recent", "days_previous", "in_range_recent", "in_range_previous",
        "hypo_recent", "hypo_previous", "change", (F.col("_place") + 1).alias("place"),
    )


def control_shifts(readings: DataFrame, switches: DataFrame, least_days: int = LEAST_RUN_DAYS) -> DataFrame:
    """The day that best parts each subject's daily mean glucose into two levels, beside its logged mode switch.

    Both runs have ``least_days`` covered days or more, and the squared differences from the runs' own
    means are smallest.  ``explained`` is the share of the days' squared differences that the
    two levels remove.  Subjects with too few days for two runs have no row.
    """
    order = Window.partitionBy("subject_id").orderBy("day")
    everything, before = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing), order.rowsBetween(Window.unboundedPreceding, -1)
    # Distances from the first day's mean keep the squares small, and exactly 0 where all days are equal.
    days = covered_days(readings).withColumn("_x", F.col("mean") - F.first("mean").over(everything))
    x, n, k = F.col("_x"), F.col("n_days"), F.col("_k")
    cuts = days.withColumns({
        "n_days": F.count(x).over(everything), "_all": F.sum(x).over(everything), "_squares": F.sum(x * x).over(everything),
        "_k": F.count(x).over(before), "_earlier": F.coalesce(F.sum(x).over(before), F.lit(0.0)), "_base": F.col("mean") - x,
    }).where((k >= least_days) & (n - k >= least_days))
    low, high = F.col("_earlier") / k, (F.col("_all") - F.col("_earlier")) / (n - k)
    uncut = F.col("_squares") - F.col("_all") * F.col("_all") / n
    left = F.greatest(uncut - k * (n - k) / n * (low - high) * (low - high), F.lit(0.0))
    cut = F.struct(
        F.round(left, DIGITS).alias("tied"), F.col("day").alias("shift_day"), (F.col("_base") + low).alias("mean_before"),
        (F.col("_base") + high).alias("mean_after"), F.when(uncut > NO_SPREAD, 1 - left / uncut).otherwise(0.0).alias("explained"),
    )
    best = cuts.groupBy("subject_id", "n_days").agg(F.min(cut).alias("_cut"))
    return best.join(switches.select("subject_id", "switch_ts"), "subject_id", "left").select(
        "subject_id", "n_days", "_cut.shift_day", "_cut.mean_before", "_cut.mean_after", "_cut.explained", "switch_ts"
    )


def _nearest_days(days: pd.DataFrame) -> pd.DataFrame:
    """One subject's days, each with its nearest other one; a day is compared with all others at once."""
    days = days.sort_values("day", ignore_index=True)
    curves = np.array(days["curve"].tolist(), dtype=float)
    nearest, distance = [None] * len(days), np.full(len(days), np.nan)
    for i, curve in enumerate(curves if len(days) > 1 else []):
        apart = np.sqrt(np.mean((curves - curve) ** 2, axis=1))
        apart[i] = np.inf
        nearest[i], distance[i] = days["day"][int(np.argmin(np.round(apart, DIGITS)))], apart.min()
    return pd.DataFrame({"subject_id": days["subject_id"], "day": days["day"], "nearest_day": nearest, "distance": distance})


def unusual_days(readings: DataFrame) -> DataFrame:
    """Every complete day with the subject's most similar other one, and how far apart their hourly means are.

    A day is complete if each clock hour has a reading.  The distance is the root of the mean
    squared difference in mg/dL; of equally near days the earliest counts.  A subject's only complete day has NULLs.
    """
    hours = readings.where("glucose is not null").groupBy("subject_id", F.to_date("ts").alias("day"), F.hour("ts").alias("hour")).agg(
        F.avg("glucose").alias("mean")
    )
    curves = hours.groupBy("subject_id", "day").agg(F.array_sort(F.collect_list(F.struct("hour", "mean"))).alias("hours")).where(F.size("hours") == 24)
    curves = curves.select("subject_id", "day", F.col("hours.mean").alias("curve"))
    found = curves.groupBy("subject_id").applyInPandas(_nearest_days, ALIKE)
    return found.withColumn("distance", F.nanvl("distance", F.lit(None).cast("double")))
