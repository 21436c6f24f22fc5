"""Meal-response features: from pump carbohydrate entries and sensor readings to one row per meal.

Stages, each a DataFrame function:

1. ``meal_intakes``: entries with a carbohydrate amount that is present and not 0.
2. ``isolated_meals``: intakes with no further intake within the next two hours.
3. ``meal_anchors``: each isolated meal's first non-missing reading at or after it
   (as-of join) and its 20 g carbohydrate label, binned from the subject's smallest
   isolated-meal amount.  Label origin and meal counts are fixed here, before any
   incomplete window is dropped.
4. ``eligible_meals``: only subjects with at least ``min_events`` isolated meals.
5. ``meal_window_readings``: readings from 30 minutes before to 2 hours after the
   anchor (interval join), then ``thinned_window_readings`` drops readings followed
   by another within 300 s.
6. ``complete_meal_series``: windows with exactly 30 thinned readings become one
   ``ARRAY<DOUBLE>`` series, then ``series_features`` computes the 17 features.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from glucoscope.functions import series as S
from glucoscope.functions.timeparse import epoch_seconds
from glucoscope.operators.alignment import asof_forward, interval_join, isolated_events, thin_readings

MIN_GAP_S = 2 * 3600
LABEL_WIDTH = 20.0
MIN_MEALS = 30
WINDOW_BEFORE_S = 30 * 60
WINDOW_AFTER_S = 2 * 3600
THIN_GAP_S = 300
SERIES_LENGTH = S.SERIES_LENGTH

FEATURE_COLUMNS = [
    "velocity_min", "velocity_max", "velocity_mean",
    "acceleration_min", "acceleration_max", "acceleration_mean",
    "entropy", "iqr",
    "fft_max_1", "fft_max_2", "fft_max_3", "fft_max_4", "fft_max_5", "fft_max_6",
    "psd1", "psd2", "psd3",
]
MEAL_KEY = ["subject_id", "meal_ts"]


def meal_intakes(pump_entries: DataFrame) -> DataFrame:
    """Pump entries recording an intake: carbohydrates present and not 0; negative amounts kept."""
    c = F.col("carb_input_g")
    return pump_entries.where(c.isNotNull() & ~F.isnan(c) & (c != 0)).select(
        "subject_id", "ts", c.alias("carbs")
    )


def isolated_meals(intakes: DataFrame, min_gap_s: int = MIN_GAP_S) -> DataFrame:
    """Intakes followed by no other intake of the subject within ``min_gap_s``; ``meal_ts`` is unique."""
    iso = isolated_events(intakes, min_gap_s=min_gap_s, ts="ts", value="carbs")
    return iso.select("subject_id", F.col("ts").alias("meal_ts"), "carbs")


def meal_carb_range(meals: DataFrame) -> DataFrame:
    """Smallest and largest carbohydrate amount and the number of isolated meals per subject."""
    return meals.groupBy("subject_id").agg(
        F.min("carbs").alias("min_carbs"), F.max("carbs").alias("max_carbs"), F.count(F.lit(1)).alias("n_meals")
    )


def meal_anchors(meals: DataFrame, readings: DataFrame, width: float = LABEL_WIDTH) -> DataFrame:
    """Anchor and label each isolated meal.

    ``anchor_ts`` is the earliest non-missing reading at or after the meal (NULL if
    none); ``label = floor((carbs - m) / width)`` with ``m`` the subject's smallest
    isolated-meal amount, anchored or not.  A subject has at most one isolated meal
    per ``min_gap`` interval, so the per-subject window is bounded by the data span.
    """
    present = readings.where(F.col("glucose").isNotNull()).select("subject_id", "ts")
    return labelled_meals(asof_forward(meals, present, event_ts="meal_ts", reading_ts="ts", out="anchor_ts"), width)


def labelled_meals(anchored: DataFrame, width: float = LABEL_WIDTH) -> DataFrame:
    """Anchored isolated meals with their carbohydrate label, as :func:`meal_anchors` returns them."""
    origin = F.min("carbs").over(Window.partitionBy("subject_id"))
    return anchored.select(
        "subject_id", "meal_ts", "anchor_ts", "carbs",
        F.floor((F.col("carbs") - origin) / width).cast("bigint").alias("label"),
    )


def subject_meal_eligibility(meals: DataFrame, min_events: int = MIN_MEALS) -> DataFrame:
    """Isolated meals per subject and whether there are enough (``min_events``) to build windows."""
    return meals.groupBy("subject_id").agg(F.count(F.lit(1)).alias("n_meals")).withColumn(
        "eligible", F.col("n_meals") >= min_events
    )


def eligible_meals(anchors: DataFrame, min_events: int = MIN_MEALS) -> DataFrame:
    """Anchored meals of subjects with at least ``min_events`` isolated meals; ``0`` keeps every subject."""
    if min_events <= 0:
        return anchors
    n = F.count(F.lit(1)).over(Window.partitionBy("subject_id"))
    return anchors.withColumn("_n", n).where(F.col("_n") >= min_events).drop("_n")


def meal_window_readings(meals: DataFrame, readings: DataFrame,
                         before_s: int = WINDOW_BEFORE_S, after_s: int = WINDOW_AFTER_S) -> DataFrame:
    """Every non-missing reading in ``[anchor - before, anchor + after)`` of each meal."""
    present = readings.where(F.col("glucose").isNotNull()).select("subject_id", "ts", "glucose")
    return interval_join(meals, present, start_offset_s=-before_s, end_offset_s=after_s,
                         bucket_s=before_s + after_s)


def thinned_window_readings(window_rows: DataFrame, min_gap_s: int = THIN_GAP_S) -> DataFrame:
    """Window readings kept when the next reading of the same window is at least ``min_gap_s`` later."""
    return thin_readings(window_rows, min_gap_s=min_gap_s)


def window_summaries(meals: DataFrame, thinned: DataFrame, length: int = SERIES_LENGTH) -> DataFrame:
    """Per meal: its thinned readings in time order as one series, the count, and completeness.

    Meals whose window holds nothing get count 0.  One aggregate per meal key; the
    thinning window already partitions the rows by that key, so no new shuffle.
    """
    per_meal = thinned.groupBy(*MEAL_KEY).agg(
        F.sort_array(F.collect_list(F.struct("ts", "glucose"))).alias("_pts")
    )
    joined = meals.select(*MEAL_KEY, "label").join(per_meal, MEAL_KEY, "left")
    n = F.coalesce(F.size("_pts"), F.lit(0)).cast("bigint")
    return joined.select(
        *MEAL_KEY, "label",
        n.alias("n_readings"),
        (n == length).alias("complete"),
        F.transform("_pts", lambda p: p["glucose"]).alias("series"),
    )


def meal_window_completeness(summaries: DataFrame) -> DataFrame:
    return summaries.select(*MEAL_KEY, "n_readings", "complete")


def complete_meal_series(summaries: DataFrame) -> DataFrame:
    """One row per complete window: the meal key, its label and the ``series`` array."""
    return summaries.where("complete").select(*MEAL_KEY, "label", "series")


def bolus_to_meal_lag(meals: DataFrame, pump_entries: DataFrame, max_gap_s: int = 3600,
                      bucket_s: int = 3600) -> DataFrame:
    """Per isolated meal, the nearest insulin bolus within ``max_gap_s`` before or after it.

    ``lag_s`` is bolus time minus meal time (negative when the bolus came first).  The
    nearest is the smallest absolute lag, then the earlier bolus, then the larger dose.
    Meals are replicated to the time buckets their ``[meal - gap, meal + gap]`` span
    touches and equi-joined with boluses on (subject, bucket), so no meal meets a whole
    subject's boluses.  Meals with no bolus that close keep NULLs.
    """
    u = F.col("bolus_delivered_u")
    boluses = pump_entries.where(u.isNotNull() & ~F.isnan(u) & (u > 0)).select(
        "subject_id", F.col("ts").alias("bolus_ts"), u.alias("bolus_u"),
        F.floor(epoch_seconds("ts") / bucket_s).alias("_bucket"),
    )
    m = epoch_seconds("meal_ts")
    probes = meals.select(
        *MEAL_KEY,
        F.explode(F.sequence(F.floor((m - max_gap_s) / bucket_s), F.floor((m + max_gap_s) / bucket_s))).alias("_bucket"),
    )
    lag = F.timestamp_diff("SECOND", F.col("meal_ts"), F.col("bolus_ts"))
    near = probes.join(boluses, ["subject_id", "_bucket"]).where(F.abs(lag) <= max_gap_s)
    best = near.groupBy(*MEAL_KEY).agg(
        F.min(F.struct(F.abs(lag).alias("d"), F.col("bolus_ts").alias("t"), (-F.col("bolus_u")).alias("nu"))).alias("_b")
    )
    return meals.select(*MEAL_KEY, "carbs").join(best, MEAL_KEY, "left").select(
        *MEAL_KEY,
        "carbs",
        F.col("_b.t").alias("bolus_ts"),
        F.timestamp_diff("SECOND", F.col("meal_ts"), F.col("_b.t")).alias("lag_s"),
        (-F.col("_b.nu")).alias("bolus_u"),
    )


def meal_response_peaks(eligible: DataFrame, thinned: DataFrame, length: int = SERIES_LENGTH) -> DataFrame:
    """Per complete window: the peak glucose, its delay after the anchor and the rise from the first reading.

    One aggregate per meal key over the thinned readings (a window holds at most a
    few hours of readings).  The peak time is the earliest reading at the highest
    value; a peak before the anchor gives a negative delay.
    """
    per_meal = thinned.groupBy(*MEAL_KEY).agg(
        F.count(F.lit(1)).alias("_n"),
        F.max("glucose").alias("peak_glucose"),
        F.min(F.struct((-F.col("glucose")).alias("g"), F.col("ts").alias("t"))).alias("_peak"),
        F.min_by("glucose", "ts").alias("_first"),
    )
    joined = per_meal.where(F.col("_n") == length).join(eligible.select(*MEAL_KEY, "label", "anchor_ts"), MEAL_KEY)
    return joined.select(
        *MEAL_KEY,
        "label",
        "anchor_ts",
        "peak_glucose",
        F.timestamp_diff("SECOND", F.col("anchor_ts"), F.col("_peak.t")).alias("peak_delay_s"),
        (F.col("peak_glucose") - F.col("_first")).alias("rise"),
    )


def meal_response_curves(series: DataFrame, switches: DataFrame) -> DataFrame:
    """Mean and population deviation of the glucose at each position of the meal series.

    Curves are separate for each label and for meals up to the subject's switch to automatic
    mode (``before``), later ones (``after``) and those of subjects without one (``no switch``).
    """
    phase = (
        F.when(F.col("switch_ts").isNull(), "no switch").when(F.col("meal_ts") <= F.col("switch_ts"), "before").otherwise("after")
    )
    points = series.join(switches, "subject_id", "left").select(
        phase.alias("phase"), "label", F.posexplode("series").alias("position", "glucose")
    )
    return points.groupBy("phase", "label", "position").agg(
        F.count(F.lit(1)).alias("n_meals"), F.avg("glucose").alias("mean_glucose"), F.stddev_pop("glucose").alias("sd_glucose")
    )


def series_features(windows: DataFrame, iqr: str = "entropy", peaks: str = "index", n: int = SERIES_LENGTH) -> DataFrame:
    """The 17 features in order: velocity, acceleration, entropy, iqr, six FFT peaks, three band powers.

    ``iqr="entropy"`` repeats the entropy (the default feature set); ``"quartiles"`` gives
    the true interquartile range.  ``peaks="index"`` returns the indices of the six
    strongest bins (the default features); ``"magnitude"`` the six largest magnitudes.
    """
    x = F.col("series")
    staged = windows.select(*MEAL_KEY, "label", x, S.spectrum(x, n).alias("_mag"))
    staged = staged.select("*", S.periodogram("_mag", n).alias("_pow"))
    vmin, vmax, vmean = S.velocity(x)
    amin, amax, amean = S.acceleration(x)
    ent = S.value_entropy(x)
    iqr_col = ent if iqr == "entropy" else S.quartile_iqr(x, n)
    if peaks == "index":
        top = S.top_bins("_mag")
        peak_cols = [F.get(top, i).cast("int").alias(f"fft_max_{i + 1}") for i in range(6)]
    else:
        top = S.top_magnitudes("_mag")
        peak_cols = [F.get(top, i).alias(f"fft_max_{i + 1}") for i in range(6)]
    psd = S.band_means("_pow")
    return staged.select(
        *MEAL_KEY, "label",
        vmin.alias("velocity_min"), vmax.alias("velocity_max"), vmean.alias("velocity_mean"),
        amin.alias("acceleration_min"), amax.alias("acceleration_max"), amean.alias("acceleration_mean"),
        ent.alias("entropy"), iqr_col.alias("iqr"),
        *peak_cols,
        *[p.alias(f"psd{i + 1}") for i, p in enumerate(psd)],
    )


def meal_pipeline(pump_entries: DataFrame, readings: DataFrame, min_events: int = MIN_MEALS) -> dict[str, DataFrame]:
    """All intermediate tables of the meal job, each a lazy DataFrame sharing one lineage."""
    intakes = meal_intakes(pump_entries)
    meals = isolated_meals(intakes)
    anchors = meal_anchors(meals, readings)
    eligible = eligible_meals(anchors, min_events)
    window_rows = meal_window_readings(eligible, readings)
    thinned = thinned_window_readings(window_rows)
    summaries = window_summaries(eligible, thinned)
    series = complete_meal_series(summaries)
    return {
        "intakes": intakes,
        "meals": meals,
        "anchors": anchors,
        "eligible": eligible,
        "window_rows": window_rows,
        "thinned": thinned,
        "summaries": summaries,
        "series": series,
    }


def meal_funnel(tables: dict[str, DataFrame], min_events: int = MIN_MEALS) -> DataFrame:
    """Per subject with an intake: intakes, isolated meals, anchored meals, eligibility and complete windows."""
    def count_by_subject(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("subject_id").agg(F.count(F.lit(1)).alias(name))

    anchored = tables["anchors"].where(F.col("anchor_ts").isNotNull())
    eligibility = subject_meal_eligibility(tables["meals"], min_events).select("subject_id", "eligible")
    out = (
        count_by_subject(tables["intakes"], "n_intakes")
        .join(count_by_subject(tables["meals"], "n_isolated"), "subject_id", "left")
        .join(count_by_subject(anchored, "n_anchored"), "subject_id", "left")
        .join(eligibility, "subject_id", "left")
        .join(count_by_subject(tables["series"], "n_complete"), "subject_id", "left")
    )
    return out.select(
        "subject_id",
        "n_intakes",
        F.coalesce("n_isolated", F.lit(0)).cast("bigint").alias("n_isolated"),
        F.coalesce("n_anchored", F.lit(0)).cast("bigint").alias("n_anchored"),
        F.coalesce("eligible", F.lit(False)).alias("eligible"),
        F.coalesce("n_complete", F.lit(0)).cast("bigint").alias("n_complete"),
    )
