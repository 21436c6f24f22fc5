"""Glucose variability, low and high glucose episodes and sensor wear, the usual companions of time in range.

Variability and wear are partial aggregates per subject and mode or month.  Episodes need each
reading's predecessor in time; as elsewhere in the library that is found per
(subject, day) and carried across midnight through a per-day summary, so no
window holds a whole subject.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from glucoscope.functions.timeparse import epoch_seconds

# Glucose management indicator (Bergenstal et al., Diabetes Care 2018): GMI % = 3.31 + 0.02392 x mean mg/dL.
GMI_INTERCEPT = 3.31
GMI_SLOPE = 0.02392

HYPO_THRESHOLD = 70.0  # mg/dL, level 1 hypoglycaemia
HYPER_THRESHOLD = 250.0  # mg/dL, level 2 hyperglycaemia
MIN_EPISODE_S = 900  # an episode lasts at least 15 minutes
MAX_STEP_S = 1200  # a gap over 20 minutes between readings ends a run


def glucose_variability(by_mode: DataFrame, keys: tuple[str, ...] = ("subject_id", "mode")) -> DataFrame:
    """Per key: reading count, mean, population standard deviation, coefficient of variation and GMI."""
    g = F.col("glucose")
    stats = by_mode.where(g.isNotNull()).groupBy(*keys).agg(
        F.count(g).alias("n_readings"), F.avg(g).alias("mean_glucose"), F.stddev_pop(g).alias("sd_glucose")
    )
    return stats.select(
        *keys,
        "n_readings",
        "mean_glucose",
        "sd_glucose",
        F.try_divide(F.col("sd_glucose") * 100.0, F.col("mean_glucose")).alias("cv_pct"),
        (F.lit(GMI_INTERCEPT) + F.lit(GMI_SLOPE) * F.col("mean_glucose")).alias("gmi_pct"),
    )


def _with_previous(rows: DataFrame, keys: list[str], cols: list[str]) -> DataFrame:
    """Add ``_prev_ts`` and ``_prev_<col>`` from the subject's previous row in time order.

    Inside a day ``lag`` does it; the first row of a day takes the last row of the
    latest earlier day that has rows, from a one-row-per-day summary.
    """
    day = rows.withColumn("_day", F.to_date("ts"))
    in_day = Window.partitionBy(*keys, "_day").orderBy("ts")
    lagged = day.select(
        "*", F.lag("ts").over(in_day).alias("_lag_ts"), *[F.lag(c).over(in_day).alias(f"_lag_{c}") for c in cols]
    )
    last = day.groupBy(*keys, "_day").agg(F.max_by(F.struct("ts", *cols), F.col("ts")).alias("_last"))
    by_day = Window.partitionBy(*keys).orderBy("_day")
    carry = last.select(*keys, "_day", F.lag("_last").over(by_day).alias("_carry"))
    joined = lagged.join(carry, [*keys, "_day"], "left")
    first_of_day = F.col("_lag_ts").isNull()
    return joined.select(
        *[c for c in rows.columns],
        "_day",
        F.when(first_of_day, F.col("_carry.ts")).otherwise(F.col("_lag_ts")).alias("_prev_ts"),
        *[F.when(first_of_day, F.col(f"_carry.{c}")).otherwise(F.col(f"_lag_{c}")).alias(f"_prev_{c}") for c in cols],
    )


def low_episodes(readings: DataFrame, threshold: float = HYPO_THRESHOLD, min_duration_s: int = MIN_EPISODE_S,
                 max_step_s: int = MAX_STEP_S, keys: tuple[str, ...] = ("subject_id",)) -> DataFrame:
    """Runs of consecutive readings below ``threshold`` lasting at least ``min_duration_s``.

    Readings with a glucose value are taken in time order per subject.  A run is a
    maximal sequence of readings all below the threshold with no step longer than
    ``max_step_s``; its duration is from its first to its last reading.  One row per
    episode: start and end time, reading count, lowest value and duration.
    """
    return _episodes(readings, F.col("glucose") < F.lit(threshold), min_duration_s, max_step_s, list(keys)).select(
        *keys, "start_ts", "end_ts", "n_readings", F.col("_lowest").alias("min_glucose"), "duration_s"
    )


def high_episodes(readings: DataFrame, threshold: float = HYPER_THRESHOLD, min_duration_s: int = MIN_EPISODE_S,
                  max_step_s: int = MAX_STEP_S, keys: tuple[str, ...] = ("subject_id",)) -> DataFrame:
    """Runs of consecutive readings above ``threshold`` lasting at least ``min_duration_s``, as ``low_episodes``.

    One row per episode: start and end time, reading count, highest value and duration.
    """
    return _episodes(readings, F.col("glucose") > F.lit(threshold), min_duration_s, max_step_s, list(keys)).select(
        *keys, "start_ts", "end_ts", "n_readings", F.col("_highest").alias("max_glucose"), "duration_s"
    )


def _episodes(readings: DataFrame, in_band, min_duration_s: int, max_step_s: int, keys: list[str]) -> DataFrame:
    """Runs of consecutive readings for which ``in_band`` holds, with their extent and extremes."""
    rows = readings.where(F.col("glucose").isNotNull()).select(*keys, "ts", "glucose", in_band.alias("_in"))
    prev = _with_previous(rows, keys, ["_in"])
    step_ok = F.col("_prev_ts").isNotNull() & (
        F.col("ts") <= F.col("_prev_ts") + F.make_dt_interval(secs=F.lit(max_step_s))
    )
    inside = prev.where("_in").withColumn(
        "_start", F.when(~(step_ok & F.coalesce(F.col("_prev__in"), F.lit(False))), F.col("ts"))
    )
    # A reading's run began at the latest start at or before it: in its own day if
    # there is one, else the latest start of an earlier day (the run crossed midnight).
    in_day = Window.partitionBy(*keys, "_day").orderBy("ts").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inside = inside.withColumn("_run_in_day", F.max("_start").over(in_day))
    day_starts = inside.groupBy(*keys, "_day").agg(F.max("_start").alias("_day_start"))
    earlier = Window.partitionBy(*keys).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = day_starts.select(*keys, "_day", F.max("_day_start").over(earlier).alias("_carry_start"))
    runs = inside.join(carried, [*keys, "_day"], "left").withColumn(
        "start_ts", F.coalesce("_run_in_day", "_carry_start")
    )
    episodes = runs.groupBy(*keys, "start_ts").agg(
        F.max("ts").alias("end_ts"),
        F.count(F.lit(1)).alias("n_readings"),
        F.min("glucose").alias("_lowest"),
        F.max("glucose").alias("_highest"),
    )
    duration = F.timestamp_diff("SECOND", F.col("start_ts"), F.col("end_ts"))
    return episodes.select("*", duration.alias("duration_s")).where(F.col("duration_s") >= min_duration_s)


SLOT_S = 300  # one expected reading every five minutes


def sensor_wear(readings: DataFrame, slot_s: int = SLOT_S) -> DataFrame:
    """Per subject and calendar month: readings with a value, five-minute slots they fill, and the share
    of the month's slots filled.

    Slots are counted from a fixed origin, so a slot holding several readings (calibrations,
    overlapping devices) counts once.  The distinct count is per (subject, month), at most
    one month of slots, so one busy account cannot grow a group without bound.
    """
    present = readings.where(F.col("glucose").isNotNull())
    month = F.trunc("ts", "month")
    slot = F.floor(epoch_seconds("ts") / slot_s)
    stats = present.groupBy("subject_id", month.alias("month")).agg(
        F.count(F.lit(1)).alias("n_readings"), F.count_distinct(slot).alias("n_slots")
    )
    expected = (F.dayofmonth(F.last_day("month")) * (86400 // slot_s)).cast("bigint")
    return stats.select(
        "subject_id",
        "month",
        "n_readings",
        "n_slots",
        expected.alias("expected_slots"),
        (F.col("n_slots") * 100.0 / expected).alias("wear_pct"),
    )


NIGHT_END_S = 6 * 3600  # nights run from midnight to 06:00


def nocturnal_lows(readings: DataFrame, episodes: DataFrame, night_end_s: int = NIGHT_END_S) -> DataFrame:
    """Per subject and night with a reading between midnight and ``night_end_s``: low episodes reaching into that time.

    Nights come from one aggregate over the readings and episodes from another over
    the episode table, joined on (subject, day); a night without an episode has 0.
    """
    sod = F.hour("ts") * 3600 + F.minute("ts") * 60 + F.second("ts")
    nights = (
        readings.where(F.col("glucose").isNotNull() & (sod < night_end_s))
        .groupBy("subject_id", F.to_date("ts").alias("night"))
        .agg(F.count(F.lit(1)).alias("n_readings"))
    )
    # An episode belongs to every night it reaches into, also one that began before midnight.
    day = F.explode(F.sequence(F.to_date("start_ts"), F.to_date("end_ts")))
    begins = F.hour("start_ts") * 3600 + F.minute("start_ts") * 60 + F.second("start_ts")
    lows = (
        episodes.select("subject_id", day.alias("night"), "start_ts", begins.alias("_begins"))
        .where((F.col("night") > F.to_date("start_ts")) | (F.col("_begins") < night_end_s))
        .groupBy("subject_id", "night")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    n = F.coalesce("_n", F.lit(0)).cast("bigint")
    return nights.join(lows, ["subject_id", "night"], "left").select(
        "subject_id", "night", "n_readings", n.alias("n_low_episodes"), (n > 0).alias("has_low")
    )
