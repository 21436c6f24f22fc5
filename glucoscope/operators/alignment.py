"""Aligning sparse events with the sensor series: next-event gaps, as-of and interval joins.

A window partitioned by subject alone would put every row of a subject in one
task, and one account (a shared clinic demo login) can hold a large share of all
rows.  These operators therefore partition by ``(subject, day)``: inside a day a
window runs over at most 86,400 rows (timestamps are whole seconds and readings
are unique per instant), and a small per-day summary table, partitioned by
subject but bounded by the number of days in the data span, carries values
across day boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from glucoscope.functions.timeparse import epoch_seconds


def next_time(df: DataFrame, keys: list[str], ts: str = "ts") -> DataFrame:
    """Add ``next_ts``: the ``ts`` of the following row of the same keys; no two rows share keys and ``ts``.

    NULL for the last row.  Computed per (keys, day) with ``lead``; the last row of a
    day takes the first time of the next non-empty day from a per-day summary.
    """
    bucketed = df.withColumn("_day", F.to_date(ts))
    in_day = bucketed.withColumn("_next_in_day", F.lead(ts).over(Window.partitionBy(*keys, "_day").orderBy(ts)))
    days = bucketed.groupBy(*keys, "_day").agg(F.min(ts).alias("_first"))
    days = days.withColumn("_next_day_first", F.lead("_first").over(Window.partitionBy(*keys).orderBy("_day")))
    joined = in_day.join(days.select(*keys, "_day", "_next_day_first"), [*keys, "_day"], "left")
    return joined.withColumn("next_ts", F.coalesce("_next_in_day", "_next_day_first")).drop(
        "_day", "_next_in_day", "_next_day_first"
    )


def isolated_events(events: DataFrame, min_gap_s: int = 7200, keys: list[str] | None = None,
                    ts: str = "ts", value: str = "carbs") -> DataFrame:
    """Events whose next event (ordered by time, then value) is at least ``min_gap_s`` later, or absent.

    The previous event does not matter and amounts are not merged; of events at the
    same second only the one ordered last (the largest value) can pass.
    """
    keys = keys or ["subject_id"]
    # Only the largest of a second can pass, so a day holds no more events than seconds.
    with_next = next_time(events.groupBy(*keys, ts).agg(F.max(value).alias(value)), keys, ts)
    gap_ok = F.col("next_ts").isNull() | (F.col("next_ts") >= F.col(ts) + F.make_dt_interval(secs=F.lit(min_gap_s)))
    return with_next.where(gap_ok).drop("next_ts")


def asof_forward(events: DataFrame, readings: DataFrame, keys: list[str] | None = None,
                 event_ts: str = "meal_ts", reading_ts: str = "ts", out: str = "anchor_ts") -> DataFrame:
    """As-of join forward: for each event the earliest reading time at or after it, with no tolerance.

    Events and readings are unioned and, per (keys, day), a running minimum over rows
    in descending time order (readings first on ties, so an exact match counts) gives
    the nearest later reading of the same day.  Events with none that day take the
    first reading of the next day that has readings, from a per-day summary.  Events
    without any later reading keep a NULL anchor.  No pairs are formed.
    """
    keys = keys or ["subject_id"]
    ev = events.select(*keys, F.col(event_ts).alias("_t"), F.lit(1).alias("_is_event"), F.lit(None).cast("timestamp_ntz").alias("_r"))
    rd = readings.select(*keys, F.col(reading_ts).alias("_t"), F.lit(0).alias("_is_event"), F.col(reading_ts).alias("_r"))
    both = ev.unionByName(rd).withColumn("_day", F.to_date("_t"))
    running = Window.partitionBy(*keys, "_day").orderBy(F.col("_t").desc(), F.col("_is_event").asc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    same_day = both.withColumn("_anchor_day", F.min("_r").over(running)).where("_is_event = 1")

    # First reading per day, and for every day that has an event the first reading of a later day.
    reading_days = rd.groupBy(*keys, F.to_date("_t").alias("_day")).agg(F.min("_r").alias("_first"))
    event_days = ev.select(*keys, F.to_date("_t").alias("_day")).distinct().withColumn(
        "_first", F.lit(None).cast("timestamp_ntz")
    )
    later = Window.partitionBy(*keys).orderBy(F.col("_day").desc()).rowsBetween(Window.unboundedPreceding, -1)
    days = (
        reading_days.unionByName(event_days)
        .groupBy(*keys, "_day")
        .agg(F.min("_first").alias("_first"))
        .withColumn("_later_first", F.min("_first").over(later))
    )
    anchored = same_day.join(days.select(*keys, "_day", "_later_first"), [*keys, "_day"], "left")
    anchors = anchored.select(
        *keys, F.col("_t").alias(event_ts), F.coalesce("_anchor_day", "_later_first").alias(out)
    ).distinct()
    return events.join(anchors, [*keys, event_ts], "left")


def nearest_reading(events: DataFrame, readings: DataFrame, max_apart_s: int, values: list[str],
                    keys: list[str] | None = None, ts: str = "ts", keep_all: bool = False) -> DataFrame:
    """Events with the ``values`` of the reading nearest in time, at most ``max_apart_s`` before or after.

    Of two readings equally near the earlier counts; events without one are left out, or
    have NULLs with ``keep_all``.
    Readings close to midnight also join the neighbouring day, so each (keys, day) is
    searched alone by one pass in each direction and no pairs are formed.
    """
    keys = keys or ["subject_id"]
    reading = F.struct(F.col(ts), *values)
    reach = F.make_dt_interval(secs=F.lit(max_apart_s))
    days = F.sequence(F.to_date(F.col(ts) - reach), F.to_date(F.col(ts) + reach))
    found = readings.select(*keys, ts, F.explode(days).alias("_day"), reading.alias("_reading"))
    both = events.withColumns({"_day": F.to_date(ts), "_event": F.lit(True)}).unionByName(found, allowMissingColumns=True)
    group, first = Window.partitionBy(*keys, "_day"), F.col("_event").asc_nulls_first()
    so_far = (Window.unboundedPreceding, Window.currentRow)
    before = F.last("_reading", ignorenulls=True).over(group.orderBy(F.col(ts).asc(), first).rowsBetween(*so_far))
    after = F.last("_reading", ignorenulls=True).over(group.orderBy(F.col(ts).desc(), first).rowsBetween(*so_far))
    near = both.withColumns({"_before": before, "_after": after}).where("_event")
    back = F.timestamp_diff("SECOND", F.col(f"_before.{ts}"), F.col(ts))
    ahead = F.timestamp_diff("SECOND", F.col(ts), F.col(f"_after.{ts}"))
    best = F.when(F.coalesce(back <= ahead, back.isNotNull()), F.col("_before")).otherwise(F.col("_after"))
    within = F.least(back, ahead) <= max_apart_s
    found = near.withColumn("_best", F.when(within, best)) if keep_all else near.where(within).withColumn("_best", best)
    return found.select(*events.columns, *[F.col(f"_best.{v}") for v in values])


def latest_reading(events: DataFrame, readings: DataFrame, max_age_s: int, values: list[str],
                   keys: list[str] | None = None, ts: str = "ts") -> DataFrame:
    """Events with the ``values`` of the latest reading at or before them, at most ``max_age_s`` old; others are left out.

    Readings late in a day also join the next one, so each (keys, day) is searched alone in one pass.
    """
    keys = keys or ["subject_id"]
    days = F.sequence(F.to_date(ts), F.to_date(F.col(ts) + F.make_dt_interval(secs=F.lit(max_age_s))))
    found = readings.select(*keys, ts, F.explode(days).alias("_day"), F.struct(F.col(ts), *values).alias("_reading"))
    both = events.withColumns({"_day": F.to_date(ts), "_event": F.lit(True)}).unionByName(found, allowMissingColumns=True)
    so_far = Window.partitionBy(*keys, "_day").orderBy(F.col(ts), F.col("_event").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    seen = both.withColumn("_latest", F.last("_reading", ignorenulls=True).over(so_far)).where("_event")
    return seen.where(F.timestamp_diff("SECOND", F.col(f"_latest.{ts}"), F.col(ts)) <= max_age_s).select(
        *events.columns, *[F.col(f"_latest.{v}") for v in values]
    )


def interval_join(windows: DataFrame, readings: DataFrame, start_offset_s: int = -1800, end_offset_s: int = 7200,
                  keys: list[str] | None = None, anchor: str = "anchor_ts", window_key: str = "meal_ts",
                  bucket_s: int = 9000) -> DataFrame:
    """Readings in ``[anchor + start_offset, anchor + end_offset)`` for every window, windows may overlap.

    A range condition alone would compare every window with every reading of the
    subject.  Both sides get a time-bucket key of ``bucket_s`` seconds (the window
    length, so a window spans at most two buckets); windows are replicated to the
    buckets they touch and equi-joined on (keys, bucket), then the exact bounds
    filter.  Each reading sits in exactly one bucket, so no row is produced twice.
    A NULL anchor matches nothing.
    """
    keys = keys or ["subject_id"]
    a = epoch_seconds(anchor)
    w = (
        windows.where(F.col(anchor).isNotNull())
        .select(*keys, window_key, anchor)
        .withColumn("_bucket", F.explode(F.sequence(F.floor((a + start_offset_s) / bucket_s), F.floor((a + end_offset_s) / bucket_s))))
    )
    r = readings.select(*keys, "ts", "glucose").withColumn("_bucket", F.floor(epoch_seconds("ts") / bucket_s))
    lo = F.col(anchor) + F.make_dt_interval(secs=F.lit(start_offset_s))
    hi = F.col(anchor) + F.make_dt_interval(secs=F.lit(end_offset_s))
    return (
        w.join(r, [*keys, "_bucket"])
        .where((F.col("ts") >= lo) & (F.col("ts") < hi))
        .select(*keys, window_key, "ts", "glucose")
    )


def thin_readings(window_rows: DataFrame, min_gap_s: int = 300, keys: list[str] | None = None,
                  window_key: str = "meal_ts") -> DataFrame:
    """Inside each window keep a reading if the next reading of that window is at least ``min_gap_s`` later.

    One pass, not greedy; the window's last reading is kept.  Windows are judged
    separately even when they overlap.
    """
    keys = keys or ["subject_id"]
    nxt = F.lead("ts").over(Window.partitionBy(*keys, window_key).orderBy("ts"))
    return (
        window_rows.withColumn("_next", nxt)
        .where(F.col("_next").isNull() | (F.col("_next") >= F.col("ts") + F.make_dt_interval(secs=F.lit(min_gap_s))))
        .drop("_next")
    )
