"""Glucose variability and low-glucose episodes: reference SQL and a hand-built series."""

from __future__ import annotations

import datetime as dt

import pytest
from glucoscope.operators.variability import low_episodes


def _series(spark, points):
    base = dt.datetime(2024, 3, 1, 23, 30)
    rows = [(1, base + dt.timedelta(minutes=m), g) for m, g in points]
    return spark.createDataFrame(rows, "subject_id LONG, ts TIMESTAMP_NTZ, glucose DOUBLE")


def test_episode_crosses_midnight_and_breaks_on_gaps(spark):
    points = [
        (0, 100.0),
        (5, 65.0), (10, 60.0), (15, 55.0), (20, 58.0), (25, 62.0), (30, 66.0), (35, 69.0),  # over midnight
        (40, 80.0),
        (45, 65.0), (50, 60.0),  # only five minutes long
        (55, 90.0),
        (60, 60.0), (90, 61.0), (95, 62.0), (100, 63.0), (105, 64.0), (110, 65.0),  # 30-minute gap splits it
        (115, None),
    ]
    got = sorted((r["start_ts"].strftime("%d %H:%M"), r["n_readings"], r["min_glucose"], r["duration_s"])
                 for r in low_episodes(_series(spark, points)).collect())
    assert got == [("01 23:35", 7, 55.0, 1800), ("02 01:00", 5, 61.0, 1200)]


def test_a_low_that_began_before_midnight_counts_for_the_night(spark):
    """Readings made up for the test: low from 23:50 to 01:45, then normal."""
    from datetime import datetime, timedelta

    from glucoscope.operators.variability import nocturnal_lows

    readings = spark.createDataFrame([(1, datetime(2024, 1, 2) + timedelta(minutes=m), 60.0) for m in range(0, 360, 5)], "subject_id long, ts timestamp_ntz, glucose double")
    episodes = spark.createDataFrame([(1, datetime(2024, 1, 1, 23, 50), datetime(2024, 1, 2, 1, 45))], "subject_id long, start_ts timestamp_ntz, end_ts timestamp_ntz")
    assert [(str(r.night), r.n_low_episodes, r.has_low) for r in nocturnal_lows(readings, episodes).collect()] == [("2024-01-02", 1, True)]
