"""The rules of the range report and of meals on single values, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from glucoscope.functions import series
from glucoscope.operators import modes
from glucoscope.plans import meals

DAY = dt.datetime(2025, 1, 3)


def readings(spark, rows):
    """Readings of subject 1 at seconds after the start of 3 January 2025."""
    return spark.createDataFrame([(1, DAY + dt.timedelta(seconds=s), float(g)) for s, g in rows], "subject_id long, ts timestamp_ntz, glucose double")


def by_mode(spark, rows, switch=DAY - dt.timedelta(days=1)):
    return modes.readings_by_mode(readings(spark, rows), spark.createDataFrame([(1, switch)], "subject_id long, switch_ts timestamp_ntz"))


def test_isolated_meals(spark):
    at = lambda *clock: DAY + dt.timedelta(hours=clock[0], minutes=clock[1], seconds=clock[2])
    rows = [(1, at(8, 0, 0), 30.0), (1, at(9, 59, 59), 30.0), (1, at(11, 59, 59), 30.0), (2, at(8, 0, 0), 10.0), (2, at(8, 0, 0), 40.0)]
    found = meals.isolated_meals(spark.createDataFrame(rows, "subject_id long, ts timestamp_ntz, carbs double")).collect()
    assert sorted(map(tuple, found)) == [(1, at(9, 59, 59), 30.0), (1, at(11, 59, 59), 30.0), (2, at(8, 0, 0), 40.0)]


def test_subjects_need_thirty_meals(spark):
    rows = [(s, DAY + dt.timedelta(hours=3 * k), 30.0) for s, n in ((1, 29), (2, 30)) for k in range(n)]
    found = meals.subject_meal_eligibility(spark.createDataFrame(rows, "subject_id long, meal_ts timestamp_ntz, carbs double"))
    assert {r.subject_id: r.eligible for r in found.collect()} == {1: False, 2: True}


def test_entropy_of_a_series(spark):
    df = spark.createDataFrame([(0, [100.0] * 30), (1, [1.0, 0.0, 1.0]), (2, [0.0, 0.0]), (3, None)], "k int, x array<double>")
    found = {r.k: r.h for r in df.select("k", series.value_entropy("x").alias("h")).collect()}
    assert found == {0: pytest.approx(4.906891, abs=1e-6), 1: pytest.approx(1.0), 2: 0.0, 3: None}
