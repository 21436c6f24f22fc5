"""Insulin totals, sensor accuracy and sensor sessions on small series made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from glucoscope.operators.insulin import insulin_daily_totals
from glucoscope.operators.sensors import sensor_accuracy, sensor_sessions

ENTRY = "subject_id long, ts timestamp_ntz, bolus_delivered_u double, carb_input_g double, basal_rate_u_h double"
SENSOR_ROW = "subject_id long, upload_id long, ts timestamp_ntz, glucose double, event string"
METER_ROW = "subject_id long, ts timestamp_ntz, bg_reading double"
UPLOAD = "upload_id long, sensor_model string"


def at(day: int, hour: int = 0, minute: int = 0, second: int = 0) -> dt.datetime:
    return dt.datetime(2024, 5, day, hour, minute, second)


def _totals(spark, rows):
    got = insulin_daily_totals(spark.createDataFrame(rows, ENTRY)).orderBy("subject_id", "day").collect()
    return [(r.subject_id, r.day.day, r.bolus_u, r.basal_u, r.total_u, r.basal_hours, r.carbs_g) for r in got]


def test_basal_rate_is_split_at_midnight(spark):
    rows = [(1, at(1, 22), None, None, 1.0), (1, at(2, 2), None, None, 0.0), (1, at(2, 3), 4.0, 30.0, None)]
    assert _totals(spark, rows) == [(1, 1, 0.0, 2.0, 2.0, 2.0, 0.0), (1, 2, 4.0, 2.0, 6.0, 3.0, 30.0)]


def test_rate_runs_over_days_without_entries_and_ends_with_the_last_entry(spark):
    rows = [
        (1, at(1, 6), 1.0, None, None), (1, at(1, 12), None, -5.0, 0.5), (1, at(1, 12), None, None, 2.0),
        (1, at(4, 1), 3.0, None, None), (1, at(4, 1), -1.0, None, None),
        (2, at(3, 5), None, 10.0, None),
    ]
    assert _totals(spark, rows) == [
        (1, 1, 1.0, 24.0, 25.0, 12.0, -5.0), (1, 2, 0.0, 48.0, 48.0, 24.0, 0.0), (1, 3, 0.0, 48.0, 48.0, 24.0, 0.0),
        (1, 4, 2.0, 2.0, 4.0, 1.0, 0.0), (2, 3, 0.0, 0.0, 0.0, 0.0, 10.0),
    ]
    assert _totals(spark, []) == []


def test_meter_values_take_the_nearest_reading(spark):
    sensor = [
        (1, 10, at(1, 23, 58), 100.0, None), (1, 11, at(1, 23, 58), None, None),
        (1, 12, at(2, 0, 2), 200.0, None), (1, 12, at(2, 5), 90.0, None), (1, 12, at(2, 5, 4), None, None),
    ]
    meter = [
        (1, at(2, 0, 0), 80.0), (1, at(2, 0, 0), 80.0),  # equally near: the earlier one, across midnight
        (1, at(2, 0, 7), 100.0),  # exactly 300 seconds after
        (1, at(2, 0, 7, 1), 100.0),  # too late
        (1, at(2, 5, 4), 100.0),  # the reading at that time has no value
        (1, at(2, 5), 0.0), (2, at(2, 5), 90.0),
    ]
    uploads = [(10, "B"), (11, "A"), (12, None)]
    got = sensor_accuracy(spark.createDataFrame(sensor, SENSOR_ROW), spark.createDataFrame(meter, METER_ROW), spark.createDataFrame(uploads, UPLOAD))
    rows = {r.sensor_model: (r.n_pairs, r.mard_pct, r.bias) for r in got.collect()}
    assert rows == {"A": (1, pytest.approx(25.0), 20.0), None: (2, pytest.approx(55.0), 45.0)}


def test_sensor_sessions_span_midnight(spark):
    changed = "SENSOR CHANGED"
    rows = [
        (1, 10, at(1, 8), 120.0, None),  # before the first sensor
        (1, 10, at(1, 9), None, changed), (1, 11, at(1, 9), None, changed),
        (1, 10, at(1, 10), 100.0, None), (1, 10, at(1, 10, 5), None, None), (1, 10, at(1, 10, 10), 101.0, None),
        (1, 10, at(3, 1), 102.0, None), (1, 10, at(3, 2), None, None),
        (1, 10, at(3, 4), 99.0, changed), (1, 10, at(3, 4, 5), 98.0, "CALIBRATION"),
        (1, 10, at(3, 5), None, changed),
    ]
    uploads = [(10, "B"), (11, "A")]
    got = sensor_sessions(spark.createDataFrame(rows, SENSOR_ROW), spark.createDataFrame(uploads, UPLOAD)).orderBy("start_ts").collect()
    assert [tuple(r)[1:] for r in got] == [
        (at(1, 9), "A", 6, 3, at(3, 1), 40 * 3600, 38 * 3600 + 50 * 60),
        (at(3, 4), "B", 2, 0, at(3, 4, 5), 300, 300),
        (at(3, 5), "B", 1, 1, None, None, None),
    ]
