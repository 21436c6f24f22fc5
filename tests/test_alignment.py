"""As-of join forward on hand-built series, checked against a brute-force scan."""

from __future__ import annotations

import datetime as dt
import random

from glucoscope.operators.alignment import asof_forward

BASE = dt.datetime(2024, 5, 1, 0, 0, 0)


def _brute(events, readings):
    out = {}
    for s, t in events:
        later = [r for s2, r in readings if s2 == s and r >= t]
        out[(s, t)] = min(later) if later else None
    return out


def _run(spark, events, readings):
    ev = spark.createDataFrame(events, "subject_id LONG, meal_ts TIMESTAMP_NTZ")
    rd = spark.createDataFrame(readings, "subject_id LONG, ts TIMESTAMP_NTZ")
    return {(r["subject_id"], r["meal_ts"]): r["anchor_ts"] for r in asof_forward(ev, rd).collect()}


def test_asof_cases(spark):
    def at(minutes):
        return BASE + dt.timedelta(minutes=minutes)

    readings = [(1, at(0)), (1, at(5)), (1, at(10)), (1, at(600)), (1, at(601)), (2, at(59))]
    events = [
        (1, at(3)),    # next reading two minutes later
        (1, at(5)),    # an exact match counts
        (1, at(11)),   # a ten-hour outage: the anchor is buckets later
        (1, at(700)),  # no later reading
        (2, at(0)),    # another subject, same bucket
        (3, at(0)),    # a subject without readings
    ]
    assert _run(spark, events, readings) == _brute(events, readings)


def test_asof_random_against_brute_force(spark):
    rnd = random.Random(5)
    readings = sorted({(rnd.randint(1, 3), BASE + dt.timedelta(seconds=rnd.randint(0, 3 * 86400))) for _ in range(400)})
    events = sorted({(rnd.randint(1, 4), BASE + dt.timedelta(seconds=rnd.randint(0, 4 * 86400))) for _ in range(150)})
    assert _run(spark, events, readings) == _brute(events, readings)
