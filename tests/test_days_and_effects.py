"""Comparisons of days, corrections, event effects, the change feed and the research release, on series made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from glucoscope.operators.changes import daily_change_feed
from glucoscope.operators.days import clinic_review_list, control_shifts, unusual_days
from glucoscope.operators.effects import correction_factors, event_effects
from glucoscope.sources.release import released_persons, released_rows

READING = "subject_id long, ts timestamp_ntz, glucose double"
DOSE = "subject_id long, ts timestamp_ntz, bolus_delivered_u double, carb_input_g double"
NOTE = "subject_id long, ts timestamp_ntz, alarm string, event_marker string"
START = dt.datetime(2024, 3, 1)


def at(day: float, hour: float = 0, second: int = 0) -> dt.datetime:
    return START + dt.timedelta(days=day, hours=hour, seconds=second)


def full_day(subject: int, day: int, glucose: float, n: int = 288) -> list[tuple]:
    return [(subject, at(day, second=300 * k), glucose) for k in range(n)]


def test_review_list_puts_the_largest_loss_first(spark):
    rows = []
    for day in range(28):
        rows += full_day(1, day, 100.0 if day < 14 else 200.0)  # all time in range lost
        rows += full_day(2, day, 60.0 if day < 14 else 100.0)  # all of it won
    rows += full_day(3, 0, 100.0, 231) + full_day(3, 14, 100.0, 230)  # the second day is too sparse to count
    rows += full_day(4, 0, 100.0) + full_day(4, 14, 100.0)  # 14 days apart: one day in each span
    got = {r.subject_id: r for r in clinic_review_list(spark.createDataFrame(rows, READING)).collect()}
    assert [got[k].place for k in (1, 4, 2, 3)] == [1, 2, 3, 4]
    assert (got[1].days_recent, got[1].days_previous, got[1].in_range_recent, got[1].in_range_previous, got[1].change) == (14, 14, 0, 100, -100)
    assert (got[2].hypo_recent, got[2].hypo_previous, got[2].last_day) == (0, 100, at(27).date())
    assert got[3][1:] == (at(0).date(), 1, 0, pytest.approx(231 / 2.88), None, 0, None, None, 4)
    assert clinic_review_list(spark.createDataFrame([], READING)).count() == 0


def test_control_shift_is_where_the_level_changed(spark):
    rows = []
    for k in range(30):
        day = k if k < 16 else k + 5  # missing days are skipped
        rows += full_day(1, day, 150.0 if k < 16 else 120.0) + full_day(2, day, 111.1)
        rows += full_day(3, day, 100.0) if k < 27 else []
    switches = spark.createDataFrame([(1, at(20))], "subject_id long, switch_ts timestamp_ntz")
    for more in (0, 10):
        readings = spark.createDataFrame([(s, t, g + more) for s, t, g in rows], READING)
        got = {r.subject_id: tuple(r)[1:] for r in control_shifts(readings, switches).collect()}
        assert got[1] == (30, at(21).date(), 150 + more, 120 + more, pytest.approx(1), at(20))
        # Equal days have nothing to explain, and the earliest cut counts.
        assert got[2] == (30, at(14).date(), pytest.approx(111.1 + more), pytest.approx(111.1 + more), 0, None)
        assert set(got) == {1, 2}


def test_most_similar_day(spark):
    def hourly(subject, day, glucose, hours=24):
        return [(subject, at(day, h), glucose + h) for h in range(hours)]

    rows = hourly(1, 0, 100.0) + hourly(1, 1, 103.0) + hourly(1, 5, 100.0) + hourly(1, 6, 106.0) + hourly(1, 7, 100.0, 23) + hourly(2, 0, 90.0)
    got = {(r.subject_id, r.day): (r.nearest_day, r.distance) for r in unusual_days(spark.createDataFrame(rows, READING)).collect()}
    day = [at(k).date() for k in range(8)]
    assert got == {
        (1, day[0]): (day[5], 0.0), (1, day[5]): (day[0], 0.0), (1, day[1]): (day[0], 3.0), (1, day[6]): (day[1], 3.0), (2, day[0]): (None, None),
    }


def test_corrections_count_only_alone(spark):
    doses = [
        (1, at(0, 22), 2.0, 0.0),  # across midnight: 240 to 160
        (1, at(1, 2, 1), 1.0, 0.0), (1, at(1, 6, 1), None, 20.0),  # four hours before an intake
        (1, at(2, 6), 4.0, 0.0), (1, at(2, 9), None, 0.0), (1, at(2, 9), 0.0, None),  # neither dose nor intake matters
        (2, at(0, 6), 1.0, 0.0), (2, at(0, 6), 1.5, 0.0),  # two at one time
        (2, at(1, 6), 1.0, None), (2, at(2, 6), 1.0, 0.0),  # without a recorded intake of 0; without a later reading
    ]
    readings = [(1, at(0, 22, -300), 240.0), (1, at(0, 22, 300), 10.0), (1, at(1, 2), 160.0), (1, at(2, 6), 100.0), (1, at(2, 10), 140.0), (2, at(2, 6), 90.0)]
    got = correction_factors(spark.createDataFrame(readings, READING), spark.createDataFrame(doses, DOSE)).collect()
    assert [tuple(r) for r in got] == [(1, 2, 15.0)]


def test_effects_of_alarms_and_words(spark):
    readings = [(1, at(0, 8), 100.0), (1, at(0, 10), 150.0), (1, at(1, 8), 100.0), (1, at(1, 10, 300), 110.0), (1, at(2, 8), 80.0)]
    entries = [
        (1, at(0, 8, 300), " Low\tBattery \n", "Run, run! café Å9"), (1, at(1, 8), None, "…"),
        (1, at(2, 8), "LATE", "late"), (1, at(0, 9), "none near", None),
    ]
    got = {(r.kind, r.term): tuple(r)[2:] for r in event_effects(spark.createDataFrame(readings, READING), spark.createDataFrame(entries, NOTE)).collect()}
    assert got == {k: (1, 1, 50.0, 30.0) for k in [("alarm", "low\tbattery"), ("note", "run"), ("note", "café"), ("note", "å9")]}


def test_change_feed_follows_the_exports(spark):
    rows = [
        (1, 20, at(0, 1), 60.0), (1, 20, at(0, 1), 60.0), (1, 20, at(0, 2), None), (1, 20, None, 60.0),
        (1, 10, at(0, 1), 190.0), (1, 10, at(0, 2), 100.0), (1, 10, at(1, 2), 100.0),
        (1, 30, at(0, 1), 60.0), (1, 30, at(0, 2), 101.0),  # nothing that counts is new
        (1, 99, at(0, 3), 100.0),  # not a listed export
    ]
    uploads = spark.createDataFrame([(20, at(5)), (10, at(6)), (30, at(6))], "upload_id long, uploaded_at timestamp_ntz")
    feed = daily_change_feed(spark.createDataFrame(rows, "subject_id long, upload_id long, ts timestamp_ntz, glucose double"), uploads)
    first, second = at(0).date(), at(1).date()
    assert sorted(tuple(r) for r in feed.collect()) == [(10, 1, first, 1, 2, 1, 0, 0, 1), (10, 1, second, 0, 1, 0, 0, 0, 0), (20, 1, first, 0, 1, 0, 1, 0, 0)]


def test_release_hides_who_it_is(spark):
    # Made-up persons: five share decade and sex, one is alone with both, one is a demo account, one has no readings.
    people = [(7300032805, 1980, "F", False), *[(k, 1981 + k, "F", False) for k in range(4)], (5, None, "M", False), (6, 1985, "F", True), (7, 1985, "F", False)]
    subjects = spark.createDataFrame(people, "subject_id long, birth_year int, sex string, is_demo boolean")
    readings = spark.createDataFrame([(p[0], at(200, 3), 100.0) for p in people[:-1]] + [(8, at(0), 1.0)], READING)
    persons = released_persons(subjects, readings, "release-1")
    got = {r.person: tuple(r)[1:] for r in released_rows(readings, persons, ["glucose"], ("birth_decade", "sex")).collect()}
    assert len(got) == 6
    assert got["e67b7d0d3c716d21"] == (at(200 - 22 * 7, 3), 100.0, 1980, "F")
    assert sorted((r[2], r[3]) for r in got.values() if r[2]) == [(1980, "F")] * 5 and (None, None) in {r[2:] for r in got.values()}
