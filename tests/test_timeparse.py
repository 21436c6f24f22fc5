"""Export date and time text: accepted shapes, strict calendar checks and independence from the session zone."""

from __future__ import annotations

import datetime as dt

from glucoscope.functions.timeparse import date_is_valid, parse_local_ts, time_is_valid

CASES = [
    ("4/20/2025", "6:05:00", dt.datetime(2025, 4, 20, 6, 5)),
    ("04/20/2025", "06:05:00", dt.datetime(2025, 4, 20, 6, 5)),
    ("2/29/2024", "23:59:59", dt.datetime(2024, 2, 29, 23, 59, 59)),
    ("3/10/2024", "2:30:00", dt.datetime(2024, 3, 10, 2, 30)),  # a daylight-saving gap in many zones
    ("11/3/2024", "1:30:00", dt.datetime(2024, 11, 3, 1, 30)),  # a repeated hour in many zones
    ("2/29/2023", "10:00:00", None),
    ("2/30/2024", "10:00:00", None),
    ("13/1/2024", "1:00:00", None),
    ("0/1/2024", "1:00:00", None),
    ("4/20/2025", "24:00:00", None),
    ("4/20/2025", "6:05:60", None),
    ("4/20/2025", "6:5:00", None),
    (" 4/20/2025", "6:05:00", None),
    ("4/20/2025 ", "6:05:00", None),
    ("2025-04-20", "6:05:00", None),
    ("4/20/25", "6:05:00", None),
    ("2025-4/20/2025", "6:05:00", None),
    (None, "6:05:00", None),
    ("4/20/2025", None, None),
]


def test_parse_local_ts_in_any_session_zone(spark):
    df = spark.createDataFrame([(d, t) for d, t, _ in CASES], "d STRING, t STRING")
    want = [w for _, _, w in CASES]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ["UTC", "America/New_York", "Asia/Kolkata"]:
            spark.conf.set("spark.sql.session.timeZone", zone)
            got = [r[0] for r in df.select(parse_local_ts("d", "t")).collect()]
            assert got == want, zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_validity_checks_agree_with_parse(spark):
    df = spark.createDataFrame([(d, t) for d, t, _ in CASES], "d STRING, t STRING")
    rows = df.select(parse_local_ts("d", "t").alias("ts"), (date_is_valid("d") & time_is_valid("t")).alias("ok")).collect()
    assert [r["ts"] is not None for r in rows] == [r["ok"] for r in rows]
