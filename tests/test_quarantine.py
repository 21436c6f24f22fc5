"""Quarantine rules on hand-made export rows, one failing rule each, in rule order."""

from __future__ import annotations

import datetime as dt

from glucoscope.sources import ingest
from glucoscope.sources.tables import CGM_ROWS, UPLOADS

# Made-up export rows for the test; upload 1 belongs to subject 10.
ROWS = [
    (10, 1, 0, "4/20/2025", "6:05:00", 120.0, None, None),  # valid
    (10, 1, 1, "2/30/2025", "6:10:00", 120.0, None, None),  # impossible date
    (10, 1, 2, "4/20/2025", "6:75:00", 120.0, None, None),  # impossible time
    (10, 1, 3, "2/30/2025", "6:75:00", 500.0, None, None),  # both bad: the date rule comes first
    (10, 9, 4, "4/20/2025", "6:20:00", 120.0, None, None),  # upload not listed
    (11, 1, 5, "4/20/2025", "6:25:00", 120.0, None, None),  # upload of another subject
    (10, 1, 6, "4/20/2025", "6:30:00", 401.0, None, None),  # glucose out of range
    (10, 1, 7, "4/20/2025", "6:35:00", float("nan"), None, None),  # missing value is not out of range
]
UPLOAD_ROWS = [(1, 10, "SN1", "P1", "S1", dt.datetime(2025, 5, 1), "export.csv")]


def test_cgm_quarantine_reasons(spark):
    rows = spark.createDataFrame(ROWS, CGM_ROWS)
    uploads = spark.createDataFrame(UPLOAD_ROWS, UPLOADS)
    got = {r["row_index"]: r["reason"] for r in ingest.cgm_quarantine(rows, uploads).collect()}
    assert got == {
        1: "bad_date",
        2: "bad_time",
        3: "bad_date",
        4: "unknown_upload",
        5: "subject_mismatch",
        6: "out_of_range",
    }


def test_ingest_skips_rows_that_do_not_parse(spark):
    rows = spark.createDataFrame(ROWS, CGM_ROWS)
    got = sorted((r["subject_id"], r["ts"].strftime("%H:%M")) for r in ingest.ingest_cgm(rows).collect())
    assert got == [(10, "06:05"), (10, "06:20"), (10, "06:30"), (10, "06:35"), (11, "06:25")]


def test_rows_left_out_of_ingest_keep_their_columns(spark):
    rows = spark.createDataFrame(ROWS, CGM_ROWS)
    found = ingest.unparsed_rows(rows)
    assert found.columns == [*rows.columns, "reason"]
    assert sorted((r["row_index"], r["reason"]) for r in found.collect()) == [(1, "bad_date"), (2, "bad_time"), (3, "bad_date")]
