"""Incremental and streaming ingest: equal to the batch jobs, and safe to stop, restart and replay."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from glucoscope import jobs
from glucoscope.sources import ingest
from glucoscope.sources.tables import read_table
from glucoscope.streaming import incremental

FINAL_EQUALS_BATCH = [
    "cgm_incremental_merge",
    "pump_incremental_merge",
    "cgm_stream_ingest",
    "pump_stream_ingest",
    "mode_switch_stream",
    "daily_band_stream",
    "time_in_range_stream",
    "meal_anchor_stream",
]


def _split_exports(spark, tables_dir: str, table: str, parts: int) -> str:
    """Write the table as several files in shuffled row order, one file per future micro-batch."""
    folder = tempfile.mkdtemp(prefix=f"exports-{table}-")
    df = read_table(spark, tables_dir, table).withColumn("_part", F.pmod(F.xxhash64("upload_id", "row_index", "time_text"), F.lit(parts)))
    for i in range(parts):
        df.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))
    return folder


def _stage(src: str, dest: str, names: list[str]) -> None:
    """Make exports visible to the stream by linking their files into its source folder."""
    for n in names:
        for f in os.listdir(os.path.join(src, n)):
            if f.endswith(".parquet"):
                os.link(os.path.join(src, n, f), os.path.join(dest, f"{n}-{f}"))


CGM = "subject_id long, upload_id long, row_index long, date_text string, time_text string, sensor_glucose double, isig_value double, sensor_event string"
PUMP = "subject_id long, upload_id long, row_index long, date_text string, time_text string, alarm string, carb_input_g double, bolus_delivered_u double, basal_rate_u_h double, bg_reading double, event_marker string"


def _readings_of(day: int, subject: int = 1, n: int = 240, upload: int = 1):
    """Sensor rows made up for the test, every five minutes of one day of January 2024."""
    return [(subject, upload, k, f"1/{day}/2024", f"{k // 12}:{k % 12 * 5:02}:00", 100.0 + day, None, None) for k in range(n)]


def test_a_step_reads_only_files_of_its_uploads(spark, odd, monkeypatch):
    work, seen = tempfile.mkdtemp(prefix="layout-"), []
    apply = incremental.apply_rows
    monkeypatch.setattr(incremental, "apply_rows", lambda rows, *rest: (seen.append((rows.select("upload_id").distinct().count(), set(rows.inputFiles()))), apply(rows, *rest)))
    rows, uploads = read_table(spark, odd, "cgm_rows"), read_table(spark, odd, "uploads")
    steps = incremental.merge_cgm_exports(spark, rows, uploads, f"{work}/readings", f"{work}/ledger", uploads_per_step=2)
    assert steps == len(seen) > 1 and all(n <= 2 for n, _ in seen)
    assert sum(len(files) for _, files in seen) == len(set().union(*(files for _, files in seen)))
