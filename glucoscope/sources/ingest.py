"""Turn raw export rows into clean readings and pump entries, and list rows that fail validation.

Exports of one subject overlap by days and some rows repeat exactly, so the same
reading can arrive several times under different uploads.  Ingest folds them to
one row per ``(subject_id, ts)`` with order-free rules (largest glucose and isig,
smallest event text); because the rules are commutative and idempotent the
result does not depend on row order, export order or how often a row is seen,
which is what lets the incremental and streaming paths reuse them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glucoscope.functions.timeparse import (
    date_is_valid,
    nan_to_null,
    parse_local_ts,
    time_is_valid,
)

READING_COLUMNS = ["subject_id", "ts", "glucose", "isig", "event"]
PUMP_VALUE_COLUMNS = [
    "alarm",
    "carb_input_g",
    "bolus_delivered_u",
    "basal_rate_u_h",
    "bg_reading",
    "event_marker",
]
PUMP_ENTRY_COLUMNS = ["subject_id", "ts", *PUMP_VALUE_COLUMNS]
PUMP_DOUBLE_COLUMNS = ["carb_input_g", "bolus_delivered_u", "basal_rate_u_h", "bg_reading"]


def parsed_cgm_rows(cgm_rows: DataFrame) -> DataFrame:
    """Raw sensor rows with a parsed ``ts`` and NaN turned into NULL; rows keep their export keys."""
    return cgm_rows.select(
        "subject_id",
        "upload_id",
        "row_index",
        parse_local_ts("date_text", "time_text").alias("ts"),
        nan_to_null("sensor_glucose").alias("glucose"),
        nan_to_null("isig_value").alias("isig"),
        F.col("sensor_event").alias("event"),
    )


def merge_readings(rows: DataFrame) -> DataFrame:
    """Fold rows with columns ``subject_id, ts, glucose, isig, event`` to one row per instant.

    ``max`` and ``min`` skip NULL, so a reading is NULL only when every copy is.
    The aggregate is partial on the map side, so repeats collapse before the shuffle.
    Rows without a time form no reading.
    """
    return _with_time(
        rows.groupBy("subject_id", "ts").agg(
            F.max("glucose").alias("glucose"),
            F.max("isig").alias("isig"),
            F.min("event").alias("event"),
            F.count("ts").alias("_timed"),
        )
    )


def _with_time(grouped: DataFrame) -> DataFrame:
    """Drop the group of rows whose time did not parse, after the aggregate.

    Testing ``ts`` before the aggregate would be copied into the scan's filter and
    parse every row's text twice; the aggregate's own count of times cannot be moved
    below it, so the text is parsed once.
    """
    return grouped.where(F.col("_timed") > 0).drop("_timed")


def ingest_cgm(cgm_rows: DataFrame) -> DataFrame:
    """Clean readings table: one row per ``(subject_id, ts)``; unparseable rows are left to quarantine."""
    return merge_readings(parsed_cgm_rows(cgm_rows).select(*READING_COLUMNS))


def parsed_pump_rows(pump_rows: DataFrame) -> DataFrame:
    """Raw pump rows with a parsed ``ts`` and NaN turned into NULL in the numeric value columns."""
    values = [nan_to_null(c).alias(c) if c in PUMP_DOUBLE_COLUMNS else F.col(c) for c in PUMP_VALUE_COLUMNS]
    return pump_rows.select(
        "subject_id",
        "upload_id",
        "row_index",
        parse_local_ts("date_text", "time_text").alias("ts"),
        *values,
    )


def ingest_pump(pump_rows: DataFrame) -> DataFrame:
    """Clean pump-entry table: each distinct entry once, however many exports carry it.

    Two different entries at the same second (say two carbohydrate amounts) stay two rows.
    """
    entries = parsed_pump_rows(pump_rows).groupBy(*PUMP_ENTRY_COLUMNS).agg(F.count("ts").alias("_timed"))
    return _with_time(entries)


def unparsed_rows(rows: DataFrame) -> DataFrame:
    """Export rows as they came whose date or time does not parse, with the ``reason``; ingest leaves them out."""
    reason = F.when(date_is_valid("date_text"), "bad_time").otherwise("bad_date")
    return rows.where(parse_local_ts("date_text", "time_text").isNull()).withColumn("reason", reason)


def _upload_status(rows: DataFrame, uploads: DataFrame) -> DataFrame:
    """For each distinct ``(upload_id, subject_id)`` among the rows, the upload-level failure, if any.

    Working on distinct pairs keeps the join with ``uploads`` small: the row table
    only meets the (normally empty) list of bad pairs.
    """
    pairs = rows.select("upload_id", "subject_id").distinct()
    known = uploads.select("upload_id", F.col("subject_id").alias("upload_subject_id"))
    return (
        pairs.join(known, "upload_id", "left")
        .select(
            "upload_id",
            "subject_id",
            F.when(F.col("upload_subject_id").isNull(), F.lit("unknown_upload"))
            .when(
                F.col("subject_id").isNull() | (F.col("upload_subject_id") != F.col("subject_id")),
                F.lit("subject_mismatch"),
            )
            .alias("upload_reason"),
        )
        .where(F.col("upload_reason").isNotNull())
    )


def _quarantine(rows: DataFrame, uploads: DataFrame, value_rule: tuple[str, object]) -> DataFrame:
    reason_name, value_failed = value_rule
    bad_pairs = _upload_status(rows, uploads)
    joined = rows.join(bad_pairs, ["upload_id", "subject_id"], "left")
    # The combined parse is NULL exactly when the date or the time is invalid, so the
    # slower per-part checks run only on the rare rows it rejects.
    unparsed = parse_local_ts("date_text", "time_text").isNull()
    reason = (
        F.when(unparsed & ~date_is_valid("date_text"), F.lit("bad_date"))
        .when(unparsed & ~time_is_valid("time_text"), F.lit("bad_time"))
        .when(F.col("upload_reason").isNotNull(), F.col("upload_reason"))
        .when(F.coalesce(value_failed, F.lit(False)), F.lit(reason_name))
    )
    return (
        joined.select("upload_id", "row_index", "subject_id", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def cgm_quarantine(cgm_rows: DataFrame, uploads: DataFrame, low: float = 40.0, high: float = 400.0) -> DataFrame:
    """Sensor rows failing validation, one row per failing row, with the first failed rule.

    Rules in order: ``bad_date``, ``bad_time``, ``unknown_upload``, ``subject_mismatch``
    and ``out_of_range`` (a glucose number outside ``[low, high]``).
    """
    g = F.col("sensor_glucose")
    out_of_range = g.isNotNull() & ~F.isnan(g) & ((g < low) | (g > high))
    return _quarantine(cgm_rows, uploads, ("out_of_range", out_of_range))


def pump_quarantine(pump_rows: DataFrame, uploads: DataFrame) -> DataFrame:
    """Pump rows failing validation: the upload rules as for sensor rows, then ``negative_carbs``."""
    return _quarantine(pump_rows, uploads, ("negative_carbs", F.col("carb_input_g") < 0))
