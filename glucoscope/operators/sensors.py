"""How well sensors did: accuracy against finger-stick meter values, and the life of each sensor worn."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from glucoscope.operators.alignment import nearest_reading

SENSOR_CHANGED = "SENSOR CHANGED"
MAX_APART_S = 300


def _with_model(rows: DataFrame, uploads: DataFrame) -> DataFrame:
    """Rows with the sensor model that their export recorded, if any."""
    return rows.join(uploads.select("upload_id", "sensor_model"), "upload_id", "left")


def sensor_accuracy(sensor_rows: DataFrame, pump_rows: DataFrame, uploads: DataFrame, max_apart_s: int = MAX_APART_S) -> DataFrame:
    """Pairs of meter value and nearest reading per sensor model, their mean absolute relative difference and bias.

    ``sensor_rows`` and ``pump_rows`` are parsed export rows.  A meter value (above 0, each
    once per subject and second) takes the nearest reading at most ``max_apart_s`` away, the
    earlier of two.  A reading that several exports carry has the smallest model they name.
    """
    readings = (
        _with_model(sensor_rows.where("ts is not null"), uploads)
        .groupBy("subject_id", "ts")
        .agg(F.max("glucose").alias("glucose"), F.min("sensor_model").alias("sensor_model"))
        .where("glucose is not null")
    )
    meter = pump_rows.where("ts is not null and bg_reading > 0").select("subject_id", "ts", "bg_reading").distinct()
    pairs = nearest_reading(meter, readings, max_apart_s, ["glucose", "sensor_model"])
    difference = F.col("glucose") - F.col("bg_reading")
    return pairs.groupBy("sensor_model").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.avg(F.abs(difference) * 100 / F.col("bg_reading")).alias("mard_pct"),
        F.avg(difference).alias("bias"),
    )


def sensor_sessions(sensor_rows: DataFrame, uploads: DataFrame) -> DataFrame:
    """One row per sensor worn: model, readings, missing values, last value, life and longest gap in seconds.

    ``sensor_rows`` are parsed export rows.  A sensor starts where a row says
    ``SENSOR CHANGED`` and keeps all readings up to the subject's next start.  Readings are
    taken per (subject, day); what spans days is joined up from one row per sensor and day.
    """
    rows = sensor_rows.where("ts is not null")
    changed = F.col("event") == SENSOR_CHANGED
    starts = _with_model(rows.where(changed), uploads).groupBy("subject_id", F.col("ts").alias("start_ts")).agg(
        F.min("sensor_model").alias("sensor_model")
    )
    readings = rows.groupBy("subject_id", "ts").agg(F.max("glucose").alias("glucose"), F.max(F.when(changed, F.col("ts"))).alias("start"))

    by_day = Window.partitionBy("subject_id", "day").orderBy("ts").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    worn = readings.withColumn("day", F.to_date("ts")).withColumn("started", F.max("start").over(by_day))
    value_ts = F.when(F.col("glucose").isNotNull(), F.col("ts"))
    # The last value before this one on the same day, whichever sensor it came from.
    previous = F.last(value_ts, ignorenulls=True).over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    same = F.col("previous") >= F.coalesce("started", F.col("day").cast("timestamp_ntz"))
    parts = worn.withColumn("previous", previous).groupBy("subject_id", "day", "started").agg(
        F.count(F.lit(1)).alias("n"),
        F.count("glucose").alias("n_values"),
        F.min(value_ts).alias("first_value"),
        F.max(value_ts).alias("last_value"),
        F.max(F.when(same & value_ts.isNotNull(), F.timestamp_diff("SECOND", F.col("previous"), F.col("ts")))).alias("gap"),
    )

    # Readings before a day's first start belong to the latest sensor of the days before.
    in_order = Window.partitionBy("subject_id").orderBy("day", F.col("started").asc_nulls_first())
    of_sensor = Window.partitionBy("subject_id", "start_ts").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn(
        "start_ts", F.last("started", ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ).where("start_ts is not null")
    across = F.timestamp_diff("SECOND", F.last("last_value", ignorenulls=True).over(of_sensor), F.col("first_value"))
    sessions = parts.withColumn("across", across).groupBy("subject_id", "start_ts").agg(
        F.sum("n").alias("n_readings"),
        (F.sum("n") - F.sum("n_values")).alias("n_missing"),
        F.max("last_value").alias("last_value_ts"),
        F.greatest(F.max("gap"), F.max("across")).alias("longest_gap_s"),
    )
    return sessions.join(starts, ["subject_id", "start_ts"]).select(
        "subject_id", "start_ts", "sensor_model", "n_readings", "n_missing", "last_value_ts",
        F.timestamp_diff("SECOND", F.col("start_ts"), F.col("last_value_ts")).alias("life_s"), "longest_gap_s",
    )
