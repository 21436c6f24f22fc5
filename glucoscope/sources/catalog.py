"""Export bookkeeping: what each upload carries, how exports overlap, how late they arrive, table sizes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glucoscope.functions.timeparse import parse_local_ts


def table_shape(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: rows (repeats included), stored columns and cells."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"),
            "n_rows",
            F.lit(len(df.columns)).cast("bigint").alias("n_columns"),
            (F.col("n_rows") * len(df.columns)).cast("bigint").alias("n_cells"),
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def _per_upload(rows: DataFrame, count_name: str) -> DataFrame:
    ts = parse_local_ts("date_text", "time_text")
    return rows.groupBy("upload_id").agg(
        F.count(F.lit(1)).alias(count_name), F.min(ts).alias("_first"), F.max(ts).alias("_last")
    )


def upload_catalog(uploads: DataFrame, device_models: DataFrame, cgm_rows: DataFrame, pump_rows: DataFrame) -> DataFrame:
    """One row per upload: normalised pump serial, device kinds, row counts and time span of its rows.

    The model list is a fixed reference table, so it is broadcast; the per-upload
    aggregates are partial on the map side and meet ``uploads`` in one join each.
    """
    kinds = F.broadcast(device_models.select("model_code", "device_kind"))
    pump_kind = kinds.select(F.col("model_code").alias("pump_model"), F.col("device_kind").alias("pump_kind"))
    sensor_kind = kinds.select(F.col("model_code").alias("sensor_model"), F.col("device_kind").alias("sensor_kind"))
    cgm = _per_upload(cgm_rows, "cgm_rows_n").select("upload_id", "cgm_rows_n", F.col("_first").alias("_cf"), F.col("_last").alias("_cl"))
    pump = _per_upload(pump_rows, "pump_rows_n").select("upload_id", "pump_rows_n", F.col("_first").alias("_pf"), F.col("_last").alias("_pl"))
    joined = (
        uploads.join(pump_kind, "pump_model", "left")
        .join(sensor_kind, "sensor_model", "left")
        .join(cgm, "upload_id", "left")
        .join(pump, "upload_id", "left")
    )
    return joined.select(
        "upload_id",
        "subject_id",
        F.upper(F.trim(F.col("pump_serial"), F.lit(" \t\n\r\f\u000b"))).alias("pump_serial"),
        "pump_kind",
        "sensor_kind",
        "uploaded_at",
        F.coalesce("cgm_rows_n", F.lit(0)).cast("bigint").alias("cgm_rows_n"),
        F.coalesce("pump_rows_n", F.lit(0)).cast("bigint").alias("pump_rows_n"),
        F.least("_cf", "_pf").alias("first_ts"),
        F.greatest("_cl", "_pl").alias("last_ts"),
    )


def export_overlap(cgm_rows: DataFrame) -> DataFrame:
    """Pairs of uploads of one subject sharing readings, with how many distinct instants they share.

    Rows are first reduced to the set of uploads holding each instant, then to the
    number of instants per distinct set; pairs are formed only from those few sets
    (each as large as the number of exports overlapping at one instant), never from
    the readings themselves.
    """
    ts = parse_local_ts("date_text", "time_text")
    holders = (
        cgm_rows.select("subject_id", "upload_id", ts.alias("ts"))
        .where(F.col("ts").isNotNull())
        .groupBy("subject_id", "ts")
        .agg(F.array_sort(F.collect_set("upload_id")).alias("ups"))
        .where(F.size("ups") > 1)
    )
    sets = holders.groupBy("subject_id", "ups").agg(F.count(F.lit(1)).alias("n"))
    pairs = sets.select(
        "subject_id", "n", F.posexplode("ups").alias("i", "upload_a"), "ups"
    ).select("subject_id", "n", "i", "upload_a", F.posexplode("ups").alias("j", "upload_b")).where("i < j")
    return pairs.groupBy("subject_id", "upload_a", "upload_b").agg(F.sum("n").cast("bigint").alias("shared_n"))


def export_latency(uploads: DataFrame, cgm_rows: DataFrame) -> DataFrame:
    """Seconds from each upload's newest sensor reading to its arrival; uploads without readings are absent."""
    ts = parse_local_ts("date_text", "time_text")
    last = cgm_rows.groupBy("upload_id").agg(F.max(ts).alias("last_reading_ts"))
    return uploads.join(last, "upload_id").select(
        "upload_id",
        "subject_id",
        "uploaded_at",
        "last_reading_ts",
        F.timestamp_diff("SECOND", F.col("last_reading_ts"), F.col("uploaded_at")).cast("bigint").alias("latency_s"),
    )
