"""Declared schemas of the device-export tables and a reader that enforces them.

Reading with a declared schema (rather than inferring) keeps column types stable
across exports and lets Parquet prune columns and push filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CGM_ROWS = T.StructType(
    [
        T.StructField("subject_id", T.LongType()),
        T.StructField("upload_id", T.LongType()),
        T.StructField("row_index", T.LongType()),
        T.StructField("date_text", T.StringType()),
        T.StructField("time_text", T.StringType()),
        T.StructField("sensor_glucose", T.DoubleType()),
        T.StructField("isig_value", T.DoubleType()),
        T.StructField("sensor_event", T.StringType()),
    ]
)

PUMP_ROWS = T.StructType(
    [
        T.StructField("subject_id", T.LongType()),
        T.StructField("upload_id", T.LongType()),
        T.StructField("row_index", T.LongType()),
        T.StructField("date_text", T.StringType()),
        T.StructField("time_text", T.StringType()),
        T.StructField("alarm", T.StringType()),
        T.StructField("carb_input_g", T.DoubleType()),
        T.StructField("bolus_delivered_u", T.DoubleType()),
        T.StructField("basal_rate_u_h", T.DoubleType()),
        T.StructField("bg_reading", T.DoubleType()),
        T.StructField("event_marker", T.StringType()),
    ]
)

UPLOADS = T.StructType(
    [
        T.StructField("upload_id", T.LongType()),
        T.StructField("subject_id", T.LongType()),
        T.StructField("pump_serial", T.StringType()),
        T.StructField("pump_model", T.StringType()),
        T.StructField("sensor_model", T.StringType()),
        T.StructField("uploaded_at", T.TimestampNTZType()),
        T.StructField("file_name", T.StringType()),
    ]
)

SUBJECTS = T.StructType(
    [
        T.StructField("subject_id", T.LongType()),
        T.StructField("site_code", T.StringType()),
        T.StructField("enrolled_on", T.DateType()),
        T.StructField("birth_year", T.IntegerType()),
        T.StructField("sex", T.StringType()),
        T.StructField("is_demo", T.BooleanType()),
    ]
)

DEVICE_MODELS = T.StructType(
    [
        T.StructField("model_code", T.StringType()),
        T.StructField("device_kind", T.StringType()),
        T.StructField("display_name", T.StringType()),
        T.StructField("reading_interval_s", T.IntegerType()),
        T.StructField("low_limit", T.DoubleType()),
        T.StructField("high_limit", T.DoubleType()),
    ]
)

EMBEDDINGS = T.StructType(
    [
        T.StructField("vec_id", T.LongType()),
        T.StructField("embedding", T.ArrayType(T.FloatType())),
        T.StructField("label", T.IntegerType()),
    ]
)

#: Export rows compress to a few bytes each, so Spark's usual split of 128 MB gives one task millions of them.
SPLIT = "spark.sql.files.maxPartitionBytes"
USUAL_SPLIT, EXPORT_SPLIT = "134217728b", "16m"

SCHEMAS = {
    "cgm_rows": CGM_ROWS,
    "pump_rows": PUMP_ROWS,
    "uploads": UPLOADS,
    "subjects": SUBJECTS,
    "device_models": DEVICE_MODELS,
    "embeddings": EMBEDDINGS,
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def use_small_splits(spark: SparkSession) -> None:
    """Let a task read and aggregate fewer export rows at once; a split size that the session sets itself stays."""
    if spark.conf.get(SPLIT) == USUAL_SPLIT:
        spark.conf.set(SPLIT, EXPORT_SPLIT)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table, with its declared schema when it has one."""
    use_small_splits(spark)
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))
