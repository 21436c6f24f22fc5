"""Apply device exports to the readings or pump-entry table in arrival order, restartably.

A ledger table records every applied upload.  Unapplied uploads are numbered in ``(uploaded_at,
upload_id)`` order and so many of them form a step that it is worth a job; it adds their rows and
then appends them to the ledger.  A stop anywhere leaves either the ledger without the step (it is applied
again on restart, which the idempotent merge makes harmless) or the step fully recorded.
Within one step the uploads' rows are merged together; the merge rules do not
depend on order, so the result equals applying them one by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glucoscope.operators.sequence import ordinal
from glucoscope.session import work_dir
from glucoscope.streaming.tables import DEFAULT_BUCKETS, PUMP_ENTRIES, READINGS, MergeRule, append, path_exists


#: Export rows that a step adds, on average; every step has fixed costs, so small uploads share one.
STEP_ROWS = 50_000_000


def pending_uploads(spark: SparkSession, uploads: DataFrame, ledger_path: str, per_step: int) -> DataFrame:
    """Uploads that the ledger does not list, ``per_step`` of them in arrival order to each ``step``."""
    todo, first = uploads.select("upload_id", "uploaded_at"), 0
    if path_exists(spark, ledger_path):
        ledger = spark.read.parquet(ledger_path)
        todo = todo.join(ledger.select("upload_id"), "upload_id", "left_anti")
        first = (ledger.agg(F.max("step")).first()[0] or 0) + 1
    todo = todo.withColumn("_arrival", F.struct("uploaded_at", "upload_id"))
    step = (F.floor(F.col("_place") / per_step) + first).alias("step")
    return todo.join(ordinal(todo, "_arrival", "_place"), "_arrival").select("upload_id", "uploaded_at", step).checkpoint()


def apply_rows(rows: DataFrame, table_path: str, rule: MergeRule, buckets: int = DEFAULT_BUCKETS) -> None:
    """Add the rows of some uploads to the table."""
    append(rule.entries(rows), table_path, rule.merge, buckets)


def merge_exports(spark: SparkSession, rows: DataFrame, uploads: DataFrame, table_path: str, ledger_path: str, rule: MergeRule,
                  uploads_per_step: int | None = None, max_steps: int | None = None, buckets: int = DEFAULT_BUCKETS) -> int:
    """Apply unapplied exports step by step until none is left (or ``max_steps``); returns steps run.

    A step takes ``uploads_per_step`` exports, or without it as many as have ``STEP_ROWS`` rows on average.
    The rows are laid out by step once, so that each step reads only the files of its own uploads.
    """
    if uploads_per_step is None:
        uploads_per_step = max(1, STEP_ROWS * uploads.count() // max(1, rows.count()))
    todo = pending_uploads(spark, uploads, ledger_path, uploads_per_step)
    first, last = todo.agg(F.min("step"), F.max("step")).first()
    if first is None:
        return 0
    last = last if max_steps is None else min(last, first + max_steps - 1)
    staged = work_dir(spark, "exports-by-step")
    due = todo.where(F.col("step") <= last)
    # Uploads are cut into ranges of rows, so a large one is written by several tasks.
    by_step = rows.join(due.select("upload_id", "step"), "upload_id").repartitionByRange("step", "upload_id", "row_index")
    by_step.write.partitionBy("step").parquet(staged)
    for step in range(first, last + 1):
        # Uploads without rows leave no folder.
        if path_exists(spark, folder := f"{staged}/step={step}"):
            apply_rows(spark.read.schema(rows.schema).parquet(folder), table_path, rule, buckets)
        due.where(F.col("step") == step).coalesce(1).write.mode("append").parquet(ledger_path)
    return last - first + 1


def merge_cgm_exports(spark: SparkSession, cgm_rows: DataFrame, uploads: DataFrame, table_path: str,
                      ledger_path: str, **options) -> int:
    """Readings table: one row per subject and instant, largest glucose and isig, smallest event."""
    return merge_exports(spark, cgm_rows, uploads, table_path, ledger_path, READINGS, **options)


def merge_pump_exports(spark: SparkSession, pump_rows: DataFrame, uploads: DataFrame, table_path: str,
                       ledger_path: str, **options) -> int:
    """Pump-entry table: an entry is stored once however many exports carry it."""
    return merge_exports(spark, pump_rows, uploads, table_path, ledger_path, PUMP_ENTRIES, **options)
