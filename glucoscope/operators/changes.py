"""Which days' glucose counts each arriving export changed, so that late data can correct issued reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

COUNTS = {"readings": lambda g: g.isNotNull(), "hypo": lambda g: g < 70, "hyper": lambda g: g > 180}


def daily_change_feed(sensor_rows: DataFrame, uploads: DataFrame) -> DataFrame:
    """Per export, subject and day whose counts it changed: readings, those below 70 and above 180, before and after.

    ``sensor_rows`` are parsed export rows.  Exports count in order of arrival (``uploaded_at``, then
    ``upload_id``), and a reading keeps the largest glucose that any of them gave it.  No export is
    replayed: within a reading's own rows a running maximum shows what each row changed, and a
    running sum of the changes gives a day's counts.
    """
    arrival = ["uploaded_at", "upload_id"]
    rows = sensor_rows.where("glucose is not null and ts is not null").select("subject_id", "upload_id", "ts", "glucose")
    rows = rows.join(uploads.select("upload_id", "uploaded_at"), "upload_id")
    known = F.max("glucose").over(Window.partitionBy("subject_id", "ts").orderBy(*arrival).rowsBetween(Window.unboundedPreceding, -1))

    def counted(test, glucose: Column) -> Column:
        return F.coalesce(test(glucose), F.lit(False)).cast("long")

    now = F.greatest("known", "glucose")
    changed = rows.withColumn("known", known).where(F.col("known").isNull() | (F.col("glucose") > F.col("known")))
    steps = changed.groupBy(*arrival, "subject_id", F.to_date("ts").alias("day")).agg(
        *[F.sum(counted(test, now) - counted(test, F.col("known"))).alias(name) for name, test in COUNTS.items()]
    ).where(" or ".join(f"{name} != 0" for name in COUNTS))
    so_far = Window.partitionBy("subject_id", "day").orderBy(*arrival).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after = {f"{name}_after": F.sum(name).over(so_far) for name in COUNTS}
    sides = [c for name in COUNTS for c in ((F.col(f"{name}_after") - F.col(name)).alias(f"{name}_before"), F.col(f"{name}_after"))]
    return steps.withColumns(after).select("upload_id", "subject_id", "day", *sides)
