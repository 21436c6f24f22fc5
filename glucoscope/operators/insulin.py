"""Daily insulin and carbohydrate totals from pump entries.

A basal rate holds until the next one, which may be days later.  Inside a day the next rate
is found by a window over (subject, day); what runs across midnight is carried by a table of
one row per subject and day, so no task sees all entries of a subject.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from glucoscope.functions.timeparse import seconds_of_day

DAY_S = 86400


def _per_day(entries: DataFrame) -> DataFrame:
    """One row per subject and day with entries: its sums, its first and last rate, and the
    seconds and units of the rates that another one replaced on the same day."""
    moments = entries.groupBy("subject_id", F.to_date("ts").alias("day"), seconds_of_day("ts").alias("at")).agg(
        F.sum("bolus_delivered_u").alias("bolus"), F.sum("carb_input_g").alias("carbs"), F.max("basal_rate_u_h").alias("rate")
    )
    later = Window.partitionBy("subject_id", "day").orderBy(F.col("at").desc()).rowsBetween(Window.unboundedPreceding, -1)
    rated = F.col("rate").isNotNull()
    held = F.when(rated, F.min(F.when(rated, F.col("at"))).over(later) - F.col("at"))
    return moments.withColumn("held", held).groupBy("subject_id", "day").agg(
        F.coalesce(F.sum("bolus"), F.lit(0.0)).alias("bolus_u"),
        F.coalesce(F.sum("carbs"), F.lit(0.0)).alias("carbs_g"),
        F.coalesce(F.sum("held"), F.lit(0)).alias("held_s"),
        F.coalesce(F.sum(F.col("held") * F.col("rate")), F.lit(0.0)).alias("held_u"),
        F.min(F.when(rated, F.col("at"))).alias("first_at"),
        F.max(F.when(rated, F.struct("at", "rate"))).alias("last"),
        F.max("at").alias("end_at"),
    )


def insulin_daily_totals(entries: DataFrame) -> DataFrame:
    """Bolus and basal insulin, their total, hours with a known basal rate and carbohydrates per subject and day.

    Every day from a subject's first entry to the last has a row, also without entries.  Of
    several rates set in one second the largest counts, and the last rate runs until the
    subject's last entry of any kind.
    """
    order = Window.partitionBy("subject_id").orderBy("day")
    before = F.last("last.rate", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, -1))
    days = _per_day(entries).withColumns({"before": before, "next_day": F.lead("day").over(order)})

    end = F.when(F.col("next_day").isNull(), F.col("end_at")).otherwise(DAY_S)
    carried_s = F.when(F.col("before").isNotNull(), F.coalesce("first_at", end)).otherwise(0)
    last_s = F.coalesce(end - F.col("last.at"), F.lit(0))
    units = F.col("held_u") + carried_s * F.coalesce("before", F.lit(0.0)) + last_s * F.coalesce("last.rate", F.lit(0.0))
    running = F.coalesce("last.rate", "before")

    # Days up to the next one with entries have nothing but the running rate.
    until = F.coalesce(F.date_sub("next_day", 1), F.col("day"))
    all_days = days.select(
        "subject_id", "day", "bolus_u", "carbs_g", units.alias("units"), (F.col("held_s") + carried_s + last_s).alias("seconds"),
        running.alias("running"), F.explode(F.sequence("day", until)).alias("date"),
    )
    own = F.col("date") == F.col("day")
    gap_s = F.when(F.col("running").isNotNull(), DAY_S).otherwise(0)
    basal = F.when(own, F.col("units")).otherwise(gap_s * F.coalesce("running", F.lit(0.0))) / 3600
    return all_days.select(
        "subject_id",
        F.col("date").alias("day"),
        F.when(own, F.col("bolus_u")).otherwise(0.0).alias("bolus_u"),
        basal.alias("basal_u"),
        (F.when(own, F.col("bolus_u")).otherwise(0.0) + basal).alias("total_u"),
        (F.when(own, F.col("seconds")).otherwise(gap_s) / 3600).alias("basal_hours"),
        F.when(own, F.col("carbs_g")).otherwise(0.0).alias("carbs_g"),
    )
