"""What moves glucose: insulin corrections without food, alarms, and what users write in their notes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from glucoscope.operators.alignment import latest_reading, nearest_reading

MAX_APART_S = 300
CORRECTION_S = 4 * 3600
EFFECT_S = 2 * 3600


def _later(seconds: int):
    return F.col("ts") + F.make_dt_interval(secs=F.lit(seconds))


def lone_corrections(entries: DataFrame, clear_s: int = CORRECTION_S) -> DataFrame:
    """Boluses given with a recorded intake of 0 and no other bolus or intake within ``clear_s`` before or after.

    Entries are folded to one row per second and also join the days they reach into, so
    each (subject, day) is judged alone by its neighbours in time.
    """
    bolus, carbs = F.col("bolus_delivered_u") > 0, F.coalesce(F.col("carb_input_g") != 0, F.lit(False))
    active = entries.where(F.coalesce(bolus, F.lit(False)) | carbs).groupBy("subject_id", "ts").agg(
        F.count(F.lit(1)).alias("n"), F.max(F.when(bolus & (F.col("carb_input_g") == 0), F.col("bolus_delivered_u"))).alias("units")
    )
    reached = F.explode(F.sequence(F.to_date(_later(-clear_s)), F.to_date(_later(clear_s))))
    near = Window.partitionBy("subject_id", "_day").orderBy("ts")

    def clear(earlier, later):
        return F.coalesce(F.timestamp_diff("SECOND", earlier, later) > clear_s, F.lit(True))

    alone = clear(F.lag("ts").over(near), F.col("ts")) & clear(F.col("ts"), F.lead("ts").over(near))
    judged = active.withColumn("_day", reached).withColumn("_alone", alone)
    return judged.where((F.col("_day") == F.to_date("ts")) & F.col("_alone") & (F.col("n") == 1) & F.col("units").isNotNull()).select(
        "subject_id", "ts", "units"
    )


def correction_factors(readings: DataFrame, entries: DataFrame) -> DataFrame:
    """Median fall of glucose per unit of insulin over each subject's lone corrections, negative if it rose.

    Glucose is taken at the bolus and four hours later, from the nearest reading within five
    minutes; a correction that lacks either is left out.
    """
    values = readings.where("glucose is not null")
    given = nearest_reading(lone_corrections(entries), values.select("subject_id", "ts", F.col("glucose").alias("before")), MAX_APART_S, ["before"])
    after = values.select("subject_id", "ts", F.col("glucose").alias("after"))
    settled = nearest_reading(given.withColumn("ts", _later(CORRECTION_S)), after, MAX_APART_S, ["after"])
    return settled.groupBy("subject_id").agg(
        F.count(F.lit(1)).alias("n_corrections"), F.median((F.col("before") - F.col("after")) / F.col("units")).alias("drop_per_unit")
    )


def event_terms(entries: DataFrame) -> DataFrame:
    """``subject_id, ts, terms``: the alarm of each entry and the distinct words of its note, in lower case."""
    alarm = F.regexp_replace(F.lower("alarm"), r"(?U)^\s+|\s+\z", "")
    words = F.array_distinct(F.regexp_extract_all(F.lower("event_marker"), F.lit(r"([\p{L}\p{M}\p{Nd}]+)")))

    def kind(name, terms):
        return F.transform(F.coalesce(terms, F.array().cast("array<string>")), lambda t: F.struct(F.lit(name).alias("kind"), t.alias("term")))

    terms = F.concat(kind("alarm", F.array_compact(F.array(alarm))), kind("note", words))
    return entries.select("subject_id", "ts", F.filter(terms, lambda t: t["term"] != "").alias("terms")).where(F.size("terms") > 0)


def event_effects(readings: DataFrame, entries: DataFrame) -> DataFrame:
    """Glucose change in the two hours after each alarm and each word of a note, beside the usual change.

    Usual is the mean change from the subject's readings in the same clock hour on any
    day.  An entry counts with its latest reading, at most five minutes old, if a reading follows two hours on.
    """
    values = readings.where("glucose is not null").select("subject_id", "ts", "glucose")
    later = values.withColumnRenamed("glucose", "later")
    changes = nearest_reading(values.withColumns({"ts": _later(EFFECT_S), "at": F.col("ts")}), later, MAX_APART_S, ["later"], keep_all=True).select(
        "subject_id", F.col("at").alias("ts"), F.hour("at").alias("hour"), (F.col("later") - F.col("glucose")).alias("change")
    ).checkpoint()
    usual = changes.groupBy("subject_id", "hour").agg(F.avg("change").alias("usual"))
    moved = latest_reading(event_terms(entries), changes, MAX_APART_S, ["hour", "change"]).where("change is not null")
    return moved.join(usual, ["subject_id", "hour"]).select("subject_id", "change", "usual", F.inline("terms")).groupBy("kind", "term").agg(
        F.count(F.lit(1)).alias("n_events"), F.count_distinct("subject_id").alias("n_subjects"),
        F.avg("change").alias("mean_change"), F.avg("usual").alias("mean_usual"),
    )
