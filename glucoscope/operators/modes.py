"""Pump-mode change points and the mode of every sensor reading.

The pump logs ``AUTO MODE ACTIVE PLGM OFF`` when it switches to automatic mode.
A subject's switch is the earliest exact marker; later markers are ignored.
Readings are then split into the part up to and including the switch and the
part after it.  By default the first part is named "Auto Mode" and the second
"Manual Mode", the reverse of the usual reading; ``before_mode`` chooses the naming.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

AUTO_MODE_MARKER = "AUTO MODE ACTIVE PLGM OFF"
AUTO = "Auto Mode"
MANUAL = "Manual Mode"
MODES = (MANUAL, AUTO)
DAY_GROUPS = 32


def mode_switch_times(pump: DataFrame, marker: str = AUTO_MODE_MARKER, keys: tuple[str, ...] = ("subject_id",)) -> DataFrame:
    """Earliest exact, case-sensitive marker time per subject: ``(*keys, switch_ts)``."""
    return (
        pump.where(F.col("alarm") == F.lit(marker))
        .where(F.col("ts").isNotNull())
        .groupBy(*keys)
        .agg(F.min("ts").alias("switch_ts"))
    )


def mode_column(before_mode: str = "auto") -> F.Column:
    """Mode name of a reading given ``ts`` and ``switch_ts``; the switch instant belongs to the first part."""
    first, second = (AUTO, MANUAL) if before_mode == "auto" else (MANUAL, AUTO)
    return F.when(F.col("ts") <= F.col("switch_ts"), F.lit(first)).otherwise(F.lit(second))


def readings_by_mode(readings: DataFrame, switches: DataFrame, before_mode: str = "auto") -> DataFrame:
    """Non-missing readings of subjects with a switch, tagged with mode and calendar day.

    The switches table has one row per subject.  It is repeated for each of ``DAY_GROUPS``
    groups of days, and readings meet it by subject and group, so the readings of a subject
    with outsized volume are spread over as many tasks.
    """
    present = readings.where(F.col("glucose").isNotNull()).select("subject_id", "ts", "glucose")
    grouped = present.withColumn("_days", F.pmod(F.xxhash64(F.to_date("ts")), F.lit(DAY_GROUPS)).cast("int"))
    repeated = switches.withColumn("_days", F.explode(F.sequence(F.lit(0), F.lit(DAY_GROUPS - 1))))
    return grouped.join(repeated, ["subject_id", "_days"]).select(
        "subject_id",
        "ts",
        "glucose",
        mode_column(before_mode).alias("mode"),
        F.to_date("ts").alias("day"),
    )


def normalise_alarm(alarm: str | F.Column) -> F.Column:
    """Alarm text trimmed, with inner white space runs collapsed and upper-cased."""
    c = F.col(alarm) if isinstance(alarm, str) else alarm
    return F.upper(F.regexp_replace(F.trim(c, F.lit(" \t\n\r\f\u000b")), r"\s+", " "))


def switch_marker_audit(parsed_pump_rows: DataFrame, marker: str = AUTO_MODE_MARKER) -> DataFrame:
    """Alarm texts that normalise to the marker but differ from it, so the switch rule ignores them.

    One row per subject and stored alarm text with the row count (repeats included)
    and the earliest parsed time.
    """
    near = parsed_pump_rows.where(
        (F.col("alarm") != F.lit(marker)) & (normalise_alarm("alarm") == F.lit(marker))
    )
    return near.groupBy("subject_id", "alarm").agg(
        F.count(F.lit(1)).alias("n"), F.min("ts").alias("first_ts")
    )
