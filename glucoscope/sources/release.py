"""Release of readings and pump entries for research: new identities, shifted dates, rare details withheld."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_ALIKE = 5
SHIFTS = 52


def released_persons(subjects: DataFrame, readings: DataFrame, secret: str, least_alike: int = LEAST_ALIKE) -> DataFrame:
    """New identity, weeks to move back, decade of birth and sex of each subject with readings, demo accounts left out.

    Identity and weeks follow from a hash of the secret and the subject, so releases with one
    secret fit together.  Decade and sex are NULL where fewer than ``least_alike`` persons share the two.
    """
    digest = F.sha2(F.concat(F.lit(secret), F.col("subject_id").cast("string")), 256)
    persons = subjects.where("not is_demo").join(readings.select("subject_id").distinct(), "subject_id", "left_semi").select(
        "subject_id",
        F.substring(digest, 1, 16).alias("person"),
        (F.conv(F.substring(digest, 17, 8), 16, 10).cast("bigint") % SHIFTS + 1).cast("int").alias("weeks"),
        (F.floor(F.col("birth_year") / 10) * 10).cast("int").alias("birth_decade"),
        "sex",
    )
    common = persons.groupBy("birth_decade", "sex").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_alike)
    same = [F.col(f"p.{c}").eqNullSafe(F.col(f"c.{c}")) for c in ("birth_decade", "sex")]
    return persons.alias("p").join(common.alias("c"), same, "left").select("subject_id", "person", "weeks", "c.birth_decade", "c.sex")


def released_rows(rows: DataFrame, persons: DataFrame, values: list[str], details: tuple[str, ...] = ()) -> DataFrame:
    """``person``, the moved ``ts``, and the given columns of the rows and of their persons.

    Whole weeks keep weekdays, times of day and gaps.
    """
    moved = F.col("ts") - F.make_dt_interval(days=F.col("weeks") * 7)
    return rows.join(persons, "subject_id").select("person", moved.alias("ts"), *values, *details)
