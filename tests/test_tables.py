"""Reading of the export tables: how many rows one task gets."""

from glucoscope.sources.tables import SPLIT, read_table


def test_export_tables_are_read_in_small_splits_unless_the_session_sets_them(spark, sf001):
    before = spark.conf.get(SPLIT)
    try:
        spark.conf.unset(SPLIT)
        read_table(spark, sf001, "cgm_rows")
        assert spark.conf.get(SPLIT) == "16m"
        spark.conf.set(SPLIT, "4m")
        read_table(spark, sf001, "cgm_rows")
        assert spark.conf.get(SPLIT) == "4m"
    finally:
        spark.conf.set(SPLIT, before)
