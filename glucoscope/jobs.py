"""Runnable jobs: each takes a session and a folder of Parquet tables and returns a DataFrame.

These are the entry points a scheduler or notebook calls.  Each one reads the
device-export tables it needs from ``tables_dir`` and composes operators from
``sources``, ``operators`` and ``plans`` into one lazy plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glucoscope.functions import series as S
from glucoscope.operators import dbscan as dbscan_op
from glucoscope.operators import changes, days, effects, evaluation, insulin, modes, profiles, ranges, sensors, sequence, variability
from glucoscope.plans import clustering, forecast, meals, prediction
from glucoscope.session import configure, work_dir
from glucoscope.sources import catalog, ingest, release, sinks
from glucoscope.sources.tables import CGM_ROWS, PUMP_ROWS, read_table, table_path
from glucoscope.streaming import incremental, streams
from glucoscope.streaming import tables as bucketed


# ---------------------------------------------------------------- ingest


def _readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean readings as a lazy plan, for jobs that go on to derive results from them."""
    return ingest.ingest_cgm(read_table(spark, tables_dir, "cgm_rows"))


def _pump_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean pump entries as a lazy plan, for jobs that go on to derive results from them."""
    return ingest.ingest_pump(read_table(spark, tables_dir, "pump_rows"))


def cgm_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load sensor exports into the readings table: one row per subject and instant.

    Rows whose date or time does not parse are written to a quarantine table beside it; the
    readings table is written partitioned by subject bucket and read back.
    """
    work = work_dir(spark, "cgm_ingest")
    rows = read_table(spark, tables_dir, "cgm_rows")
    ingest.unparsed_rows(rows).write.parquet(f"{work}/quarantine")
    bucketed.write_bucketed(ingest.ingest_cgm(rows), f"{work}/readings")
    return bucketed.read_readings(spark, f"{work}/readings")


def pump_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load pump exports into the pump-entry table, each entry once even when exports overlap.

    Rows whose date or time does not parse are written to a quarantine table beside it; the
    entry table is written partitioned by subject bucket and read back.
    """
    work = work_dir(spark, "pump_ingest")
    rows = read_table(spark, tables_dir, "pump_rows")
    ingest.unparsed_rows(rows).write.parquet(f"{work}/quarantine")
    bucketed.write_bucketed(ingest.ingest_pump(rows), f"{work}/pump")
    return bucketed.read_pump_entries(spark, f"{work}/pump")


def cgm_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sensor export rows failing validation, with the first failed rule."""
    return ingest.cgm_quarantine(read_table(spark, tables_dir, "cgm_rows"), read_table(spark, tables_dir, "uploads"))


def pump_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pump export rows failing validation, with the first failed rule."""
    return ingest.pump_quarantine(read_table(spark, tables_dir, "pump_rows"), read_table(spark, tables_dir, "uploads"))


# ---------------------------------------------------------------- modes and ranges


def mode_switch_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest exact automatic-mode marker per subject."""
    return modes.mode_switch_times(_pump_entries(spark, tables_dir))


def readings_by_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-missing reading tagged with its mode (default naming) and day."""
    return modes.readings_by_mode(_readings(spark, tables_dir), mode_switch_times(spark, tables_dir))


def switch_marker_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alarm texts that look like the switch marker but are not exact, so are ignored."""
    return modes.switch_marker_audit(ingest.parsed_pump_rows(read_table(spark, tables_dir, "pump_rows")))


def daily_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-missing readings per subject, mode and day, with the sparse-day flag."""
    return ranges.daily_coverage(readings_by_mode(spark, tables_dir))


def kept_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings left after dropping sparse days within each mode."""
    return ranges.kept_readings(readings_by_mode(spark, tables_dir))


def daily_band_pct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per kept day, segment and band with a hit, the percentage of the day's 288 slots."""
    return ranges.daily_band_pct(ranges.kept_day_counts(readings_by_mode(spark, tables_dir)))


def _report_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    switches = mode_switch_times(spark, tables_dir)
    by_mode = modes.readings_by_mode(_readings(spark, tables_dir), switches)
    return ranges.range_report(ranges.kept_day_counts(by_mode), switches)


def time_in_range_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two-row report per subject under its default rules (not clinical time in range).

    The report is written once as a table and, from it, as CSV per subject with titled
    columns and the Manual Mode row first; the table is returned.  Readings up to the switch are named Auto Mode, the in-range bands have no lower
    bound, a cell averages only days with a hit, and only the Auto Mode overnight
    ``hypo_2`` cell is zero-filled.
    """
    path = work_dir(spark, "time_in_range_report")
    _report_plan(spark, tables_dir).write.parquet(f"{path}/table")
    report = spark.read.parquet(f"{path}/table")
    sinks.write_range_report(report, f"{path}/csv", ranges.SEGMENTS, ranges.BAND_NAMES)
    return report


def time_in_range_clinical(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conventional report: readings up to the switch are Manual Mode, in-range floored at 70,
    every kept day averaged, nothing zero-filled."""
    switches = mode_switch_times(spark, tables_dir)
    by_mode = modes.readings_by_mode(_readings(spark, tables_dir), switches, before_mode="manual")
    counts = ranges.kept_day_counts(by_mode, ranges.BandRules(range_floor=70.0))
    return ranges.range_report(counts, switches, average_over="all_days", fill="none")


def auto_mode_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paired change of each clinical report cell from manual to automatic mode, without shared accounts."""
    shared = read_table(spark, tables_dir, "subjects").where("is_demo").select("subject_id")
    return ranges.mode_effect(time_in_range_clinical(spark, tables_dir).join(shared, "subject_id", "left_anti"))


def glucose_variability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per subject and mode: mean glucose, population deviation, coefficient of variation and GMI."""
    return variability.glucose_variability(readings_by_mode(spark, tables_dir))


def hypo_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Low-glucose episodes: runs of readings below 70 mg/dL lasting at least 15 minutes."""
    return variability.low_episodes(_readings(spark, tables_dir))


def hyper_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """High-glucose episodes: runs of readings above 250 mg/dL lasting at least 15 minutes."""
    return variability.high_episodes(_readings(spark, tables_dir))


def overnight_lows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per subject and night with overnight readings: low-glucose episodes that started before 06:00."""
    readings = _readings(spark, tables_dir)
    return variability.nocturnal_lows(readings, variability.low_episodes(readings))


def sensor_wear(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per subject and month: readings, filled five-minute slots and the share of the month's slots filled."""
    return variability.sensor_wear(_readings(spark, tables_dir))


def sensor_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sensor model's readings against finger-stick meter values: pairs, relative difference and bias."""
    return sensors.sensor_accuracy(
        ingest.parsed_cgm_rows(read_table(spark, tables_dir, "cgm_rows")),
        ingest.parsed_pump_rows(read_table(spark, tables_dir, "pump_rows")),
        read_table(spark, tables_dir, "uploads"),
    )


def sensor_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor worn: its model, readings, missing values, life and longest gap."""
    return sensors.sensor_sessions(
        ingest.parsed_cgm_rows(read_table(spark, tables_dir, "cgm_rows")), read_table(spark, tables_dir, "uploads")
    )


def insulin_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bolus and basal insulin, hours with a basal rate and carbohydrates per subject and day."""
    return insulin.insulin_daily_totals(_pump_entries(spark, tables_dir))


def clinic_review_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each subject's latest two weeks against the two before, those who lost most time in range first."""
    configure(spark)
    shared = read_table(spark, tables_dir, "subjects").where("is_demo").select("subject_id")
    return days.clinic_review_list(_readings(spark, tables_dir).join(shared, "subject_id", "left_anti"))


def control_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The day on which each subject's glucose level shifted most lastingly, beside its mode switch."""
    return days.control_shifts(_readings(spark, tables_dir), mode_switch_times(spark, tables_dir))


def unusual_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every complete day with the subject's most similar other day and their distance."""
    return days.unusual_days(_readings(spark, tables_dir))


def correction_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far one unit of insulin lowers each subject's glucose when given without food."""
    return effects.correction_factors(_readings(spark, tables_dir), _pump_entries(spark, tables_dir))


def event_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Glucose change after each alarm and each word of users' notes, beside the usual change."""
    configure(spark)
    return effects.event_effects(_readings(spark, tables_dir), _pump_entries(spark, tables_dir))


def glucose_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reading with the glucose half an hour later, forecast by a model learnt from other subjects."""
    configure(spark)
    return forecast.glucose_forecast(_readings(spark, tables_dir), _pump_entries(spark, tables_dir))


# ---------------------------------------------------------------- meals


def _glucose_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings with a value, written once: anchors and windows both need them, and parsing exports is slow."""
    path = work_dir(spark, "glucose_values")
    _readings(spark, tables_dir).where("glucose is not null").select("subject_id", "ts", "glucose").write.parquet(path)
    return spark.read.parquet(path)


def _isolated_meals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return meals.isolated_meals(meal_intakes(spark, tables_dir))


def _meal_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return meals.meal_pipeline(_pump_entries(spark, tables_dir), _glucose_values(spark, tables_dir))


def meal_intakes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pump entries that record a carbohydrate intake."""
    return meals.meal_intakes(_pump_entries(spark, tables_dir))


def isolated_meals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Intakes with no further intake by the subject within two hours."""
    return _isolated_meals(spark, tables_dir)


def meal_anchors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Isolated meals with their first later reading and 20 g carbohydrate label."""
    return _meal_tables(spark, tables_dir)["anchors"]


def meal_carb_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Smallest and largest isolated-meal carbohydrates per subject."""
    return meals.meal_carb_range(_isolated_meals(spark, tables_dir))


def subject_meal_eligibility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subjects with enough isolated meals for windows to be built."""
    return meals.subject_meal_eligibility(_isolated_meals(spark, tables_dir))


def meal_window_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings from 30 minutes before to 2 hours after each eligible meal's anchor."""
    return _meal_tables(spark, tables_dir)["window_rows"]


def thinned_window_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Window readings thinned to roughly one per five minutes."""
    return _meal_tables(spark, tables_dir)["thinned"]


def meal_window_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Thinned readings per eligible meal window and whether it is complete."""
    return meals.meal_window_completeness(_meal_tables(spark, tables_dir)["summaries"])


def complete_meal_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One 30-reading series per complete meal window, with its label."""
    return _meal_tables(spark, tables_dir)["series"]


def bolus_to_meal_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per isolated meal, the nearest insulin bolus within an hour either side and its lag."""
    return meals.bolus_to_meal_lag(_isolated_meals(spark, tables_dir), _pump_entries(spark, tables_dir))


def meal_response_peaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per complete meal window: peak glucose, its delay after the anchor and the rise from the first reading."""
    tables = _meal_tables(spark, tables_dir)
    return meals.meal_response_peaks(tables["eligible"], tables["thinned"])


def _features(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    return meals.series_features(complete_meal_series(spark, tables_dir), **options)


def meal_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 17 meal features per complete window, written as a table keyed by subject and meal time."""
    path = work_dir(spark, "meal_features")
    sinks.write_keyed_table(_features(spark, tables_dir), path, ["subject_id", "meal_ts"])
    return spark.read.parquet(path)


def meal_features_conventional(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Meal features with a true interquartile range and peak magnitudes instead of peak indices."""
    return _features(spark, tables_dir, iqr="quartiles", peaks="magnitude")


def _series_select(spark: SparkSession, tables_dir: str, *cols) -> DataFrame:
    return complete_meal_series(spark, tables_dir).select("subject_id", "meal_ts", *cols)


def velocity_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minimum, maximum and mean step change of each meal series."""
    lo, hi, mean = S.velocity("series")
    return _series_select(spark, tables_dir, lo.alias("velocity_min"), hi.alias("velocity_max"), mean.alias("velocity_mean"))


def acceleration_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minimum, maximum and mean second difference of each meal series."""
    lo, hi, mean = S.acceleration("series")
    return _series_select(
        spark, tables_dir, lo.alias("acceleration_min"), hi.alias("acceleration_max"), mean.alias("acceleration_mean")
    )


def series_entropy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entropy in bits of each meal series normalised to sum 1."""
    return _series_select(spark, tables_dir, S.value_entropy("series").alias("entropy"))


def series_quartile_iqr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """True interquartile range of each meal series."""
    return _series_select(spark, tables_dir, S.quartile_iqr("series").alias("iqr"))


def series_spectrum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All 30 DFT magnitudes of each meal series."""
    return _series_select(spark, tables_dir, S.spectrum("series").alias("magnitudes"))


def series_periodogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-sided 16-bin power spectrum of each meal series with the mean removed."""
    return _series_select(spark, tables_dir, S.periodogram(S.spectrum("series")).alias("power"))


def spectral_band_power(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean power in three frequency bands of each meal series."""
    bands = S.band_means(S.periodogram(S.spectrum("series")))
    return _series_select(spark, tables_dir, *[b.alias(f"psd{i + 1}") for i, b in enumerate(bands)])


def top_spectral_bins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Indices of the six strongest DFT bins of each meal series."""
    top = S.top_bins(S.spectrum("series"))
    return _series_select(spark, tables_dir, *[F.get(top, i).cast("int").alias(f"fft_max_{i + 1}") for i in range(6)])


def top_spectral_magnitudes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six largest DFT magnitudes of each meal series."""
    top = S.top_magnitudes(S.spectrum("series"))
    return _series_select(spark, tables_dir, *[F.get(top, i).alias(f"mag_{i + 1}") for i in range(6)])


def meal_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per subject, how many meals survive each stage from intake to complete window."""
    return meals.meal_funnel(_meal_tables(spark, tables_dir))


def meal_response_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean glucose curve around meals per label, before and after the switch to automatic mode."""
    return meals.meal_response_curves(complete_meal_series(spark, tables_dir), mode_switch_times(spark, tables_dir))


def carb_label_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each meal's carbohydrate label and the one predicted from its response, learnt from other subjects."""
    configure(spark)
    return prediction.carb_label_prediction(_features(spark, tables_dir))


def unlogged_meals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every window of readings without a logged intake, scored by its likeness to a meal response."""
    configure(spark)
    values = _glucose_values(spark, tables_dir)
    tables = meals.meal_pipeline(_pump_entries(spark, tables_dir), values)
    return prediction.unlogged_meals(meals.series_features(tables["series"]), prediction.quiet_windows(values, tables["intakes"]))


# ---------------------------------------------------------------- scaling and clustering


def _scaled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scaled meal features, materialised once in the checkpoint folder for reuse by every fit."""
    return clustering.standardize_features(_features(spark, tables_dir)).checkpoint(eager=True)


def standardize_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 17 meal features scaled to zero mean and unit population deviation over all meals."""
    return clustering.standardize_features(_features(spark, tables_dir))


def feature_scaling_params(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, population deviation and count of each meal feature."""
    return clustering.feature_scaling_params(_features(spark, tables_dir))


def scaled_feature_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five scaled feature rows with the smallest subject and meal time."""
    return standardize_features(spark, tables_dir).orderBy(*meals.MEAL_KEY).limit(5)


def kmeans_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven k-means centres, best of 20 seeded restarts, with member counts and squared error."""
    _, summary = clustering.kmeans_fit(_scaled(spark, tables_dir))
    return summary


def nearest_centre_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every scaled meal assigned to the nearest of seven stand-in centres (the first seven meals)."""
    scaled = _scaled(spark, tables_dir)
    return clustering.nearest_centre_assignment(scaled, clustering.stand_in_centres(scaled))


def fixed_centre_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Squared error, purity and label entropy of the stand-in-centre assignment."""
    return clustering.fixed_centre_scores(nearest_centre_assignment(spark, tables_dir))


def _dbscan_meals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clustering.dbscan_clusters(_scaled(spark, tables_dir))


def dbscan_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact DBSCAN of the scaled meal features (eps 1.4, 4 points per core)."""
    return _dbscan_meals(spark, tables_dir).select("subject_id", "meal_ts", "label", "cluster", "role")


def dbscan_neighbour_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Meals within eps 1.4 of each meal, itself included, and whether it is a core point."""
    counts = dbscan_op.neighbour_counts(
        _scaled(spark, tables_dir), meals.MEAL_KEY, meals.FEATURE_COLUMNS, clustering.DBSCAN_EPS,
        clustering.DBSCAN_MIN_SAMPLES,
    )
    return counts.select("subject_id", "meal_ts", "n_neighbours", "core")


def dbscan_crosstab(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zero-filled label-by-cluster counts of the meal DBSCAN, noise left out."""
    return evaluation.cluster_crosstab(_dbscan_meals(spark, tables_dir))


def dbscan_contingency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label-by-cluster counts of the meal DBSCAN with noise as cluster -1."""
    return evaluation.contingency(_dbscan_meals(spark, tables_dir))


def dbscan_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Within-cluster squared error, purity, label entropy and conditional entropy of the meal DBSCAN."""
    return clustering.dbscan_report(_dbscan_meals(spark, tables_dir))


def cluster_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clustering job: six scores of k-means and DBSCAN, also written as one headerless CSV line."""
    report = clustering.cluster_report(_scaled(spark, tables_dir))
    path = work_dir(spark, "cluster_report")
    sinks.write_cluster_report(report, path)
    return sinks.read_cluster_report(spark, path)


def dbscan_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact DBSCAN of stored embeddings on their first four values (eps 0.7, 4 points per core)."""
    emb = read_table(spark, tables_dir, "embeddings")
    dims = [f"x{i}" for i in range(4)]
    points = emb.select("vec_id", "label", *[F.get("embedding", i).cast("double").alias(d) for i, d in enumerate(dims)])
    out = dbscan_op.dbscan(points, ["vec_id"], dims, eps=0.7, min_samples=4, counts=False)
    return out.select("vec_id", "label", "cluster", "role")


# ---------------------------------------------------------------- exports, audits and profiles


def table_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, columns and cells of each device-export table."""
    names = ["cgm_rows", "pump_rows", "uploads", "subjects", "device_models"]
    # Read as stored: a declared schema would hide further columns.
    return catalog.table_shape({n: spark.read.parquet(table_path(tables_dir, n)) for n in names})


def upload_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per export with device kinds, normalised serial, row counts and time span."""
    return catalog.upload_catalog(
        read_table(spark, tables_dir, "uploads"),
        read_table(spark, tables_dir, "device_models"),
        read_table(spark, tables_dir, "cgm_rows"),
        read_table(spark, tables_dir, "pump_rows"),
    )


def export_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings shared by each pair of exports of one subject."""
    return catalog.export_overlap(read_table(spark, tables_dir, "cgm_rows"))


def export_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seconds from each export's newest sensor reading to its arrival at the clinic."""
    return catalog.export_latency(read_table(spark, tables_dir, "uploads"), read_table(spark, tables_dir, "cgm_rows"))


def daily_change_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per export, the days whose glucose counts it changed, with the counts before and after."""
    return changes.daily_change_feed(
        ingest.parsed_cgm_rows(read_table(spark, tables_dir, "cgm_rows")), read_table(spark, tables_dir, "uploads")
    )


def research_release(spark: SparkSession, tables_dir: str, secret: str = "release-1") -> DataFrame:
    """Readings and pump entries under new identities and shifted dates, written as two tables; returns the readings.

    Users' notes stay behind, and so does all that names a subject or an export.
    """
    path = work_dir(spark, "research_release")
    readings = _readings(spark, tables_dir)
    persons = release.released_persons(read_table(spark, tables_dir, "subjects"), readings, secret).checkpoint()
    kept = [c for c in ingest.PUMP_VALUE_COLUMNS if c != "event_marker"]
    sinks.write_keyed_table(release.released_rows(readings, persons, ["glucose"], ("birth_decade", "sex")), f"{path}/readings", ["person", "ts"])
    sinks.write_keyed_table(release.released_rows(_pump_entries(spark, tables_dir), persons, kept), f"{path}/pump", ["person", "ts"])
    return spark.read.parquet(f"{path}/readings")


def readings_sequence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each subject's readings numbered oldest to newest, with the gap to the previous one."""
    return sequence.readings_sequence(_readings(spark, tables_dir))


def glucose_profile_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate glucose percentiles per subject, mode and hour of day."""
    return profiles.glucose_profile(readings_by_mode(spark, tables_dir))


def meal_label_spread_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles of each meal feature per carbohydrate label."""
    return profiles.label_spread(_features(spark, tables_dir), meals.FEATURE_COLUMNS)


def site_time_in_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per clinic site and mode: report subjects and mean whole-day in-range and hyper percentages."""
    report = _report_plan(spark, tables_dir)
    sites = read_table(spark, tables_dir, "subjects").select("subject_id", "site_code")
    return (
        report.join(sites, "subject_id", "left")
        .groupBy("site_code", "mode")
        .agg(
            F.count(F.lit(1)).alias("n_subjects"),
            F.avg("whole_day_in_range").alias("mean_in_range"),
            F.avg("whole_day_hyper").alias("mean_hyper"),
        )
    )


def range_report_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the range report as titled CSV per subject (Manual Mode row first) and read it back."""
    path = work_dir(spark, "range_report_csv")
    sinks.write_range_report(_report_plan(spark, tables_dir), path, ranges.SEGMENTS, ranges.BAND_NAMES)
    return sinks.read_range_report(spark, path, ranges.SEGMENTS, ranges.BAND_NAMES)


# ---------------------------------------------------------------- incremental and streaming ingest


def _stream_source(tables_dir: str, name: str) -> str:
    """File-stream source for one exported table: a glob matching just its Parquet file."""
    return f"{tables_dir.rstrip('/')}/{name}.parque[t]"


def cgm_incremental_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sensor exports merged into the readings table upload by upload in arrival order, with a ledger."""
    work = work_dir(spark, "cgm_incremental_merge")
    incremental.merge_cgm_exports(
        spark, read_table(spark, tables_dir, "cgm_rows"), read_table(spark, tables_dir, "uploads"),
        f"{work}/readings", f"{work}/ledger",
    )
    return bucketed.read_readings(spark, f"{work}/readings")


def pump_incremental_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pump exports merged into the pump-entry table in arrival order, each entry once, with a ledger."""
    work = work_dir(spark, "pump_incremental_merge")
    incremental.merge_pump_exports(
        spark, read_table(spark, tables_dir, "pump_rows"), read_table(spark, tables_dir, "uploads"),
        f"{work}/pump", f"{work}/ledger",
    )
    return bucketed.read_pump_entries(spark, f"{work}/pump")


def cgm_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sensor rows ingested as a checkpointed stream into the readings table."""
    work = work_dir(spark, "cgm_stream_ingest")
    streams.ingest_cgm_stream(spark, _stream_source(tables_dir, "cgm_rows"), f"{work}/readings", f"{work}/checkpoint").awaitTermination()
    return bucketed.read_readings(spark, f"{work}/readings")


def pump_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pump rows ingested as a checkpointed stream into the pump-entry table."""
    work = work_dir(spark, "pump_stream_ingest")
    streams.ingest_pump_stream(spark, _stream_source(tables_dir, "pump_rows"), f"{work}/pump", f"{work}/checkpoint").awaitTermination()
    return bucketed.read_pump_entries(spark, f"{work}/pump")


def mode_switch_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each subject's switch time maintained from the pump rows read as a stream."""
    work = work_dir(spark, "mode_switch_stream")
    streams.mode_switch_stream(spark, _stream_source(tables_dir, "pump_rows"), f"{work}/switches", f"{work}/checkpoint").awaitTermination()
    schema = modes.mode_switch_times(_no_entries(spark)).schema
    return bucketed.read_merged(spark, f"{work}/switches", schema, streams.earliest_switch)


def _no_readings(spark: SparkSession) -> DataFrame:
    return ingest.ingest_cgm(spark.createDataFrame([], CGM_ROWS))


def _no_entries(spark: SparkSession) -> DataFrame:
    return ingest.ingest_pump(spark.createDataFrame([], PUMP_ROWS))


def _followed(spark: SparkSession, tables_dir: str, name: str, stream, derive, schema, columns: list[str]) -> DataFrame:
    """The result table of a stream over both export tables, once all rows have arrived."""
    work = work_dir(spark, name)
    stream(
        spark, _stream_source(tables_dir, "cgm_rows"), _stream_source(tables_dir, "pump_rows"), work, f"{work}/checkpoint", derive
    ).awaitTermination()
    return bucketed.read_published(spark, f"{work}/result", schema).select(*columns)


def _no_counts(spark: SparkSession) -> tuple[DataFrame, DataFrame]:
    switches = modes.mode_switch_times(_no_entries(spark))
    return ranges.kept_day_counts(modes.readings_by_mode(_no_readings(spark), switches)), switches


def _daily_bands(kept_counts: DataFrame, _switches: DataFrame) -> DataFrame:
    return ranges.daily_band_pct(kept_counts)


def _anchored_meals(entries: DataFrame, anchors: DataFrame) -> DataFrame:
    return meals.labelled_meals(meals.isolated_meals(meals.meal_intakes(entries)).join(anchors, ["subject_id", "meal_ts"], "left"))


def daily_band_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily per-band percentages kept up to date as sensor and pump rows stream in."""
    cols = ["subject_id", "mode", "day", "segment", "band", "hits", "pct"]
    return _followed(spark, tables_dir, "daily_band_stream", streams.day_stream, _daily_bands, _daily_bands(*_no_counts(spark)).schema, cols)


def time_in_range_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two-row range report per subject kept up to date as exports stream in."""
    cols = ["subject_id", "mode", *ranges.cell_names()]
    schema = ranges.range_report(*_no_counts(spark)).schema
    return _followed(spark, tables_dir, "time_in_range_stream", streams.day_stream, ranges.range_report, schema, cols)


def meal_anchor_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Isolated meals anchored to the first later reading, kept up to date as both tables stream in."""
    cols = ["subject_id", "meal_ts", "anchor_ts", "carbs", "label"]
    schema = _anchored_meals(_no_entries(spark), spark.createDataFrame([], streams.ANCHORS)).schema
    return _followed(spark, tables_dir, "meal_anchor_stream", streams.anchor_stream, _anchored_meals, schema, cols)
