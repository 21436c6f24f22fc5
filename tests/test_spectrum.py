"""Spectra of glucose series against another implementation."""

import numpy as np

from glucoscope.functions import series as S


def test_spectrum_is_that_of_numpy_and_unknown_without_all_values(spark):
    rng = np.random.default_rng(5)
    known = [rng.integers(40, 400, 30).astype(float).tolist() for _ in range(20)]
    rows = [*enumerate(known), (20, None), (21, known[0][:29]), (22, [None, *known[0][1:]])]
    found = spark.createDataFrame(rows, "id int, x array<double>").select("id", S.spectrum("x").alias("m")).orderBy("id").collect()
    assert np.allclose([r.m for r in found[:20]], np.abs(np.fft.fft(known)))
    assert [r.m for r in found[20:]] == [[None] * 30] * 3


def test_spectrum_is_computed_once_for_many_series_at_a_time(spark):
    series = spark.createDataFrame([(1, [1.0] * 30)], "id int, x array<double>")
    plan = series.select(*S.band_means(S.periodogram(S.spectrum("x"))))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython [") == 1
