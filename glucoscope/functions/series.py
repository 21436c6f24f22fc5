"""Feature expressions over a fixed-length glucose series stored as ``ARRAY<DOUBLE>``.

Nearly everything here is a built-in higher-order array expression (``zip_with``,
``aggregate``, ``transform``, ``sort_array``), evaluated per row with no shuffle, so a
feature table is one narrow stage over the series table however large it is.

The discrete Fourier transform is computed directly from its definition,
``X[k] = sum_j x[j] * exp(-2*pi*i*j*k/n)``, against a table of cosines and sines.  That takes
a thousand products for each series, so it runs on Arrow batches of many series.  Only bins ``0..n/2`` are computed; bins ``n-k`` are copies of
bin ``k`` (true for any real series), so mirrored bins are exactly equal.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

SERIES_LENGTH = 30


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _sum(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(0.0), lambda acc, v: acc + v)


def _mean(arr: Column) -> Column:
    return _sum(arr) / F.size(arr)


def differences(x: str | Column) -> Column:
    """``x[i+1] - x[i]`` for consecutive elements (one fewer element than ``x``)."""
    arr = _col(x)
    n1 = F.size(arr) - 1
    return F.zip_with(F.slice(arr, 2, n1), F.slice(arr, 1, n1), lambda b, a: b - a)


def min_max_mean(arr: Column) -> tuple[Column, Column, Column]:
    return F.array_min(arr), F.array_max(arr), _mean(arr)


def velocity(x: str | Column) -> tuple[Column, Column, Column]:
    """Minimum, maximum and mean of the step-to-step changes, not divided by time."""
    return min_max_mean(differences(x))


def acceleration(x: str | Column) -> tuple[Column, Column, Column]:
    """Minimum, maximum and mean of the second differences."""
    return min_max_mean(differences(differences(x)))


def value_entropy(x: str | Column) -> Column:
    """Shannon entropy in bits of the series normalised to sum 1 (its values, not a histogram).

    A zero value contributes 0.
    """
    arr = _col(x)
    # With p = v / total, the sum of -p log2 p is log2(total) less the weighted mean of log2 v.
    total = _sum(arr)
    weighted = F.aggregate(arr, F.lit(0.0), lambda acc, v: acc + F.when(v == 0, F.lit(0.0)).otherwise(v * F.log2(v)))
    return F.when(total == 0, F.lit(0.0)).otherwise(F.log2(total) - weighted / total)


def quartile_iqr(x: str | Column, n: int = SERIES_LENGTH) -> Column:
    """Interquartile range with linear interpolation at position ``(n - 1) * q`` of the sorted series."""
    s = F.array_sort(_col(x))

    def quantile(q: float) -> Column:
        pos = (n - 1) * q
        lo = int(math.floor(pos))
        frac = pos - lo
        return F.get(s, lo) + F.lit(frac) * (F.get(s, lo + 1) - F.get(s, lo))

    return quantile(0.75) - quantile(0.25)


def _transform(n: int) -> Callable[[pa.Array], pa.Array]:
    """Function from a batch of series to the real parts of their bins ``0..n/2``, then the imaginary parts."""
    turn = 2 * np.pi * np.arange(n)[:, None] * np.arange(n // 2 + 1) / n
    table = np.hstack([np.cos(turn), np.sin(turn)])

    def parts(batch: pa.Array) -> pa.Array:
        values, lengths = batch.flatten(), batch.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        owner = np.repeat(np.arange(len(batch)), lengths)
        usable = lengths == n
        usable[owner[values.is_null().to_numpy(zero_copy_only=False)]] = False
        x = values.to_numpy(zero_copy_only=False)[usable[owner]].reshape(-1, n)
        # Added value by value, so a series has the same spectrum in every batch.
        total = np.zeros((len(x), table.shape[1]))
        for column, factors in zip(x.T, table):
            total += column[:, None] * factors
        out = np.zeros((len(batch), table.shape[1]))
        out[usable] = total
        unknown = pa.array(out.ravel(), mask=np.repeat(~usable, table.shape[1]))
        return pa.ListArray.from_arrays(pa.array(np.arange(len(batch) + 1) * table.shape[1], pa.int32()), unknown)

    return parts


def spectrum(x: str | Column, n: int = SERIES_LENGTH) -> Column:
    """All ``n`` DFT magnitudes: unnormalised, two-sided, mean not removed; ``[0]`` is the sum.

    They are NULL for a series that is missing, has another length or lacks a value.
    """
    half = n // 2
    parts = F.arrow_udf(_transform(n), ArrayType(DoubleType()))(_col(x).cast("array<double>"))
    lower = F.zip_with(F.slice(parts, 1, half + 1), F.slice(parts, half + 2, half + 1), F.hypot)
    mirrored = F.reverse(F.slice(lower, 2, half - 1 if n % 2 == 0 else half))
    return F.concat(lower, mirrored)


def periodogram(magnitudes: str | Column, n: int = SERIES_LENGTH) -> Column:
    """One-sided power spectrum with the mean removed, sampling rate 1, no taper: ``n/2 + 1`` bins.

    ``P[0] = 0``, ``P[k] = 2|X[k]|^2 / n`` and, for even ``n``, ``P[n/2] = |X[n/2]|^2 / n``.
    """
    mags = _col(magnitudes)
    half = n // 2
    return F.transform(
        F.slice(mags, 1, half + 1),
        lambda m, k: F.when(k == 0, F.lit(0.0))
        .when((k == half) & F.lit(n % 2 == 0), m * m / n)
        .otherwise(2.0 * m * m / n),
    )


def band_means(power: str | Column, edges: tuple[int, ...] = (0, 5, 10, 16)) -> list[Column]:
    """Mean power of bins ``[edges[i], edges[i+1])`` for each consecutive pair of edges."""
    p = _col(power)
    return [_mean(F.slice(p, lo + 1, hi - lo)) for lo, hi in zip(edges, edges[1:])]


def top_bins(magnitudes: str | Column, k: int = 6, decimals: int = 6) -> Column:
    """Indices of the ``k`` largest magnitudes rounded to ``decimals``; ties put the higher index first."""
    mags = _col(magnitudes)
    keyed = F.transform(mags, lambda m, i: F.struct(F.round(m, decimals).alias("m"), i.alias("i")))
    return F.transform(F.slice(F.sort_array(keyed, asc=False), 1, k), lambda s: s["i"])


def top_magnitudes(magnitudes: str | Column, k: int = 6) -> Column:
    """The ``k`` largest magnitudes in descending order; mirrored bins count separately."""
    return F.slice(F.sort_array(_col(magnitudes), asc=False), 1, k)
