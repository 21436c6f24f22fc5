"""Integer vectors: from table columns to NumPy, and their exact inner products."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Doubles hold every whole number up to here.
WHOLE = 2.0**53


def integer_parts(column: str, scale: int) -> Column:
    """``floor(scale * x)`` of every component as a long; null if any component is null or not finite."""
    fine = lambda x: x.isNotNull() & (F.abs(x.cast("double")) < F.lit(float("inf")))
    parts = F.transform(column, lambda x: F.floor(F.lit(float(scale)) * x.cast("double")).cast("long"))
    return F.when(F.forall(column, lambda x: F.coalesce(fine(x), F.lit(False))), parts)


def squared_length(column: str) -> Column:
    """Sum of the squares of an array's components, as a double."""
    return F.aggregate(column, F.lit(0.0), lambda a, x: a + x.cast("double") * x)


def matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of a list column as longs, short ones filled up with zeros."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    sizes = np.asarray(column.value_lengths())
    out = np.zeros((len(column), width), np.int64)
    row = np.repeat(np.arange(len(column)), sizes)
    out[row, np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = column.flatten().to_numpy()
    return out


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of all rows of ``a`` with all rows of ``b``, exact up to 2^63."""
    x, y = a.astype(float), b.astype(float)
    longest = [np.sqrt((v * v).sum(axis=1).max(initial=0)) for v in (x, y)]
    return (x @ y.T).astype(np.int64) if longest[0] * longest[1] < WHOLE / 2 else a @ b.T
