"""Jobs on valid input without any meal or mode switch give a defined result."""

from __future__ import annotations

import numpy as np
from glucoscope.sources.catalog import table_shape


def test_table_shape_counts_stored_columns(spark):
    assert table_shape({"t": spark.createDataFrame([(1, 2, 3)], "a int, b int, c int")}).first().n_columns == 3
