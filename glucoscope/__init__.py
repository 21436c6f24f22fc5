"""Distributed analytics for continuous glucose monitor and insulin pump exports.

The package is a set of composable DataFrame operators (``operators``,
``functions``), readers and writers for device exports (``sources``),
end-to-end jobs (``plans``) and incremental and streaming ingest
(``streaming``).  Every operator takes and returns Spark DataFrames, so a
plan is a single lazy Catalyst query until a sink writes it.
"""

__all__ = ["session", "jobs"]
