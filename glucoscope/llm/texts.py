"""Texts of an Arrow batch in slices of bounded size, as strings or as one byte array."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20

#: Maps A-Z to a-z and leaves every other byte.
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive rows of each batch with about ``limit`` bytes of text, one row at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        parts = np.cumsum(sizes, dtype=np.int64) // limit
        starts = np.concatenate([[0], np.flatnonzero(np.diff(parts)) + 1, [batch.num_rows]])
        for a, b in zip(starts[:-1].tolist(), starts[1:].tolist()):
            yield batch.slice(a, b - a)


def as_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's texts end to end as bytes, and the offset of each with the total last; null is empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.zeros(0, np.uint8) if data is None else np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def as_strings(column: pa.Array) -> list[str]:
    """The column's texts; null is empty."""
    return [t or "" for t in column.to_pylist()]


def pieces(text: bytes, end: bytes, limit: int = 1 << 20) -> Iterator[bytes]:
    """The text in pieces of ``limit`` bytes or more, each cut just before an ``end``."""
    start = 0
    while start < len(text):
        stop = text.find(end, start + limit)
        stop = len(text) if stop < 0 else stop
        yield text[start:stop]
        start = stop


def batch(schema: pa.Schema, **columns) -> pa.RecordBatch:
    """A record batch of the schema from lists or arrays."""
    return pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) for f in schema], schema=schema)


class Recent:
    """Results for words seen lately: up to about ``limit`` new ones and the generation before them."""

    def __init__(self, limit: int):
        self.limit, self.known, self.before = limit, {}, {}

    def missing(self, words: set) -> list:
        """Those of ``words`` without a result; all others are then in ``known``."""
        if len(self.known) > self.limit:
            self.known, self.before = {}, self.known
        absent = words - self.known.keys()
        back = absent & self.before.keys()
        self.known.update((w, self.before[w]) for w in back)
        return list(absent - back)
