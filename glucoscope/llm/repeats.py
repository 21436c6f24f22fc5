"""Passages that repeat an earlier one, found by hashes and by suffix arrays of similar passages.

A byte is removed if it lies in a string of ``length`` bytes that also starts earlier: in a
document with a smaller key, or further ahead in the same one.  Every byte string of that
length is looked at; memory and shuffles stay small because equal strings meet by content:

1. Each window of ``length`` bytes is filed under its anchor, the ``ANCHOR`` bytes in it with
   the smallest hash.  Equal windows have equal anchors, and the dozens of consecutive
   windows around one anchor travel as one row of hashes, their stretch.
2. An anchor that occurs once holds no repeat.  Of equal stretches, all but the earliest are
   repeats entirely.  Only where different stretches share an anchor is their text needed.
3. Those texts are brought together by anchor, and each task sorts their suffixes with the
   difference-cover algorithm: sampled triples are named, names are sorted by recursion, the
   other suffixes are merged in.  Neighbours in that order with ``length`` equal bytes are
   repeats of the earliest of them.
4. An anchor shared by more than ``CROWD`` different stretches would be too much for one task.
   There, windows go into a plain aggregate of the earliest start by content instead.

Matches never cross documents.  Keys should be unique; rows that repeat a key with the same
text are not repeats of each other and get the same result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from glucoscope.llm.store import stored, table, unused
from glucoscope.llm.suffixes import suffix_order
from glucoscope.llm.texts import as_bytes, slices

LENGTH = 100
ANCHOR = 24
CROWD = 20_000
BLOCK_BYTES = 1_000_000
HASHED_BYTES = 2_000_000
EQUAL, PARTLY, CROWDED = 0, 1, 2

_RNG = np.random.default_rng(20)
#: A random odd number for each byte, and the base of the rolling hash with its inverse modulo 2**64.
BYTE_CODES = _RNG.integers(1, 1 << 63, 256, np.uint64) | np.uint64(1)
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of a hash."""
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ x >> np.uint64(29)


class Rolling:
    """Hashes of any stretch of a byte array from its prefix sums."""

    def __init__(self, data: np.ndarray):
        power = np.full(len(data) + 1, BASE, np.uint64)
        self.back = np.full(len(data) + 1, INVERSE, np.uint64)
        power[0] = self.back[0] = 1
        np.cumprod(power, out=power)
        np.cumprod(self.back, out=self.back)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_CODES[data] * power[:-1], dtype=np.uint64)])

    def every(self, size: int) -> np.ndarray:
        """Hash of the ``size`` bytes from every start that has them."""
        return _mix((self.sums[size:] - self.sums[:-size]) * self.back[: len(self.sums) - size])

    def of(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return _mix((self.sums[stop] - self.sums[start]) * self.back[start])


def stretches(data: np.ndarray, at: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """Runs of windows with one anchor: ``row``, ``start`` in its text, number of ``windows``, hashes of ``anchor`` and ``content``."""
    if len(data) < length:
        return {}
    stop = np.repeat(at[1:], np.diff(at))
    valid = np.flatnonzero(np.arange(len(data)) + length <= stop)
    if not len(valid):
        return {}
    rolling = Rolling(data)
    anchor = rolling.every(ANCHOR)
    # Hash above, position below: the smallest is the leftmost of equal anchors.
    least = anchor & np.uint64(0xFFFFFFFF00000000) | np.arange(len(anchor), dtype=np.uint64)
    width, reach = length - ANCHOR + 1, 1
    while reach < width:
        step = min(reach, width - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    place = (least[valid] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
    windows = np.diff(np.append(first, len(valid)))
    start, place = valid[first], place[first]
    row = np.searchsorted(at, start, side="right") - 1
    content = rolling.of(start, start + windows + length - 1) + (place - start).astype(np.uint64) * BYTE_CODES[1] + windows.astype(np.uint64)
    return {"row": row, "start": start - at[row], "windows": windows, "anchor": anchor[place].view(np.int64), "content": content.view(np.int64)}


class Earliest:
    """Where each stretch starts first in the texts that a task has read so far."""

    def __init__(self):
        self.content = self.anchor = self.start = np.zeros(0, np.int64)
        self.key = None

    def before(self, content: np.ndarray, anchor: np.ndarray, key: np.ndarray, start: np.ndarray) -> np.ndarray:
        """Which stretches start earlier in former texts; the others are remembered.  Each is given once."""
        self.key = key[:0] if self.key is None else self.key
        place = np.searchsorted(self.content, content)
        known = np.zeros(len(content), bool)
        near = np.flatnonzero(place < len(self.content))
        known[near] = (self.content[place[near]] == content[near]) & (self.anchor[place[near]] == anchor[near])
        hit = np.flatnonzero(known)
        at = place[hit]
        known[hit] = (self.key[at] < key[hit]) | (self.key[at] == key[hit]) & (self.start[at] < start[hit])
        moved = ~known[hit]
        self.key[at[moved]], self.start[at[moved]] = key[hit[moved]], start[hit[moved]]
        new = np.setdiff1d(np.arange(len(content)), hit, assume_unique=True)
        new = new[np.argsort(content[new], kind="stable")]
        self.content, self.anchor, self.key, self.start = (
            np.insert(old, place[new], v[new]) for old, v in ((self.content, content), (self.anchor, anchor), (self.key, key), (self.start, start))
        )
        return known


def _earliest_here(found: dict[str, np.ndarray], keys: np.ndarray, earliest: Earliest) -> dict[str, np.ndarray]:
    """Mark stretches that start earlier in the same or a former batch as ``known``, consecutive ones as one row.

    They need not meet the rest of the table: each gets an anchor of its own, so that of a
    passage in very many documents only a few rows from each task come together.
    """
    row, start, windows, anchor, content = (found[n] for n in ("row", "start", "windows", "anchor", "content"))
    when = np.unique(keys, return_inverse=True)[1][row] << 32 | start
    order = np.lexsort((when, content, anchor))
    new = np.concatenate([[True], (anchor[order[1:]] != anchor[order[:-1]]) | (content[order[1:]] != content[order[:-1]])])
    known = np.zeros(len(row), bool)
    known[order] = when[order] > when[order[new]][np.cumsum(new) - 1]
    first = order[new]
    known[first] = earliest.before(content[first], anchor[first], keys[row[first]], start[first])
    # Rows are in text order: a known stretch right after another one of its text joins it.
    joined = np.zeros(len(row), bool)
    joined[1:] = known[1:] & known[:-1] & (row[1:] == row[:-1]) & (start[1:] == start[:-1] + windows[:-1])
    keep = np.flatnonzero(~joined)
    windows = np.add.reduceat(windows, keep)
    own = _mix((anchor ^ content ^ when * 0x5851F42D4C957F2D).view(np.uint64)).view(np.int64)
    return {"row": row[keep], "start": start[keep], "windows": windows, "anchor": np.where(known, own, anchor)[keep], "content": content[keep], "known": known[keep]}


def _hash_stretches(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        earliest = Earliest()
        # Hashing takes about a hundred bytes of memory for each byte of text.
        for part in slices(batches, limit=HASHED_BYTES):
            data, at = as_bytes(part.column("text"))
            keys = part.column("doc_id").to_numpy(zero_copy_only=False)
            # Only a text on its own can be longer; its pieces overlap so that no window is lost.
            for begin in range(0, max(1, len(data)), HASHED_BYTES) if len(keys) == 1 else [0]:
                piece = data[begin : begin + HASHED_BYTES + length - 1] if len(keys) == 1 else data
                found = stretches(piece, np.array([0, len(piece)]) if len(keys) == 1 else at, length)
                if not found:
                    continue
                found["start"] = found["start"] + begin
                found = _earliest_here(found, keys, earliest)
                key = part.column("doc_id").take(pa.array(found["row"]))
                names = ["anchor", "content", "start", "windows", "known"]
                types = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.bool_()]
                columns = [key, *(pa.array(found[n], t) for n, t in zip(names, types))]
                for a in range(0, len(key), 50_000):
                    yield pa.RecordBatch.from_arrays([c.slice(a, 50_000) for c in columns], ["doc_id", *names])

    return run


def _cut_out(length: int):
    """Texts of the stretches that must be compared; a crowded one falls into its windows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            data, at = as_bytes(part.column("text"))
            lists = part.column("found")
            sizes = np.asarray(lists.value_lengths().fill_null(0))
            if not sizes.sum():
                continue
            found = lists.flatten()
            row = np.repeat(np.arange(len(lists)), sizes)
            start, windows, anchor, crowded = (np.asarray(found.field(n)) for n in ("start", "windows", "anchor", "crowded"))
            raw, begin = data.tobytes(), at[row] + start
            # One row for each plain stretch and for each window of a crowded one.
            times = np.where(crowded, windows, 1)
            row, anchor, crowded, windows = (np.repeat(x, times) for x in (row, anchor, crowded, np.where(crowded, 1, windows)))
            shift = np.arange(len(row)) - np.repeat(np.cumsum(times) - times, times)
            start, begin = np.repeat(start, times) + shift, np.repeat(begin, times) + shift
            key = part.column("doc_id").take(pa.array(row))
            for a in range(0, len(row), 20_000):
                b = slice(a, a + 20_000)
                texts = [raw[i : i + n + length - 1] for i, n in zip(begin[b].tolist(), windows[b].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [key.slice(a, 20_000), pa.array(anchor[b]), pa.array(start[b].astype(np.int32)), pa.array(crowded[b]), pa.array(texts, pa.binary())],
                    ["doc_id", "anchor", "start", "crowded", "bytes"],
                )

    return run


def repeated_windows(key: np.ndarray, start: np.ndarray, texts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Text number and offset of every window that starts earlier too, by ``key`` and ``start``."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    data = np.frombuffer(b"".join(texts), np.uint8)
    at = np.cumsum(sizes) - sizes
    # Every text ends in a symbol of its own, so no match runs on into the next.
    ends = at + sizes + np.arange(len(texts))
    symbols = np.empty(len(data) + len(texts), np.int64)
    body = np.ones(len(symbols), bool)
    body[ends] = False
    symbols[body], symbols[ends] = data.astype(np.int64) + 1, 257 + np.arange(len(texts))
    text = np.repeat(np.arange(len(texts)), sizes + 1)
    offset = np.arange(len(symbols)) - np.repeat(at + np.arange(len(texts)), sizes + 1)
    order = suffix_order(symbols)
    order = order[offset[order] + length <= sizes[text[order]]]
    same = np.ones(max(0, len(order) - 1), bool)
    for k in range(length):
        left = np.flatnonzero(same)
        same[left[symbols[order[left] + k] != symbols[order[left + 1] + k]]] = False
    group = np.cumsum(np.concatenate([[0], ~same]))
    _, rank = np.unique(key, return_inverse=True)
    when = rank[text[order]] << 40 | start[text[order]] + offset[order]
    earliest = np.minimum.reduceat(when, np.flatnonzero(np.concatenate([[True], ~same]))) if len(order) else when
    late = order[when > earliest[group]] if len(order) else order
    return text[late], offset[late]


def _compare(length: int):
    def spans(key: pa.Array, start: np.ndarray, texts: list[bytes]) -> pa.RecordBatch:
        text, offset = repeated_windows(key.to_numpy(zero_copy_only=False), start, texts, length)
        where = np.sort(text << 32 | offset)
        first = np.flatnonzero(np.concatenate([[True], np.diff(where) != 1])) if len(where) else where
        text, offset = where[first] >> 32, where[first] & 0xFFFFFFFF
        windows = np.diff(np.append(first, len(where)))
        return pa.RecordBatch.from_arrays(
            [key.take(pa.array(text)), pa.array((start[text] + offset).astype(np.int32)), pa.array(windows.astype(np.int32))],
            ["doc_id", "start", "windows"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size = 0
        for part in batches:
            held.append(part)
            size += part.column("bytes").nbytes
            if size < BLOCK_BYTES:
                continue
            rows = pa.Table.from_batches(held).combine_chunks()
            anchor = rows.column("anchor").to_numpy()
            # The last anchor may go on in the next batch.
            whole = int(np.flatnonzero(anchor != anchor[-1])[-1]) + 1 if anchor[0] != anchor[-1] else 0
            if whole:
                yield from compared(rows.slice(0, whole))
            held = rows.slice(whole).to_batches()
            size = sum(b.column("bytes").nbytes for b in held)
        if held:
            yield from compared(pa.Table.from_batches(held))

    def compared(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        if rows.num_rows:
            rows = rows.combine_chunks()
            yield spans(rows.column("doc_id").combine_chunks(), rows.column("start").to_numpy().astype(np.int64), rows.column("bytes").to_pylist())

    return run


def with_repeats(docs: DataFrame, length: int = LENGTH, out: str = "repeats") -> DataFrame:
    """``docs`` (with ``doc_id`` and ``text``) and the list ``out`` of windows that start earlier too.

    Each element has the first ``start`` and the number of consecutive ``windows``, each
    ``length`` bytes long; the list is null where nothing repeats.  Texts shorter than
    ``length``, empty or null have none.  A column already called ``out`` is replaced.
    """
    key = docs.schema["doc_id"]
    texts = docs.select("doc_id", "text")
    whole = ["start int", "windows int"]
    hashes = texts.mapInArrow(_hash_stretches(length), f"doc_id {key.dataType.simpleString()}, anchor long, content long, {', '.join(whole)}, known boolean")
    alike = Window.partitionBy("anchor", "content").orderBy("doc_id", "start")
    shared = Window.partitionBy("anchor")
    found = (
        hashes.repartition("anchor")
        .withColumn("later", F.col("known") | (F.rank().over(alike) > 1))
        .withColumn("different", F.sum(F.when(F.col("later"), 0).otherwise(1)).over(shared))
        .where("later or different > 1")
        .select("doc_id", "anchor", "start", "windows",
                F.when(F.col("later"), EQUAL).when(F.col("different") <= CROWD, PARTLY).otherwise(CROWDED).alias("kind"))
    )
    found = stored(found, "shared-anchors")

    row = F.struct("start", "windows", "anchor", (F.col("kind") == CROWDED).alias("crowded"))
    open_ = found.where(F.col("kind") != EQUAL).groupBy("doc_id").agg(F.collect_list(row).alias("found"))
    cut = stored(
        texts.join(open_, "doc_id", "left").mapInArrow(
            _cut_out(length), f"doc_id {key.dataType.simpleString()}, anchor long, start int, crowded boolean, bytes binary"
        ),
        "shared-stretches",
    )
    spans = f"doc_id {key.dataType.simpleString()}, {', '.join(whole)}"
    sorted_ = cut.where("not crowded").drop("crowded").repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_compare(length), spans)
    # Windows of crowded anchors, told apart by 256 bits of their content.
    single = cut.where("crowded").select("doc_id", "start", F.sha2("bytes", 256).alias("content"))
    earliest = single.groupBy("content").agg(F.min(F.struct("doc_id", "start")).alias("first"))
    crowd = single.join(earliest, "content").where(F.struct("doc_id", "start") > F.col("first")).select("doc_id", "start", F.lit(1).alias("windows"))
    repeats = (
        found.where(F.col("kind") == EQUAL).select("doc_id", "start", "windows").unionByName(sorted_).unionByName(crowd)
        .groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows")).alias(out))
    )
    return docs.drop(out).join(repeats, "doc_id", "left")


def _covered(repeats: pa.Array, at: np.ndarray, length: int) -> np.ndarray:
    """Which bytes lie in a repeated window."""
    sizes = np.asarray(repeats.value_lengths().fill_null(0))
    flat = repeats.flatten()
    begin = np.repeat(at[:-1], sizes) + np.asarray(flat.field("start"))
    change = np.bincount(begin, minlength=at[-1] + 1) - np.bincount(begin + np.asarray(flat.field("windows")) + length - 1, minlength=at[-1] + 1)
    return np.cumsum(change)[: at[-1]] > 0


def repeat_digests(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Per row of ``with_repeats``: bytes, bytes removed, maximal removed runs and SHA-256 of the rest."""
    schema = StructType([docs.schema["doc_id"]]).add("n_bytes", "long").add("n_removed", "long").add("n_spans", "long").add("kept_sha256", "string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            data, at = as_bytes(part.column("text"))
            gone = _covered(part.column("repeats"), at, length)
            begins = gone.copy()
            inner = np.setdiff1d(np.arange(1, len(gone)), at, assume_unique=False)
            begins[inner] &= ~gone[inner - 1]
            removed, runs = (np.diff(np.concatenate([[0], np.cumsum(x)])[at]) for x in (gone, begins))
            digests = [hashlib.sha256(data[a:b][~gone[a:b]].tobytes()).hexdigest() for a, b in zip(at.tolist(), at[1:].tolist())]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(np.diff(at)), pa.array(removed), pa.array(runs), pa.array(digests)], schema.names
            )

    return docs.select("doc_id", "text", "repeats").mapInArrow(run, schema)


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What removing repeated passages takes from every document."""
    return repeat_digests(with_repeats(table(spark, tables_dir, "documents", "doc_id", "text")))


def cut_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` with the repeated passages taken out of their texts.

    A character stays unless all of its bytes repeat.  Null texts stay null, and a text that
    repeats entirely becomes empty.
    """
    repeats = unused(docs, "repeats")
    found = with_repeats(docs, length, repeats)
    kept = [StructField(f.name, f.dataType) for f in docs.schema]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            column = part.column("text")
            data, at = as_bytes(column)
            gone = _covered(part.column(repeats), at, length)
            # Whole characters: a byte goes only if its character's first and last bytes do.
            first = np.flatnonzero(data & 0xC0 != 0x80)
            if len(first):
                gone = np.repeat(np.logical_and.reduceat(gone, first), np.diff(np.append(first, len(data))))
            texts = [None if null else data[a:b][~gone[a:b]].tobytes().decode("utf-8") for a, b, null in zip(at.tolist(), at[1:].tolist(), column.is_null().to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(texts, pa.string()) if f.name == "text" else part.column(f.name) for f in kept], [f.name for f in kept]
            )

    return found.mapInArrow(run, StructType(kept))
