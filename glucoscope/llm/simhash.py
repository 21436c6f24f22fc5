"""SimHash fingerprints and their groups, linked through an index of byte positions.

Two 64-bit fingerprints that differ in at most ``max_bits`` bits share at least
``8 - max_bits`` of their 8 bytes, position by position, so at least half of that number,
rounded up, lie in the first or in the last four positions.  The inverted index posts every
distinct fingerprint under each such choice of positions with its bytes there; no near pair
escapes it.  In a posting list the shared bytes of each pair are tallied, pairs below the
guaranteed minimum are dropped, and the rest are verified by their differing bits.

Rows with one fingerprint are folded into one before the index.  A posting list longer than
``block`` is cut into parts that meet pairwise in separate tasks, so no task holds a long
list whole, and a task returns a spanning forest of its links, not all pairs.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from glucoscope.llm.store import stored, table
from glucoscope.llm.texts import LOWER, as_bytes, slices
from glucoscope.operators.components import connected_components, star_links

SEED = 42
BLOCK = 4096
COMPARED = 1 << 21


def fingerprint(data: bytes, words: int) -> int:
    """Majority bits of the XXH64 of every shingle of ``words`` lower-cased words."""
    parts = data.translate(LOWER).split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1) - 1
    stops = ends[words - 1 :].tolist() or [len(joined)]
    starts = [0, *(ends[: len(stops) - 1] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, stops)], np.uint64)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * bits > len(hashes), bitorder="little").tobytes(), "little", signed=True)


def with_fingerprints(texts: DataFrame, words: int = 3, text: str = "text", out: str = "fingerprint") -> DataFrame:
    """Every row, without its text, with the fingerprint of the whole text as a signed long.

    A text without words, empty or null, has fingerprint 0; one with fewer than ``words``
    words is one shingle.  A column already called ``out`` is replaced.
    """
    kept = [f for f in texts.schema if f.name not in (out, text)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text):
            data, at = as_bytes(part.column(text))
            data, at = data.tobytes(), at.tolist()
            found = pa.array([fingerprint(data[a:b], words) for a, b in zip(at, at[1:])], pa.int64())
            yield pa.RecordBatch.from_arrays([part.column(f.name) for f in kept] + [found], [f.name for f in kept] + [out])

    return texts.mapInArrow(run, StructType([*kept, StructField(out, LongType())]))


def _postings(fingerprint: str, max_bits: int) -> Column:
    """Keys of a fingerprint in the index: a choice of byte positions and the bytes there."""
    count = (8 - max_bits + 1) // 2
    chosen = [c for half in (range(4), range(4, 8)) for c in itertools.combinations(half, count)]
    mask = [sum(0xFF << 8 * p for p in c) for c in chosen]
    signed = [m - (1 << 64) if m >> 63 else m for m in mask]
    return F.array(*[F.struct(F.lit(n).alias("n"), F.col(fingerprint).bitwiseAND(F.lit(m).cast("long")).alias("v")) for n, m in enumerate(signed)])


def _near(values: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of one posting list that share enough bytes and differ in few enough bits."""
    left, right = [], []
    step = max(1, COMPARED // len(values))
    ones = np.uint64(0x0101010101010101)
    for a in range(0, len(values), step):
        x = values[a : a + step, None] ^ values[None, a:]
        # One bit for each byte that differs.
        y = x | x >> np.uint64(4)
        y |= y >> np.uint64(2)
        y |= y >> np.uint64(1)
        i, j = np.nonzero(np.bitwise_count(y & ones) <= max_bits)
        good = (np.bitwise_count(x[i, j]) <= max_bits) & (i < j)
        left.append(values[a + i[good]])
        right.append(values[a + j[good]])
    return np.concatenate(left), np.concatenate(right)


def _compare(max_bits: int):
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def links(lists: np.ndarray, values: np.ndarray) -> Iterator[pa.RecordBatch]:
        starts = np.flatnonzero(np.concatenate([[True], lists[1:] != lists[:-1]]))
        sizes = np.diff(np.append(starts, len(lists)))
        left, right = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]
        # Lists of two, by far the most, are compared together.
        pairs = starts[sizes == 2]
        good = np.bitwise_count(values[pairs] ^ values[pairs + 1]) <= max_bits
        left.append(values[pairs[good]])
        right.append(values[pairs[good] + 1])
        for s, n in zip(starts[sizes > 2].tolist(), sizes[sizes > 2].tolist()):
            a, b = _near(values[s : s + n], max_bits)
            left.append(a)
            right.append(b)
        a, b = np.concatenate(left).view(np.int64), np.concatenate(right).view(np.int64)
        if len(a):
            node, root = star_links(a, b)
            yield pa.RecordBatch.from_arrays([pa.array(node), pa.array(root)], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists, values = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        for part in batches:
            lists = np.concatenate([lists, part.column("list").to_numpy()])
            values = np.concatenate([values, part.column("fingerprint").to_numpy().view(np.uint64)])
            if len(lists) and lists[0] != lists[-1]:
                # The last list may go on in the next batch.
                whole = int(np.searchsorted(lists, lists[-1]))
                yield from links(lists[:whole], values[:whole])
                lists, values = lists[whole:], values[whole:]
        if len(lists):
            yield from links(lists, values)

    return run


def near_links(fingerprints: DataFrame, max_bits: int = 3, block: int = BLOCK) -> DataFrame:
    """Links ``a, b`` that connect all distinct fingerprints at ``max_bits`` differing bits or fewer.

    ``fingerprints`` has one row for each distinct value of column ``fingerprint``.
    """
    posts = fingerprints.select("fingerprint", F.explode(_postings("fingerprint", max_bits)).alias("key"))
    parts = posts.groupBy("key").count().where("count > 1").select("key", F.ceil(F.col("count") / block).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    met = posts.join(parts, "key").select(
        "fingerprint", "key", part.alias("own"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")
    )
    # Lists are told apart by a 64-bit hash; two that meet by chance only cause needless comparisons.
    return (
        met.select(F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("list"), "fingerprint")
        .repartition("list")
        .sortWithinPartitions("list")
        .mapInArrow(_compare(max_bits), "a long, b long")
    )


def near_groups(fingerprints: DataFrame, key: str, max_bits: int = 3) -> DataFrame:
    """Every row with ``component_id``, the smallest ``key`` that links of near fingerprints reach.

    Rows with equal fingerprints are linked; an empty table stays empty.
    """
    distinct = stored(fingerprints.groupBy("fingerprint").agg(F.min(key).alias("_first")), "fingerprints")
    groups = connected_components(near_links(distinct.select("fingerprint"), max_bits)).withColumnRenamed("node", "fingerprint")
    members = distinct.join(groups, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = members.groupBy("root").agg(F.min("_first").alias("component_id"))
    by_value = members.join(smallest, "root").select("fingerprint", "component_id")
    return fingerprints.join(by_value, "fingerprint")


def document_groups(spark: SparkSession, tables_dir: str, words: int = 3, max_bits: int = 3) -> DataFrame:
    """Fingerprint of every document as 16 hex digits, and the group of near fingerprints it belongs to."""
    docs = table(spark, tables_dir, "documents", "doc_id", "text")
    found = stored(with_fingerprints(docs, words), "document-fingerprints")
    return near_groups(found, "doc_id", max_bits).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_copies(docs: DataFrame, words: int = 3, max_bits: int = 3) -> DataFrame:
    """``docs`` (with ``doc_id`` and ``text``) without all but the smallest ``doc_id`` of each near group."""
    found = stored(with_fingerprints(docs.select("doc_id", "text"), words), "near-copies")
    copies = near_groups(found, "doc_id", max_bits).where("doc_id > component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti")
