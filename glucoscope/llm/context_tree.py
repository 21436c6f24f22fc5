"""Text scoring by context-tree weighting over bytes (Willems, Shtarkov and Tjalkens 1995).

Each byte is coded as eight binary decisions.  For every context, the up to ``DEPTH`` bytes
before, and every decision there, a Krichevsky-Trofimov estimator counts zeros and ones.  A
context's weight against its longer ones comes from how well each explains the counted
text, so the probability of a decision mixes the estimates of all depths.  The logarithms
summed over a text give its probability, end included.

Counting runs on the cluster: every task counts the distinct byte strings of its texts, and
their sums are shuffled.  No context is left out.  The tree is dealt by the last ``SPLIT``
bytes of a context: each task weighs whole subtrees below them, and only the nodes above,
whose number has a bound whatever the text, come together.  The code lengths of all strings
are a table; the commonest are looked up in the tasks, the others by a join.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from glucoscope.llm.store import fold, stored, table
from glucoscope.llm.texts import LOWER, slices

DEPTH = 5
#: Contexts of this many bytes and more are weighed in the tasks, shorter ones in one place.
SPLIT = 3
SUBTREE_STRINGS = 500_000
HEAD_STRINGS = 1_000_000
HEAD_WORDS = 200_000
#: Bytes that no UTF-8 text has, before and after each text.
START, END = b"\xfe", b"\xff"
CACHE_BITS = 22


def byte_strings(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For every byte of every lower-cased text and its end: that byte below the ``DEPTH`` before it, and the row."""
    data = np.frombuffer(b"".join([START * DEPTH + t.translate(LOWER) + END for t in texts]), np.uint8).astype(np.int64)
    row = np.repeat(np.arange(len(texts)), [len(t) + 1 for t in texts])
    at = np.arange(len(row)) + DEPTH * (row + 1)
    packed = data[: len(data) - DEPTH].copy()
    for k in range(1, DEPTH + 1):
        packed <<= 8
        packed |= data[k : len(data) - DEPTH + k]
    return packed[at - DEPTH], row


def counted(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order and the sums of their counts."""
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def _raw(part: pa.RecordBatch) -> list[bytes]:
    return [t or b"" for t in part.column("text").cast(pa.large_binary()).to_pylist()]


def _count_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    keys, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for part in slices(batches):
        new = np.sort(byte_strings(_raw(part))[0])
        first = np.flatnonzero(np.concatenate([[True], new[1:] != new[:-1]]))
        keys, counts = counted(np.concatenate([keys, new[first]]), np.concatenate([counts, np.diff(np.append(first, len(new)))]))
    for a in range(0, len(keys), 100_000):
        yield pa.RecordBatch.from_arrays([pa.array(keys[a : a + 100_000]), pa.array(counts[a : a + 100_000])], ["string", "n"])


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows(found: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(found), pa.binary()).cast(pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])

    found: Counter = Counter()
    for part in slices(batches):
        for text in _raw(part):
            found.update(text.translate(LOWER).split())
        if len(found) > 500_000:
            yield rows(found)
            found.clear()
    if found:
        yield rows(found)


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Natural logarithm of the gamma function for positive ``x`` (Stirling's series from 8 on)."""
    shift = np.zeros_like(x)
    y = x.copy()
    while (low := y < 8).any():
        shift[low] += np.log(y[low])
        y[low] += 1
    z = 1 / (y * y)
    return (y - 0.5) * np.log(y) - y + 0.5 * math.log(2 * math.pi) + (1 / 12 - z * (1 / 360 - z / 1260)) / y - shift


def estimator(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that a Krichevsky-Trofimov estimator gives a sequence with these counts."""
    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1.0) - math.log(math.pi)


@dataclass
class ContextTree:
    """For each depth and decision: the contexts with the bits before (``keys``), the estimate of a one and the weight of stopping there.

    ``top`` has for each decision the keys of the least depth, their log probabilities, and the counts of all decisions and of ones.
    """

    keys: dict[tuple[int, int], np.ndarray]
    one: dict[tuple[int, int], np.ndarray]
    stop: dict[tuple[int, int], np.ndarray]
    top: list[tuple[np.ndarray, ...]] = field(repr=False)

    @classmethod
    def build(cls, strings: dict[int, tuple[np.ndarray, np.ndarray]], below: list[tuple[np.ndarray, ...]] | None = None) -> ContextTree:
        """From the sorted distinct strings of each depth and their counts; ``below`` is the ``top`` of the next depth."""
        keys, one, stop, top = {}, {}, {}, []
        for bit in range(8):
            longer = below and below[bit]
            for depth in sorted(strings, reverse=True):
                string, n = strings[depth]
                own = string >> 8 - bit
                first = np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1]])) if len(own) else np.zeros(0, np.int64)
                k = own[first]
                set_ = (string >> 7 - bit & 1) * n
                total = np.add.reduceat(n, first).astype(float) if len(first) else np.zeros(0)
                ones = np.add.reduceat(set_, first).astype(float) if len(first) else np.zeros(0)
                direct = estimator(total - ones, ones)
                mixed = direct
                if longer is not None:
                    parent = np.searchsorted(k, longer[0] & (1 << 8 * depth + bit) - 1)
                    mixed = np.logaddexp(direct, np.bincount(parent, longer[1], len(k))) - math.log(2)
                keys[depth, bit], one[depth, bit] = k, ((ones + 0.5) / (total + 1)).astype(np.float32)
                stop[depth, bit] = np.exp(np.minimum(direct - mixed - math.log(2), 0)).astype(np.float32)
                longer = (k, mixed, total, ones)
            top.append(longer)
        return cls(keys, one, stop, top)

    def code(self, strings: np.ndarray) -> np.ndarray:
        """Log10 probability of the last byte of every string after the bytes before it."""
        total = np.zeros(len(strings))
        for bit in range(8):
            chance, deeper = np.full(len(strings), 0.5), np.zeros(len(strings), bool)
            for depth in range(DEPTH, -1, -1):
                keys = self.keys[depth, bit]
                if not len(keys):
                    continue
                own = (strings & (1 << 8 * depth + 8) - 1) >> 8 - bit
                at = np.minimum(np.searchsorted(keys, own), len(keys) - 1)
                seen = keys[at] == own
                stop = np.where(deeper, self.stop[depth, bit][at], 1.0)
                chance = np.where(seen, stop * self.one[depth, bit][at] + (1 - stop) * chance, chance)
                deeper |= seen
            total += np.log10(np.where(strings >> 7 - bit & 1, chance, 1 - chance))
        return total

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Log10 probability of every whole text with its end."""
        strings, row = byte_strings(texts)
        return np.bincount(row, self.code(strings), len(texts))


@dataclass
class CommonStrings:
    """Sorted strings and the log10 probabilities of their last bytes."""

    strings: np.ndarray
    logs: np.ndarray
    cache: tuple[np.ndarray, np.ndarray] | None = field(default=None, repr=False)

    def look_up(self, strings: np.ndarray) -> np.ndarray:
        """The value of every string, NaN for those that are not here."""
        if self.cache is None:
            self.cache = (np.full(1 << CACHE_BITS, -1, np.int64), np.zeros(1 << CACHE_BITS, np.float32))
        keys, values = self.cache
        slot = (strings.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - CACHE_BITS)).view(np.int64)
        logs = values[slot]
        missed = np.flatnonzero(keys[slot] != strings)
        if len(missed):
            new = strings[missed]
            at = np.minimum(np.searchsorted(self.strings, new), max(len(self.strings) - 1, 0))
            logs[missed] = np.where(self.strings[at] == new, self.logs[at], np.nan) if len(self.strings) else np.nan
            keys[slot[missed]] = new
            # Two strings with one slot: the value must be that of the key that stayed.
            stayed = keys[slot[missed]] == new
            values[slot[missed][stayed]] = logs[missed][stayed]
        return logs


def most_frequent(rows: DataFrame, count: str, most: int) -> DataFrame:
    """Rows whose ``count`` is above a limit that leaves ``most`` of them or fewer, without sorting them all."""
    step = F.floor(8 * F.log2(count)).cast("int")
    least, held = 0, 0
    for r in rows.groupBy(step.alias("step")).count().orderBy(F.desc("step")).toLocalIterator():
        held += r["count"]
        if held > most:
            least = r["step"] + 1
            break
    return rows.where(step >= least)


def _subtrees(batches: Iterator[pa.RecordBatch], limit: int = SUBTREE_STRINGS) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, ContextTree]]:
    """Strings sorted by the last ``SPLIT`` bytes of context, in blocks with all strings of each, and the tree below them."""

    def block(string: np.ndarray, n: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, ContextTree]:
        learnt = n > 0
        levels = {d: counted(string[learnt] & (1 << 8 * d + 8) - 1, n[learnt]) for d in range(SPLIT, DEPTH + 1)}
        return string, n, times, ContextTree.build(levels)

    held, size = [], 0
    for batch in batches:
        held.append([batch.column(c).to_numpy() for c in ("string", "n", "times")])
        size += batch.num_rows
        if size >= limit:
            rows = [np.concatenate(c) for c in zip(*held)]
            context = rows[0] >> 8 & (1 << 8 * SPLIT) - 1
            last = int(np.searchsorted(context, context[-1]))
            if last:
                yield block(*[c[:last] for c in rows])
            held, size = [[c[last:] for c in rows]], size - last
    if size:
        yield block(*[np.concatenate(c) for c in zip(*held)])


def _weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What the subtrees add to the contexts one byte shorter than ``SPLIT``."""
    for *_, tree in _subtrees(batches):
        for bit, (keys, *values) in enumerate(tree.top):
            own, back = np.unique(keys & (1 << 8 * (SPLIT - 1) + bit) - 1, return_inverse=True)
            sums = [pa.array(np.bincount(back, v, len(own)), pa.float64()) for v in values]
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(own), bit, np.int64)), pa.array(own), *sums], ["bit", "key", "mixed", "total", "ones"])


def string_codes(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Every distinct ``string`` of the column ``text`` of ``docs``, how many ``times`` it occurs and the log10 probability ``code`` of its last byte.

    The context tree learns from all strings of ``training``.  A null text is empty.
    """
    found = [t.select("text").mapInArrow(_count_strings, "string long, k long") for t in (docs, training)]
    none, k = F.lit(0).cast("long"), F.col("k")
    both = found[0].select("string", none.alias("n"), k.alias("times")).unionAll(found[1].select("string", k.alias("n"), none.alias("times")))
    strings = stored(both.groupBy("string").agg(F.sum("n").alias("n"), F.sum("times").alias("times")), "byte-strings")
    context = F.shiftright("string", 8).bitwiseAND(F.lit((1 << 8 * SPLIT) - 1))
    dealt = strings.repartition(context).sortWithinPartitions(context)
    sums = dealt.mapInArrow(_weigh, "bit long, key long, mixed double, total double, ones double").groupBy("bit", "key")
    rows = sums.agg(*[F.sum(c).alias(c) for c in ("mixed", "total", "ones")]).orderBy("bit", "key").toArrow()
    bit, *columns = (rows.column(c).to_numpy() for c in ("bit", "key", "mixed", "total", "ones"))
    below = [tuple(c[bit == b] for c in columns) for b in range(8)]
    # The last decision tells the counts of whole bytes.
    key, _, total, ones = below[7]
    string, n = np.concatenate([2 * key, 2 * key + 1]), np.concatenate([total - ones, ones]).astype(np.int64)
    string, n = string[n > 0], n[n > 0]
    top = ContextTree.build({d: counted(string & (1 << 8 * d + 8) - 1, n) for d in range(SPLIT)}, below)
    shared = docs.sparkSession.sparkContext.broadcast((top.keys, top.one, top.stop))

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, one, stop = shared.value
        for string, _, times, tree in _subtrees(batches):
            whole = ContextTree(tree.keys | keys, tree.one | one, tree.stop | stop, [])
            wanted = times > 0
            logs = whole.code(string[wanted]).astype(np.float32)
            yield pa.RecordBatch.from_arrays([pa.array(string[wanted]), pa.array(times[wanted]), pa.array(logs)], ["string", "times", "code"])

    return stored(dealt.mapInArrow(code, "string long, times long, code float"), "codes")


def score_documents(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Every document's probability under the context tree and under word frequencies.

    Both learn from ``training``.  Returns the columns of ``docs`` but ``text`` with
    ``n_tokens`` (words and one end), ``n_known`` of them in the training texts,
    ``train_tokens``, ``base_score`` and ``score``, both log10 of a probability.  The word
    frequencies are smoothed by half a count.  A null text is empty; repeated rows are scored
    each.  Clashing columns of ``docs`` are replaced.
    """
    added = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    kept = [c for c in docs.columns if c not in (*added, "text")]
    codes = string_codes(docs, training)
    rows = most_frequent(codes, "times", HEAD_STRINGS).orderBy("string").toArrow()
    common = CommonStrings(rows.column("string").to_numpy(), rows.column("code").to_numpy())
    words = stored(training.select("text").mapInArrow(_count_words, "word string, n long").groupBy("word").agg(F.sum("n").alias("c")), "words")
    n_words, distinct = words.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count(F.lit(1))).first()
    ends = training.count()
    total = n_words + ends
    below = math.log10(total + 0.5 * (distinct + (ends > 0) + 1))
    # The commonest words and strings are looked up in the tasks; only rows of others are shuffled.
    rows = most_frequent(words, "c", HEAD_WORDS).toArrow()
    logs = np.log10(rows.column("c").to_numpy() + 0.5).tolist()
    head = dict(zip(rows.column("word").cast(pa.binary()).to_pylist(), logs))
    shared = docs.sparkSession.sparkContext.broadcast((common, head))
    end = math.log10(ends + 0.5)
    names = ["_row", "word", "k", "own", "sizes", "known", "base", "code"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, head = shared.value
        for part in slices(batches):
            texts, ids = _raw(part), part.column("_row").to_pylist()
            tail: list[tuple[int, bytes, int]] = []
            sizes, known, base = [], [], []
            for i, text in zip(ids, texts):
                found = text.translate(LOWER).split()
                n, logs, hits = len(found) + 1, end, int(ends > 0)
                for word, k in Counter(found).items():
                    if (log := head.get(word)) is None:
                        tail.append((i, word, k))
                    else:
                        logs += k * log
                        hits += k
                sizes.append(n)
                known.append(hits)
                base.append(logs)
            strings, row = byte_strings(texts)
            logs = common.look_up(strings)
            rare = np.flatnonzero(np.isnan(logs))
            logs[rare] = 0
            # A document's own row carries its columns; no word holds a space, so it joins no word.
            own = pa.StructArray.from_arrays([part.column(c) for c in kept], kept)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("_row"), pa.array([" %d" % i for i in ids]), pa.array([0] * len(ids)), own,
                    pa.array(sizes), pa.array(known), pa.array(base), pa.array(np.bincount(row, logs, len(texts))),
                ],
                names,
            )
            others = []
            if tail:
                rows, words, times = zip(*tail)
                others.append([pa.array(rows), pa.array(words, pa.binary()).cast(pa.string()), pa.array(times)])
            if len(rare):
                marked = pc.binary_join_element_wise("", pa.array(strings[rare]).cast(pa.string()), "\t")
                others.append([pa.array(np.array(ids)[row[rare]]), marked, pa.array(np.ones(len(rare), np.int64))])
            for columns in others:
                empty = [pa.nulls(len(columns[0]), t) for t in (own.type, pa.int64(), pa.int64(), pa.float64(), pa.float64())]
                yield pa.RecordBatch.from_arrays([*columns, *empty], names)

    fields = StructType([StructField(n, t) for n, t in zip(names, (
        LongType(), StringType(), LongType(), StructType([docs.schema[c] for c in kept]), LongType(), LongType(), DoubleType(), DoubleType()
    ))])
    scored = docs.select("text", *kept, F.monotonically_increasing_id().alias("_row")).mapInArrow(run, fields)
    # Strings are marked by a tab, which no word holds either.
    marked = codes.select(F.concat(F.lit("\t"), F.col("string").cast("string")).alias("word"), F.lit(None).cast("long").alias("c"), F.col("code").cast("double").alias("log"))
    terms = words.select("word", "c", F.lit(None).cast("double").alias("log")).unionAll(marked)
    c = F.coalesce("c", F.lit(0))
    sums = scored.join(terms, "word", "left").groupBy("_row").agg(
        F.first("own", ignorenulls=True).alias("own"),
        F.max("sizes").alias("n_tokens"),
        (F.sum("known") + F.sum(F.when(c > 0, F.col("k")).otherwise(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.sum("base") + F.sum(F.when(F.col("log").isNull(), F.col("k") * F.log10(c + 0.5)).otherwise(0)) - F.max("sizes") * below).alias("base_score"),
        (F.max("code") + F.sum(F.coalesce(F.col("k") * F.col("log"), F.lit(0)))).alias("score"),
    )
    return sums.select(*[F.col("own")[c].alias(c) for c in kept], *added)


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document; a fifth of them is held out of the training texts."""
    docs = table(spark, tables_dir, "documents", "doc_id", "text")
    held_out = fold("doc_id", 5) == 1
    return score_documents(docs.withColumn("held_out", held_out), docs.where(~held_out))
