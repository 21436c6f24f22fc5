"""Quality rules: counts of a text's words, symbols and repeats, judged by boosted trees.

The trees are boosted on labelled documents: each one corrects the log odds of those before it.
For features that can only speak against a text, such as its share of symbols, they are
monotonic: more of it never raises the score.  Trees are complete and kept as arrays of
features, limits and leaf values, so a batch of texts goes down all of them level by level
in NumPy.

The trees are fitted on at most ``sample`` labelled rows, picked by a hash of their key; every
document is counted and scored whole, each in its own partition.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from glucoscope.llm.store import fold, table
from glucoscope.llm.texts import as_bytes, pieces, slices

SAMPLE = 8_000
FEWEST_WORDS = 50
MOST_REPEATED = 50
THRESHOLD = 0.5

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: Features of a text, and whether more of it can only lower (-1) the score or may do either (0).
FEATURES = {
    "word_length": 0, "symbols": -1, "repeated_lines": -1, "repeated_words": -1, "distinct_words": 0, "capitals": 0, "digits": 0,
    "marks": 0, "other_letters": 0, "line_words": 0, "words": 0,
}

SPACE, SMALL, CAPITAL, DIGIT, SYMBOL, MARK, OTHER, WITHIN = range(8)
#: Kind of each byte of a UTF-8 text: ASCII white space, small letters, capitals, digits, symbols and other marks, then first and further bytes of other characters.
KIND = np.full(256, MARK)
KIND[[9, 10, 11, 12, 13, 32]] = SPACE
KIND[97:123], KIND[65:91], KIND[48:58] = SMALL, CAPITAL, DIGIT
KIND[list(b"#*$%&|<>")] = SYMBOL
KIND[0xC0:], KIND[0x80:0xC0] = OTHER, WITHIN
#: ASCII white space but for the line end becomes a space.
SPACES = bytes(32 if KIND[c] == SPACE and c != 10 else c for c in range(256))


def _words(text: bytes) -> np.ndarray:
    """Numbers of the text's words in order, equal for equal words."""
    numbers: dict[bytes, int] = {}
    found = [np.zeros(0, np.int64)]
    for part in pieces(text.translate(SPACES).replace(b"\n", b" "), b" "):
        words = part.split()
        for w in words:
            numbers.setdefault(w, len(numbers))
        found.append(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)))
    return np.concatenate(found)


def _repeated_words(word: np.ndarray) -> int:
    """Words that lie in a run of three words found twice or more."""
    if len(word) < 4:
        return 0
    many = int(word.max()) + 1
    pair = word[:-1] * many + word[1:]
    if many > 2_000_000:  # three numbers in one would pass 63 bits
        pair = np.unique(pair, return_inverse=True)[1]
    run = pair[:-1] * many + word[2:]
    order = np.argsort(run, kind="stable")
    same = run[order[1:]] == run[order[:-1]]
    if not same.any():
        return 0
    inside = np.zeros(len(word), bool)
    starts = np.concatenate([order[1:][same], order[:-1][same]])
    for shift in range(3):
        inside[starts + shift] = True
    return int(inside.sum())


def _lines(text: bytes) -> tuple[int, int]:
    """Lines with a word, and those of them that are equal to an earlier line."""
    seen: set[bytes] = set()
    lines = 0
    for n, part in enumerate(pieces(text, b"\n")):
        # Each piece but the first starts with the line end of the one before.
        for line in part[n > 0 :].split(b"\n"):
            if line and not line.isspace():
                lines += 1
                seen.add(line)
    return lines, lines - len(seen)


def measure(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``COUNTS`` and ``FEATURES`` of each text, one row each; null counts as empty."""
    data, at = as_bytes(texts)
    n, sizes, raw = len(at) - 1, np.diff(at), data.tobytes()
    kinds = np.bincount(np.repeat(np.arange(n) * 8, sizes) + KIND[data], minlength=n * 8).reshape(n, 8)
    chars = sizes - kinds[:, WITHIN] - kinds[:, SPACE]
    counts, lines, distinct = np.zeros((n, 5), np.int64), np.zeros(n), np.zeros(n)
    counts[:, 1], counts[:, 2] = chars, kinds[:, SYMBOL]
    for i, (a, b) in enumerate(zip(at[:-1].tolist(), at[1:].tolist())):
        text = raw[a:b]
        word = _words(text)
        counts[i, 0], counts[i, 4] = len(word), _repeated_words(word)
        lines[i], counts[i, 3] = _lines(text)
        distinct[i] = word.max(initial=-1) + 1
    words, chars, lines = np.maximum(counts[:, 0], 1), np.maximum(chars, 1), np.maximum(lines, 1)
    share = kinds / chars[:, None]
    features = np.column_stack([
        chars / words, share[:, SYMBOL], counts[:, 3] / lines, counts[:, 4] / words, distinct / words, share[:, CAPITAL], share[:, DIGIT],
        share[:, MARK], share[:, OTHER], words / lines, counts[:, 0],
    ])
    return counts, features


@dataclass
class Trees:
    """Complete trees of equal depth: inner nodes and leaves of one tree per row, in level order."""

    feature: np.ndarray
    limit: np.ndarray
    leaf: np.ndarray
    start: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability, between 0 and 1, that each row is good."""
        odds, rows = np.full(len(x), self.start), np.arange(len(x))
        for feature, limit, leaf in zip(self.feature, self.limit, self.leaf):
            node = np.zeros(len(x), np.int64)
            for _ in range(len(feature).bit_length()):
                node = 2 * node + 1 + (x[rows, feature[node]] > limit[node])
            odds += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-odds))


def boost(x: np.ndarray, good: np.ndarray, trend: np.ndarray, trees: int = 60, depth: int = 3, rate: float = 0.2, bins: int = 64, prior: float = 1.0) -> Trees:
    """Fit trees to labelled rows by Newton steps on the logistic loss.

    ``trend`` is -1 for features of which more never raises the score, 1 for those of which more
    never lowers it, 0 for others.  Without rows every score is one half; with one kind of label
    alone, all are on the side of that label.
    """
    inner = 2**depth - 1
    share = (good.sum() + 0.5 * prior) / (len(x) + prior)
    found = Trees(np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)), float(np.log(share / (1 - share))))
    if good.all() or not good.any():
        return found
    limits = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1], method="lower")) for c in x.T]
    bin_of = np.column_stack([np.searchsorted(cuts, c) for cuts, c in zip(limits, x.T)])
    odds = np.full(len(x), found.start)
    for t in range(trees):
        p = 1 / (1 + np.exp(-odds))
        slope, bend, node = good - p, p * (1 - p), np.zeros(len(x), np.int64)
        # Leaf values below a node stay between these, which keeps every tree monotonic.
        low, high = np.full(2 * inner + 1, -np.inf), np.full(2 * inner + 1, np.inf)
        value = np.zeros(2 * inner + 1)
        for n in range(inner):
            rows = np.flatnonzero(node == n)
            best = (1e-6, 0, np.inf, value[n], value[n])
            for f, cuts in enumerate(limits):
                if not len(cuts) or not len(rows):
                    continue
                g, h = (np.bincount(bin_of[rows, f], v[rows], len(cuts) + 1) for v in (slope, bend))
                left, right = (g.cumsum()[:-1], h.cumsum()[:-1]), (g[::-1].cumsum()[::-1][1:], h[::-1].cumsum()[::-1][1:])
                step = [np.clip(a / (b + prior), low[n], high[n]) for a, b in (left, right)]
                whole = np.clip(g.sum() / (h.sum() + prior), low[n], high[n])
                gain = sum(a * s - (b + prior) * s * s / 2 for (a, b), s in zip((left, right), step)) - (g.sum() * whole - (h.sum() + prior) * whole * whole / 2)
                gain[(step[1] - step[0]) * trend[f] < 0] = 0
                k = int(gain.argmax())
                if gain[k] > best[0]:
                    best = (gain[k], f, cuts[k], step[0][k], step[1][k])
            _, f, cut, *values = best
            found.feature[t, n], found.limit[t, n] = f, cut
            node[rows] = 2 * n + 1 + (x[rows, f] > cut)
            middle = sum(values) / 2
            for side in (0, 1):
                child = 2 * n + 1 + side
                value[child], low[child], high[child] = values[side], low[n], high[n]
                if trend[f] and np.isfinite(cut):
                    (high if (trend[f] > 0) == (side == 0) else low)[child] = middle
        found.leaf[t] = rate * value[inner:]
        odds += found.leaf[t][node - inner]
    return found


def learn(texts: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Trees:
    """Fit to the texts of ``labels`` (``doc_id``, ``quality`` 0 or 1), at most ``sample`` of them.

    Rows with a null label or key are left out; more than ``sample`` are thinned by a hash of the key.
    """
    known = labels.where("quality is not null and doc_id is not null").select("doc_id", "quality")
    # A little more than the sample passes the hash, so the exact limit sorts few rows.
    share = min(1.0, 1.1 * (sample + 100) / max(1, known.count()))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 32))
    chosen = known.where(place <= int(share * (1 << 32))).orderBy(place, "doc_id", "quality").limit(sample)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            yield pa.RecordBatch.from_arrays([part.column("quality"), pa.array(list(measure(part.column("text"))[1]), pa.list_(pa.float64()))], ["quality", "x"])

    # At most ``sample`` keys are broadcast and as many rows of features come back.
    labelled = texts.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("quality", "text")
    rows = labelled.mapInArrow(run, StructType([labelled.schema["quality"], StructField("x", ArrayType(DoubleType()))])).toArrow()
    # One order of the rows, whatever order the tasks end in, gives the same trees each time.
    x = np.array(rows.column("x").to_pylist(), np.float64).reshape(-1, len(FEATURES))
    good = rows.column("quality").to_numpy() == 1
    order = np.lexsort([*x.T, good])
    return boost(x[order], good[order], np.array(list(FEATURES.values())))


def judge(docs: DataFrame, trees: Trees) -> DataFrame:
    """``doc_id`` with ``COUNTS`` of its text, the trees' ``score``, ``base_failed`` and ``kept``.

    A text fails at once with fewer than ``FEWEST_WORDS`` words, or if more than ``MOST_REPEATED`` per
    cent of them lie in runs of three words that occur again; others are kept if they score at least
    ``THRESHOLD``.  Null counts as an empty text.
    """
    counted = [*(StructField(c, LongType()) for c in COUNTS), StructField("score", DoubleType())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            counts, features = measure(part.column("text"))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *map(pa.array, counts.T), pa.array(trees.score(features))], ["doc_id", *COUNTS, "score"])

    docs = docs.select("doc_id", "text")
    found = docs.mapInArrow(run, StructType([docs.schema["doc_id"], *counted]))
    failed = (F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return found.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("score") >= THRESHOLD))


def document_rules(spark: SparkSession, tables_dir: str, sample: int = SAMPLE) -> DataFrame:
    """Counts and verdict of every document; the trees learn from the labels of four fifths of them."""
    docs = table(spark, tables_dir, "documents", "doc_id", "text")
    labels = table(spark, tables_dir, "labels", "doc_id", "quality").where(fold("doc_id", 5) != 0)
    return judge(docs, learn(docs, labels, sample))
