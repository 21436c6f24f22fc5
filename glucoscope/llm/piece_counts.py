"""Token counts of a SentencePiece BPE model by rank-synchronous merging of ragged arrays.

A text is cut into pre-tokens, such as a run of spaces with the letters after it, across
which no piece of the vocabulary reaches.  Every distinct pre-token is merged once: all of them lie
end to end in one array of symbols, and each step applies in every pre-token at once its
best-ranked adjacent pair (the leftmost of equal ones), until none is left.  The number of
surviving symbols is the token count; a character outside the vocabulary counts as its
UTF-8 bytes.  Texts stay in their partition; there is no shuffle.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from glucoscope.llm.store import table
from glucoscope.llm.texts import Recent, as_strings, slices

SPACE = "▁"
RECENT_WORDS = 250_000
#: Ways to cut a text, the finest first; a model gets the first whose cuts no piece crosses.
CUTS = [r" *[^\W\d_²³¹]+| *(?:[^\w ]|[\d_²³¹])+| +", r" *[^ ]+| +", r"(?s).+"]
NO_PAIR = np.iinfo(np.int64).max


class PieceCounter:
    """Counts tokens as the model file's own library does, without begin or end tokens."""

    def __init__(self, model_path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        normal = [i for i in range(model.get_piece_size())
                  if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        pieces = [model.id_to_piece(i) for i in normal]
        plain = [p.replace(SPACE, " ") for p in pieces]
        self.cut = next(c for c in map(re.compile, CUTS) if all(c.match(p).end() == len(p) for p in plain))
        scores = {p: model.get_score(i) for p, i in zip(pieces, normal)}
        # Symbols are numbered from 1: known pieces, then every other character as it comes up.
        self.symbol = {p: n for n, p in enumerate(pieces, 1)}
        rank = {s: n for n, s in enumerate(sorted(set(scores.values()), reverse=True))}
        # Every way to put a piece together from two others is a possible merge.
        merges = sorted(
            (self.symbol[p[:k]] << 32 | self.symbol[p[k:]], rank[scores[p]], self.symbol[p])
            for p in pieces for k in range(1, len(p)) if p[:k] in self.symbol and p[k:] in self.symbol
        )
        self.pairs, self.ranks, self.made = (np.array(x, np.int64) for x in zip(*merges))
        self.known = len(pieces)
        self.counts = Recent(RECENT_WORDS)

    def _merge(self, words: list[str]) -> np.ndarray:
        """Number of tokens of every word."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        extra: dict[str, int] = {}
        symbol = self.symbol
        chars = [symbol.get(c) or extra.setdefault(c, self.known + 1 + len(extra)) for w in words for c in w]
        row, sym = np.repeat(np.arange(len(words)), lengths), np.array(chars, np.int64)
        done = np.zeros(len(words), np.int64)
        width = np.ones(self.known + 1 + len(extra), np.int64)
        for c, n in extra.items():
            width[n] = len(c.encode("utf-8", "replace"))
        rank, into = self._lookup(sym[:-1], sym[1:], row[:-1] == row[1:])
        while len(sym):
            # The best pair of each row; the leftmost wins as lexsort is stable over positions.
            starts = np.flatnonzero(np.concatenate([[True], row[1:] != row[:-1]]))
            padded = np.append(rank, NO_PAIR)
            best = np.minimum.reduceat(padded, starts)
            live = best < NO_PAIR
            sizes = np.diff(np.append(starts, len(sym)))
            finished = np.repeat(~live, sizes)
            if finished.any():
                done += np.bincount(row[finished], width[sym[finished]], len(words)).astype(np.int64)
                sym, row, padded, into = sym[~finished], row[~finished], padded[~finished], np.append(into, 0)[~finished]
                if not len(sym):
                    break
                best, sizes = best[live], sizes[live]
                starts = np.cumsum(sizes) - sizes
            else:
                into = np.append(into, 0)
            hits = np.flatnonzero(padded == np.repeat(best, sizes))
            first = hits[np.concatenate([[True], row[hits[1:]] != row[hits[:-1]]])]
            sym = sym.copy()
            sym[first] = into[first]
            keep = np.ones(len(sym), bool)
            keep[first + 1] = False
            at = np.cumsum(keep)[first] - 1
            sym, row, padded, into = sym[keep], row[keep], padded[keep], into[keep]
            rank, into = padded[:-1], into[:-1]
            # Only the pairs beside a merged symbol are new.
            beside = np.zeros(len(sym) + 1, bool)
            beside[at] = beside[at - 1] = True
            near = np.flatnonzero(beside[: len(sym) - 1])
            rank[near], into[near] = self._lookup(sym[near], sym[near + 1], row[near] == row[near + 1])
        return done

    def _lookup(self, left: np.ndarray, right: np.ndarray, same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and result of each pair's merge; no rank for a pair that never merges."""
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        hit = same & (self.pairs[at] == pair)
        return np.where(hit, self.ranks[at], NO_PAIR), np.where(hit, self.made[at], 0)

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of every text; an empty text has none."""
        split = [self.cut.findall(" " + t.replace(SPACE, " ")) if t else [] for t in texts]
        new = self.counts.missing(set().union(*split))
        for a in range(0, len(new), 50_000):
            part = new[a : a + 50_000]
            self.counts.known.update(zip(part, self._merge([w.replace(" ", SPACE) for w in part]).tolist()))
        get = self.counts.known.__getitem__
        return [sum(map(get, words)) for words in split]


_COUNTERS: dict[str, PieceCounter] = {}


def count_tokens(texts: DataFrame, model_path: str, text: str = "text", out: str = "n_tokens") -> DataFrame:
    """Every row with column ``out``, the number of tokens of its whole text.

    A null or empty text has 0 tokens.  ``model_path`` must be readable on every executor,
    as with files sent by ``SparkContext.addFile`` or baked into the image.  A column that is
    already called ``out`` is replaced; an empty table stays empty.
    """
    kept = [f for f in texts.schema if f.name != out]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # One counter for each Python worker, kept from task to task with its known words.
        counter = _COUNTERS.get(model_path) or _COUNTERS.setdefault(model_path, PieceCounter(model_path))
        for part in slices(batches, text):
            n = pa.array(counter.count(as_strings(part.column(text))), pa.int64())
            columns = [part.column(f.name) for f in kept] + [n]
            yield pa.RecordBatch.from_arrays(columns, [f.name for f in kept] + [out])

    return texts.mapInArrow(run, StructType([*kept, StructField(out, LongType())]))


def document_token_counts(spark: SparkSession, tables_dir: str, model_path: str | None = None, limit: int = 4096) -> DataFrame:
    """Size in bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens.

    The model is ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names, unless given.
    """
    docs = table(spark, tables_dir, "documents", "doc_id", "text")
    return count_tokens(docs, model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
    )
