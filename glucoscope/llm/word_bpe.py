"""BPE encoding and decoding of whole texts by speculating and verifying.

Every distinct word is split greedily into its longest vocabulary tokens.  Such a split is
what byte-pair merging gives if, and only if, no merge would have joined the symbols on the
two sides of a cut before each side's own token was complete.  That is checked for all cuts
of all words at once: the two tokens at a cut are taken apart again, latest merge first,
looking at each step for an earlier merge across the cut.  Only words that fail a check go
through the exact merging.  Texts stay in their partition; there is no shuffle.
"""

from __future__ import annotations

import hashlib
import json
import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from glucoscope.llm.store import table
from glucoscope.llm.texts import Recent, as_strings, slices

RECENT_WORDS = 200_000
NEVER = 1 << 60
#: Number of tokens, their ids and the tokens, both joined by spaces.
Encoded = tuple[int, str, str]


def byte_letters() -> list[str]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if printable, else the next free one from U+0100."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    free = iter(range(256, 512))
    return [chr(b) if b in own else chr(next(free)) for b in range(256)]


class WordCodec:
    """Encodes words of a lower-casing byte-level BPE vocabulary whose tokens mark the end of a word."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        self.end = model["end_of_word_suffix"]
        self.vocab: dict[str, int] = model["vocab"]
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.token = {i: t for t, i in (self.vocab | self.added).items()}
        self.split = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.special = regex.compile("(" + "|".join(map(regex.escape, sorted(self.added, key=len, reverse=True))) + ")")
        self.letters = dict(enumerate(byte_letters()))
        self.longest = max(map(len, self.vocab))
        # A token made by merge number r is complete from time r on; single symbols always are.
        size = max(self.token) + 1
        self.time, self.left, self.right = np.full(size, -1, np.int64), np.arange(size), np.arange(size)
        self.merge: dict[tuple[int, int], int] = {}
        self.made: list[int] = []
        for r, (a, b) in enumerate(model["merges"]):
            made = self.vocab[a + b]
            self.merge[self.vocab[a], self.vocab[b]] = r
            self.made.append(made)
            self.time[made], self.left[made], self.right[made] = r, self.vocab[a], self.vocab[b]
        keys = np.array([a << 32 | b for a, b in self.merge], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], np.array([*self.merge.values()], np.int64)[order]
        self.words, self.chunks = Recent(RECENT_WORDS), Recent(RECENT_WORDS)

    def _propose(self, symbols: str) -> list[int]:
        """Longest tokens from the left; ``symbols`` is one word in byte letters, its end mark included."""
        out, at, n, vocab = [], 0, len(symbols), self.vocab
        body = n - len(self.end)
        while at < body:
            got = vocab.get(symbols[at:]) if n - at <= self.longest else None
            if got is not None:
                out.append(got)
                break
            # The last symbol of a word always carries the end mark.
            stop = min(body - 1, at + self.longest)
            while symbols[at:stop] not in vocab:
                stop -= 1
            out.append(vocab[symbols[at:stop]])
            at = stop
        return out

    def fits(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging leaves token ``a`` followed by token ``b`` as they are, for every pair."""
        ok, live = np.ones(len(a), bool), np.arange(len(a))
        a, b = a.copy(), b.copy()
        # Times are doubled: of two merges with one number the left one comes first.
        until = np.full(len(a), np.iinfo(np.int64).max)
        while len(live):
            pair = a << 32 | b
            at = np.minimum(np.searchsorted(self.keys, pair), len(self.keys) - 1)
            joined = (self.keys[at] == pair) & (2 * self.ranks[at] + 1 < until)
            ok[live[joined]] = False
            # Take apart the token beside the cut that was completed last.
            ta, tb = self.time[a], self.time[b]
            first = ta > tb
            until = np.where(first, 2 * ta + 1, 2 * tb + 2)
            a, b = np.where(first, self.right[a], a), np.where(first, b, self.left[b])
            go = ~joined & (np.maximum(ta, tb) >= 0)
            live, a, b, until = live[go], a[go], b[go], until[go]
        return ok

    def _exact(self, symbols: str) -> list[int]:
        """Merge the symbols of one word in rank order."""
        body = len(symbols) - len(self.end)
        ids = [self.vocab[c] for c in symbols[: body - 1]] + [self.vocab[symbols[body - 1 :]]]
        rank, made = self.merge.get, self.made
        ranks = [rank(p, NEVER) for p in zip(ids, ids[1:])]
        while ranks and (best := min(ranks)) != NEVER:
            i = ranks.index(best)
            ids[i : i + 2] = [made[best]]
            del ranks[i]
            if i:
                ranks[i - 1] = rank((ids[i - 1], ids[i]), NEVER)
            if i < len(ranks):
                ranks[i] = rank((ids[i], ids[i + 1]), NEVER)
        return ids

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Token ids of every word."""
        symbols = [w.encode("utf-8").decode("latin-1").translate(self.letters) + self.end for w in words]
        ids = [self._propose(s) for s in symbols]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        flat = np.fromiter((i for x in ids for i in x), np.int64, int(sizes.sum()))
        row = np.repeat(np.arange(len(ids)), sizes)
        cut = np.flatnonzero(row[1:] == row[:-1])
        pairs, back = np.unique(flat[cut] << 32 | flat[cut + 1], return_inverse=True)
        for i in np.unique(row[cut[~self.fits(pairs >> 32, pairs & 0xFFFFFFFF)[back]]]).tolist():
            ids[i] = self._exact(symbols[i])
        return ids

    def _learn(self, chunks: list[str]) -> None:
        """Remember the encoding of texts without spaces."""
        # Capital sigma becomes the same letter everywhere in a word.
        plain = [c.lower() if c.isascii() else unicodedata.normalize("NFC", c).replace("Σ", "σ").lower() for c in chunks]
        split = list(map(self.split.findall, plain))
        new = self.words.missing(set().union(*split))
        known, token = self.words.known, self.token
        for word, ids in zip(new, self.encode_words(new)):
            known[word] = (len(ids), " ".join(map(str, ids)), " ".join([token[i] for i in ids]))
        for chunk, words in zip(chunks, split):
            self.chunks.known[chunk] = self._joined([known[w] for w in words])

    @staticmethod
    def _joined(parts: list[Encoded]) -> Encoded:
        if len(parts) == 1:
            return parts[0]
        n, ids, decoded = zip(*parts) if parts else ((), (), ())
        return sum(n), " ".join(ids), " ".join(decoded)

    def encode(self, texts: list[str]) -> Iterator[Encoded]:
        """Per text: number of tokens, their ids and their decoded text, both joined by spaces.

        No token reaches over white space, so texts are cut at spaces and line ends first.
        """
        split = []
        for t in texts:
            parts = self.special.split(t) if "<|" in t else [t]
            # Every second part is a special token.
            split.append([c for k, p in enumerate(parts) for c in ([p] if k % 2 else p.replace("\n", " ").split(" "))])
        self._learn(self.chunks.missing(set().union(*split) - self.added.keys()))
        self.chunks.known |= {t: (1, str(i), t) for t, i in self.added.items()}
        get = self.chunks.known.__getitem__
        for chunks in split:
            # Chunks that hold white space alone have no tokens.
            yield self._joined([e for e in map(get, chunks) if e[0]])


_CODECS: dict[str, WordCodec] = {}


def encode_texts(texts: DataFrame, vocabulary_path: str, text: str = "text", digest: bool = False) -> DataFrame:
    """Every row with ``n_tokens``, ``ids`` (decimal, joined by spaces) and ``decoded``.

    With ``digest`` the last two are ``ids_sha256`` and ``decoded_sha256``, lower-case hex.
    A null or empty text has no tokens.  Columns that already have one of these names are
    replaced.  ``vocabulary_path`` must be readable on every executor.
    """
    added = ["n_tokens", *(["ids_sha256", "decoded_sha256"] if digest else ["ids", "decoded"])]
    kept = [f for f in texts.schema if f.name not in added]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # One codec for each Python worker, kept from task to task with its known words.
        codec = _CODECS.get(vocabulary_path) or _CODECS.setdefault(vocabulary_path, WordCodec(vocabulary_path))
        for part in slices(batches, text):
            n, ids, decoded = zip(*codec.encode(as_strings(part.column(text))))
            if digest:
                ids, decoded = ([hashlib.sha256(x.encode("utf-8")).hexdigest() for x in xs] for xs in (ids, decoded))
            new = [pa.array(n, pa.int64()), pa.array(ids, pa.string()), pa.array(decoded, pa.string())]
            yield pa.RecordBatch.from_arrays([part.column(f.name) for f in kept] + new, [f.name for f in kept] + added)

    types = [LongType(), StringType(), StringType()]
    return texts.mapInArrow(run, StructType([*kept, *(StructField(n, t) for n, t in zip(added, types))]))


def document_round_trips(spark: SparkSession, tables_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document.

    The vocabulary is ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names, unless given.
    """
    docs = table(spark, tables_dir, "documents", "doc_id", "text")
    return encode_texts(docs, vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), digest=True).drop("text")
