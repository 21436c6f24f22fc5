"""Suffix order of symbols by the difference-cover algorithm (Kärkkäinen and Sanders 2003), on whole arrays."""

from __future__ import annotations

import numpy as np


def _names(key: np.ndarray) -> tuple[np.ndarray, int]:
    """Rank of every key among the distinct keys, and their number."""
    order = np.argsort(key, kind="stable")
    ranked = np.cumsum(np.concatenate([[0], key[order[1:]] != key[order[:-1]]]))
    names = np.empty(len(key), np.int64)
    names[order] = ranked
    return names, int(ranked[-1]) + 1


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in lexicographic order; symbols are integers from 1 to below 2**31."""
    s = np.asarray(symbols, np.int64)
    n = len(s)
    if n < 3:
        return np.array(sorted(range(n), key=lambda i: s[i:].tolist()), np.int64)
    padded = np.concatenate([s, np.zeros(3, np.int64)])
    # The sample: starts that leave 1 or 2 when divided by 3, and one past the end if that leaves 1.
    one, two = np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)
    sample = np.concatenate([one, two])
    size = int(padded.max()) + 1
    pairs = padded[:-1] * size + padded[1:]
    if size >= 1 << 20:
        # Triples of large symbols don't fit one integer; names of pairs do.
        pairs, _ = _names(pairs)
    names, distinct = _names(pairs[sample] * size + padded[sample + 2])
    if distinct < len(sample):
        # Equal triples are told apart by the order of the names that follow.
        order = suffix_order(names + 1)
    else:
        order = np.empty(len(sample), np.int64)
        order[names] = np.arange(len(sample))
    ranks = np.zeros(n + 3, np.int64)
    ranks[sample[order]] = np.arange(1, len(sample) + 1)
    sampled = sample[order]
    sampled = sampled[sampled < n]

    # The rest: by first symbol and the rank after it.
    base = len(sample) + 2
    rest = np.arange(0, n, 3)
    key = padded[rest] * base + ranks[rest + 1]
    by_key = np.argsort(key, kind="stable")
    rest, key = rest[by_key], key[by_key]
    # Each of the rest goes after the sampled suffixes below it, counted for either remainder.
    ones, twos = sampled[sampled % 3 == 1], sampled[sampled % 3 == 2]
    below = np.searchsorted(padded[ones] * base + ranks[ones + 1], key)
    if len(twos):
        both, _ = _names(pairs[np.concatenate([twos, rest])])
        below = below + np.searchsorted(both[: len(twos)] * base + ranks[twos + 2], both[len(twos) :] * base + ranks[rest + 2])
    out = np.full(n, -1, np.int64)
    out[below + np.arange(len(rest))] = rest
    out[out < 0] = sampled
    return out
