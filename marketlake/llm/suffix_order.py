"""Suffix arrays by doubling: order by a short prefix first, then by prefixes twice as long."""

from __future__ import annotations

import numpy as np

#: Letters that fit in one 63-bit number, with a digit for the end of the text.
PACKED = 7


def _places(keys: np.ndarray) -> np.ndarray:
    """Each key's place among the distinct keys in ascending order."""
    order = np.argsort(keys)
    keys = keys[order]
    places = np.empty(len(keys), np.int64)
    places[order] = np.cumsum(np.append(False, keys[1:] != keys[:-1])[: len(keys)])
    return places


def prefix_ranks(text: bytes, width: int) -> np.ndarray:
    """Every suffix's rank by its first ``width`` letters; suffixes that share them share the rank.

    A suffix that ends sooner comes before those that go on.
    """
    n, known = len(text), min(width, PACKED)
    letters = np.zeros(n + PACKED, np.int64)
    letters[:n] = np.frombuffer(text, np.uint8)
    letters[:n] += 1
    keys = np.zeros(n, np.int64)
    for k in range(known):
        keys = keys * 512 + letters[k : n + k]
    ranks = _places(keys)
    while known < width and ranks.max(initial=0) < n - 1:
        # The next letters are the first ones of a later suffix, whose rank is known.
        step = min(known, width - known)
        keys = ranks * (n + 1)
        keys[: n - step] += ranks[step:] + 1
        ranks, known = _places(keys), known + step
    return ranks


def suffix_array(text: bytes) -> list[int]:
    """Start positions of all suffixes of ``text`` in lexicographic order."""
    return np.argsort(prefix_ranks(text, len(text))).tolist()
