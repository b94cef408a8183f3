"""Whole-array hashing of words and of runs of words, for use inside tasks."""

from __future__ import annotations

import numpy as np

_random = np.random.default_rng(20240229)
_BYTE = _random.integers(0, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE[65:91] = _BYTE[97:123]  # A-Z count as a-z
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15
_STEP = _random.integers(0, 2**63, 64, np.uint64) * np.uint64(2) + np.uint64(1)
STRETCH = 1 << 20


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


_POWER = _powers(_BASE, STRETCH + 1)
_INVERSE = _powers(pow(_BASE, -1, 2**64), STRETCH + 1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over all bits; equal values stay equal."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash of each word (run without ASCII white space), A-Z read as a-z."""
    raw = np.frombuffer((text or "").encode("utf-8"), np.uint8)
    space = _SPACE[raw]
    if raw.size > STRETCH:
        cuts = np.flatnonzero(space)
        parts, at = [], 0
        while at < raw.size:
            after = np.searchsorted(cuts, at + STRETCH - 1, "right") - 1
            stop = cuts[after] + 1 if after >= 0 and cuts[after] >= at else (
                cuts[after + 1] + 1 if after + 1 < cuts.size else raw.size)
            if raw.size - at <= STRETCH:
                stop = raw.size
            parts.append(_stretch(raw[at:stop], space[at:stop]))
            at = stop
        return np.concatenate(parts)
    return _stretch(raw, space)


def _stretch(raw: np.ndarray, space: np.ndarray) -> np.ndarray:
    edge = np.flatnonzero(np.diff(space, prepend=True, append=True))
    start, stop = edge[::2], edge[1::2]
    n = raw.size
    power, inverse = (_POWER, _INVERSE) if n <= STRETCH else (
        _powers(_BASE, n + 1), _powers(pow(_BASE, -1, 2**64), n + 1))
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE[raw] * power[:n], out=total[1:])
    return mix((total[stop] - total[start]) * inverse[start])


def shingles(words: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct hashes of each run of `width` words; of all words if there are fewer."""
    n = words.size
    if not n:
        return words
    width = min(width, n)
    run = np.full(n - width + 1, width, np.uint64)
    for k in range(width):
        run += words[k:n - width + 1 + k] * _STEP[k]
    return np.unique(mix(run))
