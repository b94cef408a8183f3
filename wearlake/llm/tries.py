"""A compact trie of word pairs: monotone sequences in Elias-Fano form, searched for many pairs at once."""

from __future__ import annotations

import mmap

import numpy as np

#: Counts that a pair's single byte can stand for: each about a tenth more than the one before.
STEPS = np.unique(np.round(1.1 ** np.arange(280)))[:255]


def mapped(values: np.ndarray) -> np.ndarray:
    """A copy of the values in memory-mapped pages, which return to the system with the array."""
    copy = np.frombuffer(mmap.mmap(-1, max(1, values.nbytes)), values.dtype, values.size)
    copy[:] = values
    return copy


def _one(word: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """Position of the one with that rank (from 0) in each 64-bit word."""
    at, rank = np.zeros(word.size, np.uint64), rank.astype(np.int64)
    for width in (32, 16, 8, 4, 2, 1):
        below = np.bitwise_count(word >> at & np.uint64((1 << width) - 1)).astype(np.int64)
        beyond = rank >= below
        rank -= below * beyond
        at += beyond * np.uint64(width)
    return at.astype(np.int64)


class Monotone:
    """Whole numbers in ascending order, below `top`.

    The low bits of each lie side by side. The high parts are counted in unary: a one for each
    number, a zero after all that share a high part."""

    def __init__(self, values: np.ndarray, top: int):
        values = values.astype(np.uint64)
        self.size, self.width = values.size, max(0, (int(top) // max(1, values.size)).bit_length() - 1)
        high = (values >> np.uint64(self.width)).astype(np.int64)
        unary = np.zeros((values.size + (int(top) >> self.width) + 128) // 64 * 64, np.uint8)
        unary[high + np.arange(values.size)] = 1
        self.high = mapped(np.packbits(unary, bitorder="little").view(np.uint64))
        self.ones = mapped(np.concatenate(([0], np.cumsum(np.bitwise_count(self.high), dtype=np.int64))))
        bits = np.zeros(values.size * self.width, np.uint8)
        for bit in range(self.width):
            bits[bit::self.width] = values >> np.uint64(bit) & np.uint64(1)
        self.low = mapped(np.packbits(np.pad(bits, (0, 128 - bits.size % 64)), bitorder="little").view(np.uint64))

    def _low(self, at: np.ndarray) -> np.ndarray:
        word, shift = np.divmod(at * self.width, 64)
        shift = shift.astype(np.uint64)
        both = self.low[word] >> shift | self.low[word + 1] << np.uint64(1) << (np.uint64(63) - shift)
        return both & np.uint64((1 << self.width) - 1)

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        word = np.searchsorted(self.ones, at, "right") - 1
        place = word * 64 + _one(self.high[word], at - self.ones[word])
        return (place - at).astype(np.uint64) << np.uint64(self.width) | self._low(at)

    def _up_to(self, high: np.ndarray) -> np.ndarray:
        """How many numbers have a high part of at most `high`, which may be -1."""
        zeros = np.arange(self.ones.size) * 64 - self.ones
        rank = np.maximum(high, 0)
        word = np.searchsorted(zeros, rank, "right") - 1
        place = word * 64 + _one(~self.high[word], rank - zeros[word])
        return np.where(high < 0, 0, place - rank)

    def successor(self, wanted: np.ndarray) -> np.ndarray:
        """Index of the first number that is not less than each wanted one."""
        high = (wanted >> np.uint64(self.width)).astype(np.int64)
        start, stop = self._up_to(high - 1), self._up_to(high)
        low = wanted & np.uint64((1 << self.width) - 1)
        while (open_ := np.flatnonzero(start < stop)).size:
            middle = (start[open_] + stop[open_]) // 2
            less = self._low(middle) < low[open_]
            start[open_[less]] = middle[less] + 1
            stop[open_[~less]] = middle[~less]
        return start


class PairTrie:
    """First words on one level, the words that follow each on the next, with a byte for how often.

    A following word is held as its rank among all of them, counted on from its first word's place, so that
    the whole level ascends. Words are numbers; `first` holds places among the first words."""

    def __init__(self, firsts: int, first: np.ndarray, follower: np.ndarray, times: np.ndarray):
        self.names = mapped(np.unique(follower))
        key = first.astype(np.uint64) * np.uint64(self.names.size) + np.searchsorted(self.names, follower).astype(np.uint64)
        key, which = np.unique(key, return_inverse=True)
        times = np.bincount(which, times, key.size)
        self.followers = Monotone(key, firsts * self.names.size)
        starts = np.searchsorted(key, np.arange(firsts + 1, dtype=np.uint64) * np.uint64(self.names.size))
        self.starts = Monotone(starts, key.size + 1)
        near = np.searchsorted((STEPS[1:] + STEPS[:-1]) / 2, times, "right") + 1
        self.level = mapped(near.astype(np.uint8))

    def count_followers(self, first: np.ndarray) -> np.ndarray:
        """How many different words follow each first word."""
        return (self.starts[first + 1] - self.starts[first]).astype(np.int64)

    def find(self, first: np.ndarray, follower: np.ndarray) -> np.ndarray:
        """The byte of each pair: 0 if it is not there, else one more than its place in STEPS."""
        found = np.zeros(first.size, np.uint8)
        rank = np.searchsorted(self.names, follower)
        known = np.flatnonzero(rank < self.names.size)
        known = known[self.names[rank[known]] == follower[known]]
        wanted = first[known].astype(np.uint64) * np.uint64(self.names.size) + rank[known].astype(np.uint64)
        at = self.followers.successor(wanted)
        inside = np.flatnonzero(at < self.followers.size)
        hit = inside[self.followers[at[inside]] == wanted[inside]]
        found[known[hit]] = self.level[at[hit]]
        return found
