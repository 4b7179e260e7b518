"""A compressed full-text index over words, searched for many patterns at once."""

from __future__ import annotations

import numpy as np


class _Bits:
    """A packed bit row that counts the ones before any place."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(np.r_[bits, np.zeros(64 + -len(bits) % 64, bool)], bitorder="little")
        self.words = packed.view(np.uint64)
        self.before = np.r_[0, np.cumsum(np.bitwise_count(self.words), dtype=np.int64)]

    def ones(self, at: np.ndarray) -> np.ndarray:
        word = at >> 6
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & below)


class FmIndex:
    """Index of a sequence of symbols: 0 ends a passage, words count from 1.

    The Burrows-Wheeler transform of the sequence is kept as a wavelet tree of
    packed bits, one row for each bit of a symbol.
    """

    def __init__(self, symbols: np.ndarray):
        self.suffixes = _sort_suffixes(symbols)
        last = symbols[self.suffixes - 1]
        size = int(symbols.max(initial=0)) + 1
        self.first = np.r_[0, np.cumsum(np.bincount(symbols, minlength=size))]
        self.rows, self.zeros = [], []
        self.bits = max(1, (size - 1).bit_length())
        for bit in reversed(range(self.bits)):
            ones = (last >> bit & 1).astype(bool)
            self.rows.append(_Bits(ones))
            self.zeros.append(len(ones) - int(ones.sum()))
            last = np.concatenate([last[~ones], last[ones]])
        every = np.arange(size)
        self.start = self._descend(every, np.zeros(size, np.int64))

    def _descend(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        for bit, row, zeros in zip(reversed(range(self.bits)), self.rows, self.zeros):
            ones = row.ones(at)
            at = np.where(symbols >> bit & 1, zeros + ones, at - ones)
        return at

    def extend(self, symbols: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """From the suffixes low to high that begin with some pattern, those of the pattern with a symbol before it."""
        both = self._descend(np.r_[symbols, symbols], np.r_[low, high]).reshape(2, -1)
        low, high = both - self.start[symbols] + self.first[symbols]
        return low, high

    def repeated(self, symbols: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Which windows of ``symbols`` at ``starts`` occur twice or more, with their ranges of suffixes.

        Every match grows to the left by one word at a time, as long as it has a second occurrence.
        """
        low, high = np.zeros(len(starts), np.int64), np.full(len(starts), len(self.suffixes), np.int64)
        left = np.arange(len(starts))
        for back in reversed(range(length)):
            low, high = self.extend(symbols[starts[left] + back], low, high)
            on = high - low > 1
            left, low, high = left[on], low[on], high[on]
        return left, low, high


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """All suffixes in order, by prefix doubling; passage ends sort first and by place, so no two are equal."""
    ends = symbols == 0
    rank = np.where(ends, np.cumsum(ends) - 1, symbols + ends.sum()).astype(np.int64)
    length, size = 1, len(symbols)
    while True:
        after = np.zeros(size, np.int64)
        after[:size - length] = rank[length:] + 1
        key = rank * (int(after.max(initial=0)) + 1) + after
        order = np.argsort(key, kind="stable")
        ranked = key[order]
        rank = np.empty(size, np.int64)
        rank[order] = np.cumsum(np.r_[False, ranked[1:] != ranked[:-1]])
        if not size or rank[order[-1]] == size - 1:
            return order
        length *= 2
