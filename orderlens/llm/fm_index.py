"""Suffix sorting and an FM-index over integer sequences, vectorised over many patterns."""

from __future__ import annotations

import numpy as np

SAMPLE_EVERY = 16


def _heads(keys: np.ndarray) -> np.ndarray:
    """For each place in sorted keys, the first place with the same key."""
    new = np.r_[True, keys[1:] != keys[:-1]]
    return np.flatnonzero(new)[np.cumsum(new) - 1]


def suffix_array(symbols: np.ndarray, depth: int | None = None) -> np.ndarray:
    """Order of the suffixes by prefix doubling, compared over at least ``depth`` symbols if given.

    The first round packs as many symbols into one sort key as fit; later rounds sort
    only suffixes that still tie.
    """
    n = len(symbols)
    bits = int(symbols.max()).bit_length() + 1
    length = max(min(63 // bits, n), 1)
    padded = np.r_[symbols.astype(np.int64) + 1, np.zeros(length, np.int64)]
    key = np.zeros(n, np.int64)
    for i in range(length):
        key = (key << bits) | padded[i : i + n]
    order = np.argsort(key)
    head = _heads(key[order])
    rank = np.zeros(n + 1, np.int64)  # one more than a group's first place; zero past the end
    rank[order] = head + 1
    while length < (depth or n):
        tied = np.r_[head[1:] == head[:-1], False]
        tied[1:] |= tied[:-1]
        place = np.flatnonzero(tied)
        if not len(place):
            break
        suffix = order[place]
        key = rank[suffix] * (n + 2) + rank[np.minimum(suffix + length, n)]
        by = np.argsort(key)
        order[place] = suffix = suffix[by]
        head[place] = place[_heads(key[by])]
        rank[suffix] = head[place] + 1
        length *= 2
    return order


class WaveletRanks:
    """Counts a symbol in any prefix of a sequence, one bit of the symbol per level."""

    def __init__(self, symbols: np.ndarray, bits: int) -> None:
        self.levels = []
        for shift in reversed(range(bits)):
            bit = (symbols >> shift) & 1
            self.levels.append((shift, np.r_[0, np.cumsum(bit)], len(symbols) - int(bit.sum())))
            symbols = np.concatenate([symbols[bit == 0], symbols[bit == 1]])

    def rank(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before its ``end``."""
        start = np.zeros_like(end)
        for shift, ones, zeros in self.levels:
            one = (symbol >> shift) & 1 == 1
            start = np.where(one, zeros + ones[start], start - ones[start])
            end = np.where(one, zeros + ones[end], end - ones[end])
        return end - start


class FMIndex:
    """Finds patterns in a sequence of positive integers; zero separates its parts."""

    def __init__(self, symbols: np.ndarray, alphabet: int) -> None:
        text = np.r_[symbols, 0].astype(np.int64)
        order = suffix_array(text)
        self.last = text[order - 1]
        self.before = np.r_[0, np.cumsum(np.bincount(text, minlength=alphabet + 1))]
        self.ranks = WaveletRanks(self.last, max(int(alphabet).bit_length(), 1))
        # The start of every part is sampled too, so no step crosses a separator.
        self.sampled = (order % SAMPLE_EVERY == 0) | (self.last == 0)
        self.samples = order[self.sampled]
        self.sample_rank = np.r_[0, np.cumsum(self.sampled)]

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Backward search of equally long patterns (rows): their ranges in suffix order."""
        low = np.zeros(len(patterns), np.int64)
        high = np.full(len(patterns), len(self.last), np.int64)
        for symbol in patterns.T[::-1]:
            low = self.before[symbol] + self.ranks.rank(symbol, low)
            high = self.before[symbol] + self.ranks.rank(symbol, high)
        return low, np.maximum(high, low)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffixes, stepping back to the nearest sampled one."""
        found, pending, rows, steps = np.zeros(len(rows), np.int64), np.arange(len(rows)), rows.copy(), 0
        while len(pending):
            done = self.sampled[rows]
            found[pending[done]] = self.samples[self.sample_rank[rows[done]]] + steps
            pending, rows = pending[~done], rows[~done]
            symbol = self.last[rows]
            rows = self.before[symbol] + self.ranks.rank(symbol, rows)
            steps += 1
        return found
