"""A full-text index over sequences of numbers (FM-index).

Patterns are found by backward search; ranks come from a wavelet matrix and
places from sampled suffix positions. All steps handle many patterns at once.
"""

from __future__ import annotations

import numpy as np


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Places of all suffixes in sorted order, by prefix doubling."""
    n, width = len(symbols), 1
    rank = np.unique(symbols, return_inverse=True)[1].astype(np.int64)
    while True:
        after = np.zeros(n, np.int64)
        after[:max(n - width, 0)] = rank[width:] + 1
        key = rank * (n + 1) + after
        order = np.argsort(key, kind="stable")
        ordered = key[order]
        new = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])
        rank[order] = new
        if not n or new[-1] == n - 1:
            return order
        width *= 2


class WaveletMatrix:
    """Access and rank over numbers, one bit vector per binary digit."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.levels = []
        for bit in range(bits - 1, -1, -1):
            ones = (symbols >> bit) & 1
            self.levels.append((bit, ones.astype(bool), np.concatenate([[0], np.cumsum(ones)]), int((ones == 0).sum())))
            symbols = np.concatenate([symbols[ones == 0], symbols[ones == 1]])

    def rank(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before each place."""
        start = np.zeros_like(place)
        for bit, _, ones, zeros in self.levels:
            one = (symbol >> bit) & 1 == 1
            start = np.where(one, zeros + ones[start], start - ones[start])
            place = np.where(one, zeros + ones[place], place - ones[place])
        return place - start

    def access(self, place: np.ndarray) -> np.ndarray:
        symbol = np.zeros_like(place)
        for bit, digits, ones, zeros in self.levels:
            one = digits[place]
            symbol |= one.astype(symbol.dtype) << bit
            place = np.where(one, zeros + ones[place], place - ones[place])
        return symbol


class FMIndex:
    """Index of ``symbols`` (at least 1; 0 is the end mark, added here)."""

    SAMPLING = 8

    def __init__(self, symbols: np.ndarray):
        text = np.concatenate([symbols.astype(np.int64), [0]])
        order = suffix_order(text)
        self.top = int(text.max()) + 1
        self.before = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=self.top))])
        self.transform = WaveletMatrix(text[order - 1], max(1, self.top.bit_length()))
        self.sampled = order % self.SAMPLING == 0
        self.samples = order[self.sampled]
        self.sample_rank = np.cumsum(self.sampled) - 1
        self.size = len(text)

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Range of sorted suffixes that begin with each row of ``patterns``."""
        low, high = np.zeros(len(patterns), np.int64), np.full(len(patterns), self.size)
        alive = np.arange(len(patterns))
        for column in range(patterns.shape[1] - 1, -1, -1):
            symbol = patterns[alive, column]
            inside = symbol < self.top
            alive, symbol = alive[inside], symbol[inside]
            new_low = self.before[symbol] + self.transform.rank(symbol, low[alive])
            new_high = self.before[symbol] + self.transform.rank(symbol, high[alive])
            low[alive], high[alive] = new_low, new_high
            alive = alive[new_high > new_low]
        found = np.zeros(len(patterns), bool)
        found[alive] = True
        return np.where(found, low, 0), np.where(found, high, 0)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text places of sorted suffixes: step back to a sampled one."""
        place, at, open_rows, steps = np.zeros(len(rows), np.int64), rows.copy(), np.arange(len(rows)), 0
        while len(open_rows):
            done = self.sampled[at]
            place[open_rows[done]] = self.samples[self.sample_rank[at[done]]] + steps
            open_rows, at = open_rows[~done], at[~done]
            symbol = self.transform.access(at)
            at = self.before[symbol] + self.transform.rank(symbol, at)
            steps += 1
        return place
