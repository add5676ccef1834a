"""A full-text index over symbols: backward search on a Burrows-Wheeler transform."""

from __future__ import annotations

import numpy as np

SAMPLE_EVERY = 8


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order; every 0 counts as a different smallest symbol.

    Ranks by the first k symbols give those by the first 2k, until no two are equal.
    """
    n = len(symbols)
    zeros = symbols == 0
    rank = np.where(zeros, np.cumsum(zeros) - 1, symbols + zeros.sum()).astype(np.int64)
    k = 1
    while True:
        after = np.zeros(n, np.int64)
        after[:max(n - k, 0)] = rank[k:] + 1
        key = rank * (max(n, int(rank.max(initial=0)) + 1) + 2) + after
        order = np.argsort(key, kind="stable")
        new = np.concatenate(([0], np.cumsum(key[order][1:] != key[order][:-1])))[:n]
        rank = np.empty(n, np.int64)
        rank[order] = new
        if n == 0 or new[-1] == n - 1:
            return order
        k *= 2


class FmIndex:
    """Index of runs of positive symbols that are separated, begun and ended by 0.

    The transform is kept as a wavelet matrix: one bit vector with running counts for
    each bit of a symbol. The position of every SAMPLE_EVERYth suffix of a run is kept.
    """

    def __init__(self, symbols: np.ndarray):
        self.n = len(symbols)
        order = suffix_order(symbols)
        last = symbols[order - 1].astype(np.int64)
        self.bits = max(1, int(symbols.max(initial=0)).bit_length())
        self.before = np.concatenate(([0], np.cumsum(np.bincount(symbols, minlength=1 << self.bits))))
        self.ones, self.zeros, level = [], [], last
        for b in reversed(range(self.bits)):
            bit = level >> b & 1
            self.ones.append(np.concatenate(([0], np.cumsum(bit))))
            self.zeros.append(self.n - int(self.ones[-1][-1]))
            level = np.concatenate((level[bit == 0], level[bit == 1]))
        self.last = last
        since = np.arange(self.n) - np.maximum.accumulate(np.where(symbols == 0, np.arange(self.n), 0)) - 1
        sampled = (since % SAMPLE_EVERY == 0)[order]
        self.sampled = np.concatenate(([0], np.cumsum(sampled)))
        self.positions = order[sampled]

    def rank(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """How often each symbol stands in the transform before each row."""
        start = np.zeros_like(row)
        for b, ones, zeros in zip(reversed(range(self.bits)), self.ones, self.zeros):
            bit = (symbol >> b & 1).astype(bool)
            start = np.where(bit, zeros + ones[start], start - ones[start])
            row = np.where(bit, zeros + ones[row], row - ones[row])
        return row - start

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rows [low, high) whose suffixes begin with each phrase.

        Row i of ``phrases`` holds a phrase in its first ``lengths[i]`` columns. All
        phrases are extended to the left together, one symbol at a time.
        """
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.n, np.int64)
        for back in range(int(lengths.max(initial=0))):
            at = np.flatnonzero((lengths > back) & (low < high))
            symbol = phrases[at, lengths[at] - 1 - back]
            there = symbol < 1 << self.bits
            low[at[~there]] = high[at[~there]]
            at, symbol = at[there], symbol[there]
            low[at] = self.before[symbol] + self.rank(symbol, low[at])
            high[at] = self.before[symbol] + self.rank(symbol, high[at])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Where the suffixes of these rows start: step left until a sampled one is met."""
        found, steps, rows = np.full(len(rows), -1, np.int64), 0, rows.copy()
        left = np.arange(len(rows))
        while len(left):
            hit = self.sampled[rows + 1] > self.sampled[rows]
            found[left[hit]] = self.positions[self.sampled[rows[hit]]] + steps
            left, rows = left[~hit], rows[~hit]
            symbol = self.last[rows]
            rows = self.before[symbol] + self.rank(symbol, rows)
            steps += 1
        return found
