"""An FM-index over integer symbols, searched for many phrases at once.

The text's Burrows-Wheeler transform lies in a wavelet matrix (one bit row per
bit of a symbol), whose ranks drive the backward search. The positions of every
eighth suffix and of those after a break are kept; the others are found by
walking back to one.
"""

from __future__ import annotations

import numpy as np

SAMPLE = 8
BREAK = 0


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order, by prefix doubling over the ones still tied."""
    n = len(text)
    rank = np.unique(text, return_inverse=True)[1].astype(np.int64)
    order = np.argsort(rank, kind="stable")
    first = np.flatnonzero(np.diff(rank[order], prepend=-1))
    rank[order] = np.repeat(first, np.diff(first, append=n))
    step = 1
    while True:
        sorted_rank = rank[order]
        same = sorted_rank[1:] == sorted_rank[:-1]
        tied = np.zeros(n, bool)
        tied[1:] |= same
        tied[:-1] |= same
        slots = np.flatnonzero(tied)
        if not len(slots):
            return order
        at = order[slots]
        after = np.where(at + step < n, rank[np.minimum(at + step, n - 1)], -1)
        by = np.lexsort((after, rank[at]))
        at, after = at[by], after[by]
        order[slots] = at
        group = rank[at]
        new = np.ones(len(at), bool)
        new[1:] = (group[1:] != group[:-1]) | (after[1:] != after[:-1])
        heads = np.flatnonzero(new)
        rank[at] = np.repeat(slots[heads], np.diff(heads, append=len(at)))
        step *= 2


class FMIndex:
    """Finds phrases in ``text``, an array of symbols that ends with a BREAK; phrases hold none."""

    def __init__(self, text: np.ndarray):
        n = len(text)
        order = suffix_array(text)
        last = text[order - 1]
        self.size = n
        self.bits = max(1, int(text.max()).bit_length()) if n else 1
        self.smaller = np.zeros((1 << self.bits) + 1, np.int64)
        np.cumsum(np.bincount(text, minlength=1 << self.bits), out=self.smaller[1:])
        self.ones = np.zeros((self.bits, n + 1), np.int32)
        self.zeros = np.zeros(self.bits, np.int64)
        self.rows = np.zeros((self.bits, n), bool)
        left = last
        for k in range(self.bits):
            bit = (left >> (self.bits - 1 - k)) & 1 == 1
            self.rows[k] = bit
            np.cumsum(bit, out=self.ones[k, 1:])
            self.zeros[k] = n - self.ones[k, n]
            left = np.concatenate([left[~bit], left[bit]])
        sampled = (order % SAMPLE == 0) | (last == BREAK)
        self.sampled = sampled
        self.sample_rank = np.cumsum(sampled) - 1
        self.samples = order[sampled]

    def rank(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol occurs in the transform before its position."""
        low = np.zeros(len(at), np.int64)
        high = at.astype(np.int64)
        for k in range(self.bits):
            bit = (symbols >> (self.bits - 1 - k)) & 1 == 1
            low_ones, high_ones = self.ones[k][low], self.ones[k][high]
            low = np.where(bit, self.zeros[k] + low_ones, low - low_ones)
            high = np.where(bit, self.zeros[k] + high_ones, high - high_ones)
        return high - low

    def symbol(self, at: np.ndarray) -> np.ndarray:
        """The transform's symbols at these rows."""
        at, out = at.astype(np.int64), np.zeros(len(at), np.int64)
        for k in range(self.bits):
            bit, ones = self.rows[k][at], self.ones[k][at]
            out = out << 1 | bit
            at = np.where(bit, self.zeros[k] + ones, at - ones)
        return out

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows ``low`` to ``high`` of the suffixes that begin with each phrase (one per line, equal lengths)."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size, np.int64)
        live = np.arange(len(phrases))
        for column in phrases.T[::-1]:
            symbols = column[live]
            low[live] = self.smaller[symbols] + self.rank(symbols, low[live])
            high[live] = self.smaller[symbols] + self.rank(symbols, high[live])
            live = live[low[live] < high[live]]
        high = np.maximum(low, high)
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of the suffixes in these rows."""
        out, steps = np.empty(len(rows), np.int64), 0
        live, at = np.arange(len(rows)), rows.astype(np.int64)
        while len(live):
            found = self.sampled[at]
            out[live[found]] = self.samples[self.sample_rank[at[found]]] + steps
            live, at = live[~found], at[~found]
            symbols = self.symbol(at)
            at = self.smaller[symbols] + self.rank(symbols, at)
            steps += 1
        return out
