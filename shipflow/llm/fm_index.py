"""An FM-index over a sequence of small integers: finds where phrases occur without scanning the text.

The text's suffixes are sorted; the symbol before each suffix goes into a wavelet tree that counts
symbols up to any row. A phrase is searched from its last symbol to its first, each step narrowing
the rows of suffixes that start with it. Positions are stored for one suffix in LOCATE_EVERY; from
any other row the search walks backwards through the text to the next stored one. All phrases
and all occurrences take their steps together.
"""

from __future__ import annotations

import numpy as np

LOCATE_EVERY = 8


def suffix_order(text: np.ndarray) -> np.ndarray:
    """The start positions of all suffixes in lexicographic order, by doubling the sorted length."""
    n = len(text)
    rank = np.unique(text, return_inverse=True)[1].astype(np.int64)
    length = 1
    while True:
        following = np.full(n, -1, np.int64)
        following[: n - length] = rank[length:]
        key = rank * (n + 1) + following + 1
        order = np.argsort(key, kind="stable")
        new = np.concatenate([[0], np.diff(key[order]) > 0]).cumsum()
        rank = np.empty(n, np.int64)
        rank[order] = new
        if new[-1] == n - 1:
            return order
        length *= 2


class WaveletTree:
    """Symbols by their bits, highest first: one level for each bit, zeros before ones."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.levels = []
        for shift in reversed(range(bits)):
            bit = (symbols >> shift) & 1
            ones = np.concatenate([[0], np.cumsum(bit)])
            self.levels.append((shift, ones, len(symbols) - int(ones[-1])))
            symbols = np.concatenate([symbols[bit == 0], symbols[bit == 1]])

    def rank(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before its row."""
        low = np.zeros_like(row)
        for shift, ones, zeros in self.levels:
            bit = (symbol >> shift) & 1 == 1
            row = np.where(bit, zeros + ones[row], row - ones[row])
            low = np.where(bit, zeros + ones[low], low - ones[low])
        return row - low

    def symbol(self, row: np.ndarray) -> np.ndarray:
        """The symbol at each row."""
        found = np.zeros_like(row)
        for shift, ones, zeros in self.levels:
            bit = ones[row + 1] - ones[row]
            found |= bit << shift
            row = np.where(bit == 1, zeros + ones[row], row - ones[row])
        return found


class FmIndex:
    """Index of `text`, whose symbols are at least 1; 0 is the end."""

    def __init__(self, text: np.ndarray):
        text = np.append(text, 0).astype(np.int64)
        order = suffix_order(text)
        bits = max(1, int(text.max()).bit_length())
        self.size = len(text)
        self.tree = WaveletTree(text[order - 1], bits)
        self.starts = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=1 << bits))])
        self.is_stored = order % LOCATE_EVERY == 0
        self.stored = order[self.is_stored]
        self.stored_before = np.cumsum(self.is_stored) - self.is_stored

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each row of `phrases` the first row of suffixes that start with it and the row after the last."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size)
        alive = np.flatnonzero((phrases < len(self.starts) - 1).all(axis=1))
        high[np.setdiff1d(np.arange(len(phrases)), alive)] = 0
        for symbol in phrases.T[::-1]:
            part = symbol[alive]
            low[alive] = self.starts[part] + self.tree.rank(part, low[alive])
            high[alive] = self.starts[part] + self.tree.rank(part, high[alive])
            alive = alive[low[alive] < high[alive]]
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """The text position of the suffix in each row."""
        rows, steps, position = rows.copy(), 0, np.zeros(len(rows), np.int64)
        open_ = np.arange(len(rows))
        while len(open_):
            stored = self.is_stored[rows]
            position[open_[stored]] = self.stored[self.stored_before[rows[stored]]] + steps
            open_, rows = open_[~stored], rows[~stored]
            symbol = self.tree.symbol(rows)
            rows = self.starts[symbol] + self.tree.rank(symbol, rows)
            steps += 1
        return position
