"""An FM-index over numbered symbols: a wavelet matrix of the Burrows-Wheeler transform."""

from __future__ import annotations

import numpy as np


class _Bits:
    """A bit vector with the number of ones before any place: packed words and running counts."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(np.concatenate([bits, np.zeros(64 - len(bits) % 64, dtype=bool)]), bitorder="little")
        self.words = packed.view("<u8")
        counts = np.bitwise_count(self.words).astype(np.int32)
        self.before = np.cumsum(counts, dtype=np.int32) - counts

    def ones(self, at: np.ndarray) -> np.ndarray:
        word = at >> 6
        rest = self.words[word] & ((np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1))
        return self.before[word] + np.bitwise_count(rest)


class FMIndex:
    """Counts where strings of up to `depth` symbols occur, and names the first of these places.

    Suffixes are ordered by their first `depth` symbols and then by `priority`. Backward search
    stays right for strings of that length, and the first suffix of a range has the least priority.
    """

    def __init__(self, symbols: np.ndarray, priority: np.ndarray, depth: int):
        size = len(symbols)
        around = lambda k: np.roll(symbols, -k).astype(np.uint64)
        key = symbols.astype(np.uint64)
        for k in range(1, depth):
            # ranks of the symbols so far, then the next one
            key = np.unique(key << np.uint64(32) | around(k), return_inverse=True)[1].astype(np.uint64)
        self.order = np.argsort(key << np.uint64(32) | priority.astype(np.uint64))
        self.starts = np.concatenate([[0], np.cumsum(np.bincount(symbols))])
        last = symbols[self.order - 1]
        self.levels: list[tuple[int, _Bits, int]] = []
        for bit in range(max(1, int(symbols.max(initial=0)).bit_length()) - 1, -1, -1):
            ones = (last >> bit & 1).astype(bool)
            zeros = size - int(ones.sum())
            self.levels.append((bit, _Bits(ones), zeros))
            last = np.concatenate([last[~ones], last[ones]])

    def _rank(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How often each symbol occurs in the transform before low and before high."""
        base = np.zeros(len(symbol), dtype=np.int64)
        for bit, bits, zeros in self.levels:
            one = (symbol >> bit & 1).astype(bool)
            base, low, high = (np.where(one, zeros + ones, x - ones) for x, ones in ((x, bits.ones(x)) for x in (base, low, high)))
        return low - base, high - base

    def extend(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ranges of suffixes that begin with the symbol and go on as in the given ranges."""
        low, high = self._rank(symbol, low, high)
        return self.starts[symbol] + low, self.starts[symbol] + high
