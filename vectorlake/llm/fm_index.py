"""A compressed full-text index of integer sequences (FM-index on a wavelet matrix), searched for many patterns at once."""

from __future__ import annotations

import numpy as np


class BitRanks:
    """A packed bit sequence that counts its ones before any position."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(np.append(bits, np.zeros(64 + -len(bits) % 64, bool)), bitorder="little").view("<u8")
        self.words = packed
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)[:-1]]).astype(np.int32)

    def ones(self, at: np.ndarray) -> np.ndarray:
        word = at >> 6
        mask = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & mask)


class FmIndex:
    """Finds where patterns of words occur.

    ``text`` holds word hashes; ``ends`` are the ends of its sequences, which no match crosses.  ``owners`` is a number for
    each sequence, and a match's lowest owner can be asked for.
    """

    def __init__(self, text: np.ndarray, ends: np.ndarray, owners: np.ndarray):
        self.alphabet = np.unique(text)
        lengths = np.diff(np.concatenate([[0], ends]))
        place = np.arange(len(text)) + np.repeat(np.arange(len(ends)), lengths)
        symbols = np.zeros(len(text) + len(ends), np.int64)  # 0 ends a sequence
        symbols[place] = np.searchsorted(self.alphabet, text) + 1
        order = _suffix_order(symbols)
        self.owner = np.repeat(owners, lengths + 1)[order]
        last = symbols[order - 1]
        self.depth = max(1, int(len(self.alphabet)).bit_length())
        self.first = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=len(self.alphabet) + 1))])
        self.levels: list[tuple[BitRanks, int]] = []
        for level in range(self.depth - 1, -1, -1):
            ones = (last >> level & 1).astype(bool)
            self.levels.append((BitRanks(ones), int(len(ones) - ones.sum())))
            last = np.concatenate([last[~ones], last[ones]])
        everything = np.arange(len(self.alphabet) + 1)
        self.origin = self._descend(everything, np.zeros(len(everything), np.int64))
        self.size = len(symbols)

    def symbols(self, words: np.ndarray) -> np.ndarray:
        """Symbols of word hashes; 0 for unknown words."""
        at = np.minimum(np.searchsorted(self.alphabet, words), len(self.alphabet) - 1)
        return np.where(self.alphabet[at] == words, at + 1, 0)

    def _descend(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for (ranks, zeros), level in zip(self.levels, range(self.depth - 1, -1, -1)):
            ones = ranks.ones(at)
            at = np.where(symbol >> level & 1, zeros + ones, at - ones)
        return at

    def extend(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranges of suffixes after one more symbol is put before each pattern; an unknown symbol empties the range."""
        shift = self.first[symbol] - self.origin[symbol]
        new = self._descend(np.concatenate([symbol, symbol]), np.concatenate([low, high])) + np.concatenate([shift, shift])
        return np.where(symbol > 0, new[:len(low)], 0), np.where(symbol > 0, new[len(low):], 0)

    def match_back(self, text: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Backward search of every ``text[start:end]``: where its longest matching end begins, and that match's lowest owner.

        Where nothing matches, the first is ``end`` and the second meaningless.
        """
        reached, low, high = end.copy(), np.zeros(len(end), np.int64), np.full(len(end), self.size)
        going = np.flatnonzero(reached > start)
        while len(going):
            new_low, new_high = self.extend(text[reached[going] - 1], low[going], high[going])
            found = new_low < new_high
            going = going[found]
            low[going], high[going] = new_low[found], new_high[found]
            reached[going] -= 1
            going = going[reached[going] > start[going]]
        lowest = np.zeros(len(end), np.int64)
        some = np.flatnonzero(reached < end)
        if len(some):
            cuts = np.column_stack([low[some], high[some]]).ravel()
            padded = np.append(self.owner, np.iinfo(np.int64).max)
            lowest[some] = np.minimum.reduceat(padded, cuts)[::2]
        return reached, lowest


def _suffix_order(symbols: np.ndarray) -> np.ndarray:
    """All suffixes in order, by prefix doubling."""
    rank, length = symbols.astype(np.int64), 1
    while True:
        ahead = np.zeros(len(rank), np.int64)
        if length < len(rank):
            ahead[:-length] = rank[length:] + 1
        keys = rank * (len(rank) + int(symbols.max()) + 3) + ahead
        order = np.argsort(keys, kind="stable")
        ordered = keys[order]
        rank = np.empty(len(keys), np.int64)
        rank[order] = np.cumsum(np.append(False, ordered[1:] != ordered[:-1]))
        length *= 2
        if rank[order[-1]] == len(rank) - 1:
            return order
