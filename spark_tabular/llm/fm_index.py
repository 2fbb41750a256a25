"""A compressed full-text index over word sequences, searched for many patterns at once.

The Burrows-Wheeler transform of the indexed sequences is held in a wavelet
matrix: one packed bit vector per bit of the alphabet, with running counts per
64 bits. Backward search narrows a range of suffixes word by word. Every
sequence has an owner number, and a match counts only if some occurrence in
the range belongs to an owner below the searcher's own.
"""

from __future__ import annotations

import numpy as np


class WaveletMatrix:
    """Ranks of symbols in a sequence, from packed bits."""

    def __init__(self, symbols: np.ndarray, size: int):
        self.levels = []
        for bit in reversed(range(max(1, int(size - 1).bit_length()))):
            ones = (symbols >> bit & 1).astype(bool)
            packed = np.packbits(ones, bitorder="little")
            packed = np.concatenate([packed, np.zeros(16 - len(packed) % 8, np.uint8)]).view(np.uint64)
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)[:-1]]).astype(np.int32)
            zeros = int(len(ones) - ones.sum())
            self.levels.append((bit, packed, before, zeros))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])
        self.first = self._descend(np.arange(size), np.zeros(size, np.int64))

    def _descend(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        for bit, packed, before, zeros in self.levels:
            block = at >> 6
            low = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
            ones = before[block] + np.bitwise_count(packed[block] & low)
            at = np.where(symbols >> bit & 1, zeros + ones, at - ones)
        return at

    def rank(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before each position."""
        return self._descend(symbols, at) - self.first[symbols]


def suffix_order(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes in the order of their first ``depth`` symbols, by doubling."""
    rank, done = symbols.astype(np.int64), 1
    while True:
        after = np.zeros_like(rank)
        after[: max(0, len(rank) - done)] = rank[done:] + 1
        keys = rank * (len(rank) + int(symbols.max()) + 2) + after
        order = np.argsort(keys, kind="stable")
        steps = np.concatenate([[0], np.cumsum(np.diff(keys[order]) != 0)])
        rank = np.empty_like(rank)
        rank[order] = steps
        done *= 2
        if done >= depth or steps[-1] == len(rank) - 1:
            return order


class FMIndex:
    """Index of word sequences. ``owners`` has a number for each sequence."""

    def __init__(self, sequences: list[np.ndarray], owners: np.ndarray, depth: int):
        lengths = np.array([len(s) for s in sequences])
        words = np.concatenate(sequences)
        self.words, codes = np.unique(words, return_inverse=True)
        # Symbol 0 ends each sequence, so no match runs on into the next one.
        text = np.insert(codes + 1, np.cumsum(lengths), 0)
        order = suffix_order(text, depth)
        size = len(self.words) + 1
        self.wavelet = WaveletMatrix(text[order - 1], size)
        self.below = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=size))])
        lowest = np.repeat(owners, lengths + 1)[order]
        self.lowest = [lowest]
        while 2 ** len(self.lowest) <= len(lowest):
            half = 2 ** (len(self.lowest) - 1)
            self.lowest.append(np.minimum(self.lowest[-1][:-half], self.lowest[-1][half:]))

    def encode(self, words: np.ndarray) -> np.ndarray:
        """Symbols of words; one that is not indexed is -1."""
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return np.where(self.words[at] == words, at + 1, -1)

    def lowest_owner(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        level = np.frexp((high - low).astype(float))[1] - 1
        out = np.empty(len(low), self.lowest[0].dtype)
        for i in np.unique(level):
            at = level == i
            row = self.lowest[i]
            out[at] = np.minimum(row[low[at]], row[high[at] - 2**i])
        return out

    def match_starts(self, text: np.ndarray, first: np.ndarray, last: np.ndarray, owners: np.ndarray) -> np.ndarray:
        """Extend each pattern text[first..last] to the left, from its last word, while it occurs in an owner below its own.

        Returns the position of the leftmost word reached; ``first`` if the whole pattern matches.
        """
        at = last + 1
        low, high = np.zeros(len(at), np.int64), np.full(len(at), self.below[-1])
        going = np.arange(len(at))
        while len(going):
            symbols = text[at[going] - 1]
            known = symbols > 0
            going, symbols = going[known], symbols[known]
            both = self.wavelet.rank(np.tile(symbols, 2), np.concatenate([low[going], high[going]])) + np.tile(self.below[symbols], 2)
            a, b = both[: len(going)], both[len(going) :]
            fits = b > a
            going, a, b = going[fits], a[fits], b[fits]
            fits = self.lowest_owner(a, b) < owners[going]
            going = going[fits]
            low[going], high[going] = a[fits], b[fits]
            at[going] -= 1
            going = going[at[going] > first[going]]
        return at

    def repeated_windows(self, sequences: list[np.ndarray], owners: np.ndarray, width: int) -> list[tuple[int, int, int]]:
        """Runs of windows of ``width`` words that also occur in an owner below the sequence's own.

        Returns (sequence, first window, last window). A failed search rules out
        every window over the stretch that failed, so most text is skipped; a
        matching window is extended to the right by bisection.
        """
        lengths = np.array([len(s) for s in sequences])
        offsets = np.concatenate([[0], np.cumsum(lengths)[:-1]])
        text = self.encode(np.concatenate(sequences))
        windows = lengths - width + 1
        found = []
        who = np.flatnonzero(windows > 0)
        start = np.zeros(len(who), np.int64)
        while len(who):
            base = offsets[who]
            reached = self.match_starts(text, base + start, base + start + width - 1, owners[who]) - base
            hit = reached == start
            start = np.where(hit, start, reached)
            # good: windows known to match in one stretch from start; bad: the fewest that do not.
            run, first = who[hit], start[hit]
            good, bad = np.zeros(len(run), np.int64), windows[run] - first
            trial, open_ = bad - 1, np.flatnonzero(bad > 1)
            while len(open_):
                begin = offsets[run[open_]] + first[open_]
                fits = self.match_starts(text, begin, begin + trial[open_] + width - 1, owners[run[open_]]) == begin
                good[open_[fits]] = trial[open_[fits]]
                bad[open_[~fits]] = trial[open_[~fits]]
                open_ = open_[bad[open_] - good[open_] > 1]
                trial[open_] = (good[open_] + bad[open_]) // 2
            found += zip(run.tolist(), first.tolist(), (first + good).tolist(), strict=True)
            start[hit] += good + 1
            left = start < windows[who]
            who, start = who[left], start[left]
        return found
