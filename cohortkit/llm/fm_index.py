"""A compressed full-text index over sequences of word codes: a Burrows-Wheeler transform in a wavelet matrix."""

from __future__ import annotations

import numpy as np


class FMIndex:
    """Counts occurrences of patterns of up to ``longest`` words by backward search, many patterns at a time.

    ``codes`` are small non-negative integers. Suffixes are ordered by their first ``longest`` codes or more, which
    is all that patterns of that length need. Every level of the wavelet matrix holds one bit a code, packed into 64-bit
    words with a running count for each word.
    """

    def __init__(self, codes: np.ndarray, longest: int):
        n = len(codes)
        rank, width = codes.astype(np.int64), 1
        while width < longest:
            keys = rank * (int(rank.max()) + 1) + np.roll(rank, -width)
            order = np.argsort(keys, kind="stable")
            fresh = np.r_[False, keys[order[1:]] != keys[order[:-1]]]
            rank = np.empty(n, np.int64)
            rank[order] = np.cumsum(fresh)
            width *= 2
        symbols = codes[order - 1].astype(np.int64)
        sigma = int(codes.max()) + 1
        self.smaller = np.r_[0, np.cumsum(np.bincount(codes, minlength=sigma))]
        self.size, self.levels = n, []
        for shift in range(max(1, (sigma - 1).bit_length()) - 1, -1, -1):
            bits = (symbols >> shift) & 1
            packed = np.packbits(np.r_[bits, np.zeros(64 + -n % 64, np.int64)].astype(np.uint8), bitorder="little").view(np.uint64)
            before = np.r_[0, np.cumsum(np.bitwise_count(packed), dtype=np.int64)[:-1]]
            self.levels.append((shift, packed, before, n - int(bits.sum())))
            symbols = np.r_[symbols[bits == 0], symbols[bits == 1]]
        everything = np.arange(sigma)
        self.base = self._descend(everything, np.zeros(sigma, np.int64))

    def _descend(self, codes: np.ndarray, at: np.ndarray) -> np.ndarray:
        for shift, packed, before, zeros in self.levels:
            word = at >> 6
            mask = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
            ones = before[word] + np.bitwise_count(packed[word] & mask)
            at = np.where((codes >> shift) & 1, zeros + ones, at - ones)
        return at

    def extend(self, codes: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Intervals of the patterns with ``codes`` put before them, from the patterns' own intervals."""
        ends = self._descend(np.r_[codes, codes], np.r_[low, high]) - np.r_[self.base[codes], self.base[codes]]
        first = self.smaller[codes]
        return first + ends[:len(codes)], first + ends[len(codes):]


def repeated_ranges(index: FMIndex, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                    least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal parts of ``least`` or more codes that the index holds twice: (pattern, begin, end), relative to it.

    Patterns are codes[starts:ends], themselves part of the index. All are matched from right to left in step. Where
    a match can't grow, the next one ends so that it may hold the code that stopped it.
    """
    found: list[tuple[np.ndarray, ...]] = []
    who = np.flatnonzero(ends - starts >= least)
    begin, end = starts[who], ends[who]
    at, stop = end.copy(), end.copy()
    low, high = np.zeros(len(who), np.int64), np.full(len(who), index.size)
    while len(who):
        inside = at > begin
        new_low, new_high = index.extend(codes[np.maximum(at - 1, 0)], low, high)
        grows = inside & (new_high - new_low >= 2)
        low, high = np.where(grows, new_low, 0), np.where(grows, new_high, index.size)
        at = at - grows
        halted = ~grows
        hit = halted & (stop - at >= least)
        if hit.any():
            found.append((who[hit], (at - begin)[hit], (stop - begin)[hit]))
        stop = np.where(halted, np.minimum(at + least - 1, stop - 1), stop)
        alive = ~halted | (inside & (stop - begin >= least))
        at = np.where(halted, stop, at)
        if not alive.all():
            who, begin, stop, at, low, high = (x[alive] for x in (who, begin, stop, at, low, high))
    if not found:
        return tuple(np.zeros(0, np.int64) for _ in range(3))
    return tuple(np.concatenate(x) for x in zip(*found))
