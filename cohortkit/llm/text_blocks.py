"""Vectorised scanning of text columns: words, their 64-bit hashes and hashes of word runs.

Everything works on the UTF-8 bytes of an Arrow column with NumPy, a few megabytes at a time, so a task's
memory depends neither on the batch size nor (beyond the longest text) on the length of a document.
A word is a maximal run of bytes other than space, tab, line feed, vertical tab, form feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 << 20
ODD = np.uint64(0x9E3779B97F4A7C15)

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values (two multiply-xorshift steps)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


@lru_cache(maxsize=None)
def byte_codes(fold: str = "") -> np.ndarray:
    """A random 64-bit code per byte. ``fold``: "" keeps bytes apart, "case" equates A-Z with a-z, "loose" digits too."""
    codes = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
    if fold:
        codes[65:91] = codes[97:123]
    if fold == "loose":
        codes[48:58] = codes[48]
    return codes


_POWERS = np.ones(1, dtype=np.uint64)


def _powers(n: int) -> np.ndarray:
    global _POWERS
    if len(_POWERS) < n:
        steps = np.full(max(n, 2 * len(_POWERS)), np.uint64(0xA0761D6478BD642F | 1), dtype=np.uint64)
        steps[0] = 1
        _POWERS = np.multiply.accumulate(steps)
    return _POWERS[:n]


@dataclass
class Block:
    """Some consecutive texts of a batch: their bytes and their words."""

    first: int            # row of the first text within the batch
    data: np.ndarray      # bytes of all texts
    offsets: np.ndarray   # text i has bytes offsets[i]:offsets[i + 1]
    starts: np.ndarray    # first byte of each word
    ends: np.ndarray      # byte after each word
    bounds: np.ndarray    # text i has words bounds[i]:bounds[i + 1]

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1

    def owners(self) -> np.ndarray:
        """The text of each word."""
        return np.repeat(np.arange(self.rows), np.diff(self.bounds))

    def hashes(self, fold: str = "") -> np.ndarray:
        """A 64-bit hash of each word, equal for equal (folded) words wherever they stand."""
        if not len(self.starts):
            return np.zeros(0, np.uint64)
        lengths = self.ends - self.starts
        first = np.cumsum(lengths) - lengths
        inside = np.arange(int(lengths.sum())) - np.repeat(first, lengths)
        letters = byte_codes(fold)[self.data[inside + np.repeat(self.starts, lengths)]]
        return mix(np.add.reduceat(letters * _powers(int(lengths.max()))[inside], first) + lengths.astype(np.uint64))


def text_column(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, 64-bit offsets) of a string column; null texts are empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw, offsets


def blocks(column: pa.Array, size: int = BLOCK_BYTES, fold: np.ndarray | None = None) -> Iterator[Block]:
    """The texts of a column in blocks of about ``size`` bytes; a longer text is a block by itself.

    ``fold`` is a table of 256 bytes that replace the texts' bytes before words are looked for.
    """
    raw, offsets = text_column(column)
    row, n = 0, len(offsets) - 1
    while row < n:
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        stop = min(stop, n)
        local = offsets[row:stop + 1] - offsets[row]
        data = raw[offsets[row]:offsets[stop]]
        yield scan(row, data if fold is None else fold[data], local)
        row = stop


def scan(first: int, data: np.ndarray, offsets: np.ndarray, newline: bool = False) -> Block:
    """The words of texts laid end to end in ``data``; with ``newline``, their non-empty lines instead."""
    solid = data != 10 if newline else ~_SPACE[data]
    begins, stops = solid.copy(), solid.copy()
    if len(data):
        begins[1:] &= ~solid[:-1]
        stops[:-1] &= ~solid[1:]
        edges = offsets[1:-1]
        edges = edges[(edges > 0) & (edges < len(data))]
        begins[edges] = solid[edges]
        stops[edges - 1] = solid[edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    return Block(first, data, offsets, starts, ends, np.searchsorted(starts, offsets))


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` words from each position on; the last length - 1 positions have none."""
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for i in range(length):
        out = out * ODD + words[i:i + n]
    return mix(out)


def arrow_map(df, function, schema: str):
    """``function(batch) -> iterable of batches`` over the Arrow batches of ``df``; empty batches are skipped."""
    from cohortkit.session import ship_package

    ship_package(df.sparkSession)

    def run(batches):
        for batch in batches:
            if batch.num_rows:
                yield from function(batch)

    return df.mapInArrow(run, schema)
