"""Text columns as flat byte arrays.

The operators that read every byte of a corpus run as numpy code over Arrow
batches.  A batch is cut into pieces of about a megabyte, so the arrays beside
the text stay small whatever the number of rows in a batch.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 20
PIECE_ROWS = 8192

U64 = np.uint64
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every input bit."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


BYTE_CODE = mixed(np.arange(1, 257, dtype=U64) * U64(BASE))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IS_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])

_powers = {BASE: np.ones(1, U64), INVERSE: np.ones(1, U64)}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept for the next call."""
    if len(_powers[base]) < n:
        steps = np.full(max(n, PIECE_BYTES + 1), base, U64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps)
    return _powers[base][:n]


class Rolling:
    """Fingerprints of any substring of ``data`` in constant time.

    Prefix sums of a polynomial hash modulo 2**64: equal substrings have equal
    fingerprints, different ones differ but for chance.
    """

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, U64)
        np.cumsum(BYTE_CODE[data] * powers(BASE, len(data)), out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * powers(INVERSE, len(self.sums))[starts])

    def windows(self, length: int) -> np.ndarray:
        """The fingerprint of ``data[i:i+length]`` for every i."""
        n = len(self.sums) - length
        return mixed((self.sums[length:] - self.sums[:n]) * powers(INVERSE, n)) if n > 0 else np.zeros(0, U64)


class Texts:
    """Text i of the column is ``data[bounds[i]:bounds[i+1]]``; null counts as empty."""

    def __init__(self, column: pa.Array, lower: bool = False):
        column = pc.fill_null(column, "") if column.null_count else column
        column = column.cast(pa.large_binary())
        bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
        raw = column.buffers()[2] if len(column) else None
        data = np.frombuffer(raw, np.uint8)[bounds[0] : bounds[-1]] if raw is not None and bounds[-1] > bounds[0] else np.zeros(0, np.uint8)
        self.data = LOWER[data] if lower else data
        self.bounds = bounds - bounds[0]

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @cached_property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The text that each byte belongs to."""
        return np.repeat(np.arange(len(self), dtype=np.int32), self.sizes)

    @cached_property
    def rolling(self) -> Rolling:
        return Rolling(self.data)

    @cached_property
    def spaces(self) -> np.ndarray:
        return IS_SPACE[self.data]

    @cached_property
    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the maximal runs without white space."""
        n, solid = len(self.data), ~self.spaces
        first, last = np.ones(n, bool), np.ones(n, bool)
        first[1:], last[:-1] = self.spaces[:-1], self.spaces[1:]
        edges = self.bounds[(self.bounds > 0) & (self.bounds < n)]
        first[edges] = last[edges - 1] = True
        return np.flatnonzero(solid & first), np.flatnonzero(solid & last) + 1

    @cached_property
    def word_bounds(self) -> np.ndarray:
        """Text i has the words ``word_bounds[i]`` up to ``word_bounds[i+1]``."""
        return np.searchsorted(self.words[0], self.bounds)

    @cached_property
    def word_owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self), dtype=np.int32), np.diff(self.word_bounds))

    @cached_property
    def word_hashes(self) -> np.ndarray:
        return self.rolling.of(*self.words)

    def totals(self, flags: np.ndarray) -> np.ndarray:
        """Per text, the sum of a number given for each byte."""
        sums = np.concatenate([[0], np.cumsum(flags)])
        return sums[self.bounds[1:]] - sums[self.bounds[:-1]]


def pieces(batches: Iterable[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The rows in order, in batches of about ``PIECE_BYTES`` of text; a longer text is alone."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends, start = np.cumsum(sizes), 0
        while start < len(sizes):
            before = ends[start - 1] if start else 0
            stop = min(max(start + 1, int(np.searchsorted(ends, before + PIECE_BYTES, "right"))), start + PIECE_ROWS)
            yield batch.slice(start, stop - start)
            start = stop


def repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key whether it occurs twice or more, and whether it has occurred before."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    again, twice = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    again[order[1:]] = same
    twice[order[1:]] = same
    twice[order[:-1]] |= same
    return twice, again
