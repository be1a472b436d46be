"""Words of many texts at once, as numpy arrays.

Python objects for every word of a large corpus cost more than any model on top
of them.  These functions work on the bytes of a few texts together and return
one array entry per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

PIECE = 1 << 20  # bytes of text handled together; a longer text is handled alone

_rng = np.random.default_rng(20240229)
_VALUE = _rng.integers(0, 2**64, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C13  # odd, so that powers have an inverse modulo 2**64
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


@dataclass(frozen=True)
class Words:
    """The words of consecutive texts; ``starts`` and ``ends`` are positions in ``data``."""

    data: np.ndarray      # bytes of all the texts
    offsets: np.ndarray   # text i is data[offsets[i]:offsets[i + 1]]
    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray      # index of the text that holds the word

    @property
    def counts(self) -> np.ndarray:
        return np.bincount(self.text, minlength=len(self.offsets) - 1)


def pieces(column: pa.Array | pa.ChunkedArray, size: int = PIECE) -> Iterator[tuple[int, int, Words]]:
    """Split a string column into runs of rows of about ``size`` bytes, with their words.

    Yields (first row, end row, words).  A null text is empty.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    n = len(column)
    offsets = np.frombuffer(offsets, np.int64, n + 1, column.offset * 8)
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    row = 0
    while row < n:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        yield row, end, find_words(data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row])
        row = end


def find_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Runs of bytes other than ASCII white space, never across two texts."""
    inside = ~_SPACE[data]
    after = np.empty(len(data) + 1, bool)      # the byte before is in the same word
    after[:1] = False
    after[1:] = inside
    before = after.copy()
    before[:-1] = inside
    before[-1] = False                         # the byte here continues a word
    edges = offsets[(offsets >= 0)]
    after[edges] = False
    starts = np.flatnonzero(before & ~after)
    after[1:] = inside
    after[:1] = False
    before[edges] = False
    ends = np.flatnonzero(after & ~before)
    return Words(data, offsets, starts, ends, np.searchsorted(offsets, starts, "right") - 1)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _tables(n: int) -> list[np.ndarray]:
    if len(_powers[0]) < n:
        for i, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            steps = np.full(max(n, PIECE + 1), base, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps, dtype=np.uint64)
    return _powers


def fingerprints(words: Words, lower: bool = False) -> np.ndarray:
    """A 64-bit fingerprint per word, the same in every text; ``lower`` folds A to Z.

    Fingerprints of different words differ but for a chance of about 2**-58 a pair.
    """
    power, inverse = _tables(len(words.data) + 1)
    value = _VALUE[_LOWER] if lower else _VALUE
    sums = np.empty(len(words.data) + 1, np.uint64)
    sums[0] = 0
    np.cumsum(value[words.data] * power[:len(words.data)], out=sums[1:])
    return mixed((sums[words.ends] - sums[words.starts]) * inverse[words.starts]
                 + (words.ends - words.starts).astype(np.uint64))


def shingles(words: Words, size: int, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of all runs of ``size`` words of one text, and the text of each.

    A text with fewer words has one run, all of it; a text without words has none.
    ``lower`` folds A to Z.
    """
    hashes = fingerprints(words, lower)
    n = len(hashes)
    counts = words.counts
    first = np.concatenate([[0], np.cumsum(counts)[:-1]])
    padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
    place = np.arange(n) - first[words.text]
    left = counts[words.text] - place
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * np.uint64(_BASE) + np.where(left > k, padded[k:n + k], np.uint64(k + 1))
    keep = (left >= size) | (place == 0)
    return mixed(total[keep]), words.text[keep]


def rolling(data: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every window of ``size`` bytes."""
    n = len(data)
    if n < size:
        return np.empty(0, np.uint64)
    power, inverse = _tables(n + 1)
    sums = np.empty(n + 1, np.uint64)
    sums[0] = 0
    np.cumsum(_VALUE[data] * power[:n], out=sums[1:])
    return mixed((sums[size:] - sums[:n - size + 1]) * inverse[:n - size + 1])
