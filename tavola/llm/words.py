"""Words of whole Arrow string columns as numpy arrays: boundaries, hashes and windows.

A word is a longest run of bytes other than blank, tab, line feed, vertical tab, form feed and
carriage return. All of these are ASCII, so UTF-8 texts are split on their bytes. Hashes are
polynomials over the 64-bit integers (Rabin-Karp), so that the hash of any slice follows from
running sums, and are mixed at the end. They depend on nothing but the words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SEPARATORS = (9, 10, 11, 12, 13, 32)
SLICE_BYTES = 1 << 20

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))

IS_WORD = np.ones(256, bool)
IS_WORD[list(SEPARATORS)] = False
# Terms of an index: longest runs of ASCII letters and digits, or of letters alone, and all other scripts.
IS_TERM = np.array([b > 127 or chr(b).isalnum() for b in range(256)])
IS_LETTER = np.array([b > 127 or chr(b).isalpha() for b in range(256)])
BYTE_VALUE = np.where(IS_WORD, np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64), 0).astype(np.uint64)
LOWER_VALUE = BYTE_VALUE.copy()
LOWER_VALUE[65:91] = BYTE_VALUE[97:123]

_powers = {BASE: np.ones(1, np.uint64), INVERSE: np.ones(1, np.uint64)}


class Texts(NamedTuple):
    """Consecutive texts: row of the first one in its column, their bytes, and where each begins."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Words of some texts: byte range and hash of each, and the range of words of each text."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


def powers(base: np.uint64, n: int) -> np.ndarray:
    """The first n powers of a base, modulo 2 to the 64."""
    if len(_powers[base]) < n:
        steps = np.full(max(n, 1 << 16), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit over all 64, by the splitmix64 finalizer."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[Texts]:
    """Cut a string column into runs of whole texts of about ``size`` bytes; null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    n = len(column)
    if not n:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, n + 1, column.offset * 8)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = min(n, max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1))
        yield Texts(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def find_words(texts: Texts, lower: bool = False, letters: np.ndarray = IS_WORD) -> Words:
    """Find and hash the words; with ``lower``, A to Z count as a to z. ``letters`` tells for every byte
    whether it belongs to a word."""
    data, offsets = texts.data, texts.offsets
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = letters[data]
    opens, closes = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    opens[edges] = inside[1:-1][edges]
    closes[edges - 1] = inside[1:-1][edges - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    hashes = np.zeros(0, np.uint64)
    if len(starts):
        values = ((LOWER_VALUE if lower else BYTE_VALUE) * letters)[data]
        values *= powers(BASE, len(data))
        hashes = mixed(np.add.reduceat(values, starts) * powers(INVERSE, len(data))[starts])
    return Words(starts, ends, hashes, np.searchsorted(starts, offsets))


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` words, also those that cross from one text to the next."""
    n = len(hashes) - length + 1
    if n < 1:
        return np.zeros(0, np.uint64)
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers(BASE, len(hashes)), out=sums[1:])
    return mixed((sums[length:] - sums[:n]) * powers(INVERSE, n))


def windows_inside(bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """First words of the windows that lie in one text, and the text of each."""
    counts = np.maximum(np.diff(bounds) - length + 1, 0)
    rows = np.repeat(np.arange(len(counts)), counts)
    return ranges(bounds[:-1], counts), rows


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each pair of a start and a count, one after the other."""
    total = int(counts.sum())
    before = np.cumsum(counts) - counts
    return np.arange(total) + np.repeat(starts - before, counts)
