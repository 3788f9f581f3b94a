"""Words, shingles and n-grams of Arrow text columns as numpy arrays.

A text is read as UTF-8 bytes with A-Z lower-cased.  A word is a run of digits, a-z
and characters outside ASCII.  Columns are worked through in slices of about a
megabyte, so that memory does not grow with the size of an Arrow batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IN_WORD = np.zeros(256, bool)
_IN_WORD[48:58] = _IN_WORD[97:123] = _IN_WORD[128:] = True
#: Bytes of words that only white space separates, instead of letters and digits alone.
UNSPACED = np.ones(256, bool)
UNSPACED[9:14] = UNSPACED[32] = False

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
#: Powers of the base and of its inverse modulo 2^64, made longer when needed.
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


class Slice(NamedTuple):
    """Whole texts of a column: their bytes, and where each begins and ends in them."""
    row: int
    data: np.ndarray
    bounds: np.ndarray


class Words(NamedTuple):
    """Words of a slice: fingerprint, first and last byte, and text (its place in the slice)."""
    hash: np.ndarray
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray


def slices(column: pa.Array, size: int = SLICE_BYTES, lower: bool = True) -> Iterator[Slice]:
    """Cuts a column between texts; a text longer than ``size`` is a slice of its own."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, places, data = column.buffers()
    bounds = np.frombuffer(places, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        last = max(row + 1, int(np.searchsorted(bounds, bounds[row] + size, "right")) - 1)
        part = data[bounds[row]:bounds[last]]
        yield Slice(row, _LOWER[part] if lower else part, bounds[row:last + 1] - bounds[row])
        row = last


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over all others."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _power(n: int) -> list[np.ndarray]:
    if len(_powers[0]) < n:
        for i, base in enumerate((_BASE, _BASE_INVERSE)):
            factors = np.full(n, base, np.uint64)
            factors[0] = 1
            _powers[i] = np.cumprod(factors)
    return _powers


def _prefix_sums(data: np.ndarray) -> np.ndarray:
    power = _power(len(data) + 1)[0]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[:len(data)], out=sums[1:])
    return sums


def words(part: Slice, kind: np.ndarray = _IN_WORD) -> Words:
    """Finds the words of a slice, made up of bytes of a kind; equal words have equal fingerprints."""
    data, bounds = part.data, part.bounds
    inside = kind[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    filled = bounds[1:] > bounds[:-1]
    begins, ends = bounds[:-1][filled], bounds[1:][filled] - 1
    first[begins], last[ends] = inside[begins], inside[ends]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    return Words(span_hashes(data, start, end), start, end, np.searchsorted(bounds, start, "right") - 1)


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Fingerprints of spans of bytes, which are in order and do not overlap."""
    found, done = np.empty(len(start), np.uint64), 0
    while done < len(start):  # piece by piece, so that a long text takes no more memory
        low = start[done]
        upto = max(done + 1, int(np.searchsorted(end, low + SLICE_BYTES, "right")))
        sums = _prefix_sums(data[low:end[upto - 1]])
        s, e = start[done:upto] - low, end[done:upto] - low
        found[done:upto] = (sums[e] - sums[s]) * _powers[1][s]
        done = upto
    return mix(found)


def gather_spans(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The values inside some spans, one span after the other."""
    counts = end - start
    return values[np.arange(counts.sum()) + np.repeat(start - np.cumsum(counts) + counts, counts)]


def shingles(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Text and fingerprint of each run of ``size`` words; a shorter text with any word is one run."""
    n = len(found.hash)
    odd = mix(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    runs = max(0, n - size + 1)
    value = np.zeros(runs, np.uint64)
    for i in range(size):
        value += found.hash[i:i + runs] * odd[i]
    whole = found.text[:runs] == found.text[size - 1:]
    text, value = found.text[:runs][whole], value[whole]
    begins = np.flatnonzero(np.diff(found.text, prepend=-1))
    counts = np.diff(begins, append=n)
    short = [(found.text[b], (found.hash[b:b + c] * odd[:c]).sum(dtype=np.uint64))
             for b, c in zip(begins[counts < size], counts[counts < size])]
    if short:
        text = np.append(text, [t for t, _ in short])
        value = np.append(value, np.array([v for _, v in short], np.uint64))
    return text, mix(value)


def ngrams(part: Slice, size: int) -> np.ndarray:
    """Fingerprint of the ``size`` bytes from each byte of a slice on, as if it were one text.

    Bytes outside words count as a space.  Callers leave out those that reach past
    the end of a text.
    """
    data = np.where(_IN_WORD[part.data], part.data, np.uint8(32))
    if len(data) < size:
        return np.zeros(0, np.uint64)
    sums = _prefix_sums(data)
    return mix((sums[size:] - sums[:-size]) * _powers[1][:len(data) - size + 1])


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in order; for large integer arrays faster than ``np.unique``."""
    values = np.sort(values)
    return values[np.r_[True, values[1:] != values[:-1]]] if len(values) else values


def join_parts(parts: list[np.ndarray], dtype) -> np.ndarray:
    return np.concatenate(parts) if parts else np.zeros(0, dtype)
