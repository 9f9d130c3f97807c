"""Hashing of whole Arrow batches of texts with numpy, without a loop over words.

A batch of texts is one buffer of UTF-8 bytes and one array of offsets. The
functions here work on that buffer: cost grows with its bytes, not with the
number of Python objects.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

U64 = np.uint64
BASE = 0x9E3779B97F4A7C15
_TABLES: dict[int, np.ndarray] = {}


def utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and their ``n + 1`` offsets; a null is an empty text."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(texts: pa.Array, limit: int = 1 << 20) -> Iterator[pa.Array]:
    """Consecutive texts of about ``limit`` bytes together, or one longer text:
    the arrays derived from a slice stay small and in the processor's cache."""
    _, offsets = utf8_buffer(texts)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
        yield texts.slice(at, end - at)
        at = end


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole value."""
    x = x ^ (x >> U64(32))
    x *= U64(0xD6E8FEB86659FD93)
    x ^= x >> U64(32)
    x *= U64(0xD6E8FEB86659FD93)
    x ^= x >> U64(32)
    return x


def powers(n: int, base: int = BASE) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2^64; the longest table so far is kept."""
    if base not in _TABLES or len(_TABLES[base]) < n:
        table = np.full(max(n, 1 << 21), U64(base))
        table[0] = 1
        _TABLES[base] = np.multiply.accumulate(table)
    return _TABLES[base][:n]


def inverse_powers(n: int) -> np.ndarray:
    return powers(n, pow(BASE, -1, 1 << 64))


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of ``values[start:end]`` for each pair of bounds, equal for equal content."""
    sums = np.zeros(len(values) + 1, U64)
    np.cumsum(values * powers(len(values)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse_powers(len(sums))[starts] + (ends - starts).astype(U64))


def is_space(data: np.ndarray) -> np.ndarray:
    """Bytes that separate words: the space and the controls from tab to carriage return."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return data + ((data >= 0x41) & (data <= 0x5A)).astype(np.uint8) * np.uint8(32)


def word_bounds(data: np.ndarray, offsets: np.ndarray, separates: Callable[[np.ndarray], np.ndarray] = is_space) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the number of words before each text. ``separates``
    marks the bytes that are in no word."""
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = ~separates(data)
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    cut = offsets[1:-1]
    first[cut] = inside[cut]
    last = np.zeros(len(data) + 1, bool)  # the place after a word
    last[1:] = inside[:-1] & ~inside[1:]
    last[cut] |= inside[cut - 1] & (cut > 0)
    starts, ends = np.flatnonzero(first), np.flatnonzero(last)
    return starts, ends, np.searchsorted(starts, offsets)


def shingle_sets(texts: pa.Array, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct hashes of each text's runs of ``size`` words, lower-cased in A-Z.

    A text with fewer words has its whole sequence as one run; a text without
    words has none. Returns the hashes of all texts and ``n + 1`` offsets.
    """
    data, offsets = utf8_buffer(texts)
    starts, ends, before = word_bounds(data, offsets)
    words = range_hashes(lower_ascii(data).astype(U64), starts, ends)
    counts = np.diff(before)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    text = np.repeat(np.arange(len(counts)), runs)
    at = before[text] + np.arange(len(text)) - np.repeat(np.cumsum(runs) - runs, runs)
    limit = before[text + 1]
    padded = np.concatenate([words, np.zeros(size, U64)])
    hashes = np.zeros(len(text), U64)
    for k in range(size):
        hashes = mix(hashes * U64(BASE) + np.where(at + k < limit, padded[at + k], U64(k)))
    for a, b in zip(np.cumsum(runs) - runs, np.cumsum(runs)):
        hashes[a:b].sort()
    new = np.ones(len(text), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    hashes, text = hashes[new], text[new]
    return hashes, np.searchsorted(text, np.arange(len(counts) + 1))
