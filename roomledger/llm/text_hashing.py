"""Hashes of words and word sequences for a whole Arrow batch of texts at once.

Texts are handled as one run of UTF-8 bytes.  A word's hash is read off a
prefix polynomial modulo 2**64, so no Python object is made per word, and the
hash of a sequence mixes the hashes of its words with their places.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 2**64))
# Bytes hashed at a time: the work arrays take up to 100 bytes for each of them.
SLICE_BYTES = 500_000

# Space, tab, line feed, vertical tab, form feed and carriage return end a word.
SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

IDENTITY = np.arange(256, dtype=np.uint8)
LOWER_ASCII = IDENTITY.copy()
LOWER_ASCII[0x41:0x5B] += 0x20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of a 64-bit value over the whole value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, row offsets) of consecutive rows holding about ``max_bytes``.

    A longer text is a slice of its own.  Null texts have no bytes.
    """
    filled = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(filled.buffers()[1], dtype=np.int64)[filled.offset:filled.offset + len(filled) + 1]
    data = np.frombuffer(filled.buffers()[2] or b"", dtype=np.uint8)
    first = 0
    while first < len(filled):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + max_bytes, side="right")) - 1)
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


@dataclass
class Words:
    """Words of consecutive texts: byte spans, hashes, and each text's first word."""

    start: np.ndarray
    end: np.ndarray
    hashes: np.ndarray
    text_first: np.ndarray  # one entry more than there are texts

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.text_first)


_powers = {"up": np.ones(1, dtype=np.uint64), "down": np.ones(1, dtype=np.uint64)}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers["up"]) < n:
        size = max(n, SLICE_BYTES + 1)
        for name, factor in (("up", BASE), ("down", BASE_INVERSE)):
            steps = np.full(size, factor, dtype=np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def prefix_hashes(data: np.ndarray, letters: np.ndarray = IDENTITY) -> np.ndarray:
    """``p`` with ``span_hashes(p, a, b)`` the same for equal bytes ``a`` to ``b``."""
    up, _ = _power_tables(len(data) + 1)
    out = np.empty(len(data) + 1, dtype=np.uint64)
    out[0] = 0
    codes = mix(letters.astype(np.uint64) + np.uint64(1))
    np.cumsum(codes[data] * up[:len(data)], out=out[1:])
    return out


def span_hashes(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    _, down = _power_tables(len(prefix))
    return mix((prefix[end] - prefix[start]) * down[start] + (end - start).astype(np.uint64))


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and end byte of every white-space separated word; no word crosses from one text to the next."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    np.logical_not(SPACE[data], out=inside[1:-1])
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    return np.flatnonzero(inside[1:] & (~inside[:-1] | edge)), np.flatnonzero(inside[:-1] & (~inside[1:] | edge))


def words(data: np.ndarray, offsets: np.ndarray, letters: np.ndarray = IDENTITY) -> Words:
    """The words of :func:`word_spans` with their hashes."""
    start, end = word_spans(data, offsets)
    return Words(start, end, span_hashes(prefix_hashes(data, letters), start, end),
                 np.searchsorted(start, offsets))


def sequences(word_hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` words, whatever texts they belong to."""
    n = max(0, len(word_hashes) - length + 1)
    out = np.zeros(n, dtype=np.uint64)
    for place in range(length):
        out = out * BASE + word_hashes[place:place + n]
    return mix(out)


def starts_within_texts(found: Words, length: int) -> np.ndarray:
    """Word numbers at which ``length`` words of the same text begin."""
    left = np.repeat(found.text_first[1:], found.counts) - np.arange(len(found.hashes))
    return np.flatnonzero(left >= length)


def leftmost_smallest(hashes: np.ndarray, width: int) -> np.ndarray:
    """For every run of ``width`` hashes the place of its smallest, the leftmost if tied.

    The place depends on the run's own hashes alone, so equal runs choose alike.
    """
    best = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while 2 * span <= width:
        best = np.minimum(best[:-span], best[span:])
        span *= 2
    n = max(0, len(hashes) - width + 1)
    best = np.minimum(best[:n], best[width - span:width - span + n])
    return (best & np.uint64(0xFFFFFFFF)).astype(np.int64)


def gather(data: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The bytes of the spans, one after another."""
    ends = np.cumsum(size)
    return data[np.repeat(start - (ends - size), size) + np.arange(ends[-1] if len(ends) else 0)]
