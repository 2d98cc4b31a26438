"""Hash the words of whole Arrow batches at once with numpy.

A text is seen as UTF-8 bytes; a word is a run of bytes other than space,
tab, line feed, vertical tab, form feed and return. Equal words have equal
hashes in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

# Texts are worked on in slices of about this many bytes, which bounds a worker's memory.
SLICE_BYTES = 2_000_000
_BASE = 0x9E3779B97F4A7C15
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scatter 64-bit integers evenly (the finaliser of splitmix64)."""
    x = x + np.uint64((seed + 1) * _BASE & 0xFFFFFFFFFFFFFFFF)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_CODES = mix(np.arange(256, dtype=np.uint64), 77)


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64."""
    def table(base: int) -> np.ndarray:
        out = np.full(size, base, np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)

    return table(_BASE), table(pow(_BASE, -1, 1 << 64))


def running_hashes(values: np.ndarray, starts: np.ndarray, length: int | np.ndarray) -> np.ndarray:
    """A 64-bit hash of ``values[start:start + length]`` for each start."""
    power, inverse = _powers(max(1 << 20, 1 << int(len(values) + 1).bit_length()))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * power[:len(values)], out=sums[1:])
    return mix((sums[starts + length] - sums[starts]) * inverse[starts])


def text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Consecutive texts as ``(first row, bytes, limits)``.

    Text ``i`` of a slice is ``bytes[limits[i]:limits[i + 1]]``; null is
    empty. A slice ends once it holds ``size`` bytes, so a text is never cut.
    """
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    _, offsets, values = texts.buffers()
    limits = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(values, np.uint8) if values is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(limits, limits[first] + size, "left"))
        last = min(max(last, first + 1), len(texts))
        yield first, data[limits[first]:limits[last]], limits[first:last + 1] - limits[first]
        first = last


def word_spans(data: np.ndarray, limits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(starts, ends, first)``: byte spans of all words, and each text's first word number."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~_IS_SPACE[data]
    begins = inside[1:-1] & ~inside[:-2]
    closes = inside[1:-1] & ~inside[2:]
    inner = limits[1:-1]
    inner = inner[(inner > 0) & (inner < len(data))]
    begins[inner] = inside[1:-1][inner]
    closes[inner - 1] = inside[1:-1][inner - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, limits)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word."""
    return running_hashes(BYTE_CODES[data], starts, ends - starts)
