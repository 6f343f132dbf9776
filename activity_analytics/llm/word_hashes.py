"""64-bit hashes of the words and word shingles of whole Arrow text columns, in NumPy.

A word is a maximal run of bytes other than blank, ``\\t``, ``\\n``, ``\\v``, ``\\f`` and
``\\r``. Texts are hashed as UTF-8 with A-Z lower-cased unless asked otherwise. Two
different words or shingles get equal hashes with a chance of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

# Bytes of text handed out at once; no text is cut.
CHUNK_BYTES = 1 << 20

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[9, 10, 11, 12, 13, 32]] = True


@lru_cache(maxsize=2)
def _byte_values(lower: bool) -> np.ndarray:
    """A random 64-bit value per byte; capitals share their lower-case letter's value if ``lower``."""
    values = np.random.Generator(np.random.PCG64(20240229)).integers(0, 1 << 64, 256, np.uint64)
    if lower:
        values[65:91] = values[97:123]
    return values


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """The powers of the multiplier and of its inverse for ``2 * CHUNK_BYTES`` places, modulo 2**64."""
    def table(base: int) -> np.ndarray:
        steps = np.full(2 * CHUNK_BYTES, base, np.uint64)
        steps[0] = 1
        return np.cumprod(steps, dtype=np.uint64)
    return table(_MULTIPLIER), table(_INVERSE)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits (an invertible mapping)."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts end to end, and the ``len(texts) + 1`` offsets; a null text is empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[ends[0]:ends[-1]], ends - ends[0]


def text_chunks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, UTF-8 bytes, offsets)`` for runs of rows of about ``CHUNK_BYTES``; no text is cut."""
    raw, ends = text_buffers(texts)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] + CHUNK_BYTES, "right")) - 1)
        yield row, raw[ends[row]:ends[stop]], ends[row:stop + 1] - ends[row]
        row = stop


def range_hashes(raw: np.ndarray, starts: np.ndarray, stops: np.ndarray, lower: bool) -> np.ndarray:
    """A hash of each byte range ``raw[start:stop]``; both ends ascend.

    A long text is hashed in parts of at most ``2 * CHUNK_BYTES``, so that the tables stay small.
    """
    sums = np.zeros(len(starts), np.uint64)
    k = 0
    while k < len(starts):
        first = int(starts[k])
        after = int(np.searchsorted(stops, first + 2 * CHUNK_BYTES, "right"))
        if after > k:
            part = slice(k, after)
            sums[part] = _short_sums(raw[first:stops[after - 1]], starts[part] - first, stops[part] - first, lower)
        else:
            after = k + 1
            sums[k] = _long_sum(raw[first:stops[k]], lower)
        k = after
    return mix(sums + (stops - starts).astype(np.uint64))


def _short_sums(raw: np.ndarray, starts: np.ndarray, stops: np.ndarray, lower: bool) -> np.ndarray:
    power, inverse = _powers()
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_byte_values(lower)[raw] * power[:len(raw)], out=sums[1:])
    return (sums[stops] - sums[starts]) * inverse[np.minimum(starts, len(inverse) - 1)]


def _long_sum(raw: np.ndarray, lower: bool) -> int:
    total, ends = 0, np.array([0])
    for start in range(0, len(raw), CHUNK_BYTES):
        part = raw[start:start + CHUNK_BYTES]
        total += int(_short_sums(part, ends, ends + len(part), lower)[0]) * pow(_MULTIPLIER, start, 1 << 64)
    return total % (1 << 64)


def word_ranges(raw: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word in the texts that begin at the offsets ``at`` of ``raw``."""
    inside = ~_SEPARATOR[raw]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edge = at[(at > 0) & (at < len(raw))]  # a text's first byte starts a word even if the text before ends in one
    first[edge] = inside[edge]
    last[edge - 1] = inside[edge - 1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def word_hashes(texts: pa.Array, lower: bool = True) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``(word hashes, word offsets per row)`` for consecutive runs of rows."""
    for _, raw, at in text_chunks(texts):
        starts, stops = word_ranges(raw, at)
        yield range_hashes(raw, starts, stops, lower), np.searchsorted(starts, at)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Per text, the sorted distinct hashes of its ``width``-word shingles.

    A text with fewer words has its whole word sequence as one shingle; a text
    without words, or null, has the empty set.
    """
    weights = mix(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)
    for hashes, at in word_hashes(texts):
        full = len(hashes) - width + 1
        joined = np.zeros(max(full, 0), np.uint64)
        for k in range(width if full > 0 else 0):
            joined += hashes[k:k + full] * weights[k]
        joined = mix(joined)
        for start, stop in zip(at[:-1], at[1:]):
            words = stop - start
            if words >= width:
                yield np.unique(joined[start:stop - width + 1])
            elif words:
                short = (hashes[start:stop] * weights[:words]).sum(dtype=np.uint64)
                yield mix(np.array([short + np.uint64(words)], np.uint64))
            else:
                yield np.zeros(0, np.uint64)
