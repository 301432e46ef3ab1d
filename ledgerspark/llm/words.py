"""Word and shingle hashes of many texts at once, computed with numpy.

Texts arrive as Arrow string columns.  Their UTF-8 bytes are hashed in
segments of about a megabyte, so memory stays bounded by the Arrow batch, and
no Python object is made per word.  A word is a run of characters other than
space and the control characters 9 to 13; letters A to Z are lower-cased.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SEGMENT_BYTES = 1 << 20

_SEPARATOR = np.zeros(256, dtype=bool)
_SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one, so that any of their bits can serve as a hash."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64))
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to at least ``n``, modulo 2**64."""
    have = _powers.get(base)
    if have is None or len(have) <= n:
        factors = np.full(max(n, SEGMENT_BYTES) + 1, base, dtype=np.uint64)
        factors[0] = 1
        have = _powers[base] = np.cumprod(factors, dtype=np.uint64)
    return have


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and the offset of each; null texts are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def text_slices(column: pa.Array | pa.ChunkedArray, most_bytes: int = 2 * SEGMENT_BYTES) -> Iterator[pa.Array]:
    """The column in slices of whole texts, so that arrays with an entry per byte stay small."""
    _, offsets = text_bytes(column)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most_bytes, "right")) - 1)
        yield column.slice(at, to - at)
        at = to


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte positions where words start and end; a text's end also ends its last word."""
    inside = ~_SEPARATOR[data]
    before = np.empty_like(inside)
    before[:1] = False
    before[1:] = inside[:-1]
    edges = offsets[offsets < len(data)]
    before[edges] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.empty_like(inside)
    after[-1:] = False
    after[:-1] = inside[1:]
    after[edges[edges > 0] - 1] = False
    return starts, np.flatnonzero(inside & ~after) + 1


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = True) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; spans are in order of start."""
    out = np.empty(len(starts), dtype=np.uint64)
    at = 0
    while at < len(starts):
        low = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, low + SEGMENT_BYTES, "right")))
        part = data[low : ends[to - 1]]
        value = _BYTE_VALUE[_LOWER[part] if lower else part]
        total = np.empty(len(part) + 1, dtype=np.uint64)
        total[0] = 0
        np.cumsum(value * _power(_BASE, len(part))[: len(part)], out=total[1:])
        s, e = starts[at:to] - low, ends[at:to] - low
        out[at:to] = mix((total[e] - total[s]) * _power(_BASE_INVERSE, len(part))[s] + (e - s).astype(np.uint64))
        at = to
    return out


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of the runs of ``width`` words of one text; a shorter text is one run, an empty one has none."""
    n = len(words)
    if not n:
        return words
    width = min(width, n)
    total = np.full(n - width + 1, width, dtype=np.uint64)
    for k in range(width):
        total = (total + words[k : n - width + 1 + k]) * np.uint64(_BASE)
        total ^= total >> np.uint64(29)
    return mix(total)


def texts_words(column: pa.Array | pa.ChunkedArray) -> Iterator[np.ndarray]:
    """The word hashes of each text, in order."""
    for part in text_slices(column):
        data, offsets = text_bytes(part)
        starts, ends = word_spans(data, offsets)
        hashes = span_hashes(data, starts, ends)
        cuts = np.searchsorted(starts, offsets)
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            yield hashes[a:b]
