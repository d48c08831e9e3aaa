"""Word shingles of whole texts as 64-bit hashes, computed with numpy over Arrow's text buffers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts are hashed in slices of about this many bytes; a longer text is a slice of its own.
SLICE_BYTES = 1 << 18
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_VALUE = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_VALUE[ord("A"):ord("Z") + 1] = _VALUE[ord("a"):ord("z") + 1]
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit hashes over all their bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """At least ``n`` powers of the base and of its inverse. Those for longer texts than a slice aren't kept."""
    global _powers
    if n <= len(_powers[0]):
        return _powers
    tables = []
    for base in (_BASE, _INVERSE):
        steps = np.full(max(n, 2 * SLICE_BYTES), base, np.uint64)
        steps[0] = 1
        tables.append(np.cumprod(steps))
    if n <= 2 * SLICE_BYTES:
        _powers = (tables[0], tables[1])
    return tables[0], tables[1]


def word_bounds(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the words of texts laid end to end begin and end, and each text's number of words.

    ``data`` are UTF-8 bytes; text i begins at ``starts[i]`` and the last start is the end. A
    word is a run of bytes other than space and U+0009 to U+000D.
    """
    n = len(data)
    inside = ~_SPACE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    heads = starts[:-1][starts[:-1] < n]
    first[heads] = inside[heads]
    last = inside.copy()
    last[:-1] &= ~inside[1:] | first[1:]
    begin = np.flatnonzero(first)
    return begin, np.flatnonzero(last) + 1, np.diff(np.searchsorted(begin, starts))


class SpanHasher:
    """64-bit hashes of any spans of a byte string; A-Z count as a-z."""

    def __init__(self, data: np.ndarray):
        up, self.down = _power_tables(len(data) + 1)
        self.total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_VALUE[data] * up[:len(data)], out=self.total[1:])

    def __call__(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.total[end] - self.total[begin]) * self.down[begin])


def text_slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut an Arrow text array into slices: (first row, bytes, starts). Null texts are empty."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        stop = int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1
        stop = min(max(stop, row + 1), len(texts))
        yield row, data[offsets[row]:offsets[stop]], offsets[row:stop + 1] - offsets[row]
        row = stop


def shingle_hashes(data: np.ndarray, starts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words, and their number per text; repeats are kept.

    A text of fewer words, but at least one, has its whole sequence as its only shingle.
    """
    begin, end, counts = word_bounds(data, starts)
    words = SpanHasher(data)(begin, end)
    ends = np.cumsum(counts)
    rolled = words.copy()
    for k in range(1, width):
        rolled[:-k] = rolled[:-k] * _BASE + words[k:]
    room = np.repeat(ends, counts) - np.arange(len(words))
    whole = room >= width
    short = np.flatnonzero((counts > 0) & (counts < width))
    for text in short:
        head = ends[text] - counts[text]
        h = counts[text:text + 1].astype(np.uint64)
        for k in range(head, ends[text]):
            h = h * _BASE + words[k:k + 1]
        rolled[head], whole[head] = h[0], True
    sizes = np.maximum(counts - width + 1, 0)
    sizes[short] = 1
    return mix(rolled[whole]), sizes


def distinct_shingles(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingle hashes in ascending order."""
    for _, data, starts in text_slices(texts):
        hashes, sizes = shingle_hashes(data, starts, width)
        for part in np.split(hashes, np.cumsum(sizes)[:-1]):
            yield np.unique(part)
