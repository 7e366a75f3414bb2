"""Words, word hashes and shingles of many texts at once.

The functions work on the UTF-8 bytes of an Arrow string column with NumPy,
so a task handles its texts without a Python object per word. A word is a
maximal run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_RANDOM = np.random.default_rng(20_240_229)
_BYTE = _RANDOM.integers(0, 2**64, 256, np.uint64) | np.uint64(1)
_STEP = 4096


def _powers(base: int, n: int) -> np.ndarray:
    return np.multiply.accumulate(np.r_[np.uint64(1), np.full(n - 1, base, np.uint64)])


_NEAR = _powers(0x9E3779B97F4A7C15, _STEP)
_FAR = _powers(0xD1342543DE82EF95, _STEP)
_PLACE = _powers(0xBF58476D1CE4E5B9, 64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def slices(batch: pa.RecordBatch, column: str, limit: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows with at most ``limit`` bytes of text each,
    or one row if that row alone is longer. Keeps working memory in
    proportion to the longest text, not to the batch."""
    _, offsets = text_bytes(batch.column(column))
    start = 0
    while start < batch.num_rows:
        stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1)
        yield batch.slice(start, stop - start)
        start = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and the offset of each text in them;
    a null text has no bytes."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1]
    offsets = offsets.astype(np.int64)
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


@dataclass
class Words:
    """Words of a column of texts: ``data[start[i]:end[i]]`` is word i, and
    text r has the words from ``row[r]`` up to ``row[r + 1]``."""

    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    row: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.row)

    @property
    def owner(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(self.row.size - 1), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        return span_hashes(self.data, self.start, self.end)


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte spans ``data[start[i]:end[i]]``, which are
    in order, do not overlap and are not empty."""
    if not start.size:
        return np.zeros(0, np.uint64)
    size = end - start
    first = np.cumsum(size) - size
    place = np.arange(int(size.sum())) - np.repeat(first, size)
    value = _BYTE[data[place + np.repeat(start, size)]]
    if int(size.max()) > _STEP:
        value *= _FAR[(place // _STEP) % _STEP]
        place %= _STEP
    value *= _NEAR[place]
    return mix(np.add.reduceat(value, first) + size.astype(np.uint64))


def words(texts: pa.Array, lower: bool = False, classes: np.ndarray = ~SPACE) -> Words:
    """Split every text into words; ``lower`` maps A-Z to a-z first. With
    ``classes``, a class number for each byte, a word is a run of one class
    other than 0."""
    data, offsets = text_bytes(texts)
    if lower:
        data = LOWER[data]
    kind = np.zeros(data.size + 2, np.uint8)
    kind[1:-1] = classes[data]
    begins = (kind[1:-1] != 0) & (kind[1:-1] != kind[:-2])
    ends = (kind[1:-1] != 0) & (kind[1:-1] != kind[2:])
    edges = offsets[(offsets > 0) & (offsets < data.size)]
    begins[edges] = kind[1:-1][edges] != 0
    ends[edges - 1] = kind[1:-1][edges - 1] != 0
    start = np.flatnonzero(begins)
    return Words(data, offsets, start, np.flatnonzero(ends) + 1, np.searchsorted(start, offsets))


def windows(w: Words, n: int) -> np.ndarray:
    """A hash of the ``n`` words from each word on; only those of words with
    n - 1 more words behind them in their text count."""
    h, total = w.hashes, w.hashes.size
    run = np.zeros(total, np.uint64)
    for j in range(min(n, total)):
        run[: total - j] += h[j:] * _PLACE[j]
    return run


def shingles(w: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words and where each text's runs start
    (one entry more than there are texts). A text with fewer words has its
    whole sequence as the only run, a text without words has none."""
    h, counts, run = w.hashes, w.counts, windows(w, n)
    keep = np.arange(h.size) + n <= np.repeat(w.row[1:], counts)
    for m in range(1, n):
        first = w.row[:-1][counts == m]
        run[first] = sum((h[first + j] * _PLACE[j] for j in range(m)), np.full(first.size, m, np.uint64))
        keep[first] = True
    each = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
    return mix(run[keep]), np.r_[0, np.cumsum(each)]


def per_text(marks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many of ``marks`` are set between each two offsets."""
    total = np.r_[0, np.cumsum(marks)]
    return total[offsets[1:]] - total[offsets[:-1]]


def within_text(hashes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """The hashes made different for each text, so that equal ones count as
    equal only within a text."""
    return mix(hashes + (owner.astype(np.uint64) + np.uint64(1)) * _PLACE[1])
