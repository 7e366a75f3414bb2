"""A compact n-gram trie in Elias-Fano coded levels.

Each level holds, in order, the number of the context node times a fixed size
plus the word that follows it. These numbers only grow, so one Elias-Fano
sequence holds both which children a node has and what they are. Beside each
entry stand its values, in as many bytes as the largest needs. A level is one
block of bytes and is read where it lies, in a memory-mapped file.
"""

from __future__ import annotations

import mmap
import tempfile

import numpy as np

WORD_BITS = 20
_WORD = (1 << WORD_BITS) - 1
_ALIGN = 64


def pack_level(keys: np.ndarray, *values: np.ndarray) -> bytes:
    """One level from sorted distinct keys and any whole numbers of each."""
    n, top = keys.size, int(keys[-1]) if keys.size else 0
    low_bytes = 1
    while low_bytes < 4 and top >> (8 * low_bytes) > 4 * max(n, 1):
        low_bytes *= 2
    high = (keys >> (8 * low_bytes)).astype(np.int64)
    bits = np.zeros(-(-(n + (int(high[-1]) if n else 0) + 2) // 64) * 64, np.uint8)
    bits[high + np.arange(n)] = 1  # entry i of bucket h is bit i + h
    upper = np.packbits(bits, bitorder="little")
    lower = (keys & ((1 << (8 * low_bytes)) - 1)).astype(f"<u{low_bytes}")
    values = [v.astype(np.min_scalar_type(int(v.max(initial=0)))) for v in values]
    header = np.array([n, low_bytes, upper.size, *[v.itemsize for v in values]], np.int64)
    out = b""
    for piece in (np.r_[header.size, header], upper, lower, *values):
        out += piece.tobytes()
        out += bytes(-len(out) % _ALIGN)
    return out


class Level:
    """A packed level, read in place."""

    def __init__(self, data: memoryview):
        header = np.frombuffer(data, np.int64, int(np.frombuffer(data, np.int64, 1)[0]), 8)
        self.size, self.low_bytes, upper, *widths = header.tolist()
        at = -(-(header.nbytes + 8) // _ALIGN) * _ALIGN
        pieces = []
        for kind, n in ((np.uint64, upper // 8), (f"<u{self.low_bytes}", self.size), *[(f"<u{w}", self.size) for w in widths]):
            pieces.append(np.frombuffer(data, kind, n, at))
            at += -(-pieces[-1].nbytes // _ALIGN) * _ALIGN
        self.upper, self.lower, *self.values = pieces
        # entry i of bucket h is bit i + h, so bucket h begins behind zero h - 1
        zeros = np.flatnonzero(np.unpackbits(self.upper.view(np.uint8), bitorder="little") == 0)
        self.starts = np.r_[0, zeros - np.arange(zeros.size)]

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key, or -1: the successor of its low part within
        its bucket, if that is equal."""
        if not self.size or not keys.size:
            return np.full(keys.size, -1)
        bucket, low = keys >> (8 * self.low_bytes), (keys & ((1 << (8 * self.low_bytes)) - 1)).astype(self.lower.dtype)
        bucket = np.minimum(bucket, self.starts.size - 2)  # the last one is empty
        a, end = self.starts[bucket], self.starts[bucket + 1]
        left = np.flatnonzero(a < end)
        b = end.copy()
        while left.size:  # halve what is still open
            middle = (a[left] + b[left]) // 2
            less = self.lower[middle] < low[left]
            a[left[less]] = middle[less] + 1
            b[left[~less]] = middle[~less]
            left = left[a[left] < b[left]]
        hit = (a < end) & (self.lower[np.minimum(a, self.size - 1)] == low)
        return np.where(hit, a, -1)


class Trie:
    """How often words follow contexts. A key has the word in its lower
    WORD_BITS bits and the context above them: the first level holds the
    contexts, the second the words after each."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        nodes, node = np.unique(keys >> WORD_BITS, return_inverse=True)
        levels = [pack_level(nodes), pack_level((node << WORD_BITS) + (keys & _WORD), counts)]
        with tempfile.TemporaryFile() as file:  # gone from the disk when the map is closed
            file.write(b"".join(levels))
            file.flush()
            self.map = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
        view = memoryview(self.map)
        self.contexts, self.words = Level(view[: len(levels[0])]), Level(view[len(levels[0]) :])

    def counts(self, keys: np.ndarray) -> np.ndarray:
        """The count of each key, 0 for those that are not in the trie."""
        out = np.zeros(keys.size, np.int64)
        node = self.contexts.find(keys >> WORD_BITS)
        known = np.flatnonzero(node >= 0)
        place = self.words.find((node[known] << WORD_BITS) + (keys[known] & _WORD))
        out[known[place >= 0]] = self.words.values[0][place[place >= 0]]
        return out
