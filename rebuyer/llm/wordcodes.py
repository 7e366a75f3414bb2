"""Token ids of whole texts in vocabularies that encode words apart.

A task encodes a word once, however often it occurs, and copies its ids to the
places where it stands. :class:`WordCoder` is for vocabularies of the
``tokenizers`` library in which case does not count, white space has no tokens
and runs of letters, single digits and runs of other characters are encoded on
their own.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from rebuyer.llm.words import LOWER, SPACE, Words, text_bytes

#: Kinds of bytes: 0 white space, 1 letters, 2 digits, 3 other printable ones.
#: Kind 4 is what may belong together with a neighbour of another kind: the
#: apostrophe, control characters and all that is not ASCII.
KINDS = np.full(256, 4, np.uint8)
KINDS[33:127] = 3
KINDS[48:58] = 2
KINDS[97:123] = 1
KINDS[ord("'")] = 4
KINDS[SPACE] = 0
APART = np.ones((5, 5), bool)
np.fill_diagonal(APART, False)
APART[4, 1:] = APART[1:, 4] = False
#: Ids of remembered words after which a table begins anew.
REMEMBERED = 1 << 22


class WordTable:
    """The ids of the words that a task has met."""

    def __init__(self) -> None:
        self.hashes, self.first, self.size = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def encode(self, w: Words, learn: Callable[[list[str]], tuple[np.ndarray, np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in one array, and where those of each text
        begin (one entry more than there are texts). ``learn`` returns ids of
        new words in one array, and where each word's begin and their number."""
        if self.ids.size > REMEMBERED:
            self.__init__()
        distinct, at, which = np.unique(w.hashes, return_index=True, return_inverse=True)
        new = ~np.isin(distinct, self.hashes, assume_unique=True)
        data = w.data.tobytes()
        ids, first, size = learn([data[a:b].decode() for a, b in zip(w.start[at[new]].tolist(), w.end[at[new]].tolist())])
        place = np.searchsorted(self.hashes, distinct[new])
        self.first = np.insert(self.first, place, first + self.ids.size)
        self.size, self.hashes = np.insert(self.size, place, size), np.insert(self.hashes, place, distinct[new])
        self.ids = np.r_[self.ids, ids]
        known = np.searchsorted(self.hashes, distinct)[which]
        size = self.size[known]
        ends = np.cumsum(size)
        return self.ids[np.repeat(self.first[known] - ends + size, size) + np.arange(size.sum())], np.r_[0, ends][w.row]


def replace_texts(ids: np.ndarray, edges: np.ndarray, other: dict[int, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """``ids`` and ``edges`` with those of the texts in ``other`` put in."""
    if not other:
        return ids, edges
    parts = np.split(ids, edges[1:-1])
    for i, found in other.items():
        parts[i] = found
    return np.concatenate(parts), np.cumsum([0, *map(len, parts)])


def binary_ids(ids: np.ndarray, edges: np.ndarray) -> pa.Array:
    """Each text's ids as little-endian unsigned 32-bit integers."""
    edges = pa.py_buffer((4 * edges).astype(np.int64))
    return pa.Array.from_buffers(pa.large_binary(), edges.size // 8 - 1, [None, edges, pa.py_buffer(ids.astype("<u4"))]).cast(pa.binary())


def separate_words(texts: pa.Array) -> Words:
    """The texts, A-Z as a-z, cut wherever the vocabulary surely cuts them."""
    data, offsets = text_bytes(texts)
    data = LOWER[data]
    kind = np.zeros(data.size + 2, np.uint8)
    kind[1:-1] = KINDS[data]
    cut = APART[kind[1:], kind[:-1]]
    cut[offsets] = True
    start = np.flatnonzero(cut[:-1] & (kind[1:-1] > 0))
    end = np.flatnonzero(cut[1:] & (kind[1:-1] > 0)) + 1
    return Words(data, offsets, start, end, np.searchsorted(start, offsets))


class WordCoder:
    """Encodes texts with a vocabulary file, whose text is ``spec``."""

    def __init__(self, spec: str):
        self.whole = Tokenizer.from_str(spec)
        self.whole.no_truncation()
        self.whole.no_padding()
        self.special = [t.content for t in self.whole.get_added_tokens_decoder().values()]
        # what remains to be done for runs of letters, without the search for their ends
        self.letters = Tokenizer(self.whole.model)
        self.letters.normalizer = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])
        split = [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
        self.letters.pre_tokenizer = pre_tokenizers.Sequence(split)
        vocabulary = self.whole.get_vocab(with_added_tokens=False)
        self.last = np.zeros(max(vocabulary.values()) + 1, bool)
        self.last[[i for t, i in vocabulary.items() if t.endswith(self.whole.model.end_of_word_suffix)]] = True
        self.table = WordTable()

    def _learn(self, found: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        # Latin, Greek and Cyrillic letters stay letters in lower case
        plain = [w.isalpha() and max(w) < "\u0530" for w in map(str.lower, found)]
        runs = [w for w, p in zip(found, plain) if p]
        runs = self.letters.encode_batch_fast([" ".join(runs[i : i + 64]) for i in range(0, len(runs), 64)], add_special_tokens=False)
        runs = np.array([i for e in runs for i in e.ids], np.uint32)
        other = self.whole.encode_batch_fast([w for w, p in zip(found, plain) if not p], add_special_tokens=False)
        other = [e.ids for e in other]
        # the ids of the runs come first, then the others
        order = np.argsort(~np.array(plain, bool), kind="stable")
        sizes = np.r_[np.diff(np.flatnonzero(self.last[runs]), prepend=-1), np.array([*map(len, other)], np.int64)]
        first, size = np.empty((2, len(found)), np.int64)
        first[order], size[order] = np.cumsum(sizes) - sizes, sizes
        return np.r_[runs, np.array([i for ids in other for i in ids], np.uint32)], first, size

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and where each text's begin (one
        entry more than there are texts). A null text has none."""
        marked = [pc.fill_null(pc.match_substring(texts, s), False).to_numpy(zero_copy_only=False) for s in self.special]
        marked = np.flatnonzero(np.any(marked, 0)) if marked else np.zeros(0, int)
        ids, edges = self.table.encode(separate_words(texts), self._learn)
        # strings of special tokens are matched in the text as it is
        other = {i: self.whole.encode(texts[i].as_py(), add_special_tokens=False).ids for i in marked.tolist()}
        return replace_texts(ids, edges, {i: np.array(x, np.uint32) for i, x in other.items()})
