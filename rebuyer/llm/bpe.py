"""Byte-level BPE encoding and decoding of whole texts.

The last token of a word's prefix decides how the prefix is encoded: it is
the one token that ends there and may follow the last token of what precedes
it. Distinct words are therefore taken in depth-first order of their trie,
where each shared prefix is encoded once, instead of merging pairs anew in
every word. A trie of the vocabulary, whose suffix links are followed on the
way, names the tokens that end at each place. Each task encodes the texts that
it reads; nothing is shuffled.
"""

from __future__ import annotations

import json
import math
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rebuyer.llm.wordcodes import APART, KINDS, WordTable, binary_ids, replace_texts
from rebuyer.llm.words import Words, slices, text_bytes

PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: White space that is not ASCII, or that not everyone counts as such.
WIDE_SPACE = "[\x1c-\x1f\u0085\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
#: Pairs of tokens of which a task remembers whether they may be neighbours.
REMEMBERED = 400_000


def separate_pieces(texts: pa.Array) -> Words:
    """The texts cut wherever :data:`PIECES` surely cuts them. A space goes with
    what follows it; of more white space, the last character stands alone."""
    data, offsets = text_bytes(texts)
    kind = np.zeros(data.size + 2, np.uint8)
    kind[1:-1] = np.where(data - 65 < 26, 1, KINDS[data])
    here, before, after = kind[1:-1] > 0, kind[:-2] > 0, kind[2:] > 0
    ends = np.zeros(data.size + 1, bool)
    ends[offsets] = True
    space = np.r_[False, data[:-1] == 32][: data.size]
    cut = np.where(here, np.where(before, APART[kind[1:-1], kind[:-2]], ~space), before | (after & ~ends[1:])) | ends[:-1]
    start = np.flatnonzero(cut)
    return Words(data, offsets, start, np.r_[start[1:], data.size][: start.size], np.searchsorted(start, offsets))


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary
    file: itself if it is printable, else the next one from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class Encoder:
    """Encodes with a vocabulary file of the ``tokenizers`` library (JSON,
    byte-level BPE). ``spec`` is the text of that file."""

    def __init__(self, spec: str):
        model = json.loads(spec)
        letters = byte_letters()
        self.ids = {bytes(letters[c] for c in t): i for t, i in model["model"]["vocab"].items() if all(c in letters for c in t)}
        self.special = {t["content"]: t["id"] for t in model["added_tokens"]}
        for text in self.special:
            self.ids.pop(text.encode(), None)
        self.bytes = {i: t for t, i in self.ids.items()} | {i: t.encode() for t, i in self.special.items()}
        self.packed = {i: int(i).to_bytes(4, "little") for i in self.bytes}
        self.rank, parts = {}, {}
        for n, merge in enumerate(model["model"]["merges"]):
            a, b = (bytes(letters[c] for c in t) for t in (merge.split(" ") if isinstance(merge, str) else merge))
            self.rank[self.ids[a], self.ids[b]] = n
            parts.setdefault(self.ids[a + b], (self.ids[a], self.ids[b], n))
        self.left = {i: self._edge(i, parts, 0) for i in self.ids.values()}
        self.right = {i: self._edge(i, parts, 1) for i in self.ids.values()}
        self._link()
        self.split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.forget()

    def forget(self) -> None:
        """Drop what was remembered of the texts so far."""
        self.adjacent: dict[int, bool] = {}
        self.table = WordTable()

    def _link(self) -> None:
        """The trie of the vocabulary: ``steps`` leads from node << 8 | byte to
        the next node, ``links`` from a node to that of its longest proper
        suffix, and ``ends`` has the (length, id) of all tokens that a node
        ends with, the longest first."""
        self.steps, depth, own = {}, [0], {}
        for token, number in self.ids.items():
            node = 0
            for byte in token:
                if (node << 8 | byte) not in self.steps:
                    self.steps[node << 8 | byte] = len(depth)
                    depth.append(depth[node] + 1)
                node = self.steps[node << 8 | byte]
            own[node] = (len(token), number)
        self.links, self.ends = [0] * len(depth), [()] * len(depth)
        for key, node in sorted(self.steps.items(), key=lambda x: depth[x[1]]):
            above, byte = key >> 8, key & 255
            while above:
                above = self.links[above]
                if (above << 8 | byte) in self.steps:
                    self.links[node] = self.steps[above << 8 | byte]
                    break
            shorter = self.ends[self.links[node]]
            self.ends[node] = (own[node], *shorter) if node in own else shorter

    @staticmethod
    def _edge(token: int, parts: dict, side: int) -> list[tuple[int, float]]:
        """The tokens that stand at one edge of ``token`` while it is merged,
        each with the rank of the merge that ends it."""
        edge = [(token, math.inf)]
        while token in parts:
            *both, rank = parts[token]
            token = both[side]
            edge.append((token, rank))
        return edge

    def may_follow(self, a: int, b: int) -> bool:
        """Whether tokens ``a`` and ``b`` stay apart when their joined bytes
        are merged: no merge across the border comes before both are whole."""
        known = self.adjacent[a << 20 | b] = not any(
            (rank := self.rank.get((x, y))) is not None and rank < x_ends and rank <= y_ends
            for x, x_ends in self.right[a]
            for y, y_ends in self.left[b]
        )
        return known

    def encode_words(self, distinct: set[str]) -> dict[str, bytes]:
        """Token ids, packed as little-endian 32-bit integers, of each word.
        In sorted order the words are a depth-first walk of their trie;
        ``last`` holds the last token of each prefix on the current path, and
        ``nodes`` where the vocabulary's trie stands after it."""
        steps, links, ends, packed, may_follow, adjacent = self.steps, self.links, self.ends, self.packed, self.may_follow, self.adjacent
        out, before, last, nodes = {}, b"", [(0, -1)], [0]
        for text in sorted(distinct):
            word = text.encode()
            shared, most = 0, min(len(word), len(before))
            while shared < most and word[shared] == before[shared]:
                shared += 1
            del last[shared + 1 :], nodes[shared + 1 :]
            node, end = nodes[-1], shared
            for byte in word[shared:]:
                end += 1
                while (to := steps.get(node << 8 | byte)) is None:
                    node = links[node]
                node = to
                nodes.append(node)
                for found in ends[node]:
                    size, token = found
                    if size == end:
                        break
                    left = last[end - size][1]
                    fits = adjacent.get(left << 20 | token)
                    if may_follow(left, token) if fits is None else fits:
                        break
                last.append(found)
            code = []
            while end:
                size, token = last[end]
                code.append(packed[token])
                end -= size
            out[text] = b"".join(code[::-1])
            before = word
        return out

    def _learn(self, found: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        if len(self.adjacent) > REMEMBERED:
            self.adjacent.clear()
        mixed = {c: PIECES.findall(c) for c in found if not (c.isalpha() or c[0] == " " and c[1:].isalpha())}
        words = self.encode_words({c for c in found if c not in mixed}.union(*mixed.values()))
        codes = [words[c] if c in words else b"".join([words[p] for p in mixed[c]]) for c in found]
        size = np.array([*map(len, codes)], np.int64) // 4
        return np.frombuffer(b"".join(codes), "<u4"), np.cumsum(size) - size, size

    def _encode_parts(self, text: str) -> np.ndarray:
        """The ids of a text in which strings of special tokens become those
        tokens."""
        parts = [[p] if p in self.special else PIECES.findall(p) for p in (self.split.split(text) if self.split else [text])]
        words = self.encode_words({p for part in parts for p in part if p not in self.special})
        return np.frombuffer(b"".join([words[p] if p in words else self.packed[self.special[p]] for part in parts for p in part]), "<u4")

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and where each text's begin (one
        entry more than there are texts). A null text has none."""
        marks = "|".join([WIDE_SPACE, *(regex.escape(t) for t in self.special)])
        marked = pc.fill_null(pc.match_substring_regex(texts, marks), False).to_numpy(zero_copy_only=False)
        ids, edges = self.table.encode(separate_pieces(texts), self._learn)
        return replace_texts(ids, edges, {i: self._encode_parts(texts[i].as_py()) for i in np.flatnonzero(marked).tolist()})

    def decode(self, ids: np.ndarray) -> str:
        """The text of a sequence of token ids; bytes that are no UTF-8
        become the replacement character."""
        return b"".join(map(self.bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")


_ENCODERS: dict[int, Encoder] = {}


def _encoder(spec: str) -> Encoder:
    """The worker's encoder, which its next task can use again."""
    key = hash(spec)
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = Encoder(spec)
    return _ENCODERS[key]


def read_spec(spark: SparkSession, path: str) -> str:
    """A vocabulary file, read once on the driver; it has a fixed size of a
    few MB and reaches the tasks as a broadcast variable."""
    if "://" in path:
        return spark.read.text(path, wholetext=True).first()[0]
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode_texts(docs: DataFrame, vocabulary: str, text: str = "text", ids: str = "token_ids", decoded: str | None = "decoded") -> DataFrame:
    """``docs`` with the token ids of every whole text (binary, little-endian
    unsigned 32-bit integers) in column ``ids`` and the text decoded from
    them in column ``decoded``; None leaves that column out. ``vocabulary`` is
    the path of the file.

    A null text counts as empty: no ids, empty decoded text. Repeated rows are
    encoded each. Columns of these names that ``docs`` already has are
    replaced."""
    spec = docs.sparkSession.sparkContext.broadcast(read_spec(docs.sparkSession, vocabulary))
    docs = docs.drop(ids, *([decoded] if decoded else []))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _encoder(spec.value)
        try:
            for batch in batches:
                for part in slices(batch, text):
                    codes, edges = coder.encode(part.column(text))
                    columns = [*part.columns, binary_ids(codes, edges)]
                    if decoded:
                        columns.append(pa.array([coder.decode(x) for x in np.split(codes, edges[1:-1])], pa.string()))
                    yield pa.RecordBatch.from_arrays(columns, names=schema.names)
        finally:
            coder.forget()

    schema = docs.withColumns({ids: F.lit(b"")} | ({decoded: F.lit("")} if decoded else {})).schema
    return docs.mapInArrow(encode, schema)


def token_digests(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every
    document, to compare two encodings without storing them."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return encode_texts(docs, path).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
