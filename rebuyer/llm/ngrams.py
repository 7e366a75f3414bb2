"""Language-model scores of whole texts, learned from a corpus.

A word's probability comes from how often it was seen after the two words, the
one word and no word before it. Every n-gram counts, however rare, and nothing
but two totals passes through the driver: blocks of texts send their n-grams to
parts, each part builds a compact trie of the counts that fall to it, and the
blocks get back the counts they asked for. An n-gram's part follows from its
last word too, so the words after a frequent one are spread over all parts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rebuyer.llm.trie import WORD_BITS, Trie
from rebuyer.llm.words import mix, slices, words
from rebuyer.session import work_dir
from rebuyer.sources.staging import stage

#: What a shorter context says weighs as much as this many words seen after one
#: word, and after two.
PRIOR = 2000, 5
#: Least number of parts, the tokens for each if there are more, and the most
#: parts, which then get larger; powers of 2.
PARTS, PART_TOKENS, MOST_PARTS = 256, 1 << 21, 1 << 15
#: Bytes of text in a block. The larger, the more n-grams are asked for once only.
BLOCK = 8 << 20
#: Stands for the end of a text, which counts as a token.
END = np.uint64(0x5E_ED_0F_E2_D0_07_E4_75)
_ODD = np.uint64(0x9E3779B97F4A7C15)


def text_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens, A-Z in lower case, and where each text starts."""
    w = words(texts, lower=True)
    return np.insert(w.hashes, w.row[1:], END), w.row + np.arange(w.row.size)


def _counted(batches: Iterator[pa.RecordBatch], text: str, find, name: str) -> Iterator[pa.RecordBatch]:
    """Distinct values that ``find`` gives for the texts, with their counts.
    They are added up within the task while they are few."""
    values, counts = np.zeros((2, 0), np.int64)

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(values), pa.array(counts)], names=[name, "n"])

    pending, size = [], 0
    for rows in (part for b in batches for part in slices(b, text)):
        pending.append(np.unique(find(rows.column(text)), return_counts=True))
        size += pending[-1][0].size
        if size > 2_000_000:
            values, counts = _merged(pending)
            pending, size = [(values, counts)], values.size
            if size > 1_000_000:
                yield batch()
                pending, size = [], 0
    if pending:
        values, counts = _merged(pending)
        yield batch()


def _merged(pending: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    every, n = (np.concatenate(x) for x in zip(*pending, strict=True))
    order = np.argsort(every, kind="stable")
    every, n = every[order], n[order]
    first = np.flatnonzero(np.r_[True, every[1:] != every[:-1]]) if every.size else np.zeros(0, np.int64)
    return every[first], np.add.reduceat(n, first) if first.size else n


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """``word`` (its hash) and ``n``, its count over all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _counted(batches, text, lambda t: text_tokens(t)[0].view(np.int64), "word")

    return docs.select(text).mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


class Ngrams:
    """The n-grams of one to three tokens that end at each token of some texts.
    ``keys`` are the distinct ones in order: the part in the upper 16 bits, then
    what tells them apart within the part. That is 47 bits for a single word and
    20 each for the context and the last word of a longer n-gram. As parts do
    not grow with the corpus, two n-grams are hardly ever taken for one."""

    def __init__(self, texts: pa.Array, parts: int):
        pieces = [text_tokens(part["text"]) for part in slices(pa.record_batch({"text": texts}), "text")]
        one = np.concatenate([tokens for tokens, _ in pieces])
        self.row = np.r_[0, np.cumsum(np.concatenate([np.diff(row) for _, row in pieces]))]
        place = np.arange(one.size) - np.repeat(self.row[:-1], np.diff(self.row))
        two = mix(np.r_[np.uint64(0), one[:-1]] * _ODD + one)
        three = mix(np.r_[np.uint64(0), two[:-1]] * _ODD + one)
        #: Tokens with one and with two more before them in their text.
        self.after = [np.flatnonzero(place >= n) for n in (1, 2)]
        keys = [self._key(one, (one >> np.uint64(17)) | np.uint64(1 << 47), parts)]
        for before, whole, at in zip((one, two), (two, three), self.after):
            context, last = before[at - 1] >> np.uint64(44), whole[at] >> np.uint64(44)
            keys.append(self._key(whole[at], (context << np.uint64(WORD_BITS)) | last, parts))
        self.keys, self._at = np.unique(np.concatenate(keys), return_inverse=True)
        self.edges = np.searchsorted(self.keys, np.arange(parts + 1) << 48)

    @staticmethod
    def _key(hashes: np.ndarray, within: np.ndarray, parts: int) -> np.ndarray:
        return (((hashes & np.uint64(parts - 1)) << np.uint64(48)) | within).view(np.int64)

    def sums(self, marked: np.ndarray) -> np.ndarray:
        """How often each of ``keys`` occurs in the texts that are marked."""
        token = np.repeat(marked, np.diff(self.row))
        every = np.concatenate([token, *[token[at] for at in self.after]])
        return np.bincount(self._at[every], minlength=self.keys.size)

    def log_probabilities(self, counts: np.ndarray, total: int, distinct: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each token: its count, and log10 of its probability without and
        with context, from the learned counts of ``keys``."""
        n = int(self.row[-1])
        one, two, three = np.split(counts[self._at], [n, n + self.after[0].size])
        alone = (one + 1) / (total + distinct + 1)
        likely, shorter = alone.copy(), one
        for prior, at, seen in zip(PRIOR, self.after, (two, three)):
            likely[at] = (seen + prior * likely[at]) / (shorter[at - 1] + prior)
            shorter = np.zeros(n, np.int64)
            shorter[at] = seen
        return one, np.log10(alone), np.log10(likely)


def text_blocks(docs: DataFrame, text: str) -> DataFrame:
    """``docs`` in blocks of some megabytes of text: ``block`` and ``rows``, a
    compressed Arrow stream."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 33
        for rows in (part for batch in batches for part in slices(batch, text, BLOCK)):
            out = pa.BufferOutputStream()
            with pa.ipc.new_stream(out, rows.schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3))) as writer:
                writer.write_batch(rows)
            yield pa.RecordBatch.from_pydict({"block": [block], "rows": pa.array([out.getvalue().to_pybytes()], pa.binary())})
            block += 1

    return docs.mapInArrow(pack, "block long, rows binary")


def _opened(rows: pa.Scalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(rows.as_buffer()).read_next_batch()


def _packed(numbers: np.ndarray) -> bytes:
    """64-bit numbers, compressed after all their first bytes, all second ones
    and so on: most bytes of counts and of steps between keys are 0."""
    return pa.compress(numbers.view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True)


def _unpacked(packed: pa.Scalar, n: int) -> np.ndarray:
    data = pa.decompress(packed.as_buffer(), 8 * n, "zstd")
    return np.frombuffer(data, np.uint8).reshape(8, n).T.copy().view(np.int64).ravel()


def ngram_counts(blocks: DataFrame, text: str, learn: str, parts: int) -> DataFrame:
    """The counts of every block's n-grams over all rows where ``learn`` holds:
    ``block``, ``part`` and ``counts``, in the order of :class:`Ngrams`."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, packed in zip(batch["block"].to_pylist(), batch["rows"]):
                rows = _opened(packed)
                grams = Ngrams(rows[text], parts)
                sums = grams.sums(rows[learn].to_numpy(zero_copy_only=False))
                sizes = np.diff(grams.edges)
                used = np.flatnonzero(sizes)
                spans = [slice(grams.edges[p], grams.edges[p + 1]) for p in used]
                columns = {
                    "block": pa.array([block] * used.size, pa.int64()),
                    "part": pa.array(used, pa.int32()),
                    "n": pa.array(sizes[used], pa.int32()),
                    "keys": pa.array([_packed(np.diff(grams.keys[s], prepend=p << 48)) for p, s in zip(used.tolist(), spans)], pa.binary()),
                    "sums": pa.array([_packed(sums[s]) for s in spans], pa.binary()),
                }
                yield pa.RecordBatch.from_pydict(columns)

    def answer(asked: pa.Table) -> pa.Table:
        sizes = asked["n"].to_pylist()
        keys = np.concatenate([np.cumsum(_unpacked(x, n)) for x, n in zip(asked["keys"], sizes)])
        sums = np.concatenate([_unpacked(x, n) for x, n in zip(asked["sums"], sizes)])
        every, at = np.unique(keys, return_inverse=True)
        learned = np.bincount(at, sums, every.size).astype(np.int64)
        trie = Trie(every[learned > 0], learned[learned > 0])
        counts = np.split(trie.counts(every)[at], np.cumsum(sizes)[:-1])
        return asked.select(["block", "part"]).append_column("counts", pa.array([_packed(n) for n in counts], pa.binary()))

    asked = blocks.mapInArrow(ask, "block long, part int, n int, keys binary, sums binary")
    return asked.groupBy("part").applyInArrow(answer, "block long, part int, counts binary")


def score_texts(docs: DataFrame, learn: Column, text: str = "text", folder: str | None = None) -> DataFrame:
    """``docs`` without the text, with ``n_tokens``, ``n_known`` (tokens seen in
    learning), ``train_tokens``, ``base_score`` (log10 probability by smoothed
    word counts) and ``score`` (the same with contexts of up to two words),
    learned from the rows where ``learn`` holds.

    Null and empty texts consist of their end. If nothing is learned, every
    token has probability 1. Columns of these names in ``docs`` are replaced."""
    folder = folder or work_dir(docs.sparkSession, "ngrams")
    made = ("n_tokens", "n_known", "train_tokens", "base_score", "score")
    docs = docs.drop(*made)
    total, distinct = count_words(docs.where(learn).select(text), text).agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    blocks = stage(text_blocks(docs.withColumn("_learn", F.coalesce(learn, F.lit(False))), text), folder, "blocks")
    parts = min(max(PARTS, 1 << (total // PART_TOKENS).bit_length()), MOST_PARTS)
    counts = ngram_counts(blocks, text, "_learn", parts)
    kept = [c for c in docs.columns if c != text]

    def score(block: pa.Table, answers: pa.Table) -> pa.Table:
        rows = _opened(block["rows"][0])
        grams = Ngrams(rows[text], parts)
        answers = answers.sort_by("part")
        sizes = np.diff(grams.edges)[answers["part"].to_numpy()].tolist()
        learned = np.concatenate([_unpacked(c, n) for c, n in zip(answers["counts"], sizes)])
        seen, alone, likely = grams.log_probabilities(learned, total, distinct)
        first = grams.row[:-1]
        columns = [
            pa.array(np.diff(grams.row)),
            pa.array(np.add.reduceat((seen > 0).astype(np.int64), first)),
            pa.array(np.full(first.size, total)),
            pa.array(np.add.reduceat(alone, first)),
            pa.array(np.add.reduceat(likely, first)),
        ]
        return pa.Table.from_arrays([*[rows[c] for c in kept], *columns], names=[*kept, *made])

    none = F.lit(0).cast("long")
    schema = docs.drop(text).withColumns(dict(zip(made, (none, none, none, F.lit(0.0), F.lit(0.0)), strict=True))).schema
    return blocks.groupBy("block").cogroup(counts.groupBy("block")).applyInArrow(score, schema)


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log10 probability of every document. One document in seven, drawn by
    its id, is held out from learning."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return score_texts(docs, ~held_out).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
