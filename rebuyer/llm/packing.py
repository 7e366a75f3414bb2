"""Packing of documents into training sequences by lexical retrieval.

Whole windows of long documents are sequences of their own. What is left of
each document shares a sequence with its neighbours: the documents are dealt to
tasks so that similar ones meet, and each task keeps an inverted index of the
documents it holds. For a document that begins a sequence, the index returns
the unused ones of highest BM25 score, which fill the window in this order. The
last one is cut where the window ends, and its rest begins the next sequence.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rebuyer.llm.bpe import read_spec
from rebuyer.llm.wordcodes import WordCoder, binary_ids
from rebuyer.llm.words import slices
from rebuyer.session import work_dir

#: Documents in one inverted index.
INDEXED = 4096
#: Terms of a document that look for its neighbours, those of highest weight.
ASKED = 32
#: BM25's saturation of repeated terms and its correction for length.
K1, B = 1.2, 0.75

_PIECES = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


class Index:
    """An inverted index of documents, given as arrays of token ids; ``rarity``
    has the inverse document frequency of each id."""

    def __init__(self, docs: list[np.ndarray], rarity: np.ndarray):
        size = np.array([d.size for d in docs])
        cell = np.concatenate(docs).astype(np.int64) * len(docs) + np.repeat(np.arange(len(docs)), size)
        cell, times = np.unique(cell, return_counts=True)
        term, self.doc = np.divmod(cell, len(docs))
        self.weight = rarity[term] * times * (K1 + 1) / (times + K1 * (1 - B + B * (size / size.mean())[self.doc]))
        self.row = np.searchsorted(term, np.arange(rarity.size + 1))
        by_doc = np.lexsort((-self.weight, self.doc))
        self.terms, self.first = term[by_doc], np.searchsorted(self.doc[by_doc], np.arange(len(docs) + 1))

    def scores(self, doc: int) -> np.ndarray:
        """BM25 score of every document for the strongest terms of ``doc``."""
        found = np.zeros(self.first.size - 1)
        for term in self.terms[self.first[doc] : min(self.first[doc] + ASKED, self.first[doc + 1])].tolist():
            a, b = self.row[term], self.row[term + 1]
            found[self.doc[a:b]] += self.weight[a:b]
        return found


def fill_windows(docs: list[np.ndarray], rarity: np.ndarray, window: int) -> Iterator[list[tuple[int, int, int]]]:
    """Fill windows with the documents until all are used; only the last may be
    shorter. A window is a list of (document, start, end)."""
    index, size = Index(docs, rarity), np.array([d.size for d in docs])
    free, seed, start = np.ones(size.size, bool), 0, 0
    while seed < size.size:
        free[seed] = False
        held, room = [(seed, start, int(size[seed]))], window - int(size[seed]) + start
        rest = None
        if room:
            score = np.where(free, index.scores(seed), -1)
            for most in (64, size.size):  # the best few nearly always fill it
                most = min(most, size.size)
                best = np.argpartition(-score, most - 1)[:most]
                best = best[np.lexsort((best, -score[best]))]
                best = best[free[best]]
                ends = np.cumsum(size[best])
                if ends.size and ends[-1] >= room:
                    break
            n = int(np.searchsorted(ends, room, "right"))
            held += [(int(d), 0, int(size[d])) for d in best[:n]]
            free[best[:n]] = False
            room -= int(ends[n - 1]) if n else 0
            if room and n < best.size:
                rest = int(best[n]), room
                held.append((rest[0], 0, room))
                free[rest[0]] = False
        yield held
        if rest:
            seed, start = rest
        else:
            left = np.flatnonzero(free)
            seed, start = (int(left[0]) if left.size else size.size), 0


def _encoded(docs: DataFrame, vocabulary: str, window: int, end: int, folder: str) -> tuple[DataFrame, DataFrame]:
    """The documents as pieces of token ids: whole windows, and the rest of each
    document with a ``place`` that brings similar ones together."""
    spec = docs.sparkSession.sparkContext.broadcast(read_spec(docs.sparkSession, vocabulary))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the tasks use all cores already
        coder, task, made = WordCoder(spec.value), TaskContext.get().partitionId(), 0
        order = np.random.default_rng(5).permuted(np.tile(np.arange(1 << 16, dtype=np.uint16), (2, 1)), axis=1)
        for batch in batches:
            for part in slices(batch, "text"):
                ids, edges = coder.encode(part.column("text"))
                total = np.diff(edges) + 1
                ids = np.insert(ids, edges[1:], end).astype("<u4")
                first = np.cumsum(total) - total
                count = -(-total // window)
                row = np.repeat(np.arange(total.size), count)
                start = window * (np.arange(row.size) - np.repeat(np.cumsum(count) - count, count))
                length = np.minimum(total[row] - start, window)
                low = order[:, ids & 0xFFFF]
                # the least of a document's ids in two random orders: equal for similar ones
                least = np.minimum.reduceat(low, first[row] + start, axis=1).astype(np.int64)
                codes = binary_ids(ids, np.r_[0, np.cumsum(length)])
                sequence = 2 * ((task << 32) + made + np.arange(row.size))
                made += row.size
                columns = [part.column("doc_id").take(pa.array(row)), *map(pa.array, (start, length)), codes, *map(pa.array, (total[row], sequence, 0 * start, (least[0] << 16) + least[1], length == window))]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset", "place", "full"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    pieces = docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, {_PIECES}, place long, full boolean")
    pieces.write.option("compression", "zstd").partitionBy("full").parquet(f"{folder}/pieces")
    pieces = docs.sparkSession.read.schema(pieces.schema).parquet(f"{folder}/pieces")
    return pieces.where("full").drop("place", "full"), pieces.where("NOT full").drop("full")


def _rarity(rests: DataFrame) -> np.ndarray:
    """Inverse document frequency of every token id over all ``rests``. One row
    for each id of the vocabulary reaches the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, docs = np.zeros(0, np.int64), 0
        for batch in batches:
            for codes in batch.column("ids"):
                found = np.unique(np.frombuffer(codes.as_buffer(), "<u4"))
                if found[-1] >= held.size:
                    held = np.r_[held, np.zeros(int(found[-1]) + 1 - held.size, np.int64)]
                held[found] += 1
            docs += batch.num_rows
        terms = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(np.r_[-1, terms]), pa.array(np.r_[docs, held[terms]])], names=["term", "n"])

    rows = rests.select("ids").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    terms, n = (rows[c].to_numpy() for c in ("term", "n"))
    found = np.zeros(int(terms.max(initial=0)) + 1)
    total = n[terms < 0].sum()
    found[terms[terms >= 0]] = n[terms >= 0]
    return np.log1p((total - found + 0.5) / (found + 0.5))


def pack_documents(docs: DataFrame, vocabulary: str, window: int = 2048, end: int = 1, folder: str | None = None) -> DataFrame:
    """The documents (``doc_id``, ``text``; other columns are ignored) as pieces
    of training sequences of ``window`` tokens, a power of two.

    A document is the token ids of its whole text, without special tokens
    added, and then the id ``end``; a null or empty text is that id alone. One
    row per piece: ``doc_id``; ``start``, the document's ids before it;
    ``length``; ``ids`` (binary, little-endian unsigned 32-bit integers);
    ``doc_tokens``, the length of the document; ``sequence_id`` and ``offset``,
    its place. Every id lies in one piece. What a task has left at its end makes
    sequences whose lengths are smaller powers of two, so none needs padding.
    Repeated rows are packed as often as they occur; no documents, no pieces.

    ``vocabulary`` is the path of a file that :mod:`rebuyer.llm.wordcodes` can
    use."""
    folder = folder or work_dir(docs.sparkSession, "packing")
    whole, rests = _encoded(docs, vocabulary, window, end, folder)
    rarity = docs.sparkSession.sparkContext.broadcast(_rarity(rests))
    kept = ("doc_id", "start", "ids", "doc_tokens")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, made, held, left = TaskContext.get().partitionId(), 0, [], []

        def rows(windows: list[list[tuple]]) -> pa.RecordBatch:
            """Pieces are (document's row, its ids, start, end)."""
            nonlocal made
            out = []
            for pieces in windows:
                offset = 0
                for doc, ids, a, b in pieces:
                    out.append((doc[0], doc[1] + a, b - a, ids[a:b].tobytes(), doc[2], 2 * ((task << 32) + made) + 1, offset))
                    offset += b - a
                made += 1
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), fields)], schema=fields)

        def packed() -> Iterator[pa.RecordBatch]:
            """Pack what is held; the last window, if it isn't full, is left."""
            nonlocal left
            table = pa.Table.from_batches(held)
            docs = list(zip(*(table[c].to_pylist() for c in ("doc_id", "start", "doc_tokens"))))
            ids = [np.frombuffer(c, "<u4") for c in table["ids"].to_pylist()]
            if left:  # they stand first, so that they are used first
                docs, ids = [*((d[0], d[1] + a, d[2]) for d, _, a, _ in left), *docs], [*(i[a:b] for _, i, a, b in left), *ids]
            done = []
            for pieces in fill_windows(ids, rarity.value, window):
                done.append([(docs[d], ids[d], a, b) for d, a, b in pieces])
            left = done.pop() if sum(b - a for *_, a, b in done[-1]) < window else []
            for i in range(0, len(done), 512):
                yield rows(done[i : i + 512])

        fields = None
        for batch in batches:
            fields = pa.schema([("doc_id", batch.schema.field("doc_id").type), *((n, pa.binary() if n == "ids" else pa.int64()) for n in ("start", "length", "ids", "doc_tokens", "sequence_id", "offset"))])
            for i in range(0, batch.num_rows, INDEXED):
                held.append(batch.slice(i, INDEXED))
                if sum(b.num_rows for b in held) >= INDEXED:
                    yield from packed()
                    held = []
        if held:
            yield from packed()
        windows, total = [], sum(b - a for *_, a, b in left)
        while total:
            room, pieces = 1 << (total.bit_length() - 1), []
            total -= room
            while room:
                doc, ids, a, b = left.pop(0)
                cut = min(b, a + room)
                pieces.append((doc, ids, a, cut))
                room -= cut - a
                if cut < b:
                    left.insert(0, (doc, ids, cut, b))
            windows.append(pieces)
        if windows:
            yield rows(windows)

    near = rests.repartitionByRange("place", "doc_id", "start").sortWithinPartitions("place", "doc_id", "start").select(*kept)
    return whole.unionByName(near.mapInArrow(pack, whole.schema))


def packed_documents(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Where each piece of each document stands, with a checksum of its ids."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), path)
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")
