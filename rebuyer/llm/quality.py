"""Quality scores from word vectors by random indexing and a small network.

Every word has a fixed sparse random vector; a word's meaning is the sum of the
vectors of its neighbours over the whole corpus. A document is the pooled
vectors of its words, and a two-layer network tells good documents from bad.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rebuyer.llm.calibration import softmax, temperature
from rebuyer.llm.words import Words, slices, words

#: Words share a table of this many rows, so its size is fixed (2 MB).
ROWS, DIMENSIONS = 1 << 14, 32
REACH = 2
#: The table travels in so many parts.
PARTS = 64
#: About so many labelled documents are used to fit the network.
FIT_ROWS = 20_000
HIDDEN, PASSES = 64, 40

#: Runs of letters, of digits and of other signs are words of their own.
CLASSES = np.full(256, 3, np.uint8)
CLASSES[[9, 10, 11, 12, 13, 32]] = 0
CLASSES[[*range(65, 91), *range(97, 123), *range(128, 256)]] = 1
CLASSES[48:58] = 2


def _words(texts: pa.Array) -> tuple[Words, np.ndarray]:
    w = words(texts, lower=True, classes=CLASSES)
    return w, (w.hashes % np.uint64(ROWS)).astype(np.int64)


def neighbour_sums(w: Words, rows: np.ndarray) -> np.ndarray:
    """The summed random vectors of each word's neighbours, as a flat table."""
    out = np.zeros(ROWS * DIMENSIONS)
    # each random vector has two entries, 1 or -1
    for shift in (20, 40):
        place = ((w.hashes >> np.uint64(shift)) % np.uint64(DIMENSIONS)).astype(np.int64)
        sign = 1.0 - 2.0 * ((w.hashes >> np.uint64(shift + 10)) & np.uint64(1)).astype(float)
        for step in range(1, REACH + 1):
            near = np.flatnonzero(np.arange(rows.size) + step < np.repeat(w.row[1:], w.counts))
            for one, other in ((near, near + step), (near + step, near)):
                out += np.bincount(rows[one] * DIMENSIONS + place[other], sign[other], out.size)
    return out


def word_vectors(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Vectors of length one for the rows of the word table, from the words of
    all texts."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(ROWS * DIMENSIONS)
        for batch in batches:
            for rows in slices(batch, text):
                total += neighbour_sums(*_words(rows.column(text)))
        parts = [x.tobytes() for x in total.astype(np.float32).reshape(PARTS, -1)]
        yield pa.RecordBatch.from_arrays([pa.array(range(PARTS), pa.int32()), pa.array(parts, pa.binary())], names=["part", "sums"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, sums in zip(batch.column("part").to_pylist(), batch.column("sums").to_pylist(), strict=True):
                total[part] = total.get(part, 0.0) + np.frombuffer(sums, np.float32).astype(float)
        yield pa.RecordBatch.from_arrays(
            [pa.array(total.keys(), pa.int32()), pa.array([x.tobytes() for x in total.values()], pa.binary())], names=["part", "sums"]
        )

    kind = "part int, sums binary"
    table = np.zeros((PARTS, ROWS * DIMENSIONS // PARTS))
    # one running sum per part and task: what a task holds does not grow
    for part, sums in docs.select(text).mapInArrow(gather, kind).repartition("part").mapInArrow(add, kind).collect():
        table[part] = np.frombuffer(sums)
    table = table.reshape(ROWS, DIMENSIONS)
    return (table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def pooled(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Per text: mean and spread of its words' vectors and their agreement with
    the next word's. Zero for texts without words."""
    w, rows = _words(texts)
    out = np.zeros((len(texts), 3 * DIMENSIONS), np.float32)
    full = np.flatnonzero(w.counts)
    if full.size:
        v = vectors[rows]
        following = np.r_[v[1:], v[:1]]
        first, n = w.row[:-1][full], w.counts[full][:, None]
        following[first + n[:, 0] - 1] = 0
        mean = np.add.reduceat(v, first) / n
        spread = np.sqrt(np.maximum(np.add.reduceat(v * v, first) / n - mean * mean, 0))
        out[full] = np.hstack([mean, spread, np.add.reduceat(v * following, first) / n])
    return out


class Network:
    """Two layers with weights for standardised inputs, fitted by Adam."""

    def __init__(self, x: np.ndarray, y: np.ndarray, seed: int = 5):
        rng = np.random.default_rng(seed)
        self.mean, self.scale = x.mean(0), x.std(0) + 1e-6
        order = rng.permutation(len(y))
        held, order = order[: len(y) // 5], order[len(y) // 5 :]
        self.w = [rng.normal(0, np.sqrt(2 / x.shape[1]), (x.shape[1], HIDDEN)), np.zeros(HIDDEN), np.zeros((HIDDEN, 2)), np.zeros(2)]
        moments = [(np.zeros_like(w), np.zeros_like(w)) for w in self.w]
        z, turn, self.heat = (x - self.mean) / self.scale, 0, 1.0
        for _ in range(PASSES):
            rng.shuffle(order)
            for at in range(0, len(order), 256):
                turn += 1
                for w, g, (m, s) in zip(self.w, self._slopes(z[order[at : at + 256]], y[order[at : at + 256]]), moments, strict=True):
                    m += 0.1 * (g - m)
                    s += 0.001 * (g * g - s)
                    w -= 0.002 * (m / (1 - 0.9**turn)) / (np.sqrt(s / (1 - 0.999**turn)) + 1e-8)
        self.heat = temperature(self.scores(x[held]), y[held])

    def _slopes(self, z: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
        a, b, c, d = self.w
        hidden = np.maximum(z @ a + b, 0)
        error = softmax(hidden @ c + d)
        error[np.arange(len(y)), y] -= 1
        error /= len(y)
        back = (error @ c.T) * (hidden > 0)
        return [z.T @ back + 1e-4 * a, back.sum(0), hidden.T @ error + 1e-4 * c, error.sum(0)]

    def scores(self, x: np.ndarray) -> np.ndarray:
        a, b, c, d = self.w
        return np.maximum((x - self.mean) / self.scale @ a + b, 0) @ c + d

    def probability(self, x: np.ndarray) -> np.ndarray:
        """The calibrated probability of label 1."""
        return softmax(self.scores(x) / self.heat)[:, 1]


def score_quality(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", label: str = "quality", fit_rows: int = FIT_ROWS) -> DataFrame:
    """``docs`` with ``score``, the probability that a whole text is labelled 1,
    learned from ``labels`` (``key`` and 0 or 1).

    Word vectors come from all texts; about ``fit_rows`` labelled ones fit the
    network. Null and empty texts are scored as texts without words. Null
    labels are passed over; without labels of both kinds all scores are the
    share of label 1, or 0.5. A column ``score`` in ``docs`` is replaced."""
    vectors = word_vectors(docs, text)
    labels = labels.where(F.col(label).isin(0, 1)).select(F.col(key), F.col(label).cast("int").alias("_label"))
    share = min(1.0, fit_rows / max(1, labels.count()))
    draw = F.pmod(F.xxhash64(F.lit("fit"), key), F.lit(1_000_000)) < int(share * 1_000_000)

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, text, 1 << 19):
                x = [v.tobytes() for v in pooled(rows.column(text), vectors)]
                yield pa.RecordBatch.from_arrays([rows.column("_label"), pa.array(x, pa.binary())], names=["label", "x"])

    fit = docs.select(key, text).join(labels.where(draw), key).select("_label", text).mapInArrow(pool, "label int, x binary").toPandas()
    y = fit.label.to_numpy(np.int64)
    x = np.frombuffer(b"".join(fit.x), np.float32).reshape(-1, 3 * DIMENSIONS)
    known = len(set(y)) == 2
    model = Network(x.astype(float), y) if known else None
    usual = float(y.mean()) if len(y) else 0.5

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, text, 1 << 19):
                p = model.probability(pooled(rows.column(text), vectors)) if known else np.full(rows.num_rows, usual)
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(p, pa.float64())], names=[*rows.schema.names, "score"])

    docs = docs.drop("score")
    return docs.mapInArrow(score, docs.withColumn("score", F.lit(0.0)).schema)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document and the verdict at 0.3. One document
    in five, drawn by its id, is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out)
    scored = score_quality(docs, labels)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
