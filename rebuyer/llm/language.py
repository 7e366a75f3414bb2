"""Language identification with a sparse linear model on character n-grams.

Texts become TF-IDF vectors of hashed runs of one to three characters. A
multinomial logistic regression is trained by follow-the-regularised-leader
with L1 and L2 penalties, which leaves most weights at zero, and its
probabilities are calibrated with a temperature.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rebuyer.llm.calibration import softmax, temperature
from rebuyer.llm.words import slices

FEATURES = 1 << 15
#: About so many labelled texts, shared equally by the languages, are used to
#: fit the weights, but of each language LANGUAGE_ROWS or all it has. Document
#: frequencies come from all texts.
FIT_ROWS, LANGUAGE_ROWS = 6000, 300
PASSES = 3
UNKNOWN = "und"

_MULTIPLY = (np.uint32(2654435761), np.uint32(2246822519), np.uint32(3266489917))


def ngram_counts(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per text: the features that occur, in order, and how often. Texts are
    lower-cased and framed by spaces; a null text counts as empty."""
    framed = [f" {t.lower()} " if t else "  " for t in texts.to_pylist()]
    chars = np.frombuffer("".join(framed).encode("utf-32-le", "replace"), np.uint32)
    codes, run = [], np.zeros(chars.size, np.uint32)
    for n, factor in enumerate(_MULTIPLY):
        run = run.copy()
        run[: chars.size - n] += (chars[n:] + np.uint32(n + 1)) * factor
        mixed = run ^ (run >> np.uint32(15))
        codes.append((mixed * np.uint32(2246822507) >> np.uint32(17)).astype(np.int64))
    start = 0
    for text in framed:
        end = start + len(text)
        count = np.bincount(np.concatenate([c[start : end - n] for n, c in enumerate(codes)]), minlength=FEATURES)
        held = np.flatnonzero(count)
        yield held, count[held]
        start = end


def weighted(held: np.ndarray, count: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """The TF-IDF vector's values at the features ``held``, of length one."""
    x = np.log1p(count) * idf[held]
    return x / max(float(np.sqrt(x @ x)), 1e-12)


class SparseSoftmax:
    """Multinomial logistic regression trained by FTRL-proximal."""

    def __init__(self, classes: int, features: int, rate: float = 0.5, l1: float = 0.02, l2: float = 0.01):
        self.rate, self.l1, self.l2 = rate, l1, l2
        self.z, self.n = np.zeros((2, features, classes))

    def weights(self, held: np.ndarray | slice) -> np.ndarray:
        z, n = self.z[held], self.n[held]
        return -np.sign(z) * np.maximum(np.abs(z) - self.l1, 0) / ((1 + np.sqrt(n)) / self.rate + self.l2)

    def learn(self, held: np.ndarray, x: np.ndarray, label: int) -> None:
        w = self.weights(held)
        error = softmax(x @ w)
        error[label] -= 1
        step = x[:, None] * error
        n = self.n[held]
        self.z[held] += step - (np.sqrt(n + step * step) - np.sqrt(n)) / self.rate * w
        self.n[held] = n + step * step


def document_frequencies(docs: DataFrame, text: str) -> tuple[int, np.ndarray]:
    """Number of texts, and how many hold each feature."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(FEATURES + 1, np.int64)
        for batch in batches:
            for rows in slices(batch, text):
                for held, _ in ngram_counts(rows.column(text)):
                    total[held] += 1
                    total[-1] += 1
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], names=["feature", "n"])

    total = np.zeros(FEATURES + 1, np.int64)
    for feature, n in docs.select(text).mapInArrow(count, "feature long, n long").groupBy("feature").agg(F.sum("n")).collect():
        total[feature] = n
    return int(total[-1]), total[:-1]


def predict_languages(
    docs: DataFrame, learn: Column, text: str = "text", label: str = "lang", sample_by: str = "doc_id", fit_rows: int = FIT_ROWS
) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the language of each whole
    text and its probability, learned from the rows where ``learn`` holds and
    the label is not null. Every label of these rows can be predicted, however
    rare it is; the probability is that among languages of equal frequency.

    Texts that are null or have no letter get ``und`` with score 0, and so do
    all texts if there is nothing to learn from. Columns of these names in
    ``docs`` are replaced."""
    labelled = docs.where(learn & F.col(label).isNotNull() & F.col(text).rlike(r"\p{L}")).select(sample_by, text, label)
    total, held_by = document_frequencies(labelled, text)
    idf = np.log((1 + total) / (1 + held_by)) + 1
    counts = {name: n for name, n in labelled.groupBy(label).count().collect()}
    classes = sorted(counts)
    most = max(LANGUAGE_ROWS, fit_rows // max(1, len(classes)))
    shares = docs.sparkSession.createDataFrame([(name, min(1.0, most / n)) for name, n in counts.items()], "_label string, _share double")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, text):
                found = [(h.astype(np.uint16).tobytes(), weighted(h, n, idf).astype(np.float32).tobytes()) for h, n in ngram_counts(rows.column(text))]
                yield pa.RecordBatch.from_arrays(
                    [rows.column(label), pa.array([h for h, _ in found], pa.binary()), pa.array([x for _, x in found], pa.binary())], names=["label", "held", "x"]
                )

    draw = F.xxhash64(F.lit("fit"), sample_by, text) / 2.0**64 + 0.5 <= F.col("_share")
    drawn = labelled.join(F.broadcast(shares), F.col(label) == F.col("_label")).where(draw)
    rows = drawn.select(text, label).mapInArrow(features, "label string, held binary, x binary").toPandas()
    rows = rows.sample(frac=1, random_state=7) if len(rows) else rows
    # a fifth of each language is for calibration, none of one with under five texts
    held_back = rows.groupby("label").cumcount() % 5 == 4
    model = SparseSoftmax(max(1, len(classes)), FEATURES)
    fit, calibrate = (
        [(np.frombuffer(h, np.uint16), np.frombuffer(x, np.float32), classes.index(y)) for y, h, x in part.itertuples(index=False)]
        for part in (rows[~held_back], rows[held_back])
    )
    for _ in range(PASSES):
        for example in fit:
            model.learn(*example)
    weights = model.weights(slice(None))
    heat = temperature(np.array([x @ weights[h] for h, x, _ in calibrate]), np.array([y for *_, y in calibrate], int))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, text):
                p = softmax(np.array([weighted(h, n, idf) @ weights[h] for h, n in ngram_counts(rows.column(text))]) / heat)
                names = [classes[i] for i in p.argmax(1)] if classes else [UNKNOWN] * rows.num_rows
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.array(names, pa.string()), pa.array(p.max(1))], names=[*rows.schema.names, "lang_pred", "score"]
                )

    docs = docs.drop("lang_pred", "score")
    found = docs.mapInArrow(predict, docs.withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema)
    told = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)) & F.lit(bool(classes))
    return found.withColumns({"lang_pred": F.when(told, F.col("lang_pred")).otherwise(UNKNOWN), "score": F.when(told, F.col("score")).otherwise(0.0)})


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document. One document in three, drawn
    by its id, is held out from learning."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    return predict_languages(docs, ~held_out).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
