"""Quality rules with a ledger of failures.

Every rule is evaluated once per document. The ledger keeps the measurements
and one bit per failed rule, so a policy (the set of rules that reject) can be
changed, compared or taken apart later without reading a text again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rebuyer.llm.words import per_text, slices, span_hashes, windows, within_text, words

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")
SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))

#: The rules in the order of their bits; each says when a document fails.
#: Ratios compare whole numbers, so an empty document fails only the first.
RULES: dict[str, str] = {
    "few_words": "n_words < 50",
    "repeated_windows": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "100 * n_symbols > 30 * n_words",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 40 * n_words",
}
#: Which rules reject a document, by policy version.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("few_words", "repeated_windows"),
    "v1": tuple(RULES),
}


def policy_mask(policy: str) -> int:
    """The bits of a policy's rules."""
    return sum(1 << i for i, name in enumerate(RULES) if name in POLICIES[policy])


def measure_texts(texts: pa.Array) -> dict[str, np.ndarray]:
    """The measurements of each text; a null text measures as an empty one."""
    w = words(texts)
    data, offsets, owner = w.data, w.offsets, w.owner

    repeat = np.zeros(w.start.size, bool)
    first = np.flatnonzero(np.arange(w.start.size) + 3 <= np.repeat(w.row[1:], w.counts))
    if first.size:
        _, place, times = np.unique(within_text(windows(w, 3)[first], owner[first]), return_inverse=True, return_counts=True)
        again = first[times[place] > 1]
        for j in range(3):
            repeat[again + j] = True

    # lines that hold a word, as spans between line feeds and text borders
    borders = np.unique(np.r_[offsets, np.flatnonzero(data == 10) + 1])
    held = np.unique(np.searchsorted(borders, w.start, "right")) - 1
    begin, end = borders[held], borders[held + 1] if held.size else held
    end = end - (data[end - 1] == 10)
    line_owner = np.searchsorted(offsets, begin, "right") - 1
    _, distinct = np.unique(within_text(span_hashes(data, begin, end), line_owner), return_index=True)
    n_lines = np.bincount(line_owner, minlength=len(texts))
    return {
        "n_words": w.counts,
        "word_chars": per_text(((data & 0xC0) != 0x80) & (data != 32) & ((data < 9) | (data > 13)), offsets),
        "n_symbols": per_text(SYMBOLS[data], offsets),
        "n_lines": n_lines,
        "n_dup_lines": n_lines - np.bincount(line_owner[distinct], minlength=len(texts)),
        "n_repeat_words": per_text(repeat, w.row),
    }


def rule_ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the measurements of every whole text and the column
    ``failures``, in which bit i is set if the i-th of ``RULES`` fails.

    Null and empty texts have no words and fail ``few_words``. Columns of the
    same names in ``docs`` are replaced."""
    docs = docs.drop(*MEASURES, "failures")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                found = measure_texts(part.column(text))
                columns = [pa.array(found[m].astype(np.int64)) for m in MEASURES]
                yield pa.RecordBatch.from_arrays([*part.columns, *columns], names=[*part.schema.names, *MEASURES])

    measured = docs.mapInArrow(measure, docs.withColumns({m: F.lit(0).cast("long") for m in MEASURES}).schema)
    bits = [F.when(F.expr(fails), F.lit(1 << i)).otherwise(F.lit(0)) for i, fails in enumerate(RULES.values())]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    return measured.withColumn("failures", failures)


def passes(policy: str = "v1") -> Column:
    """Whether a ledger row passes every rule of the policy."""
    return F.col("failures").bitwiseAND(F.lit(policy_mask(policy))) == 0


def rule_ablation(ledger: DataFrame, policy: str = "v1") -> DataFrame:
    """Per rule of the policy: documents that fail it, that fail nothing else,
    and that would be kept without it. Works on the counts of the distinct
    failure masks, at most two to the number of rules."""
    mask = policy_mask(policy)
    rules = F.array(*[F.struct(F.lit(n).alias("rule"), F.lit(1 << i).alias("bit")) for i, n in enumerate(RULES) if mask >> i & 1])
    failed = F.col("failures").bitwiseAND(F.lit(mask))
    masks = ledger.groupBy(failed.alias("failed")).agg(F.count("*").alias("n"))
    one = masks.select("failed", "n", F.inline(rules))
    return one.groupBy("rule").agg(
        F.sum(F.when(F.col("failed").bitwiseAND(F.col("bit")) != 0, F.col("n")).otherwise(0)).alias("failing"),
        F.sum(F.when(F.col("failed") == F.col("bit"), F.col("n")).otherwise(0)).alias("failing_only_this"),
        F.sum(F.when(F.col("failed").bitwiseAND(F.bitwise_not("bit")) == 0, F.col("n")).otherwise(0)).alias("kept_without"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger of every document with the verdicts of the base policy and
    of the current one."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return rule_ledger(docs).select("doc_id", *MEASURES, "failures", (~passes("base")).alias("base_failed"), passes().alias("kept"))
