"""From raw documents to token ids for language-model training, in five stages.

Each stage is a function of (spark, docs, sf_dir), where ``sf_dir`` is the
folder with the other tables, and returns the documents that go on. All but the
last return the columns of the documents. ``run`` writes each stage's result
and reads it again, so a lost executor repeats work of one stage only.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rebuyer.llm.bpe import encode_texts
from rebuyer.llm.lines import remove_repeated_passages
from rebuyer.llm.near import near_duplicates
from rebuyer.llm.rules import RULES, passes, rule_ledger
from rebuyer.llm.tiling import with_leaks
from rebuyer.session import work_dir
from rebuyer.sources.staging import stage


def _aside(docs: DataFrame) -> DataFrame:
    """The documents with all columns but id and text in one, ``aside``, so that
    a stage can add columns of any name."""
    return docs.select("doc_id", "text", F.struct(*(c for c in docs.columns if c not in ("doc_id", "text"))).alias("aside"))


def _back(done: DataFrame, columns: list[str], **changed: Column) -> DataFrame:
    """The columns of the documents again, some of them changed."""
    own = {"doc_id": F.col("doc_id"), "text": F.col("text")} | changed
    return done.select(*(own.get(c, F.col("aside").getField(c)).alias(c) for c in columns))


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the current quality rules. Null and empty texts have
    too few words; repeated rows are judged alike."""
    return _back(rule_ledger(_aside(docs)).where(passes()), docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one has. A document goes
    if what is left of it has too few words for the quality rules, as with an
    edited copy of which only the changed lines are left. Null and empty texts,
    which have no passages, stay."""
    few = RULES["few_words"].replace("n_words", r"regexp_count(text, '\\S+')")
    cut = remove_repeated_passages(_aside(docs)).where(f"removed_lines = 0 OR NOT ({few})")
    changed = F.when(F.col("removed_lines") > 0, F.length("text").cast("long")).otherwise(F.col("aside.n_chars"))
    return _back(cut, docs.columns, n_chars=changed)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, the one of smallest id.
    Documents without words are copies of nothing and stay."""
    copies = near_duplicates(docs, percent=80).where(~F.col("kept")).select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no text of the benchmark. Null and empty texts
    contain none."""
    found = with_leaks(_aside(docs), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return _back(found.where(F.size("leaks") == 0), docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with the vocabulary in TOKENIZER_DIR. Null
    and empty texts have none."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    coded = encode_texts(docs.select("doc_id", "lang", "source", "text"), path, decoded=None)
    return coded.select("doc_id", "lang", "source", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids")


STAGES = [
    ("quality rules", keep_good_texts),
    ("line dedup", drop_repeated_passages),
    ("near dedup", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_texts),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), work_dir(spark, "pipeline")
    for i, (_, step) in enumerate(STAGES):
        docs = stage(step(spark, docs, sf_dir), folder, f"stage-{i}")
    return docs
