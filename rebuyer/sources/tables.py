"""Reading the input tables with their fixed schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rebuyer.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet input table with its fixed schema (bound by name)."""
    schema = TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def read_csv_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a delivered CSV file with a header; columns bind by position and
    blank fields become NULL."""
    schema = TABLE_SCHEMAS[name]
    return (
        spark.read.option("header", True)
        .option("enforceSchema", True)
        .option("mode", "PERMISSIVE")
        .schema(schema)
        .csv(path)
    )


def read_csv_lines(spark: SparkSession, path: str, name: str, optional: list[str] | None = None) -> DataFrame:
    """Read delivered CSV, a file or a folder of parts, compressed or not,
    each with a header. A sound line has one whole number per column of the
    table, in its order; only the columns in ``optional`` (by default all)
    may be empty. It fills the columns and leaves ``raw_line`` NULL. Any other
    line is kept unchanged in ``raw_line``, with the columns NULL."""
    fields = TABLE_SCHEMAS[name].fields
    # No separator and no quotes: the reader only skips headers and splits
    # lines. Should a line hold the separator, "whole" still has all of it.
    lines = (
        spark.read.option("header", True)
        .option("sep", "\u0001")
        .option("quote", "")
        .option("columnNameOfCorruptRecord", "whole")
        .schema("line string, whole string")
        .csv(path)
        .select(F.coalesce("whole", "line").alias("line"))
        .withColumn("parts", F.split("line", ",", -1))
    )
    sound, values = F.size("parts") == len(fields), []
    for i, field in enumerate(fields):
        text = F.get("parts", F.lit(i))
        value = F.when(text.rlike("^-?[0-9]+$"), text).try_cast(field.dataType)
        may_be_empty = optional is None or field.name in optional
        sound = sound & (value.isNotNull() | ((text == "") if may_be_empty else F.lit(False)))
        values.append(value.alias(field.name))
    checked = lines.select("line", F.coalesce(sound, F.lit(False)).alias("sound"), *values)
    return checked.select(
        *[F.when(F.col("sound"), F.col(f.name)).alias(f.name) for f in fields],
        F.when(~F.col("sound"), F.col("line")).alias("raw_line"),
    )


def profiles(user_info: DataFrame) -> DataFrame:
    """One profile row per user_id. Repeated identical rows count once; the
    smallest value is kept should copies ever disagree, so the result is
    deterministic."""
    return user_info.groupBy("user_id").agg(
        F.min("age_range").alias("age_range"),
        F.min("gender").alias("gender"),
    )


def candidates(pairs: DataFrame) -> DataFrame:
    """Distinct (user_id, seller_id) candidate pairs."""
    return pairs.select("user_id", "seller_id").distinct()


def labelled_candidates(pairs: DataFrame) -> DataFrame:
    """Distinct labelled candidates; a repeated pair keeps one label."""
    return pairs.groupBy("user_id", "seller_id").agg(F.max("label").cast("int").alias("label"))
