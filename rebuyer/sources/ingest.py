"""Ingesting delivered files: bind columns by position, validate, quarantine.

Valid and quarantined rows (these with a reason) are written in one pass, as two
partitions of one table. A rerun replaces it and never appends. Validation is
plain column logic, so it runs inside the scan stage.
"""

from __future__ import annotations

import functools
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rebuyer.functions.expressions import is_valid_day
from rebuyer.schemas import ACTION_CODES, TABLE_SCHEMAS, USER_LOG_COLUMNS
from rebuyer.sources.staging import data_file
from rebuyer.sources.tables import read_csv_lines, read_csv_table


def read_delivered(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read delivered CSV or Parquet, a file or a folder of parts, binding
    its columns by position to the table's fixed schema."""
    schema = TABLE_SCHEMAS[name]
    if ".csv" in data_file(spark, path):
        return read_csv_table(spark, path, name)
    raw = spark.read.parquet(path)
    return raw.select(
        *[F.col(raw.columns[i]).cast(field.dataType).alias(field.name) for i, field in enumerate(schema.fields)]
    )


def log_rejection(df: DataFrame) -> Column:
    """The reason a log row is invalid, NULL for a valid row."""
    ids = ["user_id", "item_id", "cat_id", "seller_id"]
    return (
        F.when(functools.reduce(lambda a, b: a | b, [F.col(c).isNull() for c in ids]), F.lit("missing id"))
        .when(~F.coalesce(F.col("action_type").isin(*ACTION_CODES), F.lit(False)), F.lit("unknown action code"))
        .when(~is_valid_day("time_stamp"), F.lit("not a calendar day"))
    )


def _write_split(checked: DataFrame, out_dir: str, columns: list[str]) -> DataFrame:
    """Write ``checked``, whose ``reason`` is NULL for valid rows, under
    ``out_dir/rows`` and return ``columns`` of the valid rows."""
    path = os.path.join(out_dir, "rows")
    checked.withColumn("valid", F.col("reason").isNull()).write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    ).partitionBy("valid").parquet(path)
    stored = checked.sparkSession.read.schema(checked.schema.add("valid", "boolean")).parquet(path)
    return stored.where("valid").select(*columns)


def quarantined(spark: SparkSession, out_dir: str) -> DataFrame:
    """The rows that an ingestion into ``out_dir`` set aside, with the reason."""
    return spark.read.parquet(os.path.join(out_dir, "rows")).where("not valid").drop("valid")


def ingest_user_log(spark: SparkSession, path: str, out_dir: str) -> DataFrame:
    """Valid log rows, all kept (identical rows are separate actions); the
    rest are quarantined with their reason, and damaged CSV lines with their
    text in ``raw_line``."""
    if ".csv" in data_file(spark, path):
        log = read_csv_lines(spark, path, "user_log")
    else:
        log = read_delivered(spark, path, "user_log").withColumn("raw_line", F.lit(None).cast("string"))
    reason = F.when(F.col("raw_line").isNotNull(), F.lit("damaged line")).otherwise(log_rejection(log))
    return _write_split(log.withColumn("reason", reason), out_dir, USER_LOG_COLUMNS)


def ingest_user_info(spark: SparkSession, path: str, out_dir: str) -> DataFrame:
    """One profile per user_id whose rows all agree (NULL equals NULL); the
    profiles of users with differing rows are quarantined, each with its
    number of ``copies``."""
    columns = ["user_id", "age_range", "gender"]
    variants = read_delivered(spark, path, "user_info").groupBy(*columns).agg(F.count("*").alias("copies"))
    per_user = variants.groupBy("user_id").agg(F.count("*").alias("_variants"))
    reason = F.when(F.col("user_id").isNull(), F.lit("missing id")).when(
        F.col("_variants") > 1, F.lit("conflicting profile rows")
    )
    checked = variants.join(per_user, "user_id", "left").select(*columns, "copies", reason.alias("reason"))
    return _write_split(checked, out_dir, columns)


def ingest_pairs(spark: SparkSession, train_path: str, test_path: str, out_dir: str) -> DataFrame:
    """One checked candidate table: one row per distinct pair and file with
    its role, label (NULL for scoring pairs) and number of copies. Train
    pairs with a label other than 0/1 or disagreeing copies, and pairs
    present in both files, are quarantined."""
    train = read_delivered(spark, train_path, "train_pairs")
    test = read_delivered(spark, test_path, "test_pairs")
    t = train.groupBy("user_id", "seller_id").agg(
        F.count("*").cast("bigint").alias("copies"),
        F.min("label").alias("_lo"),
        F.max("label").alias("_hi"),
        F.count_if(~F.coalesce(F.col("label").isin(0, 1), F.lit(False))).alias("_bad"),
    )
    s = test.groupBy("user_id", "seller_id").agg(F.count("*").cast("bigint").alias("copies"))
    both = t.select("user_id", "seller_id").join(s.select("user_id", "seller_id"), ["user_id", "seller_id"])
    both = both.withColumn("_both", F.lit(True))
    train_rows = t.join(both, ["user_id", "seller_id"], "left").select(
        "user_id",
        "seller_id",
        F.lit("train").alias("role"),
        F.col("_lo").cast("int").alias("label"),
        "copies",
        F.when(F.col("_both"), F.lit("pair in both files"))
        .when(F.col("_bad") > 0, F.lit("label not 0 or 1"))
        .when(F.col("_lo") != F.col("_hi"), F.lit("copies disagree on label"))
        .alias("reason"),
    )
    test_rows = s.join(both, ["user_id", "seller_id"], "left").select(
        "user_id",
        "seller_id",
        F.lit("test").alias("role"),
        F.lit(None).cast("int").alias("label"),
        "copies",
        F.when(F.col("_both"), F.lit("pair in both files")).alias("reason"),
    )
    checked = train_rows.unionByName(test_rows).withColumn(
        "reason",
        F.when(F.col("user_id").isNull() | F.col("seller_id").isNull(), F.lit("missing id")).otherwise(
            F.col("reason")
        ),
    )
    return _write_split(checked, out_dir, ["user_id", "seller_id", "role", "label", "copies"])


def load_csv_log(spark: SparkSession, path: str) -> DataFrame:
    """The log delivered as CSV, one row per line. Only the brand may be empty;
    damaged lines keep their text in ``raw_line``."""
    return read_csv_lines(spark, path, "user_log", optional=["brand_id"])


VALID_DAY_SQL = """(time_stamp // 100 BETWEEN 1 AND 12 AND time_stamp % 100 >= 1 AND time_stamp % 100 <=
  CASE WHEN time_stamp // 100 = 2 THEN 29 WHEN time_stamp // 100 IN (4, 6, 9, 11) THEN 30 ELSE 31 END)"""

INGEST_USER_LOG_SQL = f"""
SELECT * FROM user_log
WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND cat_id IS NOT NULL AND seller_id IS NOT NULL
  AND action_type IN (0, 1, 2, 3) AND {VALID_DAY_SQL}
"""

INGEST_USER_INFO_SQL = """
WITH d AS (SELECT DISTINCT user_id, age_range, gender FROM user_info WHERE user_id IS NOT NULL),
c AS (SELECT user_id, count(*) AS n FROM d GROUP BY user_id)
SELECT d.user_id, d.age_range, d.gender FROM d JOIN c ON d.user_id = c.user_id WHERE c.n = 1
"""

INGEST_PAIRS_SQL = """
WITH t AS (SELECT user_id, seller_id, count(*) AS copies, min(label) AS lo, max(label) AS hi,
                  count_if(label IS NULL OR label NOT IN (0, 1)) AS bad
           FROM train_pairs GROUP BY user_id, seller_id),
s AS (SELECT user_id, seller_id, count(*) AS copies FROM test_pairs GROUP BY user_id, seller_id),
b AS (SELECT t.user_id, t.seller_id FROM t JOIN s ON t.user_id = s.user_id AND t.seller_id = s.seller_id)
SELECT user_id, seller_id, 'train' AS role, CAST(lo AS INTEGER) AS label, CAST(copies AS BIGINT) AS copies FROM t
WHERE bad = 0 AND lo = hi AND NOT EXISTS (SELECT 1 FROM b WHERE b.user_id = t.user_id AND b.seller_id = t.seller_id)
UNION ALL
SELECT user_id, seller_id, 'test', CAST(NULL AS INTEGER), CAST(copies AS BIGINT) FROM s
WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.user_id = s.user_id AND b.seller_id = s.seller_id)
"""
