"""Checks on the candidate tables before featurising."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rebuyer.functions.expressions import count_where, is_action
from rebuyer.operators.activity import may_match
from rebuyer.schemas import PURCHASE


def role_candidates(train: DataFrame, test: DataFrame) -> DataFrame:
    """Distinct (user_id, seller_id) per file with role 'train' or 'test'."""
    return (
        train.select("user_id", "seller_id")
        .distinct()
        .withColumn("role", F.lit("train"))
        .unionByName(test.select("user_id", "seller_id").distinct().withColumn("role", F.lit("test")))
    )


def orphan_candidates(log: DataFrame, user_info: DataFrame, train: DataFrame, test: DataFrame) -> DataFrame:
    """Candidates without a purchase of the pair in the log, or whose user
    has no profile, with the pair's log rows and purchases."""
    cand = role_candidates(train, test)
    pairs = cand.select("user_id", "seller_id").distinct()
    # added up before the join, which then sorts a row per pair, not the log
    history = (
        may_match(log, pairs)
        .groupBy("user_id", "seller_id")
        .agg(F.count("*").alias("log_rows"), count_where(is_action(PURCHASE)).alias("purchases"))
    )
    known = user_info.select("user_id").distinct().withColumn("has_profile", F.lit(True))
    checked = cand.join(history, ["user_id", "seller_id"], "left").join(known, "user_id", "left")
    return checked.select(
        "user_id",
        "seller_id",
        "role",
        F.coalesce("log_rows", F.lit(0)).cast("bigint").alias("log_rows"),
        F.coalesce("purchases", F.lit(0)).cast("bigint").alias("purchases"),
        F.coalesce("has_profile", F.lit(False)).alias("has_profile"),
    ).where((F.col("purchases") == 0) | ~F.col("has_profile"))


ORPHAN_CANDIDATES_SQL = """
WITH c AS (SELECT DISTINCT user_id, seller_id, 'train' AS role FROM train_pairs
           UNION ALL SELECT DISTINCT user_id, seller_id, 'test' AS role FROM test_pairs),
h AS (SELECT user_id, seller_id, count(*) AS n, count_if(action_type = 2) AS b FROM user_log GROUP BY user_id, seller_id),
p AS (SELECT DISTINCT user_id FROM user_info),
x AS (SELECT c.user_id, c.seller_id, c.role, CAST(coalesce(h.n, 0) AS BIGINT) AS log_rows,
             CAST(coalesce(h.b, 0) AS BIGINT) AS purchases, p.user_id IS NOT NULL AS has_profile
      FROM c LEFT JOIN h ON c.user_id = h.user_id AND c.seller_id = h.seller_id
      LEFT JOIN p ON c.user_id = p.user_id)
SELECT * FROM x WHERE purchases = 0 OR NOT has_profile
"""
