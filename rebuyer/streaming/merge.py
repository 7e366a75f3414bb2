"""Merging daily batches of the log into a stored per-shopper activity table.

The table has one partition per day, with each shopper's counts of that day. A
batch holds all rows of the days it covers. Merging it replaces the partitions
of those days and no other, so a repeated batch changes nothing, a corrected
day takes the place of the old one, and the cost depends on the batch, not on
the history. A shopper's totals are sums over the days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rebuyer.streaming.activity import user_activity_from_days, user_day_stream

DAY_SCHEMA = "user_id bigint, buys bigint, favs bigint, carts bigint, clicks bigint, time_stamp int"


def merge_days(batch: DataFrame, path: str) -> None:
    """Merge a batch of one or more whole days into the table at ``path``."""
    (
        user_day_stream(batch)
        .hint("rebalance", "time_stamp")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("time_stamp")
        .parquet(path)
    )


def merged_activity(spark: SparkSession, path: str) -> DataFrame:
    """One row per shopper over all days merged so far."""
    return user_activity_from_days(spark.read.schema(DAY_SCHEMA).parquet(path))


MERGE_USER_ACTIVITY_SQL = """
SELECT user_id, CAST(count_if(action_type = 2) AS BIGINT) AS user_buys, CAST(count_if(action_type = 3) AS BIGINT) AS user_favs,
       CAST(count_if(action_type = 1) AS BIGINT) AS user_carts, CAST(count_if(action_type = 0) AS BIGINT) AS user_clicks,
       CAST(count(DISTINCT CASE WHEN action_type = 2 THEN time_stamp END) AS BIGINT) AS user_buy_days,
       CAST(count(DISTINCT CASE WHEN action_type = 0 THEN time_stamp END) AS BIGINT) AS user_click_days
FROM user_log GROUP BY user_id
"""
