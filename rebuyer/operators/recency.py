"""Dated features of candidate pairs: how long, how recently and how regularly
a shopper dealt with a seller before the sales day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rebuyer.functions.expressions import count_where, is_action, is_valid_day
from rebuyer.operators.days import count_days
from rebuyer.operators.funnel import calendar_day
from rebuyer.schemas import PURCHASE
from rebuyer.sources.staging import stage

SALES_DAY = 1111


def _sales_day_share(purchases: DataFrame, key: str, sales_day: int) -> DataFrame:
    """The share of each key's purchases that falls on the sales day."""
    on_day = count_where(F.col("time_stamp") == sales_day)
    return purchases.groupBy(key).agg((on_day / F.count("*")).alias(f"{key.removesuffix('_id')}_sales_day_share"))


def timing_features(log: DataFrame, train: DataFrame, test: DataFrame, folder: str, sales_day: int = SALES_DAY) -> DataFrame:
    """One row per distinct pair of ``train`` and ``test`` with its ``label``,
    NULL for pairs of ``test`` alone. Rows without a calendar day are left out;
    all days lie in one leap year. What a pair or key never did is NULL in
    days and shares and 0 in counts. Shares are stored in ``folder`` before
    they are joined, so that the pairs of a hot seller can be split."""
    pairs = train.select("user_id", "seller_id", "label").unionByName(test.select("user_id", "seller_id"), allowMissingColumns=True)
    pairs = stage(pairs.groupBy("user_id", "seller_id").agg(F.max("label").alias("label")), folder, "pairs")
    dated = log.where(is_valid_day("time_stamp"))
    bought, earlier = is_action(PURCHASE), F.col("time_stamp") < sales_day
    mine = dated.join(pairs, ["user_id", "seller_id"], "left_semi").where(F.col("time_stamp") <= sales_day)
    past = count_days(
        mine, ["user_id", "seller_id"], {"active_days": earlier},
        F.min(F.when(earlier, F.col("time_stamp"))).alias("first"),
        F.max(F.when(earlier, F.col("time_stamp"))).alias("last"),
        F.max(F.when(earlier & bought, F.col("time_stamp"))).alias("last_buy"),
        F.bit_count(F.bit_or(F.when(earlier, F.expr("shiftleft(1L, time_stamp div 100)")))).alias("active_months"),
        count_where(earlier & bought).alias("earlier_buys"),
        count_where(~earlier & bought).alias("sales_day_buys"),
    )
    purchases = dated.where(bought)
    users = stage(_sales_day_share(purchases, "user_id", sales_day), folder, "users")
    sellers = stage(_sales_day_share(purchases, "seller_id", sales_day), folder, "sellers")
    found = pairs.join(past, ["user_id", "seller_id"], "left").join(users, "user_id", "left").join(sellers, "seller_id", "left")
    end = F.make_date(F.lit(2024), F.lit(sales_day // 100), F.lit(sales_day % 100))
    since = {"first": "first_seen_days", "last": "last_seen_days", "last_buy": "last_buy_days"}
    counts = ("active_days", "active_months", "earlier_buys", "sales_day_buys")
    return found.select(
        "user_id",
        "seller_id",
        F.col("label").cast("int").alias("label"),
        *[F.datediff(end, calendar_day(c)).alias(name) for c, name in since.items()],
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts],
        "user_sales_day_share",
        "seller_sales_day_share",
    )


BUILD_TIMING_FEATURES_SQL = """
WITH dated AS (
  SELECT * FROM (
    SELECT *, try_cast(printf('2024-%02d-%02d', time_stamp // 100, time_stamp % 100) AS DATE) AS day FROM user_log)
  WHERE day IS NOT NULL),
pairs AS (
  SELECT user_id, seller_id, CAST(max(label) AS INTEGER) AS label
  FROM (SELECT user_id, seller_id, label FROM train_pairs UNION ALL SELECT user_id, seller_id, NULL FROM test_pairs)
  GROUP BY user_id, seller_id),
past AS (
  SELECT user_id, seller_id, min(day) FILTER (time_stamp < 1111) AS first, max(day) FILTER (time_stamp < 1111) AS last,
         max(day) FILTER (time_stamp < 1111 AND action_type = 2) AS last_buy,
         count(DISTINCT day) FILTER (time_stamp < 1111) AS active_days,
         count(DISTINCT month(day)) FILTER (time_stamp < 1111) AS active_months,
         count(*) FILTER (time_stamp < 1111 AND action_type = 2) AS earlier_buys,
         count(*) FILTER (time_stamp = 1111 AND action_type = 2) AS sales_day_buys
  FROM dated GROUP BY user_id, seller_id),
users AS (SELECT user_id, count_if(time_stamp = 1111) / count(*) AS share FROM dated WHERE action_type = 2 GROUP BY user_id),
sellers AS (SELECT seller_id, count_if(time_stamp = 1111) / count(*) AS share FROM dated WHERE action_type = 2 GROUP BY seller_id)
SELECT p.user_id, p.seller_id, p.label, CAST(DATE '2024-11-11' - first AS INTEGER) AS first_seen_days,
       CAST(DATE '2024-11-11' - last AS INTEGER) AS last_seen_days, CAST(DATE '2024-11-11' - last_buy AS INTEGER) AS last_buy_days,
       CAST(coalesce(active_days, 0) AS BIGINT) AS active_days, CAST(coalesce(active_months, 0) AS BIGINT) AS active_months,
       CAST(coalesce(earlier_buys, 0) AS BIGINT) AS earlier_buys, CAST(coalesce(sales_day_buys, 0) AS BIGINT) AS sales_day_buys,
       CAST(u.share AS DOUBLE) AS user_sales_day_share, CAST(s.share AS DOUBLE) AS seller_sales_day_share
FROM pairs p LEFT JOIN past h ON p.user_id = h.user_id AND p.seller_id = h.seller_id
LEFT JOIN users u ON p.user_id = u.user_id LEFT JOIN sellers s ON p.seller_id = s.seller_id
"""
