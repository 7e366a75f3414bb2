"""Shopper-grain activity statistics over the whole log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rebuyer.functions.expressions import count_where, is_action, sum_long
from rebuyer.operators.activity import purchase_pairs
from rebuyer.operators.days import count_days
from rebuyer.schemas import CART, CLICK, FAVOURITE, PURCHASE


def user_activity(totals: DataFrame, cube: DataFrame) -> DataFrame:
    """One row per user of the log: action counts, repeat sellers, and the
    distinct purchase and click days."""
    counts = totals.groupBy("user_id").agg(
        sum_long("purchases").alias("purchases"),
        sum_long("favourites").alias("favourites"),
        sum_long("carts").alias("carts"),
        sum_long("clicks").alias("clicks"),
        count_where(F.col("buy_days") > 1).cast("bigint").alias("repeat_sellers"),
    )
    days = count_days(cube, ["user_id"], {"buy_days": F.col("purchases") > 0, "click_days": F.col("clicks") > 0})
    return counts.join(days, "user_id")


def user_action_counts(log: DataFrame) -> DataFrame:
    """Purchases, favourites, cart adds and clicks per shopper."""
    actions = {"purchases": PURCHASE, "favourites": FAVOURITE, "carts": CART, "clicks": CLICK}
    return log.groupBy("user_id").agg(*[count_where(is_action(code)).alias(name) for name, code in actions.items()])


def user_active_days(log: DataFrame) -> DataFrame:
    """Distinct purchase days and click days per shopper."""
    return count_days(log, ["user_id"], {"buy_days": is_action(PURCHASE), "click_days": is_action(CLICK)})


def user_repeat_sellers(log: DataFrame) -> DataFrame:
    """Sellers each shopper bought from on more than one day."""
    repeat = purchase_pairs(log).groupBy("user_id").agg(count_where(F.col("buy_days") > 1).alias("repeat_sellers"))
    return log.select("user_id").distinct().join(repeat, "user_id", "left").fillna(0, ["repeat_sellers"])


USER_ACTION_COUNTS_SQL = """
SELECT user_id, CAST(count_if(action_type = 2) AS BIGINT) AS purchases,
       CAST(count_if(action_type = 3) AS BIGINT) AS favourites,
       CAST(count_if(action_type = 1) AS BIGINT) AS carts,
       CAST(count_if(action_type = 0) AS BIGINT) AS clicks
FROM user_log GROUP BY user_id
"""

USER_ACTIVE_DAYS_SQL = """
SELECT user_id, CAST(count(DISTINCT CASE WHEN action_type = 2 THEN time_stamp END) AS BIGINT) AS buy_days,
       CAST(count(DISTINCT CASE WHEN action_type = 0 THEN time_stamp END) AS BIGINT) AS click_days
FROM user_log GROUP BY user_id
"""

USER_REPEAT_SELLERS_SQL = """
WITH us AS (SELECT user_id, seller_id, count(DISTINCT time_stamp) AS d
            FROM user_log WHERE action_type = 2 GROUP BY user_id, seller_id)
SELECT u.user_id, CAST(coalesce(r.n, 0) AS BIGINT) AS repeat_sellers
FROM (SELECT DISTINCT user_id FROM user_log) u
LEFT JOIN (SELECT user_id, count_if(d > 1) AS n FROM us GROUP BY user_id) r ON u.user_id = r.user_id
"""
