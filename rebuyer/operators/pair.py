"""Pair-grain features of the candidates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rebuyer.operators.activity import activity_cube, lookup_entity, pair_totals, purchase_pairs
from rebuyer.operators.category import CANDIDATE_PURCHASES_CTE, CATEGORY_STATS_CTE, ITEM_SHARE_CTE


def _zero(col: str) -> F.Column:
    return F.coalesce(F.col(col), F.lit(0)).cast("bigint")


def pair_activity_coded(totals: DataFrame, candidates: DataFrame) -> DataFrame:
    """Per candidate: distinct purchase days and purchases; favourites and
    cart adds are counted among purchase rows only and so are always 0."""
    cand = candidates.select("user_id", "seller_id")
    return cand.join(totals, ["user_id", "seller_id"], "left").select(
        "user_id",
        "seller_id",
        _zero("buy_days").alias("pair_buy_days"),
        F.lit(0).cast("bigint").alias("pair_favs"),
        F.lit(0).cast("bigint").alias("pair_carts"),
        _zero("purchases").alias("pair_buys"),
    )


def pair_activity_all_actions(totals: DataFrame, candidates: DataFrame) -> DataFrame:
    """Per candidate over all its actions: click days, favourites, cart adds
    and purchases."""
    cand = candidates.select("user_id", "seller_id")
    return cand.join(totals, ["user_id", "seller_id"], "left").select(
        "user_id",
        "seller_id",
        _zero("click_days").alias("click_days"),
        _zero("favourites").alias("favourites"),
        _zero("carts").alias("carts"),
        _zero("purchases").alias("purchases"),
    )


def pair_activity(log: DataFrame, candidates: DataFrame) -> DataFrame:
    return pair_activity_coded(purchase_pairs(log), candidates)


def pair_activity_all(log: DataFrame, candidates: DataFrame) -> DataFrame:
    mine = lookup_entity(log, candidates)
    return pair_activity_all_actions(pair_totals(activity_cube(mine)), candidates)


def pair_category_stats(keys: DataFrame) -> DataFrame:
    """Per candidate pair with candidate purchases: max, min and unweighted
    mean item share over its distinct (item, category) keys, and the largest
    of each category statistic over its categories."""
    return keys.groupBy("user_id", "seller_id").agg(
        F.max("item_share").alias("share_max"),
        F.min("item_share").alias("share_min"),
        F.avg("item_share").alias("share_mean"),
        F.max("cat_sellers").cast("bigint").alias("cat_sellers_max"),
        F.max("cat_repeat_buyers").cast("bigint").alias("cat_repeat_buyers_max"),
        F.max("cat_sales").cast("bigint").alias("cat_sales_max"),
    )


PAIR_ACTIVITY_SQL = """
WITH cand AS (SELECT DISTINCT user_id, seller_id FROM train_pairs),
b AS (SELECT user_id, seller_id, count(DISTINCT time_stamp) AS d, count(*) AS n
      FROM user_log WHERE action_type = 2 GROUP BY user_id, seller_id)
SELECT c.user_id, c.seller_id, CAST(coalesce(b.d, 0) AS BIGINT) AS pair_buy_days,
       CAST(0 AS BIGINT) AS pair_favs, CAST(0 AS BIGINT) AS pair_carts,
       CAST(coalesce(b.n, 0) AS BIGINT) AS pair_buys
FROM cand c LEFT JOIN b ON c.user_id = b.user_id AND c.seller_id = b.seller_id
"""

PAIR_ACTIVITY_ALL_SQL = """
WITH cand AS (SELECT DISTINCT user_id, seller_id FROM train_pairs),
a AS (SELECT user_id, seller_id,
             count(DISTINCT CASE WHEN action_type = 0 THEN time_stamp END) AS click_days,
             count_if(action_type = 3) AS favourites, count_if(action_type = 1) AS carts,
             count_if(action_type = 2) AS purchases
      FROM user_log GROUP BY user_id, seller_id)
SELECT c.user_id, c.seller_id, CAST(coalesce(a.click_days, 0) AS BIGINT) AS click_days,
       CAST(coalesce(a.favourites, 0) AS BIGINT) AS favourites, CAST(coalesce(a.carts, 0) AS BIGINT) AS carts,
       CAST(coalesce(a.purchases, 0) AS BIGINT) AS purchases
FROM cand c LEFT JOIN a ON c.user_id = a.user_id AND c.seller_id = a.seller_id
"""

_PAIR_KEYS_SQL = f"""
WITH {CANDIDATE_PURCHASES_CTE}, {CATEGORY_STATS_CTE}, {ITEM_SHARE_CTE},
keys AS (SELECT DISTINCT user_id, seller_id, item_id, cat_id FROM cand_buys),
per_pair AS (
  SELECT k.user_id, k.seller_id, max(s.share) AS share_max, min(s.share) AS share_min, avg(s.share) AS share_mean,
         CAST(max(c.n_sellers) AS BIGINT) AS cat_sellers_max, CAST(max(c.repeat_buyers) AS BIGINT) AS cat_repeat_buyers_max,
         CAST(max(c.sales) AS BIGINT) AS cat_sales_max
  FROM keys k
  JOIN item_share s ON k.cat_id = s.cat_id AND k.seller_id = s.seller_id AND k.item_id = s.item_id
  JOIN cat_stats c ON k.cat_id = c.cat_id
  GROUP BY k.user_id, k.seller_id)
"""

PAIR_SHARE_STATS_SQL = f"{_PAIR_KEYS_SQL} SELECT user_id, seller_id, share_max, share_min, share_mean FROM per_pair"
PAIR_CATEGORY_MAX_SQL = (
    f"{_PAIR_KEYS_SQL} SELECT user_id, seller_id, cat_sellers_max, cat_repeat_buyers_max, cat_sales_max FROM per_pair"
)
