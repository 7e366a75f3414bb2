"""Seller statistics: whole-log counts, buyer counts, repeat buyers, and the
per-item summaries over candidate purchases.

Seller-grain results come from the pair-grain totals, so the hot seller only
ever contributes one row per buyer to the seller shuffle, and that shuffle is
partially aggregated before it leaves each task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rebuyer.functions.expressions import count_where, is_action, sum_long
from rebuyer.operators.activity import activity_cube, candidate_purchases, purchase_pairs, purchases
from rebuyer.operators.days import count_days
from rebuyer.schemas import CART, FAVOURITE, PURCHASE
from rebuyer.sources.tables import labelled_candidates


def seller_counts(totals: DataFrame) -> DataFrame:
    """One row per seller of the log: purchases, favourites, cart adds,
    distinct buyers and repeat buyers."""
    return totals.groupBy("seller_id").agg(
        sum_long("purchases").alias("purchases"),
        sum_long("favourites").alias("favourites"),
        sum_long("carts").alias("carts"),
        count_where(F.col("purchases") > 0).cast("bigint").alias("buyers"),
        count_where(F.col("buy_days") > 1).cast("bigint").alias("repeat_buyers"),
    )


def seller_action_counts(log: DataFrame) -> DataFrame:
    actions = {"purchases": PURCHASE, "favourites": FAVOURITE, "carts": CART}
    return log.groupBy("seller_id").agg(*[count_where(is_action(code)).alias(name) for name, code in actions.items()])


def purchase_counts(log: DataFrame) -> DataFrame:
    """Distinct buyers and repeat buyers of every seller with purchases."""
    return purchase_pairs(log).groupBy("seller_id").agg(
        F.count("*").alias("buyers"), count_where(F.col("buy_days") > 1).alias("repeat_buyers")
    )


def _of_every_seller(log: DataFrame, column: str) -> DataFrame:
    """``column`` of the purchase counts, 0 for sellers without purchases."""
    counts = purchase_counts(log).select("seller_id", column)
    return log.select("seller_id").distinct().join(counts, "seller_id", "left").fillna(0, [column])


def seller_buyer_count(log: DataFrame) -> DataFrame:
    return _of_every_seller(log, "buyers")


def seller_repeat_buyers(log: DataFrame) -> DataFrame:
    return _of_every_seller(log, "repeat_buyers")


def approx_seller_buyers(log: DataFrame, log2_registers: int = 14) -> DataFrame:
    """Estimate of distinct buyers per seller, one pass over the log with no
    pair-grain shuffle. The sketch of a seller with few buyers stays small; with
    2^14 registers the relative standard error is under 1%."""
    buyer = F.when(is_action(PURCHASE), F.col("user_id"))
    return log.groupBy("seller_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(buyer, log2_registers)).cast("bigint").alias("buyers_estimate")
    ).fillna(0, ["buyers_estimate"])


def top_sellers_by_repeat_buyers(log: DataFrame, k: int = 20) -> DataFrame:
    """The k sellers with the most repeat buyers (ties by seller_id), with
    their repeat rate. The ranking runs on the seller table, which holds one
    row per seller; only the top k rows reach the single ordered task."""
    counts = purchase_counts(log)
    top = counts.orderBy(F.desc("repeat_buyers"), F.asc("seller_id")).limit(k)
    window = Window.orderBy(F.desc("repeat_buyers"), F.asc("seller_id"))
    return top.select(
        F.row_number().over(window).cast("int").alias("rank"),
        "seller_id",
        "buyers",
        "repeat_buyers",
        (F.col("repeat_buyers") / F.col("buyers")).alias("repeat_rate"),
    )


SALES_DAY = 1111


def repeat_by_first_day(log: DataFrame, pairs: DataFrame, sales_day: int = SALES_DAY) -> DataFrame:
    """Per seller, over its labelled pairs: shoppers whose first purchase there
    fell on the sales day and those who first bought on another day, each with
    how many came back in the months after the log (label 1) and that share.
    The label covers the same time for both groups; the log itself ends just
    after the sales day."""
    first = purchases(log).groupBy("user_id", "seller_id").agg(F.min("time_stamp").alias("first_day"))
    pairs = labelled_candidates(pairs).join(first, ["user_id", "seller_id"])
    on_day = F.col("first_day") == F.lit(sales_day)
    counts = pairs.groupBy("seller_id").agg(
        count_where(on_day).cast("bigint").alias("sales_day_buyers"),
        count_where(on_day & (F.col("label") == 1)).cast("bigint").alias("sales_day_repeat"),
        count_where(~on_day).cast("bigint").alias("other_buyers"),
        count_where(~on_day & (F.col("label") == 1)).cast("bigint").alias("other_repeat"),
    )
    return counts.select(
        "seller_id",
        "sales_day_buyers",
        "sales_day_repeat",
        F.try_divide(F.col("sales_day_repeat").cast("double"), F.col("sales_day_buyers").cast("double")).alias(
            "sales_day_repeat_rate"
        ),
        "other_buyers",
        "other_repeat",
        F.try_divide(F.col("other_repeat").cast("double"), F.col("other_buyers").cast("double")).alias(
            "other_repeat_rate"
        ),
    )


def item_stats(cand_cube: DataFrame) -> DataFrame:
    """Per seller, over its items with at least one candidate purchase: max,
    min and mean candidate purchases per item, and max, min and mean number
    of users buying the item on more than one day (zeros included). One
    aggregation chain serves both."""
    user_item = count_days(cand_cube, ["seller_id", "item_id", "user_id"], {"days": F.lit(True)}, F.sum("purchases").alias("sales"))
    per_item = user_item.groupBy("seller_id", "item_id").agg(
        F.sum("sales").alias("sales"), count_where(F.col("days") > 1).alias("repeat")
    )
    return per_item.groupBy("seller_id").agg(
        F.max("sales").cast("bigint").alias("sales_max"),
        F.min("sales").cast("bigint").alias("sales_min"),
        F.avg("sales").alias("sales_mean"),
        F.max("repeat").cast("bigint").alias("repeat_max"),
        F.min("repeat").cast("bigint").alias("repeat_min"),
        F.avg("repeat").alias("repeat_mean"),
    )


def item_sales_stats(cand_cube: DataFrame) -> DataFrame:
    return item_stats(cand_cube).select("seller_id", "sales_max", "sales_min", "sales_mean")


def item_repeat_stats(cand_cube: DataFrame) -> DataFrame:
    return item_stats(cand_cube).select("seller_id", "repeat_max", "repeat_min", "repeat_mean")


def seller_item_sales_stats(log: DataFrame, candidates: DataFrame) -> DataFrame:
    return item_sales_stats(activity_cube(candidate_purchases(log, candidates)))


def seller_item_repeat_stats(log: DataFrame, candidates: DataFrame) -> DataFrame:
    return item_repeat_stats(activity_cube(candidate_purchases(log, candidates)))


SELLER_COUNTS_CTE = """
seller_user AS (
  SELECT seller_id, user_id, count(DISTINCT time_stamp) AS days
  FROM user_log WHERE action_type = 2 GROUP BY seller_id, user_id),
seller_rep AS (
  SELECT seller_id, count(*) AS buyers, count_if(days > 1) AS repeat_buyers FROM seller_user GROUP BY seller_id),
seller_cnt AS (
  SELECT seller_id, count_if(action_type = 2) AS purchases, count_if(action_type = 3) AS favourites,
         count_if(action_type = 1) AS carts
  FROM user_log GROUP BY seller_id),
seller_all AS (
  SELECT c.seller_id, CAST(c.purchases AS BIGINT) AS purchases, CAST(c.favourites AS BIGINT) AS favourites,
         CAST(c.carts AS BIGINT) AS carts, CAST(coalesce(r.buyers, 0) AS BIGINT) AS buyers,
         CAST(coalesce(r.repeat_buyers, 0) AS BIGINT) AS repeat_buyers
  FROM seller_cnt c LEFT JOIN seller_rep r ON c.seller_id = r.seller_id)
"""

SELLER_ACTION_COUNTS_SQL = f"WITH {SELLER_COUNTS_CTE} SELECT seller_id, purchases, favourites, carts FROM seller_all"
SELLER_BUYER_COUNT_SQL = f"WITH {SELLER_COUNTS_CTE} SELECT seller_id, buyers FROM seller_all"
SELLER_REPEAT_BUYERS_SQL = f"WITH {SELLER_COUNTS_CTE} SELECT seller_id, repeat_buyers FROM seller_all"
TOP_SELLERS_BY_REPEAT_BUYERS_SQL = f"""
WITH {SELLER_COUNTS_CTE}
SELECT CAST(row_number() OVER (ORDER BY repeat_buyers DESC, seller_id ASC) AS INTEGER) AS rank,
       seller_id, buyers, repeat_buyers, CAST(repeat_buyers AS DOUBLE) / buyers AS repeat_rate
FROM seller_all WHERE buyers > 0
ORDER BY repeat_buyers DESC, seller_id ASC LIMIT 20
"""

CAND_BUYS_CTE = """
cand AS (SELECT DISTINCT user_id, seller_id FROM train_pairs),
cand_buys AS (
  SELECT l.* FROM user_log l JOIN cand c ON l.user_id = c.user_id AND l.seller_id = c.seller_id
  WHERE l.action_type = 2)
"""

SELLER_ITEM_SALES_STATS_SQL = f"""
WITH {CAND_BUYS_CTE},
per_item AS (SELECT seller_id, item_id, count(*) AS sales FROM cand_buys GROUP BY seller_id, item_id)
SELECT seller_id, CAST(max(sales) AS BIGINT) AS sales_max, CAST(min(sales) AS BIGINT) AS sales_min,
       avg(sales) AS sales_mean
FROM per_item GROUP BY seller_id
"""

SELLER_ITEM_REPEAT_STATS_SQL = f"""
WITH {CAND_BUYS_CTE},
ui AS (SELECT seller_id, item_id, user_id, count(DISTINCT time_stamp) AS days
       FROM cand_buys GROUP BY seller_id, item_id, user_id),
per_item AS (SELECT seller_id, item_id, count_if(days > 1) AS rep FROM ui GROUP BY seller_id, item_id)
SELECT seller_id, CAST(max(rep) AS BIGINT) AS repeat_max, CAST(min(rep) AS BIGINT) AS repeat_min,
       avg(rep) AS repeat_mean
FROM per_item GROUP BY seller_id
"""

SELLER_REPEAT_RATE_BY_DAY_SQL = """
WITH f AS (SELECT user_id, seller_id, min(time_stamp) AS first_day
           FROM user_log WHERE action_type = 2 GROUP BY user_id, seller_id),
t AS (SELECT user_id, seller_id, max(label) AS label FROM train_pairs GROUP BY user_id, seller_id),
p AS (SELECT f.*, t.label FROM f JOIN t ON f.user_id = t.user_id AND f.seller_id = t.seller_id),
c AS (SELECT seller_id,
             count_if(first_day = 1111) AS a, count_if(first_day = 1111 AND label = 1) AS ar,
             count_if(first_day <> 1111) AS b, count_if(first_day <> 1111 AND label = 1) AS br
      FROM p GROUP BY seller_id)
SELECT seller_id, CAST(a AS BIGINT) AS sales_day_buyers, CAST(ar AS BIGINT) AS sales_day_repeat,
       CASE WHEN a = 0 THEN NULL ELSE CAST(ar AS DOUBLE) / a END AS sales_day_repeat_rate,
       CAST(b AS BIGINT) AS other_buyers, CAST(br AS BIGINT) AS other_repeat,
       CASE WHEN b = 0 THEN NULL ELSE CAST(br AS DOUBLE) / b END AS other_repeat_rate
FROM c
"""
