"""Category statistics over the whole log, and the candidate item shares.

Counts of purchases filter the log before they group it. Every join is left to
adaptive execution, which broadcasts a side only if it measures it as small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rebuyer.functions.expressions import count_where, is_action, sum_long
from rebuyer.operators.activity import activity_cube, candidate_purchases, purchases
from rebuyer.operators.days import count_days
from rebuyer.schemas import PURCHASE


def category_seller_sales(cube: DataFrame) -> DataFrame:
    """(cat, seller) rows of any action with the purchase count."""
    return cube.groupBy("cat_id", "seller_id").agg(F.sum("purchases").alias("purchases"))


def category_repeat_table(cube: DataFrame) -> DataFrame:
    """(cat, repeat_buyers) for categories with purchases: users whose
    purchases in the category, at any seller, fall on more than one day."""
    return _repeat_buyers(cube.where(F.col("purchases") > 0))


def _repeat_buyers(bought: DataFrame) -> DataFrame:
    days = count_days(bought, ["cat_id", "user_id"], {"days": F.lit(True)})
    return days.groupBy("cat_id").agg(count_where(F.col("days") > 1).alias("repeat_buyers"))


def category_stats(cube: DataFrame) -> DataFrame:
    """One row per category of the log: distinct sellers with any row, repeat
    buyers and purchase rows."""
    sellers = category_seller_sales(cube).groupBy("cat_id").agg(
        F.count("*").alias("n_sellers"), sum_long("purchases").alias("sales")
    )
    repeat = category_repeat_table(cube)
    return sellers.join(repeat, "cat_id", "left").select(
        "cat_id",
        F.col("n_sellers").cast("bigint").alias("n_sellers"),
        F.coalesce(F.col("repeat_buyers"), F.lit(0)).cast("bigint").alias("repeat_buyers"),
        F.col("sales").cast("bigint").alias("sales"),
    )


def category_seller_count(log: DataFrame) -> DataFrame:
    """Distinct sellers with any row in each category."""
    return log.groupBy("cat_id").agg(F.countDistinct("seller_id").alias("n_sellers"))


def category_repeat_buyers(log: DataFrame) -> DataFrame:
    """Users who buy in each category on more than one day, at any seller."""
    repeat = _repeat_buyers(purchases(log))
    return log.select("cat_id").distinct().join(repeat, "cat_id", "left").fillna(0, ["repeat_buyers"])


def category_sales(log: DataFrame) -> DataFrame:
    """Purchase rows of each category."""
    return log.groupBy("cat_id").agg(count_where(is_action(PURCHASE)).alias("sales"))


def active_categories(log: DataFrame) -> DataFrame:
    """Categories with at least one purchase."""
    return purchases(log).select("cat_id").distinct()


def item_sales(cand_cube: DataFrame) -> DataFrame:
    """Candidate purchases per (cat, seller, item)."""
    return cand_cube.groupBy("cat_id", "seller_id", "item_id").agg(
        F.sum("purchases").cast("bigint").alias("sales")
    )


def item_shares(cand_cube: DataFrame, cat_stats: DataFrame) -> DataFrame:
    """Candidate purchases of each (cat, seller, item) over all purchases of
    the category in the whole log."""
    return item_sales(cand_cube).join(
        cat_stats.select("cat_id", F.col("sales").alias("cat_sales")), "cat_id"
    ).select(
        "cat_id",
        "seller_id",
        "item_id",
        F.try_divide(F.col("sales").cast("double"), F.col("cat_sales").cast("double")).alias("share"),
    )


def item_candidate_sales(log: DataFrame, candidates: DataFrame) -> DataFrame:
    """Candidate purchases per (cat, seller, item)."""
    return candidate_purchases(log, candidates).groupBy("cat_id", "seller_id", "item_id").agg(F.count("*").alias("sales"))


def item_category_share(log: DataFrame, candidates: DataFrame) -> DataFrame:
    """Each item's candidate purchases over all purchases of its category."""
    return item_shares(activity_cube(candidate_purchases(log, candidates)), category_sales(log))


def category_keys(cand: DataFrame, stats: DataFrame) -> DataFrame:
    """Every distinct candidate purchase key with its item share and the three
    category statistics. ``cand`` is the activity cube of candidate purchases,
    ``stats`` the table of :func:`category_stats`."""
    keys = cand.select("item_id", "seller_id", "cat_id", "user_id").distinct()
    return (
        keys.join(item_shares(cand, stats), ["cat_id", "seller_id", "item_id"])
        .join(stats, "cat_id")
        .select(
            "item_id",
            "seller_id",
            "cat_id",
            "user_id",
            F.col("share").alias("item_share"),
            F.col("n_sellers").alias("cat_sellers"),
            F.col("repeat_buyers").alias("cat_repeat_buyers"),
            F.col("sales").alias("cat_sales"),
        )
    )


CATEGORY_STATS_CTE = """
cat_sellers AS (
  SELECT cat_id, CAST(count(DISTINCT seller_id) AS BIGINT) AS n_sellers,
         CAST(count_if(action_type = 2) AS BIGINT) AS sales
  FROM user_log GROUP BY cat_id),
cat_user_days AS (
  SELECT cat_id, user_id, count(DISTINCT time_stamp) AS days
  FROM user_log WHERE action_type = 2 GROUP BY cat_id, user_id),
cat_repeat AS (
  SELECT cat_id, CAST(count_if(days > 1) AS BIGINT) AS repeat_buyers FROM cat_user_days GROUP BY cat_id),
cat_stats AS (
  SELECT s.cat_id, s.n_sellers, CAST(coalesce(r.repeat_buyers, 0) AS BIGINT) AS repeat_buyers, s.sales
  FROM cat_sellers s LEFT JOIN cat_repeat r ON s.cat_id = r.cat_id)
"""

CANDIDATE_PURCHASES_CTE = """
cand AS (SELECT DISTINCT user_id, seller_id FROM train_pairs),
cand_buys AS (
  SELECT l.* FROM user_log l JOIN cand c ON l.user_id = c.user_id AND l.seller_id = c.seller_id
  WHERE l.action_type = 2)
"""

ITEM_SHARE_CTE = """
item_sales AS (
  SELECT cat_id, seller_id, item_id, CAST(count(*) AS BIGINT) AS sales
  FROM cand_buys GROUP BY cat_id, seller_id, item_id),
item_share AS (
  SELECT i.cat_id, i.seller_id, i.item_id, CAST(i.sales AS DOUBLE) / CAST(c.sales AS DOUBLE) AS share
  FROM item_sales i JOIN cat_stats c ON i.cat_id = c.cat_id)
"""

CATEGORY_SELLER_COUNT_SQL = f"WITH {CATEGORY_STATS_CTE} SELECT cat_id, n_sellers FROM cat_stats"
CATEGORY_REPEAT_BUYERS_SQL = f"WITH {CATEGORY_STATS_CTE} SELECT cat_id, repeat_buyers FROM cat_stats"
CATEGORY_SALES_SQL = f"WITH {CATEGORY_STATS_CTE} SELECT cat_id, sales FROM cat_stats"
ACTIVE_CATEGORIES_SQL = "SELECT DISTINCT cat_id FROM user_log WHERE action_type = 2"
ITEM_CANDIDATE_SALES_SQL = f"WITH {CANDIDATE_PURCHASES_CTE}, {CATEGORY_STATS_CTE}, {ITEM_SHARE_CTE} SELECT * FROM item_sales"
ITEM_CATEGORY_SHARE_SQL = f"WITH {CANDIDATE_PURCHASES_CTE}, {CATEGORY_STATS_CTE}, {ITEM_SHARE_CTE} SELECT * FROM item_share"
CATEGORY_FEATURES_SQL = f"""
WITH {CANDIDATE_PURCHASES_CTE}, {CATEGORY_STATS_CTE}, {ITEM_SHARE_CTE},
keys AS (SELECT DISTINCT item_id, seller_id, cat_id, user_id FROM cand_buys)
SELECT k.item_id, k.seller_id, k.cat_id, k.user_id, s.share AS item_share,
       c.n_sellers AS cat_sellers, c.repeat_buyers AS cat_repeat_buyers, c.sales AS cat_sales
FROM keys k
JOIN item_share s ON k.cat_id = s.cat_id AND k.seller_id = s.seller_id AND k.item_id = s.item_id
JOIN cat_stats c ON k.cat_id = c.cat_id
"""
