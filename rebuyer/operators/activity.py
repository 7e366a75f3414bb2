"""Row-level selections of the activity log and the shared pre-aggregates.

Every feature is a count, a distinct-day count or a mode, so the log can be
collapsed once to one row per (user, seller, item, category, day) with a count
per action -- the *activity cube* -- and every later statistic derived from
that. The cube is built with a hash aggregate, which combines rows inside each
map task before the shuffle, so a hot seller, item or shopper never ships more
than one row per key and task. All later levels are again partial aggregates
of it, with distinct days as bits.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rebuyer.functions.expressions import count_where, is_action
from rebuyer.operators.days import count_days
from rebuyer.schemas import CART, CLICK, FAVOURITE, PURCHASE, USER_LOG_COLUMNS

#: Numbers that pairs are mapped to before the log is filtered by them.
PAIR_CODES = 1 << 20

CUBE_KEY = ["user_id", "seller_id", "item_id", "cat_id", "time_stamp"]


def filter_action(log: DataFrame, action: int = PURCHASE) -> DataFrame:
    """Log rows of one action type, all columns, identical rows kept."""
    return log.where(is_action(action))


def purchases(log: DataFrame) -> DataFrame:
    return filter_action(log, PURCHASE)


def may_match(rows: DataFrame, pairs: DataFrame, codes: int = PAIR_CODES) -> DataFrame:
    """``rows`` without most of those whose (user, seller) is not in ``pairs``,
    and with all of those whose pair is: a Bloom filter with one hash. Pairs
    map to at most ``codes`` numbers, which is why they can always be
    broadcast. What follows then shuffles few rows in vain."""
    code = F.pmod(F.xxhash64("user_id", "seller_id"), F.lit(codes)).cast("int")
    known = pairs.select(code.alias("_code")).distinct()
    return rows.withColumn("_code", code).join(F.broadcast(known), "_code", "left_semi").drop("_code")


def candidate_purchases(log: DataFrame, candidates: DataFrame) -> DataFrame:
    """Purchases whose (user, seller) is a candidate. A semi-join never
    multiplies log rows, however often a candidate repeats."""
    return lookup_entity(purchases(log), candidates)


def lookup_entity(log: DataFrame, pairs: DataFrame) -> DataFrame:
    """Full history, every action code, of the given pairs."""
    pairs = pairs.select("user_id", "seller_id")
    return may_match(log, pairs).join(pairs, ["user_id", "seller_id"], "left_semi").select(*USER_LOG_COLUMNS)


def activity_cube(log: DataFrame) -> DataFrame:
    """One row per (user, seller, item, category, day) with a count per action
    and a count of rows with any other code. brand_id is ignored.

    The key columns are never NULL in the log; stating it once here means
    no later join infers a different not-null filter below the aggregate,
    so every branch sees the same cube subplan and Spark computes it once
    (one scan, one exchange, reused)."""
    keys_known = functools.reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in CUBE_KEY])
    return log.where(keys_known).groupBy(*CUBE_KEY).agg(
        count_where(is_action(CLICK)).alias("clicks"),
        count_where(is_action(CART)).alias("carts"),
        count_where(is_action(PURCHASE)).alias("purchases"),
        count_where(is_action(FAVOURITE)).alias("favourites"),
        count_where(~F.col("action_type").isin(CLICK, CART, PURCHASE, FAVOURITE) | F.col("action_type").isNull()).alias(
            "other_rows"
        ),
    )


def pair_totals(cube: DataFrame) -> DataFrame:
    """One row per (user, seller) that has any log row: action counts and the
    number of distinct purchase days and click days."""
    days = {"buy_days": F.col("purchases") > 0, "click_days": F.col("clicks") > 0}
    counts = [F.sum(c).alias(c) for c in ("clicks", "carts", "purchases", "favourites")]
    return count_days(cube, ["user_id", "seller_id"], days, *counts)


def purchase_pairs(log: DataFrame) -> DataFrame:
    """Every pair that purchased: purchase rows and distinct purchase days.
    Only purchases leave the scan."""
    return count_days(purchases(log), ["user_id", "seller_id"], {"buy_days": F.lit(True)}, F.count("*").alias("purchases"))


def pair_purchase_days(log: DataFrame) -> DataFrame:
    """:func:`purchase_pairs` with whether it is a repeat pair (more than one day)."""
    return purchase_pairs(log).withColumn("repeat", F.col("buy_days") > 1)


def daily_activity_cube(log: DataFrame) -> DataFrame:
    """The activity cube with BIGINT counts, as a public table."""
    return activity_cube(log).select(
        *CUBE_KEY,
        *[F.col(c).cast("bigint").alias(c) for c in ("clicks", "carts", "purchases", "favourites", "other_rows")],
    )


def candidate_cube(cube: DataFrame, candidates: DataFrame) -> DataFrame:
    """Cube rows with purchases whose pair is a candidate."""
    return cube.where(F.col("purchases") > 0).join(
        candidates.select("user_id", "seller_id"), ["user_id", "seller_id"], "left_semi"
    )


def distinct_keys(log: DataFrame, candidates: DataFrame) -> DataFrame:
    """Distinct (item, seller, category, user) keys of candidate purchases."""
    return candidate_purchases(log, candidates).select("item_id", "seller_id", "cat_id", "user_id").distinct()


FILTER_ACTION_SQL = "SELECT * FROM user_log WHERE action_type = 2"

CANDIDATE_PURCHASES_SQL = """
SELECT l.* FROM user_log l
WHERE l.action_type = 2
  AND EXISTS (SELECT 1 FROM train_pairs p WHERE p.user_id = l.user_id AND p.seller_id = l.seller_id)
"""

LOOKUP_ENTITY_SQL = """
SELECT l.* FROM user_log l
WHERE EXISTS (SELECT 1 FROM test_pairs p WHERE p.user_id = l.user_id AND p.seller_id = l.seller_id)
"""

DISTINCT_KEYS_SQL = """
SELECT DISTINCT l.item_id, l.seller_id, l.cat_id, l.user_id FROM user_log l
WHERE l.action_type = 2
  AND EXISTS (SELECT 1 FROM train_pairs p WHERE p.user_id = l.user_id AND p.seller_id = l.seller_id)
"""

DAILY_ACTIVITY_CUBE_SQL = """
SELECT user_id, seller_id, item_id, cat_id, time_stamp,
       CAST(count_if(action_type = 0) AS BIGINT) AS clicks,
       CAST(count_if(action_type = 1) AS BIGINT) AS carts,
       CAST(count_if(action_type = 2) AS BIGINT) AS purchases,
       CAST(count_if(action_type = 3) AS BIGINT) AS favourites,
       CAST(count_if(action_type IS NULL OR action_type NOT IN (0, 1, 2, 3)) AS BIGINT) AS other_rows
FROM user_log GROUP BY user_id, seller_id, item_id, cat_id, time_stamp
"""

PAIR_PURCHASE_DAYS_SQL = """
SELECT user_id, seller_id, CAST(count(*) AS BIGINT) AS purchases,
       CAST(count(DISTINCT time_stamp) AS BIGINT) AS buy_days,
       count(DISTINCT time_stamp) > 1 AS repeat
FROM user_log WHERE action_type = 2 GROUP BY user_id, seller_id
"""
