"""How far shoppers get with each seller: visit, interest, purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rebuyer.functions.expressions import count_where, is_valid_day
from rebuyer.schemas import CART, CLICK, FAVOURITE, PURCHASE


def calendar_day(code: str) -> F.Column:
    """The date of a day code, month*100+day, in a leap year."""
    return F.expr(f"make_date(2024, {code} div 100, {code} % 100)")


def seller_funnel(log: DataFrame) -> DataFrame:
    """Per seller: shoppers with any row, with a cart add or favourite, with a
    purchase, and with a purchase on or after the day of their first cart add
    or favourite; and the mean number of days from a buyer's first row to its
    first purchase. Rows with another action code or no calendar day are left
    out. Four days of each shopper decide, so repeated rows change nothing and
    one row per shopper and task is shuffled."""
    day, action = F.col("time_stamp"), F.col("action_type")
    interest, bought = action.isin(CART, FAVOURITE), action == PURCHASE
    rows = log.where(action.isin(CLICK, CART, PURCHASE, FAVOURITE) & is_valid_day("time_stamp"))
    pairs = rows.groupBy("seller_id", "user_id").agg(
        F.min(day).alias("seen"),
        F.min(F.when(interest, day)).alias("keen"),
        F.min(F.when(bought, day)).alias("first_buy"),
        F.max(F.when(bought, day)).alias("last_buy"),
    )
    return pairs.groupBy("seller_id").agg(
        F.count("*").alias("visitors"),
        F.count("keen").alias("interested"),
        F.count("first_buy").alias("buyers"),
        count_where(F.col("last_buy") >= F.col("keen")).alias("interested_buyers"),
        F.avg(F.datediff(calendar_day("first_buy"), calendar_day("seen"))).alias("mean_days_to_buy"),
    )


SELLER_FUNNEL_SQL = """
WITH valid AS (
  SELECT *, try_cast(printf('2024-%02d-%02d', time_stamp // 100, time_stamp % 100) AS DATE) AS day
  FROM user_log WHERE action_type IN (0, 1, 2, 3)),
pairs AS (
  SELECT seller_id, user_id, min(day) AS seen, min(day) FILTER (action_type IN (1, 3)) AS keen,
         min(day) FILTER (action_type = 2) AS first_buy, max(day) FILTER (action_type = 2) AS last_buy
  FROM valid WHERE day IS NOT NULL GROUP BY seller_id, user_id)
SELECT seller_id, count(*) AS visitors, count(keen) AS interested, count(first_buy) AS buyers,
       count(*) FILTER (last_buy >= keen) AS interested_buyers,
       avg(date_diff('day', seen, first_buy)) AS mean_days_to_buy
FROM pairs GROUP BY seller_id
"""
