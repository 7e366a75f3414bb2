"""Repeat buying by brand, over all sellers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rebuyer.functions.expressions import count_where
from rebuyer.operators.activity import purchases
from rebuyer.operators.seller import SALES_DAY


def brand_repeat_stats(log: DataFrame, sales_day: int = SALES_DAY) -> DataFrame:
    """Per brand: buyers, those who bought it on more than one day, and the
    share of its purchases that fell on the sales day (NULL without any).
    Rows without a brand are left out."""
    known = log.where(F.col("brand_id").isNotNull())
    per_buyer = purchases(known).groupBy("brand_id", "user_id").agg(
        F.countDistinct("time_stamp").alias("days"),
        F.count("*").alias("rows"),
        count_where(F.col("time_stamp") == sales_day).alias("on_day"),
    )
    stats = per_buyer.groupBy("brand_id").agg(
        F.count("*").alias("buyers"),
        count_where(F.col("days") > 1).alias("repeat_buyers"),
        (F.sum("on_day") / F.sum("rows")).alias("sales_day_share"),
    )
    return known.select("brand_id").distinct().join(stats, "brand_id", "left").fillna(0, ["buyers", "repeat_buyers"])


BRAND_REPEAT_STATS_SQL = """
WITH b AS (SELECT brand_id, user_id, count(DISTINCT time_stamp) AS days FROM user_log
           WHERE action_type = 2 AND brand_id IS NOT NULL GROUP BY brand_id, user_id),
r AS (SELECT brand_id, count(*) AS buyers, count_if(days > 1) AS repeat_buyers FROM b GROUP BY brand_id),
s AS (SELECT brand_id, avg(CASE WHEN action_type <> 2 OR action_type IS NULL THEN NULL WHEN time_stamp = 1111 THEN 1.0 ELSE 0.0 END) AS share
      FROM user_log WHERE brand_id IS NOT NULL GROUP BY brand_id)
SELECT s.brand_id, CAST(coalesce(r.buyers, 0) AS BIGINT) AS buyers,
       CAST(coalesce(r.repeat_buyers, 0) AS BIGINT) AS repeat_buyers, s.share AS sales_day_share
FROM s LEFT JOIN r ON s.brand_id = r.brand_id
"""
