"""How soon shoppers come back to a seller."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rebuyer.functions.expressions import count_where, is_valid_day
from rebuyer.operators.activity import purchases

LONGEST_SPAN = 366


def repeat_purchase_curve(log: DataFrame) -> DataFrame:
    """The share of (shopper, seller) pairs that bought again within 1, 2, ...
    days of the first purchase (the Kaplan-Meier estimate). A pair that did not
    return counts as at risk until the last day of the log.

    Day codes carry no year; all days lie in one leap year, so a span has at
    most 366 values, and the tables of spans below are that small."""
    dated = log.where(is_valid_day("time_stamp"))
    month, day = F.floor(F.col("time_stamp") / 100).cast("int"), F.col("time_stamp") % 100
    number = F.when(is_valid_day("time_stamp"), F.dayofyear(F.make_date(F.lit(2000), month, day)))
    last = dated.agg(F.max(number).alias("last"))
    days = purchases(dated).select("user_id", "seller_id", number.alias("day"))
    first_two = F.slice(F.array_sort(F.collect_set("day")), 1, 2)
    pairs = days.groupBy("user_id", "seller_id").agg(first_two.alias("days"))
    back = F.size("days") == 2
    spans = (
        pairs.join(F.broadcast(last), F.lit(True))
        .select(back.alias("back"), (F.when(back, F.element_at("days", -1)).otherwise(F.col("last")) - F.col("days")[0]).alias("span"))
        .groupBy("span")
        .agg(F.count("*").alias("pairs"), count_where(F.col("back")).alias("returned"))
    )
    every = log.sparkSession.range(1, LONGEST_SPAN + 1).select(F.col("id").cast("int").alias("span"))
    at_least = Window.orderBy(F.desc("span"))
    table = (
        every.join(spans, "span", "left")
        .fillna(0, ["pairs", "returned"])
        .withColumn("at_risk", F.sum("pairs").over(at_least))
        .where("at_risk > 0")
    )
    stayed = F.product(1 - F.col("returned") / F.col("at_risk")).over(Window.orderBy("span"))
    return table.select(F.col("span").alias("days_since_first"), "at_risk", "returned", (1 - stayed).alias("returned_share"))


REPEAT_PURCHASE_CURVE_SQL = """
WITH l AS (SELECT *, CAST(try_cast('2000-' || lpad(CAST(time_stamp // 100 AS VARCHAR), 2, '0') || '-' ||
                     lpad(CAST(time_stamp % 100 AS VARCHAR), 2, '0') AS DATE) AS DATE) AS d FROM user_log),
f AS (SELECT user_id, seller_id, min(d) AS d1 FROM l WHERE action_type = 2 AND d IS NOT NULL GROUP BY user_id, seller_id),
s AS (SELECT f.user_id, f.seller_id, f.d1, min(l.d) AS d2 FROM f LEFT JOIN l
      ON l.user_id = f.user_id AND l.seller_id = f.seller_id AND l.action_type = 2 AND l.d > f.d1 GROUP BY ALL),
p AS (SELECT d2 IS NOT NULL AS back, date_diff('day', d1, coalesce(d2, (SELECT max(d) FROM l))) AS span FROM s),
n AS (SELECT unnest(range(1, (SELECT max(span) FROM p) + 1)) AS k),
t AS (SELECT n.k, (SELECT count(*) FROM p WHERE span >= n.k) AS at_risk,
             (SELECT count(*) FROM p WHERE back AND span = n.k) AS returned FROM n)
SELECT CAST(k AS INTEGER) AS days_since_first, CAST(at_risk AS BIGINT) AS at_risk, CAST(returned AS BIGINT) AS returned,
       1 - product(1 - CAST(returned AS DOUBLE) / at_risk) OVER (ORDER BY k) AS returned_share
FROM t
"""
