"""Distinct days by bits against plain sets of days."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from rebuyer.operators.activity import purchase_pairs
from rebuyer.operators.days import count_days


def test_count_days(spark):
    draw = random.Random(8)
    codes = [100 * m + d for m in range(1, 13) for d in (1, 2, 17, 29, 30, 31)] + [0, 230, 1132, 1232, 1300, -5, 99999, None]
    rows = [(draw.randint(0, 9), draw.choice(codes), draw.random() < 0.5) for _ in range(1500)]
    df = spark.createDataFrame(rows, "k int, time_stamp int, bought boolean")
    got = count_days(df, ["k"], {"buy_days": F.col("bought"), "days": F.lit(True)}, F.count("*").alias("n"))
    assert got.columns == ["k", "n", "buy_days", "days"]
    for r in got.collect():
        mine = [x for x in rows if x[0] == r.k]
        assert r.n == len(mine)
        assert r.days == len({d for _, d, _ in mine} - {None})
        assert r.buy_days == len({d for _, d, b in mine if b} - {None})


def test_days_are_not_shuffled(spark):
    """Many days of few pairs reach the reducers as one row per pair and task."""
    log = spark.range(20_000, numPartitions=4).selectExpr(
        "id % 3 AS user_id", "1L AS seller_id", "cast(100 * (1 + id % 12) + 1 + id % 28 AS int) AS time_stamp", "2 AS action_type"
    )
    plan = purchase_pairs(log)._jdf.queryExecution().executedPlan().toString()
    counted = plan.split("SortMergeJoin")[0] if "SortMergeJoin" in plan else plan
    assert "partial_bit_or" in plan and "Expand" not in counted
    assert {r.buy_days for r in purchase_pairs(log).collect()} == {28}
