"""Distinct days as bits.

Day codes, month*100+day, of a year fit into six long integers, two months of
31 bits in each. Sets of days are then merged by OR, like sums: counting the
distinct days of a key takes one aggregate with one row per key and task,
instead of a shuffle of all its days. The rare codes outside a year's days are
counted on their own and added.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = 6


def has_bit(day: str = "time_stamp") -> Column:
    """Whether a day code has a bit: twelve months of 31 days."""
    return F.expr(f"{day} BETWEEN 101 AND 1231 AND {day} % 100 BETWEEN 1 AND 31")


def day_bits(condition: Column, day: str = "time_stamp") -> list[Column]:
    """Six aggregates with a bit for each day on which ``condition`` holds."""
    bit = F.expr(f"shiftleft(1L, CAST(({day} div 100 - 1) % 2 * 31 + {day} % 100 - 1 AS INT))")
    months = [F.col(day).between(200 * word + 101, 200 * word + 231) for word in range(WORDS)]
    return [F.bit_or(F.when(condition & has_bit(day) & inside, bit)) for inside in months]


def count_days(rows: DataFrame, keys: list[str], sets: dict[str, Column], *aggregates: Column, day: str = "time_stamp") -> DataFrame:
    """One row per key with the ``aggregates`` and, for each of ``sets``, the
    number of distinct day codes of the rows where its condition holds. Rows
    without a day count for no set; keys are never NULL."""
    bits = [b.alias(f"_{name}{i}") for name, condition in sets.items() for i, b in enumerate(day_bits(condition, day))]
    counted = rows.groupBy(*keys).agg(*aggregates, *bits)
    rare = rows.where(~has_bit(day)).groupBy(*keys).agg(
        *[F.countDistinct(F.when(condition, F.col(day))).alias(f"_{name}") for name, condition in sets.items()]
    )
    days = {
        name: sum((F.bit_count(F.coalesce(f"_{name}{i}", F.lit(0))) for i in range(WORDS)), F.coalesce(f"_{name}", F.lit(0)))
        for name in sets
    }
    kept = counted.columns[: len(counted.columns) - len(bits)]
    return counted.join(rare, keys, "left").select(*kept, *[n.cast("bigint").alias(name) for name, n in days.items()])
