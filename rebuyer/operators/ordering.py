"""Running totals in a global order without a single-task window.

A window ordered over a whole group (all pairs of one label, all scores of
one fold) runs in as many tasks as there are groups. Instead, the rows are
dealt to range partitions by group and order and stored, each partition of a
group is totalled, the totals become offsets on that small table, and the
running total is finished inside each partition. The number of partitions
follows the session's shuffle partitions and the stored bytes, so tasks grow
in number, not in size, with the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rebuyer.session import work_dir
from rebuyer.sources.staging import stage

PART = "_range"


def running_sums(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[str],
    value_cols: list[str],
    descending: bool = False,
    n_ranges: int | None = None,
) -> DataFrame:
    """Adds ``cum_<v>`` for each value column: the sum of ``v`` over the rows
    of the same group at or before this row in ``order_cols`` order. Rows that
    are equal in that order get their places in any order. NULLs come first,
    or last with ``descending``. Groups are never NULL.

    ``n_ranges`` fixes the number of range partitions; by default adaptive
    execution sizes them. They are stored under the checkpoint folder, since
    a second pass over the rows must find them cut in the same places."""
    ordering = [F.desc(c) if descending else F.asc(c) for c in order_cols]
    by = [*group_cols, *ordering]
    dealt = df.repartitionByRange(*([n_ranges] if n_ranges else []), *by)
    dealt = stage(dealt.withColumn(PART, F.spark_partition_id()), work_dir(df.sparkSession, "ranges"), "rows")
    totals = dealt.groupBy(*group_cols, PART).agg(*[F.sum(v).alias(f"_tot_{v}") for v in value_cols])
    before = Window.partitionBy(*group_cols).orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *group_cols,
        PART,
        *[F.coalesce(F.sum(f"_tot_{v}").over(before), F.lit(0)).alias(f"_off_{v}") for v in value_cols],
    )
    inside = Window.partitionBy(*group_cols, PART).orderBy(*ordering).rowsBetween(Window.unboundedPreceding, 0)
    joined = dealt.join(offsets, [*group_cols, PART])
    return joined.select(
        *df.columns,
        *[(F.col(f"_off_{v}") + F.sum(v).over(inside)).alias(f"cum_{v}") for v in value_cols],
    )


def ranks(df: DataFrame, group_cols: list[str], order_cols: list[str], n_ranges: int | None = None) -> DataFrame:
    """Adds ``rank``: 1 for the first row of each group in ``order_cols``
    order."""
    with_one = df.withColumn("_one", F.lit(1).cast("bigint"))
    ranked = running_sums(with_one, group_cols, order_cols, ["_one"], n_ranges=n_ranges)
    return ranked.withColumnRenamed("cum__one", "rank").drop("_one")
