"""The activity table kept day by day, and features built from it.

The stored table has one partition per day with the day's activity cube. A new
or corrected day replaces its own partition, so adding a day reads that day's
log rows and no others, while the features come out as from the whole log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rebuyer.operators.activity import CUBE_KEY, activity_cube

COUNTS = ("clicks", "carts", "purchases", "favourites", "other_rows")
ACTIVITY_SCHEMA = ", ".join([*(f"{k} bigint" for k in CUBE_KEY if k != "time_stamp"), *(f"{c} bigint" for c in COUNTS), "time_stamp int"])


def add_days(log: DataFrame, path: str) -> None:
    """Put the activity of the days in ``log`` into the table at ``path``. The
    log holds all rows of these days; what the table had of them is replaced,
    so a repeated delivery changes nothing. Rows without a day are left out."""
    (
        activity_cube(log)
        .hint("rebalance", "time_stamp")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("time_stamp")
        .parquet(path)
    )


def stored_activity(spark: SparkSession, path: str) -> DataFrame:
    """The activity cube of all days added so far."""
    return spark.read.schema(ACTIVITY_SCHEMA).parquet(path).select(*CUBE_KEY, *COUNTS)
