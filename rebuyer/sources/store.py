"""The grouped log store: the log written three times, grouped by seller,
category and shopper, so one key's rows are read without scanning the rest.

Sellers and shoppers grow with the data, so they are hashed into buckets (one
folder each) instead of one folder per key; the category catalogue is fixed and
small, so it is grouped by code. Files are sorted by key, so Parquet row-group
statistics also skip within a bucket. The write uses the rebalance hint:
adaptive execution splits the bucket of a hot seller into several tasks and
merges small ones, so one key never lands in one task whole.

A dataset consists of loads, one folder each: the one that ``write_grouped``
writes, and one for each batch that a stream appends. Every load has as many
buckets as its rows need, and its folders tell their number, so a bucket holds
about the same number of rows however large the log is. ``compact`` turns many
loads into one. It leaves the old ones in place and then notes, in one new file,
that they are replaced: a reader sees either all of the old or the new load.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rebuyer.schemas import USER_LOG_COLUMNS, USER_LOG_SCHEMA
from rebuyer.sources.staging import create_text, list_folders, path_exists, read_texts

#: Rows that a bucket should hold, and the least number of buckets.
BUCKET_ROWS, LEAST_BUCKETS = 20_000_000, 16
GROUPINGS = {"seller": "seller_id", "category": "cat_id", "user": "user_id"}
#: Folder, in a dataset, of the notes on replaced loads.
NOTES = "_replaced"


def bucket_of(key: Column, n_buckets: int) -> Column:
    return F.pmod(F.xxhash64(key.cast("bigint")), F.lit(n_buckets)).cast("int")


def buckets_for(rows: int) -> int:
    """Number of buckets for a load of ``rows`` rows: it doubles as they do."""
    n = LEAST_BUCKETS
    while n * BUCKET_ROWS < rows:
        n *= 2
    return n


def _group_column(grouping: str, n_buckets: int) -> tuple[str, Column]:
    key = GROUPINGS[grouping]
    if grouping == "category":
        return "cat_group", F.col(key)
    return f"{grouping}_bucket", bucket_of(F.col(key), n_buckets)


def write_load(log: DataFrame, path: str, grouping: str, load: str, n_buckets: int | None = None) -> None:
    """Write ``log`` as the load named ``load`` of the grouped dataset at
    ``path``, in place of an earlier load of that name. Without ``n_buckets``
    their number follows the rows."""
    n_buckets = n_buckets or buckets_for(log.count())
    name, group = _group_column(grouping, n_buckets)
    (
        log.withColumns({"buckets": F.lit(n_buckets), name: group})
        .hint("rebalance", name)
        .sortWithinPartitions(name, GROUPINGS[grouping])
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("buckets", name)
        .parquet(os.path.join(path, f"load={load}"))
    )


def current_loads(spark: SparkSession, path: str) -> tuple[list[str], int]:
    """Names of the loads that make up the dataset, and the number of notes
    that say so. A load that replaces others counts from its note on."""
    if not path_exists(spark, path):
        return [], 0
    # loads first: one that is replaced in between is still complete
    loads = [f.removeprefix("load=") for f in list_folders(spark, path) if f.startswith("load=")]
    notes = [n.split("\n") for n in read_texts(spark, os.path.join(path, NOTES))]
    done = [n for n in notes if n[-1] == "end"]
    replaced, new = {x for n in done for x in n[1:-1]}, {n[0] for n in done}
    missing = new - set(loads) - replaced
    return sorted(x for x in [*loads, *missing] if x not in replaced and (x in new or not x.startswith("whole-"))), len(notes)


def _replace(log: DataFrame, path: str, grouping: str, old: list[str], notes: int, n_buckets: int | None) -> None:
    """Write ``log`` as a new load that takes the place of the loads ``old``.
    Fails, and changes nothing, if another replacement came first."""
    load = f"whole-{uuid.uuid4().hex[:12]}"
    write_load(log, path, grouping, load, n_buckets)
    create_text(log.sparkSession, os.path.join(path, NOTES, f"{notes:08d}"), "\n".join([load, *old, "end"]))


def write_grouped(log: DataFrame, root: str, grouping: str, n_buckets: int | None = None) -> str:
    """Write the whole log grouped by ``grouping`` under ``root/grouping``, in
    place of all that the dataset holds; returns the dataset's path."""
    path = os.path.join(root, grouping)
    _replace(log, path, grouping, *current_loads(log.sparkSession, path), n_buckets)
    return path


def partition_log(log: DataFrame, root: str, n_buckets: int | None = None) -> dict[str, str]:
    """Write all three groupings; returns their paths."""
    return {g: write_grouped(log, root, g, n_buckets) for g in GROUPINGS}


def compact(spark: SparkSession, path: str, grouping: str = "seller", n_buckets: int | None = None) -> int:
    """Turn the finished loads of the dataset at ``path`` into one, with buckets
    for all of its rows; returns how many loads it replaces. Streams may append
    and readers read meanwhile. Folders of replaced loads stay: delete them when
    no reader that began before is left."""
    loads, notes = current_loads(spark, path)
    done = [x for x in loads if path_exists(spark, os.path.join(path, f"load={x}", "_SUCCESS"))]
    if len(done) < 2:
        return 0
    _replace(_read(spark, path, [f"load={x}" for x in done]), path, grouping, done, notes, n_buckets)
    return len(done)


def _read(spark: SparkSession, path: str, folders: list[str], *groups: str) -> DataFrame:
    """The log rows in some folders of a dataset, with the columns ``groups``."""
    schema = T.StructType([*USER_LOG_SCHEMA.fields, *(T.StructField(g, T.IntegerType()) for g in groups)])
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*[os.path.join(path, f) for f in folders]).select(*schema.names)


def read_grouped(spark: SparkSession, path: str) -> DataFrame:
    """A grouped dataset read back with the log's seven columns."""
    return _read(spark, path, [f"load={x}" for x in current_loads(spark, path)[0]])


def scan_seller(spark: SparkSession, path: str, seller_id: int) -> DataFrame:
    """All rows of one seller from the seller-grouped dataset. Only the seller's
    bucket of each load is listed and read."""
    code = spark.range(1).select(F.xxhash64(F.lit(seller_id).cast("bigint"))).first()[0]
    folders, buckets = [], set()
    for load in current_loads(spark, path)[0]:
        for counted in list_folders(spark, os.path.join(path, f"load={load}")):
            if counted.startswith("buckets="):
                bucket = code % int(counted.removeprefix("buckets="))
                folder = os.path.join(f"load={load}", counted, f"seller_bucket={bucket}")
                if path_exists(spark, os.path.join(path, folder)):
                    folders.append(folder)
                    buckets.add(bucket)
    rows = _read(spark, path, folders, "seller_bucket")
    return rows.where(F.col("seller_bucket").isin(*buckets) & (F.col("seller_id") == seller_id)).select(*USER_LOG_COLUMNS)


PARTITION_LOG_SQL = "SELECT * FROM user_log"
SCAN_LOG_PARTITION_SQL = "SELECT * FROM user_log WHERE seller_id = 3386"
