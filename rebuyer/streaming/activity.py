"""Streaming ingestion and running statistics over the activity log.

The log arrives as Parquet files. Every job is a Structured Streaming query
with a checkpoint location, so a stopped job restarts from its saved offsets
and state:

* each batch is appended to the grouped store as a load of its own, beside
  what batch jobs wrote there; a replayed batch overwrites its own load;
* running statistics are stateful aggregations in update mode. Each batch's
  changed rows are written under ``batch_id=<n>`` by ``foreachBatch``; a
  replayed batch overwrites its own folder, so it is idempotent. The current
  table is the latest row per key, read back by :func:`current_table`.

No watermark is set: every row counts however late it arrives, and the state
is bounded by the keys (sellers; shopper-days; category-seller and
category-shopper-day keys), not by time.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rebuyer.functions.expressions import count_where, is_action
from rebuyer.schemas import CART, CLICK, FAVOURITE, PURCHASE, USER_LOG_SCHEMA
from rebuyer.sources.store import write_load

# Keeps the state of running tables on local disk, not on the executors' heap.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
}


def read_log_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """The log files arriving in ``source_dir`` as a stream, oldest first. A
    batch takes all files that wait, or ``files_per_batch`` of them."""
    reader = spark.readStream.schema(USER_LOG_SCHEMA).option("latestFirst", False)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def start_grouped_store(
    stream: DataFrame, store_path: str, checkpoint: str, n_buckets: int | None = None
) -> StreamingQuery:
    """Append arriving rows to the seller-grouped dataset at ``store_path``,
    which a batch job may have written; processes what is available, then
    stops. Loads are named by the checkpoint, so two streams can feed one
    dataset."""
    name = hashlib.sha1(checkpoint.encode()).hexdigest()[:12]

    def append(batch: DataFrame, batch_id: int) -> None:
        write_load(batch, store_path, "seller", f"stream-{name}-{batch_id}", n_buckets)

    return (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(append)
        .trigger(availableNow=True)
        .start()
    )


def _changelog_writer(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(path, f"batch_id={batch_id}"))

    return write


def start_running_table(aggregated: DataFrame, table_path: str, checkpoint: str) -> StreamingQuery:
    """Run a streaming aggregation in update mode, writing each batch's
    changed rows idempotently under ``table_path``."""
    for key, value in STATE_STORE.items():
        aggregated.sparkSession.conf.set(key, value)
    return (
        aggregated.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_changelog_writer(table_path))
        .trigger(availableNow=True)
        .start()
    )


def current_table(spark: SparkSession, table_path: str, key: list[str]) -> DataFrame:
    """The latest row of each key across all written batches."""
    log = spark.read.parquet(table_path)
    values = [c for c in log.columns if c not in key and c != "batch_id"]
    latest = log.groupBy(*key).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
    return latest.select(*key, *[F.col(f"_v.{c}").alias(c) for c in values])


def seller_counts_stream(stream: DataFrame) -> DataFrame:
    """Running clicks, cart adds, purchases and favourites per seller."""
    return stream.groupBy("seller_id").agg(
        count_where(is_action(CLICK)).cast("bigint").alias("clicks"),
        count_where(is_action(CART)).cast("bigint").alias("carts"),
        count_where(is_action(PURCHASE)).cast("bigint").alias("purchases"),
        count_where(is_action(FAVOURITE)).cast("bigint").alias("favourites"),
    )


def user_day_stream(stream: DataFrame) -> DataFrame:
    """Running action counts per (shopper, day): the per-shopper state from
    which distinct purchase and click days follow."""
    return stream.groupBy("user_id", "time_stamp").agg(
        count_where(is_action(PURCHASE)).cast("bigint").alias("buys"),
        count_where(is_action(FAVOURITE)).cast("bigint").alias("favs"),
        count_where(is_action(CART)).cast("bigint").alias("carts"),
        count_where(is_action(CLICK)).cast("bigint").alias("clicks"),
    )


def user_activity_from_days(user_days: DataFrame) -> DataFrame:
    """Per shopper: action counts and distinct purchase and click days. Rows
    without a day count as actions, not as a day."""
    dated = F.col("time_stamp").isNotNull()
    return user_days.groupBy("user_id").agg(
        F.sum("buys").cast("bigint").alias("user_buys"),
        F.sum("favs").cast("bigint").alias("user_favs"),
        F.sum("carts").cast("bigint").alias("user_carts"),
        F.sum("clicks").cast("bigint").alias("user_clicks"),
        count_where(dated & (F.col("buys") > 0)).cast("bigint").alias("user_buy_days"),
        count_where(dated & (F.col("clicks") > 0)).cast("bigint").alias("user_click_days"),
    )


def category_keys_stream(stream: DataFrame) -> DataFrame:
    """Running state of the category statistics in one aggregation: a
    'seller' key (cat, seller) with its purchase count for every row, and a
    'day' key (cat, user, day) for every purchase row."""
    keys = F.array(
        F.struct(F.lit("seller").alias("kind"), F.col("seller_id").alias("k1"), F.lit(-1).alias("k2")),
        F.when(
            is_action(PURCHASE),
            F.struct(F.lit("day").alias("kind"), F.col("user_id").alias("k1"), F.col("time_stamp").alias("k2")),
        ),
    )
    exploded = stream.select(
        "cat_id", is_action(PURCHASE).alias("_buy"), F.explode(F.filter(keys, lambda k: k.isNotNull())).alias("_k")
    )
    return exploded.groupBy("cat_id", F.col("_k.kind").alias("kind"), F.col("_k.k1").alias("k1"), F.col("_k.k2").alias("k2")).agg(
        count_where(F.col("_buy")).cast("bigint").alias("purchases")
    )


def category_stats_from_keys(keys: DataFrame) -> DataFrame:
    sellers = keys.where(F.col("kind") == "seller").groupBy("cat_id").agg(
        F.count("*").cast("bigint").alias("n_sellers"), F.sum("purchases").cast("bigint").alias("sales")
    )
    days = keys.where(F.col("kind") == "day").groupBy("cat_id", "k1").agg(F.count("*").alias("_days"))
    repeat = days.groupBy("cat_id").agg(count_where(F.col("_days") > 1).cast("bigint").alias("repeat_buyers"))
    return sellers.join(repeat, "cat_id", "left").select(
        "cat_id", "n_sellers", F.coalesce("repeat_buyers", F.lit(0)).cast("bigint").alias("repeat_buyers"), "sales"
    )
