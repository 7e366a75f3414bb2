"""Ingestion, the grouped store, sinks and stored tables."""

from __future__ import annotations

import gzip
import os

import pytest
from pyspark.sql import functions as F

from rebuyer.plans.jobs import write_feature_table
from rebuyer.schemas import USER_LOG_SCHEMA
from rebuyer.sources import ingest, store
from rebuyer.sources.tables import read_csv_table


def _write_csv(folder, name, text):
    path = os.path.join(folder, f"{name}.csv")
    with open(path, "w") as fh:
        fh.write(text)
    return path


def test_ingest_user_log_quarantines_bad_rows(spark, scratch):
    # Made-up delivered rows: two valid copies, a bad action, a bad day code
    # (30 February and day 0), a missing id, 29 February, which is valid, a
    # brand that is no number and a line with an eighth field.
    text = (
        "a,b,c,d,e,f,g\n"
        "1,10,100,7,500,1111,2\n"
        "1,10,100,7,500,1111,2\n"
        "1,10,100,7,,1111,5\n"
        "2,10,100,7,500,230,0\n"
        "2,10,100,7,500,0,0\n"
        ",10,100,7,500,1111,0\n"
        "3,11,100,8,,229,3\n"
        "4,11,100,8,5x0,1111,3\n"
        "4,11,100,8,,1111,3,0\n"
    )
    path = _write_csv(scratch, "user_log", text)
    out = os.path.join(scratch, "out")
    clean = ingest.ingest_user_log(spark, path, out)
    assert sorted(r["user_id"] for r in clean.collect()) == [1, 1, 3]
    bad = ingest.quarantined(spark, out).collect()
    assert sorted(r["raw_line"] for r in bad if r["raw_line"]) == ["4,11,100,8,,1111,3,0", "4,11,100,8,5x0,1111,3"]
    assert sorted(r["reason"] for r in bad) == [
        "damaged line", "damaged line", "missing id", "not a calendar day", "not a calendar day", "unknown action code"]
    again = ingest.ingest_user_log(spark, path, out)
    assert again.count() == 3


def test_ingest_user_info_collapses_copies_and_quarantines_conflicts(spark, scratch):
    text = "user_id,age_range,gender\n1,6,1\n1,6,1\n2,,\n2,,\n3,4,0\n3,5,0\n4,0,2\n"
    path = _write_csv(scratch, "user_info", text)
    clean = ingest.ingest_user_info(spark, path, os.path.join(scratch, "out"))
    assert sorted(tuple(r) for r in clean.collect()) == [(1, 6, 1), (2, None, None), (4, 0, 2)]


def test_ingest_pairs_roles_and_conflicts(spark, scratch):
    train = _write_csv(scratch, "train_pairs", "u,s,l\n1,7,1\n1,7,1\n2,7,0\n2,8,1\n2,8,0\n3,9,2\n5,5,0\n")
    test = _write_csv(scratch, "test_pairs", "u,s\n4,4\n4,4\n5,5\n")
    got = ingest.ingest_pairs(spark, train, test, os.path.join(scratch, "out"))
    assert sorted(tuple(r) for r in got.collect()) == [(1, 7, "train", 1, 2), (2, 7, "train", 0, 1), (4, 4, "test", None, 2)]


def test_grouped_store_round_trip_and_pruned_scan(spark, scratch):
    rows = [(u, u * 10 + s, s % 3, s, None, 1100 + u % 20, u % 4) for u in range(40) for s in range(6)]
    rows += rows[:5]
    log = spark.createDataFrame(rows, USER_LOG_SCHEMA)
    paths = store.partition_log(log, os.path.join(scratch, "store"), n_buckets=4)
    for p in paths.values():
        assert sorted(store.read_grouped(spark, p).collect()) == sorted(log.collect())
    store.partition_log(log, os.path.join(scratch, "store"), n_buckets=4)
    assert store.read_grouped(spark, paths["seller"]).count() == len(rows)
    scan = store.scan_seller(spark, paths["seller"], 3)
    assert sorted(scan.collect()) == sorted(r for r in log.collect() if r["seller_id"] == 3)
    plan = scan._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(seller_bucket" in plan
    buckets = {r["seller_bucket"] for r in spark.read.parquet(paths["seller"]).select("seller_bucket", "seller_id").distinct().where("seller_id = 3").collect()}
    assert len(buckets) == 1
    assert store.scan_seller(spark, paths["seller"], 99).count() == 0


def test_buckets_grow_with_the_rows():
    assert store.buckets_for(0) == store.buckets_for(store.BUCKET_ROWS) == store.LEAST_BUCKETS
    for rows in (10**9, 10**12):
        assert store.BUCKET_ROWS / 2 < rows / store.buckets_for(rows) <= store.BUCKET_ROWS


def test_compaction_keeps_every_row_for_every_reader(spark, scratch):
    def log(first, n):
        return spark.createDataFrame([(u, u, 1, u % 5, None, 1111, 2) for u in range(first, first + n)] * 2, USER_LOG_SCHEMA)

    def sellers(df):
        return sorted(r["user_id"] for r in df.collect())

    path = store.write_grouped(log(0, 20), scratch, "seller", n_buckets=2)
    for i, n_buckets in enumerate((4, 8)):  # loads with unlike numbers of buckets
        store.write_load(log(20 + 10 * i, 10), path, "seller", f"stream-{i}", n_buckets)
    early, every = store.read_grouped(spark, path), sorted([*range(40)] * 2)
    one = [u for u in every if u % 5 == 3]
    assert sellers(early) == every and sellers(store.scan_seller(spark, path, 3)) == one

    loads, notes = store.current_loads(spark, path)
    assert store.compact(spark, path, n_buckets=16) == 3
    assert len(store.current_loads(spark, path)[0]) == 1
    late = store.scan_seller(spark, path, 3)
    assert sellers(early) == sellers(store.read_grouped(spark, path)) == every and sellers(late) == one
    assert all("buckets=16" in f for f in late.inputFiles())

    # a batch that its stream writes again does not come back; a new one counts
    store.write_load(log(20, 10), path, "seller", "stream-0", 4)
    store.write_load(log(40, 1), path, "seller", "stream-2", 4)
    assert sellers(store.read_grouped(spark, path)) == [*every, 40, 40]
    # a second compaction of the same loads comes too late and changes nothing
    with pytest.raises(Exception, match="exist"):
        store._replace(log(0, 40), path, "seller", loads, notes, 4)
    assert sellers(store.read_grouped(spark, path)) == [*every, 40, 40]


def test_store_of_an_empty_log(spark, scratch):
    path = store.write_grouped(spark.createDataFrame([], USER_LOG_SCHEMA), scratch, "seller")
    assert store.read_grouped(spark, path).count() == store.scan_seller(spark, path, 3).count() == store.compact(spark, path) == 0


def test_feature_table_round_trip_keeps_types_and_nulls(spark, scratch):
    df = spark.createDataFrame([(1, 2, None, 0.1 + 0.2), (3, 4, 5, None)], "user_id long, seller_id long, f int, g double")
    back = write_feature_table(df, os.path.join(scratch, "t"))
    assert back.schema == df.schema and sorted(back.collect(), key=str) == sorted(df.collect(), key=str)
    back = write_feature_table(df.where(F.col("user_id") == 1), os.path.join(scratch, "t"))
    assert back.count() == 1


def test_csv_binds_columns_by_position(spark, scratch):
    path = _write_csv(scratch, "log", "x1,x2,x3,x4,x5,x6,x7\n1,2,3,4,,1111,2\n")
    (row,) = read_csv_table(spark, path, "user_log").collect()
    assert row["seller_id"] == 4 and row["brand_id"] is None and row["action_type"] == 2


def test_csv_log_in_parts_and_compressed(spark, scratch):
    # Made-up lines: two sound ones, one without an item, one with quotes.
    lines = ["1,2,3,4,,1111,2", "1,2,3,4,5,9999,7", "1,,3,4,5,1111,2", '1,"2",3,4,5,1111,2']
    os.mkdir(os.path.join(scratch, "log"))
    _write_csv(os.path.join(scratch, "log"), "part-0", "h\n" + "\n".join(lines[:2]) + "\n")
    with gzip.open(os.path.join(scratch, "log", "part-1.csv.gz"), "wt") as fh:
        fh.write("h\n" + "\n".join(lines[2:]) + "\n")
    got = sorted((tuple(r) for r in ingest.load_csv_log(spark, os.path.join(scratch, "log")).collect()), key=str)
    none = (None,) * 7
    assert got == sorted([(1, 2, 3, 4, None, 1111, 2, None), (1, 2, 3, 4, 5, 9999, 7, None), (*none, lines[2]), (*none, lines[3])], key=str)
    clean = ingest.ingest_user_log(spark, os.path.join(scratch, "log"), os.path.join(scratch, "out"))
    assert clean.count() == 1
