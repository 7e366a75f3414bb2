"""Features from an activity table that grows day by day."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from rebuyer.plans.features import build_features
from rebuyer.plans.increments import add_days, stored_activity
from rebuyer.sources.tables import read_table


def test_a_day_is_added_from_its_own_rows(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    log, info, pairs = (read_table(spark, folder, n) for n in ("user_log", "user_info", "train_pairs"))
    day, path = F.col("time_stamp"), os.path.join(scratch, "days")
    add_days(log.where(day != 1111), path)
    add_days(log.where(day == 1110).limit(3), path)  # an incomplete delivery
    add_days(log.where(day == 1110), path)  # and its correction
    kept = {f: os.path.getmtime(f) for f in _files(path) if "time_stamp=1111" not in f}
    add_days(log.where(day == 1111), path)
    assert {f: os.path.getmtime(f) for f in _files(path) if "time_stamp=1111" not in f} == kept, "other days are left alone"

    whole = build_features(log, info, pairs, stage_dir=os.path.join(scratch, "whole"))
    grown = build_features(None, info, pairs, stage_dir=os.path.join(scratch, "grown"), cube=stored_activity(spark, path))
    assert grown.schema == whole.schema
    rounded = [F.round(c, 9).alias(c) if kind == "double" else F.col(c) for c, kind in whole.dtypes]
    assert sorted(map(str, grown.select(rounded).collect())) == sorted(map(str, whole.select(rounded).collect()))


def _files(path: str) -> list[str]:
    return [os.path.join(d, f) for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")]
