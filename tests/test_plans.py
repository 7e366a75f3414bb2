"""The feature plan stays inside the JVM and reads the raw log once."""

from __future__ import annotations

import os

import pytest

from rebuyer.operators import activity, demographics
from rebuyer.operators.quality import orphan_candidates
from rebuyer.plans import jobs
from rebuyer.plans.features import FeatureTables, build_features
from rebuyer.schemas import USER_LOG_SCHEMA
from rebuyer.sources.staging import stage
from rebuyer.sources.tables import profiles, read_table

from tests.golden import frames


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_plan_has_no_python_udf_or_cartesian(spark):
    log, info, pairs = frames(spark)
    plan = _plan(build_features(log, info, pairs))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_staged_feature_plan_reads_only_staged_tables(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    log, info, pairs = (read_table(spark, folder, n) for n in ("user_log", "user_info", "train_pairs"))
    df = build_features(log, info, pairs, stage_dir=os.path.join(scratch, "stage"))
    df.collect()
    plan = _plan(df)
    assert "user_log.parquet" not in plan
    assert "activity_cube" in plan and "pair_totals" in plan


def test_log_scan_prunes_unused_columns(spark, data_root):
    from rebuyer.operators.activity import activity_cube

    log = read_table(spark, os.path.join(data_root, "sf0.001"), "user_log")
    plan = _plan(activity_cube(log))
    assert "ReadSchema: struct<user_id:bigint,item_id:bigint,cat_id:bigint,seller_id:bigint,time_stamp:int,action_type:int>" in plan


def test_ordered_scans_never_use_a_single_partition(spark):
    from pyspark.sql import functions as F

    from rebuyer.operators.metrics import roc_auc, stack_models
    from rebuyer.operators.selection import stratified_folds

    pairs = spark.range(500).select(
        F.col("id").alias("user_id"), (F.col("id") % 7).alias("seller_id"), (F.col("id") % 5 == 0).cast("int").alias("label")
    )
    scored = pairs.select(
        "user_id", "seller_id", "label", (F.col("user_id") % 3).cast("int").alias("fold"),
        ((F.col("user_id") * 37 % 101) / 101).alias("svm_score"), ((F.col("user_id") * 11 % 61) / 61).alias("rf_score"),
    )
    for df in (stratified_folds(pairs), roc_auc(stack_models(scored))):
        df.collect()
        assert "SinglePartition" not in _plan(df)


@pytest.mark.parametrize(
    "job",
    [
        jobs.pair_purchase_days, jobs.distinct_keys, jobs.active_categories, jobs.item_candidate_sales,
        jobs.seller_item_sales_stats, jobs.seller_demographic_mode, jobs.top_sellers_by_repeat_buyers,
    ],
)
def test_counts_of_purchases_read_only_purchases(spark, data_root, job):
    plan = job(spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan" in line and "action_type" in line]
    assert scans and all("EqualTo(action_type,2)" in line for line in scans)


def test_candidates_filter_the_log_before_it_is_shuffled(spark):
    """A made-up log in which one pair in fifty is a candidate."""
    log = spark.createDataFrame([(u, u % 50, u % 5, u % 90, None, 1101, 2) for u in range(20_000)], USER_LOG_SCHEMA)
    pairs = log.where("user_id % 50 = 0").select("user_id", "seller_id")
    found = activity.candidate_purchases(log, pairs)
    assert found.count() == 400 <= activity.may_match(log, pairs).count() < 600
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(activity.candidate_purchases(log, pairs))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plan.index("SortMergeJoin") < plan.index("Exchange hashpartitioning(user_id") < plan.index("BroadcastHashJoin")


def test_pairs_of_a_hot_seller_are_split_in_the_join(spark, scratch):
    """Made-up purchases, two thirds of them at seller 1."""
    rows = [(u, u % 50, u % 5, 1 if u % 3 else 2 + u % 40, None, 1101 + u % 9, 2) for u in range(60_000)]
    log = spark.createDataFrame(rows, USER_LOG_SCHEMA)
    info = spark.createDataFrame([(u, u % 8, u % 2) for u in range(0, 60_000, 2)], "user_id long, age_range int, gender int")
    pairs = log.select("user_id", "seller_id")
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        profile = stage(profiles(info), scratch, "profiles")
        modes = stage(demographics.seller_modes(activity.purchase_pairs(log), profile), scratch, "modes")
        imputed = demographics.impute_seller_mode(log.repartition(8), pairs, profile, modes)
        got = imputed.collect()
        plan = imputed._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    assert len(got) == len(rows) and all(r["gender"] == 0 for r in got if r["seller_id"] == 1)
    assert "skew=true" in plan


def test_two_populations_share_one_pass_over_the_log(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    log, info, train, test = (read_table(spark, folder, n) for n in ("user_log", "user_info", "train_pairs", "test_pairs"))
    tables = FeatureTables(log, info, train, os.path.join(scratch, "train"))
    other = tables.for_population(test, os.path.join(scratch, "test"))

    def rows(df) -> list[list[str]]:
        return sorted([f"{v:.10g}" if isinstance(v, float) else str(v) for v in row] for row in df.collect())

    for name, found, pairs in (("one", other, test), ("two", tables, train)):
        assert rows(found.own_features()) == rows(build_features(log, info, pairs, stage_dir=os.path.join(scratch, name)))
    assert not {"activity_cube", "pair_totals", "category_stats"} & set(os.listdir(os.path.join(scratch, "test")))


def test_orphan_check_adds_up_the_log_before_it_is_joined(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    tables = [read_table(spark, folder, n) for n in ("user_log", "user_info", "train_pairs", "test_pairs")]
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joins = [line for line in _plan(orphan_candidates(*tables)).split("\n") if "SortMergeJoin" in line]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert joins and not any("LeftSemi" in line for line in joins)
