"""Small worked cases of the selection, scaling and evaluation steps, and
brute-force checks of the distributed running totals."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rebuyer.operators.metrics import blend_predict, roc_auc, roc_points, stack_models
from rebuyer.operators.ordering import ranks, running_sums
from rebuyer.operators.selection import chi2_scores, select_k_best, standardize, stratified_folds


def _one_feature(spark, xs, labels):
    rows = [(float(x), int(y)) for x, y in zip(xs, labels)]
    return spark.createDataFrame(rows, "f double, label int")


def test_chi2_treats_values_as_frequencies(spark):
    df = _one_feature(spark, [1, 2, 3, 6], [0, 0, 1, 1])
    (row,) = chi2_scores(df, ["f"]).collect()
    assert row["score"] == pytest.approx(3.0)


def test_chi2_all_zero_feature_is_null_and_ranked_last(spark):
    df = spark.createDataFrame([(0.0, 1.0, 0), (0.0, 2.0, 1), (0.0, 4.0, 1)], "z double, f double, label int")
    scores = chi2_scores(df, ["z", "f"])
    assert {r["feature"]: r["score"] for r in scores.collect()}["z"] is None
    assert [r["feature"] for r in select_k_best(scores, 1).collect()] == ["f"]


def test_population_deviation(spark):
    (row,) = standardize(_one_feature(spark, [1, 2, 3, 6], [0, 0, 1, 1]), ["f"]).collect()
    assert row["mean"] == pytest.approx(3.0)
    assert row["std"] == pytest.approx(1.870829, abs=1e-6)


def _scores(spark, svm, labels, rf=None):
    rf = rf or svm
    rows = [(i, 1, 0, float(s), float(r), int(y)) for i, (s, r, y) in enumerate(zip(svm, rf, labels))]
    return spark.createDataFrame(rows, "user_id long, seller_id long, fold int, svm_score double, rf_score double, label int")


def test_auc_counts_ties_half(spark):
    df = _scores(spark, [0.9, 0.8, 0.8, 0.4, 0.4, 0.1], [1, 0, 1, 1, 0, 0])
    got = {r["model"]: r["auc"] for r in roc_auc(stack_models(df)).collect()}
    assert got["svm"] == pytest.approx(7 / 9)


def test_auc_is_null_without_both_labels(spark):
    df = _scores(spark, [0.9, 0.8], [1, 1])
    assert all(r["auc"] is None for r in roc_auc(stack_models(df)).collect())


def test_roc_points_reach_one(spark):
    df = _scores(spark, [0.9, 0.8, 0.8, 0.4, 0.4, 0.1], [1, 0, 1, 1, 0, 0])
    pts = sorted((r["threshold"], r["fpr"], r["tpr"]) for r in roc_points(stack_models(df)).where("model = 'svm'").collect())
    assert pts[0] == (0.1, 1.0, 1.0)
    assert pts[-1] == pytest.approx((0.9, 0.0, 1 / 3))


def test_blend_half_rounds_to_zero(spark):
    rows = [(1, 2, f, 0.25, 0.75) for f in range(5)]
    df = spark.createDataFrame(rows, "user_id long, seller_id long, fold int, svm_score double, rf_score double")
    (row,) = blend_predict(df).collect()
    assert row["score"] == pytest.approx(0.5) and row["label"] == 0


def test_running_sums_match_brute_force(spark):
    rng = random.Random(3)
    rows = [(rng.randint(0, 2), i, rng.randint(1, 5)) for i in rng.sample(range(10_000), 700)]
    df = spark.createDataFrame(rows, "g int, k long, v long")
    got = {(r["g"], r["k"]): r["cum_v"] for r in running_sums(df, ["g"], ["k"], ["v"], n_ranges=16).collect()}
    for g, k, _ in rows:
        assert got[(g, k)] == sum(v for gg, kk, v in rows if gg == g and kk <= k)
    desc = {(r["g"], r["k"]): r["cum_v"] for r in running_sums(df, ["g"], ["k"], ["v"], descending=True).collect()}
    for g, k, _ in rows:
        assert desc[(g, k)] == sum(v for gg, kk, v in rows if gg == g and kk >= k)


def test_ranks_with_repeated_lead_column(spark):
    rows = [(1, u, s) for u in range(30) for s in (5, 3, 9)]
    df = spark.createDataFrame(rows, "g int, user_id long, seller_id long")
    got = sorted((r["rank"], r["user_id"], r["seller_id"]) for r in ranks(df, ["g"], ["user_id", "seller_id"], 8).collect())
    assert [(u, s) for _, u, s in got] == sorted((u, s) for _, u, s in rows)
    assert [r for r, _, _ in got] == list(range(1, 91))


def test_stratified_folds_are_balanced_blocks(spark):
    rows = [(u, u % 7, 1 if u % 4 == 0 else 0) for u in range(203)]
    df = spark.createDataFrame(rows, T.StructType([
        T.StructField("user_id", T.LongType()), T.StructField("seller_id", T.LongType()),
        T.StructField("label", T.IntegerType())]))
    folds = stratified_folds(df).collect()
    for label in (0, 1):
        mine = sorted((r["user_id"], r["seller_id"], r["fold"]) for r in folds if r["label"] == label)
        seq = [f for _, _, f in mine]
        assert seq == sorted(seq)
        sizes = [seq.count(f) for f in range(5)]
        assert max(sizes) - min(sizes) <= 1


def test_folds_ignore_partitioning(spark):
    rows = [(u, 1, u % 3 == 0 and 1 or 0) for u in range(100)]
    df = spark.createDataFrame(rows, "user_id long, seller_id long, label int")
    a = sorted(stratified_folds(df).collect())
    b = sorted(stratified_folds(df.repartition(7, F.col("user_id"))).collect())
    assert a == b


def test_scale_settings_grow_with_input():
    from rebuyer.session import scale_settings

    small = scale_settings(10 << 20)
    big = scale_settings(100 << 40)
    assert small["spark.sql.shuffle.partitions"] == "8"
    assert big["spark.sql.shuffle.partitions"] == "100000"
    assert int(scale_settings(10 << 40)["spark.sql.shuffle.partitions"]) == 10 * 1024


from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(0, 2), st.sampled_from([0.1, 0.25, 0.5, 0.5, 0.75, 0.9]), st.integers(0, 1)), min_size=1, max_size=80))
def test_auc_and_roc_match_brute_force(spark, rows):
    data = [(i, 1, f, s, 1.0 - s, y) for i, (f, s, y) in enumerate(rows)]
    df = spark.createDataFrame(data, "user_id long, seller_id long, fold int, svm_score double, rf_score double, label int")
    stacked = stack_models(df).where("model = 'svm'")
    got = {r["fold"]: r["auc"] for r in roc_auc(stacked).collect()}
    pts = {(r["fold"], r["threshold"]): (r["fpr"], r["tpr"]) for r in roc_points(stacked).collect()}
    for fold in {f for f, _, _ in rows}:
        pos = [s for f, s, y in rows if f == fold and y == 1]
        neg = [s for f, s, y in rows if f == fold and y == 0]
        if pos and neg:
            wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
            assert got[fold] == pytest.approx(wins / (len(pos) * len(neg)))
        else:
            assert got[fold] is None
        for t in {s for f, s, _ in rows if f == fold}:
            fpr, tpr = pts[(fold, t)]
            assert fpr == (pytest.approx(sum(n >= t for n in neg) / len(neg)) if neg else None)
            assert tpr == (pytest.approx(sum(p >= t for p in pos) / len(pos)) if pos else None)


def test_running_sums_place_nulls_like_the_ordering(spark):
    rows = [(0, None, 1), (0, 5, 2), (0, 1, 3), (0, None, 4), (0, 9, 5)] + [(0, i, 1) for i in range(10, 200)]
    df = spark.createDataFrame(rows, "g int, k long, v long")
    asc = {(r["k"], r["v"]): r["cum_v"] for r in running_sums(df, ["g"], ["k"], ["v"], n_ranges=8).collect()}
    nulls_total = 1 + 4
    assert {asc[(None, 1)], asc[(None, 4)]} <= {1, 4, 5} and max(asc[(None, 1)], asc[(None, 4)]) == nulls_total
    assert asc[(1, 3)] == nulls_total + 3
    desc = {(r["k"], r["v"]): r["cum_v"] for r in running_sums(df, ["g"], ["k"], ["v"], descending=True, n_ranges=8).collect()}
    total = sum(v for _, _, v in rows)
    assert max(desc[(None, 1)], desc[(None, 4)]) == total
    assert desc[(1, 3)] == total - nulls_total


def test_running_sums_use_more_tasks_for_more_rows(spark):
    from rebuyer.operators.ordering import PART

    def tasks(rows: int) -> int:
        df = spark.range(rows).selectExpr("0 AS g", "xxhash64(id) AS k", "1L AS v")
        found = running_sums(df, ["g"], ["k"], ["v"])
        assert found.agg(F.max("cum_v")).first()[0] == rows
        stored = next(p for p in found.inputFiles()).rsplit("/", 1)[0]
        return spark.read.parquet(stored).select(PART).distinct().count()

    small = {"advisoryPartitionSizeInBytes": "64k", "coalescePartitions.minPartitionSize": "64k", "coalescePartitions.parallelismFirst": "false"}
    before = {f"spark.sql.adaptive.{k}": spark.conf.get(f"spark.sql.adaptive.{k}") for k in small}
    for k, v in small.items():
        spark.conf.set(f"spark.sql.adaptive.{k}", v)
    try:
        assert tasks(200_000) > 2 * tasks(2_000)
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
