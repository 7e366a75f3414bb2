"""Properties of the jobs whose values depend on a fit or an estimate:
they are checked against exact counts, the scoring table and each other."""

from __future__ import annotations

import os

import pytest

from rebuyer.plans import jobs

from tests.duck import run_sql


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_approx_buyers_within_stated_error(spark, small, data_root):
    for folder in (small, os.path.join(data_root, "odd")):
        if not os.path.isdir(folder):
            continue
        exact = {
            r.seller_id: r.n
            for r in run_sql(
                "SELECT seller_id, count(DISTINCT CASE WHEN action_type = 2 THEN user_id END) AS n FROM user_log GROUP BY seller_id",
                folder,
            ).itertuples()
        }
        got = {r["seller_id"]: r["buyers_estimate"] for r in jobs.approx_seller_buyers(spark, folder).collect()}
        assert set(got) == set(exact)
        for s, n in exact.items():
            assert abs(got[s] - n) <= max(2, 0.05 * n)


def test_train_predict_and_round_trip(spark, small):
    metrics = jobs.train_ensemble(spark, small).collect()
    assert {(r["fold"], r["model"]) for r in metrics} == {(f, m) for f in range(5) for m in ("svm", "rf", "blend")}
    assert all(r["auc"] is None or 0.0 <= r["auc"] <= 1.0 for r in metrics)
    n_train = run_sql("SELECT count(*) AS n FROM (SELECT DISTINCT user_id, seller_id FROM train_pairs)", small).n[0]
    assert sum(r["n_rows"] for r in metrics if r["model"] == "rf") == n_train

    held = jobs.cross_validate(spark, small).collect()
    assert len(held) == n_train == len({(r["user_id"], r["seller_id"]) for r in held})
    assert all(0.0 <= r["svm_score"] <= 1.0 and 0.0 <= r["rf_score"] <= 1.0 for r in held)

    pred = jobs.predict_pairs(spark, small).collect()
    n_test = run_sql("SELECT count(*) AS n FROM test_pairs", small).n[0]
    assert len(pred) == n_test
    assert all(0.0 <= r["score"] <= 1.0 and r["label"] == (1 if r["score"] > 0.5 else 0) for r in pred)
    by_pair = {}
    for r in pred:
        by_pair.setdefault((r["user_id"], r["seller_id"]), set()).add((r["label"], r["score"]))
    assert all(len(v) == 1 for v in by_pair.values())


def test_model_round_trip_is_exact(spark, small):
    rows = jobs.model_roundtrip(spark, small).collect()
    n_test = run_sql("SELECT count(*) AS n FROM (SELECT DISTINCT user_id, seller_id FROM test_pairs)", small).n[0]
    assert len(rows) == n_test
    assert all(r["score_before"] == r["score_after"] for r in rows)


def test_single_learners_score_every_test_pair(spark, small):
    n_test = run_sql("SELECT count(*) AS n FROM (SELECT DISTINCT user_id, seller_id FROM test_pairs)", small).n[0]
    for job in (jobs.random_forest_scores, jobs.kernel_svm_scores):
        rows = job(spark, small).collect()
        assert len(rows) == n_test
        assert all(r["score"] is not None and 0.0 <= r["score"] <= 1.0 for r in rows)


def test_forest_importances_cover_selected_features(spark, small):
    rows = jobs.forest_feature_importance(spark, small).collect()
    assert len(rows) == 5 * 23
    for fold in range(5):
        mine = [r for r in rows if r["fold"] == fold]
        assert len({r["feature_index"] for r in mine}) == 23
        assert abs(sum(r["importance"] for r in mine) - 1.0) < 1e-9 or sum(r["importance"] for r in mine) == 0.0
