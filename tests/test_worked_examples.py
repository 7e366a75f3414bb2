"""Jobs on a few made-up rows whose results are worked out by hand."""

from __future__ import annotations

import os
import statistics
import tempfile

import pytest

from rebuyer.plans import features, jobs
from rebuyer.schemas import FEATURES, TABLE_SCHEMAS
from rebuyer.sources.tables import candidates

#: user_id, item_id, cat_id, seller_id, brand_id, time_stamp, action_type
LOG = [
    (1, 10, 5, 7, 100, 1110, 2),
    (1, 10, 5, 7, 100, 1111, 2),
    (1, 10, 5, 7, 100, 1111, 2),  # bought twice on one day
    (2, 10, 5, 7, 100, 1111, 2),
    (2, 11, 5, 7, None, 1109, 0),
    (3, 20, 6, 8, 200, 1101, 2),
    (3, 20, 6, 8, 200, 1104, 2),
    (4, 20, 6, 8, 200, 1111, 0),
    (4, 20, 6, 8, 300, 1109, 1),
    (5, 20, 6, 8, None, 1109, 2),
    (6, 21, 6, 8, None, 1132, 0),  # no such day
]
TABLES = {
    "user_log": LOG,
    "user_info": [(1, 3, 0), (1, 3, 0), (2, 5, 1), (4, 2, 1)],
    "train_pairs": [(1, 7, 1), (2, 7, 0), (3, 8, 1)],
    "test_pairs": [(4, 8), (4, 8), (2, 7), (9, 9)],
    "holdout_scores": [(1, 7, 0, 0.875, 0.625), (2, 7, 0, 0.625, 0.125), (3, 8, 1, 0.5, 0.625)],
    "fold_scores": [(4, 8, 0, 1.0, 0.5), (4, 8, 1, 0.5, 0.5), (1, 7, 0, 0.3, 0.3), (2, 7, 0, 0.4, 0.6), (3, 7, 0, 0.2, 0.4)],
}


def _write(spark, tables) -> str:
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, rows in tables.items():
        spark.createDataFrame(rows, TABLE_SCHEMAS[name]).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


@pytest.fixture(scope="module")
def tiny(spark):
    return _write(spark, TABLES)


def _rows(df):
    return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect()), key=repr)


EXPECTED = {
    jobs.composite_key: [(1, 7, "1+7", 1, 7), (2, 7, "2+7", 2, 7), (3, 8, "3+8", 3, 8)],
    # every action of the scored pairs; a pair sent twice does not repeat them
    jobs.lookup_entity: [LOG[3], LOG[4], LOG[7], LOG[8]],
    jobs.purchases_with_profile: [
        *[(*r, 3, 0) for r in LOG[:3]],
        (*LOG[3], 5, 1),
        *[(*r, None, None) for r in (LOG[5], LOG[6], LOG[9])],
    ],
    jobs.orphan_candidates: [(3, 8, "train", 2, 2, False), (4, 8, "test", 2, 0, True), (9, 9, "test", 0, 0, False)],
    jobs.top_sellers_by_repeat_buyers: [(1, 7, 2, 1, 0.5), (2, 8, 2, 1, 0.5)],
    jobs.brand_repeat_stats: [(100, 2, 1, 0.75), (200, 1, 1, 0.0), (300, 0, 0, None)],
    # first bought on the sales day, and before it
    jobs.seller_repeat_rate_by_day: [(7, 1, 0, 0.0, 1, 1, 1.0), (8, 0, 0, None, 1, 1, 1.0)],
    # pairs came back after 1 and 3 days; one could be watched for 2 days only
    jobs.repeat_purchase_curve: [(1, 3, 1, 0.333333333), (2, 2, 0, 0.333333333), (3, 1, 1, 1.0)],
    # a score of exactly one half counts as 0
    jobs.confusion_counts: [
        (0, "blend", 1, 0, 0, 1),
        (0, "rf", 1, 0, 0, 1),
        (0, "svm", 0, 1, 0, 1),
        (1, "blend", 0, 0, 0, 1),
        (1, "rf", 0, 0, 0, 1),
        (1, "svm", 0, 0, 1, 0),
    ],
    jobs.holdout_calibration: [(3, 0.3, 0.4, 1, 0, 0.375, 0.0), (5, 0.5, 0.6, 1, 1, 0.5625, 1.0), (7, 0.7, 0.8, 1, 1, 0.75, 1.0)],
    jobs.attach_predictions: [(2, 7, 0), (4, 8, 1), (4, 8, 1), (9, 9, None)],
    jobs.seller_target_list: [(7, 1, 2, 0.5, 0.5), (7, 2, 1, 0.3, 0.8), (7, 3, 3, 0.3, 1.1), (8, 1, 4, 0.625, 0.625)],
}


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_worked_out_by_hand(spark, tiny, job):
    assert _rows(job(spark, tiny)) == sorted(EXPECTED[job], key=repr)


def test_backtest_labels_come_from_after_the_cutoff_and_features_from_before(spark, tiny):
    got = {(r.user_id, r.seller_id): r for r in jobs.build_backtest_features(spark, tiny, 1110).collect()}
    assert {k: (r.label, r.pair_buys, r.seller_buyers, r.user_buy_days) for k, r in got.items()} == {
        (1, 7): (1, 1, 1, 1),
        (3, 8): (0, 2, 2, 2),
        (5, 8): (0, 1, 2, 1),
    }
    past = _write(spark, TABLES | {"user_log": [r for r in LOG if r[5] <= 1110]})
    alone = {(r.user_id, r.seller_id): r for r in jobs.build_backtest_features(spark, past, 1110).collect()}
    assert {k: r[3:] for k, r in alone.items()} == {k: r[3:] for k, r in got.items()}
    assert not any(r.label for r in alone.values())


def test_scoring_in_batches_gives_the_same_features(spark, tiny, scratch):
    whole = _rows(jobs.build_features_population(spark, tiny))
    log, info, train, test = (spark.createDataFrame(TABLES[t], TABLE_SCHEMAS[t]) for t in ("user_log", "user_info", "train_pairs", "test_pairs"))
    population = candidates(train).unionByName(candidates(test))
    batches = []
    for i, batch in enumerate((test.where("user_id = 4"), test.where("user_id != 4"))):
        batches += _rows(features.build_features(log, info, batch, population=population, stage_dir=os.path.join(scratch, str(i))))
    assert len(whole) == 3 and sorted(batches, key=repr) == whole


def test_drift_is_the_mean_and_deviation_of_both_tables(spark, tiny):
    tables = [[[r[f] or 0.0 for r in rows] for f in FEATURES] for rows in (jobs.build_features(spark, tiny).collect(), jobs.build_scoring_features(spark, tiny).collect())]
    want = [(i, f, *[x for t in tables for x in (statistics.fmean(t[i]), statistics.pstdev(t[i]))]) for i, f in enumerate(FEATURES)]
    got = sorted(tuple(r) for r in jobs.pair_feature_drift(spark, tiny).collect())
    assert [r[:2] for r in got] == [r[:2] for r in want]
    assert [r[2:] for r in got] == [pytest.approx(r[2:]) for r in want]
