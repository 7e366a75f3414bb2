"""The 31 features on the hand-made log match the expected values."""

from __future__ import annotations

import pytest

from rebuyer.plans.features import build_features
from rebuyer.schemas import FEATURES

from tests.golden import EXPECTED, frames


def _rows(df):
    return {(r["user_id"], r["seller_id"]): r for r in df.collect()}


def test_all_31_features(spark):
    log, info, pairs = frames(spark)
    rows = _rows(build_features(log, info, pairs))
    assert set(rows) == set(EXPECTED)
    for key, expected in EXPECTED.items():
        got = [rows[key][f] for f in FEATURES]
        for name, g, e in zip(FEATURES, got, expected):
            if e is None:
                assert g is None, (key, name, g)
            else:
                assert g == pytest.approx(e), (key, name, g, e)


def test_label_passes_through(spark):
    log, info, pairs = frames(spark)
    rows = _rows(build_features(log, info, pairs))
    assert rows[(1, 7)]["label"] == 1 and rows[(2, 8)]["label"] == 0


def test_all_actions_scope(spark):
    log, info, pairs = frames(spark)
    rows = _rows(build_features(log, info, pairs, pair_scope="all"))
    r = rows[(1, 7)]
    assert [r["pair_buy_days"], r["pair_favs"], r["pair_carts"], r["pair_buys"]] == [3, 1, 1, 4]


def test_result_ignores_partitioning(spark):
    log, info, pairs = frames(spark)
    a = sorted(build_features(log, info, pairs).collect())
    b = sorted(build_features(log.repartition(5), info.repartition(3), pairs.repartition(4)).collect())
    assert a == b


def test_candidates_without_history(spark):
    """A shopper with a profile but no log rows, and a seller with no log
    rows: counts are 0, demographics come from the profile, seller modes and
    item and category statistics are NULL."""
    from rebuyer.schemas import TRAIN_PAIRS_SCHEMA, USER_INFO_SCHEMA

    log, info, pairs = frames(spark)
    info = info.unionByName(spark.createDataFrame([(6, 3, 0), (6, 3, 0)], USER_INFO_SCHEMA))
    pairs = pairs.unionByName(spark.createDataFrame([(6, 7, 0), (1, 99, 0), (1, 99, 0)], TRAIN_PAIRS_SCHEMA))
    rows = _rows(build_features(log, info, pairs))
    assert len(rows) == 8
    r = rows[(6, 7)]
    assert [r[f] for f in FEATURES[:6]] == [0, 0, 0, 0, 0, 0]
    assert (r["user_age_range"], r["user_gender"]) == (3, 0)
    assert r["seller_sales"] == 6 and r["pair_buys"] == 0 and r["item_share_max"] is None
    s = rows[(1, 99)]
    assert [s[f] for f in ("seller_sales", "seller_buyers", "seller_repeat_buyers", "seller_favs", "seller_carts")] == [0] * 5
    assert s["seller_age_mode"] is None and s["item_sales_max"] is None and s["cat_sales_max"] is None
    assert s["user_buys"] == 4
