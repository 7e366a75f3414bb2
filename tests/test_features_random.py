"""The feature job equals its reference SQL on random small tables built
by the test, with repeated rows, unknown action codes, day codes that are
no calendar day, NULL profile fields, repeated candidates and candidates
without history. All rows are made up for the test."""

from __future__ import annotations

import os
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from rebuyer.plans import jobs
from rebuyer.plans.feature_sql import BUILD_FEATURES_SQL, BUILD_SCORING_FEATURES_SQL
from rebuyer.schemas import TEST_PAIRS_SCHEMA, TRAIN_PAIRS_SCHEMA, USER_INFO_SCHEMA, USER_LOG_SCHEMA

from tests.duck import assert_same

log_row = st.tuples(
    st.integers(1, 6),  # user
    st.integers(1, 9),  # item
    st.integers(1, 4),  # category
    st.integers(1, 4),  # seller
    st.one_of(st.none(), st.integers(1, 3)),  # brand
    st.sampled_from([1101, 1102, 1110, 1111, 1111, 230, 0]),  # day code
    st.sampled_from([0, 1, 2, 2, 2, 3, 7]),  # action code
)
info_row = st.tuples(st.integers(1, 7), st.one_of(st.none(), st.integers(0, 8)), st.one_of(st.none(), st.integers(0, 2)))
pair = st.tuples(st.integers(1, 7), st.integers(1, 5))


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    logs=st.lists(log_row, min_size=1, max_size=60),
    repeats=st.integers(0, 10),
    infos=st.lists(info_row, max_size=8),
    train=st.lists(st.tuples(pair, st.integers(0, 1)), min_size=1, max_size=10),
    test=st.lists(pair, min_size=1, max_size=8),
)
def test_features_match_sql(spark, logs, repeats, infos, train, test):
    logs = logs + logs[:repeats]
    profiles = {}
    for u, a, g in infos:
        profiles.setdefault(u, (u, a, g))
    info_rows = list(profiles.values()) + list(profiles.values())[:2]
    labels = {}
    for (u, s), y in train:
        labels.setdefault((u, s), y)
    train_rows = [(u, s, y) for (u, s), y in labels.items()]
    test_rows = [p for p in test if p not in labels]
    if not test_rows:
        test_rows = [(7, 5)] if (7, 5) not in labels else [(6, 5)]
    test_rows = test_rows + test_rows[:1]
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, rows, schema in (
        ("user_log", logs, USER_LOG_SCHEMA),
        ("user_info", info_rows, USER_INFO_SCHEMA),
        ("train_pairs", train_rows, TRAIN_PAIRS_SCHEMA),
        ("test_pairs", test_rows, TEST_PAIRS_SCHEMA),
    ):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    assert_same(jobs.build_features(spark, folder), BUILD_FEATURES_SQL, folder)
    assert_same(jobs.build_scoring_features(spark, folder), BUILD_SCORING_FEATURES_SQL, folder)
