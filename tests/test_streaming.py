"""Streaming jobs survive a stop and restart without losing or repeating
rows, and batch merges are idempotent."""

from __future__ import annotations

import os

from rebuyer.plans import jobs
from rebuyer.schemas import USER_LOG_SCHEMA
from rebuyer.sources.store import read_grouped, write_grouped
from rebuyer.streaming import activity as st
from rebuyer.streaming.merge import merge_days, merged_activity

# Made-up log rows for the tests; codes 4 are outside the known actions.
ROWS = [(u % 9, u, u % 5, u % 4, None, 1100 + (u * 7) % 13, u % 5) for u in range(120)]
ROWS += ROWS[:10]  # identical rows are separate actions


def _deliver(spark, source, rows):
    spark.createDataFrame(rows, USER_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(source)


def _run(spark, scratch, start):
    source = os.path.join(scratch, "arrivals")
    _deliver(spark, source, ROWS[:50])
    _deliver(spark, source, ROWS[50:80])
    start(st.read_log_stream(spark, source)).awaitTermination()
    _deliver(spark, source, ROWS[80:])
    start(st.read_log_stream(spark, source)).awaitTermination()


def test_grouped_store_from_stream(spark, scratch):
    store, ckpt = os.path.join(scratch, "store"), os.path.join(scratch, "ckpt")
    _run(spark, scratch, lambda s: st.start_grouped_store(s, store, ckpt, n_buckets=4))
    assert sorted(read_grouped(spark, store).collect()) == sorted(spark.createDataFrame(ROWS, USER_LOG_SCHEMA).collect())


def test_running_seller_counts(spark, scratch):
    table, ckpt = os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")
    _run(spark, scratch, lambda s: st.start_running_table(st.seller_counts_stream(s), table, ckpt))
    got = {r["seller_id"]: (r["clicks"], r["carts"], r["purchases"], r["favourites"]) for r in st.current_table(spark, table, ["seller_id"]).collect()}
    for seller in {r[3] for r in ROWS}:
        want = tuple(sum(1 for r in ROWS if r[3] == seller and r[6] == a) for a in (0, 1, 2, 3))
        assert got[seller] == want


def test_running_user_days(spark, scratch):
    table, ckpt = os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")
    _run(spark, scratch, lambda s: st.start_running_table(st.user_day_stream(s), table, ckpt))
    got = {r["user_id"]: r for r in st.user_activity_from_days(st.current_table(spark, table, ["user_id", "time_stamp"])).collect()}
    for user in {r[0] for r in ROWS}:
        mine = [r for r in ROWS if r[0] == user]
        assert got[user]["user_buys"] == sum(1 for r in mine if r[6] == 2)
        assert got[user]["user_buy_days"] == len({r[5] for r in mine if r[6] == 2})
        assert got[user]["user_click_days"] == len({r[5] for r in mine if r[6] == 0})


def test_running_category_stats(spark, scratch):
    table, ckpt = os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")
    _run(spark, scratch, lambda s: st.start_running_table(st.category_keys_stream(s), table, ckpt))
    keys = st.current_table(spark, table, ["cat_id", "kind", "k1", "k2"])
    got = {r["cat_id"]: r for r in st.category_stats_from_keys(keys).collect()}
    for cat in {r[2] for r in ROWS}:
        mine = [r for r in ROWS if r[2] == cat]
        assert got[cat]["n_sellers"] == len({r[3] for r in mine})
        assert got[cat]["sales"] == sum(1 for r in mine if r[6] == 2)
        days = {}
        for r in mine:
            if r[6] == 2:
                days.setdefault(r[0], set()).add(r[5])
        assert got[cat]["repeat_buyers"] == sum(1 for d in days.values() if len(d) > 1)


def test_stream_appends_to_a_store_written_in_batch(spark, scratch):
    older = spark.createDataFrame(ROWS[:30], USER_LOG_SCHEMA)
    store = write_grouped(older, scratch, "seller", n_buckets=4)
    ckpt = os.path.join(scratch, "ckpt")
    _run(spark, scratch, lambda s: st.start_grouped_store(s, store, ckpt, n_buckets=4))
    want = spark.createDataFrame(ROWS[:30] + ROWS, USER_LOG_SCHEMA)
    assert sorted(read_grouped(spark, store).collect()) == sorted(want.collect())


def _activity(rows):
    def days(user, action):
        return len({r[5] for r in rows if r[0] == user and r[6] == action})

    def count(user, action):
        return sum(1 for r in rows if r[0] == user and r[6] == action)

    return sorted((u, *[count(u, a) for a in (2, 3, 1, 0)], days(u, 2), days(u, 0)) for u in {r[0] for r in rows})


def test_merging_days_again_changes_only_those_days(spark, scratch):
    path = os.path.join(scratch, "activity")

    def merge(rows):
        merge_days(spark.createDataFrame(rows, USER_LOG_SCHEMA), path)
        return sorted(tuple(r) for r in merged_activity(spark, path).collect())

    late = [r for r in ROWS if r[5] >= 1106]
    early = [r for r in ROWS if r[5] < 1106]
    assert merge(late) == _activity(late)
    assert merge(early) == _activity(ROWS)
    assert merge([r for r in ROWS if r[5] == 1103]) == _activity(ROWS)
    corrected = [r for r in ROWS if r[5] == 1103][:2]
    assert merge(corrected) == _activity([r for r in ROWS if r[5] != 1103] + corrected)


def test_log_is_merged_in_successive_batches(spark, scratch, monkeypatch):
    _deliver(spark, os.path.join(scratch, "user_log.parquet"), ROWS)
    merged = []

    def spy(batch, path):
        merged.append(sorted({r.time_stamp for r in batch.collect()}))
        merge_days(batch, path)

    monkeypatch.setattr(jobs.merge, "merge_days", spy)
    found = sorted(tuple(r) for r in jobs.merge_user_activity(spark, scratch).collect())
    assert found == _activity(ROWS)
    *once, again = [days for days in merged if days]
    assert len(once) > 2 and again == once[0]
    assert sum(once, []) == sorted({r[5] for r in ROWS})


def _stop_midway_then_finish(spark, source, start):
    import time as _time

    for i in range(6):
        _deliver(spark, source, ROWS[i * 22 : (i + 1) * 22])
    query = start(st.read_log_stream(spark, source))
    deadline = _time.time() + 120
    while not query.recentProgress and query.isActive and _time.time() < deadline:
        _time.sleep(0.2)
    query.stop()
    start(st.read_log_stream(spark, source)).awaitTermination()


def test_counts_survive_a_stop_midway(spark, scratch):
    source = os.path.join(scratch, "arrivals")
    table, ckpt = os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")
    _stop_midway_then_finish(spark, source, lambda s: st.start_running_table(st.seller_counts_stream(s), table, ckpt))
    got = {r["seller_id"]: r["purchases"] for r in st.current_table(spark, table, ["seller_id"]).collect()}
    for seller in {r[3] for r in ROWS}:
        assert got[seller] == sum(1 for r in ROWS if r[3] == seller and r[6] == 2)


def test_store_survives_a_stop_midway(spark, scratch):
    source = os.path.join(scratch, "arrivals")
    store, ckpt = os.path.join(scratch, "store"), os.path.join(scratch, "ckpt")
    _stop_midway_then_finish(spark, source, lambda s: st.start_grouped_store(s, store, ckpt, n_buckets=4))
    assert sorted(read_grouped(spark, store).collect()) == sorted(spark.createDataFrame(ROWS, USER_LOG_SCHEMA).collect())
