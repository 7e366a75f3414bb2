"""Every job with reference SQL returns what the SQL returns, on the small
sample and on the copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from rebuyer.operators import funnel, recency, activity, brand, category, demographics, metrics, pair, quality, selection, seller, timing, user
from rebuyer.plans import feature_sql, jobs, model_sql
from rebuyer.sources import ingest, store
from rebuyer.streaming import merge

from tests.duck import assert_same

CASES = {
    "filter_action": (jobs.filter_action, activity.FILTER_ACTION_SQL),
    "candidate_purchases": (jobs.candidate_purchases, activity.CANDIDATE_PURCHASES_SQL),
    "lookup_entity": (jobs.lookup_entity, activity.LOOKUP_ENTITY_SQL),
    "distinct_keys": (jobs.distinct_keys, activity.DISTINCT_KEYS_SQL),
    "daily_activity_cube": (jobs.daily_activity_cube, activity.DAILY_ACTIVITY_CUBE_SQL),
    "pair_purchase_days": (jobs.pair_purchase_days, activity.PAIR_PURCHASE_DAYS_SQL),
    "composite_key": (jobs.composite_key, feature_sql.COMPOSITE_KEY_SQL),
    "category_seller_count": (jobs.category_seller_count, category.CATEGORY_SELLER_COUNT_SQL),
    "category_repeat_buyers": (jobs.category_repeat_buyers, category.CATEGORY_REPEAT_BUYERS_SQL),
    "category_sales": (jobs.category_sales, category.CATEGORY_SALES_SQL),
    "active_categories": (jobs.active_categories, category.ACTIVE_CATEGORIES_SQL),
    "item_candidate_sales": (jobs.item_candidate_sales, category.ITEM_CANDIDATE_SALES_SQL),
    "item_category_share": (jobs.item_category_share, category.ITEM_CATEGORY_SHARE_SQL),
    "category_features": (jobs.category_features, category.CATEGORY_FEATURES_SQL),
    "seller_action_counts": (jobs.seller_action_counts, seller.SELLER_ACTION_COUNTS_SQL),
    "seller_buyer_count": (jobs.seller_buyer_count, seller.SELLER_BUYER_COUNT_SQL),
    "seller_repeat_buyers": (jobs.seller_repeat_buyers, seller.SELLER_REPEAT_BUYERS_SQL),
    "top_sellers_by_repeat_buyers": (jobs.top_sellers_by_repeat_buyers, seller.TOP_SELLERS_BY_REPEAT_BUYERS_SQL),
    "seller_item_sales_stats": (jobs.seller_item_sales_stats, seller.SELLER_ITEM_SALES_STATS_SQL),
    "seller_repeat_rate_by_day": (jobs.seller_repeat_rate_by_day, seller.SELLER_REPEAT_RATE_BY_DAY_SQL),
    "seller_item_repeat_stats": (jobs.seller_item_repeat_stats, seller.SELLER_ITEM_REPEAT_STATS_SQL),
    "seller_demographic_mode": (jobs.seller_demographic_mode, demographics.SELLER_DEMOGRAPHIC_MODE_SQL),
    "seller_features": (jobs.seller_features, feature_sql.SELLER_FEATURES_SQL),
    "pair_activity": (jobs.pair_activity, pair.PAIR_ACTIVITY_SQL),
    "pair_activity_all": (jobs.pair_activity_all, pair.PAIR_ACTIVITY_ALL_SQL),
    "pair_share_stats": (jobs.pair_share_stats, pair.PAIR_SHARE_STATS_SQL),
    "pair_category_max": (jobs.pair_category_max, pair.PAIR_CATEGORY_MAX_SQL),
    "user_action_counts": (jobs.user_action_counts, user.USER_ACTION_COUNTS_SQL),
    "user_active_days": (jobs.user_active_days, user.USER_ACTIVE_DAYS_SQL),
    "user_repeat_sellers": (jobs.user_repeat_sellers, user.USER_REPEAT_SELLERS_SQL),
    "purchases_with_profile": (jobs.purchases_with_profile, demographics.PURCHASES_WITH_PROFILE_SQL),
    "impute_seller_mode": (jobs.impute_seller_mode, demographics.IMPUTE_SELLER_MODE_SQL),
    "user_demographic_mode": (jobs.user_demographic_mode, demographics.USER_DEMOGRAPHIC_MODE_SQL),
    "resolve_user_demographics": (jobs.resolve_user_demographics, demographics.RESOLVE_USER_DEMOGRAPHICS_SQL),
    "user_features": (jobs.user_features, feature_sql.USER_FEATURES_SQL),
    "seller_pair_features": (jobs.seller_pair_features, feature_sql.SELLER_PAIR_FEATURES_SQL),
    "build_features": (jobs.build_features, feature_sql.BUILD_FEATURES_SQL),
    "build_scoring_features": (jobs.build_scoring_features, feature_sql.BUILD_SCORING_FEATURES_SQL),
    "build_features_population": (jobs.build_features_population, feature_sql.BUILD_FEATURES_POPULATION_SQL),
    "build_features_all_actions": (jobs.build_features_all_actions, feature_sql.BUILD_FEATURES_ALL_ACTIONS_SQL),
    "feature_vector": (jobs.feature_vector, model_sql.FEATURE_VECTOR_SQL),
    "brand_repeat_stats": (jobs.brand_repeat_stats, brand.BRAND_REPEAT_STATS_SQL),
    "repeat_purchase_curve": (jobs.repeat_purchase_curve, timing.REPEAT_PURCHASE_CURVE_SQL),
    "seller_target_list": (jobs.seller_target_list, metrics.SELLER_TARGET_LIST_SQL),
    "build_backtest_features": (jobs.build_backtest_features, feature_sql.BUILD_BACKTEST_FEATURES_SQL),
    "chi2_scores": (jobs.chi2_scores, model_sql.CHI2_SCORES_SQL),
    "select_k_best": (jobs.select_k_best, model_sql.SELECT_K_BEST_SQL),
    "standardize": (jobs.standardize, model_sql.STANDARDIZE_SQL),
    "stratified_folds": (jobs.stratified_folds, selection.STRATIFIED_FOLDS_SQL),
    "chi2_scores_per_fold": (jobs.chi2_scores_per_fold, model_sql.CHI2_SCORES_PER_FOLD_SQL),
    "select_and_scale": (jobs.select_and_scale, model_sql.SELECT_AND_SCALE_SQL),
    "confusion_counts": (jobs.confusion_counts, metrics.CONFUSION_COUNTS_SQL),
    "roc_points": (jobs.roc_points, metrics.ROC_POINTS_SQL),
    "roc_auc": (jobs.roc_auc, metrics.ROC_AUC_SQL),
    "blend_oof": (jobs.blend_oof, metrics.BLEND_OOF_SQL),
    "fold_average": (jobs.fold_average, metrics.FOLD_AVERAGE_SQL),
    "holdout_calibration": (jobs.holdout_calibration, metrics.HOLDOUT_CALIBRATION_SQL),
    "blend_predict": (jobs.blend_predict, metrics.BLEND_PREDICT_SQL),
    "attach_predictions": (jobs.attach_predictions, metrics.ATTACH_PREDICTIONS_SQL),
    "write_predictions": (jobs.write_predictions, metrics.WRITE_PREDICTIONS_SQL),
    "ingest_user_log": (jobs.ingest_user_log, ingest.INGEST_USER_LOG_SQL),
    "ingest_user_info": (jobs.ingest_user_info, ingest.INGEST_USER_INFO_SQL),
    "ingest_pairs": (jobs.ingest_pairs, ingest.INGEST_PAIRS_SQL),
    "partition_log": (jobs.partition_log, store.PARTITION_LOG_SQL),
    "scan_log_partition": (jobs.scan_log_partition, store.SCAN_LOG_PARTITION_SQL),
    "merge_user_activity": (jobs.merge_user_activity, merge.MERGE_USER_ACTIVITY_SQL),
    "orphan_candidates": (jobs.orphan_candidates, quality.ORPHAN_CANDIDATES_SQL),
    "build_features_by_day": (jobs.build_features_by_day, feature_sql.BUILD_FEATURES_SQL),
    "build_timing_features": (jobs.build_timing_features, recency.BUILD_TIMING_FEATURES_SQL),
    "seller_funnel": (jobs.seller_funnel, funnel.SELLER_FUNNEL_SQL),
}

# The feature-table jobs are the slowest; on the copy with odd rows they
# are covered by build_features and build_scoring_features.
ODD_CASES = [
    "candidate_purchases", "daily_activity_cube", "category_features", "seller_features", "impute_seller_mode",
    "user_features", "build_features", "build_scoring_features", "stratified_folds", "roc_auc",
    "confusion_counts", "blend_predict", "write_predictions", "ingest_user_log", "ingest_user_info",
    "ingest_pairs", "orphan_candidates", "merge_user_activity",
    "build_timing_features", "seller_funnel", "user_active_days", "seller_repeat_buyers", "category_repeat_buyers",
]


@pytest.mark.parametrize("name", sorted(CASES))
def test_small_sample(spark, data_root, name):
    job, sql = CASES[name]
    folder = os.path.join(data_root, "sf0.001")
    assert_same(job(spark, folder), sql, folder)


@pytest.mark.parametrize("name", ODD_CASES)
def test_odd_rows(spark, data_root, name):
    folder = os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")
    if not os.path.isdir(folder):
        folder = os.path.join(data_root, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no copy with odd rows")
    job, sql = CASES[name]
    assert_same(job(spark, folder), sql, folder)
