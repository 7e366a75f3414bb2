"""Runnable jobs: each takes a session and the folder holding the input
tables and returns the job's result as a DataFrame.

These are the entry points a scheduler calls. Jobs that store tables write
them under a fresh folder of the session's shared checkpoint folder and
return the stored table read back.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rebuyer.functions import expressions as ex
from rebuyer.models.learners import FoldEnsemble, Learner, both_learners, fit_select_scale, logistic_learner
from rebuyer.models import registry
from rebuyer.operators import activity, brand, category, demographics, funnel, metrics, pair, quality, recency, selection, seller, timing, user
from rebuyer.plans import features as feat
from rebuyer.plans import increments, training
from rebuyer.session import checkpoint_root, work_dir
from rebuyer.sources import ingest, sinks, store
from rebuyer.sources.staging import stage
from rebuyer.sources.tables import candidates, profiles, read_table, table_path
from rebuyer.streaming import merge

#: Successive batches of days in which the stored log is merged.
MERGE_BATCHES = 6


def _read(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]


def _stage_dir(spark: SparkSession, job: str) -> str:
    return work_dir(spark, "rebuyer", job, "stage")


def _staged_totals(spark: SparkSession, log: DataFrame, job: str) -> DataFrame:
    """The pair totals, written once for a job whose plan uses them in
    several branches."""
    cube = activity.activity_cube(log)
    return stage(activity.pair_totals(cube), _stage_dir(spark, job), "pair_totals")


def _category_keys(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    """Candidate purchase keys with their category statistics, from one stored
    table of the statistics and one of the candidate purchases."""
    log, pairs = _read(spark, data_dir, "user_log", "train_pairs")
    folder = _stage_dir(spark, job)
    stats = stage(category.category_stats(activity.activity_cube(log)), folder, "category_stats")
    bought = stage(activity.activity_cube(activity.candidate_purchases(log, pairs)), folder, "candidate_purchases")
    return category.category_keys(bought, stats)


# Row selections -------------------------------------------------------------


def filter_action(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase rows of the log (action code 2)."""
    (log,) = _read(spark, data_dir, "user_log")
    return activity.filter_action(log)


def candidate_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases of the labelled candidate pairs."""
    log, pairs = _read(spark, data_dir, "user_log", "train_pairs")
    return activity.candidate_purchases(log, pairs)


def lookup_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full history of every pair to be scored."""
    log, pairs = _read(spark, data_dir, "user_log", "test_pairs")
    return activity.lookup_entity(log, pairs)


def distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (item, seller, category, user) keys of candidate purchases."""
    log, pairs = _read(spark, data_dir, "user_log", "train_pairs")
    return activity.distinct_keys(log, pairs)


def daily_activity_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (user, seller, item, category, day) with action counts."""
    (log,) = _read(spark, data_dir, "user_log")
    return activity.daily_activity_cube(log)


def pair_purchase_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases and distinct purchase days of every purchasing pair."""
    (log,) = _read(spark, data_dir, "user_log")
    return activity.pair_purchase_days(log)


def composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exported '+'-joined text key of each candidate and its parse."""
    (pairs,) = _read(spark, data_dir, "train_pairs")
    return candidates(pairs).select(
        "user_id",
        "seller_id",
        ex.pair_key().alias("pair_key"),
    ).select(
        "user_id",
        "seller_id",
        "pair_key",
        ex.parse_pair_key("pair_key", 1).alias("parsed_user_id"),
        ex.parse_pair_key("pair_key", 2).alias("parsed_seller_id"),
    )


# Category statistics --------------------------------------------------------


def category_seller_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct sellers with any row in each category."""
    (log,) = _read(spark, data_dir, "user_log")
    return category.category_seller_count(log)


def category_repeat_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shoppers buying in each category on more than one day, at any seller."""
    (log,) = _read(spark, data_dir, "user_log")
    return category.category_repeat_buyers(log)


def category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase rows of each category."""
    (log,) = _read(spark, data_dir, "user_log")
    return category.category_sales(log)


def active_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories with at least one purchase."""
    (log,) = _read(spark, data_dir, "user_log")
    return category.active_categories(log)


def item_candidate_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate purchases per (category, seller, item)."""
    log, pairs = _read(spark, data_dir, "user_log", "train_pairs")
    return category.item_candidate_sales(log, pairs)


def item_category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each item's candidate purchases over all purchases of its category."""
    log, pairs = _read(spark, data_dir, "user_log", "train_pairs")
    return category.item_category_share(log, pairs)


def category_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item share and the three category statistics of every distinct candidate purchase key."""
    return _category_keys(spark, data_dir, "category_features")


# Seller statistics ----------------------------------------------------------


def seller_action_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases, favourites and cart adds per seller."""
    (log,) = _read(spark, data_dir, "user_log")
    return seller.seller_action_counts(log)


def seller_buyer_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct purchasing shoppers per seller."""
    (log,) = _read(spark, data_dir, "user_log")
    return seller.seller_buyer_count(log)


def seller_repeat_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shoppers buying from each seller on more than one day."""
    (log,) = _read(spark, data_dir, "user_log")
    return seller.seller_repeat_buyers(log)


def approx_seller_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct buyers per seller, within 5%."""
    (log,) = _read(spark, data_dir, "user_log")
    return seller.approx_seller_buyers(log)


def top_sellers_by_repeat_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 sellers with the most repeat buyers, with their repeat rate."""
    (log,) = _read(spark, data_dir, "user_log")
    return seller.top_sellers_by_repeat_buyers(log)


def seller_repeat_rate_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per seller: how many sales-day first buyers came back, against the rest."""
    log, pairs = _read(spark, data_dir, "user_log", "train_pairs")
    return seller.repeat_by_first_day(log, pairs)


def brand_repeat_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per brand: buyers, repeat buyers and the sales day's share of its sales."""
    (log,) = _read(spark, data_dir, "user_log")
    return brand.brand_repeat_stats(log)


def repeat_purchase_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """The share of pairs that bought again within so many days."""
    (log,) = _read(spark, data_dir, "user_log")
    return timing.repeat_purchase_curve(log)


def seller_item_sales_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per seller: max, min and mean candidate purchases per item."""
    log, pairs = _read(spark, data_dir, "user_log", "train_pairs")
    return seller.seller_item_sales_stats(log, pairs)


def seller_item_repeat_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per seller: max, min and mean repeat buyers per candidate-purchased item."""
    log, pairs = _read(spark, data_dir, "user_log", "train_pairs")
    return seller.seller_item_repeat_stats(log, pairs)


def seller_demographic_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Modal buyer age range and gender of each seller, one vote per purchase row."""
    log, info = _read(spark, data_dir, "user_log", "user_info")
    return demographics.seller_demographic_mode(log, info)


def seller_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven seller features over the whole log."""
    log, info = _read(spark, data_dir, "user_log", "user_info")
    return feat.seller_features(log, info, stage_dir=_stage_dir(spark, "seller_features"))


# Pair statistics ------------------------------------------------------------


def pair_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase days and purchases of each candidate pair (favourites and carts as coded, 0)."""
    log, pairs = _read(spark, data_dir, "user_log", "train_pairs")
    return pair.pair_activity(log, pairs)


def pair_activity_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click days, favourites, cart adds and purchases of each candidate pair over all actions."""
    log, pairs = _read(spark, data_dir, "user_log", "train_pairs")
    return pair.pair_activity_all(log, pairs)


def pair_share_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per candidate pair: max, min and mean item share over its distinct purchased items."""
    stats = pair.pair_category_stats(_category_keys(spark, data_dir, "pair_share_stats"))
    return stats.select("user_id", "seller_id", "share_max", "share_min", "share_mean")


def pair_category_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per candidate pair: the largest category statistics among its purchase categories."""
    stats = pair.pair_category_stats(_category_keys(spark, data_dir, "pair_category_max"))
    return stats.select("user_id", "seller_id", "cat_sellers_max", "cat_repeat_buyers_max", "cat_sales_max")


# Shopper statistics ---------------------------------------------------------


def user_action_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases, favourites, cart adds and clicks per shopper."""
    (log,) = _read(spark, data_dir, "user_log")
    return user.user_action_counts(log)


def user_active_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct purchase days and click days per shopper."""
    (log,) = _read(spark, data_dir, "user_log")
    return user.user_active_days(log)


def user_repeat_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sellers each shopper bought from on more than one day."""
    (log,) = _read(spark, data_dir, "user_log")
    return user.user_repeat_sellers(log)


def purchases_with_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every purchase row with the shopper's profile age range and gender."""
    log, info = _read(spark, data_dir, "user_log", "user_info")
    profile = stage(profiles(info), _stage_dir(spark, "purchases_with_profile"), "profiles")
    return demographics.purchases_with_profile(log, profile)


def impute_seller_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each candidate purchase row with missing demographics filled from the seller's mode."""
    log, info, pairs = _read(spark, data_dir, "user_log", "user_info", "train_pairs")
    folder = _stage_dir(spark, "impute_seller_mode")
    profile = stage(profiles(info), folder, "profiles")
    modes = stage(demographics.seller_modes(activity.purchase_pairs(log), profile), folder, "seller_modes")
    return demographics.impute_seller_mode(log, pairs, profile, modes)


def _demographic_tables(spark: SparkSession, data_dir: str, job: str):
    log, info, pairs = _read(spark, data_dir, "user_log", "user_info", "train_pairs")
    totals, folder = _staged_totals(spark, log, job), _stage_dir(spark, job)
    profile = stage(profiles(info), folder, "profiles")
    by_seller = stage(demographics.seller_modes(totals, profile), folder, "seller_modes")
    modes = demographics.user_modes(demographics.imputed_pairs(totals, pairs, profile, by_seller))
    return totals, profile, modes


def user_demographic_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each shopper's modal imputed age range and gender over candidate purchases."""
    _, _, modes = _demographic_tables(spark, data_dir, "user_demographic_mode")
    return modes


def resolve_user_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each shopper's age range and gender: imputed mode, else profile value."""
    totals, profile, modes = _demographic_tables(spark, data_dir, "resolve_user_demographics")
    return demographics.resolve_demographics(totals.select("user_id").distinct(), modes, profile)


def user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight shopper features for every shopper in the log."""
    log, info, pairs = _read(spark, data_dir, "user_log", "user_info", "train_pairs")
    return feat.user_features(log, info, pairs, stage_dir=_stage_dir(spark, "user_features"))


# Feature tables -------------------------------------------------------------


def seller_pair_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features 8 to 30 for every labelled candidate pair."""
    log, info, pairs = _read(spark, data_dir, "user_log", "user_info", "train_pairs")
    return feat.seller_pair_features(log, info, pairs, stage_dir=_stage_dir(spark, "seller_pair_features"))


def write_feature_table(df: DataFrame, path: str) -> DataFrame:
    """Store a feature table (replacing an earlier one at ``path``) and
    return it read back with its schema."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def training_features(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The stored training feature table of ``data_dir``."""
    log, info, pairs = _read(spark, data_dir, "user_log", "user_info", "train_pairs")
    folder = folder or work_dir(spark, "rebuyer", "build_features")
    df = feat.build_features(log, info, pairs, stage_dir=os.path.join(folder, "stage"))
    return write_feature_table(df, os.path.join(folder, "features"))


def scoring_features(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The stored scoring feature table of ``data_dir`` (test pairs)."""
    log, info, pairs = _read(spark, data_dir, "user_log", "user_info", "test_pairs")
    folder = folder or work_dir(spark, "rebuyer", "build_scoring_features")
    df = feat.build_features(log, info, pairs, stage_dir=os.path.join(folder, "stage"))
    return write_feature_table(df, os.path.join(folder, "features"))


def both_features(spark: SparkSession, data_dir: str, folder: str | None = None) -> tuple[DataFrame, DataFrame]:
    """The stored training and scoring feature tables of ``data_dir``, from one
    pass over the log."""
    log, info, train, test = _read(spark, data_dir, "user_log", "user_info", "train_pairs", "test_pairs")
    folder = folder or work_dir(spark, "rebuyer", "both_features")
    tables = feat.FeatureTables(log, info, train, os.path.join(folder, "train", "stage"))
    other = tables.for_population(test, os.path.join(folder, "test", "stage"))
    return (
        write_feature_table(tables.own_features(), os.path.join(folder, "train", "features")),
        write_feature_table(other.own_features(), os.path.join(folder, "test", "features")),
    )


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 31 features of every labelled pair, written as the training table."""
    return training_features(spark, data_dir)


def build_features_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same features from an activity table that is kept day by day: the
    log is added in successive batches of days, and the earliest once more, as
    after a repeated delivery."""
    log, info, pairs = _read(spark, data_dir, "user_log", "user_info", "train_pairs")
    folder = work_dir(spark, "rebuyer", "build_features_by_day")
    days = os.path.join(folder, "days")
    for batch in _day_batches(log):
        increments.add_days(log.where(batch), days)
    df = feat.build_features(None, info, pairs, stage_dir=os.path.join(folder, "stage"), cube=increments.stored_activity(spark, days))
    return write_feature_table(df, os.path.join(folder, "features"))


def build_timing_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated features of all candidate pairs, written as a table: how long, how
    recently and how regularly the shopper dealt with the seller."""
    log, train, test = _read(spark, data_dir, "user_log", "train_pairs", "test_pairs")
    folder = work_dir(spark, "rebuyer", "build_timing_features")
    return stage(recency.timing_features(log, train, test, folder), folder, "features")


def build_scoring_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 31 features of the pairs to score, written as the scoring table."""
    return scoring_features(spark, data_dir)


def build_features_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring features against the fixed population of all train and test
    pairs."""
    log, info, train, test = _read(spark, data_dir, "user_log", "user_info", "train_pairs", "test_pairs")
    population = candidates(train).unionByName(candidates(test))
    folder = work_dir(spark, "rebuyer", "build_features_population")
    df = feat.build_features(log, info, test, population=population, stage_dir=os.path.join(folder, "stage"))
    return write_feature_table(df, os.path.join(folder, "features"))


def build_features_all_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training features with pair activity counted over all actions."""
    log, info, pairs = _read(spark, data_dir, "user_log", "user_info", "train_pairs")
    folder = work_dir(spark, "rebuyer", "build_features_all_actions")
    df = feat.build_features(log, info, pairs, pair_scope="all", stage_dir=os.path.join(folder, "stage"))
    return write_feature_table(df, os.path.join(folder, "features"))


def build_backtest_features(spark: SparkSession, data_dir: str, cutoff: int = 831) -> DataFrame:
    """A labelled table from the log alone: features up to the cutoff day,
    labels from after it, to test the model over time."""
    log, info = _read(spark, data_dir, "user_log", "user_info")
    folder = work_dir(spark, "rebuyer", "build_backtest_features")
    df = feat.backtest_features(log, info, cutoff, stage_dir=os.path.join(folder, "stage"))
    return write_feature_table(df, os.path.join(folder, "features"))


def feature_table_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training features written to storage and read back with their
    schema. Writing replaces any table already at the path."""
    return training_features(spark, data_dir)


def feature_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each candidate's 31 features as one ARRAY<DOUBLE>, NULL as 0.0."""
    df = training_features(spark, data_dir)
    return df.select("user_id", "seller_id", "label", ex.feature_array().alias("features"))


# Selection, folds and metrics ----------------------------------------------


def chi2_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-squared score of each of the 31 features on the training table."""
    return selection.chi2_scores(training_features(spark, data_dir))


def select_k_best(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 23 features with the highest chi-squared scores."""
    return selection.select_k_best(selection.chi2_scores(training_features(spark, data_dir)))


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and population deviation of each feature on the training table."""
    return selection.standardize(training_features(spark, data_dir))


def pair_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and deviation of each feature over training and scoring pairs."""
    return selection.feature_drift(*both_features(spark, data_dir))


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five label-stratified folds of the labelled pairs in key order."""
    (pairs,) = _read(spark, data_dir, "train_pairs")
    return selection.stratified_folds(pairs)


def chi2_scores_per_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-squared scores on each fold's training part."""
    (pairs,) = _read(spark, data_dir, "train_pairs")
    return selection.chi2_scores_per_fold(training.with_folds(training_features(spark, data_dir), pairs))


def select_and_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Selected, standardised model inputs of training and scoring pairs,
    with statistics from training rows only."""
    train, test = both_features(spark, data_dir)
    stage = fit_select_scale(train)
    both = train.withColumn("role", F.lit("train")).unionByName(
        test.withColumn("role", F.lit("test")).withColumn("label", F.lit(None).cast("int"))
    )
    return stage.transform(both).select("user_id", "seller_id", "role", "label", "features")


def _holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    holdout, pairs = _read(spark, data_dir, "holdout_scores", "train_pairs")
    return metrics.labelled_scores(holdout, pairs)


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """tn, fp, fn, tp of each model in each fold at the 0.5 cut."""
    return metrics.confusion_counts(metrics.stack_models(_holdout(spark, data_dir)))


def roc_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC curve points of each model in each fold."""
    return metrics.roc_points(metrics.stack_models(_holdout(spark, data_dir)))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area under the ROC curve of each model in each fold."""
    return metrics.roc_auc(metrics.stack_models(_holdout(spark, data_dir)))


def blend_oof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out AUC of the blended score per fold."""
    return metrics.blend_oof(_holdout(spark, data_dir))


def holdout_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reliability table of the blended held-out scores in ten bins."""
    return metrics.holdout_calibration(_holdout(spark, data_dir))


def fold_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean probability of each model family over its five fold models."""
    (scores,) = _read(spark, data_dir, "fold_scores")
    return metrics.fold_average(scores)


def blend_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blended score and rounded label per scoring pair."""
    (scores,) = _read(spark, data_dir, "fold_scores")
    return metrics.blend_predict(scores)


def seller_target_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every seller's scored shoppers, the likeliest to return first."""
    (scores,) = _read(spark, data_dir, "fold_scores")
    blended = stage(metrics.blend_predict(scores), _stage_dir(spark, "seller_target_list"), "scores")
    return metrics.seller_target_list(blended)


def attach_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The blended label on each scoring row, matched by key."""
    pairs, scores = _read(spark, data_dir, "test_pairs", "fold_scores")
    return metrics.attach_predictions(pairs, metrics.blend_predict(scores)).select("user_id", "seller_id", "label")


def write_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend given fold scores into labels and write the submission CSV;
    returns the file read back."""
    pairs, scores = _read(spark, data_dir, "test_pairs", "fold_scores")
    out = metrics.attach_predictions(pairs, metrics.blend_predict(scores))
    return sinks.write_predictions(out, os.path.join(work_dir(spark, "rebuyer", "write_predictions"), "csv"))


# Learners and the fold ensemble ---------------------------------------------


def models_root(spark: SparkSession) -> str:
    """Folder of the saved ensembles."""
    return os.path.join(checkpoint_root(spark), "rebuyer", "ensembles")


def _model_name(data_dir: str, model: str | None) -> str:
    """``model``, or the name of the model of the folder ``data_dir``."""
    return model or "of-" + hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:16]


def save_ensemble(spark: SparkSession, features: DataFrame, pairs: DataFrame, name: str, root: str | None = None) -> str:
    """Train the fold ensemble and save selector-scaler, ten models, held-out
    scores and per-fold evaluation as a new run of the model ``name``; earlier
    runs stay. Returns the run's folder."""
    path = registry.new_run(root or models_root(spark), name)
    result = training.train_ensemble(features, pairs, store_dir=path)
    result.ensemble.save(os.path.join(path, "models"))
    result.metrics.write.mode("overwrite").parquet(os.path.join(path, "metrics"))
    registry.finish_run(spark, path)
    return path


def load_ensemble(spark: SparkSession, name: str, run: str | None = None, root: str | None = None) -> FoldEnsemble:
    """The newest saved ensemble ``name``, or an earlier ``run`` of it."""
    return FoldEnsemble.load(spark, os.path.join(registry.find_run(spark, root or models_root(spark), name, run), "models"))


def fit_and_save_ensemble(spark: SparkSession, data_dir: str, model: str | None = None) -> str:
    """Train on the tables of ``data_dir`` and save the ensemble."""
    (pairs,) = _read(spark, data_dir, "train_pairs")
    return save_ensemble(spark, training_features(spark, data_dir), pairs, _model_name(data_dir, model))


def saved_ensemble(spark: SparkSession, data_dir: str, model: str | None = None) -> FoldEnsemble:
    """The saved ensemble ``model``, whatever rows the tables have gained since
    it was trained. Without a name, that of ``data_dir``, which is trained
    first if there is none."""
    name = _model_name(data_dir, model)
    if model is None and not registry.complete_runs(spark, models_root(spark), name):
        fit_and_save_ensemble(spark, data_dir)
    return load_ensemble(spark, name)


def train_ensemble(spark: SparkSession, data_dir: str, model: str | None = None) -> DataFrame:
    """Select, scale, cross-validate both learners over five folds, save the
    ten models, and report held-out rows, positives and AUC per fold and
    model."""
    return spark.read.parquet(os.path.join(fit_and_save_ensemble(spark, data_dir, model), "metrics"))


def predict_pairs(spark: SparkSession, data_dir: str, model: str | None = None) -> DataFrame:
    """Score the pairs to be scored with the saved ensemble and write the
    submission CSV; returns the file read back."""
    ensemble = saved_ensemble(spark, data_dir, model)
    (pairs,) = _read(spark, data_dir, "test_pairs")
    out = training.predict(ensemble, scoring_features(spark, data_dir), pairs)
    return sinks.write_predictions(out, os.path.join(work_dir(spark, "rebuyer", "predict_pairs"), "csv"))


def score_with_earlier_model(spark: SparkSession, data_dir: str, cutoff: int = 1111) -> DataFrame:
    """Scores of the same pairs from two saved ensembles, each loaded by name:
    'earlier', trained on the log up to the day code ``cutoff``, and 'current',
    trained on all of it."""
    log, info, train, test = _read(spark, data_dir, "user_log", "user_info", "train_pairs", "test_pairs")
    folder = work_dir(spark, "rebuyer", "score_with_earlier_model")
    known = feat.build_features(log.where(F.col("time_stamp") <= cutoff), info, train, stage_dir=os.path.join(folder, "earlier", "stage"))
    save_ensemble(spark, write_feature_table(known, os.path.join(folder, "earlier", "features")), train, "earlier", folder)
    current, scoring = both_features(spark, data_dir, os.path.join(folder, "current"))
    save_ensemble(spark, current, train, "current", folder)
    pairs = candidates(test)
    scored = [
        training.predict(load_ensemble(spark, name, root=folder), scoring, pairs).select(
            F.lit(name).alias("model"), "user_id", "seller_id", "label", "score"
        )
        for name in ("earlier", "current")
    ]
    return scored[0].unionByName(scored[1])


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blended scores of the test pairs from the ensemble in memory and from
    its saved copy loaded in a new session; both must agree exactly."""
    (pairs,) = _read(spark, data_dir, "train_pairs")
    folder = work_dir(spark, "rebuyer", "model_roundtrip")
    train, scoring = both_features(spark, data_dir, folder)
    result = training.train_ensemble(train, pairs, store_dir=folder)
    path = os.path.join(folder, "models")
    result.ensemble.save(path)
    before = result.ensemble.score(scoring).select("user_id", "seller_id", F.col("score").alias("score_before"))
    other = spark.newSession()
    reloaded = FoldEnsemble.load(other, path)
    after = reloaded.score(other.read.parquet(os.path.join(folder, "test", "features"))).select(
        "user_id", "seller_id", F.col("score").alias("score_after")
    )
    after_path = os.path.join(os.path.dirname(path), "scores_after")
    after.write.mode("overwrite").parquet(after_path)
    return before.join(spark.read.parquet(after_path), ["user_id", "seller_id"], "full")


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every labelled pair's held-out score from each learner; the fitted
    models are saved."""
    path = fit_and_save_ensemble(spark, data_dir)
    return spark.read.parquet(os.path.join(path, "holdout")).select(
        "user_id", "seller_id", "fold", "label", "svm_score", "rf_score"
    )


def compare_learners(spark: SparkSession, data_dir: str, learners: list[Learner] | None = None) -> DataFrame:
    """Hits on the fitted rows and AUC on held-out rows, per fold, of any
    learners; by default the two of the ensemble and a logistic regression."""
    (pairs,) = _read(spark, data_dir, "train_pairs")
    chosen = learners or [*both_learners(), logistic_learner()]
    folder = work_dir(spark, "rebuyer", "compare_learners")
    return training.compare_learners(training_features(spark, data_dir), pairs, chosen, folder)


def cross_validate_fold_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out quality with selection and scaling refitted in each fold."""
    (pairs,) = _read(spark, data_dir, "train_pairs")
    folder = work_dir(spark, "rebuyer", "cross_validate_fold_selection")
    return training.cross_validate_fold_selection(training_features(spark, data_dir), pairs, store_dir=folder)


def random_forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 60-tree forest fitted on all labelled pairs, scoring the test pairs."""
    return training.single_model_scores(*both_features(spark, data_dir), "rf")


def kernel_svm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The calibrated kernel SVM fitted on all labelled pairs, scoring the
    test pairs."""
    return training.single_model_scores(*both_features(spark, data_dir), "svm")


# Ingestion, the grouped store and batch merges -----------------------------


def ingest_user_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid rows of the delivered log; invalid rows are quarantined."""
    out = work_dir(spark, "rebuyer", "ingest_user_log")
    return ingest.ingest_user_log(spark, table_path(data_dir, "user_log"), out)


def ingest_user_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """One agreed profile per shopper; conflicting shoppers are quarantined."""
    out = work_dir(spark, "rebuyer", "ingest_user_info")
    return ingest.ingest_user_info(spark, table_path(data_dir, "user_info"), out)


def ingest_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The checked candidate table of both pair files."""
    out = work_dir(spark, "rebuyer", "ingest_pairs")
    return ingest.ingest_pairs(spark, table_path(data_dir, "train_pairs"), table_path(data_dir, "test_pairs"), out)


def partition_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the seller-, category- and shopper-grouped log; returns the
    seller-grouped dataset read back."""
    (log,) = _read(spark, data_dir, "user_log")
    paths = store.partition_log(log, work_dir(spark, "rebuyer", "partition_log"))
    return store.read_grouped(spark, paths["seller"])


def scan_log_partition(spark: SparkSession, data_dir: str, seller_id: int = 3386) -> DataFrame:
    """All rows of one seller, read from its group of the seller-grouped
    store only."""
    (log,) = _read(spark, data_dir, "user_log")
    path = store.write_grouped(log, work_dir(spark, "rebuyer", "scan_log_partition"), "seller")
    return store.scan_seller(spark, path, seller_id)


def _day_batches(log: DataFrame) -> list[Column]:
    """Conditions that cut the log into successive batches of whole days; the
    first batch comes again at the end."""
    day = F.col("time_stamp")
    days = sorted(r[0] for r in log.where(day.isNotNull()).select(day).distinct().collect())
    size = max(1, -(-len(days) // MERGE_BATCHES))
    batches = [day.between(days[i], days[min(i + size, len(days)) - 1]) for i in range(0, len(days), size)]
    return [*batches, *batches[:1]]


def merge_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-shopper activity table after merging the log in successive
    batches of whole days, rows without a day first. The earliest days are
    merged once more at the end, as after a repeated delivery, which changes
    nothing."""
    (log,) = _read(spark, data_dir, "user_log")
    path = os.path.join(work_dir(spark, "rebuyer", "merge_user_activity"), "days")
    for batch in [F.col("time_stamp").isNull(), *_day_batches(log)]:
        merge.merge_days(log.where(batch), path)
    return merge.merged_activity(spark, path)


def seller_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per seller: visitors, interested shoppers, buyers, and the days that
    buyers take to decide."""
    (log,) = _read(spark, data_dir, "user_log")
    return funnel.seller_funnel(log)


def orphan_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidates lacking purchases of the pair or a shopper profile."""
    log, info, train, test = _read(spark, data_dir, "user_log", "user_info", "train_pairs", "test_pairs")
    return quality.orphan_candidates(log, info, train, test)


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance of each selected feature in each fold's forest of the
    saved ensemble (trained first if there is none)."""
    ensemble = saved_ensemble(spark, data_dir)
    schema = "fold int, feature_index int, feature string, importance double"
    return spark.createDataFrame(ensemble.forest_importances(), schema)
