"""Feature scoring, selection, scaling and fold assignment.

All statistics are one aggregate pass over the feature table: per-label sums
for chi-squared and mean and population deviation for the scaler. Only the
31-value results ever reach the driver, as model parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rebuyer.operators.ordering import ranks
from rebuyer.schemas import FEATURES


def _x(i: int, features: list[str]) -> F.Column:
    return F.coalesce(F.col(features[i]).cast("double"), F.lit(0.0))


def _long_sums(sums: DataFrame, keys: list[str], features: list[str]) -> DataFrame:
    """(keys..., n, feature_index, s) from one wide row of sums per key."""
    cells = F.array(
        *[F.struct(F.lit(i).alias("feature_index"), F.col(f"_s{i}").alias("s")) for i in range(len(features))]
    )
    return sums.select(*keys, "n", F.inline(cells))


def _chi2_from_sums(long: DataFrame, keys: list[str]) -> DataFrame:
    """Score per (keys..., feature_index): sum over labels of (S_c - E_c)^2 / E_c
    with E_c = S * n_c / n. NULL when the feature total S is 0."""
    per = Window.partitionBy(*keys, "feature_index")
    with_tot = long.select(
        *keys,
        "feature_index",
        "label",
        "s",
        "n",
        F.sum("s").over(per).alias("total"),
        F.sum("n").over(per).alias("rows"),
    )
    expected = F.col("total") * F.col("n") / F.col("rows")
    term = F.try_divide((F.col("s") - expected) * (F.col("s") - expected), expected)
    return with_tot.groupBy(*keys, "feature_index").agg(
        F.when(F.max("total") == 0, F.lit(None).cast("double")).otherwise(F.sum(term)).alias("score")
    )


def _names(features: list[str]) -> F.Column:
    return F.element_at(F.array(*[F.lit(f) for f in features]), F.col("feature_index") + 1)


def chi2_scores(features_df: DataFrame, features: list[str] | None = None) -> DataFrame:
    """Chi-squared score of each feature against the label, reading feature
    values as frequencies (NULL as 0)."""
    feats = FEATURES if features is None else features
    sums = features_df.groupBy("label").agg(
        F.count("*").alias("n"), *[F.sum(_x(i, feats)).alias(f"_s{i}") for i in range(len(feats))]
    )
    scores = _chi2_from_sums(_long_sums(sums, ["label"], feats), [])
    return scores.select(
        F.col("feature_index").cast("int").alias("feature_index"),
        _names(feats).alias("feature"),
        "score",
    )


def chi2_scores_per_fold(folded: DataFrame, n_folds: int = 5, features: list[str] | None = None) -> DataFrame:
    """Chi-squared scores computed on each fold's training part (rows of the
    other folds). Each row is counted once for every fold it trains."""
    feats = FEATURES if features is None else features
    folds = F.sequence(F.lit(0), F.lit(n_folds - 1))
    trained = folded.select(
        "label",
        F.explode(F.filter(folds, lambda f: f != F.col("fold"))).alias("train_fold"),
        *[_x(i, feats).alias(f"_x{i}") for i in range(len(feats))],
    )
    sums = trained.groupBy("train_fold", "label").agg(
        F.count("*").alias("n"), *[F.sum(f"_x{i}").alias(f"_s{i}") for i in range(len(feats))]
    )
    scores = _chi2_from_sums(_long_sums(sums, ["train_fold", "label"], feats), ["train_fold"])
    return scores.select(
        F.col("train_fold").cast("int").alias("fold"),
        F.col("feature_index").cast("int").alias("feature_index"),
        "score",
    )


def top_k(scores: DataFrame, k: int = 23, partition: list[str] | None = None) -> DataFrame:
    """The k best features: highest score first, NULL scores last, ties to
    the higher index. With ``partition``, k per partition value. The input
    holds one row per feature (per partition value), so it is small."""
    keys = partition or []
    order = Window.partitionBy(*keys).orderBy(F.desc_nulls_last("score"), F.desc("feature_index"))
    return scores.withColumn("_pos", F.row_number().over(order)).where(F.col("_pos") <= k).drop("_pos")


def select_k_best(scores: DataFrame, k: int = 23) -> DataFrame:
    return top_k(scores, k).select("feature_index", "feature", "score")


def feature_drift(train: DataFrame, test: DataFrame) -> DataFrame:
    """Mean and deviation of each feature over two feature tables."""

    def named(df: DataFrame, side: str) -> DataFrame:
        stats = standardize(df)
        return stats.select("feature_index", "feature", F.col("mean").alias(f"{side}_mean"), F.col("std").alias(f"{side}_std"))

    return named(train, "train").join(named(test, "test"), ["feature_index", "feature"])


def standardize(features_df: DataFrame, features: list[str] | None = None) -> DataFrame:
    """Mean and population standard deviation of each feature (NULL as 0)."""
    feats = FEATURES if features is None else features
    stats = features_df.agg(
        *[F.avg(_x(i, feats)).alias(f"_m{i}") for i in range(len(feats))],
        *[F.stddev_pop(_x(i, feats)).alias(f"_d{i}") for i in range(len(feats))],
    )
    cells = F.array(
        *[
            F.struct(
                F.lit(i).alias("feature_index"),
                F.lit(feats[i]).alias("feature"),
                F.col(f"_m{i}").alias("mean"),
                F.col(f"_d{i}").alias("std"),
            )
            for i in range(len(feats))
        ]
    )
    return stats.select(F.inline(cells)).select(
        F.col("feature_index").cast("int").alias("feature_index"), "feature", "mean", "std"
    )


def stratified_folds(pairs: DataFrame, n_folds: int = 5) -> DataFrame:
    """Fold of each distinct labelled pair: within each label, pairs ranked
    by (user_id, seller_id) are cut into n_folds contiguous blocks."""
    distinct = pairs.groupBy("user_id", "seller_id").agg(F.max("label").cast("int").alias("label"))
    ranked = ranks(distinct, ["label"], ["user_id", "seller_id"])
    sizes = distinct.groupBy("label").agg(F.count("*").alias("_n"))
    return ranked.join(F.broadcast(sizes), "label").select(
        "user_id",
        "seller_id",
        "label",
        F.floor(F.lit(n_folds) * (F.col("rank") - 1) / F.col("_n")).cast("int").alias("fold"),
    )


STRATIFIED_FOLDS_SQL = """
WITH p AS (SELECT user_id, seller_id, CAST(max(label) AS INTEGER) AS label FROM train_pairs GROUP BY user_id, seller_id),
r AS (SELECT *, row_number() OVER (PARTITION BY label ORDER BY user_id, seller_id) AS rk,
             count(*) OVER (PARTITION BY label) AS n FROM p)
SELECT user_id, seller_id, label, CAST(floor(5 * (rk - 1) / n) AS INTEGER) AS fold FROM r
"""
