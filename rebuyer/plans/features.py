"""The 31-feature job as one lazy plan.

The log is scanned once and collapsed to the activity cube; every statistic
below derives from that cube (Spark reuses the cube's exchange wherever the
same subplan appears), and the pair, seller and user tables are joined to the
candidates last. Statistics restricted to candidate purchases can use a fixed
``population`` of pairs instead of the candidates themselves, so that scoring
pairs in batches cannot change their features.
"""

from __future__ import annotations

import copy
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rebuyer.functions.expressions import is_valid_day
from rebuyer.operators.activity import activity_cube, candidate_cube, pair_totals, purchases
from rebuyer.operators.category import category_keys, category_stats
from rebuyer.operators.demographics import imputed_pairs, resolve_demographics, seller_modes, user_modes
from rebuyer.operators.pair import pair_category_stats
from rebuyer.operators.seller import item_stats, seller_counts
from rebuyer.operators.user import user_activity
from rebuyer.schemas import SELLER_PAIR_FEATURES, USER_FEATURES
from rebuyer.sources.staging import stage
from rebuyer.sources.tables import candidates as distinct_pairs
from rebuyer.sources.tables import labelled_candidates, profiles

PAIR_SCOPES = ("coded", "all")


def _zero(col: str) -> F.Column:
    return F.coalesce(F.col(col), F.lit(0)).cast("bigint")


@dataclass
class FeatureTables:
    """The intermediate tables of the feature job, built lazily on one cube:
    that of ``log``, or a stored ``cube``, with which no log is needed."""

    log: DataFrame | None
    user_info: DataFrame
    population: DataFrame | None = None
    stage_dir: str | None = None
    cube: DataFrame | None = None

    def __post_init__(self) -> None:
        if self.cube is None:
            self.cube = stage(activity_cube(self.log), self.stage_dir, "activity_cube")
        self.totals = stage(pair_totals(self.cube), self.stage_dir, "pair_totals")
        self.profile = stage(profiles(self.user_info), self.stage_dir, "profiles")
        self.pop = distinct_pairs(self.population) if self.population is not None else None

    def for_population(self, population: DataFrame, stage_dir: str | None = None) -> FeatureTables:
        """The tables of another population on the same log. What does not
        depend on the population is made once and shared."""
        other = copy.copy(self)
        other.__dict__ |= {"seller_modes": self.seller_modes, "category_stats": self.category_stats}
        for own in ("candidate_purchases", "seller_table"):
            other.__dict__.pop(own, None)
        other.population, other.pop, other.stage_dir = population, distinct_pairs(population), stage_dir
        return other

    @cached_property
    def candidate_purchases(self) -> DataFrame:
        """The cube of the population's purchases."""
        return stage(candidate_cube(self.cube, self.pop), self.stage_dir, "candidate_purchases")

    @cached_property
    def seller_modes(self) -> DataFrame:
        return stage(seller_modes(self.totals, self.profile), self.stage_dir, "seller_modes")

    @cached_property
    def seller_table(self) -> DataFrame:
        """All seller-grain features. Stored before it is joined to pairs, so
        that adaptive execution can split the pairs of a hot seller."""
        table = self.sellers().join(self.item_stats(), "seller_id", "left")
        return stage(table, self.stage_dir, "seller_table")

    def users(self) -> DataFrame:
        """user_id plus the six activity features of every user in the log."""
        return user_activity(self.totals, self.cube).select(
            "user_id",
            F.col("buy_days").alias("user_buy_days"),
            F.col("repeat_sellers").alias("user_repeat_sellers"),
            F.col("purchases").alias("user_buys"),
            F.col("favourites").alias("user_favs"),
            F.col("carts").alias("user_carts"),
            F.col("click_days").alias("user_click_days"),
        )

    def demographics(self, users: DataFrame) -> DataFrame:
        modes = user_modes(imputed_pairs(self.totals, self.pop, self.profile, self.seller_modes))
        return resolve_demographics(users, modes, self.profile).select(
            "user_id", F.col("age_range").alias("user_age_range"), F.col("gender").alias("user_gender")
        )

    def user_features(self) -> DataFrame:
        users = self.users()
        return users.join(self.demographics(users), "user_id", "left").select("user_id", *USER_FEATURES)

    def sellers(self) -> DataFrame:
        """The seven seller features for every seller in the log."""
        counts = seller_counts(self.totals)
        return counts.join(self.seller_modes, "seller_id", "left").select(
            "seller_id",
            F.col("purchases").alias("seller_sales"),
            F.col("buyers").alias("seller_buyers"),
            F.col("repeat_buyers").alias("seller_repeat_buyers"),
            F.col("favourites").alias("seller_favs"),
            F.col("carts").alias("seller_carts"),
            F.col("age_mode").cast("int").alias("seller_age_mode"),
            F.col("gender_mode").cast("int").alias("seller_gender_mode"),
        )

    def item_stats(self) -> DataFrame:
        return item_stats(self.candidate_purchases).select(
            "seller_id",
            F.col("sales_max").alias("item_sales_max"),
            F.col("sales_min").alias("item_sales_min"),
            F.col("sales_mean").alias("item_sales_mean"),
            F.col("repeat_max").alias("item_repeat_max"),
            F.col("repeat_min").alias("item_repeat_min"),
            F.col("repeat_mean").alias("item_repeat_mean"),
        )

    def pair_columns(self, scope: str) -> DataFrame:
        """The pair's four activity columns from the pair totals."""
        if scope == "coded":
            cols = [
                F.col("buy_days").alias("pair_buy_days"),
                F.lit(0).cast("bigint").alias("pair_favs"),
                F.lit(0).cast("bigint").alias("pair_carts"),
                F.col("purchases").alias("pair_buys"),
            ]
        else:
            cols = [
                F.col("click_days").alias("pair_buy_days"),
                F.col("favourites").alias("pair_favs"),
                F.col("carts").alias("pair_carts"),
                F.col("purchases").alias("pair_buys"),
            ]
        return self.totals.select("user_id", "seller_id", *cols)

    @cached_property
    def category_stats(self) -> DataFrame:
        return stage(category_stats(self.cube), self.stage_dir, "category_stats")

    def pair_category(self) -> DataFrame:
        return pair_category_stats(category_keys(self.candidate_purchases, self.category_stats)).select(
            "user_id",
            "seller_id",
            F.col("share_max").alias("item_share_max"),
            F.col("share_min").alias("item_share_min"),
            F.col("share_mean").alias("item_share_mean"),
            "cat_sellers_max",
            "cat_repeat_buyers_max",
            "cat_sales_max",
        )

    def seller_pair_features(self, cand: DataFrame, scope: str = "coded") -> DataFrame:
        """Features 8-30 for each candidate row of ``cand`` (other columns of
        ``cand`` are passed through)."""
        if scope not in PAIR_SCOPES:
            raise ValueError(f"pair scope must be one of {PAIR_SCOPES}")
        keyed = (
            cand.join(self.pair_columns(scope), ["user_id", "seller_id"], "left")
            .join(self.pair_category(), ["user_id", "seller_id"], "left")
            .join(self.seller_table, "seller_id", "left")
        )
        counts = {"seller_sales", "seller_buyers", "seller_repeat_buyers", "seller_favs", "seller_carts"}
        counts |= {"pair_buy_days", "pair_favs", "pair_carts", "pair_buys"}
        extra = [c for c in cand.columns if c not in ("user_id", "seller_id")]
        cols = [_zero(c).alias(c) if c in counts else F.col(c) for c in SELLER_PAIR_FEATURES]
        return keyed.select("user_id", "seller_id", *extra, *cols)

    def own_features(self) -> DataFrame:
        """All 31 features of the population's own pairs."""
        return self.all_features(_candidate_rows(self.population))

    def all_features(self, cand: DataFrame, scope: str = "coded") -> DataFrame:
        """All 31 features for each candidate row of ``cand``."""
        seller_pair = self.seller_pair_features(cand, scope)
        demo = self.demographics(cand.select("user_id").distinct())
        joined = seller_pair.join(self.users(), "user_id", "left").join(demo, "user_id", "left")
        extra = [c for c in cand.columns if c not in ("user_id", "seller_id")]
        user_cols = [
            _zero(c).alias(c) if c not in ("user_age_range", "user_gender") else F.col(c) for c in USER_FEATURES
        ]
        return joined.select("user_id", "seller_id", *extra, *user_cols, *SELLER_PAIR_FEATURES)


def _candidate_rows(pairs: DataFrame) -> DataFrame:
    if "label" in pairs.columns:
        return labelled_candidates(pairs)
    return distinct_pairs(pairs)


def build_features(
    log: DataFrame | None,
    user_info: DataFrame,
    pairs: DataFrame,
    population: DataFrame | None = None,
    pair_scope: str = "coded",
    stage_dir: str | None = None,
    cube: DataFrame | None = None,
) -> DataFrame:
    """The 31 features for every distinct pair of ``pairs`` (label passed
    through when present). Candidate-restricted statistics use
    ``population`` when given, else the pairs themselves. With the stored
    activity table as ``cube``, no log is read."""
    cand = _candidate_rows(pairs)
    pop = pairs if population is None else population
    tables = FeatureTables(log, user_info, pop, stage_dir, cube)
    return tables.all_features(cand, pair_scope)


def backtest_features(log: DataFrame, user_info: DataFrame, cutoff: int, stage_dir: str | None = None) -> DataFrame:
    """Features of every pair that bought up to the day code ``cutoff``, from
    the log up to that day alone, labelled 1 if the pair bought again later."""
    dated = log.where(is_valid_day("time_stamp"))
    history, outcome = dated.where(F.col("time_stamp") <= cutoff), dated.where(F.col("time_stamp") > cutoff)
    later = distinct_pairs(purchases(outcome)).withColumn("label", F.lit(1))
    pairs = distinct_pairs(purchases(history)).join(later, ["user_id", "seller_id"], "left").fillna(0, ["label"])
    return build_features(history, user_info, stage(pairs, stage_dir, "pairs"), stage_dir=stage_dir)


def seller_pair_features(
    log: DataFrame, user_info: DataFrame, pairs: DataFrame, stage_dir: str | None = None
) -> DataFrame:
    tables = FeatureTables(log, user_info, pairs, stage_dir)
    return tables.seller_pair_features(distinct_pairs(pairs))


def user_features(log: DataFrame, user_info: DataFrame, pairs: DataFrame, stage_dir: str | None = None) -> DataFrame:
    return FeatureTables(log, user_info, pairs, stage_dir).user_features()


def seller_features(log: DataFrame, user_info: DataFrame, stage_dir: str | None = None) -> DataFrame:
    """Seller features over the whole log; no candidate set is involved."""
    return FeatureTables(log, user_info, None, stage_dir).sellers()

