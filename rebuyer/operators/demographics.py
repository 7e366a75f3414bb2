"""Profiles on purchases, modal demographics and their imputation.

A mode is computed from pre-summed votes: purchases are first counted per
(user, seller) pair, then joined to the one-row-per-user profile, so each
purchase row still weighs one vote but the vote table has one row per pair
and value. The final pick is ``min(struct(-votes, value))``, an algebraic
aggregate that is combined map-side; no group is ever collected whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rebuyer.operators.activity import candidate_purchases, purchase_pairs, purchases
from rebuyer.schemas import USER_LOG_COLUMNS
from rebuyer.sources.tables import profiles

DEMOGRAPHICS = ("age_range", "gender")


def purchases_with_profile(log: DataFrame, profile: DataFrame) -> DataFrame:
    """Every purchase row with the user's profile age_range and gender."""
    return purchases(log).join(profile, "user_id", "left").select(*USER_LOG_COLUMNS, *DEMOGRAPHICS)


def weighted_modes(votes: DataFrame, key: str, weight: str, columns: dict[str, str]) -> DataFrame:
    """Modes of several columns in one pass: the votes are stacked into
    (key, column, value) rows, summed, and each column's mode is picked per
    key (NULL values do not vote). Every key of ``votes`` gets a row, NULL
    where a column has no votes."""
    cells = F.array(*[F.struct(F.lit(c).alias("_attr"), F.col(c).cast("int").alias("_value")) for c in columns])
    stacked = votes.select(key, weight, F.inline(cells))
    summed = stacked.groupBy(key, "_attr", "_value").agg(F.sum(weight).alias("_votes"))
    picks = []
    for c, alias in columns.items():
        vote = F.struct((-F.col("_votes")).alias("neg_votes"), F.col("_value").alias("value"))
        chosen = F.when((F.col("_attr") == c) & F.col("_value").isNotNull(), vote)
        picks.append(F.min(chosen)["value"].cast("int").alias(alias))
    return summed.groupBy(key).agg(*picks)


def seller_modes(totals: DataFrame, profile: DataFrame) -> DataFrame:
    """One row per seller with purchases: modal buyer age and gender, one vote
    per purchase row."""
    buyers = totals.where(F.col("purchases") > 0).select("user_id", "seller_id", "purchases")
    voted = buyers.join(profile, "user_id", "left")
    return weighted_modes(voted, "seller_id", "purchases", {"age_range": "age_mode", "gender": "gender_mode"})


def seller_demographic_mode(log: DataFrame, user_info: DataFrame) -> DataFrame:
    return seller_modes(purchase_pairs(log), profiles(user_info))


def imputed_pairs(totals: DataFrame, candidates: DataFrame, profile: DataFrame, modes: DataFrame) -> DataFrame:
    """Candidate pairs with purchases, each with its purchase count and the
    imputed age and gender: the profile value, else the seller's mode."""
    cand = (
        totals.where(F.col("purchases") > 0)
        .join(candidates.select("user_id", "seller_id"), ["user_id", "seller_id"], "left_semi")
        .select("user_id", "seller_id", "purchases")
    )
    return (
        cand.join(profile, "user_id", "left")
        .join(modes, "seller_id", "left")
        .select(
            "user_id",
            "seller_id",
            "purchases",
            F.coalesce("age_range", "age_mode").cast("int").alias("age_range"),
            F.coalesce("gender", "gender_mode").cast("int").alias("gender"),
        )
    )


def impute_seller_mode(log: DataFrame, candidates: DataFrame, profile: DataFrame, modes: DataFrame) -> DataFrame:
    """One row per candidate purchase row (identical rows kept) with the
    imputed age_range and gender. ``profile`` and ``modes`` (of
    :func:`seller_modes`) should be stored tables: adaptive execution splits a
    hot shopper or seller only if both sides of the join come straight from a
    shuffle, not from an aggregate."""
    rows = candidate_purchases(log, candidates).select("user_id", "seller_id")
    return (
        rows.join(profile, "user_id", "left")
        .join(modes, "seller_id", "left")
        .select(
            "user_id",
            "seller_id",
            F.coalesce("age_range", "age_mode").cast("int").alias("age_range"),
            F.coalesce("gender", "gender_mode").cast("int").alias("gender"),
        )
    )


def user_modes(imputed: DataFrame) -> DataFrame:
    """One row per user with imputed rows: modal imputed age and gender,
    weighted by purchase rows."""
    return weighted_modes(imputed, "user_id", "purchases", {"age_range": "age_mode", "gender": "gender_mode"})


def resolve_demographics(users: DataFrame, modes: DataFrame, profile: DataFrame) -> DataFrame:
    """Per user: the imputed mode where known, else the profile value."""
    return (
        users.select("user_id")
        .join(modes, "user_id", "left")
        .join(profile, "user_id", "left")
        .select(
            "user_id",
            F.coalesce("age_mode", "age_range").cast("int").alias("age_range"),
            F.coalesce("gender_mode", "gender").cast("int").alias("gender"),
        )
    )


PROFILE_CTE = """
prof AS (SELECT user_id, min(age_range) AS age_range, min(gender) AS gender FROM user_info GROUP BY user_id)
"""

SELLER_MODE_CTE = """
buy_prof AS (
  SELECT l.seller_id, p.age_range, p.gender FROM user_log l LEFT JOIN prof p ON l.user_id = p.user_id
  WHERE l.action_type = 2),
s_age AS (
  SELECT seller_id, age_range, count(*) AS n,
         row_number() OVER (PARTITION BY seller_id ORDER BY count(*) DESC, age_range ASC) AS rk
  FROM buy_prof WHERE age_range IS NOT NULL GROUP BY seller_id, age_range),
s_gender AS (
  SELECT seller_id, gender, count(*) AS n,
         row_number() OVER (PARTITION BY seller_id ORDER BY count(*) DESC, gender ASC) AS rk
  FROM buy_prof WHERE gender IS NOT NULL GROUP BY seller_id, gender),
seller_mode AS (
  SELECT s.seller_id, CAST(a.age_range AS INTEGER) AS age_mode, CAST(g.gender AS INTEGER) AS gender_mode
  FROM (SELECT DISTINCT seller_id FROM buy_prof) s
  LEFT JOIN s_age a ON s.seller_id = a.seller_id AND a.rk = 1
  LEFT JOIN s_gender g ON s.seller_id = g.seller_id AND g.rk = 1)
"""

IMPUTED_CTE = """
cand AS (SELECT DISTINCT user_id, seller_id FROM train_pairs),
imputed AS (
  SELECT l.user_id, l.seller_id,
         CAST(coalesce(p.age_range, m.age_mode) AS INTEGER) AS age_range,
         CAST(coalesce(p.gender, m.gender_mode) AS INTEGER) AS gender
  FROM user_log l
  JOIN cand c ON l.user_id = c.user_id AND l.seller_id = c.seller_id
  LEFT JOIN prof p ON l.user_id = p.user_id
  LEFT JOIN seller_mode m ON l.seller_id = m.seller_id
  WHERE l.action_type = 2),
u_age AS (
  SELECT user_id, age_range,
         row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, age_range ASC) AS rk
  FROM imputed WHERE age_range IS NOT NULL GROUP BY user_id, age_range),
u_gender AS (
  SELECT user_id, gender,
         row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, gender ASC) AS rk
  FROM imputed WHERE gender IS NOT NULL GROUP BY user_id, gender),
user_mode AS (
  SELECT u.user_id, CAST(a.age_range AS INTEGER) AS age_mode, CAST(g.gender AS INTEGER) AS gender_mode
  FROM (SELECT DISTINCT user_id FROM imputed) u
  LEFT JOIN u_age a ON u.user_id = a.user_id AND a.rk = 1
  LEFT JOIN u_gender g ON u.user_id = g.user_id AND g.rk = 1),
resolved AS (
  SELECT u.user_id, CAST(coalesce(m.age_mode, p.age_range) AS INTEGER) AS age_range,
         CAST(coalesce(m.gender_mode, p.gender) AS INTEGER) AS gender
  FROM (SELECT DISTINCT user_id FROM user_log) u
  LEFT JOIN user_mode m ON u.user_id = m.user_id
  LEFT JOIN prof p ON u.user_id = p.user_id)
"""

PURCHASES_WITH_PROFILE_SQL = f"""
WITH {PROFILE_CTE}
SELECT l.*, p.age_range, p.gender FROM user_log l LEFT JOIN prof p ON l.user_id = p.user_id
WHERE l.action_type = 2
"""
SELLER_DEMOGRAPHIC_MODE_SQL = f"WITH {PROFILE_CTE}, {SELLER_MODE_CTE} SELECT * FROM seller_mode"
IMPUTE_SELLER_MODE_SQL = (
    f"WITH {PROFILE_CTE}, {SELLER_MODE_CTE}, {IMPUTED_CTE} SELECT user_id, seller_id, age_range, gender FROM imputed"
)
USER_DEMOGRAPHIC_MODE_SQL = f"WITH {PROFILE_CTE}, {SELLER_MODE_CTE}, {IMPUTED_CTE} SELECT * FROM user_mode"
RESOLVE_USER_DEMOGRAPHICS_SQL = f"WITH {PROFILE_CTE}, {SELLER_MODE_CTE}, {IMPUTED_CTE} SELECT * FROM resolved"
