"""Fixed schemas, action codes and the ordered feature list.

Every input is read with an explicit schema so that columns bind by name for
Parquet and by position for CSV, and no job ever infers types from data.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Action codes of the activity log.
CLICK = 0
CART = 1
PURCHASE = 2
FAVOURITE = 3
ACTION_CODES = (CLICK, CART, PURCHASE, FAVOURITE)

USER_LOG_COLUMNS = ("user_id", "item_id", "cat_id", "seller_id", "brand_id", "time_stamp", "action_type")

USER_LOG_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("cat_id", T.LongType()),
        T.StructField("seller_id", T.LongType()),
        T.StructField("brand_id", T.LongType()),
        T.StructField("time_stamp", T.IntegerType()),
        T.StructField("action_type", T.IntegerType()),
    ]
)

USER_INFO_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("age_range", T.IntegerType()),
        T.StructField("gender", T.IntegerType()),
    ]
)

TRAIN_PAIRS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("seller_id", T.LongType()),
        T.StructField("label", T.IntegerType()),
    ]
)

TEST_PAIRS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("seller_id", T.LongType()),
    ]
)

SCORES_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("seller_id", T.LongType()),
        T.StructField("fold", T.IntegerType()),
        T.StructField("svm_score", T.DoubleType()),
        T.StructField("rf_score", T.DoubleType()),
    ]
)

TABLE_SCHEMAS = {
    "user_log": USER_LOG_SCHEMA,
    "user_info": USER_INFO_SCHEMA,
    "train_pairs": TRAIN_PAIRS_SCHEMA,
    "test_pairs": TEST_PAIRS_SCHEMA,
    "holdout_scores": SCORES_SCHEMA,
    "fold_scores": SCORES_SCHEMA,
}

PAIR_KEY = ["user_id", "seller_id"]

# The eight shopper features, numbers 0 to 7.
USER_FEATURES = [
    "user_buy_days",
    "user_repeat_sellers",
    "user_buys",
    "user_favs",
    "user_carts",
    "user_click_days",
    "user_age_range",
    "user_gender",
]

# The 23 seller and pair features, numbers 8 to 30.
SELLER_PAIR_FEATURES = [
    "seller_sales",
    "seller_buyers",
    "seller_repeat_buyers",
    "seller_favs",
    "seller_carts",
    "seller_age_mode",
    "seller_gender_mode",
    "pair_buy_days",
    "pair_favs",
    "pair_carts",
    "pair_buys",
    "item_sales_max",
    "item_sales_min",
    "item_sales_mean",
    "item_repeat_max",
    "item_repeat_min",
    "item_repeat_mean",
    "item_share_max",
    "item_share_min",
    "item_share_mean",
    "cat_sellers_max",
    "cat_repeat_buyers_max",
    "cat_sales_max",
]

FEATURES = USER_FEATURES + SELLER_PAIR_FEATURES
N_FEATURES = len(FEATURES)
