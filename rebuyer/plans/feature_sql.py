"""Reference SQL for the feature tables, written directly from the feature
definitions (a second, independent statement of what the Spark plan must
return). Tables are referred to by their input names."""

from __future__ import annotations


def _feature_ctes(cand_sql: str, population_sql: str) -> str:
    return f"""
prof AS (SELECT user_id, min(age_range) AS age_range, min(gender) AS gender FROM user_info GROUP BY user_id),
cand AS ({cand_sql}),
pop AS ({population_sql}),
buys AS (SELECT * FROM user_log WHERE action_type = 2),
pop_buys AS (SELECT b.* FROM buys b JOIN pop p ON b.user_id = p.user_id AND b.seller_id = p.seller_id),
us AS (SELECT user_id, seller_id, count(DISTINCT time_stamp) AS d, count(*) AS n FROM buys GROUP BY user_id, seller_id),
u_cnt AS (
  SELECT user_id,
         count(DISTINCT CASE WHEN action_type = 2 THEN time_stamp END) AS buy_days,
         count_if(action_type = 2) AS buys, count_if(action_type = 3) AS favs, count_if(action_type = 1) AS carts,
         count(DISTINCT CASE WHEN action_type = 0 THEN time_stamp END) AS click_days
  FROM user_log GROUP BY user_id),
u_rep AS (SELECT user_id, count_if(d > 1) AS rep FROM us GROUP BY user_id),
s_cnt AS (
  SELECT seller_id, count_if(action_type = 2) AS sales, count_if(action_type = 3) AS favs,
         count_if(action_type = 1) AS carts
  FROM user_log GROUP BY seller_id),
s_rep AS (SELECT seller_id, count(*) AS buyers, count_if(d > 1) AS rep FROM us GROUP BY seller_id),
buy_prof AS (SELECT b.seller_id, p.age_range, p.gender FROM buys b LEFT JOIN prof p ON b.user_id = p.user_id),
s_age AS (
  SELECT seller_id, age_range,
         row_number() OVER (PARTITION BY seller_id ORDER BY count(*) DESC, age_range ASC) AS rk
  FROM buy_prof WHERE age_range IS NOT NULL GROUP BY seller_id, age_range),
s_gender AS (
  SELECT seller_id, gender,
         row_number() OVER (PARTITION BY seller_id ORDER BY count(*) DESC, gender ASC) AS rk
  FROM buy_prof WHERE gender IS NOT NULL GROUP BY seller_id, gender),
seller_mode AS (
  SELECT s.seller_id, a.age_range AS age_mode, g.gender AS gender_mode
  FROM (SELECT DISTINCT seller_id FROM buys) s
  LEFT JOIN s_age a ON s.seller_id = a.seller_id AND a.rk = 1
  LEFT JOIN s_gender g ON s.seller_id = g.seller_id AND g.rk = 1),
imputed AS (
  SELECT b.user_id, coalesce(p.age_range, m.age_mode) AS age_range, coalesce(p.gender, m.gender_mode) AS gender
  FROM pop_buys b LEFT JOIN prof p ON b.user_id = p.user_id LEFT JOIN seller_mode m ON b.seller_id = m.seller_id),
u_age AS (
  SELECT user_id, age_range,
         row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, age_range ASC) AS rk
  FROM imputed WHERE age_range IS NOT NULL GROUP BY user_id, age_range),
u_gender AS (
  SELECT user_id, gender,
         row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, gender ASC) AS rk
  FROM imputed WHERE gender IS NOT NULL GROUP BY user_id, gender),
all_users AS (SELECT user_id FROM user_log UNION SELECT user_id FROM cand),
resolved AS (
  SELECT u.user_id, coalesce(a.age_range, p.age_range) AS age_range, coalesce(g.gender, p.gender) AS gender
  FROM all_users u
  LEFT JOIN u_age a ON u.user_id = a.user_id AND a.rk = 1
  LEFT JOIN u_gender g ON u.user_id = g.user_id AND g.rk = 1
  LEFT JOIN prof p ON u.user_id = p.user_id),
i_sales AS (SELECT seller_id, item_id, count(*) AS sales FROM pop_buys GROUP BY seller_id, item_id),
i_sales_stats AS (
  SELECT seller_id, max(sales) AS mx, min(sales) AS mn, avg(sales) AS av FROM i_sales GROUP BY seller_id),
i_user AS (
  SELECT seller_id, item_id, user_id, count(DISTINCT time_stamp) AS d FROM pop_buys
  GROUP BY seller_id, item_id, user_id),
i_rep AS (SELECT seller_id, item_id, count_if(d > 1) AS rep FROM i_user GROUP BY seller_id, item_id),
i_rep_stats AS (SELECT seller_id, max(rep) AS mx, min(rep) AS mn, avg(rep) AS av FROM i_rep GROUP BY seller_id),
c_sellers AS (
  SELECT cat_id, count(DISTINCT seller_id) AS n_sellers, count_if(action_type = 2) AS sales
  FROM user_log GROUP BY cat_id),
c_user AS (SELECT cat_id, user_id, count(DISTINCT time_stamp) AS d FROM buys GROUP BY cat_id, user_id),
c_rep AS (SELECT cat_id, count_if(d > 1) AS rep FROM c_user GROUP BY cat_id),
c_stats AS (
  SELECT s.cat_id, s.n_sellers, coalesce(r.rep, 0) AS rep, s.sales
  FROM c_sellers s LEFT JOIN c_rep r ON s.cat_id = r.cat_id),
k_sales AS (SELECT cat_id, seller_id, item_id, count(*) AS n FROM pop_buys GROUP BY cat_id, seller_id, item_id),
k_share AS (
  SELECT k.cat_id, k.seller_id, k.item_id, CAST(k.n AS DOUBLE) / c.sales AS share
  FROM k_sales k JOIN c_stats c ON k.cat_id = c.cat_id),
keys AS (SELECT DISTINCT user_id, seller_id, item_id, cat_id FROM pop_buys),
p_stats AS (
  SELECT k.user_id, k.seller_id, max(s.share) AS share_max, min(s.share) AS share_min, avg(s.share) AS share_mean,
         max(c.n_sellers) AS cs, max(c.rep) AS cr, max(c.sales) AS cx
  FROM keys k
  JOIN k_share s ON k.cat_id = s.cat_id AND k.seller_id = s.seller_id AND k.item_id = s.item_id
  JOIN c_stats c ON k.cat_id = c.cat_id
  GROUP BY k.user_id, k.seller_id),
p_all AS (
  SELECT user_id, seller_id,
         count(DISTINCT CASE WHEN action_type = 0 THEN time_stamp END) AS click_days,
         count_if(action_type = 3) AS favs, count_if(action_type = 1) AS carts, count_if(action_type = 2) AS buys
  FROM user_log GROUP BY user_id, seller_id)
"""


_USER_COLUMNS = """
  CAST(coalesce(uc.buy_days, 0) AS BIGINT) AS user_buy_days,
  CAST(coalesce(ur.rep, 0) AS BIGINT) AS user_repeat_sellers,
  CAST(coalesce(uc.buys, 0) AS BIGINT) AS user_buys,
  CAST(coalesce(uc.favs, 0) AS BIGINT) AS user_favs,
  CAST(coalesce(uc.carts, 0) AS BIGINT) AS user_carts,
  CAST(coalesce(uc.click_days, 0) AS BIGINT) AS user_click_days,
  CAST(rs.age_range AS INTEGER) AS user_age_range,
  CAST(rs.gender AS INTEGER) AS user_gender"""

_SELLER_COLUMNS = """
  CAST(coalesce(sc.sales, 0) AS BIGINT) AS seller_sales,
  CAST(coalesce(sr.buyers, 0) AS BIGINT) AS seller_buyers,
  CAST(coalesce(sr.rep, 0) AS BIGINT) AS seller_repeat_buyers,
  CAST(coalesce(sc.favs, 0) AS BIGINT) AS seller_favs,
  CAST(coalesce(sc.carts, 0) AS BIGINT) AS seller_carts,
  CAST(sm.age_mode AS INTEGER) AS seller_age_mode,
  CAST(sm.gender_mode AS INTEGER) AS seller_gender_mode"""

_PAIR_CODED = """
  CAST(coalesce(us.d, 0) AS BIGINT) AS pair_buy_days,
  CAST(0 AS BIGINT) AS pair_favs,
  CAST(0 AS BIGINT) AS pair_carts,
  CAST(coalesce(us.n, 0) AS BIGINT) AS pair_buys"""

_PAIR_ALL = """
  CAST(coalesce(pa.click_days, 0) AS BIGINT) AS pair_buy_days,
  CAST(coalesce(pa.favs, 0) AS BIGINT) AS pair_favs,
  CAST(coalesce(pa.carts, 0) AS BIGINT) AS pair_carts,
  CAST(coalesce(pa.buys, 0) AS BIGINT) AS pair_buys"""

_ITEM_COLUMNS = """
  CAST(isx.mx AS BIGINT) AS item_sales_max, CAST(isx.mn AS BIGINT) AS item_sales_min,
  CAST(isx.av AS DOUBLE) AS item_sales_mean,
  CAST(irx.mx AS BIGINT) AS item_repeat_max, CAST(irx.mn AS BIGINT) AS item_repeat_min,
  CAST(irx.av AS DOUBLE) AS item_repeat_mean,
  ps.share_max AS item_share_max, ps.share_min AS item_share_min, ps.share_mean AS item_share_mean,
  CAST(ps.cs AS BIGINT) AS cat_sellers_max, CAST(ps.cr AS BIGINT) AS cat_repeat_buyers_max,
  CAST(ps.cx AS BIGINT) AS cat_sales_max"""

_JOINS = """
FROM cand c
LEFT JOIN u_cnt uc ON c.user_id = uc.user_id
LEFT JOIN u_rep ur ON c.user_id = ur.user_id
LEFT JOIN resolved rs ON c.user_id = rs.user_id
LEFT JOIN s_cnt sc ON c.seller_id = sc.seller_id
LEFT JOIN s_rep sr ON c.seller_id = sr.seller_id
LEFT JOIN seller_mode sm ON c.seller_id = sm.seller_id
LEFT JOIN us ON c.user_id = us.user_id AND c.seller_id = us.seller_id
LEFT JOIN p_all pa ON c.user_id = pa.user_id AND c.seller_id = pa.seller_id
LEFT JOIN i_sales_stats isx ON c.seller_id = isx.seller_id
LEFT JOIN i_rep_stats irx ON c.seller_id = irx.seller_id
LEFT JOIN p_stats ps ON c.user_id = ps.user_id AND c.seller_id = ps.seller_id
"""

_TRAIN_CAND = "SELECT user_id, seller_id, CAST(max(label) AS INTEGER) AS label FROM train_pairs GROUP BY user_id, seller_id"
_TRAIN_POP = "SELECT DISTINCT user_id, seller_id FROM train_pairs"
_TEST_CAND = "SELECT DISTINCT user_id, seller_id FROM test_pairs"
_BOTH_POP = "SELECT user_id, seller_id FROM train_pairs UNION SELECT user_id, seller_id FROM test_pairs"


def _features(cand_sql: str, population_sql: str, label: bool, pair_columns: str) -> str:
    head = "c.user_id, c.seller_id, c.label," if label else "c.user_id, c.seller_id,"
    return (
        f"WITH {_feature_ctes(cand_sql, population_sql)}\n"
        f"SELECT {head}{_USER_COLUMNS},{_SELLER_COLUMNS},{pair_columns},{_ITEM_COLUMNS}\n{_JOINS}"
    )


BUILD_FEATURES_SQL = _features(_TRAIN_CAND, _TRAIN_POP, True, _PAIR_CODED)
BUILD_FEATURES_ALL_ACTIONS_SQL = _features(_TRAIN_CAND, _TRAIN_POP, True, _PAIR_ALL)
BUILD_SCORING_FEATURES_SQL = _features(_TEST_CAND, _TEST_CAND, False, _PAIR_CODED)
BUILD_FEATURES_POPULATION_SQL = _features(_TEST_CAND, _BOTH_POP, False, _PAIR_CODED)

SELLER_PAIR_FEATURES_SQL = (
    f"WITH {_feature_ctes(_TRAIN_POP, _TRAIN_POP)}\n"
    f"SELECT c.user_id, c.seller_id,{_SELLER_COLUMNS},{_PAIR_CODED},{_ITEM_COLUMNS}\n{_JOINS}"
)

USER_FEATURES_SQL = f"""
WITH {_feature_ctes(_TRAIN_POP, _TRAIN_POP)}
SELECT c.user_id,{_USER_COLUMNS}
FROM (SELECT DISTINCT user_id FROM user_log) c
LEFT JOIN u_cnt uc ON c.user_id = uc.user_id
LEFT JOIN u_rep ur ON c.user_id = ur.user_id
LEFT JOIN resolved rs ON c.user_id = rs.user_id
"""

SELLER_FEATURES_SQL = f"""
WITH {_feature_ctes(_TRAIN_POP, _TRAIN_POP)}
SELECT c.seller_id,{_SELLER_COLUMNS}
FROM (SELECT DISTINCT seller_id FROM user_log) c
LEFT JOIN s_cnt sc ON c.seller_id = sc.seller_id
LEFT JOIN s_rep sr ON c.seller_id = sr.seller_id
LEFT JOIN seller_mode sm ON c.seller_id = sm.seller_id
"""

COMPOSITE_KEY_SQL = """
SELECT user_id, seller_id, CAST(user_id AS VARCHAR) || '+' || CAST(seller_id AS VARCHAR) AS pair_key,
       user_id AS parsed_user_id, seller_id AS parsed_seller_id
FROM (SELECT DISTINCT user_id, seller_id FROM train_pairs)
"""

BUILD_BACKTEST_FEATURES_SQL = f"""
WITH dated AS (
  SELECT * FROM user_log WHERE time_stamp // 100 BETWEEN 1 AND 12 AND time_stamp % 100 >= 1 AND time_stamp % 100 <=
    CASE WHEN time_stamp // 100 = 2 THEN 29 WHEN time_stamp // 100 IN (4, 6, 9, 11) THEN 30 ELSE 31 END),
later AS (SELECT DISTINCT user_id, seller_id FROM dated WHERE action_type = 2 AND time_stamp > 831),
history AS (SELECT * FROM dated WHERE time_stamp <= 831),
bought AS (
  SELECT DISTINCT h.user_id, h.seller_id, CAST(l.user_id IS NOT NULL AS INTEGER) AS label
  FROM history h LEFT JOIN later l ON h.user_id = l.user_id AND h.seller_id = l.seller_id WHERE h.action_type = 2)
SELECT * FROM ({BUILD_FEATURES_SQL.replace("user_log", "history").replace("train_pairs", "bought")})
"""
