"""Reference SQL for feature scoring, selection and scaling, stated over the
training (and scoring) feature tables defined in :mod:`feature_sql`."""

from __future__ import annotations

from rebuyer.plans.feature_sql import BUILD_FEATURES_SQL, BUILD_SCORING_FEATURES_SQL
from rebuyer.schemas import FEATURES


def _long(table: str, extra: str) -> str:
    parts = [
        f"SELECT {extra}{i} AS feature_index, '{name}' AS feature, CAST(coalesce({name}, 0) AS DOUBLE) AS x FROM {table}"
        for i, name in enumerate(FEATURES)
    ]
    return "\nUNION ALL ".join(parts)


_CHI2_BODY = """
s AS (SELECT feature_index, feature, label, sum(x) AS s, count(*) AS n FROM lng GROUP BY feature_index, feature, label),
t AS (SELECT feature_index, sum(s) AS total, sum(n) AS rws FROM s GROUP BY feature_index),
chi AS (
  SELECT s.feature_index, s.feature,
         CASE WHEN max(t.total) = 0 THEN NULL
              ELSE sum((s.s - t.total * s.n / t.rws) * (s.s - t.total * s.n / t.rws) / (t.total * s.n / t.rws)) END
           AS score
  FROM s JOIN t ON s.feature_index = t.feature_index GROUP BY s.feature_index, s.feature)
"""

_FEATURES_CTE = f"f AS ({BUILD_FEATURES_SQL})"

CHI2_SCORES_SQL = f"""
WITH {_FEATURES_CTE},
lng AS ({_long("f", "label, ")}),
{_CHI2_BODY}
SELECT CAST(feature_index AS INTEGER) AS feature_index, feature, score FROM chi
"""

SELECT_K_BEST_SQL = f"""
WITH {_FEATURES_CTE},
lng AS ({_long("f", "label, ")}),
{_CHI2_BODY}
SELECT CAST(feature_index AS INTEGER) AS feature_index, feature, score FROM chi
ORDER BY score DESC NULLS LAST, feature_index DESC LIMIT 23
"""

STANDARDIZE_SQL = f"""
WITH {_FEATURES_CTE},
lng AS ({_long("f", "")})
SELECT CAST(feature_index AS INTEGER) AS feature_index, feature, avg(x) AS mean, stddev_pop(x) AS std
FROM lng GROUP BY feature_index, feature
"""

CHI2_SCORES_PER_FOLD_SQL = f"""
WITH {_FEATURES_CTE},
p AS (SELECT user_id, seller_id, CAST(max(label) AS INTEGER) AS label FROM train_pairs GROUP BY user_id, seller_id),
r AS (SELECT *, row_number() OVER (PARTITION BY label ORDER BY user_id, seller_id) AS rk,
             count(*) OVER (PARTITION BY label) AS n FROM p),
fo AS (SELECT user_id, seller_id, CAST(floor(5 * (rk - 1) / n) AS INTEGER) AS fold FROM r),
ff AS (SELECT f.*, fo.fold FROM f JOIN fo ON f.user_id = fo.user_id AND f.seller_id = fo.seller_id),
folds AS (SELECT * FROM (VALUES (0), (1), (2), (3), (4)) v(k)),
tr AS (SELECT folds.k AS k, ff.* FROM ff JOIN folds ON ff.fold <> folds.k),
lng AS ({_long("tr", "k, label, ")}),
s AS (SELECT k, feature_index, label, sum(x) AS s, count(*) AS n FROM lng GROUP BY k, feature_index, label),
t AS (SELECT k, feature_index, sum(s) AS total, sum(n) AS rws FROM s GROUP BY k, feature_index)
SELECT CAST(s.k AS INTEGER) AS fold, CAST(s.feature_index AS INTEGER) AS feature_index,
       CASE WHEN max(t.total) = 0 THEN NULL
            ELSE sum((s.s - t.total * s.n / t.rws) * (s.s - t.total * s.n / t.rws) / (t.total * s.n / t.rws)) END
         AS score
FROM s JOIN t ON s.k = t.k AND s.feature_index = t.feature_index GROUP BY s.k, s.feature_index
"""

SELECT_AND_SCALE_SQL = f"""
WITH {_FEATURES_CTE},
g AS ({BUILD_SCORING_FEATURES_SQL}),
lng AS ({_long("f", "label, ")}),
{_CHI2_BODY},
sel AS (SELECT feature_index FROM chi ORDER BY score DESC NULLS LAST, feature_index DESC LIMIT 23),
st AS (SELECT feature_index, avg(x) AS mean, stddev_pop(x) AS std FROM lng GROUP BY feature_index),
train_long AS ({_long("f", "user_id, seller_id, 'train' AS role, label, ")}),
test_long AS ({_long("g", "user_id, seller_id, 'test' AS role, CAST(NULL AS INTEGER) AS label, ")}),
both_long AS (SELECT * FROM train_long UNION ALL SELECT * FROM test_long)
SELECT b.user_id, b.seller_id, b.role, CAST(b.label AS INTEGER) AS label,
       list(CASE WHEN st.std = 0 THEN 0.0 ELSE (b.x - st.mean) / st.std END ORDER BY b.feature_index) AS features
FROM both_long b
JOIN sel ON b.feature_index = sel.feature_index
JOIN st ON b.feature_index = st.feature_index
GROUP BY b.user_id, b.seller_id, b.role, b.label
"""

FEATURE_VECTOR_SQL = f"""
WITH {_FEATURES_CTE},
lng AS ({_long("f", "user_id, seller_id, label, ")})
SELECT user_id, seller_id, CAST(label AS INTEGER) AS label, list(x ORDER BY feature_index) AS features
FROM lng GROUP BY user_id, seller_id, label
"""
