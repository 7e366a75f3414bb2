"""Held-out evaluation and blending of model scores.

Scores arrive as one row per pair and fold with an ``svm_score`` and an
``rf_score``; they are stacked into one row per (fold, model) and scored
with confusion counts, ROC points and the area under the curve. The ROC is
computed on the distinct scores of each (fold, model), with running totals
from :mod:`rebuyer.operators.ordering`, so no step orders a whole fold in one
task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rebuyer.functions.expressions import count_where, round_label
from rebuyer.operators.ordering import running_sums

MODELS = ("svm", "rf", "blend")


def labelled_scores(scores: DataFrame, pairs: DataFrame) -> DataFrame:
    """Attach each scored pair's own label (matched by key)."""
    labels = pairs.groupBy("user_id", "seller_id").agg(F.max("label").cast("int").alias("label"))
    return scores.join(labels, ["user_id", "seller_id"])


def stack_models(scored: DataFrame) -> DataFrame:
    """(fold, model, score, label) with model 'svm', 'rf' and 'blend', the
    mean of the two."""
    blend = (F.col("svm_score") + F.col("rf_score")) / 2
    cells = F.array(
        F.struct(F.lit("svm").alias("model"), F.col("svm_score").alias("score")),
        F.struct(F.lit("rf").alias("model"), F.col("rf_score").alias("score")),
        F.struct(F.lit("blend").alias("model"), blend.alias("score")),
    )
    return scored.select(F.col("fold").cast("int").alias("fold"), "label", F.inline(cells))


def confusion_counts(stacked: DataFrame, cut: float = 0.5) -> DataFrame:
    """tn, fp, fn, tp per (fold, model); a row is predicted 1 when its score
    exceeds the cut."""
    pred = F.col("score") > F.lit(cut)
    pos = F.col("label") == 1
    return stacked.groupBy("fold", "model").agg(
        count_where(~pos & ~pred).cast("bigint").alias("tn"),
        count_where(~pos & pred).cast("bigint").alias("fp"),
        count_where(pos & ~pred).cast("bigint").alias("fn"),
        count_where(pos & pred).cast("bigint").alias("tp"),
    )


def _score_table(stacked: DataFrame) -> DataFrame:
    """One row per (fold, model, distinct score) with positive and negative
    counts, running totals in descending score order and class totals."""
    per_score = stacked.groupBy("fold", "model", "score").agg(
        count_where(F.col("label") == 1).cast("bigint").alias("pos"),
        count_where(F.col("label") == 0).cast("bigint").alias("neg"),
    )
    cum = running_sums(per_score, ["fold", "model"], ["score"], ["pos", "neg"], descending=True)
    totals = per_score.groupBy("fold", "model").agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    return cum.join(F.broadcast(totals), ["fold", "model"])


def roc_points(stacked: DataFrame) -> DataFrame:
    """False and true positive rate at each distinct score threshold t: the
    share of negatives and of positives scoring at least t."""
    table = _score_table(stacked)
    return table.select(
        "fold",
        "model",
        F.col("score").alias("threshold"),
        F.try_divide(F.col("cum_neg").cast("double"), F.col("N").cast("double")).alias("fpr"),
        F.try_divide(F.col("cum_pos").cast("double"), F.col("P").cast("double")).alias("tpr"),
    )


def roc_auc(stacked: DataFrame) -> DataFrame:
    """Area under the ROC curve per (fold, model): the share of (positive,
    negative) pairs ranked correctly, ties counting one half."""
    table = _score_table(stacked)
    below = F.col("N") - F.col("cum_neg")
    wins = F.col("pos").cast("double") * (below.cast("double") + F.col("neg").cast("double") / 2)
    return table.groupBy("fold", "model").agg(
        F.try_divide(F.sum(wins), F.first("P").cast("double") * F.first("N")).alias("auc")
    )


def evaluate_folds(stacked: DataFrame) -> DataFrame:
    """Per (fold, model): held-out rows, positives and AUC."""
    sizes = stacked.groupBy("fold", "model").agg(
        F.count("*").cast("bigint").alias("n_rows"),
        count_where(F.col("label") == 1).cast("bigint").alias("n_positive"),
    )
    return sizes.join(roc_auc(stacked), ["fold", "model"]).select("fold", "model", "n_rows", "n_positive", "auc")


def learner_quality(scores: DataFrame, names: list[str], cut: float = 0.5) -> DataFrame:
    """Per (learner, fold): the fitted rows of each label, how many of them
    the model labels rightly, and the AUC on the rows it has not seen.

    ``scores`` holds ``<name>_score`` per learner, ``label``, ``fold`` and
    ``held_out``. The AUC is NULL where the fold lacks either label."""
    cells = F.array(*[F.struct(F.lit(n).alias("model"), F.col(f"{n}_score").alias("score")) for n in names])
    stacked = scores.select("fold", "label", "held_out", F.inline(cells))
    fitted = confusion_counts(stacked.where(~F.col("held_out")), cut).select(
        "fold",
        "model",
        (F.col("tn") + F.col("fp")).alias("train_negatives"),
        (F.col("tp") + F.col("fn")).alias("train_positives"),
        F.col("tn").alias("train_tn"),
        F.col("tp").alias("train_tp"),
    )
    held = roc_auc(stacked.where("held_out").select("fold", "model", "score", "label"))
    return fitted.join(held, ["fold", "model"], "left").select(
        F.col("model").alias("learner"), "fold", "train_negatives", "train_positives", "train_tn", "train_tp",
        F.col("auc").alias("holdout_auc"),
    )


def blend_oof(scored: DataFrame) -> DataFrame:
    """Per fold: rows, positives and the AUC of the blended score against
    each row's own label."""
    stacked = stack_models(scored).where(F.col("model") == "blend")
    return evaluate_folds(stacked).select("fold", "n_rows", "n_positive", "auc")


def holdout_calibration(scored: DataFrame, n_bins: int = 10) -> DataFrame:
    """Reliability table of the blended held-out score: scores cut into
    n_bins equal-width bins of [0, 1]; per bin the rows, positives, mean
    score and observed positive rate. Calibrated scores have a mean score
    close to the observed rate in every bin."""
    blend = (F.col("svm_score") + F.col("rf_score")) / 2
    binned = scored.select(
        F.least(F.floor(blend * n_bins), F.lit(n_bins - 1)).cast("int").alias("bin"), blend.alias("score"), "label"
    )
    return binned.groupBy("bin").agg(
        F.count("*").cast("bigint").alias("n_rows"),
        count_where(F.col("label") == 1).cast("bigint").alias("n_positive"),
        F.avg("score").alias("mean_score"),
        F.avg((F.col("label") == 1).cast("double")).alias("observed_rate"),
    ).select(
        "bin",
        (F.col("bin") / F.lit(float(n_bins))).alias("bin_low"),
        ((F.col("bin") + 1) / F.lit(float(n_bins))).alias("bin_high"),
        "n_rows",
        "n_positive",
        "mean_score",
        "observed_rate",
    )


def fold_average(fold_scores: DataFrame) -> DataFrame:
    """Per scoring pair: the mean probability of each model family over its
    fold models, and the number of models."""
    return fold_scores.groupBy("user_id", "seller_id").agg(
        F.avg("svm_score").alias("svm_mean"),
        F.avg("rf_score").alias("rf_mean"),
        F.count("*").cast("bigint").alias("n_models"),
    )


def blend_predict(fold_scores: DataFrame) -> DataFrame:
    """Per scoring pair: the mean of the two family means and its rounded
    label (exactly 0.5 gives 0)."""
    avg = fold_average(fold_scores)
    score = (F.col("svm_mean") + F.col("rf_mean")) / 2
    return avg.select("user_id", "seller_id", score.alias("score")).withColumn("label", round_label("score"))


def seller_target_list(predictions: DataFrame) -> DataFrame:
    """Each seller's scored shoppers from the likeliest to return to the
    least, with the returns to expect from all down to this one. Scores are
    summed as whole millionths, so the order of adding never shows."""
    micros = F.round(F.col("score") * 1_000_000).cast("bigint")
    scored = predictions.select("seller_id", "user_id", (-micros).alias("below"), micros.alias("micros"), F.lit(1).cast("bigint").alias("one"))
    ranked = running_sums(scored, ["seller_id"], ["below", "user_id"], ["one", "micros"])
    return ranked.select(
        "seller_id",
        F.col("cum_one").alias("position"),
        "user_id",
        (F.col("micros") / 1_000_000).alias("score"),
        (F.col("cum_micros") / 1_000_000).alias("expected_returns"),
    )


def attach_predictions(pairs: DataFrame, predictions: DataFrame) -> DataFrame:
    """The predicted label and score on each scoring row, matched by key.
    Repeated scoring rows are kept; pairs without a prediction get NULL."""
    pred = predictions.select("user_id", "seller_id", "label", "score")
    return pairs.select("user_id", "seller_id").join(pred, ["user_id", "seller_id"], "left")


_STACKED_CTE = """
lab AS (SELECT user_id, seller_id, max(label) AS label FROM train_pairs GROUP BY user_id, seller_id),
sc AS (SELECT h.fold, l.label, h.svm_score, h.rf_score FROM holdout_scores h
       JOIN lab l ON h.user_id = l.user_id AND h.seller_id = l.seller_id),
st AS (SELECT CAST(fold AS INTEGER) AS fold, 'svm' AS model, svm_score AS score, label FROM sc
       UNION ALL SELECT CAST(fold AS INTEGER), 'rf', rf_score, label FROM sc
       UNION ALL SELECT CAST(fold AS INTEGER), 'blend', (svm_score + rf_score) / 2, label FROM sc)
"""

_AUC_CTE = """
pairs_cmp AS (
  SELECT p.fold, p.model,
         sum(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0.0 END) AS wins,
         count(*) AS total
  FROM st p JOIN st n ON p.fold = n.fold AND p.model = n.model AND p.label = 1 AND n.label = 0
  GROUP BY p.fold, p.model),
groups AS (SELECT DISTINCT fold, model FROM st),
auc AS (SELECT g.fold, g.model, CAST(c.wins AS DOUBLE) / c.total AS auc
        FROM groups g LEFT JOIN pairs_cmp c ON g.fold = c.fold AND g.model = c.model)
"""

CONFUSION_COUNTS_SQL = f"""
WITH {_STACKED_CTE}
SELECT fold, model,
       CAST(count_if(label = 0 AND NOT score > 0.5) AS BIGINT) AS tn,
       CAST(count_if(label = 0 AND score > 0.5) AS BIGINT) AS fp,
       CAST(count_if(label = 1 AND NOT score > 0.5) AS BIGINT) AS fn,
       CAST(count_if(label = 1 AND score > 0.5) AS BIGINT) AS tp
FROM st GROUP BY fold, model
"""

ROC_POINTS_SQL = f"""
WITH {_STACKED_CTE},
t AS (SELECT DISTINCT fold, model, score AS threshold FROM st),
tot AS (SELECT fold, model, count_if(label = 1) AS P, count_if(label = 0) AS N FROM st GROUP BY fold, model)
SELECT t.fold, t.model, t.threshold,
       CASE WHEN tot.N = 0 THEN NULL ELSE
         CAST((SELECT count(*) FROM st s WHERE s.fold = t.fold AND s.model = t.model AND s.label = 0
               AND s.score >= t.threshold) AS DOUBLE) / tot.N END AS fpr,
       CASE WHEN tot.P = 0 THEN NULL ELSE
         CAST((SELECT count(*) FROM st s WHERE s.fold = t.fold AND s.model = t.model AND s.label = 1
               AND s.score >= t.threshold) AS DOUBLE) / tot.P END AS tpr
FROM t JOIN tot ON t.fold = tot.fold AND t.model = tot.model
"""

ROC_AUC_SQL = f"WITH {_STACKED_CTE}, {_AUC_CTE} SELECT fold, model, auc FROM auc"

BLEND_OOF_SQL = f"""
WITH {_STACKED_CTE}, {_AUC_CTE}
SELECT s.fold, CAST(count(*) AS BIGINT) AS n_rows, CAST(count_if(s.label = 1) AS BIGINT) AS n_positive,
       max(a.auc) AS auc
FROM st s JOIN auc a ON s.fold = a.fold AND s.model = a.model
WHERE s.model = 'blend' GROUP BY s.fold
"""

FOLD_AVERAGE_SQL = """
SELECT user_id, seller_id, avg(svm_score) AS svm_mean, avg(rf_score) AS rf_mean, CAST(count(*) AS BIGINT) AS n_models
FROM fold_scores GROUP BY user_id, seller_id
"""

BLEND_PREDICT_SQL = """
WITH a AS (SELECT user_id, seller_id, (avg(svm_score) + avg(rf_score)) / 2 AS score
           FROM fold_scores GROUP BY user_id, seller_id)
SELECT user_id, seller_id, score, CAST(CASE WHEN score > 0.5 THEN 1 ELSE 0 END AS INTEGER) AS label FROM a
"""

SELLER_TARGET_LIST_SQL = f"""
WITH b AS (SELECT user_id, seller_id, CAST(round(score * 1000000) AS BIGINT) AS m FROM ({BLEND_PREDICT_SQL}))
SELECT seller_id, CAST(row_number() OVER w AS BIGINT) AS position, user_id, m / 1000000 AS score,
       CAST(sum(m) OVER w AS BIGINT) / 1000000 AS expected_returns
FROM b WINDOW w AS (PARTITION BY seller_id ORDER BY m DESC, user_id ROWS UNBOUNDED PRECEDING)
"""

ATTACH_PREDICTIONS_SQL = f"""
WITH b AS ({BLEND_PREDICT_SQL})
SELECT t.user_id, t.seller_id, b.label FROM test_pairs t
LEFT JOIN b ON t.user_id = b.user_id AND t.seller_id = b.seller_id
"""

WRITE_PREDICTIONS_SQL = f"""
WITH b AS ({BLEND_PREDICT_SQL})
SELECT t.user_id, t.seller_id, b.label, b.score FROM test_pairs t
LEFT JOIN b ON t.user_id = b.user_id AND t.seller_id = b.seller_id
"""

HOLDOUT_CALIBRATION_SQL = """
WITH lab AS (SELECT user_id, seller_id, max(label) AS label FROM train_pairs GROUP BY user_id, seller_id),
b AS (SELECT (h.svm_score + h.rf_score) / 2 AS score, l.label FROM holdout_scores h
      JOIN lab l ON h.user_id = l.user_id AND h.seller_id = l.seller_id),
k AS (SELECT CAST(least(floor(score * 10), 9) AS INTEGER) AS bin, score, label FROM b)
SELECT bin, CAST(bin AS DOUBLE) / 10 AS bin_low, CAST(bin + 1 AS DOUBLE) / 10 AS bin_high,
       CAST(count(*) AS BIGINT) AS n_rows, CAST(count_if(label = 1) AS BIGINT) AS n_positive, avg(score) AS mean_score,
       avg(CASE WHEN label = 1 THEN CAST(1 AS DOUBLE) ELSE CAST(0 AS DOUBLE) END) AS observed_rate
FROM k GROUP BY bin
"""
