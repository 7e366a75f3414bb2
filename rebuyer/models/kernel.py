"""An exact radial-kernel SVM on a bounded sample: the yardstick for the
approximate one that the ensemble uses on all rows."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rebuyer.models.learners import KernelSvmSettings, Learner

#: Rows that are fitted at most; their kernel takes 8 * SAMPLE_ROWS^2 bytes.
SAMPLE_ROWS = 2_500


def dual_weights(kernel: np.ndarray, sign: np.ndarray, c: float, tolerance: float = 1e-3, passes: int = 200) -> np.ndarray:
    """Weights, 0 to ``c`` times the sign (1 or -1) of each row, that solve the
    SVM's dual problem: one weight after the other is set to its best value,
    until none moves the margins by more than ``tolerance``, or ``passes`` times.
    The bias is part of the kernel."""
    alpha, margin = np.zeros(sign.size), np.zeros(sign.size)
    order = np.random.default_rng(3)
    for _ in range(passes):
        most = 0.0
        for i in order.permutation(sign.size):
            best = min(c, max(0.0, alpha[i] + (1 - sign[i] * margin[i]) / kernel[i, i]))
            step = best - alpha[i]
            if step:
                alpha[i] = best
                margin += step * sign[i] * kernel[i]
                most = max(most, abs(step) * kernel[i, i])
        if most < tolerance:
            break
    return alpha * sign


def radial(a: np.ndarray, b: np.ndarray, gamma: float) -> np.ndarray:
    """exp(-gamma d^2) of the distance of each two rows, plus 1 for the bias."""
    square = (a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T
    return np.exp(-gamma * np.maximum(square, 0)) + 1


def exact_kernel_learner(settings: KernelSvmSettings = KernelSvmSettings(), sample_rows: int = SAMPLE_ROWS) -> Learner:
    """A learner named ``exact_svm``. It fits ``sample_rows`` rows at most, drawn
    by a hash of their pair, and scores any number. Scores order rows as the
    margins do, which is all that AUC needs; they are not calibrated."""

    def fit(train: DataFrame) -> tuple[np.ndarray, np.ndarray]:
        drawn = train.orderBy(F.xxhash64("user_id", "seller_id", F.lit(settings.seed))).limit(sample_rows)
        rows = drawn.select("features", "label").toPandas()
        x, sign = np.array(rows.features.tolist(), float), np.where(rows.label == 1, 1.0, -1.0)
        weight = dual_weights(radial(x, x, settings.gamma), sign, settings.c)
        return x[weight != 0], weight[weight != 0]

    def score(model: tuple[np.ndarray, np.ndarray], df: DataFrame, out: str) -> DataFrame:
        support, weight = model

        @F.pandas_udf("double")
        def probability(features: pd.Series) -> pd.Series:
            x = np.array(features.tolist(), float).reshape(len(features), support.shape[1])
            margin = np.concatenate([radial(part, support, settings.gamma) @ weight for part in np.array_split(x, len(x) // 1000 + 1)])
            return pd.Series(1 / (1 + np.exp(-np.clip(margin, -500, 500))))

        return df.withColumn(out, probability("features"))

    return Learner("exact_svm", fit, score)
