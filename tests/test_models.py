"""Property tests of the learners and the fold ensemble on a planted,
non-linear label built in the test."""

from __future__ import annotations

import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from rebuyer.models.kernel import dual_weights, radial
from rebuyer.operators.metrics import roc_auc, stack_models
from rebuyer.schemas import FEATURES


@pytest.fixture(scope="module")
def planted(spark):
    """Made-up feature rows: the label is 1 inside a ring of two features,
    which no linear rule separates."""
    rng = random.Random(11)
    rows = []
    for i in range(600):
        vals = [float(rng.randint(0, 6)) for _ in FEATURES]
        r = math.hypot(vals[0] - 3, vals[2] - 3)
        label = 1 if r < 1.6 else 0
        rows.append((i, i % 13, label, *vals))
    cols = "user_id long, seller_id long, label int, " + ", ".join(f"{f} double" for f in FEATURES)
    return spark.createDataFrame(rows, cols)


def _vector_rows(spark, planted):
    return planted.select("user_id", "seller_id", "label", F.array(F.col(FEATURES[0]), F.col(FEATURES[2])).alias("features"))


def test_exact_kernel_weights_are_the_optimum():
    draw = np.random.default_rng(5)
    x = draw.normal(size=(80, 3))
    sign = np.where(x[:, 0] * x[:, 1] > 0, 1.0, -1.0)
    sign[:6] *= -1  # some rows that no rule fits
    kernel = radial(x, x, 0.5)
    weight = dual_weights(kernel, sign, 2.0, 1e-6, 5000)
    share, fit = weight * sign, sign * (kernel @ weight)
    assert share.min() >= 0 and share.max() <= 2
    # rows beyond the margin weigh nothing, those within it weigh all they can
    assert (share[fit > 1.001] == 0).all() and (share[fit < 0.999] == 2).all()
