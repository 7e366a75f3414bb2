"""Temperature scaling: probabilities that match how often they are right."""

from __future__ import annotations

import numpy as np


def softmax(scores: np.ndarray) -> np.ndarray:
    """Rows of scores as probabilities."""
    scores = np.exp(scores - scores.max(-1, keepdims=True))
    return scores / scores.sum(-1, keepdims=True)


def temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the scores (a row per example, a column per class) that
    makes the labels likeliest. 1.0 without examples."""
    if not len(labels):
        return 1.0
    tried = np.geomspace(0.05, 20, 121)
    own = np.arange(len(labels))
    loss = [-np.log(np.maximum(softmax(scores / t)[own, labels], 1e-12)).mean() for t in tried]
    return float(tried[int(np.argmin(loss))])
