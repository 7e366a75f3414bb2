"""A hand-made 19-row activity log with every edge case of the features, and
the 31 values each candidate must get. The rows are invented for the tests."""

from __future__ import annotations

from rebuyer.schemas import TRAIN_PAIRS_SCHEMA, USER_INFO_SCHEMA, USER_LOG_SCHEMA

LOG_ROWS = [
    (1, 10, 100, 7, 500, 1101, 2),
    (1, 10, 100, 7, 500, 1111, 2),
    (1, 10, 100, 7, 500, 1111, 2),
    (1, 11, 101, 7, None, 1111, 2),
    (1, 10, 100, 7, 500, 1029, 0),
    (1, 10, 100, 7, 500, 1030, 0),
    (1, 10, 100, 7, 500, 1031, 0),
    (1, 11, 101, 7, None, 1105, 3),
    (1, 11, 101, 7, None, 1110, 1),
    (2, 10, 100, 7, 500, 1111, 2),
    (2, 20, 100, 8, 501, 1110, 2),
    (3, 10, 100, 7, 500, 1111, 2),
    (3, 20, 100, 8, 501, 1111, 2),
    (4, 20, 100, 8, 501, 1111, 2),
    (4, 30, 100, 9, 502, 1109, 0),
    (4, 31, 102, 9, 502, 1109, 0),
    (5, 40, 101, 6, 503, 1111, 2),
    (5, 41, 101, 6, 503, 1111, 2),
    (5, 41, 101, 6, 503, 1111, 2),
]

INFO_ROWS = [(1, 6, 1), (2, None, None), (3, 5, 0), (4, 2, 1), (5, None, None)]

PAIR_ROWS = [(1, 7, 1), (2, 7, 0), (2, 8, 0), (3, 8, 1), (4, 9, 0), (5, 6, 0)]

N = None
EXPECTED = {
    (1, 7): [2, 1, 4, 1, 1, 3, 6, 1, 6, 3, 1, 1, 1, 6, 1, 2, 0, 0, 4, 4, 1, 2.5, 1, 0, 0.5, 0.5, 0.25, 0.375, 3, 2, 8],
    (2, 7): [2, 0, 2, 0, 0, 0, 2, 0, 6, 3, 1, 1, 1, 6, 1, 1, 0, 0, 1, 4, 1, 2.5, 1, 0, 0.5, 0.5, 0.5, 0.5, 3, 2, 8],
    (2, 8): [2, 0, 2, 0, 0, 0, 2, 0, 3, 3, 0, 0, 0, 2, 0, 1, 0, 0, 1, 2, 2, 2, 0, 0, 0, 0.25, 0.25, 0.25, 3, 2, 8],
    (3, 8): [1, 0, 2, 0, 0, 0, 5, 0, 3, 3, 0, 0, 0, 2, 0, 1, 0, 0, 1, 2, 2, 2, 0, 0, 0, 0.25, 0.25, 0.25, 3, 2, 8],
    (4, 9): [1, 0, 1, 0, 0, 1, 2, 1, 0, 0, 0, 0, 0, N, N, 0, 0, 0, 0, N, N, N, N, N, N, N, N, N, N, N, N],
    (5, 6): [1, 0, 3, 0, 0, 0, N, N, 3, 1, 0, 0, 0, N, N, 1, 0, 0, 3, 2, 1, 1.5, 0, 0, 0, 0.5, 0.25, 0.375, 2, 0, 4],
}


def frames(spark):
    log = spark.createDataFrame(LOG_ROWS, USER_LOG_SCHEMA)
    info = spark.createDataFrame(INFO_ROWS, USER_INFO_SCHEMA)
    pairs = spark.createDataFrame(PAIR_ROWS, TRAIN_PAIRS_SCHEMA)
    return log, info, pairs
