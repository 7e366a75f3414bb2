"""Column expressions shared by the jobs. All are built-in Spark functions, so
they stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column
from pyspark.sql import functions as F

from rebuyer.schemas import FEATURES


def is_action(code: int, column: str = "action_type") -> Column:
    return F.col(column) == F.lit(code)


def is_valid_day(column: str) -> Column:
    """Whether a day code, month*100+day, is a calendar day (29 February
    allowed); false for NULL."""
    month, day = F.floor(F.col(column) / 100), F.col(column) % 100
    last = F.when(month == 2, 29).when(month.isin(4, 6, 9, 11), 30).otherwise(31)
    return F.coalesce(month.between(1, 12) & day.between(1, last), F.lit(False))


def count_where(condition: Column) -> Column:
    """Number of rows where ``condition`` is true (NULL counts as false)."""
    return F.count_if(condition)


def sum_long(column: str | Column) -> Column:
    """Sum that yields 0 instead of NULL on no input, typed BIGINT."""
    col = F.col(column) if isinstance(column, str) else column
    return F.coalesce(F.sum(col), F.lit(0)).cast("bigint")


def pair_key(user: str = "user_id", seller: str = "seller_id") -> Column:
    """Exported text key: decimal user id, '+', decimal seller id."""
    return F.concat_ws("+", F.col(user).cast("string"), F.col(seller).cast("string"))


def parse_pair_key(key: str, part: int) -> Column:
    """Part 1 (user) or 2 (seller) of a '+'-joined pair key, as BIGINT."""
    return F.split_part(F.col(key), F.lit("+"), F.lit(part)).cast("bigint")


def feature_array(columns: list[str] | None = None) -> Column:
    """The feature columns as ARRAY<DOUBLE> in fixed order, NULL as 0.0."""
    cols = FEATURES if columns is None else columns
    return F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in cols])


def positive_probability(probability: str = "probability") -> Column:
    """Probability of class 1 from a Spark ML probability vector."""
    return vector_to_array(F.col(probability))[1]


def round_label(score: str | Column) -> Column:
    """0/1 label from a score in [0, 1], rounding half to even (0.5 gives 0)."""
    col = F.col(score) if isinstance(score, str) else score
    return F.bround(col, 0).cast("int")
