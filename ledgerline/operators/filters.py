"""Amount filters: the high-value fraud alert and its keep-the-boundary twin.

Both are narrow projections that Catalyst pushes into the Parquet scan as
``amount > t`` / ``amount >= t`` predicates, so row groups below the threshold
are skipped on read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HIGH_AMOUNT = 10000.0  # the high-value alert threshold


def high_amount(amount_col: str = "amount", threshold: float = HIGH_AMOUNT):
    """Predicate ``amount > threshold``; exactly the threshold and NaN fail it.

    Spark orders NaN above every number, so NaN is excluded explicitly.
    """
    amount = F.col(amount_col)
    return (amount > F.lit(threshold)) & ~F.isnan(amount)


def filter_high_amount(df: DataFrame, threshold: float = HIGH_AMOUNT) -> DataFrame:
    """Keep rows whose amount is strictly above ``threshold``; rows stay unchanged."""
    return df.where(high_amount("amount", threshold))


def filter_not_low_amount(df: DataFrame, threshold: float = HIGH_AMOUNT) -> DataFrame:
    """Drop rows whose amount is below ``threshold``.

    Exactly the threshold is kept, and so is NaN, which is not less than
    anything.
    """
    return df.where(~(F.col("amount") < F.lit(threshold)))
