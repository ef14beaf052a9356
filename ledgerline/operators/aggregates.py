"""Running aggregates per location, user and type.

Each groups by one field after dropping null keys (a null key makes no group)
and compares keys exactly: case, spaces and Unicode form matter. They are
partial plus final hash aggregates, so a hot key is combined on the map side
before the one shuffle; on a stream the same code runs in update mode.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.filters import HIGH_AMOUNT, filter_high_amount
from ledgerline.operators.routing import branch_by_type


def count_by(df: DataFrame, key: str, out: str = "txn_count") -> DataFrame:
    """Rows per non-null ``key``; repeats and redeliveries each count."""
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(out))


def count_by_location(df: DataFrame) -> DataFrame:
    return count_by(df, "location")


def count_by_user(df: DataFrame) -> DataFrame:
    return count_by(df, "userId")


def total_by_type(df: DataFrame) -> DataFrame:
    """Sum of ``amount`` from 0.0 per exact type; a NaN amount makes the total NaN."""
    return (
        df.where(F.col("type").isNotNull())
        .groupBy("type")
        .agg(F.sum("amount").alias("total_amount"))
    )


def total_by_branch(df: DataFrame) -> DataFrame:
    """Row count and amount total per debit/credit branch (case-insensitive type)."""
    return (
        branch_by_type(df)
        .groupBy("branch")
        .agg(F.count(F.lit(1)).alias("txn_count"), F.sum("amount").alias("total_amount"))
    )


def high_value_count_by_user(df: DataFrame, threshold: float = HIGH_AMOUNT) -> DataFrame:
    """Per user: how many transactions exceeded ``threshold`` and their total."""
    return (
        filter_high_amount(df, threshold)
        .where(F.col("userId").isNotNull())
        .groupBy("userId")
        .agg(F.count(F.lit(1)).alias("txn_count"), F.sum("amount").alias("total_amount"))
    )


def high_value_count_by_location(df: DataFrame, threshold: float = HIGH_AMOUNT) -> DataFrame:
    """Per location: how many transactions exceeded ``threshold``."""
    return count_by(filter_high_amount(df, threshold), "location")
