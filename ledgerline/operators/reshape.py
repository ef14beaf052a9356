"""Reshapes: re-keying, one-line messages and item explosion.

All are projections or generators: no shuffle, identical on batch and stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.text import spend_message, summary_message


def map_user_spend(df: DataFrame) -> DataFrame:
    """Re-key by user; the value becomes ``User spent ₹<amount>``."""
    return df.select(F.col("userId").alias("key"), spend_message(F.col("amount")).alias("value"))


def map_values_summary(df: DataFrame) -> DataFrame:
    """Keep the key; the value becomes ``Transaction of ₹<amount> by user <userId>``."""
    return df.select(
        F.col("key"),
        summary_message(F.col("amount"), F.col("userId")).alias("value"),
    )


def _explode_items(df: DataFrame, key) -> DataFrame:
    # inline emits one row per element and none for a null or empty array.
    return df.select(key.alias("key"), F.inline("items")).select(
        "key", "itemId", "name", "price", "quantity"
    )


def flat_map_items(df: DataFrame) -> DataFrame:
    """One row per purchased item, re-keyed by ``transactionId``.

    ``quantity`` does not multiply rows; null or empty ``items`` give none.
    """
    return _explode_items(df, F.col("transactionId"))


def flat_map_values_items(df: DataFrame) -> DataFrame:
    """One row per purchased item, keeping the record's own key."""
    return _explode_items(df, F.col("key"))
