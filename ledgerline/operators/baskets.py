"""What people buy: items in one basket, and purchases that came before a fraud.

A transaction's basket is the set of its item ids; listing one twice changes
nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def basket(items: str | Column = "items") -> Column:
    """The distinct item ids of a transaction in byte order, without nulls."""
    ids = F.transform(items, lambda item: item["itemId"])
    return F.array_sort(F.array_distinct(F.filter(ids, lambda item: item.isNotNull())))


def bought_together(baskets: DataFrame) -> DataFrame:
    """Every pair of items that share a basket, with its lift over chance.

    ``baskets`` has one row per transaction with an array ``basket``. A pair is
    formed within its own basket and counted before the shuffle, so a popular
    pair sends one row per task. Lift is 1 for items bought independently.
    """
    baskets = baskets.where(F.size("basket") > 0).select("basket")
    n = baskets.agg(F.count(F.lit(1)).cast("double").alias("n")).scalar()
    bought = baskets.select(F.explode("basket").alias("item")).groupBy("item").agg(F.count(F.lit(1)).alias("n"))
    later = F.expr("slice(basket, place + 2, size(basket))")
    pairs = baskets.select("basket", F.posexplode("basket").alias("place", "item_a")).select("item_a", F.explode(later).alias("item_b"))
    return (
        pairs.groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("txn_count"))
        .join(bought.select(F.col("item").alias("item_a"), F.col("n").alias("a_count")), "item_a")
        .join(bought.select(F.col("item").alias("item_b"), F.col("n").alias("b_count")), "item_b")
        .select("item_a", "item_b", "txn_count", "a_count", "b_count",
                (F.col("txn_count") * n / (F.col("a_count").cast("double") * F.col("b_count"))).alias("lift"))
    )


def bought_before_fraud(transactions: DataFrame, frauds: DataFrame) -> DataFrame:
    """Per item: its buyers, and how many of them bought it before their first fraud.

    ``transactions`` has ``transactionId, userId, ts, basket``, ``frauds`` the
    ids of the fraudulent ones. An item that most victims share, and few others,
    points at where their data leaked.
    """
    transactions = transactions.where("userId IS NOT NULL")
    victims = transactions.join(frauds.select("transactionId").distinct(), "transactionId", "left_semi").groupBy("userId").agg(F.min("ts").alias("first_fraud"))
    # One row per user and item before the victims are looked up: a busy user has no more rows than there are items.
    buyers = transactions.select("userId", "ts", F.explode("basket").alias("itemId")).groupBy("userId", "itemId").agg(F.min("ts").alias("first_bought"))
    return (
        buyers.join(victims, "userId", "left").groupBy("itemId")
        .agg(F.count(F.lit(1)).alias("buyers"), F.count_if(F.col("first_bought") < F.col("first_fraud")).alias("later_victims"))
        .withColumn("victim_share", F.col("later_victims") / F.col("buyers"))
    )
