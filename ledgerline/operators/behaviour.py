"""Alerts that compare a transaction with what its user did before.

Each looks back along a user's transactions in time. All of them build on
running values, so a user with a large share of the traffic is split over many
tasks. Frames have the columns of the transaction log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.places import folded
from ledgerline.operators.running import running_aggregate, running_aggregates, with_previous

BURST_GAP_SECONDS = 10
BURST_THRESHOLD = 3  # a burst has more transactions
JUMP_SECONDS = 3600
UNUSUAL_FACTOR = 10.0

ORDER = ["ts", "partition", "offset"]


def user_bursts(df: DataFrame, gap_seconds: int = BURST_GAP_SECONDS, threshold: int = BURST_THRESHOLD, **slots: int) -> DataFrame:
    """Whole bursts: a user's transactions that follow each other within ``gap_seconds``.

    Bursts have any length and more than ``threshold`` transactions; repeated
    deliveries count.
    """
    rows = df.where(F.col("userId").isNotNull()).select("userId", *ORDER, "amount", "location")
    rows = running_aggregate(rows, ["userId"], ORDER, "max", "ts", "_before", earlier=True, **slots)
    apart = F.unix_micros("ts") - F.unix_micros("_before") > gap_seconds * 1_000_000
    rows = rows.withColumn("_start", F.when(F.col("_before").isNull() | apart, F.col("ts"))).drop("_before")
    rows = running_aggregate(rows, ["userId"], ORDER, "max", "_start", "burst_start", **slots)
    # Reduced per place first, so that a long burst is not gathered in one task.
    places = rows.groupBy("userId", "burst_start", "location").agg(
        F.max("ts").alias("last"), F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount"))
    bursts = places.groupBy("userId", "burst_start").agg(
        F.max("last").alias("burst_end"), F.sum("n").alias("txn_count"), F.sum("amount").alias("total_amount"), F.count("location").alias("locations"))
    return bursts.where(F.col("txn_count") > threshold)


def location_jumps(df: DataFrame, within_seconds: int = JUMP_SECONDS, **slots: int) -> DataFrame:
    """Transactions elsewhere than the user's previous one, at most ``within_seconds`` after it.

    Spellings of one place are no jump. Copies of a record stand side by side in
    a user's order, so only the first of them is compared with what came before.
    """
    rows = df.select("userId", *ORDER, folded(F.col("location")).alias("location"))
    rows = rows.where(F.col("userId").isNotNull() & (F.col("location") != ""))
    rows = with_previous(rows, ["userId"], ORDER, ["location"], **slots)
    before = F.col("previous")
    is_copy = (before["partition"] == F.col("partition")) & (before["offset"] == F.col("offset"))
    soon = F.unix_micros("ts") - F.unix_micros(before["ts"]) <= within_seconds * 1_000_000
    return rows.where(~is_copy & soon & (before["location"] != F.col("location"))).select(
        "userId", "partition", "offset", "ts", "location", before["ts"].alias("previous_ts"), before["location"].alias("previous_location"))


def unusual_amounts(df: DataFrame, factor: float = UNUSUAL_FACTOR, **slots: int) -> DataFrame:
    """Transactions of more than ``factor`` times the mean of all that the user made before."""
    rows = df.where(F.col("userId").isNotNull() & ~F.isnan("amount")).select("userId", *ORDER, "amount").dropDuplicates(["partition", "offset"])
    rows = running_aggregates(rows, ["userId"], ORDER, {"earlier_txns": ("count", None), "_earlier": ("sum", "amount")}, earlier=True, **slots)
    rows = rows.withColumn("earlier_mean", F.when(F.col("earlier_txns") > 0, F.col("_earlier") / F.col("earlier_txns")))
    return rows.where((F.col("earlier_mean") > 0) & (F.col("amount") > factor * F.col("earlier_mean"))).select(
        "userId", "partition", "offset", "ts", "amount", "earlier_txns", "earlier_mean")
