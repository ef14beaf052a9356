"""What a user's account shows: daily statements and charges taken twice.

Both start from transactions that each stand once, so a repeated delivery
changes neither.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.times import utc_day
from ledgerline.operators.routing import branch_by_type
from ledgerline.operators.running import with_previous

MONEY = "decimal(38,2)"
REPEAT_SECONDS = 600  # two equal charges this close count as one taken twice


def daily_statements(transactions: DataFrame) -> DataFrame:
    """Per user and UTC day with a debit or credit: opening balance, both sums, closing balance.

    Amounts are rounded to cents, halves away from zero, before they are added,
    so that a statement adds up exactly. The first opening balance is 0. A user
    has one row a day when balances are carried on, however many transactions.
    """
    booked = branch_by_type(transactions).where(F.col("userId").isNotNull() & (F.abs("amount") < float("inf")))
    amount = F.col("amount").cast(MONEY)
    side = {kind: F.coalesce(F.sum(F.when(F.col("branch") == kind, amount)), F.lit(0)).cast(MONEY) for kind in ("credit", "debit")}
    days = booked.groupBy("userId", utc_day("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("txn_count"), side["credit"].alias("credits"), side["debit"].alias("debits"))
    so_far = Window.partitionBy("userId").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    closing = F.sum(F.col("credits") - F.col("debits")).over(so_far).cast(MONEY)
    days = days.withColumn("closing", closing)
    opening = (F.col("closing") - F.col("credits") + F.col("debits")).cast(MONEY)
    return days.select("userId", "day", "txn_count", opening.alias("opening"), "credits", "debits", "closing")


def repeated_charges(transactions: DataFrame, within_seconds: int = REPEAT_SECONDS, **slots: int) -> DataFrame:
    """Debits that take the same amount from the same user as one shortly before.

    Each is shown with the nearest such earlier charge. A user with a large share
    of all charges is split over tasks.
    """
    charges = branch_by_type(transactions).where("branch = 'debit' AND transactionId IS NOT NULL AND userId IS NOT NULL")
    charges = charges.where((F.col("amount") > 0) & ~F.isnan("amount")).select("transactionId", "userId", "ts", "amount")
    charges = with_previous(charges, ["userId", "amount"], ["ts", "transactionId"], [], **slots)
    before = F.col("previous")
    soon = F.unix_micros("ts") - F.unix_micros(before["ts"]) <= within_seconds * 1_000_000
    return charges.where(soon).select(
        "transactionId", "userId", "ts", "amount", before["transactionId"].alias("earlier_transactionId"), before["ts"].alias("earlier_ts"))
