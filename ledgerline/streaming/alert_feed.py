"""One output for the alerts of both fraud rules, corrected when its input is.

Alerts follow from the table of transactions in which each one counts once. An
earlier delivery that arrives late replaces a record there, so a window's count
can fall again and an alert can lose its ground. Each run therefore publishes
how the alerts differ from what the feed already says: new ones, those whose
count changed, and withdrawn ones, marked as such.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import filters, windows
from ledgerline.streaming.merged import newest_batch
from ledgerline.streaming.sinks import read_changelog, write_batch_once

# An amount alert is told by its record's position, a velocity alert by its user and window.
IDENTITY = ["kind", "userId", "ts", "partition", "offset"]
CONTENT = ["transactionId", "amount", "txn_count"]


def fraud_alerts(
    transactions: DataFrame, amount: float = filters.HIGH_AMOUNT, threshold: int = windows.ALERT_THRESHOLD, size: str = windows.WINDOW_SIZE
) -> DataFrame:
    """The alerts of both rules: ``kind`` is ``amount`` (one per transaction) or ``velocity`` (one per user and window)."""
    high = filters.filter_high_amount(transactions, amount).select(
        F.lit("amount").alias("kind"), "userId", "ts", "partition", "offset", "transactionId", "amount", F.lit(None).cast("long").alias("txn_count"))
    often = windows.velocity_alerts(windows.window_count_by_user(transactions, size), threshold).select(
        F.lit("velocity").alias("kind"), "userId", F.col("window_start").alias("ts"), F.lit(None).cast("int").alias("partition"),
        F.lit(None).cast("long").alias("offset"), F.lit(None).cast("string").alias("transactionId"), F.lit(None).cast("double").alias("amount"), "txn_count")
    return high.unionByName(often)


def standing_alerts(spark: SparkSession, feed_dir: str) -> DataFrame:
    """What the feed says now: the last word on each alert, without the withdrawn ones."""
    last = F.max_by(F.struct(*CONTENT, "withdrawn"), "batch_id").alias("last")
    return read_changelog(spark, feed_dir).groupBy(*IDENTITY).agg(last).where("NOT last.withdrawn").select(*IDENTITY, *(f"last.{c}" for c in CONTENT))


def publish_alerts(alerts: DataFrame, feed_dir: str, version: int) -> None:
    """Add to the feed how ``alerts``, those of table version ``version``, differ from what it says.

    A version is published once, whole: repeating the call after a crash adds
    nothing that is there already.
    """
    spark = alerts.sparkSession
    content = F.struct(*CONTENT)
    both = alerts.select(*IDENTITY, F.lit(None).cast(alerts.select(content).schema[0].dataType).alias("old"), content.alias("new"))
    if newest_batch(spark, feed_dir) >= 0:
        both = both.unionByName(standing_alerts(spark, feed_dir).select(*IDENTITY, content.alias("old")), allowMissingColumns=True)
    changed = both.groupBy(*IDENTITY).agg(F.max("old").alias("old"), F.max("new").alias("new")).where("NOT old <=> new")
    shown = F.coalesce("new", "old")
    write_batch_once(feed_dir)(changed.select(*IDENTITY, *(shown[c].alias(c) for c in CONTENT), F.col("new").isNull().alias("withdrawn")), version)
