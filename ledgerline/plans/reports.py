"""Operational reports: why records are quarantined, how late data lands, how users burst."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import windows
from ledgerline.operators.partitioning import spread
from ledgerline.operators.running import running_aggregate
from ledgerline.scoring.model import chargeback_labels
from ledgerline.sources import records
from ledgerline.sources.tables import chargebacks, count_changelog, txn_log, txn_wire

THRESHOLDS = list(range(2, 11))  # velocity alert thresholds compared against outcomes


def quarantine_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per rejection reason: how many raw records were quarantined, over how many partitions.

    Reasons: empty, array, null, malformed, unknown field, bad amount, bad item.
    """
    decoded = records.decode_records(spread(txn_wire(spark, base_dir)), with_fault=True)
    return (
        decoded.where(~F.col(records.VALID))
        .groupBy("fault")
        .agg(F.count(F.lit(1)).alias("records"), F.countDistinct("partition").alias("partitions"))
    )


def count_topic_audit_job(spark: SparkSession, base_dir: str, size_seconds: int = 10) -> DataFrame:
    """Window counts that the live job lost, repeated or never published.

    Counts the input topic again by the live job's rules and compares the result
    with the last published count of each window. A missing side reads null;
    equal counts give no row.
    """
    arrived = records.valid_transactions(records.decode_records(spread(txn_wire(spark, base_dir))))
    expected = windows.window_drop_late(arrived, f"{size_seconds} seconds")
    published = records.latest_window_counts(records.decode_window_count_records(count_changelog(spark, base_dir), size_seconds))
    both = expected.select("userId", "window_start", F.col("txn_count").alias("expected_count")).join(
        published.select("userId", "window_start", F.col("txn_count").alias("published_count")), ["userId", "window_start"], "full")
    return both.where(~F.col("expected_count").eqNullSafe(F.col("published_count")))


def late_data_by_partition(spark: SparkSession, base_dir: str, size: str = windows.WINDOW_SIZE) -> DataFrame:
    """Per topic partition: records, records dropped as late, their share, and the largest lag.

    The lag of a late record is how far the partition's clock had run past
    its record time, in seconds.
    """
    log = txn_log(spark, base_dir).select("userId", "ts", "partition", "offset")
    clocked = windows.with_late_clock(log, size)
    lag = F.when(F.col("late"), F.unix_micros("clock") - F.unix_micros("ts")) / F.lit(1_000_000.0)
    return clocked.groupBy("partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(F.col("late").cast("long")).alias("late_records"),
        (F.sum(F.col("late").cast("long")) / F.count(F.lit(1))).alias("late_share"),
        F.max(lag).alias("max_lag_seconds"),
    )


def user_velocity_profile(
    spark: SparkSession, base_dir: str, size: str = windows.WINDOW_SIZE, threshold: int = windows.ALERT_THRESHOLD
) -> DataFrame:
    """Per user: transactions, active windows, alerting windows, share of transactions
    in alerting windows and the largest window count — for tuning the velocity threshold.
    """
    counts = windows.window_count_by_user(txn_log(spark, base_dir), size)
    alerting = F.col("txn_count") > F.lit(threshold)
    return counts.groupBy("userId").agg(
        F.sum("txn_count").alias("txn_count"),
        F.count(F.lit(1)).alias("windows"),
        F.sum(alerting.cast("long")).alias("alert_windows"),
        (F.sum(F.when(alerting, F.col("txn_count")).otherwise(0)) / F.sum("txn_count")).alias("alert_share"),
        F.max("txn_count").alias("largest_window"),
    )


def alert_precision_by_threshold(
    spark: SparkSession, base_dir: str, size: str = windows.WINDOW_SIZE, thresholds: list[int] | None = None
) -> DataFrame:
    """Precision and recall of the velocity alert against chargeback outcomes, per threshold.

    A labelled transaction present in the log is flagged at threshold t when
    any of its rows falls in a window of its user with more than t
    transactions. Only labelled transactions are joined to the window counts,
    and each is expanded once per threshold.
    """
    log = txn_log(spark, base_dir)
    labels = chargeback_labels(chargebacks(spark, base_dir))
    counts = windows.window_count_by_user(log, size)
    rows = windows.with_window(
        log.where(F.col("userId").isNotNull()).select("transactionId", "userId", "ts").join(labels, "transactionId", "left_semi"),
        size,
    )
    per_txn = (
        rows.join(counts, ["userId", "window_start", "window_end"])
        .groupBy("transactionId")
        .agg(F.max("txn_count").alias("peak"))
    )
    judged = labels.join(log.select("transactionId").distinct(), "transactionId", "left_semi").join(per_txn, "transactionId", "left")
    grid = judged.select("*", F.explode(F.array(*[F.lit(t) for t in (thresholds or THRESHOLDS)])).alias("threshold"))
    flagged = F.coalesce(F.col("peak") > F.col("threshold"), F.lit(False))
    stats = grid.groupBy("threshold").agg(
        F.count(F.lit(1)).alias("labelled"),
        F.sum(F.col("label").cast("long")).alias("positives"),
        F.sum(flagged.cast("long")).alias("flagged"),
        F.sum((flagged & F.col("label")).cast("long")).alias("true_positives"),
    )
    return stats.select(
        "*",
        F.try_divide(F.col("true_positives").cast("double"), F.col("flagged")).alias("precision"),
        F.try_divide(F.col("true_positives").cast("double"), F.col("positives")).alias("recall"),
    )


def alert_latency_report(
    spark: SparkSession, base_dir: str, size: str = windows.WINDOW_SIZE, threshold: int = windows.ALERT_THRESHOLD
) -> DataFrame:
    """Per alerting window: when its first transaction came, when the alerting one came, and the gap.

    The alerting transaction is the ``threshold + 1``-th of the window in
    record-time order (ties by partition and offset), found with the
    skew-safe running count.
    """
    rows = windows.with_window(
        txn_log(spark, base_dir).where(F.col("userId").isNotNull()).select("userId", "ts", "partition", "offset"), size
    )
    counted = running_aggregate(rows, ["userId", "window_start"], ["ts", "partition", "offset"], out="n")
    first = counted.where(F.col("n") == 1).select("userId", "window_start", F.col("ts").alias("first_ts"))
    alerting = counted.where(F.col("n") == threshold + 1).select(
        "userId", "window_start", "window_end", F.col("ts").alias("alert_ts")
    )
    return alerting.join(first, ["userId", "window_start"]).select(
        "userId", "window_start", "window_end", "first_ts", "alert_ts",
        ((F.unix_micros("alert_ts") - F.unix_micros("first_ts")) / F.lit(1_000_000.0)).alias("seconds_to_alert"),
    )


# Reference SQL (DuckDB dialect) for the reports SQL can state.
LATE_BY_PARTITION_SQL = """
WITH w AS (
  SELECT *, to_timestamp(floor(epoch_ms(ts) / 10000) * 10 + 10) AS window_end,
         max(ts) OVER (PARTITION BY "partition" ORDER BY "offset"
                       RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock
  FROM txn_log),
f AS (SELECT *, coalesce(window_end <= clock, false) AS late FROM w)
SELECT "partition", count(*) AS records, sum(late::BIGINT) AS late_records,
       sum(late::BIGINT) / count(*) AS late_share,
       max(CASE WHEN late THEN (epoch_us(clock) - epoch_us(ts)) / 1e6 END) AS max_lag_seconds
FROM f GROUP BY 1
"""

USER_VELOCITY_SQL = """
WITH c AS (
  SELECT userId, floor(epoch_ms(ts) / 10000) AS w, count(*) AS n FROM txn_log WHERE userId IS NOT NULL GROUP BY ALL)
SELECT userId, sum(n)::BIGINT AS txn_count, count(*) AS windows, count(*) FILTER (WHERE n > 3) AS alert_windows,
       coalesce(sum(n) FILTER (WHERE n > 3), 0) / sum(n) AS alert_share, max(n) AS largest_window
FROM c GROUP BY userId
"""

ALERT_QUALITY_BY_THRESHOLD_SQL = """
WITH labels AS (
  SELECT transactionId, arg_max(fraud, epoch_us(reported_at) * 2 + fraud::INT) AS label
  FROM chargebacks WHERE fraud IS NOT NULL GROUP BY 1),
counts AS (
  SELECT userId, floor(epoch_ms(ts) / 10000) AS w, count(*) AS n FROM txn_log WHERE userId IS NOT NULL GROUP BY ALL),
peaks AS (
  SELECT t.transactionId, max(c.n) AS peak
  FROM txn_log t JOIN counts c ON t.userId = c.userId AND floor(epoch_ms(t.ts) / 10000) = c.w
  GROUP BY 1),
judged AS (
  SELECT l.transactionId, l.label, p.peak FROM labels l LEFT JOIN peaks p USING (transactionId)
  WHERE l.transactionId IN (SELECT transactionId FROM txn_log)),
grid AS (SELECT *, coalesce(peak > t, false) AS flagged FROM judged, range(2, 11) AS r(t))
SELECT t AS threshold, count(*) AS labelled, count(*) FILTER (WHERE label) AS positives,
       count(*) FILTER (WHERE flagged) AS flagged, count(*) FILTER (WHERE flagged AND label) AS true_positives,
       (count(*) FILTER (WHERE flagged AND label))::DOUBLE / nullif(count(*) FILTER (WHERE flagged), 0) AS precision,
       (count(*) FILTER (WHERE flagged AND label))::DOUBLE / nullif(count(*) FILTER (WHERE label), 0) AS recall
FROM grid GROUP BY 1
"""

ALERT_LATENCY_SQL = """
WITH w AS (
  SELECT userId, ts, to_timestamp(floor(epoch_ms(ts) / 10000) * 10) AS window_start,
         to_timestamp(floor(epoch_ms(ts) / 10000) * 10 + 10) AS window_end,
         row_number() OVER (PARTITION BY userId, floor(epoch_ms(ts) / 10000) ORDER BY ts, "partition", "offset") AS n
  FROM txn_log WHERE userId IS NOT NULL)
SELECT a.userId, a.window_start, a.window_end, f.ts AS first_ts, a.ts AS alert_ts,
       (epoch_us(a.ts) - epoch_us(f.ts)) / 1e6 AS seconds_to_alert
FROM w a JOIN w f ON a.userId = f.userId AND a.window_start = f.window_start AND f.n = 1
WHERE a.n = 4
"""
