"""Batch jobs over event-time windows, late data and running histories.

These are the bounded-table forms of the streaming jobs: on the same input
they give the final values a stream converges to, and the running histories
give every intermediate value a changelog would carry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import windows
from ledgerline.operators.running import running_aggregate
from ledgerline.sources import records
from ledgerline.sources.tables import txn_log

# Arrival order of one key's records: record time, then position.
ARRIVAL_ORDER = ["ts", "partition", "offset"]


def window_count_by_user(spark: SparkSession, base_dir: str, size: str = windows.WINDOW_SIZE) -> DataFrame:
    """Per-user counts in tumbling windows; nothing is dropped as late."""
    return windows.window_count_by_user(txn_log(spark, base_dir), size)


def velocity_alerts(
    spark: SparkSession, base_dir: str, size: str = windows.WINDOW_SIZE, threshold: int = windows.ALERT_THRESHOLD
) -> DataFrame:
    """User windows with more than ``threshold`` transactions."""
    return windows.velocity_alerts(windows.window_count_by_user(txn_log(spark, base_dir), size), threshold)


def alert_windows_per_user(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user: number of alerting windows, largest count, first alert."""
    return windows.alert_windows_per_user(velocity_alerts(spark, base_dir))


def window_drop_late(spark: SparkSession, base_dir: str, size: str = windows.WINDOW_SIZE) -> DataFrame:
    """Per-user window counts under the zero-grace late rule (clock per partition)."""
    return windows.window_drop_late(txn_log(spark, base_dir), size)


def missed_velocity_alerts(
    spark: SparkSession, base_dir: str, size: str = windows.WINDOW_SIZE, threshold: int = windows.ALERT_THRESHOLD
) -> DataFrame:
    """Velocity alerts that the live rule misses because it drops late records."""
    return windows.missed_alerts(txn_log(spark, base_dir), size, threshold)


def late_record_report(spark: SparkSession, base_dir: str, size: str = windows.WINDOW_SIZE) -> DataFrame:
    """The records the zero-grace rule drops, with window end and clock."""
    return windows.late_records(txn_log(spark, base_dir), size)


def running_updates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's running transaction count, one value per transaction."""
    rows = txn_log(spark, base_dir).where(F.col("userId").isNotNull()).select("userId", *ARRIVAL_ORDER)
    return running_aggregate(rows, ["userId"], ARRIVAL_ORDER, kind="count", out="txn_count").select(
        "userId", "partition", "offset", "ts", "txn_count"
    )


def running_total_history_by_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each exact type's running amount total, one value per transaction."""
    rows = txn_log(spark, base_dir).where(F.col("type").isNotNull()).select("type", "amount", *ARRIVAL_ORDER)
    return running_aggregate(rows, ["type"], ARRIVAL_ORDER, kind="sum", value="amount", out="total_amount").select(
        "type", "partition", "offset", "ts", "total_amount"
    )


def window_count_updates(spark: SparkSession, base_dir: str, size: str = windows.WINDOW_SIZE) -> DataFrame:
    """Every update of each user's window count, one per transaction."""
    rows = windows.with_window(
        txn_log(spark, base_dir).where(F.col("userId").isNotNull()).select("userId", *ARRIVAL_ORDER), size
    )
    keys = ["userId", "window_start"]
    return running_aggregate(rows, keys, ARRIVAL_ORDER, kind="count", out="txn_count").select(
        "userId", "window_start", "window_end", "partition", "offset", "txn_count"
    )


def encode_window_counts(spark: SparkSession, base_dir: str, size: str = windows.WINDOW_SIZE) -> DataFrame:
    """Per-user window counts in the window-count topic's binary layout."""
    return records.encode_window_counts(window_count_by_user(spark, base_dir, size))


# Reference SQL (DuckDB dialect) stating what the jobs above return for
# 10-second windows and a threshold of 3; the test suite compares the two.

_WINDOWED = """
  SELECT *, to_timestamp(floor(epoch_ms(ts) / 10000) * 10) AS window_start,
            to_timestamp(floor(epoch_ms(ts) / 10000) * 10 + 10) AS window_end
  FROM txn_log
"""

USER_WINDOW_COUNTS_SQL = f"""
SELECT userId, window_start, window_end, count(*) AS txn_count
FROM ({_WINDOWED}) WHERE userId IS NOT NULL GROUP BY ALL
"""

USER_WINDOW_ALERTS_SQL = f"""
SELECT * FROM ({USER_WINDOW_COUNTS_SQL}) WHERE txn_count > 3
"""

ALERTS_PER_USER_SQL = f"""
SELECT userId, count(*) AS alert_windows, max(txn_count) AS max_count, min(window_start) AS first_alert
FROM ({USER_WINDOW_ALERTS_SQL}) GROUP BY userId
"""

_CLOCKED = f"""
  SELECT *, max(ts) OVER (PARTITION BY "partition" ORDER BY "offset"
                          RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock
  FROM ({_WINDOWED})
"""

ON_TIME_USER_WINDOW_COUNTS_SQL = f"""
SELECT userId, window_start, window_end, count(*) AS txn_count
FROM ({_CLOCKED}) WHERE userId IS NOT NULL AND (clock IS NULL OR window_end > clock) GROUP BY ALL
"""

MISSED_ALERTS_SQL = f"""
SELECT a.*, coalesce(k.txn_count, 0) AS kept_count
FROM ({USER_WINDOW_ALERTS_SQL}) a LEFT JOIN ({ON_TIME_USER_WINDOW_COUNTS_SQL}) k ON k.userId = a.userId AND k.window_start = a.window_start
WHERE coalesce(k.txn_count, 0) <= 3
"""

LATE_RECORDS_SQL = f"""
SELECT "partition", "offset", userId, ts, window_end, clock FROM ({_CLOCKED}) WHERE window_end <= clock
"""

USER_RUNNING_COUNTS_SQL = """
SELECT userId, "partition", "offset", ts,
       row_number() OVER (PARTITION BY userId ORDER BY ts, "partition", "offset") AS txn_count
FROM txn_log WHERE userId IS NOT NULL
"""

TYPE_RUNNING_TOTALS_SQL = """
SELECT type, "partition", "offset", ts,
       sum(amount) OVER (PARTITION BY type ORDER BY ts, "partition", "offset"
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS total_amount
FROM txn_log WHERE type IS NOT NULL
"""

USER_WINDOW_RUNNING_COUNTS_SQL = f"""
SELECT userId, window_start, window_end, "partition", "offset",
       row_number() OVER (PARTITION BY userId, window_start ORDER BY ts, "partition", "offset") AS txn_count
FROM ({_WINDOWED}) WHERE userId IS NOT NULL
"""
