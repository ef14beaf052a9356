"""Per-user tumbling-window counts, velocity alerts and the zero-grace late rule.

Windows are epoch-aligned and half-open, ``[start, start + size)``, keyed by
the record time ``ts``; an empty window gives no row. Null users make no
group. Counting is a partial plus final hash aggregate on ``(userId, window)``,
so a hot user is combined on the map side before the shuffle.

The late rule keeps a clock per topic partition: walking a partition in
offset order, a record is dropped when its window's end is at or before the
largest ``ts`` of any earlier record of that partition. Copies of one record
share an offset and so share a fate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.running import running_aggregate

WINDOW_SIZE = "10 seconds"  # tumbling window of the velocity check
ALERT_THRESHOLD = 3  # alert when a window's count exceeds this


def with_window(df: DataFrame, size: str = WINDOW_SIZE, ts: str = "ts") -> DataFrame:
    """Add ``window_start`` and ``window_end`` of the tumbling window holding ``ts``."""
    return (
        df.withColumn("_window", F.window(ts, size))
        .withColumn("window_start", F.col("_window.start"))
        .withColumn("window_end", F.col("_window.end"))
        .drop("_window")
    )


def window_count_by_user(df: DataFrame, size: str = WINDOW_SIZE) -> DataFrame:
    """One row per ``(userId, window)`` with a record: its bounds and row count."""
    return (
        df.where(F.col("userId").isNotNull())
        .groupBy("userId", F.window("ts", size).alias("w"))
        .agg(F.count(F.lit(1)).alias("txn_count"))
        .select(
            "userId",
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "txn_count",
        )
    )


def velocity_alerts(
    counts: DataFrame, threshold: int = ALERT_THRESHOLD
) -> DataFrame:
    """Window counts strictly above ``threshold``, from the ``threshold + 1``-th record on."""
    return counts.where(F.col("txn_count") > F.lit(threshold))


def alert_windows_per_user(alerts: DataFrame) -> DataFrame:
    """Per user: alerting windows, the largest alerting count and the first alert."""
    return alerts.groupBy("userId").agg(
        F.count(F.lit(1)).alias("alert_windows"),
        F.max("txn_count").alias("max_count"),
        F.min("window_start").alias("first_alert"),
    )


def with_late_clock(
    df: DataFrame,
    size: str = WINDOW_SIZE,
    clock_by: tuple[str, ...] = ("partition",),
    arrival: tuple[str, ...] = ("offset",),
) -> DataFrame:
    """Add window bounds, ``clock`` and ``late``.

    ``clock`` is the largest ``ts`` seen in the record's ``clock_by`` group up
    to and including the record in ``arrival`` order. A record's own time lies
    before its window end, so ``window_end <= clock`` holds exactly when some
    earlier record had already moved the clock past the window; for such late
    records ``clock`` equals the largest ``ts`` of the earlier records alone.
    Rows tied on ``arrival`` are one arrival repeated and share their fate.
    """
    windowed = with_window(df, size)
    clocked = running_aggregate(
        windowed, keys=list(clock_by), order=list(arrival), kind="max", value="ts", out="clock"
    )
    return clocked.withColumn("late", F.col("window_end") <= F.col("clock"))


def window_drop_late(
    df: DataFrame,
    size: str = WINDOW_SIZE,
    clock_by: tuple[str, ...] = ("partition",),
    arrival: tuple[str, ...] = ("offset",),
) -> DataFrame:
    """Per-user window counts after dropping records whose window had closed."""
    narrow = df.select("userId", "ts", *dict.fromkeys([*clock_by, *arrival]))
    kept = with_late_clock(narrow, size, clock_by, arrival).where(~F.col("late"))
    return (
        kept.where(F.col("userId").isNotNull())
        .groupBy("userId", "window_start", "window_end")
        .agg(F.count(F.lit(1)).alias("txn_count"))
    )


def missed_alerts(df: DataFrame, size: str = WINDOW_SIZE, threshold: int = ALERT_THRESHOLD) -> DataFrame:
    """Alerting windows that fall to the threshold or below once late records are dropped.

    Both counts come from one pass over the records, ``txn_count`` of all and
    ``kept_count`` of those in time.
    """
    clocked = with_late_clock(df.select("userId", "ts", "partition", "offset"), size)
    counts = clocked.where(F.col("userId").isNotNull()).groupBy("userId", "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("txn_count"), F.count_if(~F.col("late")).alias("kept_count"))
    return velocity_alerts(counts, threshold).where(F.col("kept_count") <= threshold)


def late_records(
    df: DataFrame,
    size: str = WINDOW_SIZE,
    clock_by: tuple[str, ...] = ("partition",),
    arrival: tuple[str, ...] = ("offset",),
) -> DataFrame:
    """The records the zero-grace rule drops, with their window end and clock."""
    narrow = df.select("userId", "ts", *dict.fromkeys(["partition", "offset", *clock_by, *arrival]))
    return (
        with_late_clock(narrow, size, clock_by, arrival)
        .where(F.col("late"))
        .select("partition", "offset", "userId", "ts", "window_end", "clock")
    )
