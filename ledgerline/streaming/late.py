"""The zero-grace late-data rule on a stream, exactly, with one clock per topic partition.

Spark's own watermark is global and advances only between micro-batches, so
it cannot reproduce a rule whose clock belongs to each input partition and
moves with every record. Here each micro-batch is labelled as a batch:

* within a partition, records are taken in offset order; copies of one
  record share an offset and are kept or dropped together;
* a record is late when its window's end is at or before the clock, the
  largest ``ts`` of the partition's earlier records;
* only records that count (``valid``) move the clock.

The clock is a running maximum that cuts a large topic partition into slots of
offsets, so its records spread over many tasks however large the micro-batch is.
Between micro-batches only one clock value per topic partition is carried.
Records are labelled, not removed, so one sink can route kept, late and invalid
records apart.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.operators.running import running_aggregate

KEPT, LATE, INVALID = "kept", "late", "invalid"

_UNITS_US = {
    "microsecond": 1,
    "millisecond": 1_000,
    "second": 1_000_000,
    "minute": 60_000_000,
    "hour": 3_600_000_000,
    "day": 86_400_000_000,
}


def interval_micros(size: str) -> int:
    """``"10 seconds"`` as microseconds."""
    m = re.fullmatch(r"\s*(\d+)\s*([a-z]+?)s?\s*", size.lower())
    if not m or m.group(2) not in _UNITS_US:
        raise ValueError(f"unsupported interval {size!r}")
    return int(m.group(1)) * _UNITS_US[m.group(2)]


def labelled_schema(schema: T.StructType) -> T.StructType:
    """``schema`` plus the columns :func:`label_late_records` adds."""
    return T.StructType(
        list(schema.fields)
        + [
            T.StructField("window_start", T.TimestampType()),
            T.StructField("window_end", T.TimestampType()),
            T.StructField("clock", T.TimestampType()),
            T.StructField("status", T.StringType()),
        ]
    )


def _counts(valid: str | None) -> Column:
    return F.lit(True) if valid is None else F.coalesce(F.col(valid), F.lit(False))


def label_late_records(
    df: DataFrame,
    size: str = "10 seconds",
    clock_by: str = "partition",
    arrival: str = "offset",
    valid: str | None = None,
    clocks: DataFrame | None = None,
    **slots: int,
) -> DataFrame:
    """Add ``window_start, window_end, clock, status`` (kept, late or invalid) to one micro-batch.

    ``valid`` names a boolean column; rows where it is false neither count
    nor move the clock and are labelled invalid. ``clocks`` holds the
    ``clock`` that earlier micro-batches left for each ``clock_by``; ``slots``
    says when and how :func:`running_aggregate` splits a large partition.
    """
    length = F.lit(interval_micros(size))
    start = F.unix_micros("ts") - F.pmod(F.unix_micros("ts"), length)
    counts = _counts(valid)
    windowed = df.withColumns({
        "window_start": F.timestamp_micros(start),
        "window_end": F.timestamp_micros(start + length),
        "_moves": F.when(counts, F.col("ts")),
    })
    # The clock includes the record itself: its own time lies before its window end.
    clocked = running_aggregate(windowed, keys=[clock_by], order=[arrival], kind="max", value="_moves", out="clock", **slots)
    if clocks is not None:
        before = clocks.select(clock_by, F.col("clock").alias("_before"))
        clocked = clocked.join(F.broadcast(before), clock_by, "left").withColumn("clock", F.greatest("clock", "_before"))
    late = F.col("window_end") <= F.col("clock")
    status = F.when(~counts, INVALID).when(late, LATE).otherwise(KEPT)
    return clocked.withColumn("status", status).select(*labelled_schema(df.schema).names)


def newest_times(df: DataFrame, clock_by: str = "partition", valid: str | None = None) -> DataFrame:
    """The ``clock`` that the records of one micro-batch alone give each partition."""
    return df.groupBy(clock_by).agg(F.max(F.when(_counts(valid), F.col("ts"))).alias("clock"))


def latest_clocks(seen: DataFrame, clocks: DataFrame | None = None, clock_by: str = "partition") -> DataFrame:
    """The clock of each partition after a micro-batch, from its labelled records or its :func:`newest_times`."""
    seen = seen.select(clock_by, "clock")
    return (seen if clocks is None else seen.union(clocks.select(clock_by, "clock"))).groupBy(clock_by).agg(F.max("clock").alias("clock"))
