"""Topic records: decoding into typed transactions and encoding back.

A raw record carries a binary key and a JSON payload plus its position
(``partition``, ``offset``) and record time. Decoding turns it into the flat
transaction frame ``key, ts, partition, offset, transactionId, userId, amount,
location, type, items``; encoding produces ``key, value`` text records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.payload import decode_text_column, encode_payload
from ledgerline.functions.wire import bytes_to_long, key_user, key_window_start, long_to_bytes, window_key
from ledgerline.schema import PAYLOAD_FIELDS, TRANSACTION_COLUMNS

VALID = "valid"
QUARANTINE_COLUMNS = ["topic", "partition", "offset", "timestamp", "key", "value"]


def decode_records(raw: DataFrame, with_fault: bool = False) -> DataFrame:
    """Every raw record, decoded, with a ``valid`` flag and its raw bytes.

    Invalid records keep their envelope and raw ``raw_key``/``raw_value`` so
    they can be set aside; their typed fields are null. ``with_fault`` adds a
    ``fault`` column naming why an invalid record was rejected.
    """
    envelope = raw.select(
        F.col("key").cast("string").alias("key"),
        F.col("timestamp").alias("ts"),
        F.col("partition"),
        F.col("offset"),
        F.col("value").cast("string").alias("_text"),
        F.col("topic"),
        F.col("timestamp"),
        F.col("key").alias("raw_key"),
        F.col("value").alias("raw_value"),
    )
    decoded = decode_text_column(envelope, "_text", VALID, "fault" if with_fault else None)
    return decoded.select(
        "key", "ts", "partition", "offset", *PAYLOAD_FIELDS, VALID,
        "topic", "timestamp", "raw_key", "raw_value", *(["fault"] if with_fault else []),
    )


def valid_transactions(decoded: DataFrame) -> DataFrame:
    """The typed transactions of the valid records."""
    return decoded.where(F.col(VALID)).select(*TRANSACTION_COLUMNS)


def quarantined(decoded: DataFrame) -> DataFrame:
    """The invalid records as they arrived: position, time and raw bytes."""
    return decoded.where(~F.col(VALID)).select(
        "topic", "partition", "offset", "timestamp",
        F.col("raw_key").alias("key"), F.col("raw_value").alias("value"),
    )


def read_decoded(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """``(transactions, quarantine)`` from decoded records stored split by ``valid``.

    Partition folders carry ``valid`` as text; it is turned back into a flag.
    """
    decoded = spark.read.parquet(path).withColumn(VALID, F.col(VALID).cast("boolean"))
    return valid_transactions(decoded), quarantined(decoded)


def fail_on_invalid(decoded: DataFrame) -> DataFrame:
    """The typed transactions, failing the job at the first invalid record."""
    message = F.concat(
        F.lit("invalid transaction payload at partition "),
        F.col("partition").cast("string"),
        F.lit(" offset "),
        F.col("offset").cast("string"),
    )
    guarded = decoded.where(F.when(F.col(VALID), F.lit(True)).otherwise(F.raise_error(message)))
    return guarded.select(*TRANSACTION_COLUMNS)


def decode_transactions(raw: DataFrame, on_invalid: str = "fail") -> DataFrame:
    """Raw records to typed transactions.

    ``on_invalid="fail"`` (the default) makes the job fail on the first
    invalid payload; ``"drop"`` keeps only valid records. To keep the invalid
    ones aside, use ``decode_records`` with ``valid_transactions`` and
    ``quarantined``.
    """
    decoded = decode_records(raw)
    if on_invalid == "fail":
        return fail_on_invalid(decoded)
    if on_invalid == "drop":
        return valid_transactions(decoded)
    raise ValueError(f"on_invalid must be 'fail' or 'drop', got {on_invalid!r}")


def encode_transactions(df: DataFrame, key: str = "key") -> DataFrame:
    """``key, value`` records: ``value`` is the payload's compact JSON, nulls included."""
    return df.select(F.col(key).alias("key"), encode_payload().alias("value"))


def encode_window_counts(counts: DataFrame) -> DataFrame:
    """Window counts in the window-count topic's binary ``key, value`` layout."""
    return counts.select(
        window_key(F.col("userId"), F.col("window_start")).alias("key"),
        long_to_bytes(F.col("txn_count")).alias("value"),
    )


def decode_window_count_records(raw: DataFrame, size_seconds: int = 10) -> DataFrame:
    """Window-count topic records as ``partition, offset, userId, window, txn_count``.

    The window end is not stored in a record; it is the start plus the window
    size, a parameter.
    """
    start = key_window_start(F.col("key"))
    return raw.select(
        "partition",
        "offset",
        key_user(F.col("key")).alias("userId"),
        start.alias("window_start"),
        (start + F.make_dt_interval(secs=F.lit(size_seconds))).alias("window_end"),
        bytes_to_long(F.col("value")).alias("txn_count"),
    )


def latest_window_counts(decoded: DataFrame) -> DataFrame:
    """The count of the highest-offset record per ``(userId, window_start)``.

    Re-sent updates repeat an earlier count at a later offset and so change
    nothing. ``max_by`` is partially aggregated before the shuffle.
    """
    latest = F.max_by(F.struct("window_end", "txn_count"), F.col("offset"))
    return (
        decoded.groupBy("userId", "window_start")
        .agg(latest.alias("_l"))
        .select("userId", "window_start", "_l.window_end", "_l.txn_count")
    )
