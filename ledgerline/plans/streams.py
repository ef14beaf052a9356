"""Streaming jobs run over the stored tables.

Each function streams a table as files, runs one of the restartable jobs of
:mod:`ledgerline.streaming.jobs` until the available input is processed
(``availableNow``), and returns what the job's output holds, read back from
storage. Every run uses a new folder under the shared checkpoint root.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import filters
from ledgerline.operators.windows import ALERT_THRESHOLD, WINDOW_SIZE
from ledgerline.schema import TRANSACTION, TRANSACTION_COLUMNS
from ledgerline.session import new_work_dir
from ledgerline.sources import records
from ledgerline.streaming import alert_feed, jobs, late, merged
from ledgerline.streaming.sinks import await_completion, read_latest
from ledgerline.streaming.sources import folder_stream, spread_stream, table_stream

WINDOW_KEYS = ["userId", "window_start"]


def source_transaction_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The transaction log read as a stream with its fixed schema, then read back."""
    work = new_work_dir(spark, "source_transaction_stream")
    await_completion(jobs.append_job(table_stream(spark, base_dir, "txn_log"), f"{work}/out", f"{work}/checkpoint", "transactions"))
    return spark.read.schema(TRANSACTION).parquet(f"{work}/out").select(*TRANSACTION_COLUMNS)


def high_value_alert_job(spark: SparkSession, base_dir: str, threshold: float = filters.HIGH_AMOUNT) -> DataFrame:
    """Alerts for every transaction above ``threshold``, as written to the alert output."""
    work = new_work_dir(spark, "high_value_alert_job")
    await_completion(jobs.high_value_alert_job(table_stream(spark, base_dir, "txn_log"), f"{work}/alerts", f"{work}/checkpoint", threshold=threshold))
    return spark.read.schema(TRANSACTION).parquet(f"{work}/alerts").select(*TRANSACTION_COLUMNS)


def route_by_type_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Debit and credit records written to their topics, read back."""
    work = new_work_dir(spark, "route_by_type_job")
    await_completion(jobs.route_by_type_job(table_stream(spark, base_dir, "txn_log"), f"{work}/topics", f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/topics").select("topic", "key", "value")


def stream_flat_map_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """The item stream keyed by transaction id, read back."""
    work = new_work_dir(spark, "stream_flat_map_items")
    await_completion(jobs.item_stream_job(table_stream(spark, base_dir, "txn_log"), f"{work}/items", f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/items").select("key", "itemId", "name", "price", "quantity")


def stream_high_value_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spend messages of high-value transactions from the stream, read back."""
    work = new_work_dir(spark, "stream_high_value_messages")
    await_completion(jobs.high_value_message_job(table_stream(spark, base_dir, "txn_log"), f"{work}/messages", f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/messages").select("key", "value")


def _running_count(spark: SparkSession, base_dir: str, key: str, job: str) -> DataFrame:
    work = new_work_dir(spark, job)
    await_completion(jobs.running_count_job(table_stream(spark, base_dir, "txn_log"), key, f"{work}/updates", f"{work}/checkpoint", job))
    return read_latest(spark, f"{work}/updates", [key], ["txn_count"])


def stream_count_by_location(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final running count per location from the stream's update changelog."""
    return _running_count(spark, base_dir, "location", "stream_count_by_location")


def stream_count_by_user(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final running count per user from the stream's update changelog."""
    return _running_count(spark, base_dir, "userId", "stream_count_by_user")


def stream_total_by_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final running amount total per exact type from the stream's update changelog."""
    work = new_work_dir(spark, "stream_total_by_type")
    await_completion(jobs.running_total_by_type_job(table_stream(spark, base_dir, "txn_log"), f"{work}/updates", f"{work}/checkpoint"))
    return read_latest(spark, f"{work}/updates", ["type"], ["total_amount"])


def stream_window_counts_watermark(spark: SparkSession, base_dir: str, size: str = WINDOW_SIZE) -> DataFrame:
    """Per-user window counts under Spark's global event-time watermark with zero delay.

    The watermark moves between micro-batches and is shared by all
    partitions, so which records it drops depends on how input is batched;
    the exact per-partition rule is :func:`stream_velocity_alerts`' first hop.
    """
    work = new_work_dir(spark, "stream_window_counts_watermark")
    await_completion(jobs.window_count_job(table_stream(spark, base_dir, "txn_log"), f"{work}/updates", f"{work}/checkpoint", size=size, watermark_delay="0 seconds"))
    return read_latest(spark, f"{work}/updates", WINDOW_KEYS, ["window_end", "txn_count"])


def sink_window_counts(spark: SparkSession, base_dir: str, size: str = WINDOW_SIZE) -> DataFrame:
    """Every window count update written to the changelog; the latest per window read back."""
    work = new_work_dir(spark, "sink_window_counts")
    await_completion(jobs.window_count_job(table_stream(spark, base_dir, "txn_log"), f"{work}/user-txn-counts", f"{work}/checkpoint", size=size))
    return read_latest(spark, f"{work}/user-txn-counts", WINDOW_KEYS, ["window_end", "txn_count"])


def _alerting_windows(
    spark: SparkSession, labelled_source: DataFrame, work: str, size: str, threshold: int, valid: str | None,
    to_topic: Callable[[DataFrame, int], None] | None = None,
) -> DataFrame:
    labels = f"{work}/labelled"
    await_completion(jobs.label_late_job(labelled_source, labels, f"{work}/checkpoint-labels", size=size, valid=valid))
    kept = folder_stream(spark, labels, late.labelled_schema(labelled_source.schema)).where(F.col("status") == late.KEPT)
    await_completion(jobs.alerting_window_count_job(
        kept, f"{work}/user-txn-counts", f"{work}/alerts", f"{work}/checkpoint-counts",
        threshold=threshold, to_topic=to_topic,
    ))
    counts = read_latest(spark, f"{work}/user-txn-counts", WINDOW_KEYS, ["window_end", "txn_count"])
    return counts


def stream_velocity_alerts(
    spark: SparkSession, base_dir: str, size: str = WINDOW_SIZE, threshold: int = ALERT_THRESHOLD
) -> DataFrame:
    """Velocity alerts on the stream under the exact per-partition zero-grace rule.

    Final result: each window whose last count exceeds ``threshold``.
    """
    work = new_work_dir(spark, "stream_velocity_alerts")
    source = table_stream(spark, base_dir, "txn_log").select("key", "ts", "partition", "offset", "userId")
    counts = _alerting_windows(spark, source, work, size, threshold, valid=None)
    return counts.where(F.col("txn_count") > F.lit(threshold))


def windowed_fraud_alert_job(
    spark: SparkSession, base_dir: str, size: str = WINDOW_SIZE, threshold: int = ALERT_THRESHOLD
) -> DataFrame:
    """The live job: decode the input topic, apply the zero-grace rule, count, alert.

    Undecodable records are set aside with their raw bytes (``status=invalid``
    in the labelled output); every count update is written to the
    ``user-txn-counts`` changelog and alerting updates beside it. Returns the
    last count of each window with its alert flag.
    """
    work = new_work_dir(spark, "windowed_fraud_alert_job")
    decoded = records.decode_records(spread_stream(table_stream(spark, base_dir, "txn_wire")))
    source = decoded.select(
        "key", "ts", "partition", "offset", "userId", records.VALID, "topic", "timestamp",
        F.when(~F.col(records.VALID), F.col("raw_key")).alias("raw_key"),
        F.when(~F.col(records.VALID), F.col("raw_value")).alias("raw_value"),
    )
    counts = _alerting_windows(spark, source, work, size, threshold, valid=records.VALID)
    return counts.withColumn("alert", F.col("txn_count") > F.lit(threshold))


def output_topics_job(
    spark: SparkSession, base_dir: str, work: str | None = None, size: str = WINDOW_SIZE, threshold: int = ALERT_THRESHOLD,
    kafka_options: dict | None = None,
) -> DataFrame:
    """The whole application: the input topic's records published to three output topics.

    The input is decoded once into a log of labelled records, which holds the
    undecodable ones with their raw bytes. Two streams read that log: one sends
    each debit and credit record to its topic, late and repeated ones too, the
    other publishes every update of the on-time window counts. All keep their
    progress under ``work``: a later run on the same folder goes on from there.
    With ``kafka_options`` the records go to Kafka, and nothing is returned.
    Returns all debit and credit records and the last count record of each key.
    """
    work = work or new_work_dir(spark, "output_topics_job")
    decoded = records.decode_records(spread_stream(table_stream(spark, base_dir, "txn_wire")))
    decoded = decoded.withColumn("raw_value", F.when(~F.col(records.VALID), F.col("raw_value")))
    to_topic = jobs.topic_writer(f"{work}/count-topic", kafka_options)
    _alerting_windows(spark, decoded, work, size, threshold, records.VALID, to_topic)
    log = folder_stream(spark, f"{work}/labelled", late.labelled_schema(decoded.schema)).where(F.col("status") != late.INVALID)
    await_completion(jobs.publish_branches_job(log, f"{work}/branch-topics", f"{work}/checkpoint-branches", kafka_options=kafka_options))
    published = "topic string, key binary, value binary"
    if kafka_options:
        return spark.createDataFrame([], published)
    branches = spark.read.schema("key binary, value string, topic string").parquet(f"{work}/branch-topics")
    counts = read_latest(spark, f"{work}/count-topic", ["key"], ["topic", "value"])
    return branches.select("topic", "key", F.col("value").cast("binary")).unionByName(counts)


def transaction_table_job(spark: SparkSession, base_dir: str, table_dir: str | None = None) -> DataFrame:
    """The table at ``table_dir`` after taking in what is new in the input topic: each transaction once."""
    table_dir = table_dir or new_work_dir(spark, "transaction_table_job")
    raw = spread_stream(table_stream(spark, base_dir, "txn_wire"))
    await_completion(merged.keep_first_job(records.decode_records(raw), table_dir))
    return merged.publish_table(spark, table_dir)


def fraud_alert_feed_job(
    spark: SparkSession, base_dir: str, work: str | None = None, amount: float = filters.HIGH_AMOUNT,
    threshold: int = ALERT_THRESHOLD, size: str = WINDOW_SIZE,
) -> DataFrame:
    """Alerts of both fraud rules on one feed, each transaction counted once; returns those that stand.

    ``work`` holds the table of transactions and the feed; a later run on the
    same folder takes in new records and publishes only what they change.
    """
    work = work or new_work_dir(spark, "fraud_alert_feed_job")
    table, feed = f"{work}/transactions", f"{work}/fraud-alerts"
    alerts = alert_feed.fraud_alerts(transaction_table_job(spark, base_dir, table), amount, threshold, size)
    alert_feed.publish_alerts(alerts, feed, merged.newest_batch(spark, f"{table}/table"))
    return alert_feed.standing_alerts(spark, feed).select("kind", "userId", "ts", "transactionId", "amount", "txn_count")


def window_changelog_consumer_job(spark: SparkSession, base_dir: str, size_seconds: int = 10) -> DataFrame:
    """The window-count topic consumed as a stream into the latest count per window."""
    work = new_work_dir(spark, "window_changelog_consumer_job")
    await_completion(jobs.latest_window_count_job(table_stream(spark, base_dir, "count_changelog"), f"{work}/latest", f"{work}/checkpoint", size_seconds=size_seconds))
    latest = read_latest(spark, f"{work}/latest", WINDOW_KEYS, ["window_end", "txn_count"])
    return latest.withColumn("alert", F.col("txn_count") > F.lit(ALERT_THRESHOLD))


def stream_decode_with_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw input topic decoded as a stream; invalid records go to the quarantine."""
    work = new_work_dir(spark, "stream_decode_with_quarantine")
    await_completion(jobs.decode_job(spread_stream(table_stream(spark, base_dir, "txn_wire")), f"{work}/decoded", f"{work}/checkpoint"))
    transactions, _quarantine = records.read_decoded(spark, f"{work}/decoded")
    return transactions


def tap_stream(spark: SparkSession, base_dir: str, threshold: float = filters.HIGH_AMOUNT) -> DataFrame:
    """Forward the stream unchanged while publishing counts as query metrics.

    Returns the counts over the whole run, summed from the per-batch metrics
    the tap keeps beside the forwarded rows.
    """
    work = new_work_dir(spark, "tap_stream")
    await_completion(jobs.tap_job(table_stream(spark, base_dir, "txn_log"), f"{work}/tap", f"{work}/checkpoint", threshold=threshold))
    metrics = spark.read.parquet(f"{work}/tap/metrics/batch_id=*")
    return metrics.agg(
        F.coalesce(F.sum("rows_seen"), F.lit(0)).cast("long").alias("rows_seen"),
        F.coalesce(F.sum("high_amount_seen"), F.lit(0)).cast("long").alias("high_amount_seen"),
    )


def fraud_detection_topology_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fan-out topology: one decode of the input topic feeds every operator.

    Hop 1 decodes the raw topic once (invalid records quarantined). Hop 2
    fans the valid transactions out to the two filters, two reshapes, two
    explodes and debit/credit routing. Three more queries keep the running
    counts per location and per user and the running total per type, each
    under its own checkpoint, since one query holds one aggregation. Returns
    one row per output: its name and how many rows it holds.
    """
    work = new_work_dir(spark, "fraud_detection_topology_job")
    raw = spread_stream(table_stream(spark, base_dir, "txn_wire"))
    decoded_dir = f"{work}/decoded"
    await_completion(jobs.decode_job(raw, decoded_dir, f"{work}/checkpoint-decode"))
    decoded_schema = records.decode_records(raw).schema

    def transactions():
        return folder_stream(spark, decoded_dir, decoded_schema).where(F.col(records.VALID)).select(*TRANSACTION_COLUMNS)

    # The four consumers of the decoded stream run side by side, as they would in production.
    consumers = [
        jobs.fan_out_job(transactions(), f"{work}/outputs", f"{work}/checkpoint-fan-out"),
        jobs.running_count_job(transactions(), "location", f"{work}/outputs/count_by_location", f"{work}/checkpoint-location", "count_by_location"),
        jobs.running_count_job(transactions(), "userId", f"{work}/outputs/count_by_user", f"{work}/checkpoint-user", "count_by_user"),
        jobs.running_total_by_type_job(transactions(), f"{work}/outputs/total_by_type", f"{work}/checkpoint-type"),
    ]
    for query in consumers:
        await_completion(query)

    sizes = [
        spark.read.parquet(f"{work}/outputs/{name}/batch_id=*").groupBy().count().select(F.lit(name).alias("output"), F.col("count").alias("rows"))
        for name in jobs.FAN_OUT_NAMES
    ]
    aggregates = {
        "count_by_location": (["location"], ["txn_count"]),
        "count_by_user": (["userId"], ["txn_count"]),
        "total_by_type": (["type"], ["total_amount"]),
    }
    for name, (keys, values) in aggregates.items():
        latest = read_latest(spark, f"{work}/outputs/{name}", keys, values)
        sizes.append(latest.groupBy().count().select(F.lit(name).alias("output"), F.col("count").alias("rows")))
    quarantine = records.read_decoded(spark, decoded_dir)[1]
    sizes.append(quarantine.groupBy().count().select(F.lit("quarantine").alias("output"), F.col("count").alias("rows")))
    result = sizes[0]
    for s in sizes[1:]:
        result = result.unionByName(s)
    return result


# Reference SQL (DuckDB dialect) for the final results the streams converge to.
ALL_TRANSACTIONS_SQL = """
SELECT * FROM txn_log
"""

STREAM_HIGH_AMOUNT_ROWS_SQL = """
SELECT * FROM txn_log WHERE amount > 10000 AND lower(amount::VARCHAR) NOT LIKE '%nan'
"""

STREAM_ITEMS_SQL = """
SELECT transactionId AS key, i.itemId, i.name, i.price, i.quantity FROM txn_log, unnest(items) AS u(i)
"""

STREAM_LOCATION_COUNTS_SQL = """
SELECT location, count(*) AS txn_count FROM txn_log WHERE location IS NOT NULL GROUP BY location
"""

STREAM_USER_COUNTS_SQL = """
SELECT userId, count(*) AS txn_count FROM txn_log WHERE userId IS NOT NULL GROUP BY userId
"""

STREAM_TYPE_TOTALS_SQL = """
SELECT type, sum(amount) AS total_amount FROM txn_log WHERE type IS NOT NULL GROUP BY type
"""

LATEST_WINDOW_COUNTS_SQL = """
SELECT userId, to_timestamp(floor(epoch_ms(ts) / 10000) * 10) AS window_start,
       to_timestamp(floor(epoch_ms(ts) / 10000) * 10 + 10) AS window_end, count(*) AS txn_count
FROM txn_log WHERE userId IS NOT NULL GROUP BY ALL
"""

ON_TIME_ALERT_WINDOWS_SQL = """
WITH w AS (
  SELECT *, to_timestamp(floor(epoch_ms(ts) / 10000) * 10 + 10) AS window_end,
         max(ts) OVER (PARTITION BY "partition" ORDER BY "offset"
                       RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock
  FROM txn_log)
SELECT userId, window_end - INTERVAL 10 SECOND AS window_start, window_end, count(*) AS txn_count
FROM w WHERE userId IS NOT NULL AND (clock IS NULL OR window_end > clock)
GROUP BY ALL HAVING count(*) > 3
"""

TAP_METRICS_SQL = """
SELECT count(*) AS rows_seen,
       count(*) FILTER (WHERE amount > 10000 AND lower(amount::VARCHAR) NOT LIKE '%nan') AS high_amount_seen
FROM txn_log
"""
