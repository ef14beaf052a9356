"""Restartable streaming jobs.

Each builder takes a streaming source frame, an output folder, a checkpoint
folder and a trigger, starts one Structured Streaming query and returns it.
The checkpoint holds the source progress and any aggregation state, so
stopping a query and starting the same builder again on the same checkpoint
resumes where it stopped: no input is lost or counted twice. Use one
checkpoint per job; a checkpoint also fixes the shuffle partition count of
its state, so choose ``spark.sql.shuffle.partitions`` before the first run.

Stateless jobs append to files; aggregations emit each changed value as an
update into a changelog (see :mod:`ledgerline.streaming.sinks`).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline.functions.payload import encode_payload
from ledgerline.operators import filters, reshape, routing, windows
from ledgerline.operators.aggregates import count_by, total_by_type
from ledgerline.sources import records
from ledgerline.streaming import late
from ledgerline.streaming.sinks import query_name, start_append, start_changelog, write_batch, write_batch_once


def append_job(
    stream: DataFrame, out_dir: str, checkpoint: str, name: str, trigger: dict | None = None,
    partition_by: list[str] | None = None,
) -> StreamingQuery:
    """Append the stream's rows, unchanged, to ``out_dir``."""
    return start_append(stream, out_dir, checkpoint, name, partition_by=partition_by, trigger=trigger)


def high_value_alert_job(
    stream: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None,
    threshold: float = filters.HIGH_AMOUNT,
) -> StreamingQuery:
    """Every transaction above ``threshold``, whole, appended to the alert output."""
    return start_append(filters.filter_high_amount(stream, threshold), out_dir, checkpoint, "high_value_alerts", trigger=trigger)


def routed_records(df: DataFrame) -> DataFrame:
    """``topic, key, value`` for every debit or credit transaction; others are dropped.

    The per-row ``topic`` column is what Spark's Kafka sink routes by, so one
    write reaches both topics; file sinks partition by it instead.
    """
    routed = routing.branch_by_type(df)
    return routed.select(
        routing.branch_topic(F.col("branch")).alias("topic"), F.col("key"), encode_payload().alias("value")
    )


def route_by_type_job(
    stream: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None, kafka_options: dict | None = None,
) -> StreamingQuery:
    """Debit and credit records as JSON to their topics, keys unchanged.

    Topics are folders ``out_dir/topic=<name>`` or, given ``kafka_options``, Kafka topics.
    """
    routed = routed_records(stream)
    if kafka_options:
        writer = routed.writeStream.format("kafka").options(**kafka_options).option("checkpointLocation", checkpoint)
        return writer.queryName(query_name("route_by_type")).trigger(**(trigger or {"availableNow": True})).start()
    return start_append(routed, out_dir, checkpoint, "route_by_type", partition_by=["topic"], trigger=trigger)


def item_stream_job(stream: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """One row per purchased item keyed by transaction id, appended to the item output."""
    return start_append(reshape.flat_map_items(stream), out_dir, checkpoint, "item_stream", trigger=trigger)


def high_value_message_job(
    stream: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None,
    threshold: float = filters.HIGH_AMOUNT,
) -> StreamingQuery:
    """A user-keyed spend message per transaction above ``threshold``."""
    messages = reshape.map_user_spend(filters.filter_high_amount(stream, threshold))
    return start_append(messages, out_dir, checkpoint, "high_value_messages", trigger=trigger)


def running_count_job(
    stream: DataFrame, key: str, out_dir: str, checkpoint: str, name: str, trigger: dict | None = None
) -> StreamingQuery:
    """A never-expiring count per non-null ``key``; every changed count is an update."""
    return start_changelog(count_by(stream, key), out_dir, checkpoint, name, trigger)


def running_total_by_type_job(stream: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """A never-expiring amount total per exact type; every changed total is an update."""
    return start_changelog(total_by_type(stream), out_dir, checkpoint, "total_by_type", trigger)


def publish_branches_job(
    decoded: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None, kafka_options: dict | None = None,
) -> StreamingQuery:
    """Debit and credit records to their topics, under the key bytes that they arrived with (``raw_key``)."""
    return route_by_type_job(decoded.withColumn("key", F.col("raw_key")), out_dir, checkpoint, trigger, kafka_options)


COUNT_TOPIC = "user-txn-counts"  # output topic of the per-user window counts


def topic_records(batch: DataFrame, topic: str = COUNT_TOPIC) -> DataFrame:
    """Window count updates as topic records: binary ``key, value`` and the ``topic``."""
    return records.encode_window_counts(batch).withColumn("topic", F.lit(topic))


def topic_writer(out_dir: str | None = None, kafka_options: dict | None = None) -> Callable[[DataFrame, int], None]:
    """Writes each batch of window counts as topic records.

    They go to ``out_dir/batch_id=N`` or, given ``kafka_options``, to Kafka.
    """
    if kafka_options:
        return lambda batch, batch_id: topic_records(batch).write.format("kafka").options(**kafka_options).save()
    write_files = write_batch(out_dir)
    return lambda batch, batch_id: write_files(topic_records(batch), batch_id)


def window_count_job(
    stream: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None,
    size: str = windows.WINDOW_SIZE, watermark_delay: str | None = None, layout: str = "typed",
    kafka_options: dict | None = None,
) -> StreamingQuery:
    """Per-user window counts; every update of a window's count goes to the changelog.

    Without ``watermark_delay`` nothing is late and window state is kept for
    ever. With it, Spark's global event-time watermark drops records behind
    it and evicts closed windows. ``layout="typed"`` writes ``userId,
    window_start, window_end, txn_count``; ``"topic"`` writes the topic's
    binary records, to ``out_dir/batch_id=N`` or, given ``kafka_options``,
    to Kafka.
    """
    if watermark_delay is not None:
        stream = stream.withWatermark("ts", watermark_delay)
    counts = windows.window_count_by_user(stream, size)
    if layout == "typed":
        return start_changelog(counts, out_dir, checkpoint, "window_counts", trigger)
    if layout != "topic":
        raise ValueError(f"layout must be 'typed' or 'topic', got {layout!r}")
    return start_changelog(counts, out_dir, checkpoint, "window_count_records", trigger, body=topic_writer(out_dir, kafka_options))


def label_late_job(
    stream: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None,
    size: str = windows.WINDOW_SIZE, valid: str | None = None,
) -> StreamingQuery:
    """First hop of the windowed alert: label each record kept, late or invalid.

    Records land in ``out_dir/batch_id=N/status=<label>``: the kept ones feed
    the window counts, the late ones are the late-record report and the invalid
    ones are the quarantine. Each micro-batch leaves its clocks, one row per
    topic partition, beside the checkpoint's progress for the next one. A
    folder appears whole and is never rewritten, so a count that streams the
    output sees every record once, whenever either job stops and resumes.
    """
    write_labels = write_batch_once(out_dir, ["status"])
    write_clocks = write_batch(f"{checkpoint}/clocks")

    def body(batch: DataFrame, batch_id: int) -> None:
        clocks = batch.sparkSession.read.parquet(f"{checkpoint}/clocks/batch_id={batch_id - 1}") if batch_id else None
        batch = batch.persist()
        newest = late.newest_times(batch, valid=valid).persist()
        try:
            # Labelling reads the batch in stages that start together, and each would compute it anew.
            # This pass over all of it comes first, so that they find it stored.
            newest.count()
            write_labels(late.label_late_records(batch, size=size, valid=valid, clocks=clocks), batch_id)
            write_clocks(late.latest_clocks(newest, clocks), batch_id)
        finally:
            newest.unpersist()
            batch.unpersist()

    writer = stream.writeStream.option("checkpointLocation", checkpoint).queryName(query_name("label_late")).foreachBatch(body)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def alerting_window_count_job(
    kept: DataFrame, counts_dir: str, alerts_dir: str, checkpoint: str, trigger: dict | None = None,
    threshold: int = windows.ALERT_THRESHOLD, to_topic: Callable[[DataFrame, int], None] | None = None,
) -> StreamingQuery:
    """Second hop: per-user counts of kept records, every update written, alerts beside them.

    ``kept`` already carries ``window_start``/``window_end``. Each micro-batch
    of updates is written once to the count changelog and its rows above
    ``threshold`` to the alert changelog; with ``to_topic``, a
    :func:`topic_writer`, also to the count topic. Counts are
    kept for good: each topic partition has a clock of its own, so no common
    watermark tells when a window is complete for all of them.
    """
    counts = (
        kept.where(F.col("userId").isNotNull())
        .groupBy("userId", "window_start", "window_end")
        .agg(F.count(F.lit(1)).alias("txn_count"))
    )
    write_counts = write_batch(counts_dir)
    write_alerts = write_batch(alerts_dir)

    def body(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            write_counts(batch, batch_id)
            write_alerts(windows.velocity_alerts(batch, threshold), batch_id)
            if to_topic:
                to_topic(batch, batch_id)
        finally:
            batch.unpersist()

    return start_changelog(counts, counts_dir, checkpoint, "alerting_window_counts", trigger, body=body)


def latest_window_count_job(
    raw_counts: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None, size_seconds: int = 10,
) -> StreamingQuery:
    """Consume window-count topic records; keep the highest-offset count per user and window."""
    decoded = records.decode_window_count_records(raw_counts, size_seconds)
    latest = records.latest_window_counts(decoded)
    return start_changelog(latest, out_dir, checkpoint, "latest_window_counts", trigger)


def decode_job(raw: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Decode raw records; valid rows and the quarantine land side by side.

    Output goes to ``out_dir/valid=true`` (typed rows) and ``valid=false``
    (the raw bytes with their position), so the stream never stops on bad
    input.
    """
    return start_append(records.decode_records(raw), out_dir, checkpoint, "decode", partition_by=[records.VALID], trigger=trigger)


# The stateless outputs of the fan-out topology, in the order they are written.
FAN_OUT_NAMES = [
    "high_amount_alerts",
    "not_low_amount",
    "user_spend",
    "transaction_summaries",
    "items_by_transaction",
    "items_by_record_key",
    "routed",
]


def fan_out_outputs(df: DataFrame) -> dict[str, tuple[DataFrame, list[str] | None]]:
    """The stateless outputs of one transaction frame, by name, with their partition columns."""
    return {
        "high_amount_alerts": (filters.filter_high_amount(df), None),
        "not_low_amount": (filters.filter_not_low_amount(df), None),
        "user_spend": (reshape.map_user_spend(df), None),
        "transaction_summaries": (reshape.map_values_summary(df), None),
        "items_by_transaction": (reshape.flat_map_items(df), None),
        "items_by_record_key": (reshape.flat_map_values_items(df), None),
        "routed": (routed_records(df), ["topic"]),
    }


def fan_out_job(stream: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """One read feeding every stateless output: filters, reshapes, explodes, routing.

    Each micro-batch is cached once and written to every output's
    ``batch_id=N`` folder, so the source is read and decoded once per batch
    whatever the number of outputs.
    """

    def body(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            for name, (frame, partition_by) in fan_out_outputs(batch).items():
                write_batch(f"{out_dir}/{name}", partition_by)(frame, batch_id)
        finally:
            batch.unpersist()

    writer = stream.writeStream.option("checkpointLocation", checkpoint).queryName(query_name("fan_out")).foreachBatch(body)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def tap_metrics(threshold: float = filters.HIGH_AMOUNT) -> list:
    """The tap's metrics: rows seen and rows above ``threshold``."""
    return [
        F.count(F.lit(1)).alias("rows_seen"),
        F.sum(F.when(filters.high_amount("amount", threshold), 1).otherwise(0)).cast("long").alias("high_amount_seen"),
    ]


def tap_job(
    stream: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None, threshold: float = filters.HIGH_AMOUNT
) -> StreamingQuery:
    """Forward every row unchanged while reporting counts.

    The counts are published as the query's observed metrics (``tap`` in each
    progress report) and also kept per micro-batch in ``out_dir/metrics``, so
    totals over any number of batches, across restarts, are a sum. Rows go to
    ``out_dir/forwarded``.
    """
    observed = stream.observe("tap", *tap_metrics(threshold))
    spark = stream.sparkSession
    write_rows = write_batch(f"{out_dir}/forwarded")
    write_metrics = write_batch(f"{out_dir}/metrics")

    def body(batch: DataFrame, batch_id: int) -> None:
        observation = Observation(f"tap_{batch_id}")
        write_rows(batch.observe(observation, *tap_metrics(threshold)), batch_id)
        seen = observation.get
        metrics = spark.createDataFrame(
            [(int(seen.get("rows_seen") or 0), int(seen.get("high_amount_seen") or 0))],
            "rows_seen bigint, high_amount_seen bigint",
        )
        write_metrics(metrics, batch_id)

    writer = observed.writeStream.option("checkpointLocation", checkpoint).queryName(query_name("tap")).foreachBatch(body)
    return writer.trigger(**(trigger or {"availableNow": True})).start()
