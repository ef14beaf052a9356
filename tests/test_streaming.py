"""Streams over scripted micro-batches: late data, restarts and named state."""

import datetime as dt
import os
import tempfile
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerline.operators import windows
from ledgerline.plans import state as state_jobs
from ledgerline.schema import TRANSACTION
from ledgerline.sources import records
from ledgerline.sources.tables import txn_log
from ledgerline.streaming import jobs, late
from ledgerline.streaming.sinks import await_completion, compact_changelog, latest_per_key, read_changelog, read_latest
from ledgerline.streaming.sources import folder_stream, table_stream
from ledgerline.streaming.state import StateNotInitialised, lookup_count, read_count_state

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

_ARROW = pa.schema([
    ("key", pa.string()), ("ts", pa.timestamp("us", tz="UTC")), ("partition", pa.int32()), ("offset", pa.int64()),
    ("transactionId", pa.string()), ("userId", pa.string()), ("amount", pa.float64()), ("location", pa.string()),
    ("type", pa.string()),
    ("items", pa.list_(pa.struct([("itemId", pa.string()), ("name", pa.string()), ("price", pa.float64()), ("quantity", pa.int32())]))),
])

# Arrival batches of (user, seconds after T0); one topic partition, offsets in arrival order.
LATE_BATCHES = [
    [("A", 1), ("A", 2), ("A", 3)],
    [("A", 4)],
    [("B", 10)],
    [("A", 5)],
    [("A", 6)],
    [("B", 19), ("B", 11)],
]


def _write_batches(folder, batches, first_offset=0, first_index=0):
    """One Parquet file per batch, with increasing modification times."""
    offset = first_offset
    for i, batch in enumerate(batches, first_index):
        rows = []
        for user, sec in batch:
            rows.append({"key": user, "ts": T0 + dt.timedelta(seconds=sec), "partition": 0, "offset": offset,
                         "transactionId": f"t{offset}", "userId": user, "amount": 1.0, "location": "x",
                         "type": "debit", "items": []})
            offset += 1
        path = os.path.join(folder, f"batch-{i:03d}.parquet")
        pq.write_table(pa.Table.from_pylist(rows, schema=_ARROW), path)
        stamp = time.time() - 1000 + i
        os.utime(path, (stamp, stamp))
    return offset


def _run_windowed(spark, inp, work):
    source = folder_stream(spark, inp, TRANSACTION, max_files_per_trigger=1).select("key", "ts", "partition", "offset", "userId")
    await_completion(jobs.label_late_job(source, f"{work}/labels", f"{work}/ck-labels"))
    labelled_schema = late.labelled_schema(source.schema)
    kept = folder_stream(spark, f"{work}/labels", labelled_schema).where(F.col("status") == late.KEPT)
    await_completion(jobs.alerting_window_count_job(
        kept, f"{work}/counts", f"{work}/alerts", f"{work}/ck-counts", to_topic=jobs.topic_writer(f"{work}/topic")))
    latest = latest_per_key(read_changelog(spark, f"{work}/counts"), ["userId", "window_start"], ["txn_count"])
    return {r["userId"]: r["txn_count"] for r in latest.collect()}


def test_late_records_dropped_by_partition_clock(spark):
    inp, work = tempfile.mkdtemp(), tempfile.mkdtemp()
    _write_batches(inp, LATE_BATCHES)
    assert _run_windowed(spark, inp, work) == {"A": 4, "B": 3}
    late_rows = spark.read.parquet(f"{work}/labels").where(F.col("status") == late.LATE).collect()
    assert sorted((r["offset"], r["clock"].second) for r in late_rows) == [(5, 10), (6, 10)]
    alerts = latest_per_key(read_changelog(spark, f"{work}/alerts"), ["userId", "window_start"], ["txn_count"]).collect()
    assert [(r["userId"], r["txn_count"]) for r in alerts] == [("A", 4)]
    raw = read_changelog(spark, f"{work}/topic").withColumn("partition", F.lit(0)).withColumn("offset", F.col("batch_id"))
    decoded = records.latest_window_counts(records.decode_window_count_records(raw)).collect()
    assert {r["userId"]: r["txn_count"] for r in decoded} == {"A": 4, "B": 3}


def test_one_topic_partition_is_labelled_by_many_tasks(spark):
    inp = tempfile.mkdtemp()
    _write_batches(inp, [[("A", i) for i in range(400)]])
    merging = "spark.sql.adaptive.coalescePartitions.enabled"  # would put so few rows into one task
    before = spark.conf.get(merging)
    spark.conf.set(merging, "false")
    try:
        labelled = late.label_late_records(spark.read.schema(TRANSACTION).parquet(inp), hot_rows=100, slot_width=20)
        tasks = labelled.groupBy(F.spark_partition_id()).agg(F.count("clock").alias("count")).collect()
    finally:
        spark.conf.set(merging, before)
    assert sum(r["count"] for r in tasks) == 400 and max(r["count"] for r in tasks) < 200


def test_restart_neither_loses_nor_repeats(spark):
    inp, work = tempfile.mkdtemp(), tempfile.mkdtemp()
    offset = _write_batches(inp, LATE_BATCHES[:3])
    assert _run_windowed(spark, inp, work) == {"A": 4, "B": 1}
    _write_batches(inp, LATE_BATCHES[3:], first_offset=offset, first_index=3)
    assert _run_windowed(spark, inp, work) == {"A": 4, "B": 3}
    assert _run_windowed(spark, inp, work) == {"A": 4, "B": 3}


def test_a_count_started_between_a_crash_and_its_replay_repeats_nothing(spark, monkeypatch):
    inp, work = tempfile.mkdtemp(), tempfile.mkdtemp()
    _write_batches(inp, LATE_BATCHES)
    source = folder_stream(spark, inp, TRANSACTION, max_files_per_trigger=1).select("key", "ts", "partition", "offset", "userId")
    with monkeypatch.context() as broken:
        # The labels of the first micro-batch are written, its clocks are not.
        broken.setattr(late, "latest_clocks", lambda *_: 1 / 0)
        with pytest.raises(Exception):
            await_completion(jobs.label_late_job(source, f"{work}/labels", f"{work}/ck-labels"))
    kept = folder_stream(spark, f"{work}/labels", late.labelled_schema(source.schema)).where(F.col("status") == late.KEPT)
    await_completion(jobs.alerting_window_count_job(kept, f"{work}/counts", f"{work}/alerts", f"{work}/ck-counts", to_topic=jobs.topic_writer(f"{work}/topic")))
    assert _run_windowed(spark, inp, work) == {"A": 4, "B": 3}


def test_a_micro_batch_is_stored_whole_before_its_records_are_labelled(spark, monkeypatch):
    inp, work = tempfile.mkdtemp(), tempfile.mkdtemp()
    _write_batches(inp, LATE_BATCHES)
    whole, label = [], late.label_late_records

    def recorded(batch, **settings):
        cached = spark.sparkContext._jsc.sc().getRDDStorageInfo()
        whole.append([rdd.numCachedPartitions() == rdd.numPartitions() for rdd in cached])
        return label(batch, **settings)

    monkeypatch.setattr(late, "label_late_records", recorded)
    assert _run_windowed(spark, inp, work) == {"A": 4, "B": 3}
    assert whole and all(cached and all(cached) for cached in whole)


def test_clocks_are_those_of_the_labelled_records(spark):
    """Invalid records don't move a clock, and a partition without new valid ones keeps its own."""
    def at(second):
        return dt.datetime(2026, 3, 2, 0, 0, second)

    rows = [(0, 1, at(5), True), (0, 2, at(3), True), (0, 3, at(50), False), (1, 1, at(40), False), (2, 1, at(1), None), (2, 2, at(7), True), (2, 2, at(7), True)]
    batch = spark.createDataFrame(rows, "partition int, offset long, ts timestamp, valid boolean")
    earlier = spark.createDataFrame([(1, at(9)), (2, at(8)), (3, at(2))], "partition int, clock timestamp")
    for clocks, wanted in ((None, {0: 5, 1: None, 2: 7}), (earlier, {0: 5, 1: 9, 2: 8, 3: 2})):
        labelled = late.label_late_records(batch, valid="valid", clocks=clocks)
        for seen in (labelled, late.newest_times(batch, valid="valid")):
            found = late.latest_clocks(seen, clocks).collect()
            assert {r["partition"]: r["clock"] and r["clock"].second for r in found} == wanted


def test_batch_forms_agree_with_the_scripted_stream(spark):
    inp = tempfile.mkdtemp()
    _write_batches(inp, LATE_BATCHES)
    df = spark.read.schema(TRANSACTION).parquet(inp)
    on_time = {r["userId"]: r["txn_count"] for r in windows.window_drop_late(df).collect()}
    everything = {r["userId"]: r["txn_count"] for r in windows.window_count_by_user(df).collect()}
    assert on_time == {"A": 4, "B": 3}
    assert everything == {"A": 6, "B": 3}


def test_running_count_state_is_incremental_and_restartable(spark):
    inp, work = tempfile.mkdtemp(), tempfile.mkdtemp()
    offset = _write_batches(inp, LATE_BATCHES[:2])

    def run():
        source = folder_stream(spark, inp, TRANSACTION)
        await_completion(jobs.running_count_job(source, "userId", f"{work}/updates", f"{work}/ck", "user_counts"))
        return {r["userId"]: r["txn_count"] for r in read_count_state(spark, f"{work}/ck").collect()}

    assert run() == {"A": 4}
    _write_batches(inp, LATE_BATCHES[2:], first_offset=offset, first_index=2)
    assert run() == {"A": 6, "B": 3}
    assert run() == {"A": 6, "B": 3}
    state = read_count_state(spark, f"{work}/ck")
    assert [r["txn_count"] for r in lookup_count(state, "B").collect()] == [3]
    assert lookup_count(state, "b").count() == 0
    changelog = latest_per_key(read_changelog(spark, f"{work}/updates"), ["userId"], ["txn_count"])
    assert {r["userId"]: r["txn_count"] for r in changelog.collect()} == {"A": 6, "B": 3}


def test_missing_state_is_not_initialised(spark):
    with pytest.raises(StateNotInitialised):
        read_count_state(spark, os.path.join(tempfile.mkdtemp(), "nothing-here")).collect()


def test_lookups_read_an_existing_state(spark, sf001):
    inp, work = tempfile.mkdtemp(), tempfile.mkdtemp()
    with pytest.raises(StateNotInitialised):
        state_jobs.state_all_user_counts(spark, sf001, f"{work}/nothing-here").collect()
    _write_batches(inp, LATE_BATCHES)
    state_jobs.run_user_count_state(spark, folder_stream(spark, inp, TRANSACTION), f"{work}/state")
    assert {r["userId"]: r["txn_count"] for r in state_jobs.state_all_user_counts(spark, sf001, f"{work}/state").collect()} == {"A": 6, "B": 3}
    assert [r["txn_count"] for r in state_jobs.state_user_count(spark, sf001, "B", f"{work}/state").collect()] == [3]
    assert state_jobs.count_lookup_job(spark, sf001, f"{work}/state").where("found").count() == 0


def test_append_sink_is_exactly_once_across_restarts(spark):
    inp, work = tempfile.mkdtemp(), tempfile.mkdtemp()
    offset = _write_batches(inp, LATE_BATCHES[:2])

    def run():
        source = folder_stream(spark, inp, TRANSACTION)
        await_completion(jobs.high_value_alert_job(source, f"{work}/out", f"{work}/ck", threshold=0.5))

    run()
    _write_batches(inp, LATE_BATCHES[2:], first_offset=offset, first_index=2)
    run()
    run()
    out = spark.read.parquet(f"{work}/out")
    assert out.count() == 9
    assert out.select("offset").distinct().count() == 9


def test_window_counts_in_topic_layout_decode_back(spark, sf001):
    work = tempfile.mkdtemp()
    await_completion(jobs.window_count_job(table_stream(spark, sf001, "txn_log"), f"{work}/out", f"{work}/ck", layout="topic"))
    raw = read_changelog(spark, f"{work}/out").withColumn("partition", F.lit(0)).withColumn("offset", F.col("batch_id"))
    decoded = records.decode_window_count_records(raw)
    latest = records.latest_window_counts(decoded).select("userId", "window_start", "window_end", "txn_count")
    expected = windows.window_count_by_user(txn_log(spark, sf001))
    assert latest.exceptAll(expected).count() == 0 and expected.exceptAll(latest).count() == 0


def test_compacted_changelog_reads_the_same_latest_values(spark):
    inp, work = tempfile.mkdtemp(), tempfile.mkdtemp()
    offset = _write_batches(inp, LATE_BATCHES[:3])

    def run():
        source = folder_stream(spark, inp, TRANSACTION, max_files_per_trigger=1)
        await_completion(jobs.running_count_job(source, "userId", f"{work}/updates", f"{work}/ck", "user_counts"))

    def latest():
        return {r["userId"]: r["txn_count"] for r in read_latest(spark, f"{work}/updates", ["userId"], ["txn_count"]).collect()}

    run()
    assert latest() == {"A": 4, "B": 1}
    upto = compact_changelog(spark, f"{work}/updates", ["userId"], ["txn_count"])
    assert upto == 2 and latest() == {"A": 4, "B": 1}
    _write_batches(inp, LATE_BATCHES[3:], first_offset=offset, first_index=3)
    run()
    assert latest() == {"A": 6, "B": 3}
    assert compact_changelog(spark, f"{work}/updates", ["userId"], ["txn_count"]) == 5
    assert latest() == {"A": 6, "B": 3}


def test_tap_forwards_rows_and_counts_across_batches_and_restarts(spark):
    inp, work = tempfile.mkdtemp(), tempfile.mkdtemp()
    offset = _write_batches(inp, LATE_BATCHES[:3])

    def run():
        source = folder_stream(spark, inp, TRANSACTION, max_files_per_trigger=1)
        query = jobs.tap_job(source, f"{work}/tap", f"{work}/ck", threshold=0.5)
        await_completion(query)
        return query

    query = run()
    assert any("tap" in p.observedMetrics for p in query.recentProgress)
    _write_batches(inp, LATE_BATCHES[3:], first_offset=offset, first_index=3)
    run()
    totals = spark.read.parquet(f"{work}/tap/metrics/batch_id=*").agg(F.sum("rows_seen"), F.sum("high_amount_seen")).first()
    assert tuple(totals) == (9, 9)
    forwarded = read_changelog(spark, f"{work}/tap/forwarded").drop("batch_id")
    original = spark.read.schema(TRANSACTION).parquet(inp)
    assert forwarded.exceptAll(original).count() == 0 and original.exceptAll(forwarded).count() == 0
