"""Jobs without reference SQL, each against a batch or brute-force statement of its result."""

import json
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import filters, reshape, routing, windows
from ledgerline.operators.aggregates import count_by
from ledgerline.plans import publishing, state, streams
from ledgerline.plans import windows as window_jobs
from ledgerline.sources import records
from ledgerline.sources.tables import txn_log, txn_wire, upload_files
from ledgerline.streaming import jobs, late
from ledgerline.streaming.jobs import routed_records
from ledgerline.streaming.sinks import await_completion
from ledgerline.streaming.sources import table_stream
from tests import plain_rules as ref


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _valid(spark, base):
    return records.decode_transactions(txn_wire(spark, base), on_invalid="drop")


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_topology_outputs_match_batch_operators(spark, request, which):
    base = request.getfixturevalue(which)
    got = {r["output"]: r["rows"] for r in streams.fraud_detection_topology_job(spark, base).collect()}
    valid = _valid(spark, base)
    expected = {
        "high_amount_alerts": filters.filter_high_amount(valid).count(),
        "not_low_amount": filters.filter_not_low_amount(valid).count(),
        "user_spend": valid.count(),
        "transaction_summaries": valid.count(),
        "items_by_transaction": reshape.flat_map_items(valid).count(),
        "items_by_record_key": reshape.flat_map_values_items(valid).count(),
        "routed": routing.branch_by_type(valid).count(),
        "count_by_location": valid.where("location IS NOT NULL").select("location").distinct().count(),
        "count_by_user": valid.where("userId IS NOT NULL").select("userId").distinct().count(),
        "total_by_type": valid.where("type IS NOT NULL").select("type").distinct().count(),
        "quarantine": txn_wire(spark, base).count() - valid.count(),
    }
    assert got == expected


def test_routed_topics_agree_batch_and_stream(spark, sf001):
    expected = routed_records(txn_log(spark, sf001))
    assert _same(publishing.sink_routed_by_type(spark, sf001), expected)
    assert _same(streams.route_by_type_job(spark, sf001), expected)
    topics = {r["topic"] for r in expected.select("topic").distinct().collect()}
    assert topics == {"debit_transactions", "credit_transactions"}


def test_file_publish_job_publishes_each_valid_file_in_order(spark, sf001):
    got = publishing.file_publish_job(spark, sf001).collect()
    expected = []
    for r in upload_files(spark, sf001).collect():
        body = r["body"].lstrip("﻿")
        for i, element in enumerate(json.loads(body)):
            expected.append((r["path"], i, element.get("transactionId")))
    assert sorted((r["path"], r["position"], r["key"]) for r in got) == sorted(expected)
    assert all(json.loads(r["value"])["transactionId"] == r["key"] for r in got)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_stream_quarantine_keeps_exactly_the_valid_records(spark, request, which):
    base = request.getfixturevalue(which)
    got = streams.stream_decode_with_quarantine(spark, base)
    wanted = sum(1 for r in txn_wire(spark, base).select("value").collect() if ref.decode(r["value"]) is not None)
    assert got.count() == wanted
    assert _same(got, _valid(spark, base))


def test_watermark_counts_never_exceed_unbounded_counts(spark, sf001):
    got = streams.stream_window_counts_watermark(spark, sf001).alias("g")
    full = windows.window_count_by_user(txn_log(spark, sf001)).alias("f")
    joined = got.join(full, ["userId", "window_start"], "left")
    assert joined.where(F.col("f.txn_count").isNull() | (F.col("g.txn_count") > F.col("f.txn_count"))).count() == 0


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_stream_and_batch_late_rules_drop_the_same_records(spark, request, which):
    base = request.getfixturevalue(which)
    work = tempfile.mkdtemp()
    source = table_stream(spark, base, "txn_log").select("key", "ts", "partition", "offset", "userId")
    await_completion(jobs.label_late_job(source, f"{work}/labels", f"{work}/ck"))
    streamed = (
        spark.read.parquet(f"{work}/labels")
        .where(F.col("status") == late.LATE)
        .select("partition", "offset", "userId", "ts", "window_end", "clock")
    )
    assert _same(streamed, window_jobs.late_record_report(spark, base))


def test_counts_after_several_runs_cover_the_whole_log(spark, sf001):
    found = {tuple(r) for r in state.materialized_state(spark, sf001, runs=3).collect()}
    assert found and found == {tuple(r) for r in count_by(txn_log(spark, sf001), "userId").collect()}
