"""The published topics and the table of transactions, against brute force and across runs."""

import datetime as dt
import json
import random
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import streams
from ledgerline.schema import TABLE_SCHEMAS
from ledgerline.sources import records
from ledgerline.sources.tables import txn_wire
from ledgerline.streaming import alert_feed, merged
from ledgerline.streaming.jobs import COUNT_TOPIC, routed_records

START = dt.datetime(2026, 3, 2)


def _deliveries(n=300, seed=5):
    """Made-up raw records: repeated ids that differ, missing ids, broken payloads and copies."""
    rnd = random.Random(seed)
    rows = []
    for offset in range(n):
        payload = {"transactionId": rnd.choice([f"t{rnd.randrange(60)}", None]), "userId": rnd.choice(["a", "b", None]),
                   "amount": offset, "type": rnd.choice(["debit", "Credit", "other", None])}
        value = None if offset % 50 == 7 else "{oops" if offset % 50 == 8 else json.dumps(payload)
        row = (rnd.choice([b"k", None]), value and value.encode(), "transactions", offset % 3, offset // 3,
               START + dt.timedelta(seconds=rnd.randrange(40)), 0)
        rows += [row] * rnd.choice([1, 1, 1, 2])
    return rows


def _land(spark, base, rows):
    spark.createDataFrame(rows, TABLE_SCHEMAS["txn_wire"]).write.mode("append").parquet(f"{base}/txn_wire.parquet")


def _first_of_each(rows):
    first = {}
    for key, value, topic, partition, offset, ts, _ in rows:
        if value and value != b"{oops":
            payload = json.loads(value)
            mark = payload["transactionId"] or (partition, offset)
            first[mark] = min(first.get(mark, (ts, partition, offset, payload["amount"])), (ts, partition, offset, payload["amount"]))
    return set(first.values())


def _rows_of(table):
    rows = [(r.ts, r.partition, r.offset, r.amount) for r in table.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


@pytest.mark.parametrize("runs", [1, 3])
def test_any_order_and_number_of_runs_give_one_table(spark, runs):
    rows = _deliveries()
    random.Random(runs).shuffle(rows)
    base, table_dir = tempfile.mkdtemp(), tempfile.mkdtemp() + "/table"
    for run in range(runs):
        _land(spark, base, rows[run::runs])
        table = streams.transaction_table_job(spark, base, table_dir)
    assert _rows_of(table) == _first_of_each(rows)
    assert _rows_of(streams.transaction_table_job(spark, base, table_dir)) == _first_of_each(rows)
    _land(spark, base, rows[:100])  # the same records delivered once more
    assert _rows_of(streams.transaction_table_job(spark, base, table_dir)) == _first_of_each(rows)
    quarantine = spark.read.parquet(f"{table_dir}/quarantine")
    assert {r.value and bytes(r.value) for r in quarantine.select("value").distinct().collect()} == {None, b"{oops"}


def test_a_first_micro_batch_is_reduced_once_and_held_without_raw_bytes(spark, monkeypatch):
    reduced, reduce, raw = [], merged.first_deliveries, []
    monkeypatch.setattr(merged, "first_deliveries", lambda *frame: reduced.append(frame) or reduce(*frame))
    split = records.valid_transactions
    monkeypatch.setattr(records, "valid_transactions", lambda batch: raw.append(
        batch.where("valid AND (raw_key IS NOT NULL OR raw_value IS NOT NULL)").count()) or split(batch))
    rows, base, table_dir = _deliveries(), tempfile.mkdtemp(), tempfile.mkdtemp() + "/table"
    _land(spark, base, rows[:200])
    assert _rows_of(streams.transaction_table_job(spark, base, table_dir)) == _first_of_each(rows[:200])
    assert len(reduced) == 1
    _land(spark, base, rows[200:])
    assert _rows_of(streams.transaction_table_job(spark, base, table_dir)) == _first_of_each(rows)
    assert len(reduced) == 3 and raw == [0, 0]


def test_alerts_follow_the_table_in_any_order_of_arrival(spark):
    """A made-up user whose fourth payment of a window turns out to have been made earlier."""
    def record(offset, second, transaction, amount=1):
        payload = {"transactionId": transaction, "userId": "a", "amount": amount, "type": "debit"}
        return (None, json.dumps(payload).encode(), "transactions", 0, offset, START + dt.timedelta(seconds=second), 0)

    first = [record(i, 20 + i, f"t{i}") for i in range(4)] + [record(4, 50, "big", 20_000)]
    corrected = [record(9, 3, "t3"), record(10, 51, "big", 30_000)]
    base, work = tempfile.mkdtemp(), tempfile.mkdtemp() + "/job"
    _land(spark, base, first)
    assert {(r.kind, r.txn_count, r.amount) for r in streams.fraud_alert_feed_job(spark, base, work).collect()} == {("velocity", 4, None), ("amount", None, 20_000)}
    _land(spark, base, corrected)
    assert [(r.kind, r.amount) for r in streams.fraud_alert_feed_job(spark, base, work).collect()] == [("amount", 20_000)]
    feed = spark.read.parquet(f"{work}/fraud-alerts")
    assert feed.count() == 3 and feed.where("withdrawn").first().txn_count == 4
    assert streams.fraud_alert_feed_job(spark, base, work).count() == 1 and spark.read.parquet(f"{work}/fraud-alerts").count() == 3


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_feed_equals_the_rules_on_the_table(spark, request, which):
    base = request.getfixturevalue(which)
    found = Counter(map(str, streams.fraud_alert_feed_job(spark, base).collect()))
    alerts = alert_feed.fraud_alerts(streams.transaction_table_job(spark, base)).drop("partition", "offset")
    assert found and found == Counter(map(str, alerts.collect()))


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_table_of_the_stored_topic(spark, request, which):
    base = request.getfixturevalue(which)
    table = streams.transaction_table_job(spark, base)
    valid = records.decode_transactions(txn_wire(spark, base), on_invalid="drop")
    positions = valid.withColumn("mark", F.coalesce("transactionId", F.concat_ws("/", "partition", "offset")))
    first = positions.groupBy("mark").agg(F.min(F.struct("ts", "partition", "offset")).alias("first")).select("first.*")
    assert table.select("ts", "partition", "offset").exceptAll(first).count() == 0 and table.count() == first.count()


def test_topics_hold_every_branch_record_and_the_last_counts(spark, sf001):
    published = streams.output_topics_job(spark, sf001)
    decoded = records.decode_records(txn_wire(spark, sf001)).where("valid").withColumn("key", F.col("raw_key"))
    branches = routed_records(decoded).select("topic", "key", F.col("value").cast("binary"))
    assert published.where(F.col("topic") != COUNT_TOPIC).exceptAll(branches).count() == 0
    assert published.where(F.col("topic") != COUNT_TOPIC).count() == branches.count()
    counts = published.where(F.col("topic") == COUNT_TOPIC).withColumns({"partition": F.lit(0), "offset": F.lit(0)})
    found = records.decode_window_count_records(counts).select("userId", "window_start", "window_end", "txn_count")
    wanted = streams.windowed_fraud_alert_job(spark, sf001).drop("alert")
    assert found.exceptAll(wanted).count() == 0 and found.count() == wanted.count()


def test_a_resumed_run_publishes_only_what_is_new(spark):
    rows = _deliveries(120)
    base, work = tempfile.mkdtemp(), tempfile.mkdtemp() + "/job"
    for part in (rows[:60], rows[60:], []):
        if part:
            _land(spark, base, part)
        published = streams.output_topics_job(spark, base, work)
    branch = {"debit": "debit_transactions", "credit": "credit_transactions"}
    payloads = [json.loads(value) for _, value, *_ in rows if value and value != b"{oops"]
    wanted = Counter(branch[p["type"].lower()] for p in payloads if p["type"] in ("debit", "Credit"))
    found = Counter(r.topic for r in published.collect())
    assert {t: found[t] for t in wanted} == wanted
