"""Streams over tables stored as folders, strict payloads, empty user ids and time zones."""

import datetime as dt
import json
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerline.functions.payload import decode_text_column
from ledgerline.operators.sketches import approx_distinct_by
from ledgerline.plans import streams, windows
from ledgerline.plans.state import answer_count_requests


@pytest.fixture(scope="module")
def folders(spark, data_root):
    """The streamed tables, each split into a folder of part files."""
    base = tempfile.mkdtemp(prefix="ledgerline-folders-")
    for name in ("txn_log", "txn_wire", "count_changelog"):
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").repartition(3).write.parquet(f"{base}/{name}.parquet")
    return base


@pytest.mark.parametrize("job", ["source_transaction_stream", "stream_count_by_user", "sink_window_counts", "stream_velocity_alerts",
                                 "windowed_fraud_alert_job", "window_changelog_consumer_job", "stream_decode_with_quarantine"])
def test_a_folder_streams_like_a_file(spark, data_root, folders, job):
    run = getattr(streams, job)
    from_file, from_folder = run(spark, f"{data_root}/sf0.001"), run(spark, folders)
    assert from_file.count() > 0
    assert from_file.exceptAll(from_folder).count() == from_folder.exceptAll(from_file).count() == 0


# Payloads made up for the test; all but the last four break a rule.
PAYLOADS = [
    "{'transactionId':'x'}", '{"amount":"12.5d"}', '{"amount":"0x1p3"}', '{"amount":"nan"}', '{"items":["{\\"itemId\\":\\"a\\"}"]}',
    '{"items":[{"price":"1f"}]}', '{"items":[{"colour":"red"}]}',
    '{"amount":"NaN"}', '{"amount":" 1.5e3 "}', '{"items":[null,{"itemId":"a","itemId":"b","price":"2","quantity":1.9}]}', '{"amount":-7}',
]


def test_malformed_payloads_are_invalid(spark):
    rows = decode_text_column(spark.createDataFrame(list(enumerate(PAYLOADS)), "i int, t string"), "t").orderBy("i").collect()
    assert [r.valid for r in rows] == [False] * 7 + [True] * 4
    assert rows[8].amount == 1500.0 and rows[9]["items"][0] is None and rows[9]["items"][1].asDict() == {"itemId": "b", "name": None, "price": 2.0, "quantity": 1}


def test_an_empty_user_id_counts_as_a_user(spark):
    rows = spark.createDataFrame([("a", ""), ("a", ""), ("b", ""), ("b", "x"), ("c", None)], "place string, user string")
    assert {r.place: r.n for r in approx_distinct_by(rows, "place", "user", "n").collect()} == {"a": 1, "b": 2, "c": 0}


def test_an_empty_user_id_is_found_in_the_counts(spark):
    requests = spark.createDataFrame([(1, ""), (2, "x"), (3, " ")], "request_id long, userId string")
    counts = spark.createDataFrame([("", 5), ("x", 1)], "userId string, txn_count long")
    assert sorted(map(tuple, answer_count_requests(requests, counts).collect())) == [(1, "", 5, True), (2, "x", 1, True), (3, " ", None, False)]


def test_late_records_do_not_depend_on_the_session_time_zone(spark, tmp_path):
    start = dt.datetime(2026, 11, 1, 5, 30)  # New York sets its clocks back at 06:00 UTC
    rows = [(0, i, f"u{i % 3}", start + dt.timedelta(minutes=m)) for i, m in enumerate([0, 40, 20, 70, 65, 130, 70])]
    log = spark.createDataFrame(rows, "partition int, offset long, userId string, at timestamp").select(
        F.lit("k").alias("key"), F.col("at").alias("ts"), "partition", "offset", F.lit("t").alias("transactionId"), "userId", F.lit(1.0).alias("amount"),
        F.lit("x").alias("location"), F.lit("debit").alias("type"), F.expr("cast(null as array<struct<itemId:string,name:string,price:double,quantity:int>>)").alias("items"))
    log.write.parquet(f"{tmp_path}/txn_log.parquet")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        exact = windows.window_drop_late(spark, str(tmp_path)).where("txn_count > 0").select("userId", F.unix_micros("window_start").alias("w")).collect()
        live = streams.stream_velocity_alerts(spark, str(tmp_path), threshold=0).select("userId", F.unix_micros("window_start").alias("w")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert sorted(exact) == sorted(live) and len(exact) == 4
