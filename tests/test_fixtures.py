"""Small hand-built inputs with results derived by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import aggregates, filters, reshape, routing, windows
from ledgerline.operators.running import running_aggregate
from ledgerline.schema import TRANSACTION
from ledgerline.sources import records

T0 = dt.datetime(2024, 1, 1, 0, 0, 0)


def _items(*specs):
    return [{"itemId": i, "name": n, "price": float(p), "quantity": q} for i, n, p, q in specs]


def _sample(spark):
    """Five purchases keyed by transaction id, as a publisher would send them."""
    rows = [
        ("2634hgsa7", "U1", 5000.0, "India", "debit",
         _items(("I101", "Earphones", 2000, 1), ("I102", "Charger", 1500, 1), ("I103", "USB Cable", 1500, 1))),
        ("37826jdaj", "U2", 15000.0, "USA", "credit",
         _items(("I104", "Laptop", 12000, 1), ("I105", "Mouse", 1500, 1), ("I106", "Keyboard", 1500, 1))),
        ("384jnbdfs", "U1", 200.0, "India", "debit", _items(("I107", "Pen", 50, 2), ("I108", "Notebook", 100, 1))),
        ("239864dbd", "U3", 25000.0, "UK", "credit", _items(("I109", "Smart TV", 20000, 1), ("I110", "Soundbar", 5000, 1))),
        ("316299djd", "U4", 100000.0, "China", "credit",
         _items(("I111", "iPhone", 50000, 1), ("I112", "MacBook", 40000, 1), ("I113", "iPad", 10000, 1))),
    ]
    data = [(tid, T0 + dt.timedelta(seconds=i), 0, i, tid, u, a, loc, ty, it) for i, (tid, u, a, loc, ty, it) in enumerate(rows)]
    return spark.createDataFrame(data, TRANSACTION)


def _boundary(spark):
    """Threshold, case and null edge rows, all keyed "k"; invented for the test."""
    rows = [
        ("b1", "A", 9999.99, "X", "debit", _items(("i1", "one", 1, 5))),
        ("b2", "A", 10000.0, "X", "DEBIT", _items(("i2", "two", 2, 1), ("i3", "three", 3, 1))),
        ("b3", "B", 10000.01, "Y", "Credit", []),
        ("b4", None, -5.0, None, "refund", None),
        ("b5", "B", float("nan"), "Y", None, _items(("i4", "four", 4, 1))),
    ]
    data = [("k", T0, 0, i, *r) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, TRANSACTION)


def _ids(df, col="transactionId"):
    return sorted(r[col] for r in df.select(col).collect())


def test_sample_filters(spark):
    df = _sample(spark)
    expected = ["239864dbd", "316299djd", "37826jdaj"]
    assert _ids(filters.filter_high_amount(df)) == expected
    assert _ids(filters.filter_not_low_amount(df)) == expected


def test_sample_messages(spark):
    df = _sample(spark)
    spend = {r["key"]: r["value"] for r in reshape.map_user_spend(df.where("transactionId = '2634hgsa7'")).collect()}
    assert spend == {"U1": "User spent ₹5000.0"}
    summary = reshape.map_values_summary(df.where("transactionId = '2634hgsa7'")).collect()
    assert [(r["key"], r["value"]) for r in summary] == [("2634hgsa7", "Transaction of ₹5000.0 by user U1")]
    assert reshape.map_user_spend(df).count() == 5


def test_sample_items(spark):
    df = _sample(spark)
    per_txn = {r["key"]: r["count"] for r in reshape.flat_map_items(df).groupBy("key").count().collect()}
    assert per_txn == {"2634hgsa7": 3, "37826jdaj": 3, "384jnbdfs": 2, "239864dbd": 2, "316299djd": 3}
    assert reshape.flat_map_values_items(df).count() == 13


def test_sample_routing_and_aggregates(spark):
    df = _sample(spark)
    branches = {r["transactionId"]: r["branch"] for r in routing.branch_by_type(df).collect()}
    assert branches == {"2634hgsa7": "debit", "384jnbdfs": "debit", "37826jdaj": "credit", "239864dbd": "credit", "316299djd": "credit"}
    loc = {r["location"]: r["txn_count"] for r in aggregates.count_by_location(df).collect()}
    assert loc == {"India": 2, "USA": 1, "UK": 1, "China": 1}
    users = {r["userId"]: r["txn_count"] for r in aggregates.count_by_user(df).collect()}
    assert users == {"U1": 2, "U2": 1, "U3": 1, "U4": 1}
    totals = {r["type"]: r["total_amount"] for r in aggregates.total_by_type(df).collect()}
    assert totals == {"debit": 5200.0, "credit": 140000.0}


def test_sample_running_total_history(spark):
    df = _sample(spark)
    hist = running_aggregate(df, ["type"], ["ts", "partition", "offset"], kind="sum", value="amount", out="total", hot_rows=1, slot_width=1_000_000)
    got = {}
    for r in hist.orderBy("offset").collect():
        got.setdefault(r["type"], []).append(r["total"])
    assert got == {"debit": [5000.0, 5200.0], "credit": [15000.0, 40000.0, 140000.0]}


def test_sample_publish_twice_alerts_once_window_fills(spark):
    once = _sample(spark)
    twice = once.unionByName(once.withColumn("offset", F.col("offset") + 10))
    counts = windows.window_count_by_user(once, "1 day")
    assert windows.velocity_alerts(counts).count() == 0
    alerts = windows.velocity_alerts(windows.window_count_by_user(twice, "1 day")).collect()
    assert [(r["userId"], r["txn_count"]) for r in alerts] == [("U1", 4)]


def test_boundary_filters(spark):
    df = _boundary(spark)
    assert _ids(filters.filter_high_amount(df)) == ["b3"]
    assert _ids(filters.filter_not_low_amount(df)) == ["b2", "b3", "b5"]


def test_boundary_reshapes(spark):
    df = _boundary(spark)
    summary = {r["value"] for r in reshape.map_values_summary(df).collect()}
    assert "Transaction of ₹-5.0 by user null" in summary
    assert "Transaction of ₹NaN by user B" in summary
    assert _ids(reshape.flat_map_items(df), "key") == ["b1", "b2", "b2", "b5"]
    assert _ids(reshape.flat_map_values_items(df), "key") == ["k"] * 4


def test_boundary_routing(spark):
    df = _boundary(spark)
    branches = {r["transactionId"]: r["branch"] for r in routing.branch_by_type(df).collect()}
    assert branches == {"b1": "debit", "b2": "debit", "b3": "credit"}


def test_boundary_aggregates(spark):
    df = _boundary(spark)
    assert {r["location"]: r["txn_count"] for r in aggregates.count_by_location(df).collect()} == {"X": 2, "Y": 2}
    assert {r["userId"]: r["txn_count"] for r in aggregates.count_by_user(df).collect()} == {"A": 2, "B": 2}
    totals = {r["type"]: r["total_amount"] for r in aggregates.total_by_type(df).collect()}
    assert totals == {"debit": 9999.99, "DEBIT": 10000.0, "Credit": 10000.01, "refund": -5.0}


def test_type_matching_follows_per_character_case_rule(spark):
    # Made-up type spellings: dotted capital I and dotless small i fold to i.
    rows = [("t1", "DEBİT"), ("t2", "debıt"), ("t3", "débit"), ("t4", " debit"), ("t5", "CrEdIt")]
    df = spark.createDataFrame([("k", T0, 0, i, tid, "u", 1.0, "x", ty, []) for i, (tid, ty) in enumerate(rows)], TRANSACTION)
    branches = {r["transactionId"]: r["branch"] for r in routing.branch_by_type(df).collect()}
    assert branches == {"t1": "debit", "t2": "debit", "t5": "credit"}


def test_window_boundaries_do_not_merge(spark):
    # Three records on each side of a 10-second boundary: two windows of 3, no alert.
    data = [("k", T0 + dt.timedelta(seconds=s), 0, s, f"c{s}", "C", 1.0, "x", "debit", []) for s in (7, 8, 9, 10, 11, 12)]
    df = spark.createDataFrame(data, TRANSACTION)
    counts = windows.window_count_by_user(df)
    assert sorted(r["txn_count"] for r in counts.collect()) == [3, 3]
    assert windows.velocity_alerts(counts).count() == 0


def test_window_key_layout(spark):
    counts = spark.createDataFrame([("U1", T0 + dt.timedelta(seconds=10), T0 + dt.timedelta(seconds=20), 4)],
                                   "userId string, window_start timestamp, window_end timestamp, txn_count bigint")
    enc = records.encode_window_counts(counts).select(F.hex("key").alias("k"), F.hex("value").alias("v")).first()
    assert (enc["k"], enc["v"]) == ("55310000018CC2521B10", "0000000000000004")


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_window_counts_round_trip_through_topic_layout(spark, request, which):
    from ledgerline.sources.tables import txn_log

    base = request.getfixturevalue(which)
    counts = windows.window_count_by_user(txn_log(spark, base))
    encoded = records.encode_window_counts(counts).select(
        "key", "value", F.lit("user-txn-counts").alias("topic"), F.lit(0).alias("partition"),
        F.monotonically_increasing_id().alias("offset"),
    )
    back = records.decode_window_count_records(encoded).select("userId", "window_start", "window_end", "txn_count")
    assert back.exceptAll(counts).count() == 0 and counts.exceptAll(back).count() == 0

