"""Statements, double charges, baskets, missed alerts and the count audit against independent versions."""

from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import accounts, baskets
from ledgerline.operators.windows import window_drop_late
from ledgerline.plans import customers, reports, streams, windows
from ledgerline.sources import records
from tests.compare import assert_same_rows, duck

STATED = {
    customers.account_statement_job: customers.STATEMENTS_SQL,
    customers.double_charge_report: customers.DOUBLE_CHARGES_SQL,
    customers.items_bought_together: customers.BOUGHT_TOGETHER_SQL,
    customers.purchases_before_fraud: customers.BEFORE_FRAUD_SQL,
    windows.missed_velocity_alerts: windows.MISSED_ALERTS_SQL,
}
NOON = datetime(2026, 3, 4, 12)


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("job", STATED, ids=lambda job: job.__name__)
def test_job_equals_its_sql(spark, request, job, which):
    base = request.getfixturevalue(which)
    assert_same_rows(job(spark, base), duck(STATED[job], base))


def test_statement_rounds_halves_away_from_zero_and_carries_the_balance(spark):
    rows = [("a", NOON, 1.005, "Credit"), ("a", NOON, -0.125, "credit"), ("a", NOON + timedelta(days=2), 0.5, "DEBIT"),
            ("a", NOON, float("nan"), "credit"), ("a", NOON, float("inf"), "debit"), ("a", NOON, 9.0, "refund"), (None, NOON, 9.0, "debit")]
    out = accounts.daily_statements(spark.createDataFrame(rows, "userId string, ts timestamp, amount double, type string")).orderBy("day").collect()
    assert [tuple(r)[2:] for r in out] == [
        (2, Decimal("0.00"), Decimal("0.88"), Decimal("0.00"), Decimal("0.88")), (1, Decimal("0.88"), Decimal("0.00"), Decimal("0.50"), Decimal("0.38"))]


def test_three_equal_charges_give_two_rows_also_when_the_user_is_split(spark):
    at = [0, 600, 1200, 1801]
    rows = [(f"t{i}", "a", NOON + timedelta(seconds=s), 5.0, "debit") for i, s in enumerate(at)] + [("t9", "a", NOON, 6.0, "debit")]
    charges = spark.createDataFrame(rows, "transactionId string, userId string, ts timestamp, amount double, type string")
    for slots in ({}, {"hot_rows": 1, "slot_width": 60_000_000}):
        found = accounts.repeated_charges(charges, **slots).select("transactionId", "earlier_transactionId").collect()
        assert sorted(map(tuple, found)) == [("t1", "t0"), ("t2", "t1")]


def test_lift_of_a_small_shop(spark):
    sold = spark.createDataFrame([(["x", "y"],), (["x", "y"],), (["z"],), (["x"],), ([],), (None,)], "basket array<string>")
    assert list(map(tuple, baskets.bought_together(sold).collect())) == [("x", "y", 2, 3, 2, 2 * 4 / 6)]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_audit_finds_what_differs_from_the_live_job(spark, request, which):
    base = request.getfixturevalue(which)
    def counts(df):
        return {(r.userId, r.window_start): r.txn_count for r in df.collect()}
    expected, published = counts(streams.windowed_fraud_alert_job(spark, base)), counts(streams.window_changelog_consumer_job(spark, base))
    wanted = {k: (expected.get(k), published.get(k)) for k in expected.keys() | published.keys() if expected.get(k) != published.get(k)}
    found = reports.count_topic_audit_job(spark, base).collect()
    assert len(found) == len(wanted)
    assert {(r.userId, r.window_start): (r.expected_count, r.published_count) for r in found} == wanted


def test_audit_of_a_complete_topic_is_empty(spark, sf001, tmp_path):
    arrived = records.decode_transactions(spark.read.parquet(f"{sf001}/txn_wire.parquet"), on_invalid="drop")
    counts = window_drop_late(arrived)
    topic = records.encode_window_counts(counts).select("*", F.lit("counts").alias("topic"), F.lit(0).alias("partition"),
                                                        F.monotonically_increasing_id().alias("offset"))
    topic.write.parquet(f"{tmp_path}/count_changelog.parquet")
    (tmp_path / "txn_wire.parquet").symlink_to(f"{sf001}/txn_wire.parquet")
    assert reports.count_topic_audit_job(spark, str(tmp_path)).count() == 0
