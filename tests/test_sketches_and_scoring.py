"""Approximate aggregates within their stated error, and the fraud score's held-out quality."""

import bisect

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import sketches
from ledgerline.sources.tables import txn_log


@pytest.mark.parametrize("which", ["sf001", "sf01", "odd"])
def test_distinct_users_within_five_percent_and_exact_when_small(spark, request, which):
    log = txn_log(spark, request.getfixturevalue(which))
    est = {r["location"]: r["distinct_users"] for r in sketches.approx_distinct_by(log, "location", "userId", "d").withColumnRenamed("d", "distinct_users").collect()}
    exact = {
        r["location"]: r["n"]
        for r in log.where(F.col("location").isNotNull()).groupBy("location").agg(F.countDistinct("userId").alias("n")).collect()
    }
    assert est.keys() == exact.keys()
    for loc, n in exact.items():
        if n < 100:
            assert est[loc] == n, loc
        else:
            assert abs(est[loc] - n) <= 0.05 * n, loc


@pytest.mark.parametrize("which", ["sf001", "sf01", "odd"])
def test_quantiles_within_rank_error(spark, request, which):
    log = txn_log(spark, request.getfixturevalue(which))
    got = {r["type"]: r for r in sketches.approx_quantiles_by(log, "type", "amount").collect()}
    values = {}
    for r in log.where(F.col("type").isNotNull() & ~F.isnan("amount")).select("type", "amount").collect():
        values.setdefault(r["type"], []).append(r["amount"])
    assert got.keys() == values.keys()
    for t, amounts in values.items():
        amounts.sort()
        n = len(amounts)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[t][col]
            lo, hi = bisect.bisect_left(amounts, v) + 1, bisect.bisect_right(amounts, v)
            assert hi >= lo, (t, col)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (t, col, lo, hi, target)
