"""Physical plans: pushdown, pruning, no Python in batch operators, no needless shuffles."""

import pytest

from ledgerline.operators import filters, reshape, routing
from ledgerline.plans import transactions, windows
from ledgerline.sources.tables import txn_log


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "op",
    [filters.filter_high_amount, filters.filter_not_low_amount, reshape.map_user_spend, reshape.map_values_summary,
     reshape.flat_map_items, reshape.flat_map_values_items, routing.branch_by_type],
)
def test_stateless_operators_need_no_shuffle_or_python(spark, sf001, op):
    plan = _plan(op(txn_log(spark, sf001)))
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_amount_filter_reaches_the_scan(spark, sf001):
    plan = _plan(transactions.filter_high_amount(spark, sf001))
    assert "PushedFilters: [IsNotNull(amount), GreaterThan(amount,10000.0)]" in plan


def test_window_counts_read_only_needed_columns_and_combine_before_shuffle(spark, sf001):
    plan = _plan(windows.velocity_alerts(spark, sf001))
    assert "ReadSchema: struct<ts:timestamp,userId:string>" in plan
    assert "partial_count(" in plan
    assert plan.count("Exchange hashpartitioning") == 1


def test_count_by_user_is_partial_then_final(spark, sf001):
    plan = _plan(transactions.count_by_user(spark, sf001))
    assert "partial_count(" in plan
    assert "ReadSchema: struct<userId:string>" in plan
