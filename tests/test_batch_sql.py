"""Batch jobs against reference SQL run by DuckDB on the same tables."""

import pytest

from ledgerline.plans import transactions as tx
from ledgerline.plans import windows as win
from tests.compare import assert_same_rows, duck

CASES = [
    (tx.filter_high_amount, tx.HIGH_AMOUNT_ROWS_SQL),
    (tx.filter_not_low_amount, tx.NOT_LOW_AMOUNT_ROWS_SQL),
    (tx.flat_map_items, tx.ITEMS_BY_TRANSACTION_SQL),
    (tx.flat_map_values_items, tx.ITEMS_BY_RECORD_KEY_SQL),
    (tx.branch_by_type, tx.DEBIT_CREDIT_ROWS_SQL),
    (tx.count_by_location, tx.COUNT_PER_LOCATION_SQL),
    (tx.count_by_user, tx.COUNT_PER_USER_SQL),
    (tx.total_by_type, tx.TOTAL_PER_TYPE_SQL),
    (tx.total_by_branch, tx.TOTAL_PER_BRANCH_SQL),
    (tx.high_value_count_by_user, tx.HIGH_VALUE_PER_USER_SQL),
    (tx.high_value_count_by_location, tx.HIGH_VALUE_PER_LOCATION_SQL),
    (tx.item_sales_by_item, tx.SALES_PER_ITEM_SQL),
    (tx.duplicate_delivery_report, tx.REPEATED_DELIVERIES_SQL),
    (tx.amount_item_mismatch, tx.AMOUNT_ITEMS_MISMATCH_SQL),
    (win.window_count_by_user, win.USER_WINDOW_COUNTS_SQL),
    (win.velocity_alerts, win.USER_WINDOW_ALERTS_SQL),
    (win.alert_windows_per_user, win.ALERTS_PER_USER_SQL),
    (win.window_drop_late, win.ON_TIME_USER_WINDOW_COUNTS_SQL),
    (win.late_record_report, win.LATE_RECORDS_SQL),
    (win.running_updates, win.USER_RUNNING_COUNTS_SQL),
    (win.running_total_history_by_type, win.TYPE_RUNNING_TOTALS_SQL),
    (win.window_count_updates, win.USER_WINDOW_RUNNING_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert_same_rows(job(spark, base), duck(sql, base))


SCALE_SENSITIVE = [
    (win.window_drop_late, win.ON_TIME_USER_WINDOW_COUNTS_SQL),
    (win.late_record_report, win.LATE_RECORDS_SQL),
    (win.running_updates, win.USER_RUNNING_COUNTS_SQL),
    (win.running_total_history_by_type, win.TYPE_RUNNING_TOTALS_SQL),
    (win.window_count_updates, win.USER_WINDOW_RUNNING_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", SCALE_SENSITIVE, ids=[c[0].__name__ for c in SCALE_SENSITIVE])
def test_running_jobs_match_sql_at_larger_scale(spark, sf01, job, sql):
    assert_same_rows(job(spark, sf01), duck(sql, sf01))
