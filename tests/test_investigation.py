"""Behaviour alerts, case evidence and risk reports against their SQL, also with hot users split."""

import pytest

from ledgerline.operators import behaviour
from ledgerline.plans import investigation as jobs
from ledgerline.plans import windows
from ledgerline.sources.tables import txn_log
from tests.compare import assert_same_rows, duck

STATED = {
    jobs.user_bursts: jobs.BURSTS_SQL,
    jobs.location_jump_alerts: jobs.JUMPS_SQL,
    jobs.unusual_amount_alerts: jobs.UNUSUAL_AMOUNTS_SQL,
    jobs.case_evidence_job: jobs.CASE_EVIDENCE_SQL,
    jobs.alerts_by_location: jobs.ALERTS_BY_PLACE_SQL,
    jobs.daily_risk_report: jobs.DAILY_RISK_SQL,
}


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("job", STATED, ids=lambda job: job.__name__)
def test_job_equals_its_sql(spark, request, job, which):
    base = request.getfixturevalue(which)
    assert_same_rows(job(spark, base), duck(STATED[job], base))


@pytest.mark.parametrize("operator, job", [
    (behaviour.user_bursts, jobs.user_bursts), (behaviour.location_jumps, jobs.location_jump_alerts), (behaviour.unusual_amounts, jobs.unusual_amount_alerts)])
def test_splitting_hot_users_changes_nothing(spark, sf001, operator, job):
    split = operator(txn_log(spark, sf001), hot_rows=50, slot_width=3_600_000_000)
    assert_same_rows(split, duck(STATED[job], sf001))


def test_every_velocity_alert_lies_in_one_burst(spark, sf001):
    alerts, bursts = windows.velocity_alerts(spark, sf001), jobs.user_bursts(spark, sf001)
    held = alerts.join(bursts, "userId").where("burst_start < window_end AND burst_end >= window_start")
    assert held.select("userId", "window_start").distinct().count() == alerts.count()
