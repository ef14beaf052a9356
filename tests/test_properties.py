"""Property checks on random inputs: running values and the late rule against brute force."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerline.operators import windows
from ledgerline.operators.running import running_aggregate
from ledgerline.schema import TRANSACTION

T0 = dt.datetime(2024, 1, 1)

# Records: (user, second, partition); users drawn from a tiny alphabet so some are hot.
records = st.lists(
    st.tuples(st.sampled_from(["A", "B", "C", None]), st.integers(0, 60), st.integers(0, 2), st.integers(1, 3)),
    min_size=1,
    max_size=60,
)


def _frame(spark, recs):
    rows, offsets = [], {}
    for user, sec, part, copies in recs:
        off = offsets.get(part, 0)
        offsets[part] = off + 1
        for _ in range(copies):
            rows.append(("k", T0 + dt.timedelta(seconds=sec), part, off, f"t{part}-{off}", user, 1.0, "x", "debit", []))
    return spark.createDataFrame(rows, TRANSACTION), rows


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(recs=records, seconds=st.integers(1, 60))
def test_running_counts_and_late_rule_match_brute_force(spark, recs, seconds):
    df, rows = _frame(spark, recs)

    # Running count per user in (ts, partition, offset) order.
    users = df.where("userId IS NOT NULL")
    got = sorted(
        (r["userId"], r["ts"], r["partition"], r["offset"], r["n"])
        for r in running_aggregate(users, ["userId"], ["ts", "partition", "offset"], out="n", hot_rows=2, slot_width=seconds * 1_000_000).collect()
    )
    want, seen = [], {}
    for r in sorted((r for r in rows if r[5] is not None), key=lambda r: (r[5], r[1], r[2], r[3])):
        seen[r[5]] = seen.get(r[5], 0) + 1
        want.append((r[5], r[1], r[2], r[3], seen[r[5]]))
    assert got == sorted(want)

    # Zero-grace rule: clock per partition over strictly earlier offsets.
    expected = {}
    for part in {r[2] for r in rows}:
        clock = None
        by_offset = {}
        for r in rows:
            if r[2] == part:
                by_offset.setdefault(r[3], []).append(r)
        for off in sorted(by_offset):
            group = by_offset[off]
            for r in group:
                start = r[1].replace(second=r[1].second - r[1].second % 10)
                end = start + dt.timedelta(seconds=10)
                if r[5] is not None and not (clock is not None and end <= clock):
                    expected[(r[5], start)] = expected.get((r[5], start), 0) + 1
            top = max(r[1] for r in group)
            clock = top if clock is None else max(clock, top)
    got_counts = {(r["userId"], r["window_start"]): r["txn_count"] for r in windows.window_drop_late(df).collect()}
    assert got_counts == expected
