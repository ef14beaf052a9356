"""The skew-safe running aggregate against a brute-force scan, with a hot key and copies."""

import math
import random
import re

import pytest
from pyspark.sql import functions as F

from ledgerline.operators.running import running_aggregate, with_previous


def _rows(seed=3, n=3000):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        # One key holds about half of the rows; a few others share the rest.
        key = "hot" if rnd.random() < 0.5 else f"k{rnd.randint(0, 40)}"
        t = rnd.randint(0, 200)
        value = rnd.choice([1.5, -2.0, 10.0, 0.0])
        rows.append((key, t, i, value))
    # Verbatim copies of one row, many of them, so they must span chunks.
    rows += [("hot", 100, -1, 3.0)] * 400
    rows += [("k1", 5, -2, float("nan"))]
    return rows


def _brute(rows, kind):
    out = {}
    by_key = {}
    for r in rows:
        by_key.setdefault(r[0], []).append(r)
    for key, rs in by_key.items():
        rs.sort(key=lambda r: (r[1], r[2]))
        acc = None
        for n, r in enumerate(rs, 1):
            if kind == "count":
                acc = n
            else:
                acc = (acc or 0.0) + r[3]
            out.setdefault((key, r[1], r[2]), []).append(acc)
    return out


@pytest.mark.parametrize("kind", ["count", "sum"])
@pytest.mark.parametrize("hot_rows, slot_width", [(10_000, 10), (500, 30), (20, 3)])
def test_running_matches_brute_force(spark, kind, hot_rows, slot_width):
    rows = _rows()
    df = spark.createDataFrame(rows, "key string, t long, pos long, value double")
    got = running_aggregate(df, ["key"], ["t", "pos"], kind=kind, value="value", out="run", hot_rows=hot_rows, slot_width=slot_width).collect()
    want = _brute(rows, kind)
    got_map = {}
    for r in got:
        got_map.setdefault((r["key"], r["t"], r["pos"]), []).append(r["run"])
    assert set(got_map) == set(want)
    for k, values in want.items():
        g = sorted(got_map[k], key=lambda v: (math.isnan(v), v))
        w = sorted(values, key=lambda v: (math.isnan(v), v))
        assert all((math.isnan(a) and math.isnan(b)) or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) for a, b in zip(g, w)), k


@pytest.mark.parametrize("hot_rows, slot_width", [(10_000, 10), (20, 7)])
def test_running_max_matches_brute_force(spark, hot_rows, slot_width):
    rows = [(k, t, p, v) for k, t, p, v in _rows() if not math.isnan(v)]
    df = spark.createDataFrame(rows, "key string, t long, pos long, value double")
    got = running_aggregate(df, ["key"], ["t", "pos"], kind="max", value="value", out="run", hot_rows=hot_rows, slot_width=slot_width).collect()
    by_key = {}
    for r in rows:
        by_key.setdefault(r[0], []).append(r)
    want = {}
    for key, rs in by_key.items():
        rs.sort(key=lambda r: (r[1], r[2]))
        best = -math.inf
        for r in rs:
            best = max(best, r[3])
            want[(key, r[1], r[2])] = best
    for r in got:
        assert r["run"] == want[(r["key"], r["t"], r["pos"])]


def test_earlier_rows_only(spark):
    rows = [(k, t, p, v) for k, t, p, v in _rows() if p >= 0]
    df = spark.createDataFrame(rows, "key string, t long, pos long, value double")
    slots = {"hot_rows": 50, "slot_width": 9}
    counted = running_aggregate(df, ["key"], ["t", "pos"], out="n", earlier=True, **slots)
    both = with_previous(counted, ["key"], ["t", "pos"], ["value"], **slots)
    last, seen = {}, {}
    want = set()
    for key, t, pos, value in sorted(rows):
        want.add((key, t, pos, seen.get(key, 0), last.get(key)))
        last[key], seen[key] = (t, pos, value), seen.get(key, 0) + 1
    assert {(r.key, r.t, r.pos, r.n, r.previous and tuple(r.previous)) for r in both.collect()} == want


def test_full_input_is_shuffled_once_and_a_hot_key_in_slots(spark):
    df = spark.createDataFrame(_rows(), "key string, t long, pos long, value double")
    run = running_aggregate(df, ["key"], ["t", "pos"], out="n", hot_rows=200, slot_width=10)
    shuffled = run._jdf.queryExecution().executedPlan().toString().split("Exchange hashpartitioning")[1:]
    # All other shuffles carry counts and slot totals that were combined before them.
    whole = [part for part in shuffled if "Aggregate" not in part.split("BroadcastExchange")[0] and "_rk_carry" not in part.split("BroadcastExchange")[0]]
    assert len(whole) == 1 and re.match(r"\(key#\d+, _rk_slot", whole[0])
    slots = df.where("key = 'hot'").groupBy(F.floor(F.col("t") / 10)).count()
    assert slots.agg(F.max("count")).first()[0] < 0.4 * df.where("key = 'hot'").count()
