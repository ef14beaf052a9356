"""JSON payload decoding and encoding, against a plain-Python statement of the rules."""

import math

import pytest
from pyspark.sql import functions as F

from ledgerline.functions.payload import decode_text_column, encode_payload
from ledgerline.functions.text import amount_text
from ledgerline.schema import RAW_RECORD
from ledgerline.sources import records
from ledgerline.sources.tables import txn_log, txn_wire
from tests import plain_rules as ref


def _raw(spark, payloads):
    rows = [
        (b"k", None if p is None else p.encode("utf-8"), "transactions", 0, i, None, 0)
        for i, p in enumerate(payloads)
    ]
    return spark.createDataFrame(rows, RAW_RECORD)


# Hand-made payloads covering each rule; none of them is real traffic.
PAYLOAD_CASES = [
    ('{"userId":"a"}', {"amount": 0.0, "userId": "a"}),
    ('{"amount":null}', {"amount": 0.0}),
    ('{"amount":"12.5"}', {"amount": 12.5}),
    ('{"amount":"abc"}', None),
    ("{bad", None),
    ('{"amount":1,"x":2}', None),
    ('{"Amount":5}', None),
    ('{"userId":7}', {"userId": "7"}),
    ('{"items":[{"quantity":1.9}]}', {"items": [{"itemId": None, "name": None, "price": 0.0, "quantity": 1}]}),
    ('[{"amount":1}]', None),
    ('{"amount":1} junk', {"amount": 1.0}),
    ("", None),
    (None, None),
    ("null", None),
    ('{"userId":{"a":1}}', {"userId": '{"a":1}'}),
    ('{"amount":NaN}', None),
    ('{"amount":"NaN"}', {"amount": float("nan")}),
    ('{"items":[{"itemId":"i","colour":"red"}]}', None),
    ('{"items":{"itemId":"i"}}', None),
    ('{"amount":""}', {"amount": 0.0}),
    ('{"amount":" \\t"}', {"amount": 0.0}),
    ('{"items":[{"price":"","quantity":" "}]}', {"items": [{"itemId": None, "name": None, "price": 0.0, "quantity": 0}]}),
    ('{"amount":"-"}', None),
    ('{"amount":true}', None),
    ('{\n  "amount" : 2.5,\n  "type" : "débit"\n}', {"amount": 2.5, "type": "débit"}),
]


def test_payload_rules(spark):
    payloads = [p for p, _ in PAYLOAD_CASES]
    got = {r["offset"]: r for r in records.decode_records(_raw(spark, payloads)).collect()}
    for i, (payload, expected) in enumerate(PAYLOAD_CASES):
        row = got[i]
        assert row["valid"] == (expected is not None), payload
        if expected is None:
            continue
        for field, value in expected.items():
            actual = row[field]
            if field == "items":
                actual = [it.asDict() for it in actual]
            if isinstance(value, float) and math.isnan(value):
                assert math.isnan(actual), payload
            else:
                assert actual == value, (payload, field, actual)


def test_default_decode_fails_on_invalid(spark):
    raw = _raw(spark, ['{"amount":1}', "{bad"])
    with pytest.raises(Exception, match="invalid transaction payload"):
        records.decode_transactions(raw).collect()
    assert records.decode_transactions(_raw(spark, ['{"amount":1}'])).count() == 1


def _normalise(fields):
    out = dict(fields)
    if out["items"] is not None:
        out["items"] = [None if it is None else dict(it) for it in out["items"]]
    return out


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


@pytest.mark.parametrize("which", ["sf001", "sf01", "odd"])
def test_decode_matches_brute_force(spark, request, which):
    base = request.getfixturevalue(which)
    raw = txn_wire(spark, base)
    expected = {(r["partition"], r["offset"]): ref.decode(r["value"]) for r in raw.collect()}
    decoded = records.decode_records(raw).collect()
    assert len(decoded) == len(expected) or len(decoded) > len(expected)
    mismatches = []
    for r in decoded:
        want = expected[(r["partition"], r["offset"])]
        if want is None:
            if r["valid"]:
                mismatches.append((r["partition"], r["offset"], "valid", None))
            continue
        if not r["valid"]:
            mismatches.append((r["partition"], r["offset"], "invalid", want))
            continue
        got = _normalise({n: (None if r[n] is None else ([None if i is None else i.asDict() for i in r[n]] if n == "items" else r[n])) for n in ref.PAYLOAD_FIELDS})
        for n in ref.PAYLOAD_FIELDS:
            if n == "items" and got[n] is not None and want[n] is not None:
                ok = len(got[n]) == len(want[n]) and all(
                    (g is None and w is None) or all(_same(g[k], w[k]) for k in ref.ITEM_FIELDS)
                    for g, w in zip(got[n], want[n])
                )
            else:
                ok = _same(got[n], want[n])
            if not ok:
                mismatches.append((r["partition"], r["offset"], n, got[n], want[n]))
    assert not mismatches, mismatches[:5]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_encode_then_decode_gives_fields_back(spark, request, which):
    base = request.getfixturevalue(which)
    log = txn_log(spark, base)
    encoded = log.select(*ref.PAYLOAD_FIELDS, encode_payload().alias("value"))
    back = decode_text_column(encoded.withColumnRenamed("value", "text").select(
        *[F.col(n).alias(f"orig_{n}") for n in ref.PAYLOAD_FIELDS], "text"), "text")
    round_trip = back.select(
        *[F.col(f"orig_{n}").alias(n) for n in ref.PAYLOAD_FIELDS],
        F.col("text").alias("value"),
        F.struct("valid", *ref.PAYLOAD_FIELDS).alias("back"),
    )
    assert round_trip.where(~F.col("back.valid")).count() == 0
    for r in round_trip.collect():
        back = ref.decode(r["value"].encode("utf-8"))
        assert back is not None, r["value"]
        for n in ["transactionId", "userId", "location", "type"]:
            assert back[n] == r[n] == r["back"][n]
        assert _same(back["amount"], r["amount"]) and _same(r["back"]["amount"], r["amount"])
        items = None if r["items"] is None else [None if i is None else i.asDict() for i in r["items"]]
        spark_back = None if r["back"]["items"] is None else [None if i is None else i.asDict() for i in r["back"]["items"]]
        assert spark_back == items or (items and all(
            all(_same(a[k], b[k]) for k in ref.ITEM_FIELDS) for a, b in zip(spark_back, items)
        ))
    assert records.encode_transactions(log).columns == ["key", "value"]


@pytest.mark.parametrize("which", ["sf001", "sf01", "odd"])
def test_amount_text_is_jvm_shortest_form(spark, request, which):
    base = request.getfixturevalue(which)
    rows = txn_log(spark, base).select("amount", amount_text(F.col("amount")).alias("t")).distinct().collect()
    bad = [(r["amount"], r["t"]) for r in rows if ref.java_double_text(r["amount"]) != r["t"]]
    assert not bad, bad[:5]
