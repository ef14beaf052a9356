"""Random payloads: the Spark decoder and the plain-Python rules must agree on every one."""

import json
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerline.schema import RAW_RECORD
from ledgerline.sources import records
from tests import plain_rules as ref

# Everything below is generated test input, not real traffic.
text_values = st.one_of(st.none(), st.text(max_size=6), st.integers(-10**6, 10**6), st.fixed_dictionaries({"id": st.text(max_size=3)}))
number_values = st.one_of(
    st.none(),
    st.integers(-10**9, 10**9),
    st.floats(allow_nan=False, allow_infinity=False, width=32),
    st.sampled_from(["12.5", "-3", "1e3", "abc", "", " 7 ", "NaN", "true"]),
    st.booleans(),
)
item = st.fixed_dictionaries(
    {},
    optional={
        "itemId": text_values,
        "name": text_values,
        "price": number_values,
        "quantity": number_values,
        "colour": text_values,
    },
)
# Text fields take text, integers or objects; a float given for a text field
# is rendered by Spark in its own number form, a known difference left out here.
payload = st.fixed_dictionaries(
    {},
    optional={
        "transactionId": text_values,
        "userId": text_values,
        "location": text_values,
        "type": text_values,
        "amount": st.one_of(number_values, st.fixed_dictionaries({"v": st.integers()})),
        "items": st.one_of(st.none(), st.lists(st.one_of(item, st.none()), max_size=3), st.text(max_size=3)),
        "currency": text_values,
        "Amount": number_values,
    },
)


def _render(obj, how):
    body = json.dumps(obj, ensure_ascii=False, indent=2 if how == "pretty" else None)
    if how == "truncated":
        return body[: max(1, len(body) // 2)]
    if how == "trailing":
        return body + " tail"
    if how == "array":
        return "[" + body + "]"
    return body


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(cases=st.lists(st.tuples(payload, st.sampled_from(["plain", "pretty", "truncated", "trailing", "array"])), min_size=1, max_size=25))
def test_decoder_agrees_with_plain_rules(spark, cases):
    texts = [_render(obj, how) for obj, how in cases]
    rows = [(b"k", t.encode("utf-8"), "transactions", 0, i, None, 0) for i, t in enumerate(texts)]
    decoded = {r["offset"]: r for r in records.decode_records(spark.createDataFrame(rows, RAW_RECORD)).collect()}
    for i, text in enumerate(texts):
        want = ref.decode(text.encode("utf-8"))
        got = decoded[i]
        assert got["valid"] == (want is not None), text
        if want is None:
            continue
        for field in ["transactionId", "userId", "location", "type"]:
            if isinstance(want[field], str) and want[field].startswith("{") and got[field] is not None:
                # An object given for a text field comes back re-serialised;
                # compare it as JSON, since spacing and escape case may differ.
                assert json.loads(got[field]) == json.loads(want[field]), (text, field)
            else:
                assert got[field] == want[field], (text, field)
        assert got["amount"] == want["amount"] or (math.isnan(got["amount"]) and math.isnan(want["amount"])), text
        got_items = None if got["items"] is None else [None if x is None else x.asDict() for x in got["items"]]
        if want["items"] is None:
            assert got_items is None, text
        else:
            assert len(got_items) == len(want["items"]), text
            for g, w in zip(got_items, want["items"]):
                assert (g is None) == (w is None), text
                if g is not None:
                    assert (g["itemId"], g["name"], g["quantity"]) == (w["itemId"], w["name"], w["quantity"]), text
                    assert g["price"] == w["price"] or (math.isnan(g["price"]) and math.isnan(w["price"])), text
