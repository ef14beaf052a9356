"""Plain-Python statements of the payload rules and amount text, for tests.

These run on the driver over collected test tables only; they are the
brute-force side of the comparison, not part of the library.
"""

from __future__ import annotations

import json
import math
import re
from decimal import Decimal

PAYLOAD_FIELDS = ["transactionId", "userId", "amount", "location", "type", "items"]
ITEM_FIELDS = ["itemId", "name", "price", "quantity"]
_NUMBER_TEXT = re.compile(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$")


class Invalid(Exception):
    pass


def _reject_constant(name):
    raise Invalid(f"non-numeric number {name}")


def _text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return v
    if isinstance(v, (int, float)):
        return json.dumps(v)
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def _number(v):
    if v is None:
        return 0.0
    if isinstance(v, bool) or isinstance(v, (dict, list)):
        raise Invalid("not a number")
    if isinstance(v, (int, float)):
        return float(v)
    if not v.strip():
        return 0.0
    if v.strip() in ("NaN",):
        return float("nan")
    if not _NUMBER_TEXT.match(v):
        raise Invalid(f"bad number text {v!r}")
    return float(v)


def decode(value: bytes | None):
    """The six fields of a valid payload, or None when it is invalid."""
    if value is None:
        return None
    text = value.decode("utf-8", errors="replace").lstrip(" \t\r\n")
    try:
        obj, _ = json.JSONDecoder(parse_constant=_reject_constant).raw_decode(text)
        if not isinstance(obj, dict) or set(obj) - set(PAYLOAD_FIELDS):
            return None
        items = obj.get("items")
        if items is not None:
            if not isinstance(items, list):
                return None
            decoded = []
            for it in items:
                if it is None:
                    decoded.append(None)
                    continue
                if not isinstance(it, dict) or set(it) - set(ITEM_FIELDS):
                    return None
                qty = _number(it.get("quantity"))
                if math.isnan(qty) or abs(qty) >= 2**31:
                    return None
                decoded.append(
                    {
                        "itemId": _text(it.get("itemId")),
                        "name": _text(it.get("name")),
                        "price": _number(it.get("price")),
                        "quantity": int(qty),
                    }
                )
            items = decoded
        return {
            "transactionId": _text(obj.get("transactionId")),
            "userId": _text(obj.get("userId")),
            "amount": _number(obj.get("amount")),
            "location": _text(obj.get("location")),
            "type": _text(obj.get("type")),
            "items": items,
        }
    except (Invalid, ValueError):
        return None


def java_double_text(d: float) -> str:
    """Shortest round-trip digits, JVM layout: 5000.0, 1.25E7, 1.0E-4, NaN."""
    if math.isnan(d):
        return "NaN"
    if math.isinf(d):
        return "Infinity" if d > 0 else "-Infinity"
    if d == 0:
        return "-0.0" if math.copysign(1.0, d) < 0 else "0.0"
    sign, digits, exp = Decimal(repr(d)).as_tuple()
    digits = "".join(map(str, digits)).rstrip("0") or "0"
    exp10 = len("".join(map(str, Decimal(repr(d)).as_tuple()[1]))) - 1 + exp
    prefix = "-" if sign else ""
    if 1e-3 <= abs(d) < 1e7:
        plain = format(abs(Decimal(repr(d))), "f")
        if "." not in plain:
            plain += ".0"
        whole, frac = plain.split(".")
        frac = frac.rstrip("0") or "0"
        return f"{prefix}{whole}.{frac}"
    return f"{prefix}{digits[0]}.{digits[1:] or '0'}E{exp10}"
