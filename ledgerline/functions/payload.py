"""JSON payload codec for transactions, as staged DataFrame projections.

Decoding follows the rules of a strict object mapper bound to the fixed
transaction record:

* the payload's first JSON value must be an object; text after it is ignored;
* field names must be exactly ``transactionId, userId, amount, location, type,
  items`` and, inside each item, ``itemId, name, price, quantity``;
* a missing, null, empty or blank ``amount``, ``price`` or ``quantity`` reads as
  0, numeric text such as ``"12.5"`` reads as the number, and ``quantity`` drops
  its fraction (1.9 gives 1);
* text fields given as numbers take their text, given as objects their JSON;
* anything else (other non-numeric number text, unknown fields, malformed JSON, a
  top-level array, literal ``null``, an empty or missing payload) is invalid.

Every leaf is first parsed as text, so numbers, strings and nested values all
survive parsing and each rule becomes a plain SQL expression; no Python
touches a row.

The decode runs in stages, each a separate column: the payload is parsed
once, its items once, then every rule and field reads those parsed columns.
Catalyst inlines a struct-building producer into each field access, so
building the result as one nested expression would parse the payload again
for every field; separate columns holding the parse are never inlined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.schema import ITEM_FIELDS, PAYLOAD_FIELDS

_CORRUPT = "_corrupt"

# Top level with every leaf as text and each item as its fields' names and texts.
_RAW_PAYLOAD = T.StructType(
    [T.StructField(n, T.StringType()) for n in PAYLOAD_FIELDS if n != "items"]
    + [
        T.StructField("items", T.ArrayType(T.MapType(T.StringType(), T.StringType()))),
        T.StructField(_CORRUPT, T.StringType()),
    ]
)
STRICT_JSON = {"allowSingleQuotes": "false"}
_PARSE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT, **STRICT_JSON}
# Number text; a plain cast would also take forms such as "12.5d" or "0x1p3".
_NUMBER_TEXT = r"^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|[+-]?Infinity)\s*$"
_BLANK_TEXT = r"^\s*$"


def _only_known(keys: Column, names: list[str]) -> Column:
    allowed = F.array(*[F.lit(n) for n in names])
    return F.forall(keys, lambda k: F.array_contains(allowed, k))


def _number(text: Column) -> tuple[Column, Column]:
    """(value, ok) of a numeric leaf: null and blank text read 0.0, other text must parse."""
    parsed = F.when(text.rlike(_NUMBER_TEXT), text.try_cast("double"))
    absent = text.isNull() | text.rlike(_BLANK_TEXT)
    return F.when(absent, F.lit(0.0)).otherwise(parsed), absent | parsed.isNotNull()


def parse_top(text: Column) -> tuple[Column, Column]:
    """Stage 1: ``(keys, raw)`` — the top-level field names and the all-text parse."""
    return F.json_object_keys(text), F.from_json(text, _RAW_PAYLOAD, _PARSE_OPTIONS)


def parse_items(raw_items: Column) -> Column:
    """Stage 2: each item's field names and texts; of a repeated field the last counts."""
    def item(e: Column) -> Column:
        keys, values = F.reverse(F.map_keys(e)), F.reverse(F.map_values(e))
        raw = F.struct(*[F.get(values, (F.array_position(keys, n) - 1).cast("int")).alias(n) for n in ITEM_FIELDS])
        return F.struct(e.isNull().alias("absent"), keys.alias("keys"), raw.alias("raw"))

    return F.transform(raw_items, item)


def _item_ok(p: Column) -> Column:
    _, price_ok = _number(p["raw"]["price"])
    qty, qty_ok = _number(p["raw"]["quantity"])
    return p["absent"] | (
        p["keys"].isNotNull()
        & _only_known(p["keys"], ITEM_FIELDS)
        & price_ok
        & qty_ok
        & qty.try_cast("int").isNotNull()
    )


def _item(p: Column) -> Column:
    price, _ = _number(p["raw"]["price"])
    qty, _ = _number(p["raw"]["quantity"])
    return F.when(
        ~p["absent"],
        F.struct(
            p["raw"]["itemId"].alias("itemId"),
            p["raw"]["name"].alias("name"),
            price.alias("price"),
            qty.try_cast("int").alias("quantity"),
        ),
    )


def validity(text: Column, keys: Column, raw: Column, items: Column) -> Column:
    """Stage 3: whether the payload passes every rule, from the parsed columns."""
    _, amount_ok = _number(raw["amount"])
    items_ok = F.coalesce(F.forall(items, _item_ok), F.lit(True))
    valid = (
        text.isNotNull()
        & keys.isNotNull()
        & raw.isNotNull()
        & raw[_CORRUPT].isNull()
        & _only_known(keys, PAYLOAD_FIELDS)
        & amount_ok
        & items_ok
    )
    return F.coalesce(valid, F.lit(False))


def fault_kind(text: Column, keys: Column, raw: Column, items: Column) -> Column:
    """Why a payload is invalid, as a short label; null for a valid one.

    Labels, in the order they are tested: ``empty``, ``array``, ``null``,
    ``malformed``, ``unknown field``, ``bad amount``, ``bad item``.
    """
    trimmed = F.trim(text)
    _, amount_ok = _number(raw["amount"])
    items_ok = F.coalesce(F.forall(items, _item_ok), F.lit(True))
    return (
        F.when(text.isNull() | (trimmed == ""), F.lit("empty"))
        .when(trimmed.startswith("["), F.lit("array"))
        .when(trimmed == "null", F.lit("null"))
        .when(keys.isNull() | raw.isNull() | raw[_CORRUPT].isNotNull(), F.lit("malformed"))
        .when(~_only_known(keys, PAYLOAD_FIELDS), F.lit("unknown field"))
        .when(~amount_ok, F.lit("bad amount"))
        .when(~items_ok, F.lit("bad item"))
    )


def typed_fields(raw: Column, items: Column, valid: Column) -> list[Column]:
    """Stage 4: the six typed fields, null unless ``valid``."""
    amount, _ = _number(raw["amount"])
    values = {
        "transactionId": raw["transactionId"],
        "userId": raw["userId"],
        "amount": amount,
        "location": raw["location"],
        "type": raw["type"],
        "items": F.transform(items, _item),
    }
    return [F.when(valid, values[n]).alias(n) for n in PAYLOAD_FIELDS]


def decode_text_column(df: DataFrame, text: str, valid_col: str = "valid", fault_col: str | None = None) -> DataFrame:
    """Add ``valid`` and the six typed fields decoded from the JSON text column ``text``.

    With ``fault_col``, also add the reason an invalid payload was rejected.
    """
    keys, raw = parse_top(F.col(text))
    staged = df.withColumn("_pl_keys", keys).withColumn("_pl_raw", raw)
    staged = staged.withColumn("_pl_items", parse_items(F.col("_pl_raw.items")))
    staged = staged.withColumn(
        valid_col, validity(F.col(text), F.col("_pl_keys"), F.col("_pl_raw"), F.col("_pl_items"))
    )
    fields = typed_fields(F.col("_pl_raw"), F.col("_pl_items"), F.col(valid_col))
    if fault_col:
        fault = fault_kind(F.col(text), F.col("_pl_keys"), F.col("_pl_raw"), F.col("_pl_items"))
        fields.append(F.when(~F.col(valid_col), fault).alias(fault_col))
    return staged.select("*", *fields).drop("_pl_keys", "_pl_raw", "_pl_items")


def decode_text_array(df: DataFrame, texts: str, out: str) -> DataFrame:
    """Add ``out``: for each JSON text of array column ``texts``, ``struct<valid, six fields>``."""
    parsed = df.withColumn(
        "_pl_parsed",
        F.transform(F.col(texts), lambda e: F.struct(
            e.alias("text"), F.json_object_keys(e).alias("keys"), F.from_json(e, _RAW_PAYLOAD, _PARSE_OPTIONS).alias("raw")
        )),
    )
    parsed = parsed.withColumn(
        "_pl_parsed",
        F.transform(F.col("_pl_parsed"), lambda p: F.struct(
            p["text"].alias("text"), p["keys"].alias("keys"), p["raw"].alias("raw"), parse_items(p["raw"]["items"]).alias("items")
        )),
    )
    parsed = parsed.withColumn(
        "_pl_parsed",
        F.transform(F.col("_pl_parsed"), lambda p: F.struct(
            p["raw"].alias("raw"), p["items"].alias("items"),
            validity(p["text"], p["keys"], p["raw"], p["items"]).alias("valid"),
        )),
    )
    decoded = F.transform(
        F.col("_pl_parsed"),
        lambda p: F.struct(p["valid"].alias("valid"), *typed_fields(p["raw"], p["items"], p["valid"])),
    )
    return parsed.withColumn(out, decoded).drop("_pl_parsed")


def encode_payload(df_columns: dict[str, Column] | None = None) -> Column:
    """Compact JSON of the six payload fields, nulls written as ``null``.

    Fields keep the record order; strings are escaped with non-ASCII text
    kept; NaN is written as the string ``"NaN"``.
    """
    cols = df_columns or {n: F.col(n) for n in PAYLOAD_FIELDS}
    return F.to_json(
        F.struct(*[cols[n].alias(n) for n in PAYLOAD_FIELDS]),
        {"ignoreNullFields": "false"},
    )


def strip_bom(text: Column) -> Column:
    """Drop one leading byte-order mark."""
    return F.regexp_replace(text, "^﻿", "")
