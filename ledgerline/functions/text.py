"""Text built from transaction fields.

Amounts print the way the JVM prints a double: the shortest digits that read
back to the same value with at least one fractional digit (``5000.0``),
scientific form from 10^7 up or below 10^-3 (``1.25E7``), ``NaN`` for NaN.
Spark's own cast of a double to text produces exactly that form, so no UDF is
involved.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Message templates of the spend and summary reshapes.
SPEND_PREFIX = "User spent ₹"
SUMMARY_PREFIX = "Transaction of ₹"
SUMMARY_INFIX = " by user "


def amount_text(amount: Column) -> Column:
    """A double as text in JVM form; a missing value reads ``null``.

    This is Spark's own cast, evaluated inside whole-stage code generation.
    On Java 17 a few doubles with 16 or more significant digits, and
    subnormals, print with more digits than the shortest round-trip form;
    amounts with cents never do.
    """
    return F.coalesce(amount.cast("string"), F.lit("null"))


def spend_message(amount: Column) -> Column:
    """``User spent ₹<amount>``."""
    return F.concat(F.lit(SPEND_PREFIX), amount_text(amount))


def summary_message(amount: Column, user: Column) -> Column:
    """``Transaction of ₹<amount> by user <userId>``; a null user reads ``null``."""
    return F.concat(
        F.lit(SUMMARY_PREFIX),
        amount_text(amount),
        F.lit(SUMMARY_INFIX),
        F.coalesce(user, F.lit("null")),
    )


def equals_ignore_case(text: Column, word: str) -> Column:
    """Case-insensitive equality with the JVM's per-character rule.

    Lower-casing alone misses two letters that the per-character rule treats
    as ``i``: the dotted capital ``İ`` and the dotless small ``ı``. They are
    mapped to ``i`` first; every other character compares by its lower case.
    """
    return F.lower(F.translate(text, "İı", "ii")) == F.lit(word.lower())
