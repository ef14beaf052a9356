"""Running (prefix) aggregates that stay balanced when one key is huge.

A running count, total or maximum per key in a fixed order is, in SQL, a
window ``OVER (PARTITION BY key ORDER BY ...)``. Spark evaluates such a window
with every row of a key in one task, so a key holding a third of the table
(one hot user, one topic partition, one transaction type) would put a third of
the table through one core. Here only ordinary keys are evaluated that way:

1. A count per key, combined before its shuffle, names the hot keys.
2. A hot key's rows are cut into fixed slots of the first order column: a
   minute of time, or a range of offsets. One shuffle on ``(key, slot)`` brings
   each slot together, where a window gives the running value inside it.
3. The totals of a hot key's slots, one row each, are summed in order; the sum
   of the earlier slots is what a slot starts from. They join on ``(key, slot)``,
   as the rows already lie, so the full input is shuffled once.

Nothing is written and no job runs until the result is used. Rows of one key
with the same first order value stay together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

HOT_ROWS = 250_000  # a key with more rows is cut into slots
MOST_HOT_KEYS = 10_000  # the largest ones, so that their table can be broadcast
SLOT_MICROS = 60_000_000  # width of a slot of time
SLOT_NUMBERS = 250_000  # width of a slot of offsets or other whole numbers

_SLOT, _HOT, _LOCAL, _CARRY = "_rk_slot", "_rk_hot", "_rk_local", "_rk_carry"
_MEASURES = {"count": F.count, "sum": F.sum, "max": F.max, "xor": F.bit_xor}


def _measure(kind: str, value: str | None) -> Column:
    return _MEASURES[kind](F.lit(1) if kind == "count" else value)


def _slot(df: DataFrame, column: str, width: int | None) -> Column:
    if isinstance(df.schema[column].dataType, (T.TimestampType, T.TimestampNTZType)):
        return F.floor(F.unix_micros(F.col(column).cast("timestamp")) / F.lit(width or SLOT_MICROS))
    return F.floor(F.col(column) / F.lit(width or SLOT_NUMBERS))


def running_aggregates(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    measures: dict[str, tuple[str, str | None]],
    earlier: bool = False,
    hot_rows: int = HOT_ROWS,
    slot_width: int | None = None,
) -> DataFrame:
    """Add a column for each of ``measures``: the running ``(kind, value)`` per ``keys`` in ``order``.

    The frame runs from the key's first row up to and including the current
    row, or only up to the row before it if ``earlier``. Rows that tie on
    ``order`` (copies) take consecutive values in any order. A kind is
    ``count`` (without a value), ``sum``, ``max`` or ``xor``; a maximum of structs
    finds the latest row. All but the count of no rows are null. Keys must not
    be null, and the first ``order`` column is a time or a whole number.
    ``slot_width`` is in microseconds or in that number's units. Batch only.
    """
    for kind, value in measures.values():
        if kind not in _MEASURES:
            raise ValueError(f"kind must be one of {[*_MEASURES]}, got {kind!r}")
        if kind != "count" and value is None:
            raise ValueError(f"kind {kind!r} needs a value column")

    hot = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(_HOT)).where(F.col(_HOT) > hot_rows)
    hot = hot.orderBy(F.desc(_HOT)).limit(MOST_HOT_KEYS)
    slot = F.when(F.col(_HOT).isNotNull(), _slot(df, order[0], slot_width)).otherwise(F.lit(0))
    slotted = df.join(F.broadcast(hot), keys, "left").withColumn(_SLOT, slot)

    frame = Window.partitionBy(*keys, _SLOT).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1 if earlier else Window.currentRow)
    local = slotted.withColumns({_LOCAL + out: _measure(*measure).over(frame) for out, measure in measures.items()})

    totals = df.join(F.broadcast(hot), keys).withColumn(_SLOT, slot).groupBy(*keys, _SLOT).agg(
        *(_measure(*measure).alias(_CARRY + out) for out, measure in measures.items()))
    before = Window.partitionBy(*keys).orderBy(_SLOT).rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.withColumns({
        _CARRY + out: _measure("sum" if kind == "count" else kind, _CARRY + out).over(before) for out, (kind, _) in measures.items()})

    def total(out: str, kind: str) -> Column:
        here, carried = F.col(_LOCAL + out), F.col(_CARRY + out)
        if kind == "max":
            return F.greatest(here, carried)
        return F.coalesce(here.bitwiseXOR(carried) if kind == "xor" else here + carried, here, carried)

    joined = local.join(carry, [*keys, _SLOT], "left")
    return joined.select(*df.columns, *(total(out, kind).alias(out) for out, (kind, _) in measures.items()))


def running_aggregate(
    df: DataFrame, keys: list[str], order: list[str], kind: str = "count", value: str | None = None, out: str = "running",
    earlier: bool = False, **slots: int,
) -> DataFrame:
    """Add column ``out``, one running value as :func:`running_aggregates` describes it."""
    return running_aggregates(df, keys, order, {out: (kind, value)}, earlier, **slots)


def with_previous(
    df: DataFrame, keys: list[str], order: list[str], values: list[str], out: str = "previous", **slots: int
) -> DataFrame:
    """Add ``out``: a struct of ``order`` and ``values`` of the row before this one, null for a key's first."""
    row = "_rk_row"
    fields = F.struct(*dict.fromkeys([*order, *values]))
    return running_aggregate(df.withColumn(row, fields), keys, order, "max", row, out, earlier=True, **slots).drop(row)
