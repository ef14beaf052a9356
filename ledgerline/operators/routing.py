"""Debit/credit routing.

Predicates are tried in order and the first match wins; a row that matches
none is dropped. Matching ignores letter case but nothing else: padded text,
look-alike letters and other types do not match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.text import equals_ignore_case

# Branch names in the order they are tested, with their output topics.
BRANCHES = ["debit", "credit"]
BRANCH_TOPICS = {"debit": "debit_transactions", "credit": "credit_transactions"}


def branch_label(type_col: str = "type") -> Column:
    """The first branch whose name equals the type ignoring case, else null."""
    expr = None
    for name in BRANCHES:
        cond = equals_ignore_case(F.col(type_col), name)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def branch_by_type(df: DataFrame) -> DataFrame:
    """The input rows that match a branch, unchanged, plus a ``branch`` column."""
    return df.withColumn("branch", branch_label()).where(F.col("branch").isNotNull())


def branch_topic(branch: Column) -> Column:
    """Output topic of a branch."""
    expr = None
    for name, topic in BRANCH_TOPICS.items():
        cond = branch == F.lit(name)
        expr = F.when(cond, F.lit(topic)) if expr is None else expr.when(cond, F.lit(topic))
    return expr
