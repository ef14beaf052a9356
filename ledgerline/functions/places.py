"""Spellings of one place as one text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every Unicode white space character.
WHITE_SPACE = "[\\t-\\r \\u0085\\u00a0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]+"


def folded(location: Column) -> Column:
    """Lower case, without full stops, with single spaces: ``' U.S.A. '`` and ``'usa'`` are one place."""
    bare = F.regexp_replace(F.lower(location), r"\.", "")
    return F.trim(F.regexp_replace(bare, WHITE_SPACE, " "))
