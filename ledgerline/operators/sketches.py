"""Approximate distinct counts and quantiles with bounded memory per group.

Both aggregates merge fixed-size sketches, so a partial aggregate per task is
combined after the shuffle and no group's rows are ever held together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# log2 of the HLL register count: relative standard error about 1.04 / 2^(14/2) = 0.8%.
HLL_LG_K = 14
# Quantile sketch accuracy: rank error at most 1 / accuracy of the group size.
QUANTILE_ACCURACY = 10000
QUANTILES = (0.5, 0.9, 0.99)


def approx_distinct_by(df: DataFrame, group: str, item: str, out: str, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct non-null ``item`` values per non-null ``group``.

    The HLL sketch keeps exact coupon lists while a group is small, so small
    counts come out exact; large ones are within a few standard errors. Sketches
    skip empty text, so every value is counted with a sign in front.
    """
    return (
        df.where(F.col(group).isNotNull())
        .groupBy(group)
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), item), lg_k)).alias(out))
    )


def approx_quantiles_by(
    df: DataFrame,
    group: str,
    value: str,
    quantiles: tuple[float, ...] = QUANTILES,
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """Approximate quantiles of non-NaN ``value`` per non-null ``group``.

    Output columns are ``p50``, ``p90``, ``p99`` (named from ``quantiles``).
    """
    sketch = F.percentile_approx(F.col(value), list(quantiles), accuracy).alias("_q")
    names = [f"p{round(q * 100):d}" for q in quantiles]
    return (
        df.where(F.col(group).isNotNull() & ~F.isnan(value))
        .groupBy(group)
        .agg(sketch)
        .select(group, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
    )
