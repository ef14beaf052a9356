"""Reading the state a streaming aggregation keeps, from outside the stream.

A running aggregation keeps its per-key values in the state store under its
checkpoint. Readers scan the last committed version of that state across all
partitions with Spark's ``statestore`` source; the point lookup of one key is
that scan plus a filter. A checkpoint without committed state is reported as
not initialised rather than as an empty answer.
"""

from __future__ import annotations

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


# What Spark reports when nothing has been committed under a checkpoint.
_NO_STATE = ("STDS_COMMITTED_BATCH_UNAVAILABLE", "STDS_OFFSET_LOG_UNAVAILABLE", "STDS_NO_PARTITION_DISCOVERED_IN_STATE_STORE")


class StateNotInitialised(RuntimeError):
    """The named state has no committed version yet."""


def read_state(spark: SparkSession, checkpoint: str, name: str = "state") -> DataFrame:
    """The raw ``key, value, partition_id`` rows of the state under ``checkpoint``."""
    try:
        state = spark.read.format("statestore").load(checkpoint)
        state.schema  # resolves the state's metadata now
    except PySparkException as err:
        if err.getCondition() not in _NO_STATE:
            raise
        raise StateNotInitialised(f"state {name!r} is not initialised at {checkpoint}: {err}") from err
    return state


def read_count_state(spark: SparkSession, checkpoint: str, key: str = "userId", name: str = "state") -> DataFrame:
    """Current count per key of a ``groupBy(key).count()`` stream: ``key, txn_count``."""
    return read_state(spark, checkpoint, name).select(
        F.col(f"key.{key}").alias(key), F.col("value.count").alias("txn_count")
    )


def lookup_count(state: DataFrame, value: str, key: str = "userId") -> DataFrame:
    """One row for ``value`` if it has a count, else none; matching is exact."""
    return state.where(F.col(key) == F.lit(value))
