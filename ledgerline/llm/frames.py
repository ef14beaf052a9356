"""Small helpers for operators that pass whole rows through Python tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerline.session import new_work_dir


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added while the frame has such a column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def map_rows(
    df: DataFrame,
    function: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    added: dict[str, T.DataType],
    keep: list[str] | None = None,
) -> DataFrame:
    """Run ``function`` over the rows as Arrow batches.

    The result has the columns ``keep`` (all by default) followed by ``added``.
    """
    fields = [df.schema[c] for c in (df.columns if keep is None else keep)]
    return df.mapInArrow(function, T.StructType(fields + [T.StructField(c, kind) for c, kind in added.items()]))


def with_columns(batch: pa.RecordBatch, keep: list[str], added: dict[str, pa.Array]) -> pa.RecordBatch:
    """The columns ``keep`` of a batch with new ones behind them."""
    kept = [batch.column(batch.schema.get_field_index(c)) for c in keep]
    return pa.RecordBatch.from_arrays([*kept, *added.values()], names=[*keep, *added])


#: Spark's setting that removes a query's shuffle files as soon as the query ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    """Write a frame to the shared folder and read it back.

    Cuts the lineage: what is read later survives the loss of any executor. No
    later query needs the shuffle files behind it, so they go at once, and a job
    of many steps takes the disk space of its largest step.
    """
    path = new_work_dir(spark, job)
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)
