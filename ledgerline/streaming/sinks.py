"""Streaming sinks: append-only outputs and idempotent changelogs of updates.

An append sink is Spark's file sink: its commit log makes each micro-batch
appear exactly once. A changelog sink receives the updates of a stateful
aggregation (update mode) and writes each micro-batch to its own
``batch_id=N`` folder, overwriting it on replay, so a batch re-run after a
failure replaces rather than repeats its rows. Readers take the value of the
highest batch per key: the latest update.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

AVAILABLE_NOW = {"availableNow": True}


def query_name(name: str) -> str:
    """``name`` with a short unique suffix: active queries of a session need distinct names.

    A job's durable identity is its checkpoint folder, not its query name.
    """
    return f"{name}_{uuid.uuid4().hex[:8]}"


def _with_trigger(writer, trigger: dict | None):
    return writer.trigger(**(trigger or AVAILABLE_NOW))


def start_append(
    df: DataFrame,
    path: str,
    checkpoint: str,
    name: str,
    partition_by: list[str] | None = None,
    trigger: dict | None = None,
    fmt: str = "parquet",
) -> StreamingQuery:
    """Append every output row of ``df`` to files under ``path``."""
    writer = df.writeStream.format(fmt).outputMode("append").option("checkpointLocation", checkpoint).queryName(query_name(name))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return _with_trigger(writer, trigger).start(path)


def write_batch(path: str, partition_by: list[str] | None = None) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` body writing each micro-batch to ``path/batch_id=N``.

    A micro-batch replayed after a failure carries the same input and
    replaces only its own ``batch_id=N`` folder, written by the earlier
    attempt of that batch; no other folder is touched.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        writer = batch.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{path}/batch_id={batch_id}")

    return write


def write_batch_once(path: str, partition_by: list[str] | None = None) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` body whose ``path/batch_id=N`` appears whole and never changes.

    The rows are written aside and renamed into place in one step, so a stream
    may read the folder while it is written. A micro-batch replayed after a
    failure finds its folder and leaves it. Needs a file system that renames
    folders atomically, as HDFS does.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        context = batch.sparkSession.sparkContext
        folder = context._jvm.org.apache.hadoop.fs.Path
        place = folder(f"{path}/batch_id={batch_id}")
        files = place.getFileSystem(context._jsc.hadoopConfiguration())
        if files.exists(place):
            return
        aside = f"{path}/_unfinished/{uuid.uuid4().hex}"
        writer = batch.write.partitionBy(*partition_by) if partition_by else batch.write
        writer.parquet(aside)
        if not files.rename(folder(aside), place):
            raise RuntimeError(f"could not move {aside} to {place}")

    return write


def start_changelog(
    df: DataFrame,
    path: str,
    checkpoint: str,
    name: str,
    trigger: dict | None = None,
    body: Callable[[DataFrame, int], None] | None = None,
) -> StreamingQuery:
    """Write every update of a stateful aggregation, one folder per micro-batch."""
    writer = (
        df.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .queryName(query_name(name))
        .foreachBatch(body or write_batch(path))
    )
    return _with_trigger(writer, trigger).start()


def await_completion(query: StreamingQuery) -> None:
    """Wait for a query started with an ``availableNow`` trigger; re-raise its failure."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query {query.name} failed: {err}")


def read_changelog(spark: SparkSession, path: str) -> DataFrame:
    """All updates written by :func:`start_changelog`, with their ``batch_id``."""
    return spark.read.option("basePath", path).parquet(f"{path}/batch_id=*")


def latest_per_key(changelog: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """The value of the highest batch per key; a key has one update per batch."""
    latest = F.max_by(F.struct(*values), F.col("batch_id")).alias("_latest")
    return changelog.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"_latest.{v}").alias(v) for v in values])


def _snapshots(path: str) -> str:
    return f"{path}/_compacted"


def _last_compaction(spark: SparkSession, path: str) -> tuple[int, str] | None:
    """``(upto, folder)`` of the newest marked snapshot, or None."""
    try:
        marks = spark.read.parquet(f"{_snapshots(path)}/marks")
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return None
        raise
    newest = marks.orderBy(F.col("upto").desc()).select("upto", "folder").first()
    return None if newest is None else (int(newest["upto"]), newest["folder"])


def read_latest(spark: SparkSession, path: str, keys: list[str], values: list[str]) -> DataFrame:
    """Latest value per key of a changelog: the newest snapshot plus the batches after it.

    Batch folders at or below the snapshot are pruned by their ``batch_id``
    and never read.
    """
    mark = _last_compaction(spark, path)
    changelog = read_changelog(spark, path)
    if mark is None:
        return latest_per_key(changelog, keys, values)
    upto, folder = mark
    snapshot = spark.read.parquet(f"{_snapshots(path)}/{folder}").withColumn("batch_id", F.lit(upto))
    newer = changelog.where(F.col("batch_id") > F.lit(upto)).select(*keys, *values, "batch_id")
    return latest_per_key(snapshot.select(*keys, *values, "batch_id").unionByName(newer), keys, values)


def compact_changelog(spark: SparkSession, path: str, keys: list[str], values: list[str]) -> int | None:
    """Fold the changelog into a snapshot of the latest value per key; returns its batch.

    The snapshot is written to a new, uniquely named folder, then marked; a
    reader that sees the mark finds the snapshot complete. Nothing is
    replaced or deleted; an unmarked folder left by a failed compaction is
    simply never read.
    """
    changelog = read_changelog(spark, path)
    upto = changelog.agg(F.max("batch_id")).first()[0]
    if upto is None:
        return None
    previous = _last_compaction(spark, path)
    if previous is not None and previous[0] >= upto:
        return previous[0]
    folder = f"upto={upto}-{uuid.uuid4().hex[:8]}"
    read_latest(spark, path, keys, values).write.parquet(f"{_snapshots(path)}/{folder}")
    mark = spark.createDataFrame([(int(upto), folder)], "upto bigint, folder string")
    mark.write.mode("append").parquet(f"{_snapshots(path)}/marks")
    return int(upto)
