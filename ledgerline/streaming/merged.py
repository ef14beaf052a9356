"""A table of transactions that holds each one once, however often it was delivered.

A topic delivers at least once, so a transaction may arrive again, in a later
run too, and deliveries of one id may differ. The earliest by record time, then
partition, then offset is the one that counts. Taking the earliest of a set
does not depend on the order or the grouping in which it is seen, so each
micro-batch is reduced by itself and the reductions are merged in turn: the
table is the same for any reading order, any number of runs and any rereading.

Under one folder lie ``changes`` (each micro-batch, reduced), ``quarantine``
(records that could not be decoded, with their raw bytes), the stream's
``checkpoint`` and ``table``, one whole version per published state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline.schema import TRANSACTION_COLUMNS
from ledgerline.sources import records
from ledgerline.streaming.sinks import AVAILABLE_NOW, query_name, write_batch_once

POSITION = ["ts", "partition", "offset"]
COLUMNS = [*POSITION, *(c for c in TRANSACTION_COLUMNS if c not in ("key", *POSITION))]


def first_deliveries(transactions: DataFrame, columns: list[str] = COLUMNS) -> DataFrame:
    """The earliest delivery of each ``transactionId``, compared exactly; ``columns`` begin with the position.

    Rows without an id cannot be matched to others: each position gives one row.
    One shuffle; deliveries are reduced before it, so an id repeated without end
    sends one row per task.
    """
    alone = F.col("transactionId").isNull()
    keys = [F.col("transactionId").alias("_id"), F.when(alone, F.col("partition")).alias("_p"), F.when(alone, F.col("offset")).alias("_o")]
    first = transactions.groupBy(*keys).agg(F.min(F.struct(*columns)).alias("_first"))
    return first.select("_first.*")


def keep_first_job(decoded: DataFrame, table_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Take the decoded stream's new records into the changes and the quarantine."""
    write_changes = write_batch_once(f"{table_dir}/changes")
    write_quarantine = write_batch_once(f"{table_dir}/quarantine")
    # A valid record's raw bytes are not used again, so they are not held in memory with its fields.
    decoded = decoded.withColumns({c: F.when(~F.col(records.VALID), F.col(c)) for c in ("raw_key", "raw_value")})

    def body(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            write_changes(first_deliveries(records.valid_transactions(batch)), batch_id)
            write_quarantine(records.quarantined(batch), batch_id)
        finally:
            batch.unpersist()

    writer = decoded.writeStream.option("checkpointLocation", f"{table_dir}/checkpoint").queryName(query_name("keep_first"))
    return writer.foreachBatch(body).trigger(**(trigger or AVAILABLE_NOW)).start()


def newest_batch(spark: SparkSession, folder: str) -> int:
    """The highest ``batch_id`` that has a folder there, -1 if none has."""
    context = spark.sparkContext
    place = context._jvm.org.apache.hadoop.fs.Path(f"{folder}/batch_id=*")
    found = place.getFileSystem(context._jsc.hadoopConfiguration()).globStatus(place)
    return max((int(status.getPath().getName().split("=")[1]) for status in found or []), default=-1)


def publish_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """Merge the changes since the last published version into a new one; returns it.

    Without new changes the last version stands. Readers of an older version
    are not disturbed, since no version is ever altered.
    """
    changes, table = f"{table_dir}/changes", f"{table_dir}/table"
    upto, published = newest_batch(spark, changes), newest_batch(spark, table)
    if upto > published:
        new = spark.read.parquet(changes).where(F.col("batch_id") > published).select(*COLUMNS)
        if published >= 0:
            new = new.unionByName(read_table(spark, table_dir))
        if upto > 0:  # the very first micro-batch has nothing to merge with, and is reduced already
            new = first_deliveries(new)
        write_batch_once(table)(new, upto)
    return read_table(spark, table_dir)


def read_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The last published version."""
    table = f"{table_dir}/table"
    return spark.read.parquet(f"{table}/batch_id={newest_batch(spark, table)}")
