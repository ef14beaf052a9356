"""Publishing transactions to the input topic, routing branches, and uploads.

Without a broker, a topic is a folder of ``key, value`` records; the same
frames go to Kafka with ``write.format("kafka")`` where the connector exists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.partitioning import spread
from ledgerline.session import new_work_dir
from ledgerline.sources import records, uploads
from ledgerline.sources.tables import txn_log, txn_wire, upload_files
from ledgerline.streaming.jobs import routed_records


def publish(df: DataFrame, out_dir: str, key: str = "transactionId", fmt: str = "parquet", options: dict | None = None) -> int:
    """Append ``df``'s transactions to the topic at ``out_dir`` keyed by ``key``.

    Returns the number of records written, counted while writing and known
    only once the write has succeeded. Null keys are written as null keys.
    """
    if key not in ("transactionId", "userId"):
        raise ValueError(f"key must be transactionId or userId, got {key!r}")
    observation = Observation("published")
    out = records.encode_transactions(df.withColumn("key", F.col(key))).observe(
        observation, F.count(F.lit(1)).alias("published")
    )
    writer = out.write.mode("append").format(fmt)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    if fmt == "kafka":
        writer.save()
    else:
        writer.save(out_dir)
    return int(observation.get["published"])


def publish_transactions(spark: SparkSession, base_dir: str, key: str = "transactionId") -> DataFrame:
    """Publish every transaction of the log; returns one row with the count written."""
    work = new_work_dir(spark, "publish_transactions")
    published = publish(txn_log(spark, base_dir), f"{work}/transactions", key=key)
    return spark.createDataFrame([(published,)], "published bigint")


def sink_routed_by_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Debit and credit branches written in one job to their two topics, read back."""
    work = new_work_dir(spark, "sink_routed_by_type")
    routed_records(txn_log(spark, base_dir)).write.partitionBy("topic").parquet(f"{work}/topics")
    return spark.read.parquet(f"{work}/topics").select("topic", "key", "value")


def file_publish_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the accepted upload files' transactions; returns the published records."""
    work = new_work_dir(spark, "file_publish_job")
    published, _report = uploads.publish_upload_files(spark, spread(upload_files(spark, base_dir)), work)
    return published.select("path", "position", "key", "value")


def decode_with_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decode the raw topic; invalid records go to the quarantine instead of failing.

    One write stores both, split by the ``valid`` flag, so payloads are parsed
    once; the typed rows are read back from the valid side.
    """
    work = new_work_dir(spark, "decode_with_quarantine")
    records.decode_records(spread(txn_wire(spark, base_dir))).write.partitionBy(records.VALID).parquet(f"{work}/decoded")
    transactions, _quarantine = records.read_decoded(spark, f"{work}/decoded")
    return transactions
