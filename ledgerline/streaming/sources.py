"""Streaming sources with fixed schemas.

Stored tables are streamed as files: new files dropped into the folder are
picked up by later micro-batches. A Kafka topic is read with Spark's Kafka
source into the same raw-record shape that :mod:`ledgerline.sources.records`
decodes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.schema import RAW_RECORD, TABLE_SCHEMAS
from ledgerline.sources.records import decode_transactions


def table_stream(
    spark: SparkSession, base_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream table ``name``, a file or a folder of part files ``<name>.parquet`` under ``base_dir``.

    The schema is the table's declared one, never inferred.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # A streaming source takes only folders by their plain path; a pattern matches a single file too.
    return reader.parquet(f"{base_dir.rstrip('/')}/{name}.parque[t]")


def folder_stream(spark: SparkSession, folder: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream every Parquet file of ``folder`` with the given schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str, **options: str) -> DataFrame:
    """Raw records of a Kafka topic: ``key, value, topic, partition, offset, timestamp, timestampType``.

    Needs Spark's Kafka connector on the classpath.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
    )
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load().select(*[f.name for f in RAW_RECORD.fields])


def transaction_topic_stream(
    spark: SparkSession, bootstrap_servers: str, topic: str = "transactions", on_invalid: str = "drop", **options: str
) -> DataFrame:
    """The input topic as typed transactions: Kafka records decoded by the payload rules.

    ``on_invalid="fail"`` stops the stream at the first invalid payload; to
    keep invalid records aside instead, run ``jobs.decode_job`` on
    :func:`kafka_stream`.
    """
    return decode_transactions(kafka_stream(spark, bootstrap_servers, topic, **options), on_invalid=on_invalid)


def spread_stream(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Round-robin each micro-batch over ``partitions`` tasks (default: the default parallelism).

    For CPU-heavy decoding of a source with fewer partitions than cores, such
    as a topic with few partitions or one large file. It costs one shuffle of
    the raw records per micro-batch, so skip it when the source already has
    enough partitions.
    """
    return df.repartition(partitions or df.sparkSession.sparkContext.defaultParallelism)
