"""Reading the stored tables with their fixed schemas.

Each table is a Parquet file or folder named ``<name>.parquet`` under a base
folder. Schemas are given, never inferred, and only the columns a query uses
are read: Catalyst prunes the scan to them and pushes filters into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.schema import TABLE_SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir`` with its declared schema."""
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))


def txn_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed transactions as consumed from the input topic."""
    return read_table(spark, base_dir, "txn_log")


def txn_wire(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw records of the input topic: binary key and JSON value."""
    return read_table(spark, base_dir, "txn_wire")


def upload_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Uploaded files, one row per file with its whole text."""
    return read_table(spark, base_dir, "upload_files")


def count_changelog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw records of the window-count output topic."""
    return read_table(spark, base_dir, "count_changelog")


def count_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "count_requests")


def chargebacks(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "chargebacks")
