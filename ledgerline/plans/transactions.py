"""Batch jobs over the typed transaction log (``txn_log``).

Each job takes a session and the folder holding the tables and returns a
DataFrame; nothing runs until the caller acts on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import aggregates, filters, quality, reshape, routing, sketches
from ledgerline.sources import records
from ledgerline.sources.tables import txn_log


def filter_high_amount(spark: SparkSession, base_dir: str, threshold: float = filters.HIGH_AMOUNT) -> DataFrame:
    """High-value alert: transactions strictly above the threshold."""
    return filters.filter_high_amount(txn_log(spark, base_dir), threshold)


def filter_not_low_amount(spark: SparkSession, base_dir: str, threshold: float = filters.HIGH_AMOUNT) -> DataFrame:
    """Transactions not below the threshold (the threshold itself and NaN kept)."""
    return filters.filter_not_low_amount(txn_log(spark, base_dir), threshold)


def map_user_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every transaction re-keyed by user with a spend message."""
    return reshape.map_user_spend(txn_log(spark, base_dir))


def map_values_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every transaction with its key and a one-line summary."""
    return reshape.map_values_summary(txn_log(spark, base_dir))


def flat_map_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Item rows keyed by transaction id."""
    return reshape.flat_map_items(txn_log(spark, base_dir))


def flat_map_values_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Item rows keeping the record key."""
    return reshape.flat_map_values_items(txn_log(spark, base_dir))


def branch_by_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Debit and credit transactions labelled with their branch."""
    return routing.branch_by_type(txn_log(spark, base_dir))


def count_by_location(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transactions per non-null location, exact text; every row counts."""
    return aggregates.count_by_location(txn_log(spark, base_dir))


def count_by_user(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transactions per non-null user, exact text; every row counts."""
    return aggregates.count_by_user(txn_log(spark, base_dir))


def total_by_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sum of amounts per exact type from 0.0; NaN makes a total NaN."""
    return aggregates.total_by_type(txn_log(spark, base_dir))


def total_by_branch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row count and amount total per debit/credit branch, type matched ignoring case."""
    return aggregates.total_by_branch(txn_log(spark, base_dir))


def high_value_count_by_user(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user: how many transactions exceeded 10000 and their total."""
    return aggregates.high_value_count_by_user(txn_log(spark, base_dir))


def high_value_count_by_location(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per location: how many transactions exceeded 10000."""
    return aggregates.high_value_count_by_location(txn_log(spark, base_dir))


def item_sales_by_item(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per item id: item rows, units and revenue over all transactions."""
    return quality.item_sales(txn_log(spark, base_dir))


def duplicate_delivery_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transactions delivered at two or more positions, with delivery and row counts."""
    return quality.duplicate_deliveries(txn_log(spark, base_dir))


def amount_item_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Positions whose amount is NaN or differs from the items' total by more than 0.005."""
    return quality.amount_item_mismatch(txn_log(spark, base_dir))


def approx_distinct_users_by_location(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct users per location (HLL sketch; exact for small counts)."""
    return sketches.approx_distinct_by(txn_log(spark, base_dir), "location", "userId", "distinct_users")


def approx_amount_quantiles_by_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile amount per exact type."""
    return sketches.approx_quantiles_by(txn_log(spark, base_dir), "type", "amount")


def encode_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every transaction as a ``key, value`` JSON text record."""
    return records.encode_transactions(txn_log(spark, base_dir))


def high_value_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spend messages of the high-value transactions."""
    return reshape.map_user_spend(filters.filter_high_amount(txn_log(spark, base_dir))).select(
        F.col("key"), F.col("value")
    )


# Reference SQL (DuckDB dialect, tables as views under their own names) that
# states what each job above returns; the test suite compares the two. NaN is
# recognised by its text form, which also covers NaN bit patterns that
# DuckDB's isnan() does not report.

HIGH_AMOUNT_ROWS_SQL = """
SELECT * FROM txn_log WHERE amount > 10000 AND lower(amount::VARCHAR) NOT LIKE '%nan'
"""

NOT_LOW_AMOUNT_ROWS_SQL = """
SELECT * FROM txn_log WHERE NOT (amount < 10000)
"""

ITEMS_BY_TRANSACTION_SQL = """
SELECT transactionId AS key, i.itemId, i.name, i.price, i.quantity
FROM txn_log, unnest(items) AS u(i)
"""

ITEMS_BY_RECORD_KEY_SQL = """
SELECT key, i.itemId, i.name, i.price, i.quantity
FROM txn_log, unnest(items) AS u(i)
"""

DEBIT_CREDIT_ROWS_SQL = """
SELECT *, lower(type) AS branch FROM txn_log WHERE lower(type) IN ('debit', 'credit')
"""

COUNT_PER_LOCATION_SQL = """
SELECT location, count(*) AS txn_count FROM txn_log WHERE location IS NOT NULL GROUP BY location
"""

COUNT_PER_USER_SQL = """
SELECT userId, count(*) AS txn_count FROM txn_log WHERE userId IS NOT NULL GROUP BY userId
"""

TOTAL_PER_TYPE_SQL = """
SELECT type, sum(amount) AS total_amount FROM txn_log WHERE type IS NOT NULL GROUP BY type
"""

TOTAL_PER_BRANCH_SQL = """
SELECT lower(type) AS branch, count(*) AS txn_count, sum(amount) AS total_amount
FROM txn_log WHERE lower(type) IN ('debit', 'credit') GROUP BY 1
"""

HIGH_VALUE_PER_USER_SQL = """
SELECT userId, count(*) AS txn_count, sum(amount) AS total_amount
FROM txn_log WHERE amount > 10000 AND lower(amount::VARCHAR) NOT LIKE '%nan' AND userId IS NOT NULL GROUP BY userId
"""

HIGH_VALUE_PER_LOCATION_SQL = """
SELECT location, count(*) AS txn_count
FROM txn_log WHERE amount > 10000 AND lower(amount::VARCHAR) NOT LIKE '%nan' AND location IS NOT NULL GROUP BY location
"""

SALES_PER_ITEM_SQL = """
SELECT i.itemId, count(*) AS lines, sum(i.quantity)::BIGINT AS units, sum(i.price * i.quantity) AS revenue
FROM txn_log, unnest(items) AS u(i) WHERE i.itemId IS NOT NULL GROUP BY 1
"""

REPEATED_DELIVERIES_SQL = """
SELECT transactionId, count(DISTINCT ("partition", "offset")) AS deliveries, count(*) AS row_count
FROM txn_log WHERE transactionId IS NOT NULL GROUP BY 1
HAVING count(DISTINCT ("partition", "offset")) >= 2
"""

AMOUNT_ITEMS_MISMATCH_SQL = """
SELECT DISTINCT "partition", "offset", transactionId, amount, items_total FROM (
  SELECT *, list_reduce(list_prepend(0.0::DOUBLE, list_transform(items,
           lambda x: coalesce(x.price, 0.0) * coalesce(x.quantity, 0))), lambda a, b: a + b) AS items_total
  FROM txn_log WHERE len(items) > 0)
WHERE lower(amount::VARCHAR) LIKE '%nan' OR abs(amount - items_total) > 0.005
"""
