"""Jobs about customers: account statements, charges taken twice, and what is bought."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import accounts, baskets
from ledgerline.scoring.model import chargeback_labels
from ledgerline.session import new_work_dir
from ledgerline.sources.tables import chargebacks, txn_log
from ledgerline.streaming.merged import POSITION, first_deliveries


def _once(log: DataFrame, *columns: str) -> DataFrame:
    """Each transaction once, as first delivered, with only these columns in the shuffle."""
    return first_deliveries(log, [*POSITION, "transactionId", *columns])


def account_statement_job(spark: SparkSession, base_dir: str, table_dir: str | None = None) -> DataFrame:
    """Every user's daily statements, written as a table to ``table_dir``, which must be new."""
    table_dir = table_dir or new_work_dir(spark, "account_statement_job")
    statements = accounts.daily_statements(_once(txn_log(spark, base_dir), "userId", "amount", "type"))
    statements.write.mode("errorifexists").parquet(table_dir)
    return spark.read.schema(statements.schema).parquet(table_dir)


def double_charge_report(spark: SparkSession, base_dir: str, within_seconds: int = accounts.REPEAT_SECONDS) -> DataFrame:
    """Separate charges of one amount to one user within minutes; deliveries repeated are none."""
    log = txn_log(spark, base_dir).where("transactionId IS NOT NULL")
    return accounts.repeated_charges(_once(log, "userId", "amount", "type"), within_seconds)


def items_bought_together(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of items in one transaction, and how much more often than chance they meet."""
    log = txn_log(spark, base_dir).withColumn("basket", baskets.basket())
    return baskets.bought_together(_once(log, "basket"))


def purchases_before_fraud(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per item, the share of its buyers who became victims of fraud after buying it."""
    log = txn_log(spark, base_dir).withColumn("basket", baskets.basket())
    frauds = chargeback_labels(chargebacks(spark, base_dir)).where("label")
    return baskets.bought_before_fraud(_once(log, "userId", "basket"), frauds)


# Reference SQL (DuckDB dialect) for the jobs above with their default parameters.
_ONCE = """
once AS (
  SELECT *, lower(translate(type, 'İı', 'ii')) AS kind, lower(amount::VARCHAR) NOT LIKE '%nan' AND lower(amount::VARCHAR) NOT LIKE '%inf%' AS is_number
  FROM txn_log QUALIFY row_number() OVER (
    PARTITION BY transactionId, CASE WHEN transactionId IS NULL THEN "partition" END, CASE WHEN transactionId IS NULL THEN "offset" END
    ORDER BY ts, "partition", "offset") = 1)"""
_BASKETS = f"""{_ONCE},
bought AS (SELECT DISTINCT transactionId, "partition", "offset", userId, ts, unnest(items).itemId AS itemId FROM once),
basket AS (SELECT * FROM bought WHERE itemId IS NOT NULL)"""

STATEMENTS_SQL = f"""
WITH {_ONCE},
days AS (
  SELECT userId, (ts AT TIME ZONE 'UTC')::DATE AS day, count(*) AS txn_count,
         coalesce(sum(round(amount::VARCHAR::DECIMAL(30,12), 2)::DECIMAL(30,2)) FILTER (kind = 'credit'), 0)::DECIMAL(38,2) AS credits,
         coalesce(sum(round(amount::VARCHAR::DECIMAL(30,12), 2)::DECIMAL(30,2)) FILTER (kind = 'debit'), 0)::DECIMAL(38,2) AS debits
  FROM once WHERE kind IN ('credit', 'debit') AND userId IS NOT NULL AND is_number GROUP BY ALL),
closed AS (SELECT *, sum(credits - debits) OVER (PARTITION BY userId ORDER BY day)::DECIMAL(38,2) AS closing FROM days)
SELECT *, coalesce(lag(closing) OVER (PARTITION BY userId ORDER BY day), 0)::DECIMAL(38,2) AS opening FROM closed
"""

DOUBLE_CHARGES_SQL = f"""
WITH {_ONCE},
charges AS (
  SELECT transactionId, userId, ts, amount, lag(transactionId) OVER w AS earlier_transactionId, lag(ts) OVER w AS earlier_ts
  FROM once WHERE transactionId IS NOT NULL AND kind = 'debit' AND userId IS NOT NULL AND is_number AND amount > 0
  WINDOW w AS (PARTITION BY userId, amount ORDER BY ts, transactionId))
SELECT * FROM charges WHERE ts - earlier_ts <= INTERVAL 10 MINUTE
"""

BOUGHT_TOGETHER_SQL = f"""
WITH {_BASKETS},
counts AS (SELECT itemId, count(*) AS n FROM basket GROUP BY itemId),
total AS (SELECT count(*) AS n FROM (SELECT DISTINCT transactionId, "partition", "offset" FROM basket)),
pairs AS (
  SELECT a.itemId AS item_a, b.itemId AS item_b, count(*) AS txn_count
  FROM basket a JOIN basket b ON a."partition" = b."partition" AND a."offset" = b."offset" AND a.transactionId IS NOT DISTINCT FROM b.transactionId AND a.itemId < b.itemId
  GROUP BY ALL)
SELECT item_a, item_b, txn_count, a.n AS a_count, b.n AS b_count, txn_count * (SELECT n FROM total) / (a.n * b.n)::DOUBLE AS lift
FROM pairs JOIN counts a ON a.itemId = item_a JOIN counts b ON b.itemId = item_b
"""

BEFORE_FRAUD_SQL = f"""
WITH {_BASKETS},
decided AS (
  SELECT transactionId, fraud FROM chargebacks WHERE fraud IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY transactionId ORDER BY reported_at DESC, fraud DESC) = 1),
victims AS (SELECT userId, min(ts) AS first_fraud FROM once JOIN decided USING (transactionId) WHERE fraud GROUP BY userId)
SELECT itemId, count(DISTINCT userId) AS buyers, count(DISTINCT userId) FILTER (ts < first_fraud) AS later_victims,
       count(DISTINCT userId) FILTER (ts < first_fraud) / count(DISTINCT userId)::DOUBLE AS victim_share
FROM basket LEFT JOIN victims USING (userId) WHERE userId IS NOT NULL GROUP BY itemId
"""
