"""Jobs for those who look into fraud: unusual behaviour, evidence for a case, risk by place and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.places import folded
from ledgerline.functions.times import utc_day
from ledgerline.operators import behaviour, filters, windows
from ledgerline.operators.running import running_aggregate
from ledgerline.sources.tables import chargebacks, txn_log
from ledgerline.streaming.merged import first_deliveries

POSITION = ["ts", "partition", "offset"]


def user_bursts(spark: SparkSession, base_dir: str, gap_seconds: int = behaviour.BURST_GAP_SECONDS, threshold: int = behaviour.BURST_THRESHOLD) -> DataFrame:
    """Whole bursts of transactions per user, however long, which fixed windows would cut apart."""
    return behaviour.user_bursts(txn_log(spark, base_dir), gap_seconds, threshold)


def location_jump_alerts(spark: SparkSession, base_dir: str, within_seconds: int = behaviour.JUMP_SECONDS) -> DataFrame:
    """Transactions in another country too soon after the user's previous one."""
    return behaviour.location_jumps(txn_log(spark, base_dir), within_seconds)


def unusual_amount_alerts(spark: SparkSession, base_dir: str, factor: float = behaviour.UNUSUAL_FACTOR) -> DataFrame:
    """Transactions far above what their user has spent before."""
    return behaviour.unusual_amounts(txn_log(spark, base_dir), factor)


def _earlier(log: DataFrame, keys: list[str], out: str) -> DataFrame:
    """Per key and time: how many transactions the key has at smaller times."""
    at_once = log.groupBy(*keys, "ts").agg(F.count(F.lit(1)).alias("n"))
    return running_aggregate(at_once, keys, ["ts"], "sum", "n", out, earlier=True).select(*keys, "ts", out)


def case_evidence_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per chargeback case: the disputed transaction, its alerts and how much history its user had.

    The history is counted once along each user's time line, and a case takes
    the count at its own time; it is never joined to its user's transactions.
    """
    cases = chargebacks(spark, base_dir).select("case_id", "transactionId")
    log = txn_log(spark, base_dir)
    wanted = log.join(cases.select("transactionId").distinct(), "transactionId", "left_semi")
    first = F.min(F.struct(*POSITION, "userId", "amount", "location", "type")).alias("t")
    disputed = windows.with_window(wanted.groupBy("transactionId").agg(first).select("transactionId", "t.*"))

    history = log.join(disputed.select("userId").distinct(), "userId", "left_semi").select("userId", "location", *POSITION).dropDuplicates(["partition", "offset"])
    alerts = windows.velocity_alerts(windows.window_count_by_user(log)).select("userId", "window_start", F.lit(True).alias("alert"))
    evidence = (
        disputed.join(alerts, ["userId", "window_start"], "left")
        .join(_earlier(history, ["userId"], "earlier"), ["userId", "ts"], "left")
        .join(_earlier(history.where("location IS NOT NULL"), ["userId", "location"], "earlier_here"), ["userId", "location", "ts"], "left")
        .select(
            "transactionId", "userId", "ts", "amount", "location", "type",
            filters.high_amount("amount").alias("amount_alert"), F.coalesce("alert", F.lit(False)).alias("velocity_alert"),
            F.coalesce("earlier", F.lit(0)).alias("earlier_txns"), F.coalesce("earlier_here", F.lit(0)).alias("earlier_same_location"))
    )
    return cases.join(evidence, "transactionId", "left").select("case_id", *evidence.columns)


def alerts_by_location(spark: SparkSession, base_dir: str) -> DataFrame:
    """Velocity and high-value alerts per place, with its spellings joined."""
    log = windows.with_window(txn_log(spark, base_dir).select("userId", "ts", "amount", folded(F.col("location")).alias("location")))
    # A window's transactions are counted per place before they are added up.
    places = log.where("userId IS NOT NULL").groupBy("userId", "window_start", "location").agg(F.count(F.lit(1)).alias("txn_count"))
    alerting = windows.velocity_alerts(places.groupBy("userId", "window_start").agg(F.sum("txn_count").alias("txn_count")))
    velocity = places.join(alerting.drop("txn_count"), ["userId", "window_start"]).select("location", F.lit(1).alias("alert_windows"), F.lit(0).alias("high_value_alerts"))
    high = filters.filter_high_amount(log).select("location", F.lit(0).alias("alert_windows"), F.lit(1).alias("high_value_alerts"))
    return velocity.unionByName(high).where("location IS NOT NULL").groupBy("location").agg(
        F.sum("alert_windows").alias("alert_windows"), F.sum("high_value_alerts").alias("high_value_alerts"))


def daily_risk_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC day: transactions and their total, alerts of both rules, and confirmed fraud.

    A transaction delivered again counts once. The latest decided case says
    whether it was fraud.
    """
    once = first_deliveries(txn_log(spark, base_dir), [*POSITION, "transactionId", "userId", "amount"])
    decided = chargebacks(spark, base_dir).where("fraud IS NOT NULL").groupBy("transactionId").agg(F.max(F.struct("reported_at", "fraud"))["fraud"].alias("fraud"))
    day = utc_day("ts").alias("day")
    known = F.when(~F.isnan("amount"), F.col("amount"))
    daily = once.join(decided, "transactionId", "left").groupBy(day).agg(
        F.count(F.lit(1)).alias("txn_count"), F.coalesce(F.sum(known), F.lit(0.0)).alias("total_amount"),
        F.count_if(filters.high_amount("amount")).alias("amount_alerts"), F.count_if("fraud").alias("fraud_count"),
        F.coalesce(F.sum(F.when(F.col("fraud"), known)), F.lit(0.0)).alias("fraud_amount"))
    alerts = windows.velocity_alerts(windows.window_count_by_user(once)).withColumnRenamed("window_start", "ts")
    alerts = alerts.groupBy(day).agg(F.count(F.lit(1)).alias("velocity_alerts"))
    return daily.join(alerts, "day", "left").select(
        "day", "txn_count", "total_amount", "amount_alerts", F.coalesce("velocity_alerts", F.lit(0)).alias("velocity_alerts"), "fraud_count", "fraud_amount")


# Reference SQL (DuckDB dialect) for the jobs above with their default parameters.
_NOT_NAN = "lower(amount::VARCHAR) NOT LIKE '%nan'"
_PLACE = r"trim(regexp_replace(replace(lower(location), '.', ''), '[\t-\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'))"
_WINDOW_START = "to_timestamp(floor(epoch_ms(ts) / 10000) * 10)"

BURSTS_SQL = """
WITH gaps AS (
  SELECT *, lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > INTERVAL 10 SECOND AS starts
  FROM txn_log WHERE userId IS NOT NULL WINDOW w AS (PARTITION BY userId ORDER BY ts, "partition", "offset")),
numbered AS (
  SELECT *, count(*) FILTER (starts) OVER (PARTITION BY userId ORDER BY ts, "partition", "offset" ROWS UNBOUNDED PRECEDING) AS burst FROM gaps)
SELECT userId, min(ts) AS burst_start, max(ts) AS burst_end, count(*) AS txn_count, sum(amount) AS total_amount, count(DISTINCT location) AS locations
FROM numbered GROUP BY userId, burst HAVING count(*) > 3
"""

JUMPS_SQL = f"""
WITH once AS (SELECT DISTINCT userId, "partition", "offset", ts, {_PLACE} AS location FROM txn_log WHERE userId IS NOT NULL),
ordered AS (
  SELECT *, lag(ts) OVER w AS previous_ts, lag(location) OVER w AS previous_location
  FROM once WHERE location <> '' WINDOW w AS (PARTITION BY userId ORDER BY ts, "partition", "offset"))
SELECT userId, "partition", "offset", ts, location, previous_ts, previous_location
FROM ordered WHERE location <> previous_location AND ts - previous_ts <= INTERVAL 1 HOUR
"""

UNUSUAL_AMOUNTS_SQL = f"""
WITH once AS (SELECT DISTINCT userId, "partition", "offset", ts, amount FROM txn_log WHERE userId IS NOT NULL AND {_NOT_NAN}),
history AS (
  SELECT *, count(*) OVER w AS earlier_txns, avg(amount) OVER w AS earlier_mean FROM once
  WINDOW w AS (PARTITION BY userId ORDER BY ts, "partition", "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT userId, "partition", "offset", ts, amount, earlier_txns, earlier_mean FROM history WHERE earlier_mean > 0 AND amount > 10 * earlier_mean
"""

CASE_EVIDENCE_SQL = f"""
WITH disputed AS (
  SELECT * FROM txn_log WHERE transactionId IN (SELECT transactionId FROM chargebacks)
  QUALIFY row_number() OVER (PARTITION BY transactionId ORDER BY ts, "partition", "offset") = 1),
alerts AS (SELECT userId, {_WINDOW_START} AS start FROM txn_log WHERE userId IS NOT NULL GROUP BY ALL HAVING count(*) > 3),
once AS (SELECT DISTINCT userId, location, ts, "partition", "offset" FROM txn_log WHERE userId IS NOT NULL),
history AS (
  SELECT d.transactionId, count(*) AS earlier_txns, count(*) FILTER (o.location = d.location) AS earlier_same_location
  FROM disputed d JOIN once o ON o.userId = d.userId AND o.ts < d.ts GROUP BY ALL)
SELECT c.case_id, c.transactionId, d.userId, d.ts, d.amount, d.location, d.type,
       CASE WHEN d.ts IS NOT NULL THEN d.amount > 10000 AND lower(d.amount::VARCHAR) NOT LIKE '%nan' END AS amount_alert,
       CASE WHEN d.ts IS NOT NULL THEN a.userId IS NOT NULL END AS velocity_alert,
       CASE WHEN d.ts IS NOT NULL THEN coalesce(h.earlier_txns, 0) END AS earlier_txns,
       CASE WHEN d.ts IS NOT NULL THEN coalesce(h.earlier_same_location, 0) END AS earlier_same_location
FROM chargebacks c LEFT JOIN disputed d ON d.transactionId = c.transactionId
LEFT JOIN alerts a ON a.userId = d.userId AND a.start = to_timestamp(floor(epoch_ms(d.ts) / 10000) * 10)
LEFT JOIN history h ON h.transactionId = c.transactionId
"""

ALERTS_BY_PLACE_SQL = f"""
WITH log AS (SELECT userId, amount, {_WINDOW_START} AS start, {_PLACE} AS location FROM txn_log),
alerts AS (SELECT userId, start FROM log WHERE userId IS NOT NULL GROUP BY ALL HAVING count(*) > 3),
found AS (
  SELECT DISTINCT userId, start, location, 1 AS v, 0 AS h FROM log JOIN alerts USING (userId, start)
  UNION ALL SELECT NULL, NULL, location, 0, 1 FROM log WHERE amount > 10000 AND {_NOT_NAN})
SELECT location, sum(v)::BIGINT AS alert_windows, sum(h)::BIGINT AS high_value_alerts FROM found WHERE location IS NOT NULL GROUP BY location
"""

DAILY_RISK_SQL = f"""
WITH once AS (
  SELECT * FROM txn_log QUALIFY row_number() OVER (
    PARTITION BY transactionId, CASE WHEN transactionId IS NULL THEN "partition" END, CASE WHEN transactionId IS NULL THEN "offset" END
    ORDER BY ts, "partition", "offset") = 1),
decided AS (
  SELECT transactionId, fraud FROM chargebacks WHERE fraud IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY transactionId ORDER BY reported_at DESC, fraud DESC) = 1),
alerts AS (SELECT userId, {_WINDOW_START} AS start FROM once WHERE userId IS NOT NULL GROUP BY ALL HAVING count(*) > 3),
daily AS (
  SELECT (ts AT TIME ZONE 'UTC')::DATE AS day, count(*) AS txn_count, coalesce(sum(amount) FILTER ({_NOT_NAN}), 0) AS total_amount,
         count(*) FILTER (amount > 10000 AND {_NOT_NAN}) AS amount_alerts, count(*) FILTER (fraud) AS fraud_count,
         coalesce(sum(amount) FILTER (fraud AND {_NOT_NAN}), 0) AS fraud_amount
  FROM once LEFT JOIN decided USING (transactionId) GROUP BY ALL)
SELECT day, txn_count, total_amount, amount_alerts,
       (SELECT count(*) FROM alerts WHERE (start AT TIME ZONE 'UTC')::DATE = day) AS velocity_alerts, fraud_count, fraud_amount
FROM daily
"""
