"""ledgerline: payment-transaction analytics on Spark, in batch and as streams.

The library ingests nested JSON transactions, flags high-value payments,
expands purchases into line items, routes debits and credits, keeps running
per-user counts that survive restarts and can be queried, and detects bursts of
activity per user with event-time windows and a zero-grace late-data rule.
Every operator is a plain ``DataFrame -> DataFrame`` function built from Spark
SQL expressions, so the same code serves bounded tables and streams.
"""

__version__ = "0.1.0"
