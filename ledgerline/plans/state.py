"""The running per-user count kept as named, restartable state, and its readers.

``user_count_state`` runs the count incrementally: each run takes only input
it has not seen, adds it to the state under the checkpoint, and stops. The
readers scan that state's last committed version: all users, one user, or a
batch of lookup requests joined against it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.session import new_work_dir
from ledgerline.sources.tables import count_requests, txn_log
from ledgerline.streaming import jobs
from ledgerline.streaming.sinks import await_completion, read_latest
from ledgerline.streaming.sources import folder_stream, table_stream
from ledgerline.streaming.state import lookup_count, read_count_state

STATE_NAME = "user-transaction-counts"  # the name readers know the per-user count by
DEFAULT_USER = "U100007"


def run_user_count_state(spark: SparkSession, source: DataFrame, state_dir: str, trigger: dict | None = None) -> str:
    """Run the per-user count once over ``source``'s new input; returns its checkpoint.

    ``state_dir`` names the state: its ``checkpoint`` keeps the counts and the
    source progress, ``updates`` the changelog of changed counts.
    """
    checkpoint = f"{state_dir}/checkpoint"
    query = jobs.running_count_job(source, "userId", f"{state_dir}/updates", checkpoint, STATE_NAME.replace("-", "_"), trigger)
    await_completion(query)
    return checkpoint


def _state_dir(spark: SparkSession, job: str) -> str:
    return f"{new_work_dir(spark, job)}/{STATE_NAME}"


def user_counts(spark: SparkSession, state_dir: str) -> DataFrame:
    """Every user's current count in the state that :func:`run_user_count_state` keeps at ``state_dir``.

    Fails with ``StateNotInitialised`` if no run has committed a count there.
    """
    return read_count_state(spark, f"{state_dir}/checkpoint", name=STATE_NAME)


def _counts_of(spark: SparkSession, base_dir: str, state_dir: str | None, job: str) -> DataFrame:
    if state_dir is None:
        state_dir = _state_dir(spark, job)
        run_user_count_state(spark, table_stream(spark, base_dir, "txn_log"), state_dir)
    return user_counts(spark, state_dir)


def user_count_state_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The restartable per-user count; returns the latest update per user from its changelog."""
    state_dir = _state_dir(spark, "user_count_state_job")
    run_user_count_state(spark, table_stream(spark, base_dir, "txn_log"), state_dir)
    return read_latest(spark, f"{state_dir}/updates", ["userId"], ["txn_count"])


def materialized_state(spark: SparkSession, base_dir: str, runs: int = 2) -> DataFrame:
    """The per-user count kept up to date while the log lands slice by slice.

    Each of the ``runs`` starts the count anew on the same state, takes only the
    slice that landed since the one before, and stops.
    """
    state_dir = _state_dir(spark, "materialized_state")
    landed = f"{state_dir}/landed"
    slice_of = F.pmod(F.xxhash64("partition", "offset"), F.lit(runs))
    for run in range(runs):
        txn_log(spark, base_dir).where(slice_of == run).select("userId").write.mode("append").parquet(landed)
        run_user_count_state(spark, folder_stream(spark, landed, "userId string"), state_dir)
    return user_counts(spark, state_dir)


def state_all_user_counts(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Every user's current count, read from the state at ``state_dir``.

    Without ``state_dir``, here and below, the state is first built from the log.
    """
    return _counts_of(spark, base_dir, state_dir, "state_all_user_counts")


def state_user_count(spark: SparkSession, base_dir: str, user: str = DEFAULT_USER, state_dir: str | None = None) -> DataFrame:
    """One user's current count from the named state; no row if the user has none."""
    return lookup_count(_counts_of(spark, base_dir, state_dir, "state_user_count"), user)


def answer_count_requests(requests: DataFrame, state: DataFrame) -> DataFrame:
    """Join lookup requests to the count state: ``request_id, userId, txn_count, found``.

    Matching is exact, and an empty user name is a user like any other.
    """
    joined = requests.join(state, "userId", "left")
    return joined.select(
        "request_id", "userId", "txn_count", F.col("txn_count").isNotNull().alias("found")
    )


def count_lookup_job(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """A batch of count requests answered from the running per-user count state."""
    return answer_count_requests(count_requests(spark, base_dir), _counts_of(spark, base_dir, state_dir, "count_lookup_job"))


# Reference SQL (DuckDB dialect) for what the state holds and answers.
USER_COUNT_STATE_SQL = """
SELECT userId, count(*) AS txn_count FROM txn_log WHERE userId IS NOT NULL GROUP BY userId
"""

DEFAULT_USER_COUNT_SQL = """
SELECT userId, count(*) AS txn_count FROM txn_log WHERE userId = 'U100007' GROUP BY userId
"""

COUNT_REQUEST_ANSWERS_SQL = """
WITH state AS (SELECT userId, count(*) AS txn_count FROM txn_log WHERE userId IS NOT NULL GROUP BY userId)
SELECT r.request_id, r.userId, s.txn_count, s.txn_count IS NOT NULL AS found
FROM count_requests r LEFT JOIN state s ON r.userId = s.userId
"""
