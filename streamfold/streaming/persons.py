"""Person jobs as streaming queries.

* ``transactions_with_job_title_stream``: the streaming as-of join of
  transactions against profile versions (5 s watermarks on both payload
  times), emitted once per transaction as ``+I``.
* ``window_join_stream``: the window join of ``operators.window_join`` on
  streams: Spark's stream-stream join on name and the tumbling window of
  broker time, whose state per window is dropped once the watermark passes
  its end.
* ``payload_time_window_join_stream``: the same join on the producers' own times,
  where messages do come late; late ones come out marked instead of being lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamfold.functions.scalars import utc_text
from streamfold.plans.persons import (
    ASOF_DELAY,
    BROKER_WINDOW_SECONDS,
    TEXT_TIME,
    WINDOW_DELAY_SECONDS,
    profile_versions,
)
from streamfold.operators.window_join import window_join
from streamfold.streaming.asof import asof_join_stream
from streamfold.streaming.window_pairs import window_join_with_late_rows


def transactions_with_job_title_stream(profiles: DataFrame, transactions: DataFrame, *, salts: int = 4) -> DataFrame:
    """Each transaction with the job title in force, as an insert-only changelog."""
    probes = transactions.select(
        "msg_id",
        F.col("name").alias("personInfoName"),
        "accountName",
        "amount",
        "transactionType",
        "piProctime",
        F.col("ingest_time").alias("t_ingest_time"),
    )
    joined = asof_join_stream(
        probes,
        profile_versions(profiles),
        probe_key="personInfoName",
        version_key="personName",
        probe_time="piProctime",
        version_time="pProctime",
        probe_id="msg_id",
        probe_arrival="t_ingest_time",
        version_arrival="p_ingest_time",
        version_order=["p_ingest_time", "p_msg_id"],
        probe_delay=ASOF_DELAY,
        version_delay=ASOF_DELAY,
        salts=salts,
    )
    return joined.select(
        "personInfoName",
        "accountName",
        "amount",
        "transactionType",
        "piProctime",
        "personName",
        "jobTitle",
        "pProctime",
        F.lit("+I").alias("op"),
    )


def _broker_time_pairs(profiles: DataFrame, transactions: DataFrame, size_seconds: int, delay_seconds: int):
    """Stream pairs of profile and transaction messages of the same name in
    the same broker-time window (``operators.window_join`` on streams).

    Re-delivered copies are dropped per side with
    ``dropDuplicatesWithinWatermark`` before the join.
    """
    delay = f"{delay_seconds} seconds"
    p = (
        profiles.withWatermark("ingest_time", delay)
        .dropDuplicatesWithinWatermark(["msg_id"])
        .select(F.col("name").alias("p_name"), "jobTitle", "pProctime", F.col("ingest_time").alias("p_time"))
    )
    t = (
        transactions.withWatermark("ingest_time", delay)
        .dropDuplicatesWithinWatermark(["msg_id"])
        .select(
            F.col("name").alias("t_name"),
            "accountName",
            "amount",
            "transactionType",
            F.col("ingest_time").alias("t_time"),
        )
    )
    return window_join(
        p, t, left_key="p_name", right_key="t_name", left_time="p_time", right_time="t_time",
        size_seconds=size_seconds,
    )


def window_join_stream(
    profiles: DataFrame,
    transactions: DataFrame,
    *,
    size_seconds: int = BROKER_WINDOW_SECONDS,
    delay_seconds: int = WINDOW_DELAY_SECONDS,
) -> DataFrame:
    """Profiles and transactions of the same name in the same broker-time window."""
    pairs = _broker_time_pairs(profiles, transactions, size_seconds, delay_seconds)
    return pairs.select(
        F.col("p_name").alias("name"),
        "jobTitle",
        "accountName",
        "amount",
        "transactionType",
        utc_text("pProctime", TEXT_TIME).alias("proctime"),
    )


def payload_time_window_join_stream(
    profiles: DataFrame,
    transactions: DataFrame,
    *,
    size_seconds: int = BROKER_WINDOW_SECONDS,
    delay_seconds: int = WINDOW_DELAY_SECONDS,
    salts: int = 4,
) -> DataFrame:
    """Profiles and transactions of the same name in the same window of payload time.

    Rows with ``late`` true are messages whose window had closed: ``p_msg_id`` or
    ``t_msg_id`` says which.  Written with ``partition_by=["late"]`` they are a folder of
    their own, ``late=true``."""
    p = profiles.select(F.col("msg_id").alias("p_msg_id"), F.col("name").alias("p_name"), "jobTitle", "pProctime")
    t = transactions.select(
        F.col("msg_id").alias("t_msg_id"), F.col("name").alias("t_name"), "accountName", "amount", "transactionType", "piProctime"
    )
    return window_join_with_late_rows(
        p, t, left_key="p_name", right_key="t_name", left_time="pProctime", right_time="piProctime",
        left_id="p_msg_id", right_id="t_msg_id", size_seconds=size_seconds, delay=f"{delay_seconds} seconds", salts=salts,
    )


def projected_window_join_stream(
    profiles: DataFrame, transactions: DataFrame, *, size_seconds: int = 5, delay_seconds: int = WINDOW_DELAY_SECONDS
) -> DataFrame:
    """Transaction fields once per matching profile, in broker-time windows.

    A stream join cannot feed an aggregation in the same query, so the
    running totals per name run as a second query over this one's output
    table (``streaming.jobs.run_updates``).
    """
    pairs = _broker_time_pairs(profiles, transactions, size_seconds, delay_seconds)
    return pairs.select(F.col("t_name").alias("name"), "accountName", "amount", "transactionType")


def amount_per_name_updates(projected: DataFrame) -> DataFrame:
    """Running total amount per name over a stream of projected join rows."""
    return projected.groupBy("name").agg(F.sum("amount").alias("total"))
