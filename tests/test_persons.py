"""Profile and transaction jobs against DuckDB statements of the same rules."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from streamfold.plans import persons as per
from tests.oracle import assert_same_rows

CASES = [
    (per.transactions_with_job_title, per.TRANSACTIONS_WITH_JOB_TITLE_SQL),
    (per.job_title_spend_totals, per.JOB_TITLE_SPEND_TOTALS_SQL),
    (per.transactions_without_profile, per.TRANSACTIONS_WITHOUT_PROFILE_SQL),
    (per.person_version_ranges, per.PERSON_VERSION_RANGES_SQL),
    (per.person_transaction_window_join, per.PERSON_TRANSACTION_WINDOW_JOIN_SQL),
    (per.window_join_projected, per.WINDOW_JOIN_PROJECTED_SQL),
    (per.window_join_amount_per_name, per.WINDOW_JOIN_AMOUNT_PER_NAME_SQL),
    (per.window_join_amount_per_title, per.WINDOW_JOIN_AMOUNT_PER_TITLE_SQL),
    (per.window_join_fanout, per.WINDOW_JOIN_FANOUT_SQL),
    (per.arrival_time_window_join, per.ARRIVAL_TIME_WINDOW_JOIN_SQL),
    (per.payload_time_window_join, per.PAYLOAD_TIME_WINDOW_JOIN_SQL),
    (per.payload_time_late_rows, per.PAYLOAD_TIME_LATE_ROWS_SQL),
    (per.payload_time_late_counts, per.PAYLOAD_TIME_LATE_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), sql, data_dir)


def test_no_watermark_until_both_topics_have_a_row(spark):
    # Two early profiles far ahead in event time; no transaction has come yet.
    at = lambda s: dt.datetime(2026, 3, 2, 10, 0, 0) + dt.timedelta(seconds=s)
    profiles = spark.createDataFrame(
        [(1, at(0), "ada", "cook", at(600)), (2, at(1), "ada", "pilot", at(0))],
        "msg_id long, ingest_time timestamp, name string, jobTitle string, pProctime timestamp",
    )
    transactions = spark.createDataFrame(
        [(3, at(2), "ada", "daily", 1.0, "debit", at(500)), (4, at(3), "ada", "daily", 1.0, "debit", at(0))],
        "msg_id long, ingest_time timestamp, name string, accountName string, amount double, transactionType string, piProctime timestamp",
    )
    late = {r["msg_id"]: r["late"] for r in per.payload_time_rows(profiles, transactions).collect()}
    assert late == {1: False, 2: False, 3: False, 4: True}


def test_copies_of_equal_ids_in_both_topics(spark):
    """Made-up rows: both topics number their messages alike and send each three times."""
    at = lambda s: dt.datetime(2026, 3, 2, 10, 0, 0) + dt.timedelta(seconds=s)
    profiles = [(1, at(0), "ada", "cook", at(90)), (2, at(1), None, "cook", at(90)), (3, at(2), "ada", "pilot", None), (4, at(3), "ada", "pilot", at(9))]
    transactions = [(k, time, name, "daily", float(k), "debit", event) for k, time, name, _, event in profiles]
    rows = per.payload_time_rows(
        spark.createDataFrame(profiles * 3, "msg_id long, ingest_time timestamp, name string, jobTitle string, pProctime timestamp"),
        spark.createDataFrame(
            transactions * 3,
            "msg_id long, ingest_time timestamp, name string, accountName string, amount double, transactionType string, piProctime timestamp",
        ),
    )
    got = sorted((r["msg_id"], r["topic"], r["name"], r["late"]) for r in rows.select("msg_id", "topic", F.coalesce("name", F.lit("-")).alias("name"), "late").collect())
    assert got == [(k, t, name, k == 4) for k, name in ((1, "ada"), (2, "-"), (4, "ada")) for t in (per.PROFILES, per.TRANSACTIONS)]


def test_copies_of_messages_take_no_shuffle_of_their_own(spark, odd):
    plan = per.payload_time_window_join(spark, odd)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(_bk" in plan and "hashpartitioning(topic" not in plan
