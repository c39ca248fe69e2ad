"""The jobs give the same rows when hot keys are cut into many small chunks.

With chunks of a few dozen rows every key spans many time slices,
so the carry-in paths (as-of join, running totals, changelogs, watermark
replays) are all exercised on the test tables.
"""

from __future__ import annotations

import pytest

from streamfold.operators import prefix
from streamfold.plans import currency


@pytest.fixture
def small_chunks(monkeypatch):
    monkeypatch.setattr(prefix, "CHUNK_ROWS", 40)


def test_keyed_changes_with_small_chunks(spark, odd, small_chunks):
    from tests.test_purchases import test_keyed_changes_match_replay

    class _Req:
        def getfixturevalue(self, name):
            return odd

    test_keyed_changes_match_replay(spark, _Req(), "odd")


def test_rate_changelog_with_small_chunks(spark, odd, small_chunks):
    from tests.test_rates_more import test_rate_changelog_matches_replay

    class _Req:
        def getfixturevalue(self, name):
            return odd

    test_rate_changelog_matches_replay(spark, _Req(), "odd")


def test_heavy_copies_are_collapsed(spark, small_chunks):
    """One message sent many times is de-duplicated before the window."""
    import datetime as dt

    from streamfold.operators.asof import asof_join

    t = dt.datetime(2026, 3, 2)
    # Made-up rows: one probe message delivered 300 times, one version.
    probes = spark.createDataFrame([(1, "USD", t)] * 300 + [(2, "EUR", t)], "id long, cur string, time timestamp")
    versions = spark.createDataFrame([("USD", t, 5, 0), ("EUR", t, 7, 1)] * 50,
                                     "r_cur string, r_time timestamp, r_rate int, r_seq long")
    got = asof_join(probes, versions, probe_key="cur", version_key="r_cur", probe_time="time", version_time="r_time",
                    version_order=["r_seq"], probe_id="id")
    assert sorted((r["id"], r["r_rate"]) for r in got.collect()) == [(1, 5), (2, 7)]


def test_building_a_job_starts_no_statistics(spark, sf001):
    """Hot keys are found inside the plan, not by jobs that run before it."""
    currency.orders_at_rate_in_force(spark, sf001)  # reads the tables' schemas
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("build", "plans only")
    try:
        orders, rates = currency._inputs(spark, sf001)
        read = len(tracker.getJobIdsForGroup("build"))
        currency.orders_with_rate(orders, rates)
        assert len(tracker.getJobIdsForGroup("build")) == read
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_crowded_instant_is_shared_out(spark, odd, small_chunks):
    """One instant with many orders: same rows from several tasks."""
    import datetime as dt

    from streamfold.operators.asof import asof_join

    t = dt.datetime(2026, 3, 4, 12)
    # Made-up rows: 200 orders of one currency at one instant, plus a few others.
    probes = spark.createDataFrame(
        [(i, "USD", t, i % 7) for i in range(200)] + [(1000, "EUR", t, 1), (1001, "USD", None, 2), (1002, None, t, 3)],
        "id long, cur string, time timestamp, amount int",
    )
    versions = spark.createDataFrame(
        [("USD", t - dt.timedelta(hours=1), 5, 0), ("USD", t, 6, 1), ("USD", t, 7, 2), ("EUR", t, 9, 3)],
        "r_cur string, r_time timestamp, r_rate int, r_seq long",
    )
    for how in ("inner", "left"):
        got = asof_join(probes, versions, probe_key="cur", version_key="r_cur", probe_time="time",
                        version_time="r_time", version_order=["r_seq"], probe_id="id", how=how)
        rows = {r["id"]: r["r_rate"] for r in got.collect()}
        want = {i: 7 for i in range(200)} | {1000: 9}
        if how == "left":
            want |= {1001: None, 1002: None}
        assert rows == want
