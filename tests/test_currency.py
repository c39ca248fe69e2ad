"""Rate-in-force jobs against DuckDB statements of the same rules."""

from __future__ import annotations

import pytest

from streamfold.plans import currency as cur
from tests.oracle import assert_same_rows

CASES = [
    (cur.orders_at_rate_in_force, cur.ORDERS_AT_RATE_IN_FORCE_SQL),
    (cur.converted_orders, cur.CONVERTED_ORDERS_SQL),
    (cur.converted_order_total, cur.CONVERTED_ORDER_TOTAL_SQL),
    (cur.matched_order_amount_total, cur.MATCHED_ORDER_AMOUNT_TOTAL_SQL),
    (cur.orders_before_their_rate, cur.ORDERS_BEFORE_THEIR_RATE_SQL),
    (cur.orders_without_rate, cur.ORDERS_WITHOUT_RATE_SQL),
    (cur.converted_revenue_per_currency_day, cur.CONVERTED_REVENUE_PER_CURRENCY_DAY_SQL),
    (cur.orders_per_rate_version, cur.ORDERS_PER_RATE_VERSION_SQL),
    (cur.rate_version_ranges, cur.RATE_VERSION_RANGES_SQL),
    (cur.rates_in_force_at, cur.RATES_IN_FORCE_AT_SQL),
    (cur.orders_revalued_at, cur.ORDERS_REVALUED_AT_SQL),
    (cur.daily_backfill_orders_at_rate, cur.DAILY_BACKFILL_ORDERS_AT_RATE_SQL),
    (cur.rate_job_quarantine, cur.RATE_JOB_QUARANTINE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), sql, data_dir)


def test_snapshot_table_function(spark, sf001):
    from collections import Counter

    from streamfold.operators.asof import register_snapshot_function

    rates = spark.read.parquet(f"{sf001}/currency_rates.parquet")
    register_snapshot_function(
        spark, "rates_at", rates, key="currency", time="proctime",
        order=["ingest_time", "msg_id"], columns=["rate", "proctime", "update_time"],
    )
    got = spark.sql("SELECT * FROM rates_at(TIMESTAMP '2026-03-05 12:00:00')")
    want = cur.rates_in_force_at(spark, sf001)
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, want.collect()))


def test_backfill_replaces_only_its_day(spark, sf001, tmp_path):
    from collections import Counter

    target = str(tmp_path / "by_day")
    days = ["2026-03-02", "2026-03-03", "2026-03-04", "2026-03-05", "2026-03-06", "2026-03-07", "2026-03-08"]
    cur.daily_backfill_orders_at_rate(spark, sf001, days=days, target=target)
    first = Counter(map(tuple, spark.read.parquet(target).collect()))
    # Rerunning one day leaves the table as it was.
    table = cur.daily_backfill_orders_at_rate(spark, sf001, days=["2026-03-04"], target=target)
    assert Counter(map(tuple, spark.read.parquet(target).collect())) == first
    # The union of all days is the main job without op.
    want = Counter(tuple(r)[:-1] for r in cur.orders_at_rate_in_force(spark, sf001).collect())
    got = Counter(tuple(r)[:-1] for r in table.collect())
    assert got == want


def test_backfill_empties_a_day_without_orders(spark, tiny, tmp_path):
    from pyspark.sql import functions as F

    target, data_dir = str(tmp_path / "by_day"), str(tmp_path / "topics")
    cur.daily_backfill_orders_at_rate(spark, tiny, days=["2026-03-03", "2026-03-04"], target=target)
    kept = spark.read.parquet(target).where("day = '2026-03-03'").count()
    # The day's orders are withdrawn from the topic.
    orders = spark.read.parquet(f"{tiny}/currency_orders.parquet")
    orders.where(F.col("proctime") < "2026-03-04").write.parquet(f"{data_dir}/currency_orders.parquet")
    spark.read.parquet(f"{tiny}/currency_rates.parquet").write.parquet(f"{data_dir}/currency_rates.parquet")
    table = cur.daily_backfill_orders_at_rate(spark, data_dir, days=["2026-03-04"], target=target)
    assert kept > 0 and [r["count"] for r in table.groupBy("day").count().collect()] == [kept]
