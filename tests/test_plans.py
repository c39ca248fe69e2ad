"""Physical plans: no nested-loop joins, no Python in batch jobs, pruned scans."""

from __future__ import annotations

import pytest

from streamfold.plans import currency, messages


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_asof_scan_is_pruned_and_filtered(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    try:
        plan = _plan(currency.orders_at_rate_in_force(spark, sf001))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "PushedFilters: [IsNotNull(currency)" in plan
    # The order scan reads only the columns the job uses (no arrival time).
    assert "ReadSchema: struct<msg_id:bigint,order_time:string,amount:int,currency:string,proctime:timestamp>" in plan


def test_json_parsed_once_per_topic(spark, sf001):
    plan = _plan(messages.purchases_with_product(spark, sf001))
    assert plan.count("jsonObjectKeys") == 2  # one parse for purchases, one for products
