"""Approximate quantile jobs: each value is from the data and its rank lies
within 1% of the group size of the target rank."""

from __future__ import annotations

import bisect
from collections import defaultdict

import pytest

from streamfold.plans import currency
from tests.oracle import duck_rows


def _check(groups, got, names=("p50", "p90", "p99"), qs=(0.5, 0.9, 0.99)):
    assert set(got) == set(groups)
    for key, values in groups.items():
        values = sorted(values)
        n = len(values)
        row = got[key]
        assert row["n"] == n
        for name, q in zip(names, qs):
            v = row[name]
            assert v in values
            lo = bisect.bisect_left(values, v)  # ranks this value can take
            hi = bisect.bisect_right(values, v)
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (key, name, v, lo, hi, target)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_order_amount_quantiles(spark, request, which):
    data_dir = request.getfixturevalue(which)
    rows = duck_rows(
        "SELECT DISTINCT msg_id, currency, amount FROM currency_orders "
        "WHERE currency IS NOT NULL AND amount IS NOT NULL",
        data_dir,
    )
    groups = defaultdict(list)
    for _, cur, amount in rows:
        groups[cur].append(amount)
    got = {r["currency"]: r.asDict() for r in currency.approx_order_amount_quantiles(spark, data_dir).collect()}
    _check(groups, got)


def test_rate_age_quantiles(spark, sf001):
    matched = currency.orders_with_rate(
        spark.read.parquet(f"{sf001}/currency_orders.parquet"), spark.read.parquet(f"{sf001}/currency_rates.parquet")
    ).collect()
    groups = defaultdict(list)
    for r in matched:
        groups[r["o_currency"]].append((r["o_proctime"] - r["r_proctime"]).total_seconds())
    got = {}
    for r in currency.rate_age_percentiles(spark, sf001).collect():
        d = r.asDict()
        d["n"] = d.pop("orders")
        got[r["currency"]] = d
    _check(groups, got)
