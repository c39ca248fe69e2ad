"""Rows that a stream emitted before their version arrived, by definition and restated."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from streamfold.operators.two_times import emission_times, missed_versions
from streamfold.plans import corrections as plan
from streamfold.plans import currency, persons
from tests.oracle import assert_same_rows, spark_rows

KIND = "id long, key string, time long, arrival long"


@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_corrections_by_definition(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same_rows(plan.late_version_corrections(spark, folder), plan.LATE_VERSION_CORRECTIONS_SQL, folder)


def test_random_logs_with_very_late_rows(spark):
    rng = random.Random(8)
    for most_late in (3, 2000):
        log = lambda n: [(k, rng.choice("ab"), t := rng.randrange(4000) * 1000, max(0, t + rng.randrange(-1, most_late) * 1000)) for k in range(n)]
        probes, versions = log(300), log(200)
        want = set()
        for i, key, t, a in probes:
            firsts = [min((x[3] for x in rows if x[2] >= t + d * 1000), default=None) for rows, d in ((probes, 50), (versions, 100))]
            fit = [(x[2], x[3], x[0]) for x in versions if x[1] == key and x[2] <= t]
            if None in firsts or not fit:
                continue
            seen = [x for x in fit if x[1] <= max(a, *firsts)]
            if max(fit) != max(seen, default=None):
                want.add((i, t, max(seen)[2] if seen else None, max(fit)[2]))
        p, v = (spark.createDataFrame(rows, KIND) for rows in (probes, versions))
        assert {tuple(r) for r in missed_versions(p, v, 50, 100).collect()} == want
        assert len(want) > 5 or most_late == 3
    assert emission_times(p, v.where("false"), 50, 100).where("due is not null").count() == 0


def test_listed_days_are_restated(spark, tiny, tmp_path):
    read = lambda topic: spark.read.parquet(f"{tiny}/{topic}.parquet")
    target = str(tmp_path / "out")
    # What a stream left: rates after the fourth day never came.
    old = read("currency_rates").where(F.col("ingest_time") < "2026-03-06")
    plan.restate_days(read("currency_orders"), old, "orders", f"{target}/orders/results", None)
    before = spark.read.parquet(f"{target}/orders/results")
    kept = Counter(spark_rows(before))
    listed = plan.late_version_corrections(spark, tiny, target)
    first = Counter(spark_rows(listed))
    days = {r["day"] for r in listed.where("job = 'orders'").collect()}
    after = Counter(spark_rows(spark.read.parquet(f"{target}/orders/results")))
    whole = currency.orders_with_rate(read("currency_orders"), read("currency_rates")).withColumn("day", F.to_date("o_proctime"))
    right = Counter(spark_rows(whole.select(*before.columns)))
    at = before.columns.index("day")
    assert days and after == Counter({r: n for r, n in right.items() if r[at] in days}) + Counter({r: n for r, n in kept.items() if r[at] not in days})
    titles = persons.transactions_with_profile(read("person_transactions"), read("person_profiles"))
    got = spark.read.parquet(f"{target}/transactions/results")
    assert Counter(spark_rows(got.drop("day"))) == Counter(spark_rows(titles))
    # A second run changes nothing.
    assert Counter(spark_rows(plan.late_version_corrections(spark, tiny, target))) == first
    assert Counter(spark_rows(spark.read.parquet(f"{target}/orders/results"))) == after
