"""As-of join and sliced prefix against brute force, on small generated rows.

Rows are made up for the test: few keys (one hot), ties on time, nulls in
keys, times and payload, and re-delivered probe copies.  Every chunk size
must give the brute-force answer.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from streamfold.operators.asof import asof_join, version_ranges
from streamfold.operators.prefix import running_totals
from pyspark.sql import functions as F

BASE = dt.datetime(2026, 3, 2)
keys = st.sampled_from(["USD", "USD", "USD", "EUR", "usd", None])
secs = st.one_of(st.none(), st.integers(0, 400))
version_rows = st.lists(st.tuples(keys, secs, st.one_of(st.none(), st.integers(1, 9))), max_size=25)
probe_rows = st.lists(st.tuples(keys, secs, st.integers(0, 5)), max_size=25)


def _ts(s):
    return None if s is None else BASE + dt.timedelta(seconds=s)


def brute_asof(probes, versions):
    out = Counter()
    seen = set()
    for pid, k, t, amount in probes:
        if pid in seen:
            continue
        seen.add(pid)
        if k is None or t is None:
            continue
        best = None
        for seq, (vk, vt, rate) in enumerate(versions):
            if vk == k and vt is not None and vt <= t:
                if best is None or (vt, seq) >= (best[0], best[1]):
                    best = (vt, seq, rate)
        if best is not None:
            out[(pid, amount, _ts(best[0]), best[2])] += 1
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(versions=version_rows, probes=probe_rows, chunk=st.sampled_from([1, 3, 10, None]))
def test_asof_matches_brute_force(spark, versions, probes, chunk):
    vdf = spark.createDataFrame(
        [(k, _ts(t), r, i) for i, (k, t, r) in enumerate(versions)],
        "r_key string, r_time timestamp, r_rate int, r_seq long",
    )
    # Each probe message is sent twice (a re-delivery) with the same id.
    prows = [(i, k, _ts(t), a) for i, (k, t, a) in enumerate(probes)]
    pdf = spark.createDataFrame(prows + prows, "pid long, p_key string, p_time timestamp, amount int")
    got = asof_join(
        pdf, vdf, probe_key="p_key", version_key="r_key", probe_time="p_time", version_time="r_time",
        version_order=["r_seq"], probe_id="pid", chunk_rows=chunk,
    ).select("pid", "amount", "r_time", "r_rate")
    want = brute_asof([(i, k, t, a) for i, k, t, a in [(i, k, t, a) for i, (k, t, a) in enumerate(probes)]],
                      versions)
    assert Counter(tuple(r) for r in got.collect()) == want


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(versions=version_rows, chunk=st.sampled_from([1, 5, None]))
def test_version_ranges_tile_time(spark, versions, chunk):
    vdf = spark.createDataFrame(
        [(k, _ts(t), r, i) for i, (k, t, r) in enumerate(versions)],
        "key string, time timestamp, rate int, seq long",
    )
    got = version_ranges(vdf, key="key", time="time", order=["seq"], chunk_rows=chunk).collect()
    want = {}
    for seq, (k, t, r) in enumerate(versions):
        if k is not None and t is not None:
            want[(k, t)] = r
    rows = {(r["key"], r["valid_from"]): (r["valid_to"], r["rate"]) for r in got}
    assert set(rows) == {(k, _ts(t)) for k, t in want}
    for (k, t), r in want.items():
        later = sorted(u for kk, u in want if kk == k and u > t)
        assert rows[(k, _ts(t))] == (_ts(later[0]) if later else None, r)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=st.lists(st.tuples(st.sampled_from(["a", "a", "b", None]), st.integers(-5, 5)), max_size=40),
       width=st.sampled_from([1, 3, 1000, None]))
def test_running_totals_match_brute_force(spark, rows, width):
    df = spark.createDataFrame([(k, i, x) for i, (k, x) in enumerate(rows)], "k string, seq long, x long")
    got = running_totals(
        df, partition_by=["k"], order_by=["seq"], bucket=F.floor(F.col("seq") / F.lit(width).cast("int")),
        sums={"s": F.col("x")}, maxes={"m": F.col("x")}, previous={"p": F.col("x")},
    ).collect()
    acc, best, prev = {}, {}, {}
    want = {}
    for i, (k, x) in enumerate(rows):
        acc[k] = acc.get(k, 0) + x
        best[k] = max(best.get(k, x), x)
        want[i] = (acc[k], best[k], prev.get(k))
        prev[k] = x
    assert {r["seq"]: (r["s"], r["m"], r["p"]) for r in got} == want


def test_running_totals_shuffle_no_values_beside_their_columns(spark):
    log = spark.sql("SELECT id AS t, id % 3 AS k, id AS x FROM range(30)")
    run = running_totals(log, partition_by=["k"], order_by=["t"], bucket=F.floor(F.col("t") / 5), sums={"total": F.col("x") * 2}, previous={"last": F.col("x") + 1})
    want = {t: (sum(2 * x for x in range(t % 3, t + 1, 3)), t - 2 if t > 2 else None) for t in range(30)}
    assert {r["t"]: (r["total"], r["last"]) for r in run.collect()} == want
    shuffled = run._jdf.queryExecution().optimizedPlan().toString().partition("RepartitionByExpression")[2]
    assert "Union" in shuffled and "x#" in shuffled.partition("Aggregate")[0]
    assert " * 2" not in shuffled.partition("Aggregate")[0]
