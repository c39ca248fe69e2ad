"""Keyed purchase-topic jobs against DuckDB statements and a brute-force replay."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from streamfold.functions.scalars import strict_int
from streamfold.operators import prefix
from streamfold.plans import purchases as pu
from tests.oracle import assert_same_rows, duck_rows

CASES = [
    (pu.quantity_text_to_int, pu.QUANTITY_TEXT_TO_INT_SQL),
    (pu.latest_purchase_per_id, pu.LATEST_PURCHASE_PER_ID_SQL),
    (pu.upsert_item_value, pu.UPSERT_ITEM_VALUE_SQL),
    (pu.quantity_per_item_type, pu.QUANTITY_PER_ITEM_TYPE_SQL),
    (pu.keyed_quantity_per_item_type, pu.KEYED_QUANTITY_PER_ITEM_TYPE_SQL),
    (pu.running_sum_changes, pu.RUNNING_SUM_CHANGELOG_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), sql, data_dir)


def test_strict_int_cases(spark):
    # Quantity texts made up for the test, one per rule.
    texts = ["  7", "7 ", "+4", "-2", "007", "3.0", "1e3", "12,5", "abc", "", None,
             "０７", "99999999999", "2147483647", "-2147483648", "2147483648", "7\n", "\t7"]
    want = [7, 7, 4, -2, 7, None, None, None, None, None, None,
            None, None, 2147483647, -2147483648, None, None, None]
    df = spark.createDataFrame([(t,) for t in texts], "q string")
    got = [r[0] for r in df.select(strict_int("q")).collect()]
    assert got == want


def _replay_keyed_changes(rows):
    """Brute force: apply messages one by one to a dict and diff group states."""
    current = {}
    out = []

    def state(g):
        members = [r for r in current.values() if r[0] == g]
        qs = [r[1] for r in members if r[1] is not None]
        return len(members), (sum(qs) if qs else None)

    for msg_id, key, group, q, dead in rows:
        touched = set()
        if key in current:
            touched.add(current[key][0])
        if not dead:
            touched.add(group)
        before = {g: state(g) for g in touched}
        if dead:
            current.pop(key, None)
        else:
            current[key] = (group, q)
        for g in touched:
            after = state(g)
            if after != before[g]:
                out.append((msg_id, g, after[0], after[1]))
    return out


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_keyed_changes_match_replay(spark, request, which):
    data_dir = request.getfixturevalue(which)
    rows = duck_rows(
        f"SELECT msg_id, id, item_type, {pu._QTY}, tombstone FROM ({pu._ONCE}) ORDER BY ingest_time, msg_id",
        data_dir,
    )
    want = sorted(_replay_keyed_changes(rows), key=repr)
    got = sorted((tuple(r) for r in pu.keyed_quantity_changes(spark, data_dir).collect()), key=repr)
    assert got == want


def test_copies_and_previous_rows_share_a_shuffle(spark, odd):
    changes = pu.keyed_quantity_changes(spark, odd)
    changes.collect()
    plan = changes._jdf.queryExecution().executedPlan().toString().partition("Initial Plan")[0]
    # None by message id.
    assert set(re.findall(r"hashpartitioning\((\w+)#", plan)) == {"id", "item_type"}


@pytest.mark.parametrize("chunk", [None, 3, 1])
def test_keyed_changes_of_messages_sent_again(spark, tmp_path, monkeypatch, chunk):
    """Made-up messages: null item types and quantities, a delete, and each row three times."""
    if chunk:
        monkeypatch.setattr(prefix, "CHUNK_ROWS", chunk)
    rows = [(1, "a", "pen", "2", False), (2, "a", None, "3", False), (3, "b", None, None, False), (4, "a", None, "x", False), (5, "a", None, None, True), (6, "b", "", " 7 ", False)]
    log = spark.createDataFrame(rows * 3, "msg_id long, id string, item_type string, quantity string, tombstone boolean")
    log.withColumn("ingest_time", F.timestamp_seconds("msg_id")).write.parquet(f"{tmp_path}/purchase_updates.parquet")
    got = sorted((tuple(r) for r in pu.keyed_quantity_changes(spark, str(tmp_path)).collect()), key=repr)
    assert got == sorted(_replay_keyed_changes([(k, i, g, {"2": 2, "3": 3, " 7 ": 7}.get(q), t) for k, i, g, q, t in rows]), key=repr)
    assert len(got) == 8


def test_time_from_text(spark):
    import datetime as dt

    from streamfold.functions.scalars import time_from_text

    # Producer time texts made up for the test.
    texts = ["2026-03-02 10:00:01.123Z", "2026-03-02T10:00:01.123Z", "2026-03-02 10:00:01Z", "1772445601123", "", None,
             "yesterday"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    plain = [r[0] for r in df.select(time_from_text("t")).collect()]
    with_ms = [r[0] for r in df.select(time_from_text("t", epoch_unit="ms")).collect()]
    at = dt.datetime(2026, 3, 2, 10, 0, 1, 123000)
    assert plain == [at, at, at.replace(microsecond=0), None, None, None, None]
    assert with_ms[3] == dt.datetime(2026, 3, 2, 10, 0, 1, 123000)
