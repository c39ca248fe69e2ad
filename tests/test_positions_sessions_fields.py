"""Start positions, visits and the inventory of JSON fields."""

from __future__ import annotations

import json
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from streamfold.operators.prefix import with_busy_slices
from streamfold.plans import currency, messages
from streamfold.sources.topics import Position, after_position, last_position
from tests.oracle import assert_same_rows, spark_rows
from tests.replay import write_parts

PARTS = ("tiny", "odd")


@pytest.mark.parametrize("which", PARTS)
def test_main_job_from_the_default_position(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same_rows(currency.orders_at_rate_from_position(spark, folder), currency.ORDERS_AT_RATE_FROM_POSITION_SQL, folder)


def test_position_parts_messages_of_one_instant(spark):
    log = spark.sql("SELECT timestamp_millis(1000 + id div 4) AS ingest_time, id AS msg_id FROM range(12)")
    ids = lambda df: sorted(r["msg_id"] for r in df.collect())
    assert ids(after_position(log, Position(1_001_000, 5))) == list(range(6, 12))
    assert ids(after_position(log, Position(1_000_000, 2), Position(1_001_000, 4))) == [3, 4]
    assert ids(after_position(log, None)) == list(range(12))
    assert last_position(log) == Position(1_002_000, 11)
    assert last_position(log, F.timestamp_millis(F.lit(1001))) == Position(1_000_000, 3)
    assert last_position(log.where("false")) is None


def test_each_run_starts_where_the_last_one_ended(spark, tiny, tmp_path):
    topics, out = str(tmp_path / "topics"), str(tmp_path / "out")
    logs = {t: spark.read.parquet(f"{tiny}/{t}.parquet") for t in (currency.ORDERS, currency.RATES)}
    run = lambda: spark_rows(currency.orders_at_rate_from_position(spark, topics, {}, out))
    want, cuts = [], ["2026-03-03", "2026-03-06 12:00:00", "2026-03-10"]
    for n, (low, high) in enumerate(zip(["2026-03-01", *cuts], cuts)):
        parts = {t: log.where((F.col("ingest_time") >= low) & (F.col("ingest_time") < high)) for t, log in logs.items()}
        for topic, part in parts.items():
            write_parts(part, f"{topics}/{topic}.parquet", [], first=n)
        want = spark_rows(currency.orders_at_rate_in_force_batch(parts[currency.ORDERS], parts[currency.RATES]))
        assert Counter(run()) == Counter(want) and want
    assert run() == []


def test_busy_keys_are_those_over_a_chunk(spark):
    # Of key k there are k rows, and 9 have no key.
    log = spark.sql("SELECT nullif(k, 9) AS k, n AS t FROM (SELECT id AS k, explode(sequence(1, id)) AS n FROM range(1, 13))")
    cut = with_busy_slices(log, log, ["k"], "t", chunk_rows=5).groupBy("k").agg(F.count("_slice").alias("cut"), F.countDistinct("_slice").alias("slices"))
    assert {r["k"]: (r["cut"], r["slices"]) for r in cut.collect()} == {k if k != 9 else None: (k, -(-k // 5)) if k > 5 else (0, 0) for k in range(1, 13)}


def json_type(value) -> str:
    names = {str: "string", bool: "boolean", dict: "object", list: "array", type(None): "null"}
    return names.get(type(value), "number")


def plain_inventory(rows) -> dict:
    """Fields by topic, name and type from ``(msg_id, topic, record_time, value)``."""
    found = defaultdict(list)
    for msg_id, topic, time, value in {r[0]: r for r in rows}.values():
        try:
            # Python also reads NaN and other white space, JSON does not.
            fields = json.loads(value.strip(" \t\r\n"), parse_constant=lambda c: 1 / 0)
        except (ValueError, AttributeError, ZeroDivisionError):
            continue
        if isinstance(fields, dict):
            for name, v in fields.items():
                found[topic, name, json_type(v)].append(time)
    return {k: (len(t), min(t), max(t)) for k, t in found.items()}


@pytest.mark.parametrize("which", PARTS)
def test_fields_of_unknown_topics(spark, request, which):
    folder = request.getfixturevalue(which)
    got = {tuple(r)[:3]: tuple(r)[3:] for r in messages.topic_field_inventory(spark, folder).collect()}
    raw = spark.read.parquet(f"{folder}/raw_messages.parquet").select("msg_id", "topic", "record_time", "value")
    assert got == plain_inventory(map(tuple, raw.collect())) and got


# Messages made up for the test; the second list holds what is not one object.
OBJECTS = ['{"a": 1, "a": "x", "b": {"c": 1, "c": 2}, "": null}', ' \t{"A": [1], "n": -1.5e3, "big": 1e400}\r\n', "{}", '{"a": true, "a": {"a": 1}}', '{"a": "5"}', '{"\\u0061": 5}']
OTHERS = [None, "", "1", "[{}]", '{"x": 1} {"y": 2}', '{"x": 1}] [{"y": 2}', '{"x": 1}], {"y": 2}', '{"x": 1}, {"y": 2}', '{"x": 1}, "y": {"z": 2}', '{"x": 1}} {"y": {"z": 1}']
OTHERS += ["{'x': 1}", '{"x": NaN}', '{"x": 1', ' {"x": 1}', '{"x": 01}', '{"x": 1,}', '{"x": 1} // {}']


def test_only_whole_objects_have_fields(spark, tmp_path):
    rng = random.Random(1)
    rows = [(k, rng.choice("st"), k, v) for k, v in enumerate(OBJECTS + OTHERS)]
    raw = spark.createDataFrame(rows + rows[:4], "msg_id long, topic string, at long, value string").withColumn("record_time", F.timestamp_seconds("at"))
    raw.write.parquet(f"{tmp_path}/raw_messages.parquet")
    got = {tuple(r)[:4] for r in messages.topic_field_inventory(spark, str(tmp_path)).collect()}
    assert got == {(*k, n) for k, (n, *_) in plain_inventory(rows).items()} and len(got) > 6


def test_declared_records_are_whole_objects(spark):
    from streamfold.sources.envelope import decode_records

    df = spark.createDataFrame([(v,) for v in OTHERS[1:]], "value string")
    assert {r["_status"] for r in decode_records(df, [("x", "bigint")]).collect()} == {"not_object"}
