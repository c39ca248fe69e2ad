"""Kafka source rows map to the raw-log envelope; start options are well formed."""

from __future__ import annotations

import datetime as dt
import json

from streamfold.plans import messages
from streamfold.sources.envelope import decode_records, kafka_envelope, kafka_start_options


def test_kafka_rows_become_envelopes(spark):
    # Rows shaped like Spark's Kafka source output, made up for the test.
    rows = [
        (b"7", b'{"userId": 1, "productId": 7, "amount": 2.5}', "purchases", 0, 10, dt.datetime(2026, 3, 2)),
        (None, b"hello", "stream1", 1, 3, dt.datetime(2026, 3, 2)),
    ]
    df = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp")
    env = kafka_envelope(df)
    assert env.columns == ["msg_id", "topic", "kafka_partition", "kafka_offset", "record_time", "record_key", "value"]
    got = {r["topic"]: r for r in env.collect()}
    assert got["purchases"]["record_key"] == "7" and got["stream1"]["record_key"] is None
    assert got["stream1"]["value"] == "hello"
    # The mapped rows feed the same jobs as a stored log.
    decoded = messages.purchase_records(env).collect()
    assert [(r["userId"], r["productId"], r["amount"]) for r in decoded] == [(1, 7, 2.5)]


def test_start_options():
    assert kafka_start_options("earliest", "purchases") == {"startingOffsets": "earliest"}
    assert kafka_start_options("latest", "purchases") == {"startingOffsets": "latest"}
    committed = kafka_start_options("committed", "purchases", {0: 5, 3: 9})
    assert json.loads(committed["startingOffsets"]) == {"purchases": {"0": 5, "3": 9}}


def test_only_one_whole_object_decodes(spark):
    # Malformed messages, made up for the test.
    values = {
        '{"a": 1} xyz': "not_object",
        '{"a": 1} {"a": 2}': "not_object",
        '{"a": 1}, {"a": 2}': "not_object",
        '{"a": 1}]': "not_object",
        "{'a': 1}": "not_object",
        '[{"a": 1}]': "not_object",
        '{"a": "12.5d"}': "bad_field",
        '{"a": "NaN"}': "bad_field",
        '{"a": "Infinity"}': "bad_field",
        ' {"a": "12.5"}\n': "ok",
        '{"a": -1e2}': "ok",
        '{"b": 1}': "missing_field",
    }
    df = spark.createDataFrame([(v,) for v in values], "value string")
    got = {r["value"]: (r["_status"], r["a"]) for r in decode_records(df, [("a", "double")]).collect()}
    assert {v: s for v, (s, _) in got.items()} == values
    assert got[' {"a": "12.5"}\n'][1] == 12.5 and got['{"a": "NaN"}'][1] is None
