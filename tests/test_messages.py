"""Raw-log jobs: record decoding, product catalog, text topic, start positions."""

from __future__ import annotations

import json

import pytest

from streamfold.plans import messages as msg
from streamfold.sources.envelope import PURCHASE_FIELDS, decode_records
from tests.oracle import assert_same_rows, duck_rows

CASES = [
    (msg.product_catalog_state, msg.PRODUCT_CATALOG_STATE_SQL),
    (msg.purchases_with_product, msg.PURCHASES_WITH_PRODUCT_SQL),
    (msg.purchase_amount_per_product, msg.PURCHASE_AMOUNT_PER_PRODUCT_SQL),
    (msg.purchase_amount_per_user, msg.PURCHASE_AMOUNT_PER_USER_SQL),
    (msg.replay_from_offsets, msg.REPLAY_FROM_OFFSETS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), sql, data_dir)


def _reason(value, fields):
    """Brute-force reject reason of one message by its record schema."""
    if value is None:
        return None
    try:
        obj = json.loads(value)
    except ValueError:
        return "not_object"
    if not isinstance(obj, dict):
        return "not_object"
    if any(name not in obj for name, _ in fields):
        return "missing_field"
    for name, kind in fields:
        v = obj[name]
        if v is None or kind == "string":
            continue
        if isinstance(v, bool) or isinstance(v, (dict, list)):
            return "bad_field"
        if kind in ("bigint", "int"):
            if isinstance(v, float):
                return "bad_field"
            try:
                n = int(str(v).strip())
            except ValueError:
                return "bad_field"
            if kind == "int" and not -(2**31) <= n < 2**31:
                return "bad_field"
        if kind == "double":
            try:
                float(str(v))
            except ValueError:
                return "bad_field"
    return None


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_rejects_match_brute_force(spark, request, which):
    data_dir = request.getfixturevalue(which)
    fields = {"purchases": msg.PURCHASE_FIELDS, "product": msg.PRODUCT_FIELDS}
    rows = duck_rows(
        "SELECT DISTINCT msg_id, topic, kafka_partition, kafka_offset, value FROM raw_messages "
        "WHERE topic IN ('purchases', 'product')",
        data_dir,
    )
    want = sorted(
        (m, t, p, o, r) for m, t, p, o, v in rows if (r := _reason(v, fields[t])) is not None
    )
    got = sorted(tuple(r) for r in msg.raw_message_rejects(spark, data_dir).collect())
    assert got == want


def test_decode_rules(spark):
    # Values made up for the test: one case per decoding rule.
    values = [
        '{"userId": 1, "productId": 2, "amount": 3.5}',
        '{"userId": "7", "productId": 2, "amount": "12.5"}',
        '{"UserId": 1, "productId": 2, "amount": 3.5}',
        '{"userId": 1, "productId": 2, "amount": 3.5, "coupon": "x"}',
        '{"userId": 1, "productId": 2, "amo',
        "not json",
        "[1, 2]",
        '{"userId": "abc", "productId": 2, "amount": 1}',
        '{"userId": 1, "productId": null, "amount": 1}',
        None,
    ]
    df = spark.createDataFrame([(v,) for v in values], "value string")
    got = [tuple(r) for r in decode_records(df, PURCHASE_FIELDS).select("_status", "userId", "productId", "amount").collect()]
    assert got == [
        ("ok", 1, 2, 3.5),
        ("ok", 7, 2, 12.5),
        ("missing_field", None, 2, 3.5),
        ("ok", 1, 2, 3.5),
        ("not_object", None, None, None),
        ("not_object", None, None, None),
        ("not_object", None, None, None),
        ("bad_field", None, 2, 1.0),
        ("ok", 1, None, 1.0),
        ("null_value", None, None, None),
    ]


def test_upper_case_full_mapping(spark):
    # Lines made up for the test: special cases of the Unicode full case mapping.
    lines = ["straße", "ﬁne", "ǆ", "istanbul", "", "ÀÉ déjà vu 123\t!", "ΐ"]
    df = spark.createDataFrame([(x,) for x in lines], "f0 string")
    got = [r[0] for r in msg.upper_case_lines(df).collect()]
    assert got == [x.upper() for x in lines]
    again = [r[0] for r in msg.upper_case_lines(spark.createDataFrame([(x,) for x in got], "f0 string")).collect()]
    assert again == got


def test_upper_case_topic(spark, sf001):
    got = sorted(r[0] for r in msg.upper_case_text_stream(spark, sf001).collect())
    rows = duck_rows(
        "SELECT value FROM raw_messages WHERE topic = 'stream1' AND value IS NOT NULL "
        "QUALIFY row_number() OVER (PARTITION BY msg_id) = 1",
        sf001,
    )
    assert got == sorted(r[0].upper() for r in rows)


def test_start_positions(spark, sf001):
    assert msg.replay_from_offsets(spark, sf001, "latest").count() == 0
    committed = {0: 100, 3: 5}
    got = sorted(tuple(r[:2]) for r in msg.replay_from_offsets(spark, sf001, "committed", committed).collect())
    rows = duck_rows(
        "SELECT DISTINCT kafka_partition, kafka_offset FROM raw_messages WHERE topic = 'purchases'", sf001
    )
    want = sorted((p, o) for p, o in rows if o >= committed.get(p, 0))
    assert got == want


def test_two_topics_split(spark, sf001):
    df = msg.two_topics_split(spark, sf001)
    by_topic = {r[0]: r[1] for r in df.groupBy("topic").count().collect()}
    rows = duck_rows(
        "SELECT topic, count(DISTINCT msg_id) FROM raw_messages WHERE topic IN ('purchases', 'product') "
        "AND value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT' GROUP BY 1",
        sf001,
    )
    assert by_topic == dict(rows)


def test_declared_table(spark):
    import pytest as _pytest

    from streamfold.sources.envelope import declare_table

    # Values made up for the test.
    values = [
        '{"id": 1, "name": "a", "price": 3}',
        '{"id": 2, "name": null, "price": 4}',
        '{"id": 3, "name": "c"}',
        "not json",
        None,
    ]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "msg_id long, value string")
    fields = (("id", "bigint"), ("name", "string"), ("price", "int"))
    rows, rejects = declare_table(df, fields, not_null=["name"])
    assert [(r["id"], r["name"], r["price"]) for r in rows.collect()] == [(1, "a", 3)]
    assert sorted((r["msg_id"], r["reason"]) for r in rejects.collect()) == [
        (1, "null_name"), (2, "missing_field"), (3, "not_object")
    ]
    strict, _ = declare_table(df, fields, not_null=["name"], on_error="fail")
    with _pytest.raises(Exception, match="rejected message"):
        strict.collect()


def test_decode_time_fields(spark):
    import datetime as dt

    # Values made up for the test.
    values = [
        '{"at": "2026-03-02 10:00:01.123Z", "ms": 1772445601123}',
        '{"at": "2026-03-02T10:00:01.123Z", "ms": "1772445601123"}',
        '{"at": 1772445601123, "ms": "soon"}',
    ]
    df = spark.createDataFrame([(v,) for v in values], "value string")
    got = decode_records(df, (("at", "timestamp"), ("ms", "timestamp_ms"))).collect()
    at = dt.datetime(2026, 3, 2, 10, 0, 1, 123000)
    assert [(r["_status"], r["at"], r["ms"]) for r in got] == [
        ("ok", at, at), ("ok", at, at), ("bad_field", None, None),
    ]
