"""Rate series, gaps, changelog, lateness and de-duplication jobs."""

from __future__ import annotations

import pytest

from streamfold.plans import currency as cur
from streamfold.plans import lateness as lat
from tests.oracle import assert_same_rows, duck_rows

CASES = [
    (cur.rate_series_per_minute, cur.RATE_SERIES_PER_MINUTE_SQL),
    (cur.rate_update_gaps, cur.RATE_UPDATE_GAPS_SQL),
    (cur.converted_total_per_currency, cur.CONVERTED_TOTAL_PER_CURRENCY_SQL),
    (cur.order_log_dedup, cur.ORDER_LOG_DEDUP_SQL),
    (lat.lateness_profile, lat.LATENESS_PROFILE_SQL),
    (lat.late_rows_report, lat.LATE_ROWS_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), sql, data_dir)


def _replay_rate_changes(rows):
    """Brute force: keep the current row per currency, emit on change."""
    current = {}
    out = []
    for msg_id, cur_, rate, t in rows:
        if cur_ is None or t is None:
            continue
        old = current.get(cur_)
        if old is None:
            current[cur_] = (rate, t)
            out.append((msg_id, "+I", cur_, rate, t))
        elif t >= old[1]:
            current[cur_] = (rate, t)
            if rate != old[0]:
                out.append((msg_id, "-U", cur_, old[0], old[1]))
                out.append((msg_id, "+U", cur_, rate, t))
    return out


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_rate_changelog_matches_replay(spark, request, which):
    data_dir = request.getfixturevalue(which)
    rows = duck_rows(
        "SELECT msg_id, currency, rate, proctime FROM currency_rates "
        "QUALIFY row_number() OVER (PARTITION BY msg_id) = 1 ORDER BY ingest_time, msg_id",
        data_dir,
    )
    want = sorted(_replay_rate_changes(rows), key=repr)
    got = sorted((tuple(r) for r in cur.rate_changelog(spark, data_dir).collect()), key=repr)
    assert got == want


def test_dedup_merge_is_idempotent(spark, sf001, tmp_path):
    orders = spark.read.parquet(f"{sf001}/currency_orders.parquet").select(*cur.ORDER_LOG_COLUMNS)
    first = orders.where("ingest_time < '2026-03-05'")
    second = orders.where("ingest_time >= '2026-03-04'")
    target = str(tmp_path / "orders")
    cur.merge_new_messages(spark, first, target)
    cur.merge_new_messages(spark, second, target)
    table = cur.merge_new_messages(spark, orders, target)
    assert_same_rows(table.select(*cur.ORDER_LOG_COLUMNS), cur.ORDER_LOG_DEDUP_SQL, sf001)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_producer_time_report(spark, request, which):
    import datetime as dt

    data_dir = request.getfixturevalue(which)

    def parse(text):
        if text is None:
            return None, None
        t = text.strip()
        for fmt in ("%Y-%m-%d %H:%M:%S.%fZ", "%Y-%m-%dT%H:%M:%S.%fZ", "%Y-%m-%d %H:%M:%SZ", "%Y-%m-%dT%H:%M:%SZ"):
            try:
                return dt.datetime.strptime(t, fmt), "text"
            except ValueError:
                pass
        if t.isdigit() and t.isascii() and len(t) <= 15:
            return dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=int(t)), "epoch"
        return None, None

    got = {r["table_name"]: r.asDict() for r in lat.producer_time_report(spark, data_dir).collect()}
    for table, column in lat.PRODUCER_TIME_TEXT.items():
        rows = duck_rows(
            f"SELECT DISTINCT msg_id, {column}, proctime FROM {table}", data_dir
        )
        kinds = {"text": 0, "epoch": 0, None: 0}
        skews = []
        for _, text, proctime in rows:
            at, kind = parse(text)
            kinds[kind] += 1
            if at is not None and proctime is not None:
                skews.append(abs((at - proctime).total_seconds() * 1000))
        row = got[table]
        assert (row["messages"], row["text_form"], row["epoch_form"], row["unusable"]) == (
            len(rows), kinds["text"], kinds["epoch"], kinds[None])
        assert row["max_skew_ms"] == (round(max(skews)) if skews else None)
