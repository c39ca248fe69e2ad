"""Hand-made edge cases of the join and changelog semantics.

All rows here are made up for the test: small keys, times in seconds and
values chosen to hit one rule each (inclusive bounds, ties, null versions,
unknown keys, windows closing, replaced and deleted keys).
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from streamfold.operators.asof import asof_join
from streamfold.operators.changelog import running_sum_changelog, upsert_group_changes
from streamfold.operators.window_join import window_join
from streamfold.streaming import jobs

BASE = dt.datetime(2026, 3, 2)


def _t(seconds):
    return BASE + dt.timedelta(seconds=seconds)


def test_asof_rules(spark):
    # Rates in arrival order: (currency, time, rate).
    rates = [("EUR", 100, 114), ("USD", 100, 102), ("EUR", 130, 116), ("JPY", 100, 1), ("JPY", 100, 2),
             ("USD", 150, None)]
    orders = [("EUR", 99), ("EUR", 100), ("EUR", 129), ("EUR", 131), ("USD", 120), ("USD", 160),
              ("JPY", 110), ("GBP", 120)]
    v = spark.createDataFrame([(c, _t(t), r, i) for i, (c, t, r) in enumerate(rates)],
                              "r_cur string, r_time timestamp, r_rate int, r_seq long")
    p = spark.createDataFrame([(i, c, _t(t)) for i, (c, t) in enumerate(orders)],
                              "id long, cur string, time timestamp")
    for chunk in (None, 1, 3):
        got = asof_join(p, v, probe_key="cur", version_key="r_cur", probe_time="time", version_time="r_time",
                        version_order=["r_seq"], probe_id="id", chunk_rows=chunk, how="left")
        rows = {r["id"]: (r["r_time"] is not None, r["r_rate"]) for r in got.collect()}
        assert rows == {
            0: (False, None),  # before the first version
            1: (True, 114),  # the bound is inclusive
            2: (True, 114),  # a later version is not visible
            3: (True, 116),
            4: (True, 102),  # keys are independent
            5: (True, None),  # the newest version wins even with a null rate
            6: (True, 2),  # the later arrival wins a tie
            7: (False, None),  # unknown key
        }


def test_window_join_late_rows_stream(spark, tmp_path):
    """20 s windows, 20 s delay, a restart between batches."""
    root, out = str(tmp_path / "in"), str(tmp_path / "out")
    batches = [
        ([("a", 101), ("z", 130)], [("a", 119), ("a", 120), ("y", 130)]),
        ([], [("a", 105)]),
        ([("z", 200)], [("y", 200)]),
        ([("a", 102)], [("a", 106)]),
    ]
    schema = "k string, t timestamp"
    got_after = []
    for n, (left, right) in enumerate(batches):
        for side, rows in (("left", left), ("right", right)):
            df = spark.createDataFrame([(k, _t(s)) for k, s in rows], schema)
            df.coalesce(1).write.mode("append").parquet(os.path.join(root, side))
        lstream = spark.readStream.schema(schema).parquet(os.path.join(root, "left"))
        rstream = spark.readStream.schema(schema).parquet(os.path.join(root, "right"))
        lw = lstream.select(F.col("k").alias("lk"), F.col("t").alias("lt")).withWatermark("lt", "20 seconds")
        rw = rstream.select(F.col("k").alias("rk"), F.col("t").alias("rt")).withWatermark("rt", "20 seconds")
        pairs = window_join(lw, rw, left_key="lk", right_key="rk", left_time="lt", right_time="rt", size_seconds=20)
        jobs.run_available(pairs.select("lk", "lt", "rt"), os.path.join(out, "pairs"), os.path.join(out, "ckpt"))
        got = spark.read.parquet(os.path.join(out, "pairs")).collect()
        got_after.append(sorted(((r["lt"] - BASE).seconds, (r["rt"] - BASE).seconds) for r in got))
    assert got_after[0] == [(101, 119)]  # 120 is in the next window
    assert got_after[1] == [(101, 105), (101, 119)]  # behind the watermark, but the window is open
    assert got_after[2] == got_after[1]
    assert got_after[3] == got_after[1]  # the window has closed: (102, 106) never pairs


def test_upsert_sum_changes(spark):
    # (id, item type, quantity) in two batches; a tombstone deletes id 4.
    rows = [(1, "book", 2), (2, "book", 3), (3, "pen", 5), (4, "ink", 1),
            (1, "book", 10), (2, "pen", 3), (4, None, None)]
    df = spark.createDataFrame(
        [(i, rid, item, q, rid == 4 and item is None, BASE) for i, (rid, item, q) in enumerate(rows)],
        "msg_id long, id long, item_type string, q long, dead boolean, ingest_time timestamp",
    )
    changes = upsert_group_changes(
        df, row_key="id", group="item_type", value=F.col("q"), deleted=F.col("dead"),
        id_col="msg_id", order=["ingest_time", "msg_id"],
    )
    last = {}
    for r in sorted(changes.collect(), key=lambda r: r["msg_id"]):
        last[r["item_type"]] = (r["current_rows"], r["total"])
    assert last == {"book": (1, 10), "pen": (2, 8), "ink": (0, None)}


def test_sum_changelog(spark):
    # The input (book, 2), (pen, 5), (book, 3), (pen, 0).
    df = spark.createDataFrame(
        [(0, "book", 2, BASE), (1, "pen", 5, BASE), (2, "book", 3, BASE), (3, "pen", 0, BASE)],
        "msg_id long, item string, q int, ingest_time timestamp",
    )
    got = running_sum_changelog(df, key="item", value=F.col("q"), id_col="msg_id",
                                order=["ingest_time", "msg_id"])
    assert sorted(map(tuple, got.collect())) == [
        (0, "+I", "book", 2), (1, "+I", "pen", 5), (2, "+U", "book", 5), (2, "-U", "book", 2),
    ]
