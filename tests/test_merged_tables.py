"""Upsert tables merged batch by batch: only touched parts are written."""

from __future__ import annotations

import os
import random

from streamfold.streaming import tables

KIND = "id long, at long, name string, gone boolean"


def test_a_batch_rewrites_the_parts_of_its_keys(spark, tmp_path):
    root, rng, state = str(tmp_path / "table"), random.Random(6), {}
    written = lambda n: sorted(os.listdir(f"{root}/data/v={n:012d}")) if os.path.exists(f"{root}/data/v={n:012d}") else []
    merge = lambda rows, n: tables.merge_by_key(spark, root, spark.createDataFrame(rows, KIND), n, keys=["id"], order=["at"], deleted="gone", parts=8)
    batches = [[(k, 0, "first", False) for k in range(100)]]
    batches += [[(rng.randrange(100), rng.randrange(1, 9), f"n{n}", rng.random() < 0.3) for _ in range(3)] for n in range(4)]
    for n, rows in enumerate(batches):
        # Of equal times in a batch or over batches the greater row wins; times are made unique.
        rows = [(i, t * 1000 + n * 10 + k, name, gone) for k, (i, t, name, gone) in enumerate(rows)]
        merge(rows, n)
        for i, t, name, gone in rows:
            if (t, name) >= state.get(i, (-1, ""))[:2]:
                state[i] = (t, name, gone)
        parts = [f for f in written(n) if f.startswith(tables.PART)]
        assert len(parts) == 8 if n == 0 else 1 <= len(parts) <= 3
        got = {(r["id"], r["at"], r["name"]) for r in tables.read_table(spark, root).collect()}
        assert got == {(i, t, name) for i, (t, name, gone) in state.items() if not gone}
    # A batch that runs again changes nothing.
    merge(rows, len(batches) - 1)
    assert {(r["id"], r["at"], r["name"]) for r in tables.read_table(spark, root).collect()} == got
    # An empty batch keeps the table, and what two manifests no longer name is gone.
    for n in (5, 6):
        merge([], n)
    assert tables.snapshots(spark, root) == list(range(7))
    assert {(r["id"], r["at"], r["name"]) for r in tables.read_table(spark, root).collect()} == got
    stored = sum(f.startswith(tables.PART) for v in os.listdir(f"{root}/data") for f in os.listdir(f"{root}/data/{v}"))
    assert stored == 8
