"""Seeded generators: deterministic, uniform, and usable as stream inputs."""

from __future__ import annotations

import time
from collections import Counter

from pyspark.sql import functions as F

from streamfold.operators.window_join import window_join
from streamfold.sources import generate as records
from streamfold.sources.generate import generate, generate_stream
from streamfold.streaming import jobs

# Values made up for the test.
NAMES, JOB_TITLES, ACCOUNTS = ("ada", "ben", "cyd"), ("cook", "pilot"), ("daily", "savings", "loan")
person_record = records.person_record(NAMES, JOB_TITLES)
transaction_record = records.transaction_record(NAMES, ACCOUNTS)


def test_same_rows_whatever_the_partitioning(spark):
    a = generate(spark, 5000, transaction_record, seed=7, partitions=3).collect()
    b = generate(spark, 5000, transaction_record, seed=7, partitions=11).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    c = generate(spark, 5000, transaction_record, seed=8).collect()
    assert sorted(map(tuple, a)) != sorted(map(tuple, c))


def test_fields_are_uniform_over_their_values(spark):
    rows = generate(spark, 60_000, transaction_record, seed=1).collect()
    names = Counter(r["name"] for r in rows)
    accounts = Counter(r["accountName"] for r in rows)
    amounts = [r["amount"] for r in rows]
    assert set(names) == set(NAMES) and set(accounts) == set(ACCOUNTS)
    assert max(names.values()) < 1.1 * min(names.values())
    assert min(amounts) >= 1 and max(amounts) <= 10_000
    people = Counter(r["jobTitle"] for r in generate(spark, 8000, person_record, seed=1).collect())
    assert set(people) == set(JOB_TITLES)


def test_window_join_of_generated_streams(spark, tmp_path):
    people = generate_stream(spark, 50, person_record, seed=1).withWatermark("timestamp", "0 seconds")
    txs = generate_stream(spark, 50, transaction_record, seed=2).withWatermark("timestamp", "0 seconds")
    p = people.select(F.col("name").alias("p_name"), "jobTitle", F.col("timestamp").alias("p_time"))
    t = txs.select(F.col("name").alias("t_name"), "accountName", "amount", F.col("timestamp").alias("t_time"))
    pairs = window_join(p, t, left_key="p_name", right_key="t_name", left_time="p_time", right_time="t_time",
                        size_seconds=2)
    # The generator never ends: run a few micro-batches, then stop.
    q = jobs.start(pairs, str(tmp_path / "pairs"), str(tmp_path / "ckpt"), trigger={"processingTime": "1 second"})
    try:
        deadline = time.time() + 60
        while len(q.recentProgress) < 4 and time.time() < deadline:
            time.sleep(0.5)
    finally:
        q.stop()
    rows = spark.read.parquet(str(tmp_path / "pairs")).collect()
    assert rows and all(r["p_name"] == r["t_name"] for r in rows)
