"""Seeded record generators, as distributed tables or streams.

For load tests and demos of the window joins: person records (name, job
title) and transaction records (name, account, amount 1..10,000), each field
drawn uniformly and independently.  A row's values are a hash of (seed,
row index, field), so any partitioning of ``spark.range`` gives the same
rows, and the generator scales with the cluster instead of running in one
thread.  The stream form uses Spark's ``rate-micro-batch`` source, whose
row indices are deterministic per micro-batch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_AMOUNT = 10_000


def pick(values: Sequence[str], index: Column, seed: int, field: str) -> Column:
    """Uniform choice from ``values`` by a hash of (seed, index, field)."""
    h = F.pmod(F.xxhash64(F.lit(seed), index, F.lit(field)), F.lit(len(values)))
    return F.element_at(F.array(*[F.lit(v) for v in values]), (h + 1).cast("int"))


def uniform_int(low: int, high: int, index: Column, seed: int, field: str) -> Column:
    """Uniform integer in ``[low, high]`` by a hash of (seed, index, field)."""
    return (F.pmod(F.xxhash64(F.lit(seed), index, F.lit(field)), F.lit(high - low + 1)) + low).cast("int")


def person_record(names: Sequence[str], job_titles: Sequence[str]) -> Callable[[Column, int], list[Column]]:
    """Records of people with one of the given names and job titles."""
    return lambda index, seed: [
        pick(names, index, seed, "name").alias("name"),
        pick(job_titles, index, seed, "job").alias("jobTitle"),
    ]


def transaction_record(names: Sequence[str], accounts: Sequence[str]) -> Callable[[Column, int], list[Column]]:
    """Records of transactions of the given names on the given accounts."""
    return lambda index, seed: [
        pick(names, index, seed, "name").alias("name"),
        pick(accounts, index, seed, "account").alias("accountName"),
        uniform_int(1, MAX_AMOUNT, index, seed, "amount").alias("amount"),
    ]


def generate(
    spark: SparkSession,
    rows: int,
    record: Callable[[Column, int], list[Column]],
    *,
    seed: int = 0,
    partitions: int | None = None,
) -> DataFrame:
    """A table of ``rows`` generated records: ``id`` plus the record's fields."""
    base = spark.range(0, rows, numPartitions=partitions) if partitions else spark.range(0, rows)
    return base.select("id", *record(F.col("id"), seed))


def generate_stream(
    spark: SparkSession,
    rows_per_batch: int,
    record: Callable[[Column, int], list[Column]],
    *,
    seed: int = 0,
) -> DataFrame:
    """A stream of generated records with their generation ``timestamp``."""
    source = (
        spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", rows_per_batch)
        .option("startTimestamp", 0)
        .load()
    )
    return source.select(F.col("value").alias("id"), "timestamp", *record(F.col("value"), seed))
