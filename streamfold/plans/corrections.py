"""Corrections of the streaming as-of jobs: rows emitted before their version arrived.

The streams price an order, and give a transaction its job title, once.  A rate or
profile that arrives after that, though it was in force, changes nothing there.  The
job here lists those rows from the stored topics and restates the days concerned,
so that the stored results equal the joins over all input.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamfold.functions.scalars import utc_day
from streamfold.operators.two_times import missed_versions
from streamfold.plans import currency, persons
from streamfold.plans.lateness import ASOF_DELAYS_MS
from streamfold.session import file_system, scratch_path, use_utc
from streamfold.sources.topics import distinct_messages, read_topic


@dataclass(frozen=True)
class StreamedJoin:
    """An as-of job: its two topics, their key and times, and its join over stored logs."""

    probes: str
    versions: str
    key: str
    probe_time: str
    version_time: str
    join: Callable[[DataFrame, DataFrame], DataFrame]
    joined_time: str


JOBS = {
    "orders": StreamedJoin(
        currency.ORDERS, currency.RATES, "currency", "proctime", "proctime", currency.orders_with_rate, "o_proctime"
    ),
    "transactions": StreamedJoin(
        persons.TRANSACTIONS, persons.PROFILES, "name", "piProctime", "pProctime", persons.transactions_with_profile, "piProctime"
    ),
}


def _timed(log: DataFrame, key: str, time: str) -> DataFrame:
    """Messages with key and time, once each, as the two-time join takes them."""
    keyed = log.where(F.col(key).isNotNull() & F.col(time).isNotNull())
    return distinct_messages(keyed.select("msg_id", key, time, "ingest_time")).select(
        F.col("msg_id").alias("id"), F.col(key).alias("key"), F.unix_micros(time).alias("time"), F.unix_micros("ingest_time").alias("arrival")
    )


def corrections(probes: DataFrame, versions: DataFrame, job: str) -> DataFrame:
    """Messages of one job that its stream matched before their right version had
    arrived: ``job, msg_id, day, used_version, right_version``."""
    how = JOBS[job]
    missed = missed_versions(
        _timed(probes, how.key, how.probe_time),
        _timed(versions, how.key, how.version_time),
        ASOF_DELAYS_MS[how.probes],
        ASOF_DELAYS_MS[how.versions],
    )
    return missed.select(
        F.lit(job).alias("job"),
        F.col("id").alias("msg_id"),
        utc_day(F.timestamp_micros("time")).alias("day"),
        F.col("used").alias("used_version"),
        F.col("right").alias("right_version"),
    )


def restate_days(probes: DataFrame, versions: DataFrame, job: str, results: str, days: DataFrame | None) -> None:
    """Write the join over all input into the table ``results``, partitioned by ``day``.

    Only the partitions of ``days(day)`` are replaced; ``None`` writes every day.
    """
    how = JOBS[job]
    if days is not None:
        # One row for each calendar day.
        probes = probes.join(F.broadcast(days.distinct()), utc_day(how.probe_time) == F.col("day"), "left_semi")
    joined = how.join(probes, versions)
    joined = joined.withColumn("day", utc_day(how.joined_time))
    joined.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(results)


def late_version_corrections(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Orders and transactions that the streams matched before their right rate or
    profile had arrived, with the days concerned restated.

    For each job, ``target`` (by default a new folder) gets a side table
    ``<job>/corrections`` and the result table ``<job>/results``, partitioned by day.
    In an existing result table only the listed days are replaced; a new one gets all
    days.  Running the job again leaves both as they are.
    """
    use_utc(spark)
    target = target or scratch_path(spark, "corrections")
    listed = []
    for job, how in JOBS.items():
        probes, versions = read_topic(spark, data_dir, how.probes), read_topic(spark, data_dir, how.versions)
        side, results = f"{target}/{job}/corrections", f"{target}/{job}/results"
        corrections(probes, versions, job).write.mode("overwrite").parquet(side)
        listed.append(spark.read.parquet(side))
        fs, stored = file_system(spark, results)
        restate_days(probes, versions, job, results, listed[-1].select("day") if fs.exists(stored) else None)
    return listed[0].unionByName(listed[1])


def _corrections_sql(job: str) -> str:
    how = JOBS[job]
    read = lambda table, time: (
        f"SELECT msg_id, {how.key} AS k, {time} AS t, ingest_time AS a FROM {table} "
        f"WHERE {how.key} IS NOT NULL AND {time} IS NOT NULL QUALIFY row_number() OVER (PARTITION BY msg_id) = 1"
    )
    first_from = lambda table: f"SELECT t, min(a) OVER (ORDER BY t DESC) AS first FROM {table}"
    delay = lambda table: f"INTERVAL {ASOF_DELAYS_MS[table]} MILLISECOND"
    return f"""
SELECT '{job}' AS job, msg_id, CAST(timezone('UTC', t) AS DATE) AS day, used_version, right_version FROM (
  WITH p AS MATERIALIZED ({read(how.probes, how.probe_time)}), v AS MATERIALIZED ({read(how.versions, how.version_time)}),
  e AS MATERIALIZED (SELECT p.*, greatest(p.a, x.first, y.first) AS emitted
        FROM p ASOF JOIN ({first_from('p')}) x ON p.t + {delay(how.probes)} <= x.t
               ASOF JOIN ({first_from('v')}) y ON p.t + {delay(how.versions)} <= y.t)
  SELECT e.msg_id, e.t, arg_max(v.msg_id, (v.t, v.a, v.msg_id)) FILTER (WHERE v.a <= e.emitted) AS used_version,
         arg_max(v.msg_id, (v.t, v.a, v.msg_id)) AS right_version
  FROM e JOIN v ON v.k = e.k AND v.t <= e.t GROUP BY e.msg_id, e.t)
WHERE used_version IS DISTINCT FROM right_version"""


LATE_VERSION_CORRECTIONS_SQL = " UNION ALL ".join(_corrections_sql(job) for job in JOBS)
