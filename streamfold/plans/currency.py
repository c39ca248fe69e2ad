"""Orders priced at the currency rate in force.

Topics: ``currency_rates`` (rate versions: update_time, currency, rate,
proctime) and ``currency_orders`` (order_time, amount, currency, proctime),
both with the broker envelope ``msg_id, ingest_time``.  ``proctime`` is the
event time.  A rate row is a version of its currency from its proctime on;
an order takes the version of the same currency text with the greatest
proctime at or before its own, ties going to the later arrival.

Every job here is one as-of join (``operators.asof.asof_join``) followed by
ordinary projections and aggregations, so Spark plans one large shuffle by
(currency, time bucket) plus partial aggregates.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamfold.functions.scalars import times64, utc_day
from streamfold.operators.asof import asof_join, latest_per_time, snapshot_at, version_ranges
from streamfold.operators.changelog import current_row_changelog
from streamfold.operators.stats import approx_percentiles
from streamfold.session import file_system, scratch_path, use_utc
from streamfold.sources.topics import (
    ARRIVAL,
    Position,
    after_position,
    distinct_messages,
    last_position,
    read_topic,
    split_not_null,
)

RATES = "currency_rates"
ORDERS = "currency_orders"

# Watermark delays of the rate-in-force job: orders 5 s, rates 10 s.
ORDER_DELAY = "5 seconds"
RATE_DELAY = "10 seconds"

ASOF_COLUMNS = [
    "order_time",
    "o_amount",
    "o_currency",
    "o_proctime",
    "update_time",
    "r_currency",
    "r_rate",
    "r_proctime",
]


def rate_versions(rates: DataFrame) -> DataFrame:
    """Rate log renamed for the join: update_time, r_currency, r_rate, r_proctime."""
    return rates.select(
        "update_time",
        F.col("currency").alias("r_currency"),
        F.col("rate").alias("r_rate"),
        F.col("proctime").alias("r_proctime"),
        F.col("ingest_time").alias("r_ingest_time"),
        F.col("msg_id").alias("r_msg_id"),
    )


def order_probes(orders: DataFrame) -> DataFrame:
    """Order log renamed for the join: order_time, o_amount, o_currency, o_proctime, o_ingest_time."""
    return orders.select(
        F.col("msg_id"),
        "order_time",
        F.col("amount").alias("o_amount"),
        F.col("currency").alias("o_currency"),
        F.col("proctime").alias("o_proctime"),
        F.col("ingest_time").alias("o_ingest_time"),
    )


def orders_with_rate(orders: DataFrame, rates: DataFrame, how: str = "inner") -> DataFrame:
    """Each order message (once) with the rate version in force at its proctime."""
    return asof_join(
        order_probes(orders),
        rate_versions(rates),
        probe_key="o_currency",
        version_key="r_currency",
        probe_time="o_proctime",
        version_time="r_proctime",
        version_order=["r_ingest_time", "r_msg_id"],
        probe_id="msg_id",
        how=how,
    )


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    use_utc(spark)
    return read_topic(spark, data_dir, ORDERS), read_topic(spark, data_dir, RATES)


def orders_at_rate_in_force_batch(orders: DataFrame, rates: DataFrame) -> DataFrame:
    """The main job over two logs: matched orders as an insert-only changelog.

    Rows breaking the declared ``currency NOT NULL`` are set aside (see
    ``quarantined_rows``); they could not match anyway.
    """
    orders_ok, _ = split_not_null(orders, ["currency"])
    rates_ok, _ = split_not_null(rates, ["currency"])
    return orders_with_rate(orders_ok, rates_ok).select(*ASOF_COLUMNS, F.lit("+I").alias("op"))


def quarantined_rows(orders: DataFrame, rates: DataFrame) -> DataFrame:
    """Messages of both topics that break ``currency NOT NULL``, with msg_id."""
    _, bad_orders = split_not_null(orders, ["currency"])
    _, bad_rates = split_not_null(rates, ["currency"])
    return (
        bad_orders.select(F.lit(ORDERS).alias("topic"), "msg_id", "ingest_time", "violated")
        .unionByName(bad_rates.select(F.lit(RATES).alias("topic"), "msg_id", "ingest_time", "violated"))
        .dropDuplicates(["topic", "msg_id"])
    )


def rate_job_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine table of the main job: messages breaking ``currency NOT NULL``."""
    orders, rates = _inputs(spark, data_dir)
    return quarantined_rows(orders, rates)


def orders_at_rate_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order priced at the currency rate in force at its event time, as an
    insert-only changelog (``op`` is ``+I``), read from the earliest record."""
    orders, rates = _inputs(spark, data_dir)
    return orders_at_rate_in_force_batch(orders, rates)


# Without a position, the job below starts with what arrived from here on.
DEFAULT_START = dt.datetime(2026, 3, 5)


def _last_run(spark: SparkSession, folder: str) -> tuple[int, dict[str, Position]]:
    """Number of the last complete run (-1 if none) and the positions that it reached."""
    fs, stored = file_system(spark, folder)
    if not fs.exists(stored):
        return -1, {}
    # One row for each run and topic.
    runs = spark.read.schema("topic string, arrival_us long, msg_id long, run int").parquet(folder)
    rows = runs.where(F.col("run") == (runs.agg(F.max("run")).first()[0])).collect()
    return (rows[0]["run"] if rows else -1), {r["topic"]: Position(r["arrival_us"], r["msg_id"]) for r in rows}


def orders_at_rate_from_position(
    spark: SparkSession,
    data_dir: str,
    positions: Mapping[str, Position | None] | None = None,
    target: str | None = None,
) -> DataFrame:
    """The main job started at a position in each topic: what was sent after it, priced.

    ``positions`` names the last message already read of each topic (``None``: start
    with the first); by default that is the last one before ``DEFAULT_START``.
    Earlier messages are unknown to the run, rates included.

    ``target`` (by default a new folder) gets the changelog of each run and, after
    that, the positions reached; the next run there starts from these.  A run that
    fails is done again from its start and replaces what it left, so no message is
    lost or read twice.  Returns this run's changelog.
    """
    use_utc(spark)
    target = target or scratch_path(spark, "orders-from-position")
    logs = {topic: read_topic(spark, data_dir, topic) for topic in (ORDERS, RATES)}
    last, reached = _last_run(spark, f"{target}/positions")
    if last >= 0:
        positions = reached
    elif positions is None:
        positions = {topic: last_position(log, _instant(DEFAULT_START)) for topic, log in logs.items()}
    ends = {topic: last_position(log) for topic, log in logs.items()}
    orders, rates = (after_position(log, positions.get(topic), ends[topic]) for topic, log in logs.items())
    changelog = f"{target}/changelog/run={last + 1}"
    orders_at_rate_in_force_batch(orders, rates).write.mode("overwrite").parquet(changelog)
    rows = [(topic, *end) for topic, end in ends.items() if end]
    spark.createDataFrame(rows, "topic string, arrival_us long, msg_id long").coalesce(1).write.mode("overwrite").parquet(
        f"{target}/positions/run={last + 1}"
    )
    return spark.read.parquet(changelog)


def orders_before_their_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders that arrived before the rate in force at their time did.

    A stream may have priced these at an older rate, or not yet; every order that it
    priced wrongly is among them.  Run the backfill of their days to revise them.
    """
    orders, rates = _inputs(spark, data_dir)
    late = orders_with_rate(orders, rates).where(F.col("r_ingest_time") > F.col("o_ingest_time"))
    return late.select(
        "msg_id",
        F.col("o_currency").alias("currency"),
        "o_proctime",
        "r_proctime",
        F.col("r_msg_id").alias("rate_msg_id"),
        (F.unix_millis("r_ingest_time") - F.unix_millis("o_ingest_time")).alias("behind_ms"),
    )


def converted_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each matched order with amount times rate as a 64-bit integer."""
    orders, rates = _inputs(spark, data_dir)
    return orders_with_rate(orders, rates).select(
        "msg_id",
        "o_currency",
        "o_proctime",
        "o_amount",
        "r_rate",
        "r_proctime",
        times64("o_amount", "r_rate").alias("converted"),
    )


def converted_order_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """One grand total of amount times rate over the matched orders."""
    orders, rates = _inputs(spark, data_dir)
    return orders_with_rate(orders, rates).agg(F.sum(times64("o_amount", "r_rate")).alias("amount"))


def matched_order_amount_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """One grand total of the amounts of orders that found a rate."""
    orders, rates = _inputs(spark, data_dir)
    return orders_with_rate(orders, rates).agg(F.sum(F.col("o_amount").cast("long")).alias("amount"))


def orders_without_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order message the as-of join drops, with the reason.

    The left form of the same join: together with ``converted_orders`` the
    rows cover every order message exactly once.
    """
    orders, rates = _inputs(spark, data_dir)
    joined = orders_with_rate(orders, rates, how="left")
    reason = (
        F.when(F.col("o_currency").isNull(), "null_currency")
        .when(F.col("o_proctime").isNull(), "null_proctime")
        .otherwise("no_rate")
    )
    return joined.where(F.col("r_proctime").isNull()).select(
        "msg_id",
        F.col("o_currency").alias("currency"),
        F.col("o_proctime").alias("proctime"),
        F.col("o_amount").alias("amount"),
        reason.alias("reason"),
    )


def converted_revenue_per_currency_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched orders, amount and converted amount per currency and UTC day."""
    orders, rates = _inputs(spark, data_dir)
    return (
        orders_with_rate(orders, rates)
        .groupBy(F.col("o_currency").alias("currency"), utc_day("o_proctime").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum(F.col("o_amount").cast("long")).alias("amount_total"),
            F.sum(times64("o_amount", "r_rate")).alias("converted_total"),
        )
    )


def orders_per_rate_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each rate version, the number and total amount of orders it priced."""
    orders, rates = _inputs(spark, data_dir)
    priced = (
        orders_with_rate(orders, rates)
        .groupBy(F.col("r_currency").alias("currency"), F.col("r_proctime").alias("valid_from"))
        .agg(F.count(F.lit(1)).alias("orders"), F.sum(F.col("o_amount").cast("long")).alias("amount_total"))
    )
    versions = latest_per_time(rates, "currency", "proctime", list(ARRIVAL)).select(
        "currency", F.col("proctime").alias("valid_from"), "rate"
    )
    return versions.join(priced, ["currency", "valid_from"], "left").select(
        "currency",
        "valid_from",
        "rate",
        F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
        "amount_total",
    )


def rate_version_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """History per currency: each rate with the interval in which it is in force."""
    use_utc(spark)
    rates = read_topic(spark, data_dir, RATES)
    return version_ranges(rates, key="currency", time="proctime", order=list(ARRIVAL)).select(
        "currency", "valid_from", "valid_to", "rate", "update_time"
    )


DEFAULT_SNAPSHOT_AT = dt.datetime(2026, 3, 5, 12, 0, 0)
DEFAULT_REVALUE_AT = dt.datetime(2026, 3, 8, 23, 59, 59, 999000)


def _instant(t: dt.datetime | str) -> Column:
    if isinstance(t, str):
        return F.lit(t).cast("timestamp")
    return F.lit(t.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp")


def rates_in_force_at(
    spark: SparkSession, data_dir: str, at: dt.datetime | str = DEFAULT_SNAPSHOT_AT
) -> DataFrame:
    """Snapshot of the rate table at instant ``at`` (UTC): one row per currency."""
    use_utc(spark)
    rates = read_topic(spark, data_dir, RATES)
    return snapshot_at(rates, key="currency", time="proctime", order=list(ARRIVAL), at=_instant(at)).select(
        "currency", "rate", "proctime", "update_time"
    )


def orders_revalued_at(
    spark: SparkSession, data_dir: str, at: dt.datetime | str = DEFAULT_REVALUE_AT
) -> DataFrame:
    """Every order message revalued at the rate in force at one instant.

    The snapshot holds one row per currency; Spark's adaptive planner sees
    its real size and broadcasts it when small, else sort-merge joins with
    skew splitting of a hot currency.
    """
    use_utc(spark)
    orders = distinct_messages(read_topic(spark, data_dir, ORDERS).where(F.col("currency").isNotNull()))
    rates = read_topic(spark, data_dir, RATES)
    snap = snapshot_at(rates, key="currency", time="proctime", order=list(ARRIVAL), at=_instant(at)).select(
        "currency", "rate"
    )
    return orders.join(snap, "currency").select(
        "msg_id", "currency", "amount", "rate", times64("amount", "rate").alias("revalued")
    )


def rate_age_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p50/p90/p99 per currency of the applied rate's age (seconds)."""
    orders, rates = _inputs(spark, data_dir)
    age = (F.unix_millis("o_proctime") - F.unix_millis("r_proctime")) / F.lit(1000.0)
    matched = orders_with_rate(orders, rates).select(F.col("o_currency").alias("currency"), age.alias("age"))
    return approx_percentiles(matched, ["currency"], "age", {"p50": 0.5, "p90": 0.9, "p99": 0.99}, count_as="orders")


def approx_order_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 of order amount per currency."""
    use_utc(spark)
    usable = read_topic(spark, data_dir, ORDERS).where(F.col("currency").isNotNull() & F.col("amount").isNotNull())
    values = distinct_messages(usable.select("msg_id", "currency", "amount"))
    return approx_percentiles(values, ["currency"], "amount", {"p50": 0.5, "p90": 0.9, "p99": 0.99}, count_as="n")


def backfill_day(orders: DataFrame, rates: DataFrame, day: dt.date | str) -> DataFrame:
    """Matched orders whose proctime falls on UTC ``day``, with column ``day``.

    The probe side is filtered to the day (pushed into the Parquet scan);
    rates are limited to those before the day's end, so a rate set on an
    earlier day prices the day's first orders.
    """
    day = dt.date.fromisoformat(day) if isinstance(day, str) else day
    start = dt.datetime.combine(day, dt.time())
    end = start + dt.timedelta(days=1)
    lo, hi = _instant(start), _instant(end)
    day_orders = orders.where((F.col("proctime") >= lo) & (F.col("proctime") < hi))
    day_rates = rates.where(F.col("proctime") < hi)
    return orders_with_rate(day_orders, day_rates).select(*ASOF_COLUMNS, F.lit(day).alias("day"))


def daily_backfill_orders_at_rate(
    spark: SparkSession,
    data_dir: str,
    days: list[dt.date | str] | None = None,
    target: str | None = None,
) -> DataFrame:
    """Backfill days of priced orders into a day-partitioned table.

    Each listed day (default: every day with orders) is computed on its own
    and overwrites only its partition; a day that has no priced orders any more
    becomes empty.  Returns the table as stored.
    """
    orders, rates = _inputs(spark, data_dir)
    target = target or scratch_path(spark, "orders-at-rate-by-day")
    if days is None:
        # One row for each calendar day.
        found = orders.select(utc_day("proctime").alias("day")).where("day is not null").distinct()
        days = sorted(row["day"] for row in found.collect())
        if not days:
            return orders_with_rate(orders, rates).select(*ASOF_COLUMNS, utc_day("o_proctime").alias("day"))
    for day in days:
        backfill_day(orders, rates, day).drop("day").write.mode("overwrite").parquet(f"{target}/day={day}")
    # Partition values come back typed by inference; state the type.
    return spark.read.parquet(target).select(*ASOF_COLUMNS, F.col("day").cast("date").alias("day"))


# DuckDB statements stating what the jobs above return, over the topic
# tables registered as views under their own names.  Tests compare them.
_ORDERS_ONCE = "SELECT * FROM currency_orders QUALIFY row_number() OVER (PARTITION BY msg_id) = 1"
_RATE_VERSIONS = (
    "SELECT * FROM currency_rates WHERE currency IS NOT NULL AND proctime IS NOT NULL "
    "QUALIFY row_number() OVER (PARTITION BY currency, proctime ORDER BY ingest_time DESC, msg_id DESC) = 1"
)
_MATCHED = f"""
  SELECT o.msg_id, o.order_time, o.amount AS o_amount, o.currency AS o_currency,
         o.proctime AS o_proctime, r.update_time, r.currency AS r_currency,
         r.rate AS r_rate, r.proctime AS r_proctime, r.msg_id AS rate_msg_id,
         epoch_ms(r.ingest_time) - epoch_ms(o.ingest_time) AS behind_ms,
         r.ingest_time > o.ingest_time AS rate_came_later
  FROM ({_ORDERS_ONCE}) o ASOF JOIN ({_RATE_VERSIONS}) r
    ON o.currency = r.currency AND o.proctime >= r.proctime"""

ORDERS_AT_RATE_IN_FORCE_SQL = f"""
SELECT order_time, o_amount, o_currency, o_proctime, update_time, r_currency, r_rate,
       r_proctime, '+I' AS op
FROM ({_MATCHED})"""

_FROM_START = """SELECT * FROM {table} WHERE ingest_time >= TIMESTAMPTZ '2026-03-05 00:00:00+00'"""
ORDERS_AT_RATE_FROM_POSITION_SQL = f"""
WITH currency_orders AS ({_FROM_START.format(table="main.currency_orders")}),
     currency_rates AS ({_FROM_START.format(table="main.currency_rates")})
SELECT * FROM ({ORDERS_AT_RATE_IN_FORCE_SQL})"""

CONVERTED_ORDERS_SQL = f"""
SELECT msg_id, o_currency, o_proctime, o_amount, r_rate, r_proctime,
       CAST(o_amount AS BIGINT) * r_rate AS converted
FROM ({_MATCHED})"""

CONVERTED_ORDER_TOTAL_SQL = f"""
SELECT CAST(sum(CAST(o_amount AS BIGINT) * r_rate) AS BIGINT) AS amount FROM ({_MATCHED})"""

MATCHED_ORDER_AMOUNT_TOTAL_SQL = f"""
SELECT CAST(sum(o_amount) AS BIGINT) AS amount FROM ({_MATCHED})"""

ORDERS_BEFORE_THEIR_RATE_SQL = f"""
SELECT msg_id, o_currency AS currency, o_proctime, r_proctime, rate_msg_id, behind_ms
FROM ({_MATCHED}) WHERE rate_came_later"""

ORDERS_WITHOUT_RATE_SQL = f"""
SELECT o.msg_id, o.currency, o.proctime, o.amount,
       CASE WHEN o.currency IS NULL THEN 'null_currency'
            WHEN o.proctime IS NULL THEN 'null_proctime' ELSE 'no_rate' END AS reason
FROM ({_ORDERS_ONCE}) o
WHERE o.msg_id NOT IN (SELECT msg_id FROM ({_MATCHED}))"""

CONVERTED_REVENUE_PER_CURRENCY_DAY_SQL = f"""
SELECT o_currency AS currency, CAST(timezone('UTC', o_proctime) AS DATE) AS day,
       count(*) AS orders, CAST(sum(o_amount) AS BIGINT) AS amount_total,
       CAST(sum(CAST(o_amount AS BIGINT) * r_rate) AS BIGINT) AS converted_total
FROM ({_MATCHED}) GROUP BY 1, 2"""

ORDERS_PER_RATE_VERSION_SQL = f"""
SELECT v.currency, v.proctime AS valid_from, v.rate,
       count(m.msg_id) AS orders, CAST(sum(m.o_amount) AS BIGINT) AS amount_total
FROM ({_RATE_VERSIONS}) v
LEFT JOIN ({_MATCHED}) m ON m.r_currency = v.currency AND m.r_proctime = v.proctime
GROUP BY 1, 2, 3"""

RATE_VERSION_RANGES_SQL = f"""
SELECT currency, proctime AS valid_from,
       lead(proctime) OVER (PARTITION BY currency ORDER BY proctime) AS valid_to,
       rate, update_time
FROM ({_RATE_VERSIONS})"""

RATES_IN_FORCE_AT_SQL = f"""
SELECT currency, rate, proctime, update_time FROM ({_RATE_VERSIONS})
WHERE proctime <= TIMESTAMPTZ '2026-03-05 12:00:00+00'
QUALIFY row_number() OVER (PARTITION BY currency ORDER BY proctime DESC) = 1"""

ORDERS_REVALUED_AT_SQL = f"""
WITH snap AS (
  SELECT currency, rate FROM ({_RATE_VERSIONS})
  WHERE proctime <= TIMESTAMPTZ '2026-03-08 23:59:59.999+00'
  QUALIFY row_number() OVER (PARTITION BY currency ORDER BY proctime DESC) = 1)
SELECT o.msg_id, o.currency, o.amount, s.rate, CAST(o.amount AS BIGINT) * s.rate AS revalued
FROM ({_ORDERS_ONCE}) o JOIN snap s ON o.currency = s.currency"""

DAILY_BACKFILL_ORDERS_AT_RATE_SQL = f"""
SELECT order_time, o_amount, o_currency, o_proctime, update_time, r_currency, r_rate,
       r_proctime, CAST(timezone('UTC', o_proctime) AS DATE) AS day
FROM ({_MATCHED})"""


# The week the topic logs cover, used as the default span of minute series.
SERIES_START = dt.datetime(2026, 3, 2)
SERIES_END = dt.datetime(2026, 3, 9)


def rate_series_per_minute(
    spark: SparkSession,
    data_dir: str,
    start: dt.datetime = SERIES_START,
    end: dt.datetime = SERIES_END,
) -> DataFrame:
    """Rate in force per currency at the end of every minute in ``[start, end)``.

    For minute ``m`` the row is the version with the greatest proctime before
    ``m + 1 minute``.  Each version covers the minutes from the one holding
    its proctime up to the minute before the one holding the next version's
    proctime; ``version_ranges`` gives those bounds and ``sequence`` expands
    them, so the output is generated from one row per version (a version
    covers at most the span's minutes) and never from a grid join.
    """
    use_utc(spark)
    rates = read_topic(spark, data_dir, RATES)
    ranges = version_ranges(rates, key="currency", time="proctime", order=list(ARRIVAL))
    lo, hi = _instant(start), _instant(end)
    last_minute = F.timestamp_seconds(F.unix_seconds(hi) - 60)
    first = F.greatest(F.date_trunc("minute", "valid_from"), lo)
    stop = F.least(
        F.coalesce(F.date_trunc("minute", "valid_to") - F.expr("INTERVAL 1 MINUTE"), last_minute), last_minute
    )
    return (
        ranges.where(first <= stop)
        .select(
            "currency",
            F.explode(F.sequence(first, stop, F.expr("INTERVAL 1 MINUTE"))).alias("minute"),
            "rate",
            F.col("valid_from").alias("proctime"),
        )
    )


def daily_average_rates(spark: SparkSession, data_dir: str, end: dt.datetime = SERIES_END) -> DataFrame:
    """Opening, highest, lowest, closing and time-weighted average rate per currency and
    UTC day, for booking a day's orders at one rate.

    A rate is in force until the currency's next one, the newest until ``end``; it
    counts in every day that it reaches.  Under a null rate there is no rate:
    ``covered_s`` says for how many seconds of the day there was one.
    """
    use_utc(spark)
    rates = read_topic(spark, data_dir, RATES).where(F.col("proctime") < _instant(end))
    ranges = version_ranges(rates, key="currency", time="proctime", order=list(ARRIVAL)).where(F.col("rate").isNotNull())
    until = F.coalesce("valid_to", _instant(end))
    # One row for each day that a version reaches; a range that ends at midnight has no part of the next day.
    last = F.to_date(F.timestamp_micros(F.unix_micros(until) - 1))
    parts = ranges.select("currency", "rate", "valid_from", until.alias("until"), F.explode(F.sequence(F.to_date("valid_from"), last)).alias("day"))
    midnight = F.col("day").cast("timestamp")
    since = F.greatest("valid_from", midnight)
    parts = parts.withColumn("since", since).withColumn(
        "seconds", (F.unix_micros(F.least("until", F.date_add("day", 1).cast("timestamp"))) - F.unix_micros(since)) / F.lit(1e6)
    )
    return parts.groupBy("currency", "day").agg(
        F.min_by("rate", "since").alias("open_rate"),
        F.max("rate").alias("high_rate"),
        F.min("rate").alias("low_rate"),
        F.max_by("rate", "since").alias("close_rate"),
        (F.sum(F.col("rate") * F.col("seconds")) / F.sum("seconds")).alias("avg_rate"),
        F.sum("seconds").alias("covered_s"),
    )


def rate_update_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per currency: distinct version times, first and last, longest gap (s)."""
    use_utc(spark)
    rates = read_topic(spark, data_dir, RATES)
    ranges = version_ranges(rates, key="currency", time="proctime", order=list(ARRIVAL))
    gap = (F.unix_micros("valid_to") - F.unix_micros("valid_from")) / F.lit(1e6)
    return ranges.groupBy("currency").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("valid_from").alias("first_time"),
        F.max("valid_from").alias("last_time"),
        F.max(gap).alias("max_gap_s"),
    )


def rate_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current rate per currency as a change stream with retractions."""
    use_utc(spark)
    log = read_topic(spark, data_dir, RATES)
    rates = distinct_messages(log)
    return current_row_changelog(
        rates,
        key="currency",
        time="proctime",
        value="rate",
        id_col="msg_id",
        order=list(ARRIVAL),
    ).select("msg_id", "op", "currency", "rate", "proctime")


def converted_total_per_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched orders and converted total per currency (batch form of the
    streaming running total)."""
    orders, rates = _inputs(spark, data_dir)
    return (
        orders_with_rate(orders, rates)
        .groupBy(F.col("o_currency").alias("currency"))
        .agg(F.count(F.lit(1)).alias("orders"), F.sum(times64("o_amount", "r_rate")).alias("converted_total"))
    )


ORDER_LOG_COLUMNS = ["msg_id", "ingest_time", "order_time", "amount", "currency", "proctime"]


def merge_new_messages(spark: SparkSession, batch: DataFrame, target: str, key: str = "msg_id") -> DataFrame:
    """Append to the table at ``target`` the messages of ``batch`` it lacks.

    Messages already stored (same ``key``) are skipped with an anti join, so
    rerunning a batch or loading overlapping batches leaves the table as it
    is.  The write is one Spark job: it commits all its files or none.
    """
    fresh = distinct_messages(batch, key)
    fs, stored = file_system(spark, target)
    if fs.exists(stored):  # otherwise the first batch creates it
        fresh = fresh.join(spark.read.parquet(target).select(key), key, "left_anti")
    fresh.write.mode("append").parquet(target)
    return spark.read.parquet(target)


def order_log_dedup(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Clean order table: each broker record once, merged in by msg_id."""
    use_utc(spark)
    orders = read_topic(spark, data_dir, ORDERS).select(*ORDER_LOG_COLUMNS)
    target = target or scratch_path(spark, "order-log")
    return merge_new_messages(spark, orders, target).select(*ORDER_LOG_COLUMNS)


RATE_SERIES_PER_MINUTE_SQL = f"""
WITH grid AS (
  SELECT currency, m AS minute
  FROM (SELECT DISTINCT currency FROM ({_RATE_VERSIONS})),
       generate_series(TIMESTAMPTZ '2026-03-02 00:00:00+00', TIMESTAMPTZ '2026-03-08 23:59:00+00',
                       INTERVAL 1 MINUTE) s(m))
SELECT g.currency, g.minute, r.rate, r.proctime
FROM grid g ASOF JOIN ({_RATE_VERSIONS}) r
  ON g.currency = r.currency AND g.minute + INTERVAL 1 MINUTE > r.proctime"""

DAILY_AVERAGE_RATES_SQL = f"""
WITH r AS (SELECT currency, rate, proctime AS a, coalesce(lead(proctime) OVER (PARTITION BY currency ORDER BY proctime),
                                                      TIMESTAMPTZ '2026-03-09 00:00:00+00') AS b
           FROM ({_RATE_VERSIONS}) WHERE proctime < TIMESTAMPTZ '2026-03-09 00:00:00+00'),
d AS (SELECT r.*, d, greatest(a, d) AS since, epoch_us(least(b, d + INTERVAL 1 DAY)) - epoch_us(greatest(a, d)) AS us
      FROM r, generate_series(TIMESTAMPTZ '2026-01-01 00:00:00+00', TIMESTAMPTZ '2026-03-08 00:00:00+00', INTERVAL 1 DAY) s(d)
      WHERE rate IS NOT NULL AND a < d + INTERVAL 1 DAY AND b > d)
SELECT currency, CAST(timezone('UTC', d) AS DATE) AS day, arg_min(rate, since) AS open_rate, max(rate) AS high_rate,
       min(rate) AS low_rate, arg_max(rate, since) AS close_rate, sum(rate * us::DOUBLE) / sum(us) AS avg_rate, sum(us) / 1e6 AS covered_s
FROM d GROUP BY 1, 2"""

RATE_UPDATE_GAPS_SQL = f"""
WITH v AS (SELECT currency, proctime,
                  lead(proctime) OVER (PARTITION BY currency ORDER BY proctime) AS nxt
           FROM ({_RATE_VERSIONS}))
SELECT currency, count(*) AS versions, min(proctime) AS first_time, max(proctime) AS last_time,
       max(epoch_us(nxt) - epoch_us(proctime)) / 1e6 AS max_gap_s
FROM v GROUP BY 1"""

CONVERTED_TOTAL_PER_CURRENCY_SQL = f"""
SELECT o_currency AS currency, count(*) AS orders,
       CAST(sum(CAST(o_amount AS BIGINT) * r_rate) AS BIGINT) AS converted_total
FROM ({_MATCHED}) GROUP BY 1"""

ORDER_LOG_DEDUP_SQL = f"""
SELECT msg_id, ingest_time, order_time, amount, currency, proctime FROM ({_ORDERS_ONCE})"""

RATE_JOB_QUARANTINE_SQL = """
SELECT DISTINCT 'currency_orders' AS topic, msg_id, ingest_time, 'currency' AS violated
FROM currency_orders WHERE currency IS NULL
UNION ALL
SELECT DISTINCT 'currency_rates', msg_id, ingest_time, 'currency' FROM currency_rates WHERE currency IS NULL"""
