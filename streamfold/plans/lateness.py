"""How late event time runs behind arrival, to choose watermark delays.

``lateness_profile`` measures, per event-time topic, the lag between broker
arrival (``ingest_time``) and the payload's event time.  ``late_rows_report``
replays each as-of job input's watermark (greatest event time among earlier
arrivals minus the job's delay) and counts the rows that arrive behind it:
rows a streaming job would have to treat as late.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamfold.functions.scalars import time_from_text
from streamfold.operators.prefix import running_totals, time_slice
from streamfold.operators.stats import exact_percentiles
from streamfold.session import use_utc
from streamfold.sources.topics import ARRIVAL, read_topic


def _ms(c: str) -> Column:
    return F.unix_millis(F.col(c))


# Event-time column of each topic, as epoch milliseconds.
EVENT_TIME_MS = {
    "currency_rates": lambda: _ms("proctime"),
    "currency_orders": lambda: _ms("proctime"),
    "person_profiles": lambda: _ms("pProctime"),
    "person_transactions": lambda: _ms("piProctime"),
    "site_users": lambda: F.col("registertime"),
    "page_views": lambda: F.col("viewtime"),
}

# Watermark delays (ms) of the two as-of jobs' inputs.
ASOF_DELAYS_MS = {
    "currency_rates": 10_000,
    "currency_orders": 5_000,
    "person_profiles": 5_000,
    "person_transactions": 5_000,
}


def _event_log(spark: SparkSession, data_dir: str, tables) -> DataFrame:
    """All listed topics' messages, once each, as (table_name, arrival, event ms)."""
    parts = []
    for name in tables:
        df = read_topic(spark, data_dir, name)
        parts.append(
            df.select(
                F.lit(name).alias("table_name"),
                "msg_id",
                "ingest_time",
                EVENT_TIME_MS[name]().cast("long").alias("event_ms"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.dropDuplicates(["table_name", "msg_id"])


def lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic: count, exact nearest-rank p50/p90/p99, max and tail counts of
    the arrival lag in milliseconds (negative when the event is ahead)."""
    use_utc(spark)
    log = _event_log(spark, data_dir, EVENT_TIME_MS)
    lags = log.where(F.col("event_ms").isNotNull()).select(
        "table_name", (_ms("ingest_time") - F.col("event_ms")).alias("lag")
    )
    ranks = exact_percentiles(
        lags,
        ["table_name"],
        "lag",
        {"p50": 0.5, "p90": 0.9, "p99": 0.99},
        count_as="messages",
        extra={
            "max_lag": lambda v, c: F.max(v),
            "over_5s": lambda v, c: F.sum(F.when(v > 5_000, c).otherwise(0)).cast("long"),
            "over_20s": lambda v, c: F.sum(F.when(v > 20_000, c).otherwise(0)).cast("long"),
        },
    )
    return ranks.select(
        "table_name",
        "messages",
        F.col("p50").cast("long").alias("p50"),
        F.col("p90").cast("long").alias("p90"),
        F.col("p99").cast("long").alias("p99"),
        "max_lag",
        "over_5s",
        "over_20s",
    )


def watermark_marks(spark: SparkSession, data_dir: str, delays_ms: dict[str, int] = ASOF_DELAYS_MS) -> DataFrame:
    """Each message with event time, the watermark it met on arrival, and ``late``.

    The watermark is per topic: the greatest event time among the topic's
    earlier arrivals minus its delay.  The running maximum runs in arrival-
    time slices (``operators.prefix``), so a large
    topic is not one task.
    """
    use_utc(spark)
    log = _event_log(spark, data_dir, delays_ms)
    delay = F.create_map(*[x for k, v in delays_ms.items() for x in (F.lit(k), F.lit(v))])
    marked = running_totals(
        log,
        partition_by=["table_name"],
        order_by=list(ARRIVAL),
        bucket=time_slice("ingest_time"),
        maxes={"_seen": F.col("event_ms")},
        include_current=False,
    )
    watermark = F.col("_seen") - delay[F.col("table_name")]
    return marked.where(F.col("event_ms").isNotNull()).select(
        "table_name",
        "msg_id",
        "event_ms",
        watermark.alias("watermark_ms"),
        F.coalesce(F.col("event_ms") < watermark, F.lit(False)).alias("late"),
    )


def late_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per as-of input topic: messages with an event time and how many were late."""
    return (
        watermark_marks(spark, data_dir)
        .groupBy("table_name")
        .agg(F.count(F.lit(1)).alias("messages"), F.sum(F.col("late").cast("long")).alias("late_rows"))
    )


# DuckDB statements stating what the jobs above return, over the topic
# tables registered as views under their own names.  Tests compare them.
def _once(table: str, event: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, msg_id, ingest_time, {event} AS event_ms "
        f"FROM {table} QUALIFY row_number() OVER (PARTITION BY msg_id) = 1"
    )


_EVENTS = " UNION ALL ".join(
    [
        _once("currency_rates", "epoch_ms(proctime)"),
        _once("currency_orders", "epoch_ms(proctime)"),
        _once("person_profiles", "epoch_ms(pProctime)"),
        _once("person_transactions", "epoch_ms(piProctime)"),
        _once("site_users", "registertime"),
        _once("page_views", "viewtime"),
    ]
)

LATENESS_PROFILE_SQL = f"""
WITH l AS (SELECT table_name, epoch_ms(ingest_time) - event_ms AS lag FROM ({_EVENTS})
           WHERE event_ms IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY lag) AS rn,
             count(*) OVER (PARTITION BY table_name) AS n FROM l)
SELECT table_name, any_value(n) AS messages,
       min(lag) FILTER (WHERE rn = greatest(ceil(0.5 * n), 1)) AS p50,
       min(lag) FILTER (WHERE rn = greatest(ceil(0.9 * n), 1)) AS p90,
       min(lag) FILTER (WHERE rn = greatest(ceil(0.99 * n), 1)) AS p99,
       max(lag) AS max_lag,
       count(*) FILTER (WHERE lag > 5000) AS over_5s, count(*) FILTER (WHERE lag > 20000) AS over_20s
FROM r GROUP BY 1"""

LATE_ROWS_REPORT_SQL = f"""
WITH e AS (SELECT * FROM ({_EVENTS}) WHERE table_name IN
             ('currency_rates', 'currency_orders', 'person_profiles', 'person_transactions')),
m AS (SELECT *, max(event_ms) OVER (PARTITION BY table_name ORDER BY ingest_time, msg_id
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                - CASE WHEN table_name = 'currency_rates' THEN 10000 ELSE 5000 END AS wm
      FROM e)
SELECT table_name, count(*) AS messages, count(*) FILTER (WHERE event_ms < wm) AS late_rows
FROM m WHERE event_ms IS NOT NULL GROUP BY 1"""


# Topics whose producer writes its own clock as text, and that text's column.
PRODUCER_TIME_TEXT = {"currency_rates": "update_time", "currency_orders": "order_time"}


def producer_time_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How usable the producers' own clock text is, per topic.

    Per topic (messages once each): ``messages``; ``text_form`` (parsed as
    ``yyyy-MM-dd HH:mm:ss[.SSS]Z`` or its ISO form), ``epoch_form`` (a bare
    epoch-millisecond number), ``unusable`` (empty, null or other text); and,
    over the parsed ones, ``max_skew_ms``: the largest distance between the
    producer clock and the event time ``proctime``.
    """
    use_utc(spark)
    parts = []
    for name, column in PRODUCER_TIME_TEXT.items():
        df = read_topic(spark, data_dir, name).select(
            F.lit(name).alias("table_name"), "msg_id", F.col(column).alias("text"), "proctime"
        )
        parts.append(df)
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    rows = rows.dropDuplicates(["table_name", "msg_id"])
    as_text = time_from_text("text")
    as_any = time_from_text("text", epoch_unit="ms")
    skew = F.abs(F.unix_millis(as_any) - F.unix_millis("proctime"))
    return rows.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(as_text).alias("text_form"),
        (F.count(as_any) - F.count(as_text)).alias("epoch_form"),
        (F.count(F.lit(1)) - F.count(as_any)).alias("unusable"),
        F.max(skew).alias("max_skew_ms"),
    )
