"""Person profiles and their transactions.

Topics: ``person_profiles`` (name, jobTitle, pProctime) and
``person_transactions`` (name, accountName, amount, transactionType,
piProctime), with the broker envelope ``msg_id, ingest_time``.

Two kinds of jobs: the job title *in force* at a transaction (an as-of join
of transactions against the profile history), and *window joins* pairing
profiles and transactions of the same name that fall in the same tumbling
window of broker time, arrival time or payload time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamfold.functions.scalars import utc_text
from streamfold.operators.asof import asof_join, version_ranges
from streamfold.operators.prefix import running_totals, time_slice
from streamfold.operators.window_join import window_fanout, window_join, window_number
from streamfold.session import stored, use_utc
from streamfold.sources.topics import ARRIVAL, distinct_messages, read_topic

PROFILES = "person_profiles"
TRANSACTIONS = "person_transactions"

# Window sizes (seconds) of the window joins and their watermark delay;
# the as-of job's watermark delay on both topics.
BROKER_WINDOW_SECONDS = 20
PROJECTED_WINDOW_SECONDS = 5
ARRIVAL_WINDOW_SECONDS = 2
WINDOW_DELAY_SECONDS = 20
ASOF_DELAY = "5 seconds"

TEXT_TIME = "yyyy-MM-dd HH:mm:ss.SSS"


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    use_utc(spark)
    return read_topic(spark, data_dir, PROFILES), read_topic(spark, data_dir, TRANSACTIONS)


def profile_versions(profiles: DataFrame) -> DataFrame:
    """Profile log as versions: personName, jobTitle, pProctime (+ arrival).

    The name column is renamed to ``personName`` so the joined rows keep
    both the transaction's and the profile's name.
    """
    renamed = profiles.withColumnsRenamed(
        {"name": "personName", "ingest_time": "p_ingest_time", "msg_id": "p_msg_id"}
    )
    return renamed.select("personName", "jobTitle", "pProctime", "p_ingest_time", "p_msg_id")


def transaction_probes(transactions: DataFrame) -> DataFrame:
    """Transaction log for the join: personInfoName and the payload."""
    return transactions.select(
        "msg_id",
        F.col("name").alias("personInfoName"),
        "accountName",
        "amount",
        "transactionType",
        "piProctime",
    )


def transactions_with_profile(
    transactions: DataFrame, profiles: DataFrame, how: str = "inner"
) -> DataFrame:
    """Each transaction message (once) with the profile version in force."""
    return asof_join(
        transaction_probes(transactions),
        profile_versions(profiles),
        probe_key="personInfoName",
        version_key="personName",
        probe_time="piProctime",
        version_time="pProctime",
        version_order=["p_ingest_time", "p_msg_id"],
        probe_id="msg_id",
        how=how,
    )


def transactions_with_job_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole job, batch form: each transaction with the job title in force."""
    profiles, transactions = _inputs(spark, data_dir)
    return transactions_with_profile(transactions, profiles).select(
        "personInfoName",
        "accountName",
        "amount",
        "transactionType",
        "piProctime",
        "personName",
        "jobTitle",
        "pProctime",
        F.lit("+I").alias("op"),
    )


def job_title_spend_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched transactions and their amount per job title in force."""
    profiles, transactions = _inputs(spark, data_dir)
    return (
        transactions_with_profile(transactions, profiles)
        .groupBy("jobTitle")
        .agg(F.count(F.lit(1)).alias("transactions"), F.sum("amount").alias("amount_total"))
    )


def transactions_without_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every transaction message with no profile in force, with the reason."""
    profiles, transactions = _inputs(spark, data_dir)
    joined = transactions_with_profile(transactions, profiles, how="left")
    reason = (
        F.when(F.col("personInfoName").isNull(), "null_name")
        .when(F.col("piProctime").isNull(), "null_time")
        .otherwise("no_profile")
    )
    return joined.where(F.col("pProctime").isNull()).select(
        "msg_id",
        F.col("personInfoName").alias("name"),
        "piProctime",
        "amount",
        reason.alias("reason"),
    )


HOUR_US = 3_600_000_000
DAY_US = 24 * HOUR_US


def transaction_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each transaction with the person's recent activity and job title at its time, as
    input for a fraud model.

    A transaction's history is what the same name did before its event time, late rows
    included; what comes later never changes its values.  ``count_1h``, ``count_24h``
    and ``volume_24h`` cover the history up to that long before, ``since_previous_s``
    and ``new_account`` all of it.

    The history of a name is cut by days.  A day's rows also stand in the next day as
    history, and one row carries the last time before; so a busy name is a task for
    each day, not one in all.
    """
    profiles, transactions = _inputs(spark, data_dir)
    keyed = transactions.where(F.col("name").isNotNull() & F.col("piProctime").isNotNull())
    rows = distinct_messages(keyed.select("msg_id", "name", "accountName", "amount", "piProctime"))
    at = F.unix_micros("piProctime")
    rows = rows.select("*", at.alias("at"), F.floor(at / F.lit(DAY_US)).alias("slice"), F.lit(1).alias("counts"))
    history = rows.select("name", "amount", "at", (F.col("slice") + 1).alias("slice"), "counts")
    earlier = Window.partitionBy("name").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    last = rows.groupBy("name", "slice").agg(F.max("at").alias("last"))
    last = last.select("name", "slice", F.max("last").over(earlier).alias("at"), F.lit(0).alias("counts")).where("at is not null")
    both = rows.unionByName(history, allowMissingColumns=True).unionByName(last, allowMissingColumns=True)
    before = Window.partitionBy("name", "slice").orderBy("at")
    hour, day = (before.rangeBetween(-us, -1) for us in (HOUR_US, DAY_US))
    ever = before.rangeBetween(Window.unboundedPreceding, -1)
    found = both.select(
        "msg_id",
        F.col("name").alias("t_name"),
        "accountName",
        "piProctime",
        "at",
        ((F.col("at") - F.max("at").over(ever)) / F.lit(1e6)).alias("since_previous_s"),
        F.coalesce(F.sum("counts").over(hour), F.lit(0)).alias("count_1h"),
        F.coalesce(F.sum("counts").over(day), F.lit(0)).alias("count_24h"),
        F.sum(F.abs("amount")).over(day).alias("volume_24h"),
    ).where("msg_id is not null")
    first = rows.where("accountName is not null").groupBy(F.col("name").alias("t_name"), "accountName").agg(F.min("at").alias("first_at"))
    found = found.join(first, ["t_name", "accountName"], "left").withColumn("new_account", F.col("first_at") == F.col("at"))
    # The as-of join reads its probes several times.
    titled = asof_join(
        stored(found.drop("at", "first_at"), "transaction-histories"),
        profile_versions(profiles),
        probe_key="t_name",
        version_key="personName",
        probe_time="piProctime",
        version_time="pProctime",
        version_order=["p_ingest_time", "p_msg_id"],
        probe_id="msg_id",
        how="left",
    )
    age = (F.unix_micros("piProctime") - F.unix_micros("pProctime")) / F.lit(1e6)
    kept = ["since_previous_s", "count_1h", "count_24h", "volume_24h", "new_account", "jobTitle"]
    return titled.select("msg_id", F.col("t_name").alias("name"), "piProctime", *kept, age.alias("profile_age_s"))


def person_version_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job-title history per person with the interval each version is in force."""
    profiles, _ = _inputs(spark, data_dir)
    return version_ranges(profiles, key="name", time="pProctime", order=list(ARRIVAL)).select(
        "name", "valid_from", "valid_to", "jobTitle"
    )


def _profile_side(profiles: DataFrame, time: str) -> DataFrame:
    # Rows that can never pair are dropped before the de-duplication shuffle
    # (copies of a message share their values, so the order does not matter).
    usable = profiles.where(F.col("name").isNotNull() & F.col(time).isNotNull())
    return distinct_messages(usable).select(
        F.col("name").alias("p_name"),
        "jobTitle",
        "pProctime",
        F.col(time).alias("p_time"),
    )


def _transaction_side(transactions: DataFrame, time: str) -> DataFrame:
    usable = transactions.where(F.col("name").isNotNull() & F.col(time).isNotNull())
    return distinct_messages(usable).select(
        F.col("name").alias("t_name"),
        "accountName",
        "amount",
        "transactionType",
        F.col(time).alias("t_time"),
    )


def profile_transaction_pairs(
    profiles: DataFrame, transactions: DataFrame, *, time: str, size_seconds: float
) -> DataFrame:
    """Window join of profile and transaction messages of the same name."""
    return window_join(
        _profile_side(profiles, time),
        _transaction_side(transactions, time),
        left_key="p_name",
        right_key="t_name",
        left_time="p_time",
        right_time="t_time",
        size_seconds=size_seconds,
    )


def person_transaction_window_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole job, batch form: pairs in the same 20 s window of broker time."""
    profiles, transactions = _inputs(spark, data_dir)
    pairs = profile_transaction_pairs(profiles, transactions, time="ingest_time", size_seconds=BROKER_WINDOW_SECONDS)
    return pairs.select(
        F.col("p_name").alias("name"),
        "jobTitle",
        "accountName",
        "amount",
        "transactionType",
        utc_text("pProctime", TEXT_TIME).alias("proctime"),
    )


def window_join_projected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction fields once per matching profile, 5 s broker-time windows."""
    profiles, transactions = _inputs(spark, data_dir)
    pairs = profile_transaction_pairs(
        profiles, transactions, time="ingest_time", size_seconds=PROJECTED_WINDOW_SECONDS
    )
    return pairs.select(F.col("t_name").alias("name"), "accountName", "amount", "transactionType")


def _window_sums(spark: SparkSession, data_dir: str, size_seconds: float, by: list[str]) -> DataFrame:
    """Pairs and their amounts of the broker-time window join per name, window and
    profile columns ``by``: the product of both sides' sums."""
    profiles, transactions = _inputs(spark, data_dir)
    keyed = lambda df: distinct_messages(df).where(F.col("name").isNotNull() & F.col("ingest_time").isNotNull()).withColumn(
        "_window", window_number("ingest_time", size_seconds)
    )
    people = keyed(profiles).groupBy("name", "_window", *by).agg(F.count(F.lit(1)).alias("people"))
    spent = keyed(transactions).groupBy("name", "_window").agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount"))
    return people.join(spent, ["name", "_window"]).select(
        "name",
        *by,
        (F.col("people") * F.col("n")).alias("pairs"),
        (F.col("people") * F.col("amount")).alias("amount_total"),
    )


def window_join_amount_per_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total amount per name over the rows of the 5 s projected window join.

    Pairs are not formed: a window's amounts count once for each profile in it."""
    sums = _window_sums(spark, data_dir, PROJECTED_WINDOW_SECONDS, [])
    return sums.groupBy("name").agg(F.sum("amount_total").alias("total"))


def window_join_amount_per_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs and amount per job title over the 20 s broker-time window join,
    from sums per window instead of pairs."""
    sums = _window_sums(spark, data_dir, BROKER_WINDOW_SECONDS, ["jobTitle"])
    return sums.groupBy("jobTitle").agg(F.sum("pairs").alias("pairs"), F.sum("amount_total").alias("amount_total"))


def window_join_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per side and pairs per name and 20 s window, without forming pairs."""
    profiles, transactions = _inputs(spark, data_dir)
    return window_fanout(
        _profile_side(profiles, "ingest_time"),
        _transaction_side(transactions, "ingest_time"),
        left_key="p_name",
        right_key="t_name",
        left_time="p_time",
        right_time="t_time",
        size_seconds=BROKER_WINDOW_SECONDS,
    ).select(
        F.col("key").alias("name"),
        "window_start",
        F.col("left_rows").alias("profiles"),
        F.col("right_rows").alias("transactions"),
        "pairs",
    )


def arrival_time_window_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs arriving in the same 2 s window of arrival time.

    Arrival time is the broker's ``ingest_time``, which stands for the wall
    clock at arrival and makes the result repeatable.
    """
    profiles, transactions = _inputs(spark, data_dir)
    pairs = profile_transaction_pairs(profiles, transactions, time="ingest_time", size_seconds=ARRIVAL_WINDOW_SECONDS)
    return pairs.select(F.col("p_name").alias("name"), "jobTitle", "accountName", "amount")


def payload_time_rows(
    profiles: DataFrame,
    transactions: DataFrame,
    size_seconds: float = BROKER_WINDOW_SECONDS,
    delay_seconds: float = WINDOW_DELAY_SECONDS,
) -> DataFrame:
    """Both topics' messages with their payload-time window and lateness.

    The watermark a row meets on arrival is the smaller, over the two
    topics, of the greatest event time among that topic's earlier arrivals,
    minus the delay (none until both topics have an earlier row).  A row is
    late when its window ends at or before that watermark.  The running
    maxima follow the global arrival order, computed in arrival-time
    slices with carry-in (``operators.prefix``), so no task sorts all rows.
    """
    p = profiles.select(
        F.lit(PROFILES).alias("topic"),
        "msg_id",
        "ingest_time",
        "name",
        F.col("pProctime").alias("event_time"),
        "jobTitle",
        F.col("pProctime").alias("pProctime"),
        F.lit(None).cast("string").alias("accountName"),
        F.lit(None).cast("double").alias("amount"),
        F.lit(None).cast("string").alias("transactionType"),
    )
    t = transactions.select(
        F.lit(TRANSACTIONS).alias("topic"),
        "msg_id",
        "ingest_time",
        "name",
        F.col("piProctime").alias("event_time"),
        F.lit(None).cast("string").alias("jobTitle"),
        F.lit(None).cast("timestamp").alias("pProctime"),
        "accountName",
        "amount",
        "transactionType",
    )
    is_p = F.col("topic") == PROFILES
    marked = running_totals(
        p.unionByName(t).where(F.col("event_time").isNotNull()),
        partition_by=[],
        order_by=[*ARRIVAL, "topic"],
        bucket=time_slice("ingest_time"),
        maxes={
            "_max_p": F.when(is_p, F.col("event_time")),
            "_max_t": F.when(~is_p, F.col("event_time")),
        },
        previous={"_last_id": F.col("msg_id"), "_last_topic": F.col("topic")},
        include_current=False,
    )
    # Copies of a message come right after it and change no maximum.
    once = marked.where(~(F.col("_last_id").eqNullSafe(F.col("msg_id")) & F.col("_last_topic").eqNullSafe(F.col("topic"))))
    delay_us = int(delay_seconds * 1_000_000)
    size_us = int(size_seconds * 1_000_000)
    # There is no watermark until both topics have an earlier row with a time.
    both_seen = F.col("_max_p").isNotNull() & F.col("_max_t").isNotNull()
    watermark_us = F.when(both_seen, F.least(F.unix_micros("_max_p"), F.unix_micros("_max_t")) - F.lit(delay_us))
    window = window_number("event_time", size_seconds)
    window_end_us = (window + F.lit(1)) * F.lit(size_us)
    late = F.coalesce(window_end_us <= watermark_us, F.lit(False))
    return once.select(
        "topic",
        "msg_id",
        "name",
        "jobTitle",
        "pProctime",
        "accountName",
        "amount",
        "transactionType",
        window.alias("_window"),
        F.timestamp_micros(watermark_us).alias("watermark"),
        late.alias("late"),
    )


def payload_time_window_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs in the same 20 s payload-time window, late rows left out."""
    profiles, transactions = _inputs(spark, data_dir)
    rows = payload_time_rows(profiles, transactions).where(~F.col("late"))
    p = rows.where(F.col("topic") == PROFILES).select(
        F.col("name").alias("p_name"), "jobTitle", "pProctime", F.col("_window").alias("p_window")
    )
    t = rows.where(F.col("topic") == TRANSACTIONS).select(
        F.col("name").alias("t_name"), "accountName", "amount", "transactionType", F.col("_window").alias("t_window")
    )
    pairs = p.join(t, (F.col("p_name") == F.col("t_name")) & (F.col("p_window") == F.col("t_window")))
    return pairs.select(
        F.col("p_name").alias("name"),
        "jobTitle",
        "accountName",
        "amount",
        "transactionType",
        utc_text("pProctime", TEXT_TIME).alias("proctime"),
    )


def payload_time_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Side table of the payload-time window join: late rows with msg_id,
    topic, name and the watermark they met on arrival."""
    profiles, transactions = _inputs(spark, data_dir)
    return payload_time_rows(profiles, transactions).where(F.col("late")).select(
        "topic", "msg_id", "name", "watermark"
    )


def payload_time_late_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per input of the payload-time window join: rows with an event time and
    how many of them were late."""
    profiles, transactions = _inputs(spark, data_dir)
    return (
        payload_time_rows(profiles, transactions)
        .groupBy("topic")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum(F.col("late").cast("long")).alias("late_rows"))
    )


# DuckDB statements stating what the jobs above return, over the topic
# tables registered as views under their own names.  Tests compare them.
_TX_ONCE = "SELECT * FROM person_transactions QUALIFY row_number() OVER (PARTITION BY msg_id) = 1"
_PROFILES_ONCE = "SELECT * FROM person_profiles QUALIFY row_number() OVER (PARTITION BY msg_id) = 1"
_PROFILE_VERSIONS = (
    "SELECT * FROM person_profiles WHERE name IS NOT NULL AND pProctime IS NOT NULL "
    "QUALIFY row_number() OVER (PARTITION BY name, pProctime ORDER BY ingest_time DESC, msg_id DESC) = 1"
)
_WITH_PROFILE = f"""
  SELECT t.msg_id, t.name AS personInfoName, t.accountName, t.amount, t.transactionType,
         t.piProctime, p.name AS personName, p.jobTitle, p.pProctime
  FROM ({_TX_ONCE}) t ASOF JOIN ({_PROFILE_VERSIONS}) p
    ON t.name = p.name AND t.piProctime >= p.pProctime"""

TRANSACTIONS_WITH_JOB_TITLE_SQL = f"""
SELECT personInfoName, accountName, amount, transactionType, piProctime, personName,
       jobTitle, pProctime, '+I' AS op
FROM ({_WITH_PROFILE})"""

JOB_TITLE_SPEND_TOTALS_SQL = f"""
SELECT jobTitle, count(*) AS transactions, sum(amount) AS amount_total
FROM ({_WITH_PROFILE}) GROUP BY jobTitle"""

TRANSACTIONS_WITHOUT_PROFILE_SQL = f"""
SELECT t.msg_id, t.name, t.piProctime, t.amount,
       CASE WHEN t.name IS NULL THEN 'null_name'
            WHEN t.piProctime IS NULL THEN 'null_time' ELSE 'no_profile' END AS reason
FROM ({_TX_ONCE}) t
WHERE t.msg_id NOT IN (SELECT msg_id FROM ({_WITH_PROFILE}))"""

PERSON_VERSION_RANGES_SQL = f"""
SELECT name, pProctime AS valid_from,
       lead(pProctime) OVER (PARTITION BY name ORDER BY pProctime) AS valid_to, jobTitle
FROM ({_PROFILE_VERSIONS})"""


def _pairs_sql(size_us: int) -> str:
    return f"""
  SELECT p.name, p.jobTitle, p.pProctime, t.name AS t_name, t.accountName, t.amount,
         t.transactionType, epoch_us(p.ingest_time) // {size_us} AS w
  FROM ({_PROFILES_ONCE}) p JOIN ({_TX_ONCE}) t
    ON p.name = t.name AND epoch_us(p.ingest_time) // {size_us} = epoch_us(t.ingest_time) // {size_us}"""


PERSON_TRANSACTION_WINDOW_JOIN_SQL = f"""
SELECT name, jobTitle, accountName, amount, transactionType,
       strftime(timezone('UTC', pProctime), '%Y-%m-%d %H:%M:%S.%g') AS proctime
FROM ({_pairs_sql(20_000_000)})"""

WINDOW_JOIN_PROJECTED_SQL = f"""
SELECT t_name AS name, accountName, amount, transactionType FROM ({_pairs_sql(5_000_000)})"""

WINDOW_JOIN_AMOUNT_PER_NAME_SQL = f"""
SELECT t_name AS name, sum(amount) AS total FROM ({_pairs_sql(5_000_000)}) GROUP BY 1"""

WINDOW_JOIN_AMOUNT_PER_TITLE_SQL = f"""
SELECT jobTitle, count(*) AS pairs, sum(amount) AS amount_total
FROM ({_pairs_sql(20_000_000)}) GROUP BY 1"""

WINDOW_JOIN_FANOUT_SQL = f"""
WITH p AS (SELECT name, epoch_us(ingest_time) // 20000000 AS w, count(*) AS m
           FROM ({_PROFILES_ONCE}) WHERE name IS NOT NULL GROUP BY 1, 2),
     t AS (SELECT name, epoch_us(ingest_time) // 20000000 AS w, count(*) AS n
           FROM ({_TX_ONCE}) WHERE name IS NOT NULL GROUP BY 1, 2)
SELECT p.name, make_timestamp(p.w * 20000000) AS window_start, m AS profiles,
       n AS transactions, m * n AS pairs
FROM p JOIN t USING (name, w)"""

ARRIVAL_TIME_WINDOW_JOIN_SQL = f"""
SELECT name, jobTitle, accountName, amount FROM ({_pairs_sql(2_000_000)})"""

_PAYLOAD_MARKED = f"""
rows AS (
  SELECT 'person_profiles' AS topic, msg_id, ingest_time, name, pProctime AS et, jobTitle, pProctime,
         NULL AS accountName, NULL::DOUBLE AS amount, NULL AS transactionType
  FROM ({_PROFILES_ONCE})
  UNION ALL
  SELECT 'person_transactions', msg_id, ingest_time, name, piProctime, NULL, NULL, accountName, amount,
         transactionType
  FROM ({_TX_ONCE})),
marked AS (
  SELECT *,
    max(CASE WHEN topic = 'person_profiles' THEN epoch_us(et) END) OVER w AS mp,
    max(CASE WHEN topic = 'person_transactions' THEN epoch_us(et) END) OVER w AS mt
  FROM rows
  WINDOW w AS (ORDER BY ingest_time, msg_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
judged AS (
  SELECT *, coalesce((win + 1) * 20000000 <= wm, false) AS late
  FROM (SELECT *, epoch_us(et) // 20000000 AS win,
               CASE WHEN mp IS NOT NULL AND mt IS NOT NULL THEN least(mp, mt) - 20000000 END AS wm
        FROM marked WHERE et IS NOT NULL))"""

PAYLOAD_TIME_WINDOW_JOIN_SQL = f"""
WITH {_PAYLOAD_MARKED}
SELECT p.name, p.jobTitle, t.accountName, t.amount, t.transactionType,
       strftime(timezone('UTC', p.pProctime), '%Y-%m-%d %H:%M:%S.%g') AS proctime
FROM judged p JOIN judged t
  ON p.topic = 'person_profiles' AND t.topic = 'person_transactions' AND NOT p.late AND NOT t.late
 AND p.name = t.name AND p.win = t.win"""

PAYLOAD_TIME_LATE_ROWS_SQL = f"""
WITH {_PAYLOAD_MARKED}
SELECT topic, msg_id, name, make_timestamp(wm) AS watermark FROM judged WHERE late"""

PAYLOAD_TIME_LATE_COUNTS_SQL = f"""
WITH {_PAYLOAD_MARKED}
SELECT topic, count(*) AS rows, count(*) FILTER (WHERE late) AS late_rows FROM judged GROUP BY 1"""

TRANSACTION_HISTORY_FEATURES_SQL = f"""
WITH t AS ({_TX_ONCE}),
f AS (SELECT t.msg_id, t.name, t.piProctime, (epoch_us(t.piProctime) - epoch_us(max(h.piProctime))) / 1e6 AS since_previous_s,
             count(h.msg_id) FILTER (WHERE h.piProctime >= t.piProctime - INTERVAL 1 HOUR) AS count_1h,
             count(h.msg_id) FILTER (WHERE h.piProctime >= t.piProctime - INTERVAL 24 HOUR) AS count_24h,
             sum(abs(h.amount)) FILTER (WHERE h.piProctime >= t.piProctime - INTERVAL 24 HOUR) AS volume_24h,
             CASE WHEN t.accountName IS NOT NULL THEN count(h.msg_id) FILTER (WHERE h.accountName = t.accountName) = 0 END AS new_account
      FROM t LEFT JOIN t h ON h.name = t.name AND h.piProctime < t.piProctime
      WHERE t.name IS NOT NULL AND t.piProctime IS NOT NULL GROUP BY t.msg_id, t.name, t.piProctime, t.accountName)
SELECT f.*, p.jobTitle, (epoch_us(f.piProctime) - epoch_us(p.pProctime)) / 1e6 AS profile_age_s
FROM f ASOF LEFT JOIN ({_PROFILE_VERSIONS}) p ON f.name = p.name AND f.piProctime >= p.pProctime"""
