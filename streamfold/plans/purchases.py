"""The keyed purchase topic.

Topic ``purchase_updates``: messages keyed by ``id`` (item_type, quantity as
text, price_per_unit) with ``tombstone`` true for a delete.  The topic is
read two ways:

* as a plain log, where every message adds its quantity;
* as an upsert table, where a newer message for an id replaces the older
  one (possibly moving it to another item type) and a tombstone removes it.

Quantity text counts only when it is whole-number text that fits INT
(``functions.strict_int``); bad text never fails a job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamfold.functions.scalars import strict_int
from streamfold.operators.changelog import running_sum_changelog, upsert_group_changes
from streamfold.operators.upsert import latest_per_key
from streamfold.session import use_utc
from streamfold.sources.topics import ARRIVAL, distinct_messages, read_topic

PURCHASES = "purchase_updates"
# Column names of the purchase table, by position.
POSITIONAL_NAMES = ("id", "item_type", "quantity", "price_per_unit")


def _purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_topic(spark, data_dir, PURCHASES)


def current_rows(purchases: DataFrame) -> DataFrame:
    """The upsert table: per id its latest message, absent if a tombstone."""
    return latest_per_key(
        purchases.select("id", "item_type", "quantity", "price_per_unit", "tombstone", *ARRIVAL),
        ["id"],
        list(ARRIVAL),
        deleted="tombstone",
    )


def quantity_text_to_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each non-tombstone message's quantity text and its strict integer value."""
    purchases = distinct_messages(_purchases(spark, data_dir).where(~F.col("tombstone")))
    return purchases.select(
        "msg_id", "quantity", strict_int("quantity").alias("quantity_int")
    )


def latest_purchase_per_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed topic as an upsert table: the current row per id."""
    return current_rows(_purchases(spark, data_dir)).select("id", "item_type", "quantity", "price_per_unit")


def upsert_item_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current rows and stock value (quantity times unit price) per item type."""
    rows = current_rows(_purchases(spark, data_dir))
    value = strict_int("quantity") * F.col("price_per_unit")
    return rows.groupBy("item_type").agg(
        F.count(F.lit(1)).alias("current_rows"), F.sum(value).alias("value_total")
    )


def quantity_per_item_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole job, batch form: total quantity per item type over the plain log.

    The job names the columns by position, with ``toDF``.
    Every non-tombstone message counts once; the final totals equal the last
    update per item type of the streaming form.
    """
    purchases = distinct_messages(_purchases(spark, data_dir).where(~F.col("tombstone")))
    named = purchases.select(*POSITIONAL_NAMES).toDF(*POSITIONAL_NAMES)
    return named.groupBy("item_type").agg(F.sum(strict_int("quantity").cast("long")).alias("total"))


def keyed_quantity_per_item_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole job, batch form: total quantity per item type over the upsert table."""
    rows = current_rows(_purchases(spark, data_dir))
    return rows.groupBy("item_type").agg(F.sum(strict_int("quantity").cast("long")).alias("total"))


def running_sum_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full changelog (+I, -U, +U) of the running quantity per item type.

    Messages take part when not a tombstone, with an item type and a
    counting quantity; the plain log is used (no replacement by id).
    """
    log = _purchases(spark, data_dir)
    taking_part = distinct_messages(
        log.where(~F.col("tombstone") & F.col("item_type").isNotNull() & strict_int("quantity").isNotNull())
    )
    return running_sum_changelog(
        taking_part,
        key="item_type",
        value=strict_int("quantity"),
        id_col="msg_id",
        order=list(ARRIVAL),
    )


def keyed_quantity_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emitted changes of (current_rows, total) per item type over the upsert table."""
    return upsert_group_changes(
        _purchases(spark, data_dir),
        row_key="id",
        group="item_type",
        value=strict_int("quantity"),
        deleted=F.col("tombstone"),
        id_col="msg_id",
        order=list(ARRIVAL),
    )


# DuckDB statements stating what the jobs above return, over the topic
# tables registered as views under their own names.  Tests compare them.
_ONCE = "SELECT * FROM purchase_updates QUALIFY row_number() OVER (PARTITION BY msg_id) = 1"
_QTY = (
    "CASE WHEN regexp_full_match(trim(quantity, ' '), '[+-]?[0-9]+') "
    "THEN TRY_CAST(trim(quantity, ' ') AS INTEGER) END"
)
_CURRENT = """
  SELECT * FROM purchase_updates
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY ingest_time DESC, msg_id DESC) = 1"""

QUANTITY_TEXT_TO_INT_SQL = f"""
SELECT msg_id, quantity, {_QTY} AS quantity_int FROM ({_ONCE}) WHERE NOT tombstone"""

LATEST_PURCHASE_PER_ID_SQL = f"""
SELECT id, item_type, quantity, price_per_unit FROM ({_CURRENT}) WHERE NOT tombstone"""

UPSERT_ITEM_VALUE_SQL = f"""
SELECT item_type, count(*) AS current_rows, sum({_QTY} * price_per_unit) AS value_total
FROM ({_CURRENT}) WHERE NOT tombstone GROUP BY 1"""

QUANTITY_PER_ITEM_TYPE_SQL = f"""
SELECT item_type, CAST(sum({_QTY}) AS BIGINT) AS total FROM ({_ONCE}) WHERE NOT tombstone GROUP BY 1"""

KEYED_QUANTITY_PER_ITEM_TYPE_SQL = f"""
SELECT item_type, CAST(sum({_QTY}) AS BIGINT) AS total FROM ({_CURRENT})
WHERE NOT tombstone GROUP BY 1"""

RUNNING_SUM_CHANGELOG_SQL = f"""
WITH t AS (
  SELECT msg_id, item_type, {_QTY} AS q,
         sum({_QTY}) OVER (PARTITION BY item_type ORDER BY ingest_time, msg_id) AS total,
         row_number() OVER (PARTITION BY item_type ORDER BY ingest_time, msg_id) AS n
  FROM ({_ONCE}) WHERE NOT tombstone AND item_type IS NOT NULL AND {_QTY} IS NOT NULL)
SELECT msg_id, '+I' AS op, item_type, CAST(total AS BIGINT) AS total FROM t WHERE n = 1
UNION ALL
SELECT msg_id, '-U', item_type, CAST(total - q AS BIGINT) FROM t WHERE n > 1 AND q <> 0
UNION ALL
SELECT msg_id, '+U', item_type, CAST(total AS BIGINT) FROM t WHERE n > 1 AND q <> 0"""
