"""Jobs over the raw message log: plain text, purchases and the product topic.

Topic ``raw_messages`` holds Kafka envelopes of three topics:

* ``stream1``: one line of free text per message;
* ``purchases``: JSON records (userId, productId, amount);
* ``product``: JSON records (id, name, price) keyed by product id, where a
  null value deletes the product (a compacted topic).

Records are decoded with ``sources.envelope.decode_records``; the product
topic is materialised as an upsert table keyed by the record key.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamfold.operators.upsert import latest_per_key
from streamfold.session import use_utc
from streamfold.sources.envelope import (
    PRODUCT_FIELDS,
    PURCHASE_FIELDS,
    decode_records,
    decoded,
    from_position,
    topics,
    with_json_fields,
)
from streamfold.sources.topics import distinct_messages, read_topic

RAW = "raw_messages"
TEXT_TOPIC = "stream1"
PURCHASE_TOPIC = "purchases"
PRODUCT_TOPIC = "product"
RECORD_ORDER = ("record_time", "msg_id")


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_topic(spark, data_dir, RAW)


def purchase_records(raw: DataFrame) -> DataFrame:
    """Purchase messages (once each) that decode to a record."""
    msgs = distinct_messages(topics(raw, [PURCHASE_TOPIC]))
    return decode_records(msgs, PURCHASE_FIELDS).where(decoded(F.col("_status")))


def product_catalog(raw: DataFrame, *, strict: bool = False) -> DataFrame:
    """The product topic as an upsert table: ``id, name, price`` per live id.

    The id is the record key read as an integer.  Per id the latest message
    by (record_time, msg_id) decides; a null value deletes the id.  Messages
    that do not decode are ignored, so the earlier state stays: with
    ``strict`` any message short of a complete record is ignored, otherwise
    only those that are not a JSON object.
    """
    msgs = topics(raw, [PRODUCT_TOPIC]).withColumn("_key", F.col("record_key").try_cast("bigint"))
    dec = decode_records(msgs.where(F.col("_key").isNotNull()), PRODUCT_FIELDS)
    usable = F.col("_status").isin("ok", "null_value") if strict else F.col("_status") != "not_object"
    changes = dec.where(usable).select(
        F.col("_key").alias("id"),
        "name",
        "price",
        (F.col("_status") == "null_value").alias("_deleted"),
        *RECORD_ORDER,
    )
    return latest_per_key(changes, ["id"], list(RECORD_ORDER), deleted="_deleted").select("id", "name", "price")


def product_catalog_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current products of the product topic, deletes applied."""
    return product_catalog(_raw(spark, data_dir), strict=True)


def purchases_with_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each decoded purchase with the current product's name and price.

    The catalog is a static table joined on productId.  Adaptive execution
    measures its size at run time and broadcasts it when small; a catalog
    beyond the threshold is sort-merge joined instead.
    """
    raw = _raw(spark, data_dir)
    catalog = product_catalog(raw)
    return (
        purchase_records(raw)
        .join(catalog, F.col("productId") == F.col("id"))
        .select("userId", "productId", "amount", "name", "price")
    )


def purchase_amount_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases and amount per catalog product, with its current name and price.

    Purchases are aggregated per productId first (map-side combined), so
    the join sees one row per product.
    """
    raw = _raw(spark, data_dir)
    per_product = (
        purchase_records(raw)
        .where(F.col("productId").isNotNull())
        .groupBy("productId")
        .agg(F.count(F.lit(1)).alias("purchases"), F.sum("amount").alias("amount_total"))
    )
    return per_product.join(product_catalog(raw), F.col("productId") == F.col("id")).select(
        "productId", "name", "price", "purchases", "amount_total"
    )


def purchase_amount_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded purchases and their amount per user (unknown products count)."""
    return (
        purchase_records(_raw(spark, data_dir))
        .where(F.col("userId").isNotNull())
        .groupBy("userId")
        .agg(F.count(F.lit(1)).alias("purchases"), F.sum("amount").alias("amount_total"))
    )


def raw_message_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase and product messages that do not decode, with the reason."""
    msgs = distinct_messages(topics(_raw(spark, data_dir), [PURCHASE_TOPIC, PRODUCT_TOPIC]))
    purchases = decode_records(msgs.where(F.col("topic") == PURCHASE_TOPIC), PURCHASE_FIELDS)
    products = decode_records(msgs.where(F.col("topic") == PRODUCT_TOPIC), PRODUCT_FIELDS)
    cols = ["msg_id", "topic", "kafka_partition", "kafka_offset", F.col("_status").alias("reason")]
    return (
        purchases.select(*cols)
        .unionByName(products.select(*cols))
        .where(F.col("reason").isin("not_object", "missing_field", "bad_field"))
    )


def split_topics(raw: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """One read of both JSON topics, decoded per topic.

    Returns (purchases, products, quarantine): records of each topic with
    their own fields, and the messages that are not a JSON object with the
    reason.  Null values are skipped.
    """
    msgs = topics(raw, [PURCHASE_TOPIC, PRODUCT_TOPIC])
    purchases = decode_records(msgs.where(F.col("topic") == PURCHASE_TOPIC), PURCHASE_FIELDS)
    products = decode_records(msgs.where(F.col("topic") == PRODUCT_TOPIC), PRODUCT_FIELDS)
    keep = decoded(F.col("_status"))
    quarantine = (
        purchases.select("msg_id", "topic", "kafka_partition", "kafka_offset", "value", "_status")
        .unionByName(products.select("msg_id", "topic", "kafka_partition", "kafka_offset", "value", "_status"))
        .where(F.col("_status") == "not_object")
        .withColumnRenamed("_status", "reason")
    )
    return (
        purchases.where(keep).select("topic", "msg_id", "userId", "productId", "amount"),
        products.where(keep).select("topic", "msg_id", "id", "name", "price"),
        quarantine,
    )


def two_topics_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both topics decoded in one job, as one table with the other topic's fields null.

    The streaming form writes the two record kinds to separate tables
    (``streaming.topics.split_topics_handler``); this batch form returns
    them together, one row per message.
    """
    raw = distinct_messages(topics(_raw(spark, data_dir), [PURCHASE_TOPIC, PRODUCT_TOPIC]))
    purchases, products, _ = split_topics(raw)
    return purchases.unionByName(products, allowMissingColumns=True).select(
        "topic", "msg_id", "userId", "productId", "amount", "id", "name", "price"
    )


def topic_field_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields and value types that the JSON messages of each topic carry, and since when.

    One row per topic, field name and JSON type, with the number of messages and the
    first and last record time: what to look at before declaring a topic's schema.
    Messages that are not one JSON object are left out.
    """
    found = with_json_fields(_raw(spark, data_dir)).select("msg_id", "topic", "record_time", "fields")
    # Only names and types are shuffled, not the messages.
    fields = distinct_messages(found).select("topic", "record_time", F.inline("fields"))
    return fields.groupBy("topic", F.col("name").alias("field"), F.col("type").alias("json_type")).agg(
        F.count(F.lit(1)).alias("messages"), F.min("record_time").alias("first_time"), F.max("record_time").alias("last_time")
    )


def text_lines(raw: DataFrame) -> DataFrame:
    """The plain-text topic as a one-column table ``f0`` (key ignored)."""
    return topics(raw, [TEXT_TOPIC]).where(F.col("value").isNotNull()).select(F.col("value").alias("f0"))


UPPER_CASE_SQL = "SELECT upper(f0) AS f0 FROM {view}"


def upper_case_lines(lines: DataFrame, view: str | None = None) -> DataFrame:
    """Register ``lines`` as a view and upper-case every line with SQL.

    Spark's ``upper`` applies the Unicode full case mapping of the root
    locale (ß becomes SS, ﬁ becomes FI), whatever the JVM's default locale.
    """
    made = view is None
    view = view or f"stream1_{uuid.uuid4().hex[:8]}"
    lines.createOrReplaceTempView(view)
    upper = lines.sparkSession.sql(UPPER_CASE_SQL.format(view=view))
    if made and not lines.isStreaming:
        # The result holds its analysed plan; the view this call made can go.
        lines.sparkSession.catalog.dropTempView(view)
    return upper


def upper_case_text_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole job, batch form: every line of the text topic upper-cased by SQL."""
    raw = distinct_messages(topics(_raw(spark, data_dir), [TEXT_TOPIC]))
    return upper_case_lines(text_lines(raw))


def replay_from_offsets(
    spark: SparkSession,
    data_dir: str,
    mode: str = "earliest",
    committed: dict[int, int] | None = None,
) -> DataFrame:
    """Records of the purchases topic read from a start position."""
    raw = topics(_raw(spark, data_dir), [PURCHASE_TOPIC])
    return from_position(raw, mode, committed).select("kafka_partition", "kafka_offset", "record_key", "value")


# DuckDB statements stating what the jobs above return, over the topic
# tables registered as views under their own names.  Tests compare them.
_RAW_ONCE = "SELECT * FROM raw_messages QUALIFY row_number() OVER (PARTITION BY msg_id) = 1"
_PURCHASES = f"""
  SELECT msg_id, TRY_CAST(json_extract_string(value, '$.userId') AS BIGINT) AS userId,
         TRY_CAST(json_extract_string(value, '$.productId') AS BIGINT) AS productId,
         TRY_CAST(json_extract_string(value, '$.amount') AS DOUBLE) AS amount
  FROM ({_RAW_ONCE})
  WHERE topic = 'purchases' AND json_valid(value) AND json_type(value) = 'OBJECT'"""
_CATALOG = """
  SELECT id, name, price FROM (
    SELECT TRY_CAST(record_key AS BIGINT) AS id,
           json_extract_string(value, '$.name') AS name,
           TRY_CAST(json_extract_string(value, '$.price') AS INTEGER) AS price,
           value IS NULL AS deleted,
           row_number() OVER (PARTITION BY TRY_CAST(record_key AS BIGINT)
                              ORDER BY record_time DESC, msg_id DESC) AS rn
    FROM raw_messages
    WHERE topic = 'product' AND TRY_CAST(record_key AS BIGINT) IS NOT NULL
      AND (value IS NULL OR (json_valid(value) AND json_type(value) = 'OBJECT')))
  WHERE rn = 1 AND NOT deleted"""

PRODUCT_CATALOG_STATE_SQL = _CATALOG

PURCHASES_WITH_PRODUCT_SQL = f"""
SELECT p.userId, p.productId, p.amount, c.name, c.price
FROM ({_PURCHASES}) p JOIN ({_CATALOG}) c ON p.productId = c.id"""

PURCHASE_AMOUNT_PER_PRODUCT_SQL = f"""
SELECT p.productId, c.name, c.price, count(*) AS purchases, sum(p.amount) AS amount_total
FROM ({_PURCHASES}) p JOIN ({_CATALOG}) c ON p.productId = c.id GROUP BY 1, 2, 3"""

PURCHASE_AMOUNT_PER_USER_SQL = f"""
SELECT userId, count(*) AS purchases, sum(amount) AS amount_total
FROM ({_PURCHASES}) WHERE userId IS NOT NULL GROUP BY 1"""

REPLAY_FROM_OFFSETS_SQL = """
SELECT DISTINCT kafka_partition, kafka_offset, record_key, value
FROM raw_messages WHERE topic = 'purchases'"""
