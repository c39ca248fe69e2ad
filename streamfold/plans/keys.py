"""Keys of the topic joins: which ones an inner join drops, and what was meant."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamfold.session import use_utc
from streamfold.sources.topics import distinct_messages, read_topic

# First topic, second topic and the key they share.
JOINS = (
    ("currency_orders", "currency_rates", "currency"),
    ("person_transactions", "person_profiles", "name"),
    ("page_views", "site_users", "userid"),
    ("blog_posts", "blog_sites", "blogId"),
)


def _folded(key: str) -> Column:
    """The key without spaces around it and with A-Z read as a-z."""
    return F.translate(F.trim(key), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _key_counts(spark: SparkSession, data_dir: str, topic: str, key: str, count: str) -> DataFrame:
    rows = distinct_messages(read_topic(spark, data_dir, topic).select("msg_id", F.col(key).cast("string").alias("join_key")))
    return rows.where("join_key is not null").groupBy("join_key").agg(F.count(F.lit(1)).alias(count))


def unmatched_join_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys of each topic join's first side that its second side never has.

    With the messages that each costs and the existing key that was probably
    meant: equal but for case and surrounding spaces, of several the one with
    most messages.  Keys are counted first, so the joins are on distinct keys.
    """
    use_utc(spark)

    def unmatched(first: str, second: str, key: str) -> DataFrame:
        known = _key_counts(spark, data_dir, second, key, "n")
        likely = F.min(F.struct((-F.col("n")).alias("order"), F.col("join_key").alias("near_key"))).alias("best")
        near = known.groupBy(_folded("join_key").alias("folded")).agg(likely).select("folded", "best.near_key")
        lost = _key_counts(spark, data_dir, first, key, "messages").join(known, "join_key", "left_anti")
        found = lost.withColumn("folded", _folded("join_key")).join(near, "folded", "left")
        return found.select(F.lit(first).alias("join_name"), "join_key", "messages", "near_key")

    return reduce(DataFrame.union, [unmatched(*join) for join in JOINS])


UNMATCHED_JOIN_KEYS_SQL = "\nUNION ALL\n".join(
    f"""
SELECT '{first}' AS join_name, a.k AS join_key, a.n AS messages,
       (SELECT b.k FROM (SELECT {key}::VARCHAR AS k, count(DISTINCT msg_id) AS n FROM {second} GROUP BY 1) b
        WHERE lower(trim(b.k, ' ')) = lower(trim(a.k, ' ')) ORDER BY b.n DESC, b.k LIMIT 1) AS near_key
FROM (SELECT {key}::VARCHAR AS k, count(DISTINCT msg_id) AS n FROM {first} WHERE {key} IS NOT NULL GROUP BY 1) a
WHERE a.k NOT IN (SELECT {key}::VARCHAR FROM {second} WHERE {key} IS NOT NULL)"""
    for first, second, key in JOINS
)
