"""Streaming forms of the plain-log, upsert and raw-topic jobs.

Each builder takes streaming DataFrames and returns a streaming DataFrame
or a ``foreachBatch`` handler; ``streaming.jobs`` runs them with a
checkpoint so a restart resumes where the last run stopped.

* ``blogs_with_posts_stream``: unbounded inner join of two topics (no
  watermark: every message is kept in state, as the job's semantics need).
* ``pageviews_with_every_user_stream``: the cross product of two streams as
  a salted equi-join, spread over ``salts`` keys.
* ``quantity_updates``: running total per item type of a plain log,
  published in update mode.
* ``keyed_quantity_deltas``: the upsert table kept in keyed state; each
  message emits signed changes of its old and new group, which a grouped
  sum in the same query turns into changed totals (update mode).
* ``upper_case_stream``: a text topic registered as a view and upper-cased
  with SQL.
* ``split_topics_handler``: one read of two JSON topics, written per batch
  to two record tables and a quarantine table.
* ``merge_handler`` / ``dedup_handler``: keep an upsert table or a
  de-duplicated log current (``streaming.tables``).
"""

from __future__ import annotations

import pickle
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from streamfold.functions.scalars import strict_int
from streamfold.operators.cross import salted_cross_join
from streamfold.plans.messages import UPPER_CASE_SQL, split_topics
from streamfold.plans.purchases import POSITIONAL_NAMES
from streamfold.streaming.tables import append_new, merge_by_key


def blogs_with_posts_stream(blogs: DataFrame, posts: DataFrame) -> DataFrame:
    """Every blog message with every post message of the same blog, over all history.

    Each side keeps its messages once (``dropDuplicates`` on msg_id, whose
    state grows with the topics, like the join's own state: nothing expires).
    """
    b = blogs.dropDuplicates(["msg_id"]).select("blogId", "url", F.col("msg_id").alias("b_msg_id"))
    p = posts.dropDuplicates(["msg_id"]).select(
        "postId", "title", "content", F.col("blogId").alias("p_blogId"), F.col("msg_id").alias("p_msg_id")
    )
    return b.join(p, F.col("blogId") == F.col("p_blogId")).select(
        "blogId", "url", "postId", "title", "content", F.lit("+I").alias("op"), "b_msg_id", "p_msg_id"
    )


def pageviews_with_every_user_stream(views: DataFrame, users: DataFrame, salts: int = 64) -> DataFrame:
    """Every view message with every user message, as a salted equi-join.

    Messages are kept once per side (unbounded state, as the product is)."""
    v = views.dropDuplicates(["msg_id"]).select("viewtime", "userid", "pageid", F.col("msg_id").alias("v_msg_id"))
    u = users.dropDuplicates(["msg_id"]).select(
        F.col("userid").alias("userid0"), "registertime", "regionid", "gender", F.col("msg_id").alias("u_msg_id")
    )
    return salted_cross_join(v, u, salts)


def quantity_updates(purchases: DataFrame) -> DataFrame:
    """Running total quantity per item type over the plain log (update mode).

    Copies of a message are dropped however late they come, so ids stay in the
    state; the columns are named by position, as the job declares them.
    """
    named = (
        purchases.dropDuplicates(["msg_id"])
        .where(~F.col("tombstone"))
        .select(*POSITIONAL_NAMES)
        .toDF(*POSITIONAL_NAMES)
    )
    return named.groupBy("item_type").agg(F.sum(strict_int("quantity").cast("long")).alias("total"))


_DELTA_SCHEMA = StructType(
    [
        StructField("item_type", StringType(), True),
        StructField("d_rows", LongType(), True),
        StructField("d_sum", LongType(), True),
        StructField("d_counted", LongType(), True),
    ]
)


def _latest_row_deltas(key, batches, state):
    """Keyed state per id: its current row.  Each newer message withdraws the
    previous row from its group and adds its own (unless a tombstone), as
    signed changes of rows, quantity sum and counted quantities."""
    frames = [pdf for pdf in batches if len(pdf)]
    if not frames:
        return
    rows = pd.concat(frames, ignore_index=True).sort_values(["ingest_time", "msg_id"], ignore_index=True)
    if state.exists:
        last_order, last_item, last_q, last_dead = pickle.loads(state.get[0])
        newer = (rows["ingest_time"] > last_order[0]) | (
            (rows["ingest_time"] == last_order[0]) & (rows["msg_id"] > last_order[1])
        )
        rows = rows[newer].reset_index(drop=True)
        prev = pd.DataFrame({"item_type": [last_item], "q": [last_q], "tombstone": [last_dead]})
    else:
        prev = pd.DataFrame({"item_type": [None], "q": [None], "tombstone": [True]})
    if not len(rows):
        return
    before = pd.concat([prev, rows[["item_type", "q", "tombstone"]]], ignore_index=True).iloc[:-1]
    before = before.reset_index(drop=True)
    q_old = pd.to_numeric(before["q"], errors="coerce")
    q_new = pd.to_numeric(rows["q"], errors="coerce")
    old_live = ~before["tombstone"].astype(bool)
    new_live = ~rows["tombstone"].astype(bool)
    withdraw = pd.DataFrame(
        {
            "item_type": before["item_type"],
            "d_rows": -1,
            "d_sum": -q_old.fillna(0).astype("int64"),
            "d_counted": -q_old.notna().astype("int64"),
        }
    )[old_live.to_numpy()]
    add = pd.DataFrame(
        {
            "item_type": rows["item_type"],
            "d_rows": 1,
            "d_sum": q_new.fillna(0).astype("int64"),
            "d_counted": q_new.notna().astype("int64"),
        }
    )[new_live.to_numpy()]
    last = rows.iloc[-1]
    last_q = None if pd.isna(last["q"]) else int(last["q"])
    state.update(
        (pickle.dumps(((last["ingest_time"], int(last["msg_id"])), last["item_type"], last_q, bool(last["tombstone"]))),)
    )
    out = pd.concat([withdraw, add], ignore_index=True)
    if len(out):
        yield out


def keyed_quantity_deltas(purchases: DataFrame) -> DataFrame:
    """Totals per item type over the upsert table keyed by id (update mode).

    Groups whose last row moved away keep a row with count 0 in the
    aggregation state; ``current_totals`` drops them when reading.
    """
    rows = purchases.select(
        "id", "ingest_time", "msg_id", "item_type", strict_int("quantity").alias("q"), "tombstone"
    )
    deltas = rows.groupBy("id").applyInPandasWithState(
        _latest_row_deltas,
        _DELTA_SCHEMA,
        StructType([StructField("blob", BinaryType(), True)]),
        "append",
        GroupStateTimeout.NoTimeout,
    )
    return deltas.groupBy("item_type").agg(
        F.sum("d_rows").alias("rows"),
        F.when(F.sum("d_counted") > 0, F.sum("d_sum")).alias("total"),
    )


def upper_case_stream(lines: DataFrame, view: str = "stream1") -> DataFrame:
    """Register a streaming ``f0`` column as a view and upper-case it with SQL."""
    lines.createOrReplaceTempView(view)
    return lines.sparkSession.sql(UPPER_CASE_SQL.format(view=view))


def split_topics_handler(purchases_root: str, products_root: str, quarantine_root: str):
    """foreachBatch handler writing one batch of raw messages to three tables.

    Each table gets the batch's rows whose msg_id it lacks, so a re-run
    batch adds nothing twice.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        purchases, products, quarantine = split_topics(batch)
        append_new(spark, purchases_root, purchases, batch_id)
        append_new(spark, products_root, products, batch_id)
        append_new(spark, quarantine_root, quarantine, batch_id)

    return handle


def merge_handler(root: str, keys: Sequence[str], order: Sequence[str], deleted: str | None = None, prepare=None):
    """foreachBatch handler merging each batch into the upsert table at ``root``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = prepare(batch) if prepare else batch
        merge_by_key(batch.sparkSession, root, rows, batch_id, keys=keys, order=order, deleted=deleted)

    return handle


def dedup_handler(root: str, key: str = "msg_id"):
    """foreachBatch handler appending each message once to the log at ``root``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        append_new(batch.sparkSession, root, batch, batch_id, key=key)

    return handle


def users_profile_handler(table_root: str, quarantine_root: str):
    """foreachBatch handler: user messages merged by userid, null ids quarantined."""
    from streamfold.sources.topics import split_not_null

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        ok, bad = split_not_null(batch, ["userid"])
        append_new(spark, quarantine_root, bad, batch_id)
        rows = ok.select("userid", "registertime", "regionid", "gender", "ingest_time", "msg_id")
        merge_by_key(spark, table_root, rows, batch_id, keys=["userid"], order=["ingest_time", "msg_id"])

    return handle


def product_catalog_handler(table_root: str):
    """foreachBatch handler: product messages of raw batches merged into the catalog by id.

    Undecodable messages are skipped, so the stored state of their id stays;
    null values delete the id.
    """
    from streamfold.plans.messages import PRODUCT_TOPIC
    from streamfold.sources.envelope import PRODUCT_FIELDS, decode_records, topics as select_topics

    def handle(batch: DataFrame, batch_id: int) -> None:
        msgs = select_topics(batch, [PRODUCT_TOPIC]).withColumn("_key", F.col("record_key").try_cast("bigint"))
        dec = decode_records(msgs.where(F.col("_key").isNotNull()), PRODUCT_FIELDS)
        rows = dec.where(F.col("_status").isin("ok", "null_value")).select(
            F.col("_key").alias("id"),
            "name",
            "price",
            "record_time",
            "msg_id",
            (F.col("_status") == "null_value").alias("deleted"),
        )
        merge_by_key(
            batch.sparkSession, table_root, rows, batch_id, keys=["id"], order=["record_time", "msg_id"], deleted="deleted"
        )

    return handle


def offsets_read(raw: DataFrame, topic: str) -> DataFrame:
    """Records of one topic from a raw-log stream, each (partition, offset) once."""
    return (
        raw.where(F.col("topic") == topic)
        .dropDuplicates(["kafka_partition", "kafka_offset"])
        .select("kafka_partition", "kafka_offset", "record_key", "value")
    )
