"""Streaming changelogs with retractions.

Spark's update mode emits only the new value of a group.  The full change
stream (``+I``, then ``-U`` old / ``+U`` new per change, each tagged with the
message that caused it) needs the previous value.  The handlers here
(``foreachBatch``) keep the last value of each key in a merged table
(``streaming.tables``) and give each micro-batch to the changelog builders of
``operators.changelog``, with those values as its opening.  These work in two levels,
totals of slices and then rows within a slice, so a key with most of a batch is
spread over tasks.

Every batch writes its changes to ``changes/batch=<id>`` and then the new values; a
batch that Spark runs again replaces both.  A handler takes each message once:
copies are dropped upstream (``dropDuplicates``).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamfold.operators.changelog import current_row_changelog, running_sum_changelog
from streamfold.sources.topics import ARRIVAL
from streamfold.streaming.tables import merge_by_key, read_snapshot

Handler = Callable[[DataFrame, int], None]


def read_changes(spark: SparkSession, root: str) -> DataFrame:
    """All changes that a handler wrote below ``root``."""
    return spark.read.parquet(f"{root}/changes").drop("batch")


def running_sum_changes_handler(root: str, *, key: str, value: str) -> Handler:
    """Change stream of the running sum of integer ``value`` per ``key``.

    Batches need ``msg_id``, ``ingest_time``, ``key`` and ``value``.  The first row of a
    key emits ``+I`` with its total; a later row that changes it emits ``-U`` (old
    total) and ``+U`` (new total); a zero emits nothing.
    Changes: ``msg_id, op, key, total`` (BIGINT).
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.select("msg_id", "ingest_time", key, F.col(value).cast("long").alias(value)).where(F.col(key).isNotNull())
        sums = rows.groupBy(key).agg(F.sum(value).alias("total"))
        before = read_snapshot(spark, f"{root}/values", before=batch_id)
        if before is not None:
            before = before.join(sums.select(key), key, "left_semi").select(key, "total")
            sums = sums.unionByName(before).groupBy(key).agg(F.sum("total").alias("total"))
        changes = running_sum_changelog(rows, key=key, value=F.col(value), id_col="msg_id", order=list(ARRIVAL), opening=before)
        changes.write.mode("overwrite").parquet(f"{root}/changes/batch={batch_id}")
        merge_by_key(spark, f"{root}/values", sums.withColumn("as_of", F.lit(batch_id)), batch_id, keys=[key], order=["as_of"])

    return handle


def current_row_changes_handler(root: str, *, key: str, time: str, value: str) -> Handler:
    """Change stream of the current ``value`` per ``key``.

    In arrival order a row becomes current when its ``time`` is at or after
    the current row's; the first current row emits ``+I``; a new current row
    with a different value (null is a value) emits ``-U`` with the old value
    and time and ``+U`` with the new.  Changes: ``msg_id, op, key, value, time``.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.select("msg_id", "ingest_time", key, time, value).where(F.col(key).isNotNull() & F.col(time).isNotNull())
        before = read_snapshot(spark, f"{root}/values", before=batch_id)
        if before is not None:
            before = before.join(rows.select(key).distinct(), key, "left_semi")
        changes = current_row_changelog(rows, key=key, time=time, value=value, id_col="msg_id", order=list(ARRIVAL), opening=before)
        changes.write.mode("overwrite").parquet(f"{root}/changes/batch={batch_id}")
        merge_by_key(spark, f"{root}/values", rows, batch_id, keys=[key], order=[time, *ARRIVAL])

    return handle
