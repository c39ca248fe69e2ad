"""Running streaming queries into tables, restartably.

Every job writes through a checkpoint folder: the query's source positions,
state and sink commits live there, so a stopped or failed run restarts
where it stopped and neither loses nor repeats a row (Spark's file sink
commits each micro-batch once).  ``run_available`` processes everything
available and stops, which is how a scheduled job or a test drives a
stream; a service uses ``start`` with a processing-time trigger instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(df: DataFrame) -> None:
    """Keep streaming state in RocksDB (on local disk, checkpointed with the
    query) instead of the JVM heap, unless the session already chose a
    provider.  Joins and keyed state without expiry grow with their topics,
    so heap-held state would not survive them at scale.  The provider is
    fixed in a query's checkpoint at its first run."""
    spark = df.sparkSession
    if not spark.conf.get(STATE_STORE_KEY, None):
        spark.conf.set(STATE_STORE_KEY, ROCKSDB_PROVIDER)


class state_partitions:
    """Context: the number of state partitions a new streaming query gets.

    A stateful query's partition count is fixed in its checkpoint when it
    first starts, from ``spark.sql.shuffle.partitions``; this sets that
    value only while queries start and restores the session after.
    ``None`` leaves the session's setting.
    """

    def __init__(self, spark, count: int | None):
        self.spark, self.count, self.saved = spark, count, None

    def __enter__(self):
        if self.count:
            self.saved = self.spark.conf.get("spark.sql.shuffle.partitions")
            self.spark.conf.set("spark.sql.shuffle.partitions", str(self.count))
        return self

    def __exit__(self, *exc):
        if self.count:
            self.spark.conf.set("spark.sql.shuffle.partitions", self.saved)
        return False


def start(
    df: DataFrame,
    target: str,
    checkpoint: str,
    *,
    output_mode: str = "append",
    fmt: str = "parquet",
    trigger: dict | None = None,
    query_name: str | None = None,
    partitions: int | None = None,
    partition_by: Sequence[str] = (),
) -> StreamingQuery:
    """Start writing a stream to ``target`` with its checkpoint at ``checkpoint``.

    ``partitions`` sets the state partitions of a new query (see
    ``state_partitions``); ``partition_by`` names columns that divide the table."""
    use_rocksdb_state(df)
    writer = df.writeStream.format(fmt).outputMode(output_mode).option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(**(trigger or {"processingTime": "1 second"}))
    with state_partitions(df.sparkSession, partitions):
        return writer.start(target)


def run_available(
    df: DataFrame,
    target: str,
    checkpoint: str,
    *,
    output_mode: str = "append",
    fmt: str = "parquet",
    partitions: int | None = None,
    partition_by: Sequence[str] = (),
) -> StreamingQuery:
    """Process all input available now, then stop (blocking)."""
    q = start(
        df, target, checkpoint, output_mode=output_mode, fmt=fmt, trigger={"availableNow": True},
        partitions=partitions, partition_by=partition_by,
    )
    q.awaitTermination()
    return q


def run_batches(
    df: DataFrame, checkpoint: str, handler, *, trigger: dict | None = None, partitions: int | None = None
) -> StreamingQuery:
    """Run ``handler(batch_df, batch_id)`` per micro-batch (``foreachBatch``).

    Handlers must be idempotent per ``batch_id``: after a failure Spark runs
    the same batch id again with the same rows.
    """
    use_rocksdb_state(df)
    with state_partitions(df.sparkSession, partitions):
        q = (
            df.writeStream.foreachBatch(handler)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True}))
            .start()
        )
    if (trigger or {"availableNow": True}).get("availableNow"):
        q.awaitTermination()
    return q


def run_updates(df: DataFrame, root: str, checkpoint: str, *, partitions: int | None = None) -> StreamingQuery:
    """Run an update-mode aggregation until caught up, one folder per batch.

    Batch ``n`` writes its changed rows to ``root/batch=n`` (overwritten if
    Spark re-runs the batch), so the table is the full update stream and
    ``latest_updates`` gives the current value per key.
    """
    from pyspark.sql import functions as F

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch", F.lit(batch_id)).write.mode("overwrite").parquet(f"{root}/batch={batch_id}")

    use_rocksdb_state(df)
    with state_partitions(df.sparkSession, partitions):
        q = (
            df.writeStream.outputMode("update")
            .foreachBatch(write)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
    q.awaitTermination()
    return q


def latest_updates(spark, root: str, keys: list[str]) -> DataFrame:
    """The last update per key of a table written by ``run_updates``."""
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    updates = spark.read.parquet(root)
    w = Window.partitionBy(*keys).orderBy(F.col("_batch").desc())
    return updates.withColumn("_n", F.row_number().over(w)).where("_n = 1").drop("_n", "_batch", "batch")
