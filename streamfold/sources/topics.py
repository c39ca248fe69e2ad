"""Topic logs as DataFrames.

A typed topic table holds one decoded message per row plus the broker
envelope: ``msg_id`` (record id) and ``ingest_time`` (arrival time).  A record
the broker delivered twice appears twice with the same ``msg_id`` and the
same values, so "one row per message" means one row per ``msg_id``.
Arrival order is ``(ingest_time, msg_id)``.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ARRIVAL = ("ingest_time", "msg_id")


class Position(NamedTuple):
    """A message's place in its topic's order of arrival: arrival in microseconds, and id."""

    arrival_us: int
    msg_id: int


def after_position(log: DataFrame, start: Position | None, end: Position | None = None) -> DataFrame:
    """Messages that come after ``start`` in order of arrival, up to and with ``end``.

    A message that arrived in the same instant as ``start`` is read if its id is
    greater.  ``None`` is the beginning or the end of the log.
    """
    for position, beyond in ((start, True), (end, False)):
        if position is not None:
            at = F.timestamp_micros(F.lit(position.arrival_us))
            later = (F.col("ingest_time") > at) | ((F.col("ingest_time") == at) & (F.col("msg_id") > position.msg_id))
            log = log.where(later if beyond else ~later)
    return log


def last_position(log: DataFrame, before: Column | None = None) -> Position | None:
    """Position of the last message, of those that arrived ``before`` a time if given."""
    rows = log if before is None else log.where(F.col("ingest_time") < before)
    last = rows.agg(F.max(F.struct(F.unix_micros("ingest_time").alias("at"), "msg_id")).alias("last")).first()["last"]
    return last and Position(last["at"], last["msg_id"])


def table_path(data_dir: str, name: str) -> str:
    """Location of topic ``name`` in a folder of Parquet topic tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_topic(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of one topic table (Parquet; columns are pruned by Spark)."""
    return spark.read.parquet(table_path(data_dir, name))


def distinct_messages(df: DataFrame, id_col: str = "msg_id", sorted_by: Sequence[str] = ()) -> DataFrame:
    """One row per message: drop broker re-deliveries.

    Copies share ``id_col`` and all values, so any copy may stay.  The
    shuffle is on the record id, which is spread evenly whatever the skew
    of the payload keys.

    ``sorted_by`` names columns, in which copies agree like in all others, that the
    next step sorts the rows by, before their id.  Rows already shuffled by the first
    of them stay where they are, and one sort serves both steps.
    """
    return df.dropDuplicates([*sorted_by, id_col])


def split_not_null(df: DataFrame, cols: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Split rows into those meeting a declared NOT NULL and the rejects.

    The rejects keep all columns plus ``violated``, the first NOT NULL column
    found null, so they can be written to a quarantine table.
    """
    ok = F.lit(True)
    for c in cols:
        ok = ok & F.col(c).isNotNull()
    first_null = F.coalesce(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols])
    return df.where(ok), df.where(~ok).withColumn("violated", first_null)
