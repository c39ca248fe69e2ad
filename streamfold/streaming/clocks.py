"""Event-time clocks for streams: payload time, broker time, arrival time.

* ``with_event_time``: a payload column is the event time, with a watermark
  delay (``"5 seconds"``); ``TIMESTAMP_NTZ`` columns are read as UTC.
* ``with_record_time``: the broker's record timestamp is the event time.
* ``with_ingestion_time``: rows are stamped with the clock at arrival
  (``current_timestamp()``, one stamp per micro-batch) and the watermark
  follows it with no delay: nothing is late, and windows close as soon as
  the clock passes them.
* No watermark: leave the stream as it is; joins and sums then keep state
  for all history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType


def with_event_time(df: DataFrame, column: str, delay: str) -> DataFrame:
    """Declare ``column`` the event time, tolerating ``delay`` of disorder."""
    if isinstance(df.schema[column].dataType, TimestampNTZType):
        df = df.withColumn(column, F.to_utc_timestamp(F.col(column).cast("timestamp"), "UTC"))
    return df.withWatermark(column, delay)


def with_record_time(df: DataFrame, delay: str, column: str = "record_time") -> DataFrame:
    """The broker record timestamp (``record_time`` of an envelope) as event time."""
    return with_event_time(df, column, delay)


def with_ingestion_time(df: DataFrame, column: str = "arrival_time", delay: str = "0 seconds") -> DataFrame:
    """Stamp each row with the clock at arrival and use it as event time."""
    return df.withColumn(column, F.current_timestamp()).withWatermark(column, delay)
