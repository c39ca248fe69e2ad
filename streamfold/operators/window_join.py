"""Tumbling-window join of two logs.

Rows of the two sides pair when their keys are equal and their times fall in
the same epoch-aligned window ``[start, start + size)``; ``m`` left and ``n``
right rows of one key and window give ``m * n`` pairs.  The window number
``floor(time / size)`` is added to the equi-join key, so Spark plans an
ordinary shuffle (or broadcast) join on ``(key, window)``; a hot key is
spread over its windows and adaptive execution splits a still-skewed
partition.  The same expression works on a stream: Spark's stream-stream
join keeps each window's state until the watermark passes the window's end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def window_number(ts: Column | str, size_seconds: float) -> Column:
    """Epoch-aligned tumbling window number of a timestamp."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(c) / F.lit(int(size_seconds * 1_000_000)))


def window_start(number: Column | str, size_seconds: float) -> Column:
    """Start instant of window ``number``."""
    c = F.col(number) if isinstance(number, str) else number
    return F.timestamp_micros(c * F.lit(int(size_seconds * 1_000_000)))


def window_join(
    left: DataFrame,
    right: DataFrame,
    *,
    left_key: str,
    right_key: str,
    left_time: str,
    right_time: str,
    size_seconds: float,
) -> DataFrame:
    """Inner join on equal keys within the same tumbling window.

    The two sides must have disjoint column names.  Null keys and null times
    never pair.  The output holds both sides' columns and ``_window``, the
    window number (``window_start`` turns it into an instant).  On streams
    (each side with a watermark on its time) the join runs on Spark's window
    struct so state per window expires.
    """
    clash = set(left.columns) & set(right.columns)
    if clash:
        raise ValueError(f"rename columns present on both sides: {sorted(clash)}")
    if left.isStreaming or right.isStreaming:
        return _window_join_stream(left, right, left_key, right_key, left_time, right_time, size_seconds)
    lw = left.where(F.col(left_key).isNotNull() & F.col(left_time).isNotNull()).withColumn(
        "_window", window_number(left_time, size_seconds)
    )
    rw = right.where(F.col(right_key).isNotNull() & F.col(right_time).isNotNull()).withColumn(
        "_rwindow", window_number(right_time, size_seconds)
    )
    cond = (F.col(left_key) == F.col(right_key)) & (F.col("_window") == F.col("_rwindow"))
    return lw.join(rw, cond, "inner").drop("_rwindow")


def _window_join_stream(left, right, left_key, right_key, left_time, right_time, size_seconds):
    """Streams: join on Spark's window struct, which carries the inputs'
    watermarks, so each window's state is dropped once the watermark passes
    its end and rows arriving for a closed window are dropped as late.  Both
    inputs must have a watermark on their time column."""
    size = f"{int(size_seconds * 1_000_000)} microseconds"

    def side(df, key, time, win):
        # One event-time column per join input: the window struct.  The time
        # itself travels as microseconds and is restored after the join.
        return (
            df.where(F.col(key).isNotNull())
            .withColumn(win, F.window(time, size))
            .withColumn(time, F.unix_micros(F.col(time)))
        )

    lw = side(left, left_key, left_time, "_lwin")
    rw = side(right, right_key, right_time, "_rwin")
    cond = (F.col(left_key) == F.col(right_key)) & (F.col("_lwin") == F.col("_rwin"))
    joined = lw.join(rw, cond, "inner")
    number = F.floor(F.unix_micros(F.col("_lwin.start")) / F.lit(int(size_seconds * 1_000_000)))
    return (
        joined.withColumn("_window", number)
        .withColumn(left_time, F.timestamp_micros(F.col(left_time)))
        .withColumn(right_time, F.timestamp_micros(F.col(right_time)))
        .drop("_lwin", "_rwin")
    )


def window_fanout(
    left: DataFrame,
    right: DataFrame,
    *,
    left_key: str,
    right_key: str,
    left_time: str,
    right_time: str,
    size_seconds: float,
) -> DataFrame:
    """Size of the window join per key and window, without forming pairs.

    Each side is counted per (key, window) with partial aggregation, and the
    two count tables are joined: rows ``key, window_start, left_rows,
    right_rows, pairs``.  The sum of ``pairs`` is the join's row count, so
    hot keys can be found before the join runs.
    """

    def counts(df: DataFrame, key: str, time: str, name: str) -> DataFrame:
        return (
            df.where(F.col(key).isNotNull() & F.col(time).isNotNull())
            .groupBy(F.col(key).alias("key"), window_number(time, size_seconds).alias("_window"))
            .agg(F.count(F.lit(1)).alias(name))
        )

    lc = counts(left, left_key, left_time, "left_rows")
    rc = counts(right, right_key, right_time, "right_rows")
    return lc.join(rc, ["key", "_window"]).select(
        "key",
        window_start("_window", size_seconds).alias("window_start"),
        "left_rows",
        "right_rows",
        (F.col("left_rows") * F.col("right_rows")).alias("pairs"),
    )
