"""Running aggregates over an ordered log, cut into slices of its order.

A running total "per key, in arrival order" is naturally a window
``partitionBy(key).orderBy(arrival)``.  That puts every row of a key into
one task, which fails when a key holds a large share of the log (a dozen
item types, twenty currencies, one crawler).  Here the order is cut into
slices (usually of arrival time):

1. per (key, slice) a partial aggregate (map-side combined);
2. per key, a window over that small table gives each slice the aggregate
   of all earlier slices (the carry-in);
3. the carry-in is unioned in as a leading row of its (key, slice), and a
   window ``partitionBy(key, slice)`` finishes the running aggregate.

The result equals the single-window form exactly; the largest task holds one
slice of one key.

Logs with few keys are cut by the clock (``time_slice``).  Logs with very many
keys, most of them small, are cut only where a key is busy
(``with_busy_slices``).  Both are part of the plan: nothing is measured before
it runs, and every input size gets the same plan.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A key with more rows than this is cut into slices of about this many rows.
CHUNK_ROWS = 1_000_000
# Width of clock slices.
SLICE_SECONDS = 60
# Keys are first counted together, by hash, in this many slots.  They tell keys apart
# as long as a slot's mean stays below a chunk: up to 16 billion rows.
KEY_SLOTS = 16_384


def time_slice(time: str, seconds: int = SLICE_SECONDS) -> Column:
    """Number of the clock slice holding a timestamp; null times come first."""
    return F.coalesce(F.floor(F.unix_seconds(time) / F.lit(seconds)), F.lit(-(2**62)))


def clock(df: DataFrame, time: str) -> Column:
    """A timestamp column in microseconds, an integer one as it is."""
    is_time = df.schema[time].dataType.typeName().startswith("timestamp")
    return F.unix_micros(F.col(time).cast("timestamp")) if is_time else F.col(time).cast("long")


def with_busy_slices(
    df: DataFrame, log: DataFrame, keys: Sequence[str], time: str, chunk_rows: int | None = None
) -> DataFrame:
    """Add ``_slice``: a time slice number for rows of busy keys, null for others.

    A key is busy when ``log`` (which has the columns ``keys`` and ``time``)
    holds more than ``chunk_rows`` rows of it; its time span is cut evenly into
    slices of about that many rows.  There are at most ``rows / chunk_rows`` busy
    keys, so their table is small enough to broadcast whatever the data.  Without
    busy keys, adaptive execution drops every branch that needs a slice.

    Rows are counted by hash of their key first, which each task sums up to a few
    rows; only keys in a slot that holds more than a chunk are counted one by one.
    """
    chunk = chunk_rows or CHUNK_ROWS
    names = [f"_busy{i}" for i in range(len(keys))]
    at = clock(log, time)
    slot = F.pmod(F.xxhash64(*keys), F.lit(KEY_SLOTS))
    crowded = log.groupBy(slot.alias("_slot")).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > chunk)
    busy = (
        log.join(F.broadcast(crowded.select("_slot")), slot == F.col("_slot"), "left_semi")
        .groupBy(*[F.col(k).alias(n) for k, n in zip(keys, names)])
        .agg(F.count(F.lit(1)).alias("_n"), F.min(at).alias("_from"), F.max(at).alias("_to"))
        .where((F.col("_n") > chunk) & F.col("_from").isNotNull())
        .select(*names, "_from", ((F.col("_to") - F.col("_from") + 1) / F.col("_n") * F.lit(float(chunk))).alias("_width"))
    )
    same = F.lit(True)
    for k, n in zip(keys, names):
        same = same & F.col(k).eqNullSafe(F.col(n))
    # Rows without a time sort first, so they belong to the first slice.  Rows that meet
    # no busy key have no width, so their number is null.
    number = F.floor((F.coalesce(clock(df, time), F.col("_from")) - F.col("_from")) / F.col("_width"))
    return df.join(F.broadcast(busy), same, "left").select(*df.columns, number.alias("_slice"))


def running_totals(
    df: DataFrame,
    *,
    partition_by: Sequence[str],
    order_by: Sequence[str | Column],
    bucket: Column | None,
    sums: Mapping[str, Column] | None = None,
    maxes: Mapping[str, Column] | None = None,
    previous: Mapping[str, Column] | None = None,
    include_current: bool = True,
) -> DataFrame:
    """Add running aggregates per ``partition_by`` in ``order_by`` order.

    ``sums`` and ``maxes`` map output names to expressions; each output is
    the sum / max over the rows up to and including the current one
    (``include_current=False``: strictly before it; null when there are
    none).  ``previous`` maps output names to expressions whose value on the
    previous row (null for the first) is wanted.  ``bucket`` is the slice number:
    non-decreasing along ``order_by`` within a partition, or null on all rows of a
    partition that is not cut.  ``order_by`` must be a total order for ties to be
    deterministic.

    With ``bucket=None`` no partition is cut.  Several such calls in a row, and a
    grouping by the same keys after them, share one shuffle and one sort.
    """
    sums, maxes, previous = dict(sums or {}), dict(maxes or {}), dict(previous or {})
    keys = list(partition_by)
    cols = df.columns
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order_by]
    upto = Window.currentRow if include_current else -1
    if bucket is None:
        w = Window.partitionBy(*keys).orderBy(*order_cols)
        frame = w.rowsBetween(Window.unboundedPreceding, upto)
        return df.select(
            *cols,
            *[F.sum(e).over(frame).alias(n) for n, e in sums.items()],
            *[F.max(e).over(frame).alias(n) for n, e in maxes.items()],
            *[F.lag(e).over(w).alias(n) for n, e in previous.items()],
        )
    d = df.select(*cols, bucket.alias("_bk"), F.lit(0).alias("_carry"))
    latest = {n: F.max(F.struct(F.struct(*order_cols).alias("_ord"), e.alias("v"))) for n, e in previous.items()}
    per_bucket = d.where(F.col("_bk").isNotNull()).groupBy(*keys, "_bk").agg(
        F.lit(0).alias("_dummy"),
        *[F.sum(e).alias(f"_s_{n}") for n, e in sums.items()],
        *[F.max(e).alias(f"_m_{n}") for n, e in maxes.items()],
        *[e.alias(f"_p_{n}") for n, e in latest.items()],
    )
    earlier = Window.partitionBy(*keys).orderBy("_bk").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(
        *keys,
        "_bk",
        F.lit(1).alias("_carry"),
        *[F.sum(f"_s_{n}").over(earlier).alias(f"_s_{n}") for n in sums],
        *[F.max(f"_m_{n}").over(earlier).alias(f"_m_{n}") for n in maxes],
        *[F.last(f"_p_{n}").over(earlier)["v"].alias(f"_p_{n}") for n in previous],
    )

    # What each row adds is worked out after the shuffle, so that it does not travel
    # beside the columns it is made of.
    rows = d.unionByName(carry, allowMissingColumns=True).repartition(*keys, "_bk")
    added = lambda e, carried: F.when(F.col("_carry") == 0, e).otherwise(F.col(carried))
    w = Window.partitionBy(*keys, "_bk").orderBy(F.col("_carry").desc(), *order_cols)
    frame = w.rowsBetween(Window.unboundedPreceding, upto)
    out = rows.select(
        *cols,
        "_carry",
        *[F.sum(added(e, f"_s_{n}")).over(frame).alias(n) for n, e in sums.items()],
        *[F.max(added(e, f"_m_{n}")).over(frame).alias(n) for n, e in maxes.items()],
        *[F.lag(added(e, f"_p_{n}")).over(w).alias(n) for n, e in previous.items()],
    )
    return out.where(F.col("_carry") == 0).drop("_carry")
