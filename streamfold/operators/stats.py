"""Distributed percentiles and frequency estimates.

``approx_percentiles`` is Spark's Greenwald-Khanna ``percentile_approx``: a
mergeable per-group summary built map-side, so a hot group is summarised in
pieces and never collected into one task.  The result values are taken from
the data and their rank is within ``n / accuracy`` of the target.

``exact_percentiles`` gives nearest-rank percentiles exactly: values are
first counted per (group, value) with partial aggregation, then a bucketed
prefix sum (``operators.prefix``) finds, per target rank, the smallest value
whose cumulative count reaches it.  No group is ever sorted in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamfold.operators.prefix import running_totals

DEFAULT_ACCURACY = 10_000


def approx_percentiles(
    df: DataFrame,
    group: Sequence[str],
    value: str,
    quantiles: Mapping[str, float],
    *,
    count_as: str | None = None,
    accuracy: int = DEFAULT_ACCURACY,
) -> DataFrame:
    """Per group: optional exact count and approximate percentiles of ``value``.

    Null values are ignored; groups with no value are absent.
    """
    names = list(quantiles)
    qs = F.array(*[F.lit(float(quantiles[n])) for n in names])
    aggs = []
    if count_as:
        aggs.append(F.count(value).alias(count_as))
    aggs.append(F.percentile_approx(value, qs, accuracy).alias("_q"))
    out = df.where(F.col(value).isNotNull()).groupBy(*group).agg(*aggs)
    return out.select(
        *group,
        *([count_as] if count_as else []),
        *[F.col("_q")[i].alias(n) for i, n in enumerate(names)],
    )


def exact_percentiles(
    df: DataFrame,
    group: Sequence[str],
    value: str,
    quantiles: Mapping[str, float],
    *,
    count_as: str | None = None,
    extra: Mapping[str, Callable[[Column, Column], Column]] | None = None,
    value_bucket_width: int = 1000,
) -> DataFrame:
    """Nearest-rank percentiles: the smallest value with at least a share ``q``
    of the group's values at or below it.  ``value`` must be integral.

    Values are first counted per (group, value), combined map-side; the
    cumulative count runs over those distinct values in buckets of
    ``value_bucket_width`` values with carry-in (``operators.prefix``), so a
    group with many distinct values is never one task.  ``extra`` maps output names
    to aggregates of (value, count) columns computed in the same pass, e.g.
    a maximum or a count above a threshold.
    """
    names = list(quantiles)
    extra = dict(extra or {})
    group = list(group)
    counted = (
        df.where(F.col(value).isNotNull())
        .groupBy(*group, value)
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    totals = counted.groupBy(*group).agg(F.sum("_c").alias("_n"))
    cum = running_totals(
        counted,
        partition_by=group,
        order_by=[value],
        bucket=F.floor(F.col(value) / F.lit(value_bucket_width)),
        sums={"_cum": F.col("_c")},
    )
    ranked = cum.join(totals, group, "inner") if group else cum.crossJoin(totals)
    picks = []
    for n in names:
        target = F.greatest(F.ceil(F.col("_n") * F.lit(float(quantiles[n]))), F.lit(1))
        hit = (F.col("_cum") >= target) & (F.col("_cum") - F.col("_c") < target)
        picks.append(F.min(F.when(hit, F.col(value))).alias(n))
    more = [fn(F.col(value), F.col("_c")).alias(n) for n, fn in extra.items()]
    out = ranked.groupBy(*group).agg(F.first("_n").alias("_n"), *picks, *more)
    return out.select(
        *group, *([F.col("_n").cast("long").alias(count_as)] if count_as else []), *names, *extra
    )


def frequent_values(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Values making at least ``min_share`` of the non-null rows, exact counts.

    One grouped count (combined map-side, so a value holding a third of the
    rows costs one row per task) and a one-row total joined as a broadcast of
    a single row.
    """
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_c"))
    total = counts.agg(F.sum("_c").alias("_n"))
    return (
        counts.crossJoin(F.broadcast(total))
        .where(F.col("_c") >= F.col("_n") * F.lit(float(min_share)))
        .select(column, F.col("_c").cast("double").alias("count_est"))
    )
