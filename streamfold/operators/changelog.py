"""Change streams of running aggregates, as rows with an ``op`` column.

Spark has no row kinds, so a change stream is a table of rows tagged
``+I`` (first value of a key), ``-U`` (value withdrawn) and ``+U`` (new
value), each carrying the id of the message that caused it.  All three
builders below are running aggregates in arrival order (``order``, a timestamp
first), computed with the sliced prefix of ``operators.prefix`` so that a key holding a large share
of the log is still split over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamfold.operators.prefix import running_totals, time_slice, with_busy_slices
from streamfold.sources.topics import distinct_messages


def running_sum_changelog(
    df: DataFrame,
    *,
    key: str,
    value: Column,
    id_col: str,
    order: Sequence[str],
    opening: DataFrame | None = None,
) -> DataFrame:
    """Changelog of the running sum of ``value`` per ``key``.

    The first row of a key emits ``+I`` with its total; a later row that
    changes the total emits ``-U`` with the old total and ``+U`` with the new
    one; a row adding 0 emits nothing.  Output: ``id_col, op, key, total``.
    Summing +I/+U minus -U totals per key gives the final total.  ``opening`` holds
    ``key`` and ``total`` of an earlier part of the log, which emits nothing again.
    """
    extra = [c for c in order if c not in (id_col, key)]
    d = df.select(F.col(id_col), F.col(key), *[F.col(c) for c in extra], value.cast("long").alias("_x"))
    if opening is not None:
        # Rows without an arrival time come first.
        d = d.unionByName(opening.select(key, F.col("total").alias("_x")), allowMissingColumns=True)
    run = running_totals(
        d,
        partition_by=[key],
        order_by=list(order),
        bucket=time_slice(order[0]),
        sums={"total": F.col("_x"), "_n": F.lit(1)},
    )
    first = F.col("_n") == 1
    changed = (~first) & (F.col("_x") != 0)
    ops = F.array(
        F.when(first, F.struct(F.lit("+I").alias("op"), F.col("total").alias("total"))),
        F.when(changed, F.struct(F.lit("-U").alias("op"), (F.col("total") - F.col("_x")).alias("total"))),
        F.when(changed, F.struct(F.lit("+U").alias("op"), F.col("total").alias("total"))),
    )
    return (
        run.where(F.col(id_col).isNotNull())
        .select(id_col, key, F.explode(ops).alias("_c"))
        .where(F.col("_c").isNotNull())
        .select(id_col, F.col("_c.op").alias("op"), key, F.col("_c.total").alias("total"))
    )


def current_row_changelog(
    df: DataFrame,
    *,
    key: str,
    time: str,
    value: str,
    id_col: str,
    order: Sequence[str],
    opening: DataFrame | None = None,
) -> DataFrame:
    """Changelog of the current ``value`` per ``key``, current = newest ``time``.

    In arrival ``order`` a row becomes current when its time is at or after
    the current row's time; an older row changes nothing.  The first current
    row emits ``+I``; a new current row with a different value (null is a
    value) emits ``-U`` with the old value and time, ``+U`` with the new.
    Output: ``id_col, op, key, value, time``.  ``opening`` holds ``key``, ``time`` and
    ``value`` of the rows current after an earlier part of the log.
    """
    if opening is not None:
        df = df.unionByName(opening.select(key, time, value), allowMissingColumns=True)
    rank = F.struct(F.col(time).alias("t"), *[F.col(c).alias(f"o{i}") for i, c in enumerate(order)], F.col(value).alias("v"))
    d = df.where(F.col(key).isNotNull() & F.col(time).isNotNull()).select(
        id_col, key, time, value, *[c for c in order if c not in (id_col, key, time, value)], rank.alias("_rank")
    )
    run = running_totals(
        d,
        partition_by=[key],
        order_by=list(order),
        bucket=time_slice(order[0]),
        maxes={"_before": F.col("_rank")},
        include_current=False,
    )
    becomes = F.col("_before").isNull() | (F.col(time) >= F.col("_before.t"))
    differs = ~F.col(value).eqNullSafe(F.col("_before.v"))
    first = F.col("_before").isNull()
    change = becomes & (~first) & differs
    ops = F.array(
        F.when(first, F.struct(F.lit("+I").alias("op"), F.col(value).alias("v"), F.col(time).alias("t"))),
        F.when(change, F.struct(F.lit("-U").alias("op"), F.col("_before.v").alias("v"), F.col("_before.t").alias("t"))),
        F.when(change, F.struct(F.lit("+U").alias("op"), F.col(value).alias("v"), F.col(time).alias("t"))),
    )
    return (
        run.where(F.col(id_col).isNotNull())
        .select(id_col, key, F.explode(ops).alias("_c"))
        .where(F.col("_c").isNotNull())
        .select(id_col, F.col("_c.op").alias("op"), key, F.col("_c.v").alias(value), F.col("_c.t").alias(time))
    )


def upsert_group_changes(
    df: DataFrame,
    *,
    row_key: str,
    group: str,
    value: Column,
    deleted: Column,
    id_col: str,
    order: Sequence[str],
) -> DataFrame:
    """Change stream of per-group aggregates over an upsert table.

    Messages, of which ``df`` may hold copies, apply in ``order`` to a table
    holding the latest row per ``row_key``; a ``deleted`` message removes the
    key.  Each group (null is a group) has ``current_rows`` and ``total`` (sum
    of non-null values of its current rows, null when none is non-null).  Each
    message emits one row per group whose ``current_rows`` or ``total`` it
    changed, with both after the message; a replacement moving a key between
    groups changes both.  Output: ``id_col, group, current_rows, total``.

    Two running passes: the previous row of each key (``lag`` per key, in slices
    if the key is busy), then sliced running sums of the per-group deltas.  Copies
    leave in the first pass, with its shuffle by key.
    """
    d = df.select(
        F.col(id_col),
        F.col(row_key),
        *[F.col(c) for c in order if c not in (id_col, row_key)],
        F.struct(F.col(group).alias("g"), value.cast("long").alias("x"), deleted.alias("del")).alias("_row"),
    )
    rows = with_busy_slices(d, df, [row_key], order[0])
    whole = rows.where(F.col("_slice").isNull()).drop("_slice").repartition(row_key)
    whole = distinct_messages(whole, id_col, sorted_by=[row_key, *[c for c in order if c != id_col]])
    cut = distinct_messages(rows.where(F.col("_slice").isNotNull()), id_col)
    in_order = {"partition_by": [row_key], "order_by": list(order), "previous": {"_prev": F.col("_row")}}
    with_prev = running_totals(whole, bucket=None, **in_order).unionByName(
        running_totals(cut, bucket=F.col("_slice"), **in_order).drop("_slice")
    )
    old_live = F.col("_prev").isNotNull() & ~F.col("_prev.del")
    new_live = ~F.col("_row.del")
    same = old_live & new_live & F.col("_prev.g").eqNullSafe(F.col("_row.g"))

    def delta(g: Column, rows: Column, x: Column, cnt: Column) -> Column:
        return F.struct(g.alias("g"), rows.cast("long").alias("rows"), x.alias("x"), cnt.cast("long").alias("cnt"))

    def counted(x: Column) -> Column:
        return F.when(x.isNotNull(), 1).otherwise(0)

    old_x, new_x = F.col("_prev.x"), F.col("_row.x")
    deltas = F.array(
        F.when(
            same,
            delta(F.col("_row.g"), F.lit(0), F.coalesce(new_x, F.lit(0)) - F.coalesce(old_x, F.lit(0)), counted(new_x) - counted(old_x)),
        ),
        F.when(old_live & ~same, delta(F.col("_prev.g"), F.lit(-1), -F.coalesce(old_x, F.lit(0)), -counted(old_x))),
        F.when(new_live & ~same, delta(F.col("_row.g"), F.lit(1), F.coalesce(new_x, F.lit(0)), counted(new_x))),
    )
    exploded = (
        with_prev.select(id_col, *[c for c in order if c != id_col], F.explode(deltas).alias("_d"))
        .where(F.col("_d").isNotNull())
        .select(
            id_col,
            *[c for c in order if c != id_col],
            F.col("_d.g").alias(group),
            F.col("_d.rows").alias("_dr"),
            F.col("_d.x").alias("_dx"),
            F.col("_d.cnt").alias("_dc"),
        )
    )
    run = running_totals(
        exploded,
        partition_by=[group],
        order_by=list(order),
        bucket=time_slice(order[0]),
        sums={"current_rows": F.col("_dr"), "_sx": F.col("_dx"), "_sc": F.col("_dc")},
    )
    total_after = F.when(F.col("_sc") > 0, F.col("_sx"))
    total_before = F.when(F.col("_sc") - F.col("_dc") > 0, F.col("_sx") - F.col("_dx"))
    changed = (F.col("_dr") != 0) | ~total_after.eqNullSafe(total_before)
    return run.where(changed).select(id_col, group, "current_rows", total_after.alias("total"))
