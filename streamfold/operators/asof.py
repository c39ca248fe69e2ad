"""Event-time as-of join and versioned tables.

A *versioned table* is an append log read as a history per key: each row is
a version of its key, in force from its time on until the key's next greater
time.  Of several rows with the same key and time the latest arrival is the
version.

The *as-of join* gives each probe row the version of its key in force at the
probe's time: the version with the greatest time at or before it.  Null keys
and null times never match and versions never expire.

Plan, the same at every input size:

1. Versions and probes of a key meet in one partition, sorted by ``(time, side,
   arrival)``; ``last(version, ignorenulls)`` over the running frame gives each
   probe its version.  The version travels as one struct, so a null field is never
   filled in from an older version.  Re-delivered probe copies are adjacent in
   that order and are dropped there with ``lag``.
2. Busy keys (more than ``chunk_rows`` rows, found inside the plan) are cut two ways.
   Their versions are cut into time slices of about ``chunk_rows``, each led by the
   newest version of all earlier slices.  The probes of a slice are dealt out in
   shares by message, each with a copy of the slice's versions, so probes may crowd
   at one instant; the copies never outnumber the probes.  Re-delivered probes of
   busy keys are dropped first, combined before the shuffle, so no group of copies
   is one task.  Without busy keys, adaptive execution leaves two scans and one
   shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamfold.operators import prefix
from streamfold.operators.prefix import clock, running_totals, with_busy_slices


def asof_join(
    probe: DataFrame,
    versions: DataFrame,
    *,
    probe_key: str,
    version_key: str,
    probe_time: str,
    version_time: str,
    version_order: Sequence[str] = (),
    probe_id: str | None = None,
    chunk_rows: int | None = None,
    how: str = "inner",
) -> DataFrame:
    """Join each probe row to the version in force at its time.

    ``probe`` and ``versions`` must have disjoint column names (rename first,
    as in ``select(col("currency").alias("r_currency"))``).  The output has
    the probe columns, then the version columns.

    ``version_order`` breaks ties between versions of equal key and time
    (usually the arrival order ``ingest_time, msg_id``; the last wins).
    ``probe_id`` names a probe column identifying a message; re-delivered
    copies (same id, same values) are emitted once.  ``chunk_rows`` is the number
    of rows above which a key is cut (``prefix.CHUNK_ROWS`` by default).
    ``how="left"`` keeps unmatched probes with null version columns.
    """
    if how not in ("inner", "left"):
        raise ValueError("how must be 'inner' or 'left'")
    clash = set(probe.columns) & set(versions.columns)
    if clash:
        raise ValueError(f"rename columns present on both sides: {sorted(clash)}")
    chunk_rows = chunk_rows or prefix.CHUNK_ROWS
    time_type = versions.schema[version_time].dataType
    keyed = F.col(probe_key).isNotNull() & F.col(probe_time).isNotNull()
    v = versions.where(F.col(version_key).isNotNull() & F.col(version_time).isNotNull()).select(
        F.col(version_key).alias("_k"),
        F.col(version_time).alias("_t"),
        F.struct(F.lit(0).alias("_"), *version_order).alias("_o"),
        F.struct(*versions.columns).alias("_v"),
    )
    p = probe.where(keyed).select(
        F.col(probe_key).alias("_k"),
        F.col(probe_time).cast(time_type).alias("_t"),
        (F.col(probe_id) if probe_id else F.xxhash64(*probe.columns)).alias("_pid"),
        F.struct(*probe.columns).alias("_p"),
    )
    busy = F.broadcast(_busy_keys(v, p, chunk_rows))
    number = F.floor((clock(v, "_t") - F.col("_from")) / F.col("_width"))
    slice_of = F.greatest(F.lit(0), F.least(number, F.col("_slices") - 1)).alias("_slice")
    v = v.join(busy, "_k", "left").select(*v.columns, slice_of, "_slices", "_shares")
    p = p.join(busy, "_k", "left").select(*p.columns, slice_of, F.pmod(F.xxhash64("_pid"), "_shares").alias("_share"))
    v = v.unionByName(_carried_in(v.where(F.col("_slices") > 1))).withColumn(
        "_share", F.explode(F.when(F.col("_shares") > 0, F.sequence(F.lit(0), F.col("_shares") - 1)).otherwise(F.array(F.lit(None))))
    )
    if probe_id:
        crowded = p.where(F.col("_share").isNotNull())
        p = p.where(F.col("_share").isNull()).unionByName(crowded.dropDuplicates(["_pid"]))
    # Of equal times, versions come before probes.
    rows = v.drop("_slices", "_shares").withColumn("_side", F.lit(0)).unionByName(
        p.withColumn("_side", F.lit(1)), allowMissingColumns=True
    )
    w = Window.partitionBy("_k", "_slice", "_share").orderBy("_t", "_side", "_o", "_pid")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined = (
        rows.withColumn("_m", F.last("_v", ignorenulls=True).over(running))
        .withColumn("_prev", F.lag("_pid").over(w))
        .where(F.col("_side") == 1)
    )
    if probe_id:
        joined = joined.where(F.col("_prev").isNull() | (F.col("_prev") != F.col("_pid")))
    if how == "inner":
        joined = joined.where(F.col("_m").isNotNull())
    out = joined.select(
        *[F.col("_p")[c].alias(c) for c in probe.columns],
        *[F.col("_m")[c].alias(c) for c in versions.columns],
    )
    if how == "left":
        unkeyed = probe.where(~keyed)
        out = out.unionByName(unkeyed.dropDuplicates([probe_id]) if probe_id else unkeyed, allowMissingColumns=True)
    return out


def _busy_keys(v: DataFrame, p: DataFrame, chunk_rows: int) -> DataFrame:
    """Keys with versions and more than ``chunk_rows`` rows: how to cut them.

    At most ``rows / chunk_rows`` keys, so the table is small enough to broadcast.
    """
    log = v.select("_k", clock(v, "_t").alias("_at")).unionByName(p.select("_k"), allowMissingColumns=True)
    counts = log.groupBy("_k").agg(
        F.count(F.lit(1)).alias("_n"), F.count("_at").alias("_nv"), F.min("_at").alias("_from"), F.max("_at").alias("_to")
    )
    slices = F.ceil(F.greatest("_nv", F.lit(1)) / F.lit(chunk_rows))
    return counts.where(F.col("_n") > chunk_rows).select(
        "_k",
        F.coalesce("_from", F.lit(0)).alias("_from"),
        F.coalesce((F.col("_to") - F.col("_from") + 1) / slices, F.lit(1.0)).alias("_width"),
        slices.alias("_slices"),
        F.ceil(F.greatest(F.col("_n") - F.col("_nv"), F.lit(1)) / slices / F.lit(chunk_rows)).alias("_shares"),
    )


def _carried_in(v: DataFrame) -> DataFrame:
    """The newest version of each slice, as a row of every slice up to the next with versions."""
    newest = v.groupBy("_k", "_slice", "_slices", "_shares").agg(F.max(F.struct("_t", "_o", "_v")).alias("_last"))
    until = F.lead("_slice").over(Window.partitionBy("_k").orderBy("_slice"))
    later = newest.withColumn("_until", F.coalesce(until, F.col("_slices") - 1)).where(F.col("_until") > F.col("_slice"))
    return later.select(
        "_k", "_last.*", F.explode(F.sequence(F.col("_slice") + 1, "_until")).alias("_slice"), "_slices", "_shares"
    )


def latest_per_time(
    versions: DataFrame, key: str, time: str, order: Sequence[str]
) -> DataFrame:
    """Keep one row per (key, time): the last by ``order``; drop null key/time.

    A grouped ``max`` of a struct, so map-side partial aggregation combines a
    hot key before the shuffle.
    """
    rest = [c for c in versions.columns if c not in (key, time)]
    return (
        versions.where(F.col(key).isNotNull() & F.col(time).isNotNull())
        .groupBy(key, time)
        .agg(
            F.max(
                F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)], *[F.col(c) for c in rest])
            ).alias("_r")
        )
        .select(key, time, *[F.col(f"_r.{c}").alias(c) for c in rest])
    )


def version_ranges(
    versions: DataFrame,
    *,
    key: str,
    time: str,
    order: Sequence[str],
    chunk_rows: int | None = None,
) -> DataFrame:
    """History per key: each version with ``valid_from`` and ``valid_to``.

    ``valid_to`` is the next greater time of the same key (null for the
    newest), so per key the intervals ``[valid_from, valid_to)`` tile time
    without gaps.  It is the previous row's time when time runs backwards, found in
    slices of busy keys (``operators.prefix``), so a hot key is not one task.
    """
    latest = with_busy_slices(latest_per_time(versions, key, time, order), versions, [key], time, chunk_rows)
    ranges = running_totals(
        latest,
        partition_by=[key],
        order_by=[-clock(latest, time)],
        bucket=-F.col("_slice"),
        previous={"valid_to": F.col(time)},
    )
    payload = [c for c in versions.columns if c not in (key, time)]
    return ranges.select(key, F.col(time).alias("valid_from"), "valid_to", *payload)


def snapshot_at(
    versions: DataFrame, *, key: str, time: str, order: Sequence[str], at: Column
) -> DataFrame:
    """The versioned table as of instant ``at``: per key, the version in force.

    Rows with null key or time are ignored; keys whose first version is after
    ``at`` are absent.  A grouped ``max`` of (time, order, payload), so a hot
    key is combined map-side.
    """
    rest = [c for c in versions.columns if c not in (key, time)]
    return (
        versions.where(F.col(key).isNotNull() & F.col(time).isNotNull() & (F.col(time) <= at))
        .groupBy(key)
        .agg(
            F.max(
                F.struct(
                    F.col(time).alias("_t"),
                    *[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
                    *[F.col(c) for c in rest],
                )
            ).alias("_r")
        )
        .select(key, F.col("_r._t").alias(time), *[F.col(f"_r.{c}").alias(c) for c in rest])
    )


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def register_snapshot_function(
    spark,
    name: str,
    versions: DataFrame,
    *,
    key: str,
    time: str,
    order: Sequence[str],
    columns: Sequence[str],
) -> None:
    """Register ``name(t)``, a SQL table function: the versioned table as of ``t``.

    ``SELECT * FROM name(TIMESTAMP '...')`` returns, per key, the version in
    force at ``t`` (columns ``key`` then ``columns``), like ``snapshot_at``.
    The versions are registered as the temporary view ``<name>_versions``.
    """
    view = f"{name}_versions"
    versions.createOrReplaceTempView(view)
    types = {f.name: f.dataType.simpleString() for f in versions.schema.fields}
    out_cols = [key, *columns]
    returns = ", ".join(f"{_quoted(c)} {types[c]}" for c in out_cols)
    fields = [("_t", time), *[(f"_o{i}", c) for i, c in enumerate(order)], *[(c, c) for c in columns]]
    ranked = ", ".join("'" + alias.replace("'", "\\'") + f"', {_quoted(c)}" for alias, c in fields)
    picked = ", ".join(f"_r.{_quoted(c)} AS {_quoted(c)}" for c in columns)
    spark.sql(
        f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {_quoted(name)}(t TIMESTAMP)
        RETURNS TABLE ({returns})
        RETURN SELECT {_quoted(key)}, {picked} FROM (
          SELECT {_quoted(key)}, max(named_struct({ranked})) AS _r
          FROM {_quoted(view)}
          WHERE {_quoted(time)} <= t AND {_quoted(key)} IS NOT NULL AND {_quoted(time)} IS NOT NULL
          GROUP BY {_quoted(key)})
        """
    )
