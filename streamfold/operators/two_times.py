"""As-of join over two times: the version in force among those that had arrived.

A streaming as-of join emits a row once, when the watermarks pass its event time.
A version that arrives later than that, though it was in force, is missed.  This
module tells from the stored logs when each row was emitted, and which version it
met then.

*Emission.*  A probe at event time ``t`` is emitted at the latest of its own arrival
and, for each input, the first arrival of a row whose time is at least ``t`` plus
the input's delay.  Both inputs are laid on one time line, each shifted by its
delay, and a running minimum from its end gives every place its first later
arrival.  It runs in slices of the line (``operators.prefix``).

*Versions by then.*  A version that arrived before rows at its own time were due is
seen by every probe that it can serve.  Only the few late ones need both times.
Their arrival is cut into blocks of a power of two, one for each size, and the time
up to an emission is made up of at most one block of each size.  So "the latest
version that had arrived" is an ordinary as-of join by key and block, and the latest
over the blocks; no pairs are formed within a key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamfold.operators.asof import asof_join
from streamfold.operators.prefix import SLICE_SECONDS, running_totals
from streamfold.session import stored

#: Sizes of arrival blocks: powers of two up to this one, in microseconds (142 years).
BLOCK_SIZES = 52
ROW = ("id", "key", "time", "arrival")


def emission_times(probes: DataFrame, versions: DataFrame, probe_delay_ms: int, version_delay_ms: int) -> DataFrame:
    """Both inputs with ``side`` (``probe`` or ``version``) and ``due``.

    ``probes`` and ``versions`` have the columns ``id, key, time, arrival``, times in
    microseconds and none null.  ``due`` is when a stream emits a probe that arrived in
    time; null if that is only after all input.  A probe's emission is the later of
    ``due`` and its arrival.
    """
    inputs = {"probe": (probes, probe_delay_ms), "version": (versions, version_delay_ms)}
    line = None
    for side, (rows, delay_ms) in inputs.items():
        marks = rows.select((F.col("time") - F.lit(delay_ms * 1000)).alias("at"), F.lit(0).alias("asks"), F.lit(side).alias("side"), (-F.col("arrival")).alias("first"))
        asking = rows.select(F.col("time").alias("at"), F.lit(1).alias("asks"), F.lit(side).alias("side"), *ROW)
        both = marks.unionByName(asking, allowMissingColumns=True)
        line = both if line is None else line.unionByName(both)
    # From the end of time on; at equal times the marks come first.
    found = running_totals(
        line,
        partition_by=[],
        order_by=[-F.col("at"), "asks"],
        bucket=-F.floor(F.col("at") / F.lit(SLICE_SECONDS * 1_000_000)),
        maxes={f"after_{side}": F.when(F.col("side") == side, F.col("first")) for side in inputs},
    )
    reached = F.col("after_probe").isNotNull() & F.col("after_version").isNotNull()
    due = F.when(reached, -F.least("after_probe", "after_version"))
    return found.where("asks = 1").select("side", *ROW, due.alias("due"))


def _blocks_of(arrival: Column) -> Column:
    """The block of each size that holds an arrival time."""
    return F.transform(F.sequence(F.lit(0), F.lit(BLOCK_SIZES - 1)), lambda b: F.struct(b.alias("size"), _shifted(arrival, b).alias("block")))


def _blocks_up_to(time: Column) -> Column:
    """Blocks, one of each size at most, that together hold all times up to ``time``."""
    end = time + 1
    used = F.filter(F.sequence(F.lit(0), F.lit(BLOCK_SIZES - 1)), lambda b: _shifted(end, b) % 2 == 1)
    return F.transform(used, lambda b: F.struct(b.alias("size"), (_shifted(end, b) - 1).alias("block")))


def _shifted(value: Column, bits: Column) -> Column:
    return F.call_function("shiftright", value, bits)


def missed_versions(probes: DataFrame, versions: DataFrame, probe_delay_ms: int, version_delay_ms: int) -> DataFrame:
    """Probes that a stream emitted before their right version had arrived.

    Inputs as for ``emission_times``; ``id`` is unique in each.  The right version has
    the probe's key and the greatest time up to its own, ties going to the later
    ``(arrival, id)``.  Returns ``id, time, used, right``: ids of the version in force
    among those that had arrived (null if none) and of the right one.
    """
    rows = stored(emission_times(probes, versions, probe_delay_ms, version_delay_ms), "emission-times")
    emitted = rows.where("side = 'probe' and due is not null").select("id", "key", "time", F.greatest("due", "arrival").alias("emitted"))
    # Versions that were never late have a block of their own.
    on_time = F.array(F.struct(F.lit(-1).alias("size"), F.lit(0).cast("long").alias("block")))
    named = lambda df: df.select(*[F.col(c).alias(f"v_{c}") for c in ROW])

    def joined(p: DataFrame, v: DataFrame, key: str, how: str) -> DataFrame:
        return asof_join(p, v, probe_key=key, version_key=f"v_{key}", probe_time="time", version_time="v_time", version_order=["v_arrival", "v_id"], how=how)

    missed = joined(emitted, named(versions), "key", "inner").where("v_arrival > emitted")
    # Few rows; the second join reads its probes several times.
    missed = stored(missed.select("id", "key", "time", "emitted", F.col("v_id").alias("right")), "missed-versions")
    late = F.coalesce(F.col("v_arrival") > F.col("due"), F.lit(False))
    seen = rows.where("side = 'version'").select(*[F.col(c).alias(f"v_{c}") for c in ROW], "due")
    seen = seen.select("v_id", "v_key", "v_time", "v_arrival", F.explode(F.when(late, _blocks_of(F.col("v_arrival"))).otherwise(on_time)).alias("part"))
    seen = seen.select("v_id", "v_time", "v_arrival", F.struct(F.col("v_key").alias("key"), "part").alias("v_place"))
    asked = missed.withColumn("part", F.explode(F.concat(on_time, _blocks_up_to(F.col("emitted")))))
    asked = asked.select("id", "time", "right", F.struct("key", "part").alias("place"))
    met = joined(asked, seen, "place", "left")
    latest = F.max(F.when(F.col("v_id").isNotNull(), F.struct("v_time", "v_arrival", "v_id")))
    return met.groupBy("id", "time", "right").agg(latest["v_id"].alias("used")).select("id", "time", "used", "right")
