"""Upsert tables: the latest row per key, with deletes.

An upsert (compacted) topic is read as a table holding, per key, only its
latest message; a tombstone as latest removes the key.  ``latest_per_key``
is one grouped ``max`` over ``struct(order..., payload...)``: Spark combines
map-side, so a key sent millions of times costs one row per task before the
shuffle, and duplicates of one message collapse for free.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    deleted: Column | str | None = None,
) -> DataFrame:
    """Per key, the row that is last by ``order``; drop keys whose last row is deleted.

    Rows with a null key are kept as their own key only if the caller does
    not filter them; ``deleted`` marks tombstones (column name or boolean
    expression).  The output has the input's columns.
    """
    keys, order = list(keys), list(order)
    payload = [c for c in df.columns if c not in keys]
    d = df
    if deleted is not None:
        d = d.withColumn("_del_flag", F.col(deleted) if isinstance(deleted, str) else deleted)
        payload = [c for c in payload if c != "_del_flag"] + ["_del_flag"]
    latest = d.groupBy(*keys).agg(
        F.max(
            F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)], *[F.col(c) for c in payload])
        ).alias("_r")
    )
    if deleted is not None:
        latest = latest.where(~F.coalesce(F.col("_r._del_flag"), F.lit(False)))
    return latest.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in df.columns if c not in keys])
