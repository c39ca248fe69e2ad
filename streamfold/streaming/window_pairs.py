"""Streaming window join that keeps its late rows.

Spark's stream-stream join drops a row whose window the watermark has closed,
and does not say which.  Here one stateful processor decides both: a row of an
open window is paired with the rows of the other side, a row of a closed window
comes out marked as late.  So pairs and late rows together account for every
input row, also after a restart, and late rows can be stored and joined in batch.

* State is kept per key, window and salt, and cleared by a timer when the
  watermark passes the window's end.
* Hot keys: right rows are dealt over ``salts`` groups by their id and left rows
  are copied to each, so give the larger log as the right side.
* Re-delivered messages are dropped by id before the join, however late they come.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, islice, product

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor

from streamfold.operators.window_join import window_number
from streamfold.streaming.asof import _never_late, _packed, _unpacked


def _open_windows(size_ms: int) -> StatefulProcessor:
    """State of the join.  The class is made here so that it travels whole with the
    query, and workers need not have this library."""

    class OpenWindows(StatefulProcessor):
        """Rows of one (key, window, salt) while the window is open."""

        def init(self, handle) -> None:
            self.handle = handle
            self.left = handle.getListState("left", "row string")
            self.right = handle.getListState("right", "row string")

        def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
            new = {True: [], False: []}
            for df in rows:
                # Columns come in order but without their names.
                for *_, is_left, row in df.itertuples(index=False, name=None):
                    new[bool(is_left)].append((row,))
            end, salt = (int(key[1]) + 1) * size_ms, int(key[2])
            if end <= timerValues.getCurrentWatermarkInMs():
                # Each salt has a copy of the left rows; one of them is told.
                late = [(row, None) for row, in new[True] if salt == 0] + [(None, row) for row, in new[False]]
                if late:
                    yield pd.DataFrame(late, columns=["_left", "_right"], dtype=object)
                return
            known = [tuple(row) for row in self.left.get()]
            pairs = product(known, new[False])
            if new[True]:
                pairs = chain(pairs, product(new[True], [*map(tuple, self.right.get()), *new[False]]))
                self.left.appendList(new[True])
            if new[False]:
                self.right.appendList(new[False])
            self.handle.registerTimer(end)
            while some := [(a, b) for (a,), (b,) in islice(pairs, 10_000)]:
                yield pd.DataFrame(some, columns=["_left", "_right"])

        def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
            self.left.clear()
            self.right.clear()
            return iter(())

    return OpenWindows()


def window_join_with_late_rows(
    left: DataFrame,
    right: DataFrame,
    *,
    left_key: str,
    right_key: str,
    left_time: str,
    right_time: str,
    left_id: str,
    right_id: str,
    size_seconds: int,
    delay: str,
    salts: int = 4,
) -> DataFrame:
    """Pairs of equal keys in the same tumbling window, and the rows that came too late.

    Output columns: ``late``, then those of ``left`` and of ``right`` (disjoint names
    required).  A pair has both sides; a late row has its own side and nulls on
    the other.  Rows with a null key or time are left out.  ``delay`` is how far each
    side may run behind before its windows close.
    """
    clash = {"late", *left.columns} & set(right.columns) | {"late"} & set(left.columns)
    if clash:
        raise ValueError(f"rename columns: {sorted(clash)}")

    def side(df: DataFrame, key: str, time: str, id_: str, salt: Column, is_left: bool) -> DataFrame:
        # Copies are dropped before there is a watermark that could call them late.
        once = df.where(F.col(key).isNotNull() & F.col(time).isNotNull()).dropDuplicates([id_])
        return once.withColumn("_clock", F.col(time)).withWatermark("_clock", delay).select(
            F.col(key).cast("string").alias("_k"),
            window_number(time, size_seconds).alias("_window"),
            salt.alias("_salt"),
            _never_late(),
            F.lit(is_left).alias("_is_left"),
            _packed(df).alias("_row"),
        )

    lefts = side(left, left_key, left_time, left_id, F.explode(F.sequence(F.lit(0), F.lit(salts - 1))), True)
    rights = side(right, right_key, right_time, right_id, F.pmod(F.hash(F.col(right_id)), F.lit(salts)), False)
    joined = lefts.unionByName(rights).groupBy("_k", "_window", "_salt").transformWithStateInPandas(
        _open_windows(size_seconds * 1000), "_left string, _right string", "Append", "EventTime"
    )
    late = (F.col("_left").isNull() | F.col("_right").isNull()).alias("late")
    return joined.select(late, *_unpacked("_left", left.schema), *_unpacked("_right", right.schema))
