"""Replay topic tables as a stream: split a log by arrival time into part files.

Each part is one file in a per-topic folder, so a file stream with
``maxFilesPerTrigger=1`` sees the log in arrival order over several
micro-batches, as a topic would deliver it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, functions as F


def write_parts(df: DataFrame, folder: str, cuts: list[str], time_col: str = "ingest_time", first: int = 0) -> int:
    """Write ``df`` split at the arrival-time ``cuts`` as numbered part files."""
    bounds = [None, *cuts, None]
    n = first
    for lo, hi in zip(bounds, bounds[1:]):
        part = df
        if lo is not None:
            part = part.where(F.col(time_col) >= F.lit(lo).cast("timestamp"))
        if hi is not None:
            part = part.where(F.col(time_col) < F.lit(hi).cast("timestamp"))
        part.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"_tmp{n:04d}"))
        (src,) = [f for f in os.listdir(os.path.join(folder, f"_tmp{n:04d}")) if f.endswith(".parquet")]
        os.rename(os.path.join(folder, f"_tmp{n:04d}", src), os.path.join(folder, f"part-{n:04d}.parquet"))
        n += 1
    return n
