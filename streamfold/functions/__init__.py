"""Column helpers used across the jobs."""

from streamfold.functions.scalars import (
    epoch_ms_day,
    strict_int,
    times64,
    utc_day,
    utc_text,
)

__all__ = [
    "epoch_ms_day",
    "strict_int",
    "times64",
    "utc_day",
    "utc_text",
]
