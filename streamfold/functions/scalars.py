"""Column expressions shared by the jobs (all JVM-side, no Python UDF)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-number text: optional sign and ASCII digits only, whole string.
INT_TEXT_PATTERN = r"\A[+-]?[0-9]+\z"

MICROS_PER_DAY = 86_400_000_000
MILLIS_PER_DAY = 86_400_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_int(text: Column | str) -> Column:
    """Integer value of text that is whole-number text, else null; never fails.

    ASCII spaces around the text are ignored; then it must be an optional
    ``+``/``-`` and ASCII digits whose value fits a 32-bit INT.  ``'3.0'``,
    ``'1e3'``, ``'12,5'``, full-width digits, empty text and values beyond
    INT give null.
    """
    t = F.btrim(_col(text), F.lit(" "))
    # try_cast gives null instead of raising when the digits exceed INT.
    return F.when(t.rlike(INT_TEXT_PATTERN), t.try_cast("int"))


def times64(a: Column | str, b: Column | str) -> Column:
    """Product of two integer columns as BIGINT (no 32-bit overflow)."""
    return _col(a).cast("long") * _col(b).cast("long")


def utc_day(ts: Column | str) -> Column:
    """UTC calendar day of a timestamp, independent of the session zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def epoch_ms_day(ms: Column | str) -> Column:
    """UTC calendar day of an epoch-millisecond instant."""
    return F.date_from_unix_date(F.floor(_col(ms) / F.lit(MILLIS_PER_DAY)).cast("int"))


def utc_text(ts: Column | str, fmt: str = "yyyy-MM-dd HH:mm:ss.SSS") -> Column:
    """Timestamp as text in UTC (the session runs in UTC, see ``use_utc``)."""
    return F.date_format(_col(ts), fmt)


# Text forms of an instant accepted from producers (UTC, optional millis).
TIME_TEXT_FORMATS = (
    "yyyy-MM-dd HH:mm:ss.SSSX",
    "yyyy-MM-dd'T'HH:mm:ss.SSSX",
    "yyyy-MM-dd HH:mm:ssX",
    "yyyy-MM-dd'T'HH:mm:ssX",
)


def time_from_text(text: Column | str, *, epoch_unit: str | None = None) -> Column:
    """Instant from producer text: ``2026-03-02 10:00:01.123Z`` or the ISO form
    with ``T``; null for anything else (never fails).

    A bare number is an instant only with an explicit ``epoch_unit``
    (``"ms"`` or ``"s"``); without one it gives null, since a number alone
    does not say its unit.
    """
    t = F.btrim(_col(text))
    parsed = F.coalesce(*[F.try_to_timestamp(t, F.lit(fmt)) for fmt in TIME_TEXT_FORMATS])
    if epoch_unit is None:
        return parsed
    number = F.when(t.rlike(r"\A[0-9]{1,15}\z"), t.try_cast("long"))
    if epoch_unit == "ms":
        epoch = F.timestamp_millis(number)
    elif epoch_unit == "s":
        epoch = F.timestamp_seconds(number)
    else:
        raise ValueError("epoch_unit must be 'ms' or 's'")
    return F.coalesce(parsed, epoch)
