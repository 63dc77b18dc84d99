"""Tumbling-window and clock expressions.

Windows are half-open intervals ``[k*L, (k+1)*L)`` counted from the Unix
epoch, so they do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
_LONGEST = 2**63 - 1


def window_seconds(seconds: float) -> int:
    """Window length in whole seconds, truncated toward zero.

    Settings sheets store lengths as numbers, so 90.7 means 90 s.  Lengths
    under one second are refused.
    """
    if seconds is None:
        raise ValueError("window length is not set")
    length = int(seconds)
    if length < 1:
        raise ValueError(f"window length must be at least 1 s, got {seconds!r}")
    return length


def window_start(ts: Column, length_seconds: Column | int) -> Column:
    """Start of the tumbling window holding ``ts``; the length may be a column.

    A length beyond the range of timestamps gives one window from the epoch on.
    """
    seconds = F.lit(int(length_seconds)) if isinstance(length_seconds, int) else length_seconds
    length = F.coalesce(F.try_multiply(seconds.cast("bigint"), F.lit(MICROS_PER_SECOND)), F.lit(_LONGEST))
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, length))


def window_end(start: Column, length_seconds: Column | int) -> Column:
    """End of the window starting at ``start`` (exclusive)."""
    length = (F.lit(int(length_seconds)) if isinstance(length_seconds, int)
              else length_seconds).cast("bigint") * F.lit(MICROS_PER_SECOND)
    return F.timestamp_micros(F.unix_micros(start) + length)


def whole_seconds(ts: Column) -> Column:
    """A clock reading truncated down to the whole second."""
    return F.date_trunc("second", ts)


def hour_name(time: Column) -> Column:
    """Name of the hour that holds ``time``, for loads that each hold one hour."""
    return F.concat(F.lit("hour-"), F.floor(F.unix_timestamp(time) / 3600).cast("string"))
