"""Local calendar date and hour of epoch-millisecond instants.

Conversions go through ``TIMESTAMP_NTZ`` wall-clock values, so the results depend
only on the given time zone, never on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch milliseconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59.999Z;
# instants outside this range have no calendar date.
MIN_EPOCH_MS = -62135596800000
MAX_EPOCH_MS = 253402300799999


def local_wall_time(epoch_ms: Column, tz: str) -> Column:
    """Wall-clock time (``TIMESTAMP_NTZ``) in ``tz`` of an epoch-millisecond instant."""
    utc = F.timestamp_add("MILLISECOND", epoch_ms, F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"))
    local = F.convert_timezone(F.lit("UTC"), F.lit(tz), utc)
    return F.when(epoch_ms.between(MIN_EPOCH_MS, MAX_EPOCH_MS), local)


def local_date(epoch_ms: Column, tz: str) -> Column:
    """Local date as ``yyyy-MM-dd`` text."""
    return local_wall_time(epoch_ms, tz).cast("date").cast("string")


def local_hour(epoch_ms: Column, tz: str) -> Column:
    """Local hour as two digits, ``00`` to ``23``."""
    return F.lpad(F.hour(local_wall_time(epoch_ms, tz)).cast("string"), 2, "0")


def epoch_ms(ts: Column) -> Column:
    """Epoch milliseconds of a ``TIMESTAMP`` instant, truncated."""
    return F.unix_millis(ts)


def utc_wall_epoch_ms(ts_ntz: Column) -> Column:
    """Epoch milliseconds of a ``TIMESTAMP_NTZ`` wall-clock value read as UTC, truncated."""
    return F.timestamp_diff("MILLISECOND", F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"), ts_ntz)


def window_start(epoch_ms_col: Column, width_ms: int) -> Column:
    """Start (as ``TIMESTAMP``) of the fixed ``width_ms`` window holding an epoch-ms instant."""
    start = epoch_ms_col - F.pmod(epoch_ms_col, F.lit(width_ms))
    return F.timestamp_millis(start)
