"""Event-time normalisation as Column expressions.

Event times arrive as wall-clock timestamps without zone, as epoch milliseconds or as
epoch seconds. Matching needs integer epoch seconds and the UTC calendar date, and both
must not depend on the session time zone, so everything here is integer arithmetic on
TIMESTAMP_NTZ values rather than casts through the session-zoned TIMESTAMP type.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH_NTZ = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
SECONDS_PER_DAY = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_div(x: Column, d: int) -> Column:
    """Integer division rounding toward negative infinity, exact on 64-bit values."""
    x = x.cast("bigint")
    exact_multiple = (x - F.pmod(x, F.lit(d).cast("bigint"))).cast("decimal(20,0)")
    return (exact_multiple / F.lit(d).cast("decimal(20,0)")).cast("bigint")


def ntz_epoch_micros(c: Column | str) -> Column:
    """Microseconds from the epoch to a TIMESTAMP_NTZ value read as a UTC wall clock.

    Put together from the date and the time fields, which no session zone touches; timestampdiff
    goes through the zoned type and is an hour off where that zone's clocks change.
    """
    c = _col(c).cast("timestamp_ntz")
    minutes = (F.unix_date(c.cast("date")).cast("bigint") * 24 + F.hour(c)) * 60 + F.minute(c)
    return minutes * 60_000_000 + (F.date_part(F.lit("SECOND"), c) * 1_000_000).cast("bigint")


def epoch_seconds_from_ntz(c: Column | str) -> Column:
    """Epoch seconds of a wall clock read as UTC, fractions dropped toward the past."""
    return floor_div(ntz_epoch_micros(c), 1_000_000)


def epoch_seconds_from_ms(c: Column | str) -> Column:
    """floor(ms / 1000); -1500 gives -2."""
    return floor_div(_col(c), 1000)


def normalize_ts(c: Column | str, fmt: str) -> Column:
    """Epoch seconds from a column holding 'timestamp', 'epoch_ms' or 'epoch_sec' values."""
    c = _col(c)
    if fmt == "timestamp":
        return epoch_seconds_from_ntz(c)
    if fmt == "epoch_ms":
        return epoch_seconds_from_ms(c)
    if fmt == "epoch_sec":
        # Fractional seconds round half away from zero before the integer cast.
        return F.round(c.cast("double"), 0).cast("bigint")
    raise ValueError(f"unknown timestamp format {fmt!r}")


def utc_date_from_seconds(c: Column | str) -> Column:
    """UTC calendar date of epoch seconds (negative values give dates before 1970)."""
    return F.date_from_unix_date(floor_div(_col(c), SECONDS_PER_DAY).cast("int"))


def utc_date_from_ntz(c: Column | str) -> Column:
    """Calendar date of a wall clock read as UTC; a plain NTZ to DATE cast is zone free."""
    return _col(c).cast("timestamp_ntz").cast("date")
