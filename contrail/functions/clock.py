"""Time conversions that do not depend on the session time zone.

All pipeline times are UTC.  Dates and hours are computed from epoch
arithmetic rather than from ``to_date``/``hour``, which follow the session
zone and would otherwise give a different day outside UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def epoch_date(epoch_s: Column) -> Column:
    """UTC date of an epoch in seconds."""
    return F.date_from_unix_date(F.floor(epoch_s / F.lit(86400)).cast("int"))


def instant_of_text(text: Column) -> Column:
    """ISO-8601 text (with or without fraction, ``Z`` suffix) as a timestamp.

    Unreadable text gives null instead of failing the job.
    """
    return F.try_to_timestamp(text)


def utc_date_of(ts: Column) -> Column:
    """UTC date of a timestamp."""
    us = F.unix_micros(ts)
    return F.date_from_unix_date(F.floor(us / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour_of(ts: Column) -> Column:
    """UTC hour (0-23) of a timestamp."""
    us = F.unix_micros(ts)
    sod = us - F.floor(us / F.lit(MICROS_PER_DAY)) * F.lit(MICROS_PER_DAY)
    return F.floor(sod / F.lit(MICROS_PER_HOUR)).cast("int")


def iso_utc_text(ts: Column) -> Column:
    """``YYYY-MM-DDTHH:MM:SS[.ffffff]Z`` in UTC; the fraction is left out when zero."""
    us = F.unix_micros(ts)
    days = F.floor(us / F.lit(MICROS_PER_DAY))
    sod = us - days * F.lit(MICROS_PER_DAY)
    secs = F.floor(sod / F.lit(1_000_000))
    frac = sod - secs * F.lit(1_000_000)

    def two(x: Column) -> Column:
        return F.lpad(x.cast("string"), 2, "0")

    return F.concat(
        F.date_from_unix_date(days.cast("int")).cast("string"),
        F.lit("T"),
        two(F.floor(secs / 3600)),
        F.lit(":"),
        two(F.floor(secs / 60) % 60),
        F.lit(":"),
        two(secs % 60),
        F.when(frac != 0, F.concat(F.lit("."), F.lpad(frac.cast("string"), 6, "0"))).otherwise(F.lit("")),
        F.lit("Z"),
    )
