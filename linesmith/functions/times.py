"""Time helpers whose results never depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from linesmith.functions.strings import all_digits

_MS_PER_DAY = 86_400_000


def _int_part(c: Column, start: int, length: int) -> Column:
    return c.substr(start, length).cast("int")


def compact_minute_utc(c: Column) -> Column:
    """Read ``yyyyMMddHHmm`` as a UTC instant; NULL unless it is a real calendar time."""
    return F.when(
        all_digits(c, 12),
        F.try_make_timestamp(
            _int_part(c, 1, 4), _int_part(c, 5, 2), _int_part(c, 7, 2),
            _int_part(c, 9, 2), _int_part(c, 11, 2), F.lit(0), F.lit("UTC"),
        ),
    )


def compact_date(c: Column) -> Column:
    """Read ``yyyyMMdd`` as a date; NULL unless it is a real calendar date."""
    return F.when(all_digits(c, 8), F.try_to_date(c, "yyyyMMdd"))


def utc_wall_clock(epoch_ms: Column) -> Column:
    """Epoch milliseconds as a ``timestamp_ntz`` holding the UTC wall-clock time.

    Built from whole days plus the millisecond of the day, so formatting it
    gives UTC text whatever the session zone is.
    """
    days = F.floor(epoch_ms / F.lit(_MS_PER_DAY)).cast("int")
    midnight = F.date_add(F.lit("1970-01-01").cast("date"), days).cast("timestamp_ntz")
    return F.timestamp_add("MILLISECOND", F.pmod(epoch_ms, F.lit(_MS_PER_DAY)), midnight)


def format_epoch_millis_utc(epoch_ms: Column, fmt: str) -> Column:
    """Format epoch milliseconds in UTC with a datetime pattern such as ``yyyyMMddHHmmss``."""
    return F.date_format(utc_wall_clock(epoch_ms), fmt)
