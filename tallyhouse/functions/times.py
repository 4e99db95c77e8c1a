"""Helpers for ``timestamp_ntz`` columns, all independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-dd HH:mm:ss and yyyy-MM. The calendar has no year 0.
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)
_MONTH_PATTERN = r"\A[0-9]{4}-(?:0[1-9]|1[0-2])\z"

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def timestamp_ntz_literal(moment: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal."""
    return F.lit(moment.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def batch_time() -> Column:
    """Return the current micro-batch's UTC timestamp, which is stable across batch retries."""
    return from_epoch_seconds(F.unix_seconds(F.current_timestamp()))


def parse_timestamp(text: Column) -> Column:
    """Strictly parse ``yyyy-MM-dd HH:mm:ss``. Other formats and invalid timestamps become null."""
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def month_start(moment: Column) -> Column:
    """Return the first day of the month, which is cheaper to compute and compare than a string."""
    return F.trunc(moment.cast("date"), "month")


def month_name(moment: Column) -> Column:
    """Format a timestamp as ``yyyy-MM``."""
    return F.substring(moment.cast("date").cast("string"), 1, 7)


def month_number(name: Column) -> Column:
    """Convert a ``yyyy-MM`` string to a sequential month index, or null if it is invalid."""
    year = F.substring(name, 1, 4)
    month = F.substring(name, 6, 2)
    return F.when(
        name.rlike(_MONTH_PATTERN), year.try_cast("int") * 12 + month.try_cast("int")
    )


def epoch_seconds(moment: Column) -> Column:
    """Convert a ``timestamp_ntz`` to whole seconds since 1970-01-01 00:00:00."""
    return (moment - _epoch()).cast("bigint")


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a ``timestamp_ntz``; the inverse of :func:`epoch_seconds`."""
    return _epoch() + seconds.cast("interval second")


def floor_time(moment: Column, window_seconds: int) -> Column:
    """Round a timestamp down to the start of its tumbling window."""
    elapsed = epoch_seconds(moment)
    return from_epoch_seconds(elapsed - F.pmod(elapsed, F.lit(window_seconds)))


def to_zoned_timestamp(moment: Column) -> Column:
    """Convert a UTC ``timestamp_ntz`` to the zoned timestamp type that watermarks require."""
    return F.timestamp_seconds(epoch_seconds(moment))


def _epoch() -> Column:
    return timestamp_ntz_literal(datetime(1970, 1, 1))
