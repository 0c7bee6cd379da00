"""Date and time arithmetic on ``timestamp_ntz``, independent of session time zone and locale.

``timestampdiff``, ``date_trunc`` and ``date_format`` first convert to the session time zone, which
shifts timestamps that fall in a daylight saving gap. These helpers avoid that conversion.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_NAMES = "Monday Tuesday Wednesday Thursday Friday Saturday Sunday"
MONTH_NAMES = "January February March April May June July August September October November December"

# Exclusive end hour of each day part; the remaining hours are late night.
DAY_PART_END_HOURS = {"Night": 6, "Morning": 12, "Afternoon": 18, "Evening": 22}
LAST_DAY_PART = "Late Night"

SATURDAY = 5

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MIN_TIMESTAMP = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def timestamp_ntz_lit(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal. A plain ``F.lit`` would apply the system time zone."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def day_name(day_of_week: Column) -> Column:
    """Return the English weekday name, where Monday is 0."""
    return F.get(F.split(F.lit(DAY_NAMES), " "), day_of_week)


def month_name(month: Column) -> Column:
    """Return the English month name, where January is 1."""
    return F.try_element_at(F.split(F.lit(MONTH_NAMES), " "), month)


def day_part(hour: Column) -> Column:
    """Return the day part for ``hour``. A null hour maps to late night."""
    parts = [F.when(hour < end, name) for name, end in DAY_PART_END_HOURS.items()]
    return F.coalesce(*parts, F.lit(LAST_DAY_PART))


def week_start(timestamp: Column | str) -> Column:
    """Return the date of the Monday that starts the week."""
    return F.trunc(F.to_date(timestamp), "week")


def month_start(timestamp: Column | str) -> Column:
    """Return the date of the first day of the month."""
    return F.trunc(F.to_date(timestamp), "month")


def minutes(count: Column | int) -> Column:
    """Return an interval of ``count`` minutes."""
    return F.expr("INTERVAL 1 MINUTE") * count


def _interval_to_seconds(interval: Column) -> Column:
    return interval.cast("decimal(18, 6)")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the fractional seconds from ``start`` to ``end``, with microsecond precision."""
    return _interval_to_seconds(end - start).cast("double")


def minutes_between(start: Column, end: Column) -> Column:
    """Return the fractional minutes from ``start`` to ``end``, with microsecond precision."""
    return seconds_between(start, end) / 60


def time_bucket(timestamp: Column, width_minutes: int) -> Column:
    """Return the index of the fixed-width time bucket that contains ``timestamp``."""
    return F.floor(
        (timestamp - F.expr(_MIN_TIMESTAMP)).cast("long") / (width_minutes * 60)
    )


def ntz_to_utc(timestamp_ntz: Column) -> Column:
    """Interpret a ``timestamp_ntz`` as UTC, because watermarks require a ``timestamp`` column."""
    microseconds = _interval_to_seconds(timestamp_ntz - F.expr(_EPOCH)) * 1_000_000
    return F.timestamp_micros(microseconds.cast("long"))


def utc_to_ntz(timestamp: Column | str) -> Column:
    """Convert a ``timestamp`` to ``timestamp_ntz`` in UTC. Inverse of :func:`ntz_to_utc`."""
    return F.expr(_EPOCH) + F.expr("INTERVAL 1 MICROSECOND") * F.unix_micros(timestamp)
