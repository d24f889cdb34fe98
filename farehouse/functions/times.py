"""TIMESTAMP_NTZ arithmetic that is independent of the session time zone.

`date_format`, `date_trunc` and `timestampdiff` first convert a TIMESTAMP_NTZ to the session time zone, which
shifts timestamps that fall in a daylight-saving gap. These expressions avoid that conversion.
"""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    dayofweek,
    dayofyear,
    element_at,
    expr,
    floor,
    lit,
    month,
    octet_length,
    overlay,
    pmod,
    rpad,
    to_date,
    trunc,
    when,
)

EPOCH = datetime(1970, 1, 1)
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

MONTH_NAMES = "January February March April May June July August September October November December".split()
DAY_NAMES = "Sunday Monday Tuesday Wednesday Thursday Friday Saturday".split()

_DATE_LENGTH = len("YYYY-MM-DD")
_TIME_LENGTH = len("YYYY-MM-DD HH:MM:SS")


def utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal. Timezone-aware datetimes are converted to UTC first."""
    if timestamp.tzinfo is not None:
        timestamp = timestamp.astimezone(UTC).replace(tzinfo=None)
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def to_micros(time: Column) -> Column:
    """Return microseconds since 1970-01-01 00:00, without time zone conversion."""
    return call_function(
        "div", time - timestamp_ntz_literal(EPOCH), expr("INTERVAL '0.000001' SECOND")
    )


def from_micros(micros: Column) -> Column:
    return timestamp_ntz_literal(EPOCH) + micros * expr("INTERVAL '0.000001' SECOND")


def slot(value: Column, width: int) -> Column:
    """Return an integer's fixed-width bucket index using floor division, which also handles negative values."""
    return call_function("div", value - pmod(value, lit(width)), lit(width))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed time, truncated to whole seconds."""
    return (end - start).cast("bigint")


def hour_start(time: Column) -> Column:
    return from_micros(slot(to_micros(time), HOUR) * HOUR)


def month_start(time: Column | str) -> Column:
    return trunc(to_date(time), "month")


def format_iso_timestamp(time: Column) -> Column:
    """Format a timestamp as YYYY-MM-DDTHH:MM:SS, adding six fractional digits if the microseconds are nonzero."""
    text = time.cast("string")
    padded = when(
        octet_length(text) > _TIME_LENGTH, rpad(text, _TIME_LENGTH + 7, "0")
    ).otherwise(text)
    return overlay(padded, lit("T"), _DATE_LENGTH + 1)


def is_weekend(day: Column | str) -> Column:
    return dayofweek(day).isin(1, 7)


def sunday_week(day: Column) -> Column:
    """Return the week of the year (0 to 53). Weeks start on Sunday; days before the first Sunday are week 0."""
    return floor((dayofyear(day) - dayofweek(day) + 7) / 7)


def month_name(day: Column) -> Column:
    return element_at(lit(MONTH_NAMES), month(day))


def day_name(day: Column) -> Column:
    return element_at(lit(DAY_NAMES), dayofweek(day))
