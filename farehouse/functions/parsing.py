"""Safe parsing: malformed values become null instead of failing the job.

Spark's casts accept formats that are invalid in a feed (`7.40d`, `2025-1-5`, time zone offsets), so each cast is
guarded by a regex. Possessive quantifiers keep matching time linear on long malformed input.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    lit,
    nullif,
    regexp_extract,
    timestamp_micros,
    unix_micros,
    when,
)

from farehouse.functions.times import from_micros, to_micros

# The code points with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_INTEGER = r"[+-]?\d++"
_NUMBER = r"[+-]?(?:(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)?|(?i:nan|inf|infinity))"
_SIGN_OF_NAN = r"(?:[+-](?=[nN]))?"
_TIME = r"(?!0000)\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d(?::\d\d(?:\.\d{1,6})?)?)?"


def matches(text: Column, pattern: str) -> Column:
    """Check whether the entire string, including any trailing newline, matches the pattern."""
    return text.rlike(rf"\A(?:{pattern})\z")


def trimmed(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace. Spark's `trim` removes only U+0020."""
    return btrim(text, lit(WHITE_SPACE))


def parse_strict_integer(text: Column) -> Column:
    """Parse an optional sign and ASCII digits as a bigint. Surrounding whitespace is not allowed."""
    return when(matches(text, _INTEGER), text.try_cast("bigint"))


def _extract_trimmed(text: Column, pattern: str) -> Column:
    """Return the first capture group if only whitespace surrounds the match, otherwise null."""
    padding = f"[{WHITE_SPACE}]*+"
    return nullif(regexp_extract(text, rf"\A{padding}{pattern}{padding}\z", 1), lit(""))


def parse_integer(text: Column) -> Column:
    return _extract_trimmed(text, f"({_INTEGER})").try_cast("bigint")


def parse_double(text: Column) -> Column:
    return _extract_trimmed(text, f"{_SIGN_OF_NAN}({_NUMBER})").try_cast("double")


def parse_time(text: Column) -> Column:
    """Parse an ISO date with an optional time. Surrounding whitespace and time zone offsets are not allowed."""
    return when(matches(text, _TIME), text.try_cast("timestamp_ntz"))


_PARSERS = {
    "bigint": parse_integer,
    "double": parse_double,
    "timestamp_ntz": parse_time,
}


def coerce(value: Column, source_type: str, target_type: str) -> Column:
    """Cast a value from the SQL type `source_type` to `target_type`, returning null if it cannot be converted."""
    if source_type == target_type:
        return value
    if source_type == "timestamp" and target_type == "timestamp_ntz":
        return from_micros(unix_micros(value))
    if source_type == "timestamp_ntz" and target_type == "timestamp":
        return timestamp_micros(to_micros(value))
    if (
        source_type == "string" and target_type in _PARSERS
    ) or target_type == "timestamp_ntz":
        return _PARSERS[target_type](value.cast("string"))
    return value.try_cast(target_type)
