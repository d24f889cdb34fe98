"""Deterministic surrogate keys derived from natural keys, so generating them needs no sequence or lock."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    dayofmonth,
    isnull,
    lit,
    md5,
    month,
    xxhash64,
    year,
)

from farehouse.functions.fingerprint import farm_fingerprint
from farehouse.functions.times import format_iso_timestamp

# Separator and null placeholder for the string that is hashed into a trip id.
_SEPARATOR = "-"
_NULL_PLACEHOLDER = "None"


def trip_id(
    vendor: str, pickup: str, dropoff: str, origin: str, destination: str
) -> Column:
    """Return the MD5 of the five named key columns. Amounts are excluded, so all versions of a trip share one id."""

    def format_id(col_name: str) -> Column:
        return coalesce(col(col_name).cast("string"), lit(_NULL_PLACEHOLDER))

    timestamps = format_iso_timestamp(col(pickup)), format_iso_timestamp(col(dropoff))
    return md5(
        concat_ws(
            _SEPARATOR,
            format_id(vendor),
            *timestamps,
            format_id(origin),
            format_id(destination),
        )
    )


def location_key(location_id: Column) -> Column:
    return farm_fingerprint(location_id.cast("string")).cast("string")


def date_key(day: Column) -> Column:
    """Return the date as a YYYYMMDD integer."""
    return year(day).cast("bigint") * 10_000 + month(day) * 100 + dayofmonth(day)


def row_hash(col_names: Collection[str]) -> Column:
    """Return a 64-bit hash of the columns. Null flags are included because Spark's `xxhash64` skips nulls."""
    return xxhash64(*col_names, *map(isnull, col_names))
