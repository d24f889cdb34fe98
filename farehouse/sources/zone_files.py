"""Read zone lookup files in CSV (ID, borough, zone, service zone) or Parquet format."""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    nullif,
    regexp_extract,
    replace,
    substring,
    when,
)

from farehouse.functions.parsing import parse_strict_integer, matches
from farehouse.functions.times import timestamp_ntz_literal, utc_now
from farehouse.schemas import BRONZE_ZONES, ZONE_TEXT_COLUMNS
from farehouse.sources.trip_files import conform_to_schema

_FIELD_NAMES = ("locationid", *ZONE_TEXT_COLUMNS)
_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^",]*+)'
_RECORD_PATTERN = ",".join([_FIELD_PATTERN] * len(_FIELD_NAMES))


def _extract_field(line: Column, position: int) -> Column:
    text = regexp_extract(line, _RECORD_PATTERN, position)
    unquoted = replace(substring(text, 2, length(text) - 2), lit('""'), lit('"'))
    return nullif(when(text.startswith('"'), unquoted).otherwise(text), lit(""))


def parse_zone_lines(lines: DataFrame, column: str = "value") -> DataFrame:
    """Parse well-formed CSV lines into zone records. Empty fields become null and text is not trimmed.

    Headers, blank lines and malformed lines (misplaced quote, invalid ID or not exactly four fields) are dropped
    anywhere in the input. Spark's CSV reader would instead repair broken quotes and load a truncated name.
    """
    line, raw_id = col(column), col("locationid")
    return (
        lines.where(matches(line, _RECORD_PATTERN))
        .select(
            *(
                _extract_field(line, position).alias(name)
                for position, name in enumerate(_FIELD_NAMES, start=1)
            )
        )
        .where(raw_id.isNull() | parse_strict_integer(raw_id).isNotNull())
        .withColumn("locationid", parse_strict_integer(raw_id))
    )


def to_bronze_zones(zones: DataFrame, loaded_at: datetime | None = None) -> DataFrame:
    """Conform zones to the bronze schema. A missing ingestion_ts defaults to `loaded_at` or the current UTC time."""
    ingestion_ts = coalesce(
        "ingestion_ts", timestamp_ntz_literal(loaded_at or utc_now())
    )
    return conform_to_schema(zones, BRONZE_ZONES).withColumn(
        "ingestion_ts", ingestion_ts
    )


def read_zone_files(
    spark: SparkSession,
    patterns: str | Sequence[str],
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Read zone lookup files as one load. Patterns that end in .parquet are read as Parquet, all others as CSV."""
    patterns = [patterns] if isinstance(patterns, str) else patterns
    ingestion_ts = loaded_at or utc_now()
    zone_dfs = (
        (
            spark.read.parquet(pattern)
            if pattern.endswith(".parquet")
            else parse_zone_lines(spark.read.text(pattern))
        )
        for pattern in patterns
    )
    return reduce(
        DataFrame.unionByName,
        (to_bronze_zones(zones, ingestion_ts) for zones in zone_dfs),
    )
