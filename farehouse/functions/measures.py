"""Trip measures that handle the NaN, infinite and negative values found in meter data."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, hour, lit, to_date, when

from farehouse.functions.times import month_start, seconds_between


def is_finite(number: Column) -> Column:
    """Check for finite values, preserving nulls. Spark orders NaN above infinity, so one comparison excludes both."""
    return F.abs(number) < float("inf")


def finite_or_null(number: Column) -> Column:
    return when(is_finite(number), number)


def unless_negative(number: Column) -> Column:
    """Replace negative values with null. NaN and -0.0 are preserved."""
    return when(~(number < 0), number)


def non_negative_or_null(col_name: str) -> Column:
    """Return the value if it is finite and non-negative, otherwise null. Reports aggregate only these values."""
    return unless_negative(finite_or_null(col(col_name)))


def sum_or_zero(number: Column | str) -> Column:
    return coalesce(F.sum(number), lit(0))


def revenue() -> Column:
    return sum_or_zero(non_negative_or_null("total_amount")).alias("revenue")


def trip_count() -> Column:
    return count("*").alias("trips")


def duration_seconds() -> Column:
    return seconds_between(col("pickup_datetime"), col("dropoff_datetime"))


def pickup_date() -> Column:
    return to_date("pickup_datetime").alias("pickup_date")


def pickup_month() -> Column:
    return month_start("pickup_datetime").alias("pickup_month")


def pickup_hour() -> Column:
    return hour("pickup_datetime").cast("bigint").alias("pickup_hour")


def sum_columns(*col_names: str) -> list[Column]:
    """Sum partial aggregates, keeping the original column names."""
    return [F.sum(col_name).alias(col_name) for col_name in col_names]
