"""Checksums for verifying a copy of a table in another engine without transferring its rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, coalesce, col, concat_ws, count, lit, when

from farehouse.functions.fingerprint import farm_fingerprint
from farehouse.functions.times import to_micros


def _to_canonical_string(value: Column, dtype: str) -> Column:
    """Format a value as an engine-independent string: timestamps as microseconds, doubles as integer hundredths."""
    if dtype == "timestamp_ntz":
        value = to_micros(value)
    elif dtype == "double":
        scaled = value * 100
        in_range = (scaled >= -(2.0**63)) & (scaled < 2.0**63)
        value = when(in_range, F.round(scaled).try_cast("bigint").cast("string")).when(
            ~in_range, "NaN"
        )
    return coalesce(value.cast("string"), lit("None"))


def serialize_row(df: DataFrame) -> Column:
    """Concatenate the canonical strings of all columns in schema order, delimited by `|`."""
    return concat_ws(
        "|", *(_to_canonical_string(col(name), dtype) for name, dtype in df.dtypes)
    )


def compute_table_checksums(table_name: str, df: DataFrame) -> DataFrame:
    """Compute the row count and the XOR of the row fingerprints, per ingestion_date if the table has that column.

    Both are independent of row order, and only partial aggregates are shuffled.
    """
    ingestion_date = (
        col("ingestion_date")
        if "ingestion_date" in df.columns
        else lit(None).cast("date")
    )
    hashed = df.select(
        lit(table_name), ingestion_date, farm_fingerprint(serialize_row(df))
    )
    grouped = hashed.toDF("table_name", "ingestion_date", "fingerprint").groupBy(
        "table_name", "ingestion_date"
    )
    return grouped.agg(
        count("*").alias("row_count"), bit_xor("fingerprint").alias("checksum")
    )
