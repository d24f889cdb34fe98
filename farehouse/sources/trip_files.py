"""Read trip files with varying schemas and conform them to the declared schema."""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from datetime import datetime
from functools import reduce
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from farehouse.functions.parsing import coerce
from farehouse.functions.times import timestamp_ntz_literal, utc_now
from farehouse.schemas import DELIVERIES, Columns, to_ddl

_REQUIRED_COLUMNS = {"lpep_pickup_datetime", "lpep_dropoff_datetime"}
# Type promotions that Spark's Parquet reader applies automatically, so a feed can mix files of either type.
_TYPE_PROMOTIONS = {"int": ("bigint", "double"), "float": ("double",)}


def conform_to_schema(
    df: DataFrame,
    schema: Columns = DELIVERIES,
    defaults: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Match columns to `schema` by case-insensitive name: cast types, add missing columns and drop extra ones.

    `defaults` maps column names to replacement values for nulls.
    """
    source_columns = {name.lower(): (name, dtype) for name, dtype in df.dtypes}

    def conform_column(name: str, target_type: str) -> Column:
        if name not in source_columns:
            return lit(None).cast(target_type)
        source_name, source_type = source_columns[name]
        return coerce(col(source_name), source_type, target_type)

    exprs = {
        name: conform_column(name, target_type) for name, target_type in schema.items()
    }
    exprs |= {
        name: coalesce(exprs[name], default)
        for name, default in (defaults or {}).items()
    }
    return df.select(*(expr.alias(name) for name, expr in exprs.items()))


def infer_type_overrides(spark: SparkSession, pattern: str) -> Columns:
    """Infer type overrides for the declared columns from one of a feed's files. Return {} if no file exists yet."""
    try:
        dtypes = {
            name.lower(): dtype for name, dtype in spark.read.parquet(pattern).dtypes
        }
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return {}
    declared = dtypes.keys() & DELIVERIES.keys()
    return {
        name: dtypes[name]
        for name in declared
        if DELIVERIES[name] not in _TYPE_PROMOTIONS.get(dtypes[name], ())
    }


def read_trip_files(
    spark: SparkSession,
    patterns: str | Sequence[str],
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Read Parquet trip files with varying columns and numeric types into the DELIVERIES schema.

    Missing ingestion metadata columns are filled with the file path, the row number and one timestamp
    for the whole load: `loaded_at`, or the current UTC time. A pattern may match files with different
    schemas, but passing one pattern per schema avoids searching for compatible groups.
    """
    patterns = [patterns] if isinstance(patterns, str) else patterns
    ingestion_ts = loaded_at or utc_now()
    paths_by_schema = defaultdict(list)
    for pattern in patterns:
        for schema, paths in _group_files_by_schema(spark, [pattern]):
            paths_by_schema[schema].extend(paths)
    scans = [
        spark.read.schema(schema).parquet(*paths)
        for schema, paths in paths_by_schema.items()
    ]
    return reduce(
        DataFrame.unionByName, (_as_deliveries(scan, ingestion_ts) for scan in scans)
    )


def ingestion_metadata_columns(ingestion_ts: Column) -> dict[str, Column]:
    """Return the ingestion timestamp, source file and 1-based row number expressions for a file scan."""
    return {
        "ingestion_ts": ingestion_ts,
        "source_file": col("_metadata.file_path"),
        "file_row": col("_metadata.row_index") + 1,
    }


def _as_deliveries(scan: DataFrame, loaded_at: datetime) -> DataFrame:
    """Conform a file scan to the DELIVERIES schema, adding any missing ingestion metadata columns."""
    columns = {name.lower() for name in scan.columns}
    if missing := _REQUIRED_COLUMNS - columns:
        raise ValueError(
            f"not a trip file: it has no column {', '.join(sorted(missing))}"
        )
    metadata = ingestion_metadata_columns(timestamp_ntz_literal(loaded_at))
    return conform_to_schema(
        scan.withColumns(
            {name: expr for name, expr in metadata.items() if name not in columns}
        )
    )


def _group_files_by_schema(
    spark: SparkSession, paths: list[str]
) -> Iterator[tuple[StructType, list[str]]]:
    """Yield (schema, paths) for groups of consecutive files with compatible schemas.

    Spark merges the Parquet footers in parallel. On a type conflict, the files are sorted by name and
    bisected, which locates a schema change over time in a logarithmic number of steps.
    """
    try:
        schema = spark.read.option("mergeSchema", True).parquet(*paths).schema
    except Py4JJavaError as error:
        uris = spark.read.schema(to_ddl(DELIVERIES)).parquet(*paths).inputFiles()
        if "CANNOT_MERGE" not in str(error) or len(uris) < 2:
            raise
        files = sorted(map(unquote, uris))
        yield from _group_files_by_schema(spark, files[: len(files) // 2])
        yield from _group_files_by_schema(spark, files[len(files) // 2 :])
    else:
        yield schema, paths
