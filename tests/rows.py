"""Helpers for building small test inputs. All trips, zones and file names are synthetic."""

from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from farehouse import schemas
from farehouse.warehouse import bronze, silver

NAN, INF = float("nan"), float("inf")
NOON = datetime(2025, 1, 15, 12)
FEBRUARY = datetime(2025, 2, 5, 3)
MARCH = datetime(2025, 3, 5, 3)
APRIL = datetime(2025, 4, 5, 3)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_trip_record(
    offset_minutes: float = 0, seconds: float = 600, start: datetime = NOON, **overrides
) -> dict:
    """Return a valid card-payment trip beginning `offset_minutes` after `start`, with `overrides` applied."""
    pickup = start + timedelta(minutes=offset_minutes)
    return {
        "vendorid": 2,
        "lpep_pickup_datetime": pickup,
        "lpep_dropoff_datetime": pickup + timedelta(seconds=seconds),
        "store_and_fwd_flag": "N",
        "ratecodeid": 1,
        "pulocationid": 1,
        "dolocationid": 2,
        "passenger_count": 1,
        "trip_distance": 2.0,
        "fare_amount": 10.0,
        "tip_amount": 2.0,
        "total_amount": 12.0,
        "payment_type": 1,
        "trip_type": 1,
        "ingestion_ts": FEBRUARY,
        "source_file": "trips.parquet",
    } | overrides


def make_zone_record(
    location_id: int | None,
    borough: str | None = "North",
    stamp: datetime = FEBRUARY,
    **overrides,
) -> dict:
    attributes = {
        "borough": borough,
        "zone": f"Zone {location_id}",
        "service_zone": "Outer",
    }
    return {"locationid": location_id, **attributes, "ingestion_ts": stamp} | overrides


def create_arrow_table(
    columns: schemas.Columns, rows: list[dict] | list[tuple]
) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row, strict=True))
        for row in rows
    ]
    assert all(row.keys() <= columns.keys() for row in records)
    return pa.Table.from_pylist(
        records,
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in columns.items()}),
    )


def create_df(
    spark: SparkSession, rows: list[dict] | list[tuple], **columns: str
) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table(columns, rows), schemas.to_ddl(columns)
    )


def add_file_row_numbers(records: list[dict]) -> list[dict]:
    """Return the records with `file_row` set to their 1-based position, preserving any existing value."""
    return [
        {"file_row": position} | row for position, row in enumerate(records, start=1)
    ]


def deliveries(spark: SparkSession, *records: dict) -> DataFrame:
    return create_df(spark, add_file_row_numbers(list(records)), **schemas.DELIVERIES)


def create_bronze_trips_df(spark: SparkSession, *records: dict) -> DataFrame:
    return bronze.filter_accepted(deliveries(spark, *records))


def silver_trips(spark: SparkSession, *records: dict) -> DataFrame:
    return silver.current_trips(create_bronze_trips_df(spark, *records))


def create_zones_df(spark: SparkSession, *zones: dict) -> DataFrame:
    return create_df(spark, list(zones), **schemas.BRONZE_ZONES)


def write_trip_file(
    path: Path, records: list[dict], columns: schemas.Columns = schemas.DELIVERIES
) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        create_arrow_table(schemas.DELIVERIES, add_file_row_numbers(records)).select(
            list(columns)
        ),
        path,
    )
    return str(path)
