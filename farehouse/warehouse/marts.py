"""Data marts stored alongside the star schema for dashboards to query directly."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, trunc

from farehouse import schemas
from farehouse.functions.measures import (
    duration_seconds,
    pickup_date,
    revenue,
    trip_count,
)
from farehouse.functions.times import is_weekend
from farehouse.operators.incremental import filter_from_watermark
from farehouse.operators.scratch import materialize
from farehouse.operators.tables import Table, TableSpec
from farehouse.operators.upsert import upsert
from farehouse.warehouse import gold, silver
from farehouse.warehouse.catalog import SILVER_TRIPS, SILVER_ZONES, Warehouse, exclusive

CURRENT_LOCATIONS = TableSpec(
    "gold",
    "dim_locations_current",
    "The latest row of each zone",
    {"location_id": "bigint"} | schemas.DIM_LOCATIONS,
)
DAILY_SUMMARY = TableSpec(
    "gold",
    "daily_summary",
    "Trips and revenue per pickup date and payment type",
    {
        "pickup_date": "date",
        "payment_type": "string",
        "trips": "bigint",
        "revenue": "double",
    },
    bookkeeping={"ingestion_ts": "timestamp_ntz", "pickup_month": "date"},
    partition_by=("pickup_month",),
)
WIDE_TRIPS = TableSpec(
    "gold",
    "trips_wide",
    "One flat, readable row per trip",
    schemas.TRIP_KEY_COLUMNS
    | {
        "pickup_borough": "string",
        "pickup_zone": "string",
        "dropoff_borough": "string",
        "dropoff_zone": "string",
        "payment_type": "string",
        "pickup_month": "date",
        "is_weekend": "boolean",
        "trip_duration_seconds": "bigint",
        "trip_distance": "double",
        "total_amount": "double",
    },
    partition_by=("pickup_month",),
)

MARTS = (CURRENT_LOCATIONS, DAILY_SUMMARY, WIDE_TRIPS)


def refresh_current_locations(table: Table, zones: DataFrame) -> None:
    """Upsert the latest silver row for each zone. A zone missing from later loads keeps its last row."""
    locations = gold.build_location_rows(
        silver.current_zones(filter_from_watermark(zones, table))
    )
    upsert(table, locations, "location_id", silver.ZONE_VERSION_ORDER)


def refresh_daily_summary(
    table: Table, trips: DataFrame, revised_trips: DataFrame | None = None
) -> None:
    """Recompute the summary from silver `trips` for the pickup dates that have new or changed trips.

    Changes are detected from trips ingested at or after the summary's own high-water mark. Late-arriving data,
    backfills and rollbacks change trips below that mark, so those must be passed as `revised_trips`.
    """
    changed_dates = filter_from_watermark(trips, table).select(pickup_date())
    if revised_trips is not None:
        changed_dates = changed_dates.union(revised_trips.select(pickup_date()))
    dates = materialize(changed_dates.distinct())
    partitions = table.partitions_of(
        dates.withColumn("pickup_month", trunc("pickup_date", "month"))
    )
    if not partitions:
        return
    daily_totals = (
        trips.where(
            col("pickup_month").isin(
                [lit(month).cast("date") for (month,) in partitions]
            )
        )
        .groupBy("pickup_month", pickup_date(), "payment_type")
        .agg(trip_count(), revenue(), F.max("ingestion_ts").alias("ingestion_ts"))
        .join(dates, "pickup_date", "left_semi")
    )
    table.rewrite(
        partitions,
        lambda stored: stored.join(dates, "pickup_date", "left_anti").unionByName(
            daily_totals
        ),
    )


def revise_daily_summary(warehouse: Warehouse, revised_trips: DataFrame) -> None:
    """Refresh the daily summary, if it exists, after changes to trips that may be below the high-water mark."""
    if warehouse[DAILY_SUMMARY].is_stored():
        refresh_daily_summary(
            warehouse.open(DAILY_SUMMARY)[DAILY_SUMMARY],
            warehouse[SILVER_TRIPS].read(),
            revised_trips,
        )


def build_wide_trips(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Denormalize silver trips with zone names and calendar fields. `zones` must have one row per id."""
    for endpoint in ("pickup", "dropoff"):
        zone_lookup = zones.select("location_id", "borough", "zone")
        trips = trips.join(
            zone_lookup.toDF(*(f"{endpoint}_{name}" for name in zone_lookup.columns)),
            f"{endpoint}_location_id",
            "left",
        )
    derived_columns = {
        "is_weekend": is_weekend("pickup_datetime"),
        "trip_duration_seconds": duration_seconds(),
    }
    return trips.withColumns(derived_columns).select(*WIDE_TRIPS.columns)


def export_wide_trips(table: Table, trips: DataFrame, zones: DataFrame) -> None:
    """Overwrite the wide trips export, a Parquet dataset partitioned by pickup month."""
    table.overwrite(build_wide_trips(trips, zones))


@exclusive
def refresh_all(warehouse: Warehouse) -> None:
    """Refresh all three marts from the stored silver tables."""
    source_tables = warehouse.existing(SILVER_TRIPS), warehouse.existing(SILVER_ZONES)
    warehouse.open(SILVER_TRIPS, SILVER_ZONES, *MARTS)
    trips, zones = (table.read() for table in source_tables)
    refresh_current_locations(warehouse[CURRENT_LOCATIONS], zones)
    refresh_daily_summary(warehouse[DAILY_SUMMARY], trips)
    export_wide_trips(warehouse[WIDE_TRIPS], trips, warehouse[CURRENT_LOCATIONS].rows())
