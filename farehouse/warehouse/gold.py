"""Gold layer: a star schema with a trip fact table and date, location and payment dimensions."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    dayofmonth,
    dayofweek,
    explode,
    month,
    quarter,
    to_date,
    year,
)

from farehouse import schemas
from farehouse.functions import times
from farehouse.functions.fingerprint import farm_fingerprint
from farehouse.functions.keys import date_key, location_key
from farehouse.functions.measures import duration_seconds
from farehouse.operators.incremental import (
    filter_after_watermark,
    filter_from_watermark,
    possible_matches,
)
from farehouse.operators.parallel import run_in_parallel
from farehouse.operators.tables import Table
from farehouse.operators.upsert import Change, upsert
from farehouse.warehouse.catalog import (
    DIM_DATE,
    DIM_LOCATIONS,
    DIM_PAYMENTS,
    FACT_TRIPS,
    SILVER_TRIPS,
    Warehouse,
    exclusive,
)

STAR_TABLES = (FACT_TRIPS, DIM_DATE, DIM_LOCATIONS, DIM_PAYMENTS)


class Star(NamedTuple):
    fact: DataFrame
    dates: DataFrame
    locations: DataFrame
    payments: DataFrame


def read_star(warehouse: Warehouse) -> Star:
    return Star(*(warehouse[spec].rows() for spec in STAR_TABLES))


def build_location_rows(zones: DataFrame) -> DataFrame:
    return zones.withColumn("location_key", location_key(col("location_id"))).select(
        *schemas.DIM_LOCATIONS
    )


def build_payment_rows(trips: DataFrame) -> DataFrame:
    payment_types = trips.select("payment_type").distinct()
    return payment_types.select(
        farm_fingerprint(col("payment_type")).alias("payment_key"), "payment_type"
    )


def build_date_rows(trips: DataFrame) -> DataFrame:
    """Build a date dimension row for each distinct pickup or dropoff date, in a single scan."""
    trip_dates = array(to_date("pickup_datetime"), to_date("dropoff_datetime"))
    full_date = col("full_date")
    date_columns = {
        "date_key": date_key(full_date),
        "full_date": full_date,
        "year": year(full_date),
        "quarter": quarter(full_date),
        "month": month(full_date),
        "month_name": times.month_name(full_date),
        "week_of_year": times.sunday_week(full_date),
        "day_of_month": dayofmonth(full_date),
        "day_of_week": dayofweek(full_date),
        "day_name": times.day_name(full_date),
        "is_weekend": times.is_weekend(full_date),
    }
    dates = trips.select(explode(trip_dates).alias("full_date")).dropna().distinct()
    return dates.select(
        *(
            date_columns[name].cast(dtype).alias(name)
            for name, dtype in schemas.DIM_DATE.items()
        )
    )


def _with_surrogate_key(
    trips: DataFrame, key_lookup: DataFrame, natural_key: Column, key_name: str
) -> DataFrame:
    """Add a surrogate key from a (natural key, surrogate key) lookup table. Unmatched rows get null."""
    return trips.join(
        key_lookup.toDF("_natural", key_name), natural_key == col("_natural"), "left"
    ).drop("_natural")


def _with_date_key(
    trips: DataFrame, dates: DataFrame | None, date_col: Column, key_name: str
) -> DataFrame:
    if dates is None:
        return trips.withColumn(key_name, date_key(date_col))
    return _with_surrogate_key(
        trips,
        broadcast(dates.groupBy("full_date").agg(F.max("date_key"))),
        date_col,
        key_name,
    )


def build_fact_rows(
    trips: DataFrame, dates: DataFrame | None, locations: DataFrame, payments: DataFrame
) -> DataFrame:
    """Build fact rows from silver trips.

    Each dimension is deduplicated on its natural key. This prevents join fan-out when a zone appears in several loads
    and lets Spark eliminate joins whose keys a query does not use. Dates (bounded by the calendar) and payments
    (five types) are always broadcast. Zones are broadcast only if Spark estimates that they are small enough.
    Pass `dates=None` to skip the lookup when the date dimension is derived from the same trips and so has every date.
    """
    payment_keys = broadcast(payments.groupBy("payment_type").agg(F.max("payment_key")))
    zone_keys = locations.groupBy("location_id").agg(F.max("location_key"))
    for endpoint in ("pickup", "dropoff"):
        trips = _with_date_key(
            trips, dates, to_date(f"{endpoint}_datetime"), f"{endpoint}_date_key"
        )
        trips = _with_surrogate_key(
            trips, zone_keys, col(f"{endpoint}_location_id"), f"{endpoint}_location_key"
        )
    trips = _with_surrogate_key(
        trips, payment_keys, col("payment_type"), "payment_type_key"
    )
    derived_columns = {
        "trip_key": col("trip_id"),
        "trip_duration_seconds": duration_seconds(),
    }
    return trips.withColumns(derived_columns).select(*FACT_TRIPS.stored_columns)


def load_locations(table: Table, zones: DataFrame) -> None:
    """Append the silver zone rows ingested after the dimension's high-water mark."""
    with table.writing():
        table.append(build_location_rows(filter_after_watermark(zones, table)))


def load_payments(table: Table, trips: DataFrame) -> None:
    """Append the payment types in `trips` that are missing from the dimension."""
    with table.writing():
        table.append(
            build_payment_rows(trips).join(table.read(), "payment_type", "left_anti")
        )


def load_dates(table: Table, trips: DataFrame) -> None:
    """Append the dates in `trips` that are missing from the dimension."""
    with table.writing():
        table.append(
            build_date_rows(trips).join(table.read(), "full_date", "left_anti")
        )


@exclusive
def extend_dimensions(warehouse: Warehouse, trips: DataFrame) -> None:
    run_in_parallel(
        warehouse.spark,
        partial(load_dates, warehouse[DIM_DATE], trips),
        partial(load_payments, warehouse[DIM_PAYMENTS], trips),
    )


def resolve_dimension_keys(warehouse: Warehouse, trips: DataFrame) -> DataFrame:
    """Build fact rows from silver trips, looking up surrogate keys in the stored dimensions."""
    star = read_star(warehouse)
    return build_fact_rows(trips, star.dates, star.locations, star.payments)


@exclusive
def upsert_trips(
    warehouse: Warehouse, trips: DataFrame, rebalance: bool = True
) -> list[Change]:
    """Add missing dates and payment types to the dimensions, then upsert silver trips into the fact table.

    `trips` must have one row per trip and may include rows older than the high-water mark.
    """
    fact_table = warehouse[FACT_TRIPS]
    keyed_trips = trips.withColumnRenamed("trip_id", "trip_key")
    _, candidates = run_in_parallel(
        warehouse.spark,
        partial(extend_dimensions, warehouse, trips),
        partial(
            possible_matches, fact_table, keyed_trips, ["trip_key"], "pickup_month"
        ),
    )
    return upsert(
        fact_table,
        resolve_dimension_keys(warehouse, trips),
        "trip_key",
        schemas.ARRIVAL_ORDER,
        candidates,
        rebalance,
    )


@exclusive
def merge_trips(warehouse: Warehouse) -> list[Change]:
    """Merge the stored silver rows ingested at or after the fact table's high-water mark.

    Silver has the same partitioning as the fact table and one row per trip, so only keys are shuffled, not full rows.
    """
    trips = filter_from_watermark(warehouse[SILVER_TRIPS].read(), warehouse[FACT_TRIPS])
    return upsert_trips(warehouse, trips, rebalance=False)
