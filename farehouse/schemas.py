"""Schemas for the source data and each warehouse layer, as ordered mappings from column name to SQL type."""

Columns = dict[str, str]


def to_ddl(columns: Columns) -> str:
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())


# Columns of a raw taxi meter record.
SOURCE: Columns = {
    "vendorid": "bigint",
    "lpep_pickup_datetime": "timestamp_ntz",
    "lpep_dropoff_datetime": "timestamp_ntz",
    "store_and_fwd_flag": "string",
    "ratecodeid": "double",
    "pulocationid": "bigint",
    "dolocationid": "bigint",
    "passenger_count": "double",
    "trip_distance": "double",
    "fare_amount": "double",
    "extra": "double",
    "mta_tax": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "ehail_fee": "double",
    "improvement_surcharge": "double",
    "total_amount": "double",
    "payment_type": "double",
    "trip_type": "double",
    "congestion_surcharge": "double",
    "cbd_congestion_fee": "double",
}

# Ingestion metadata. Ordering by ingestion_ts, source_file and file_row determines the latest version of a trip.
FILE_POSITION: Columns = {"source_file": "string", "file_row": "bigint"}
INGESTION_METADATA: Columns = {"ingestion_ts": "timestamp_ntz"} | FILE_POSITION
ARRIVAL_ORDER = tuple(INGESTION_METADATA)

DELIVERIES: Columns = SOURCE | INGESTION_METADATA
TEXT_DELIVERIES: Columns = dict.fromkeys(SOURCE, "string") | INGESTION_METADATA

# The five source columns that form a trip's natural key, mapped to their names in silver and downstream.
TRIP_KEY_RENAMES = {
    "vendorid": "vendor_id",
    "lpep_pickup_datetime": "pickup_datetime",
    "lpep_dropoff_datetime": "dropoff_datetime",
    "pulocationid": "pickup_location_id",
    "dolocationid": "dropoff_location_id",
}
TRIP_KEY_COLUMNS: Columns = {
    name: SOURCE[source] for source, name in TRIP_KEY_RENAMES.items()
}
TRIP_KEY = tuple(TRIP_KEY_COLUMNS)
# Spark sorts fastest when the leading sort column has high cardinality.
TRIP_KEY_BY_TIME = (*TRIP_KEY[1:], TRIP_KEY[0])
TRIP_VALUE_COLUMNS = tuple(name for name in SOURCE if name not in TRIP_KEY_RENAMES)

BRONZE_TRIPS: Columns = {"trip_id": "string"} | DELIVERIES

ZONE_TEXT_COLUMNS: Columns = {
    "borough": "string",
    "zone": "string",
    "service_zone": "string",
}
BRONZE_ZONES: Columns = (
    {"locationid": "bigint"} | ZONE_TEXT_COLUMNS | {"ingestion_ts": "timestamp_ntz"}
)
SILVER_ZONES: Columns = (
    {"location_id": "bigint"} | ZONE_TEXT_COLUMNS | {"ingestion_ts": "timestamp_ntz"}
)

SILVER_TRIPS: Columns = {
    "trip_id": "string",
    "vendor_id": "bigint",
    "pickup_datetime": "timestamp_ntz",
    "dropoff_datetime": "timestamp_ntz",
    "store_and_fwd_flag": "string",
    "rate_code": "string",
    "pickup_location_id": "bigint",
    "dropoff_location_id": "bigint",
    "passenger_count": "bigint",
    "passenger_count_status": "string",
    "trip_distance": "double",
    "fare_amount": "double",
    "extra": "double",
    "mta_tax": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "improvement_surcharge": "double",
    "congestion_surcharge": "double",
    "cbd_congestion_fee": "double",
    "total_amount": "double",
    "payment_type": "string",
    "trip_type": "string",
    "ingestion_ts": "timestamp_ntz",
    "ingestion_date": "date",
}

DIM_LOCATIONS: Columns = {"location_key": "string"} | SILVER_ZONES

DIM_PAYMENTS: Columns = {"payment_key": "bigint", "payment_type": "string"}

DIM_DATE: Columns = {
    "date_key": "bigint",
    "full_date": "date",
    "year": "bigint",
    "quarter": "bigint",
    "month": "bigint",
    "month_name": "string",
    "week_of_year": "bigint",
    "day_of_month": "bigint",
    "day_of_week": "bigint",
    "day_name": "string",
    "is_weekend": "boolean",
}

FACT_TRIPS: Columns = {
    "trip_key": "string",
    "pickup_date_key": "bigint",
    "dropoff_date_key": "bigint",
    "pickup_location_key": "string",
    "dropoff_location_key": "string",
    "payment_type_key": "bigint",
    "passenger_count": "bigint",
    "trip_distance": "double",
    "fare_amount": "double",
    "extra": "double",
    "mta_tax": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "improvement_surcharge": "double",
    "congestion_surcharge": "double",
    "total_amount": "double",
    "trip_duration_seconds": "bigint",
    "ingestion_ts": "timestamp_ntz",
    "ingestion_date": "date",
}
