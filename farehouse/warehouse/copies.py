"""Tracking of the duplicates that compaction removes from bronze.

If the load containing a row's latest duplicate is rolled back, an earlier duplicate becomes current again. Its values
match the retained row, so only its ingestion metadata needs to be stored.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import to_date

from farehouse.functions.keys import row_hash
from farehouse.operators.sieve import Sieve
from farehouse.operators.tables import TableSpec
from farehouse.operators.versions import latest_per_key
from farehouse.schemas import ARRIVAL_ORDER, INGESTION_METADATA, TRIP_VALUE_COLUMNS
from farehouse.warehouse.catalog import Warehouse

_VERSION_KEY = ["trip_id", "content"]

REMOVED_DUPLICATES = TableSpec(
    "bronze",
    "removed_copies",
    "Where and when the copies landed that compaction has removed from bronze",
    {"trip_id": "string", "content": "bigint"} | INGESTION_METADATA,
)


def content() -> Column:
    return row_hash(TRIP_VALUE_COLUMNS)


def record_removed_duplicates(warehouse: Warehouse, duplicates: DataFrame) -> None:
    """Record duplicates before they are removed.

    `duplicates` must match the REMOVED_DUPLICATES schema. Recording the same duplicate twice is safe.
    """
    warehouse.open(REMOVED_DUPLICATES)[REMOVED_DUPLICATES].append(duplicates)


def union_removed_duplicates(warehouse: Warehouse, bronze: DataFrame) -> DataFrame:
    """Union stored bronze rows with their duplicates that compaction has removed."""
    if not warehouse[REMOVED_DUPLICATES].is_stored():
        return bronze
    removed_metadata = warehouse.existing(REMOVED_DUPLICATES).catch_up().rows()
    candidates, _ = Sieve.of(removed_metadata.select("trip_id")).split(
        bronze, "trip_id"
    )
    trip_values = latest_per_key(
        candidates.withColumn("content", content()), _VERSION_KEY, ARRIVAL_ORDER
    ).drop(*INGESTION_METADATA)
    duplicates = trip_values.join(removed_metadata, _VERSION_KEY)
    return bronze.unionByName(
        duplicates.withColumn("ingestion_date", to_date("ingestion_ts")).drop("content")
    )
