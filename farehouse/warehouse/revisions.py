"""Backfills and rollbacks propagated through every layer. Each job is safe to rerun after an interruption.

These jobs can advance silver's high-water mark, so each one first merges any pending bronze rows.
"""

from datetime import datetime

from pyspark.sql import DataFrame

from farehouse.operators.incremental import filter_by_ingestion_time
from farehouse.warehouse import (
    bronze,
    copies,
    maintenance,
    marts,
    rollback,
    run,
    silver,
)
from farehouse.warehouse.catalog import (
    BRONZE_TRIPS,
    DELIVERY_TABLES,
    SILVER_TRIPS,
    Warehouse,
    exclusive,
)


@exclusive
def add_archive(
    warehouse: Warehouse, batch_id: str, deliveries: DataFrame
) -> DataFrame:
    """Backfill records that may predate the high-water marks, and return the rebuilt fact partitions."""
    warehouse.open(*DELIVERY_TABLES, SILVER_TRIPS)
    run.refresh_silver(warehouse)
    archive = rollback.exclude_withdrawn(
        warehouse, bronze.store_deliveries(warehouse, deliveries, batch_id)
    )
    maintenance.backfill(warehouse[SILVER_TRIPS], archive)
    return _propagate_to_gold(warehouse, archive)


@exclusive
def withdraw(warehouse: Warehouse, since: datetime, before: datetime) -> DataFrame:
    """Roll back the loads ingested in the interval [`since`, `before`) from silver and gold.

    Returns the rebuilt fact partitions.
    """
    warehouse.open(BRONZE_TRIPS, SILVER_TRIPS)
    run.refresh_silver(warehouse)
    bronze_rows = warehouse[BRONZE_TRIPS].read()
    rollback.withdraw_loads(warehouse, bronze_rows, since, before)
    withdrawn_rows = filter_by_ingestion_time(
        copies.union_removed_duplicates(
            warehouse, filter_by_ingestion_time(bronze_rows, since)
        ),
        since,
        before,
    )
    return _propagate_to_gold(warehouse, withdrawn_rows)


def _propagate_to_gold(warehouse: Warehouse, revised_bronze: DataFrame) -> DataFrame:
    marts.revise_daily_summary(warehouse, silver.trip_versions(revised_bronze))
    return maintenance.resync_fact(warehouse)
