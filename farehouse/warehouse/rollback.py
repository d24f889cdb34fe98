"""Rollback of bad loads from silver. Their rows stay in bronze and are filtered out by a table of withdrawn periods."""

from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from farehouse.functions.times import timestamp_ntz_literal, month_start
from farehouse.operators.incremental import (
    collect_distinct_literals,
    filter_by_ingestion_time,
)
from farehouse.operators.joins import join_null_safe
from farehouse.operators.scratch import materialize
from farehouse.operators.sieve import Sieve
from farehouse.operators.tables import TableSpec
from farehouse.operators.versions import latest_per_key
from farehouse.schemas import ARRIVAL_ORDER, TRIP_KEY, TRIP_KEY_RENAMES
from farehouse.warehouse import silver
from farehouse.warehouse.catalog import SILVER_TRIPS, Warehouse, exclusive
from farehouse.warehouse.copies import union_removed_duplicates

WITHDRAWALS = TableSpec(
    "silver",
    "withdrawals",
    "Periods of load time whose rows stay out of silver",
    {"since": "timestamp_ntz", "before": "timestamp_ntz"},
)


def _in_period(since: datetime, before: datetime) -> Column:
    return (col("ingestion_ts") >= timestamp_ntz_literal(since)) & (
        col("ingestion_ts") < timestamp_ntz_literal(before)
    )


def is_withdrawn(warehouse: Warehouse) -> Column:
    """Check whether a row's ingestion timestamp falls in a withdrawn period. Each rollback records one period."""
    periods = (
        warehouse.existing(WITHDRAWALS).catch_up().rows().collect()
        if warehouse[WITHDRAWALS].is_stored()
        else []
    )
    return reduce(
        or_, (_in_period(since, before) for since, before in periods), lit(False)
    )


def exclude_withdrawn(warehouse: Warehouse, bronze: DataFrame) -> DataFrame:
    return bronze.where(~is_withdrawn(warehouse))


def _record_withdrawal(warehouse: Warehouse, since: datetime, before: datetime) -> None:
    table = warehouse[WITHDRAWALS]
    period = (
        warehouse.spark.range(1, numPartitions=1)
        .select(timestamp_ntz_literal(since), timestamp_ntz_literal(before))
        .toDF("since", "before")
    )
    table.append(period.join(table.read(), ["since", "before"], "left_anti"))


@exclusive
def withdraw_loads(
    warehouse: Warehouse, bronze: DataFrame, since: datetime, before: datetime
) -> DataFrame:
    """Roll back the loads ingested in the interval [`since`, `before`), leaving silver as if they had never run.

    Each trip stored by those loads is restored to its latest remaining version in `bronze`, including versions removed
    by compaction, or deleted if there is none. Returns one row per affected trip. Use `revisions.withdraw` to also
    propagate the rollback to gold.
    """
    table = warehouse.open(SILVER_TRIPS, WITHDRAWALS)[SILVER_TRIPS]
    _record_withdrawal(warehouse, since, before)
    withdrawn_trips = materialize(
        filter_by_ingestion_time(table.read(), since, before).select(
            "trip_id",
            *TRIP_KEY,
            "pickup_month",
            "ingestion_date",
            col("ingestion_ts").alias("withdrawn_ts")
        )
    )
    affected_months = collect_distinct_literals(withdrawn_trips, "pickup_month")
    bronze_in_months = bronze.where(
        month_start("lpep_pickup_datetime").isin(affected_months)
    )
    trip_keys = withdrawn_trips.select(*TRIP_KEY).toDF(*TRIP_KEY_RENAMES)
    candidates, _ = Sieve.of(trip_keys).split(bronze_in_months, *trip_keys.columns)
    active_rows = exclude_withdrawn(
        warehouse, union_removed_duplicates(warehouse, candidates)
    )
    versions = silver.trip_versions(
        join_null_safe(active_rows, trip_keys, trip_keys.columns, "left_semi")
    )
    restored_trips = materialize(latest_per_key(versions, ["trip_id"], ARRIVAL_ORDER))
    if affected_months:
        is_outside_period = ~_in_period(since, before)
        table.rewrite(
            table.partitions_of(withdrawn_trips),
            lambda stored: stored.where(is_outside_period).unionByName(restored_trips),
        )
    restored_values = restored_trips.select(
        "trip_id", col("ingestion_ts").alias("restored_ts"), "total_amount"
    )
    action = when(col("restored_ts").isNull(), "deleted").otherwise("restored")
    return withdrawn_trips.join(restored_values, "trip_id", "left").select(
        *TRIP_KEY, action.alias("action"), "withdrawn_ts", "restored_ts", "total_amount"
    )
