"""Maintenance jobs for rows below the high-water marks, which incremental loads never reprocess."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_xor, coalesce, col, count, isnull, when, xxhash64

from farehouse.operators.incremental import possible_matches
from farehouse.operators.joins import bloom_left_join
from farehouse.operators.scratch import Scratch, materialize
from farehouse.operators.tables import Table
from farehouse.operators.upsert import upsert
from farehouse.operators.versions import IS_LATEST, latest_per_key, mark_latest
from farehouse.schemas import ARRIVAL_ORDER, TRIP_VALUE_COLUMNS
from farehouse.warehouse import copies, gold, silver
from farehouse.warehouse.catalog import (
    BRONZE_TRIPS,
    DIM_LOCATIONS,
    FACT_TRIPS,
    SILVER_TRIPS,
    Warehouse,
    exclusive,
)
from farehouse.warehouse.rollback import is_withdrawn

_TRIP_ENDPOINTS = ("pickup", "dropoff")


def backfill(table: Table, archive: DataFrame) -> DataFrame:
    """Upsert archived bronze rows into silver, ignoring the high-water mark.

    An archived row replaces a stored trip only if its ingestion timestamp is strictly later. Returns trip_id and
    action (inserted, updated or kept) for each trip in the archive.
    """
    with silver.trips_to_store(archive) as batch:
        trips = materialize(batch)
    candidates = possible_matches(table, trips, ["trip_id"], "pickup_month")
    action = (
        when(col("stored_ts").isNull(), "inserted")
        .when(col("ingestion_ts") > col("stored_ts"), "updated")
        .otherwise("kept")
    )
    stored_timestamps = candidates.select(
        "trip_id", col("ingestion_ts").alias("stored_ts")
    )
    with Scratch() as scratch:
        actions = materialize(
            bloom_left_join(trips, stored_timestamps, "trip_id", scratch).select(
                "trip_id", action.alias("action")
            )
        )
    upsert(table, trips, "trip_id", ["ingestion_ts"], candidates, rebalance=False)
    return actions


@exclusive
def repair_location_keys(warehouse: Warehouse, trips: DataFrame) -> DataFrame:
    """Fill the fact table's null location keys for late-arriving zones, leaving all other values unchanged.

    The fact table does not store zone ids, so they come from the silver rows in `trips`, which may have duplicates.
    Returns one row per repaired fact row, with flags for which keys were filled and the current values of both keys.
    """
    fact_table = warehouse[FACT_TRIPS]
    location_keys = (
        warehouse[DIM_LOCATIONS].read().select("location_id", "location_key").distinct()
    )
    location_id_columns = [f"{endpoint}_location_id" for endpoint in _TRIP_ENDPOINTS]
    unresolved_trips = (
        fact_table.read()
        .where("pickup_location_key IS NULL OR dropoff_location_key IS NULL")
        .join(
            trips.select(col("trip_id").alias("trip_key"), *location_id_columns),
            "trip_key",
        )
    )
    for endpoint in _TRIP_ENDPOINTS:
        unresolved_trips = unresolved_trips.join(
            location_keys.toDF(f"{endpoint}_location_id", f"{endpoint}_found"),
            f"{endpoint}_location_id",
            "left",
        ).withColumns(
            {
                f"{endpoint}_repaired": col(f"{endpoint}_location_key").isNull()
                & col(f"{endpoint}_found").isNotNull(),
                f"{endpoint}_found": coalesce(
                    f"{endpoint}_location_key", f"{endpoint}_found"
                ),
            }
        )
    repairs = materialize(
        unresolved_trips.where("pickup_repaired OR dropoff_repaired")
        .select(
            "trip_key",
            "ingestion_date",
            "pickup_repaired",
            "dropoff_repaired",
            "pickup_found",
            "dropoff_found",
        )
        .distinct()
    )
    if partitions := fact_table.partitions_of(repairs):
        filled_keys = {
            f"{endpoint}_location_key": coalesce(
                f"{endpoint}_location_key", f"{endpoint}_found"
            )
            for endpoint in _TRIP_ENDPOINTS
        }
        fact_table.rewrite(
            partitions,
            lambda stored: stored.join(
                repairs, ["trip_key", "ingestion_date"], "left"
            ).withColumns(filled_keys),
        )
    return repairs.drop("ingestion_date").withColumnsRenamed(
        {
            f"{endpoint}_found": f"{endpoint}_location_key"
            for endpoint in _TRIP_ENDPOINTS
        }
    )


@exclusive
def resync_fact(warehouse: Warehouse) -> DataFrame:
    """Rebuild the fact partitions that are out of sync with silver, e.g. after a backfill or a rollback.

    Both tables are partitioned by ingestion date, so a row count and a checksum per date detect mismatches
    without shuffling trip rows. Returns ingestion_date, rows_before and rows_after for each rebuilt partition.
    """
    warehouse.open(SILVER_TRIPS, *gold.STAR_TABLES)
    fact_table = warehouse[FACT_TRIPS]
    trips = warehouse[SILVER_TRIPS].read()

    def summarize_partitions(df: DataFrame, key: str, suffix: str) -> DataFrame:
        checksum = bit_xor(xxhash64(key, *ARRIVAL_ORDER))
        return df.groupBy("ingestion_date").agg(
            count("*").alias(f"rows_{suffix}"), checksum.alias(f"sum_{suffix}")
        )

    mismatches = materialize(
        summarize_partitions(fact_table.read(), "trip_key", "before")
        .join(summarize_partitions(trips, "trip_id", "after"), "ingestion_date", "full")
        .fillna(0)
        .where("rows_before != rows_after OR sum_before != sum_after")
        .select("ingestion_date", "rows_before", "rows_after")
    )
    if partitions := fact_table.partitions_of(mismatches):
        affected_trips = trips.where(fact_table.within(partitions))
        gold.extend_dimensions(warehouse, affected_trips)
        fact_table.rewrite(
            partitions,
            lambda _: gold.resolve_dimension_keys(warehouse, affected_trips),
            rebalance=False,
        )
    return mismatches


@exclusive
def merge_small_files(warehouse: Warehouse, most_writes: int = 20) -> None:
    """Compact the silver and star schema partitions that consist of more than `most_writes` separate writes."""
    for spec in (SILVER_TRIPS, *gold.STAR_TABLES):
        warehouse.existing(spec).consolidate(most_writes)


@exclusive
def compact_bronze(warehouse: Warehouse) -> None:
    """Deduplicate bronze on all source columns, keeping the latest row. Silver is not affected.

    A first pass over hashes finds candidate duplicates, and only those are shuffled. Their values are then
    compared, so a hash collision adds work but never drops a row. Only files with rows to remove are rewritten,
    and nearly all retained rows are written by the task that reads them.
    A duplicate in a withdrawn load never replaces a row in an active load. The ingestion metadata of each duplicate
    is recorded before removal so that a later rollback can restore it.
    """
    table = warehouse.open(BRONZE_TRIPS)[BRONZE_TRIPS]
    dedup_columns = ["trip_id", *TRIP_VALUE_COLUMNS, "withdrawn"]
    bronze_rows = table.read().withColumn("withdrawn", is_withdrawn(warehouse))

    def count_by_segment(df: DataFrame) -> DataFrame:
        return df.groupBy(table.segment_values().alias("segment")).count()

    def select_duplicate_metadata(df: DataFrame) -> DataFrame:
        return df.withColumn("content", copies.content()).select(
            *copies.REMOVED_DUPLICATES.columns
        )

    with Scratch() as scratch:
        bronze_rows = mark_latest(bronze_rows, dedup_columns, ARRIVAL_ORDER, scratch)
        candidates, latest = bronze_rows.where(
            f"{IS_LATEST} IS NOT TRUE"
        ), bronze_rows.where(IS_LATEST)
        retained = scratch.keep(
            latest_per_key(
                bronze_rows.where(isnull(IS_LATEST)), dedup_columns, ARRIVAL_ORDER
            )
        )
        if affected_segments := {
            tuple(row.segment)
            for row in count_by_segment(candidates)
            .subtract(count_by_segment(retained))
            .collect()
        }:
            candidates, latest, retained = (
                df.where(table.in_segments(affected_segments))
                for df in (candidates, latest, retained)
            )
            copies.record_removed_duplicates(
                warehouse,
                select_duplicate_metadata(candidates).subtract(
                    select_duplicate_metadata(retained)
                ),
            )
            table.replace(
                affected_segments,
                latest.unionByName(table.rebalanced(retained)),
                rebalance=False,
            )
