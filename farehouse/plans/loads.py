"""Load jobs for the bronze, silver and gold layers, per table and end to end."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, lit

from farehouse.operators.incremental import (
    filter_from_watermark,
    filter_by_ingestion_time,
)
from farehouse.operators.scratch import materialize, materialized, scratch_folder
from farehouse.operators.upsert import Change, count_partition_moves
from farehouse.plans.inputs import (
    DEFAULT_SPLIT_AT,
    Inputs,
    create_scratch_warehouse,
    iter_run_snapshots,
)
from farehouse.quality.checksums import compute_table_checksums
from farehouse.sources.zone_files import parse_zone_lines, to_bronze_zones
from farehouse.warehouse import bronze, gold, run, silver
from farehouse.warehouse.catalog import (
    BRONZE_TRIPS,
    BRONZE_ZONES,
    DIM_DATE,
    DIM_LOCATIONS,
    DIM_PAYMENTS,
    FACT_TRIPS,
    REJECTED_TRIPS,
    SILVER_TRIPS,
    SILVER_ZONES,
    Warehouse,
)


def warehouse_init(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the layers and tables, load zones, then recreate the warehouse, leaving eight empty tables."""
    warehouse = create_scratch_warehouse(spark)
    bronze.append_zones(warehouse[BRONZE_ZONES], Inputs(spark, data_dir).bronze_zones)
    return warehouse.create(replace=True).describe()


def _load_bronze_feeds(
    spark: SparkSession, data_dir: str, *feed_names: str
) -> DataFrame:
    table = create_scratch_warehouse(spark, BRONZE_TRIPS)[BRONZE_TRIPS]
    bronze.load_trip_files(
        [Inputs(spark, data_dir).path(name) for name in feed_names], table
    )
    return table.rows()


def bronze_trips_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the trip files into the bronze table."""
    return _load_bronze_feeds(spark, data_dir, "trip_records")


def bronze_text_trips_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the all-string trip files into bronze; unparseable values become null."""
    return _load_bronze_feeds(spark, data_dir, "trip_records_text")


def bronze_mixed_layout_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load trip files with the current and legacy schemas into bronze in one job."""
    return _load_bronze_feeds(spark, data_dir, "trip_records", "trip_records_legacy")


def bronze_zones_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the well-formed lines of the CSV zone lists into bronze, with the current time as the ingestion timestamp."""
    table = create_scratch_warehouse(spark, BRONZE_ZONES)[BRONZE_ZONES]
    bronze.append_zones(
        table,
        to_bronze_zones(
            parse_zone_lines(Inputs(spark, data_dir).zone_lines, "line_text")
        ),
    )
    return table.rows().drop("ingestion_ts")


def bronze_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the rows that fail bronze validation and return them with their rejection reasons."""
    table = create_scratch_warehouse(spark, REJECTED_TRIPS)[REJECTED_TRIPS]
    bronze.append_rejects(table, Inputs(spark, data_dir).deliveries)
    return table.read().select(
        "source_file",
        "file_row",
        "ingestion_ts",
        "reason",
        "vendorid",
        "lpep_pickup_datetime",
        "lpep_dropoff_datetime",
    )


def silver_trips_merge(
    spark: SparkSession, data_dir: str, split_at: datetime = DEFAULT_SPLIT_AT
) -> DataFrame:
    """Merge bronze into the silver trip table in two incremental runs."""
    table = create_scratch_warehouse(spark, SILVER_TRIPS)[SILVER_TRIPS]
    for snapshot in iter_run_snapshots(Inputs(spark, data_dir).bronze, split_at):
        silver.merge_trips(table, snapshot)
    return table.rows()


def silver_zones_load(
    spark: SparkSession, data_dir: str, split_at: datetime = DEFAULT_SPLIT_AT
) -> DataFrame:
    """Append zone loads to silver in two runs, then rerun with no new data."""
    table = create_scratch_warehouse(spark, SILVER_ZONES)[SILVER_ZONES]
    zones = Inputs(spark, data_dir).bronze_zones
    for snapshot in (*iter_run_snapshots(zones, split_at), zones):
        silver.load_zones(table, snapshot)
    return table.rows()


def gold_dim_locations_load(
    spark: SparkSession, data_dir: str, split_at: datetime = DEFAULT_SPLIT_AT
) -> DataFrame:
    """Append silver zones to the location dimension in two runs, then rerun with no new data."""
    table = create_scratch_warehouse(spark, DIM_LOCATIONS)[DIM_LOCATIONS]
    zones = Inputs(spark, data_dir).silver_zones
    for snapshot in (*iter_run_snapshots(zones, split_at), zones):
        gold.load_locations(table, snapshot)
    return table.rows()


def gold_dim_payments_load(
    spark: SparkSession, data_dir: str, split_at: datetime = DEFAULT_SPLIT_AT
) -> DataFrame:
    """Load silver's labels into the payment dimension in two runs."""
    table = create_scratch_warehouse(spark, DIM_PAYMENTS)[DIM_PAYMENTS]
    for snapshot in iter_run_snapshots(Inputs(spark, data_dir).bronze, split_at):
        gold.load_payments(table, silver.current_trips(snapshot))
    return table.rows()


def gold_dim_date_load(
    spark: SparkSession, data_dir: str, split_at: datetime = DEFAULT_SPLIT_AT
) -> DataFrame:
    """Load silver's pickup and dropoff dates into the date dimension in two runs."""
    table = create_scratch_warehouse(spark, DIM_DATE)[DIM_DATE]
    for snapshot in iter_run_snapshots(
        silver.trip_versions(Inputs(spark, data_dir).bronze), split_at
    ):
        gold.load_dates(table, snapshot)
    return table.rows()


def _init_star_with_zones(spark: SparkSession, inputs: Inputs) -> Warehouse:
    warehouse = create_scratch_warehouse(spark, *gold.STAR_TABLES)
    gold.load_locations(warehouse[DIM_LOCATIONS], inputs.silver_zones)
    return warehouse


def _merge_into_fact(warehouse: Warehouse, bronze_df: DataFrame) -> list[Change]:
    """Upsert the latest record of each trip ingested at or after the fact table's watermark."""
    with silver.trips_to_store(
        filter_from_watermark(bronze_df, warehouse[FACT_TRIPS])
    ) as batch, materialized(batch) as trips:
        return gold.upsert_trips(warehouse, trips, rebalance=False)


def _load_star_in_two_runs(
    spark: SparkSession, data_dir: str, split_at: datetime
) -> Warehouse:
    inputs = Inputs(spark, data_dir)
    warehouse = _init_star_with_zones(spark, inputs)
    for snapshot in iter_run_snapshots(inputs.bronze, split_at):
        _merge_into_fact(warehouse, snapshot)
    return warehouse


def gold_fact_trips_merge(
    spark: SparkSession, data_dir: str, split_at: datetime = DEFAULT_SPLIT_AT
) -> DataFrame:
    """Load the dimensions and merge each trip's latest record into the fact table in two incremental runs."""
    return _load_star_in_two_runs(spark, data_dir, split_at)[FACT_TRIPS].rows()


def gold_table_checksums(
    spark: SparkSession, data_dir: str, split_at: datetime = DEFAULT_SPLIT_AT
) -> DataFrame:
    """Compute row counts and checksums of the stored star schema tables, to verify a copy in another engine."""
    stored = Warehouse(spark, data_dir)
    warehouse = (
        stored if stored.exists() else _load_star_in_two_runs(spark, data_dir, split_at)
    )
    checksums = (
        compute_table_checksums(spec.name, warehouse.existing(spec).rows())
        for spec in gold.STAR_TABLES
    )
    return reduce(DataFrame.unionByName, checksums)


def fact_partition_moves(
    spark: SparkSession, data_dir: str, split_at: datetime = DEFAULT_SPLIT_AT
) -> DataFrame:
    """Count the trips moved out, moved in and inserted by the second merge, per fact table partition."""
    inputs = Inputs(spark, data_dir)
    warehouse = _init_star_with_zones(spark, inputs)
    fact = warehouse[FACT_TRIPS]
    first_snapshot, second_snapshot = iter_run_snapshots(inputs.bronze, split_at)
    _merge_into_fact(warehouse, first_snapshot)
    counts_before = materialize(
        fact.read().groupBy("ingestion_date").agg(count("*").alias("rows_before"))
    )
    moves = count_partition_moves(fact, _merge_into_fact(warehouse, second_snapshot))
    counts_after = (
        fact.read().groupBy("ingestion_date").agg(count("*").alias("rows_after"))
    )
    counts = (
        counts_before.join(counts_after, "ingestion_date", "full")
        .join(moves, "ingestion_date", "left")
        .fillna(0)
    )
    return counts.withColumn(
        "inserted", expr("rows_after - rows_before + moved_out - moved_in")
    )


def warehouse_run(
    spark: SparkSession, data_dir: str, split_at: datetime = DEFAULT_SPLIT_AT
) -> DataFrame:
    """Run the full pipeline on loads before `split_at`, on the rest, then with no input; return table stats per run."""
    inputs = Inputs(spark, data_dir)
    location = scratch_folder(spark, "warehouse")
    files = {
        "trip_files": inputs.path("trip_records"),
        "zone_files": inputs.path("zone_lookup"),
    }
    run_stats = []
    for run_no, run_kwargs in enumerate(
        [files | {"before": split_at}, files | {"since": split_at}, {}], start=1
    ):
        warehouse = run.run_files(spark, location, f"run-{run_no}", **run_kwargs)
        run_stats.append(
            materialize(
                run.get_status(warehouse).select(
                    lit(run_no).cast("bigint").alias("run_no"), "*"
                )
            )
        )
    return reduce(DataFrame.unionByName, run_stats)
