"""Data quality checks and audits. Checks on stored tables first build a warehouse if given an input directory."""

from pyspark.sql import DataFrame, SparkSession

from farehouse.operators.scratch import materialize
from farehouse.operators.tasks import (
    MAX_PARTITION_BYTES_CONF,
    ADVISORY_PARTITION_SIZE_CONF,
    small_tasks,
)
from farehouse.plans.inputs import (
    Inputs,
    resolve_layers,
    loaded_star,
    create_scratch_warehouse,
    get_or_build_stored_layers,
)
from farehouse.quality import checks, corrections, deliveries, profiles, zone_lists
from farehouse.sources.zone_files import parse_zone_lines, to_bronze_zones
from farehouse.warehouse import bronze, run
from farehouse.warehouse.catalog import BRONZE_TRIPS, SILVER_TRIPS, Warehouse


def _build_bronze_warehouse(spark: SparkSession, inputs: Inputs) -> Warehouse:
    warehouse = create_scratch_warehouse(spark, BRONZE_TRIPS)
    bronze.append_trips(warehouse[BRONZE_TRIPS], inputs.deliveries)
    return warehouse


def bronze_trip_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check stored bronze trips for invalid codes, missing locations, non-positive passenger counts and bad timestamps."""
    return checks.check_bronze_trips(
        get_or_build_stored_layers(spark, data_dir, _build_bronze_warehouse).bronze
    )


def bronze_zone_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check bronze zones for missing IDs and untrimmed text."""
    return checks.check_bronze_zones(resolve_layers(spark, data_dir).bronze_zones)


def faulty_trip_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full source rows that fail quality checks, with their violations, to send back to the vendor."""
    return checks.find_faulty_rows(resolve_layers(spark, data_dir).deliveries)


def gold_integrity_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the stored star schema for key uniqueness, fact completeness against silver and referential integrity."""
    layers = get_or_build_stored_layers(spark, data_dir, loaded_star)
    return checks.check_star_integrity(layers.star, layers.trips)


def _build_warehouse_with_late_archive(
    spark: SparkSession, inputs: Inputs
) -> Warehouse:
    """Build bronze and silver in two incremental runs, with the older archive arriving late in the second."""
    warehouse = create_scratch_warehouse(spark, BRONZE_TRIPS, SILVER_TRIPS)
    for batch in (inputs.deliveries, inputs.archive):
        bronze.append_trips(warehouse[BRONZE_TRIPS], batch)
        run.refresh_silver(warehouse)
    return warehouse


def high_water_mark_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips that the silver merge skipped because their load arrived in bronze after a newer one."""
    layers = get_or_build_stored_layers(
        spark, data_dir, _build_warehouse_with_late_archive
    )
    with small_tasks(spark, MAX_PARTITION_BYTES_CONF), small_tasks(
        spark, ADVISORY_PARTITION_SIZE_CONF
    ):
        return materialize(deliveries.find_unmerged_trips(layers.bronze, layers.trips))


def text_parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, parseable and unparseable values per text file and column."""
    return profiles.count_parse_failures(Inputs(spark, data_dir).text_deliveries)


def load_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every load against all trip quality rules in a single scan."""
    return profiles.score_load_quality(resolve_layers(spark, data_dir).deliveries)


def load_quality_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each load's violation rates with all earlier loads and flag statistically significant increases."""
    return profiles.detect_fault_rate_spikes(resolve_layers(spark, data_dir).deliveries)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each numeric column: missing and invalid values, signs, distinct values and range."""
    return profiles.profile_numeric_columns(resolve_layers(spark, data_dir).deliveries)


def code_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the distribution drift of each code column from one ingestion month to the next."""
    return profiles.compute_code_drift(resolve_layers(spark, data_dir).bronze)


def fare_total_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize fare totals that differ from the sum of their components, per vendor and month."""
    return profiles.summarize_total_mismatches(resolve_layers(spark, data_dir).bronze)


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts by classifying every source row as rejected, refund, current or superseded."""
    return deliveries.reconcile_row_counts(resolve_layers(spark, data_dir).deliveries)


def delivery_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect missing or duplicated rows in each source file from gaps and duplicates in its row numbers."""
    return deliveries.check_completeness(resolve_layers(spark, data_dir).deliveries)


def file_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find deliveries that share trips with earlier ones, such as reloaded or renamed files."""
    return deliveries.find_overlaps(resolve_layers(spark, data_dir).bronze)


def file_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map deliveries with duplicate trips to those that first contained them. Scales only with the duplicate count."""
    return deliveries.find_duplicate_origins(resolve_layers(spark, data_dir).bronze)


def ingestion_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the completeness of each trip month after each subsequent ingestion month."""
    return deliveries.compute_arrival_lag(resolve_layers(spark, data_dir).bronze)


def unknown_zone_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find zone IDs that are missing from the zone lookup or were used before being added to it."""
    layers = resolve_layers(spark, data_dir)
    return deliveries.find_unknown_zones(layers.bronze, layers.bronze_zones)


def zone_list_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the zones that pending CSV zone lists would add, move or rename, with affected trip counts."""
    inputs = Inputs(spark, data_dir)
    pending_zones = to_bronze_zones(parse_zone_lines(inputs.zone_lines, "line_text"))
    return zone_lists.preview_changes(pending_zones, inputs.zones, inputs.trip_keys)


def trip_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips whose latest load contains conflicting rows."""
    return corrections.key_conflicts(resolve_layers(spark, data_dir).bronze)


def refund_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what the silver refund filter drops and retains."""
    return corrections.refund_rule_audit(resolve_layers(spark, data_dir).bronze)


def silver_cleaning_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report source values that silver cleaning converts to null or Unknown, per vendor and column."""
    return corrections.cleaning_losses(resolve_layers(spark, data_dir).bronze)


def reversed_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips still counted as revenue even though a reversal was received."""
    layers = resolve_layers(spark, data_dir)
    return corrections.reversed_charges(layers.bronze, layers.trips)
