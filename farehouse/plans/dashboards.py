"""Reporting jobs. Those that need only the trip key columns read `trip_keys`, which is cheaper to derive than `trips`."""

from pyspark.sql import DataFrame, SparkSession

from farehouse.operators.scratch import materialize
from farehouse.operators.tasks import (
    MAX_PARTITION_BYTES_CONF,
    ADVISORY_PARTITION_SIZE_CONF,
    small_tasks,
)
from farehouse.plans.inputs import resolve_layers
from farehouse.reports import demand, durations, flows, revenue
from farehouse.warehouse.history import zone_history


def trips_by_month_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trip count, revenue and mean distance per month and pickup borough from the star schema."""
    return revenue.by_month_and_borough(resolve_layers(spark, data_dir).star)


def revenue_by_payment_weekend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trip count, revenue and tips per payment type, split by weekday and weekend."""
    return revenue.by_payment_and_weekend(resolve_layers(spark, data_dir).trips)


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up totals by month, quarter, year and all time, per borough and overall."""
    layers = resolve_layers(spark, data_dir)
    return revenue.rollup(layers.trips, layers.zones)


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled daily revenue series with a seven-day moving average and year-to-date totals."""
    return revenue.daily_trend(resolve_layers(spark, data_dir).trips)


def fare_components_by_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down fares into their components per month and rate code."""
    return revenue.components_by_rate(resolve_layers(spark, data_dir).trips)


def tip_rate_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute tip rates for card payments by trip distance and trip type."""
    return revenue.tips_by_distance(resolve_layers(spark, data_dir).trips)


def top_routes_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five busiest routes per pickup borough and month."""
    layers = resolve_layers(spark, data_dir)
    return revenue.top_routes(layers.trips, layers.zones)


def passenger_quality_rate_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily share of trips with a valid passenger count, and break down the rest by reason."""
    return demand.passenger_quality_by_day(resolve_layers(spark, data_dir).trips)


def trips_by_borough_as_of_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips by their zone's borough as of pickup time and by its current borough."""
    layers = resolve_layers(spark, data_dir)
    return demand.by_historical_and_current_borough(
        layers.trip_keys, zone_history(layers.silver_zones)
    )


def zone_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank pickup zones per month and compute their growth."""
    return demand.zone_growth(resolve_layers(spark, data_dir).trip_keys)


def demand_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean pickups per borough, day of week and hour."""
    layers = resolve_layers(spark, data_dir)
    return demand.weekly_pattern(layers.trip_keys, layers.zones)


def zone_demand_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days when a zone's demand spiked relative to the same weekday in the previous four weeks."""
    return demand.detect_spikes(resolve_layers(spark, data_dir).trip_keys)


def peak_trips_in_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent trips per day."""
    return demand.daily_peak_concurrency(resolve_layers(spark, data_dir).trip_keys)


def borough_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the borough origin-destination matrix, including trip counts in the reverse direction."""
    layers = resolve_layers(spark, data_dir)
    return flows.borough_matrix(layers.trip_keys, layers.zones)


def zone_daily_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare dropoffs with pickups per zone and day."""
    return flows.daily_net_flow(resolve_layers(spark, data_dir).trip_keys)


def dropoff_to_next_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the wait time from a dropoff to the next pickup in the same zone, per zone and hour."""
    with small_tasks(spark, MAX_PARTITION_BYTES_CONF), small_tasks(
        spark, ADVISORY_PARTITION_SIZE_CONF
    ):
        return materialize(
            flows.waits_after_dropoff(resolve_layers(spark, data_dir).trip_keys)
        )


def avg_duration_by_zone_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trip count and mean duration for each pair of zones in the zone lookup."""
    layers = resolve_layers(spark, data_dir)
    return durations.by_zone_pair(layers.trip_keys, layers.zones)


def duration_percentiles_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median and tail percentiles of trip duration per pickup zone."""
    return durations.percentiles_by_zone(resolve_layers(spark, data_dir).trip_keys)


def route_duration_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips whose duration is a high or low outlier for their route."""
    return durations.route_outliers(resolve_layers(spark, data_dir).trip_keys)
