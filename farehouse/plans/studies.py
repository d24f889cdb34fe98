"""Approximate aggregations, graph analytics and statistical models."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from farehouse.analytics import (
    anomalies,
    duplicates,
    fee_effect,
    network,
    predictions,
    rhythms,
    sketches,
    tariffs,
)
from farehouse.plans.inputs import resolve_layers, create_scratch_warehouse
from farehouse.warehouse import silver

# Models are trained on trips picked up before this cutoff and evaluated on the rest.
FORECAST_START = datetime(2025, 5, 1)


def approx_distinct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bronze rows and estimate distinct trips per month, to monitor the duplicate rate."""
    return sketches.estimate_distinct_trips(resolve_layers(spark, data_dir).bronze)


def approx_route_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily route sketches and merge them into monthly, yearly and all-time distinct counts."""
    table = create_scratch_warehouse(spark, sketches.ROUTE_SKETCHES)[
        sketches.ROUTE_SKETCHES
    ]
    sketches.upsert_route_sketches(
        table, silver.trip_versions(resolve_layers(spark, data_dir).bronze)
    )
    return sketches.estimate_distinct_routes(table.rows())


def approx_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of the total amount per pickup zone."""
    return sketches.estimate_fare_quantiles(resolve_layers(spark, data_dir).trips)


def approx_frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent (route, hour) combinations in the feed using bounded memory."""
    return sketches.find_frequent_routes(resolve_layers(spark, data_dir).bronze)


def stratified_trip_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible, weighted sample that covers every pickup zone and month."""
    return sketches.draw_audit_sample(resolve_layers(spark, data_dir).trip_keys)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate trips: the same ride redelivered with timestamps up to ten seconds apart."""
    return duplicates.find_near_duplicates(
        silver.trip_versions(resolve_layers(spark, data_dir).bronze)
    )


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank zones by PageRank on the trip flow graph."""
    return network.compute_zone_pagerank(resolve_layers(spark, data_dir).trip_keys)


def zone_fastest_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the zone-to-zone travel time matrix from shortest paths over observed routes."""
    return network.compute_shortest_travel_times(
        resolve_layers(spark, data_dir).trip_keys
    )


def zone_flow_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find largely self-contained service areas by community detection on trip flows alone."""
    return network.detect_service_areas(resolve_layers(spark, data_dir).trip_keys)


def fare_tariff_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the base fare, price per mile and price per minute for each month."""
    return tariffs.fit_monthly_tariffs(resolve_layers(spark, data_dir).trips)


def trip_duration_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = FORECAST_START
) -> DataFrame:
    """Predict durations of trips from `cutoff` onward using distance, zones, vendor and pickup time."""
    return predictions.predict_durations(resolve_layers(spark, data_dir).trips, cutoff)


def tip_likelihood_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = FORECAST_START
) -> DataFrame:
    """Predict the probability of a tip for card trips from `cutoff` onward."""
    return predictions.predict_tip_probabilities(
        resolve_layers(spark, data_dir).trips, cutoff
    )


def payment_type_imputation(
    spark: SparkSession, data_dir: str, cutoff: datetime = FORECAST_START
) -> DataFrame:
    """Predict the probability that a trip with a missing payment type was paid by card."""
    return predictions.predict_card_probabilities(
        silver.current_records(resolve_layers(spark, data_dir).bronze), cutoff
    )


def zone_demand_forecast(
    spark: SparkSession, data_dir: str, start: date = date(2025, 6, 1), days: int = 30
) -> DataFrame:
    """Forecast daily pickups per zone, a month ahead by default, and return them alongside the actuals."""
    return rhythms.forecast_demand(
        resolve_layers(spark, data_dir).trip_keys, start, days
    )


def zone_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group pickup zones into four clusters by their daily demand profile."""
    return rhythms.cluster_zone_profiles(resolve_layers(spark, data_dir).trip_keys)


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how anomalous each trip's fare, duration, distance and timing are relative to its peer group."""
    return anomalies.compute_anomaly_scores(resolve_layers(spark, data_dir).trips)


def congestion_fee_effect(
    spark: SparkSession, data_dir: str, start: date = date(2025, 1, 1)
) -> DataFrame:
    """Estimate the congestion fee's effect on demand and trip times in charged zones, with other zones as controls."""
    layers = resolve_layers(spark, data_dir)
    return fee_effect.estimate_fee_effect(layers.trips, layers.zones, start)
