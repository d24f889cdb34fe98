"""Tests for jobs with no exact SQL equivalent, checked against brute force, error bounds or holdout accuracy."""

import math
import random
from collections import Counter
from datetime import date, datetime, timedelta
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from farehouse.analytics import (
    anomalies,
    duplicates,
    fee_effect,
    predictions,
    rhythms,
    sketches,
    tariffs,
)
from farehouse.functions.times import SECOND
from farehouse.operators import timeline
from farehouse.plans import studies
from farehouse.warehouse import silver
from tests import brute_force
from tests.compare import query_layers, collect_sorted_tuples, values
from tests.rows import (
    NAN,
    NOON,
    make_trip_record,
    silver_trips,
    make_zone_record,
    create_zones_df,
)

ROUTES_SQL_TEMPLATE = """
    SELECT pickup_location_id, dropoff_location_id, {measure}
    FROM trips WHERE pickup_location_id <> dropoff_location_id AND {condition} GROUP BY ALL HAVING count(*) >= {least}
"""
ROUTE_COUNTS_SQL = ROUTES_SQL_TEMPLATE.format(
    measure="count(*)", condition="true", least=1
)
ROUTE_DURATIONS_SQL = ROUTES_SQL_TEMPLATE.format(
    measure="quantile_disc(seconds, 0.5)", condition="seconds >= 60", least=3
)
LEARNED = "pickup_datetime < '2025-05-01'"
HELD_OUT = "pickup_datetime >= '2025-05-01'"


@pytest.fixture(scope="module")
def larger_dir(data_root):
    """Return the path to a dataset with enough trips to train a model."""
    return data_root / "sf0.01"


@pytest.fixture(scope="module")
def result_of(spark, awkward_dir, larger_dir, pool):
    """Submit the iterative jobs to the pool and return a function that waits for a job's result."""
    input_dirs = {
        studies.zone_flow_rank: awkward_dir,
        studies.zone_flow_communities: awkward_dir,
        studies.zone_fastest_times: larger_dir,
        studies.trip_duration_model: larger_dir,
        studies.tip_likelihood_model: larger_dir,
        studies.payment_type_imputation: larger_dir,
        studies.zone_profile_clusters: awkward_dir,
        studies.trip_anomaly_scores: awkward_dir,
    }
    futures = {
        job: pool.submit(job, spark, input_dir) for job, input_dir in input_dirs.items()
    }
    return lambda job: futures[job].result()


def is_close_count(estimate: int, exact_count: int) -> bool:
    return abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_approx_distinct_trips_is_within_tolerance(spark, awkward_dir):
    counts_sql = "SELECT pickup_month, count(*), count(DISTINCT trip_id) FROM records GROUP BY ROLLUP (1)"
    exact_counts = query_layers(awkward_dir, f"{counts_sql} ORDER BY 1 NULLS FIRST")
    for actual, expected in zip(
        collect_sorted_tuples(studies.approx_distinct_trips(spark, awkward_dir)),
        exact_counts,
        strict=True,
    ):
        assert actual[:2] == expected[:2] and is_close_count(actual[2], expected[2])


def test_approx_route_coverage_is_within_tolerance(spark, awkward_dir):
    counts_sql = """
        SELECT span, if(span = 'all', NULL, date_trunc(replace(span, 'all', 'day'), pickup_date))::DATE,
            count(DISTINCT (pickup_location_id, dropoff_location_id))
        FROM eligible, unnest(['all', 'day', 'month', 'year']) AS spans(span)
        WHERE pickup_location_id + dropoff_location_id IS NOT NULL
        GROUP BY ALL ORDER BY ALL
    """
    estimates = collect_sorted_tuples(studies.approx_route_coverage(spark, awkward_dir))
    for actual, expected in zip(
        estimates, query_layers(awkward_dir, counts_sql), strict=True
    ):
        assert actual[:2] == expected[:2] and is_close_count(actual[2], expected[2])


def test_route_sketches_handle_late_and_duplicate_trips(spark, warehouse):
    table = warehouse.create(sketches.ROUTE_SKETCHES)[sketches.ROUTE_SKETCHES]
    for dropoff_ids in ((2, 3), (3, 4, None)):
        sketches.upsert_route_sketches(
            table,
            silver_trips(
                spark,
                *(make_trip_record(dolocationid=zone_id) for zone_id in dropoff_ids),
            ),
        )
    assert (
        values(sketches.estimate_distinct_routes(table.rows()), "routes_estimate")
        == [3] * 4
    )


def test_fare_quantile_rank_error_is_within_one_percent(spark, awkward_dir):
    totals_sql = "SELECT pickup_location_id, list_sort(list(earned)) FROM trips WHERE earned IS NOT NULL GROUP BY ALL"
    totals_by_zone = dict(query_layers(awkward_dir, totals_sql))
    for zone_id, trip_count, *estimates in studies.approx_fare_quantiles(
        spark, awkward_dir
    ).collect():
        totals = totals_by_zone.pop(zone_id)
        assert trip_count == len(totals)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = math.floor((quantile - 0.01) * trip_count)
            max_rank = math.ceil((quantile + 0.01) * trip_count)
            assert totals[max(min_rank, 1) - 1] <= estimate <= totals[max_rank - 1]
    assert not totals_by_zone


def test_approx_frequent_routes_finds_all_heavy_hitters(spark, larger_dir):
    items_sql = "SELECT pulocationid, dolocationid, hour(pickup_datetime) FROM records"
    counts = Counter(
        item for item in query_layers(larger_dir, items_sql) if None not in item
    )
    actual = {
        row[:3]: row[3:]
        for row in collect_sorted_tuples(
            studies.approx_frequent_routes(spark, larger_dir)
        )
    }
    error_bound = 0.0002 * counts.total()
    assert (
        actual
        and {item for item, count in counts.items() if count >= 2 * error_bound}
        <= actual.keys()
    )
    for item, (estimate, total) in actual.items():
        assert (
            total == counts.total()
            and counts[item] >= error_bound
            and abs(estimate - counts[item]) <= error_bound
        )


@pytest.mark.parametrize("piece_length", [timeline.PIECE_LENGTH, 7 * SECOND])
def test_near_duplicates_match_brute_force_connected_components(
    spark, monkeypatch, piece_length
):
    monkeypatch.setattr(timeline, "PIECE_LENGTH", piece_length)
    rng = random.Random(2)
    microsecond = timedelta(microseconds=1)
    # Timestamps around the Unix epoch straddle both a grid cell boundary and a tile boundary.
    pickups = [
        datetime(1970, 1, 1) + timedelta(seconds=rng.randrange(-150, 150, 2))
        for _ in range(220)
    ]
    intervals = {
        (
            ts + rng.choice([0, 1]) * microsecond,
            ts + timedelta(seconds=rng.randrange(2, 240, 2)),
        )
        for ts in pickups
    }
    close_pairs = [
        pair
        for pair in combinations(intervals, 2)
        if all(abs(a - b) <= timedelta(seconds=10) for a, b in zip(*pair))
    ]
    expected = sorted(
        (*interval, *min(component), len(component))
        for interval, component in brute_force.components(close_pairs).items()
    )
    trips_df = silver_trips(
        spark,
        *(
            make_trip_record(start=pickup, lpep_dropoff_datetime=dropoff)
            for pickup, dropoff in intervals
        ),
    )
    actual_df = duplicates.find_near_duplicates(trips_df).drop(
        "vendor_id", "pickup_location_id", "dropoff_location_id"
    )
    assert collect_sorted_tuples(actual_df) == expected


def test_flow_rank_matches_exact_pagerank(result_of, awkward_dir):
    flows = query_layers(awkward_dir, ROUTE_COUNTS_SQL)
    actual = result_of(studies.zone_flow_rank).collect()
    assert {row.location_id: row.score for row in actual} == pytest.approx(
        brute_force.pagerank(flows), rel=1e-9
    )
    for row in actual:
        assert row.trips_out == sum(
            trip_count for source, _, trip_count in flows if source == row.location_id
        )
        assert row.trips_in == sum(
            trip_count for _, target, trip_count in flows if target == row.location_id
        )


def test_fastest_times_match_brute_force_shortest_paths(result_of, larger_dir):
    edges = query_layers(larger_dir, ROUTE_DURATIONS_SQL)
    direct_seconds = {(source, target): seconds for source, target, seconds in edges}
    expected = [
        (*path, direct_seconds.get(path[:2]))
        for path in brute_force.shortest_paths(edges)
    ]
    assert collect_sorted_tuples(result_of(studies.zone_fastest_times)) == expected


def test_community_modularity_meets_borough_baseline(result_of, awkward_dir):
    flows = query_layers(awkward_dir, ROUTE_COUNTS_SQL)
    actual = result_of(studies.zone_flow_communities).collect()
    communities = {row.location_id: row.community for row in actual}
    boroughs = dict.fromkeys(communities) | dict(
        query_layers(awkward_dir, "SELECT location_id, borough FROM zones")
    )
    assert actual[0].modularity == pytest.approx(
        brute_force.modularity(flows, communities)
    )
    assert actual[0].modularity >= brute_force.modularity(flows, boroughs) - 0.01
    assert all(
        communities[community_id] == community_id <= zone_id
        for zone_id, community_id in communities.items()
    )
    assert sum(row.trips for row in actual) == 2 * sum(
        trip_count for _, _, trip_count in flows
    )


def test_tariffs_match_least_squares_fit(spark, awkward_dir):
    valid_trips_sql = """
        SELECT pickup_month, list([1, trip_distance, seconds / 60, fare_amount]) FROM trips
        WHERE ratecodeid = 1 AND least(trip_distance, seconds, fare_amount) > 0
            AND trip_distance <= 100 AND seconds <= 10800 AND fare_amount <= 1000
        GROUP BY ALL HAVING count(*) >= 30 ORDER BY 1
    """
    fits = collect_sorted_tuples(studies.fare_tariff_fit(spark, awkward_dir))
    for actual, (month, trips) in zip(
        fits, query_layers(awkward_dir, valid_trips_sql), strict=True
    ):
        coefficients, (sum_squared_residuals,), _, _ = np.linalg.lstsq(
            np.array(trips)[:, :3], np.array(trips)[:, 3]
        )
        assert actual[:2] == (month, len(trips))
        assert actual[2:] == pytest.approx(
            [*coefficients, math.sqrt(sum_squared_residuals / len(trips))]
        )


def test_tariff_is_null_when_duration_and_distance_are_collinear(spark):
    trips_df = silver_trips(
        spark,
        *(
            make_trip_record(n, seconds=60 + 20 * n, trip_distance=0.1 * n)
            for n in range(1, 31)
        ),
    )
    assert collect_sorted_tuples(tariffs.fit_monthly_tariffs(trips_df)) == [
        (date(2025, 1, 1), 30, None, None, None, None)
    ]


def test_duration_model_mae_is_at_most_half_of_median_baseline(result_of, larger_dir):
    valid_trips_clause = "FROM trips WHERE seconds BETWEEN 60 AND 10800 AND trip_distance > 0 AND trip_distance <= 100"
    [(median, holdout_count)] = query_layers(
        larger_dir,
        f"SELECT median(seconds) FILTER ({LEARNED}), count_if({HELD_OUT}) {valid_trips_clause}",
    )
    actual_pdf = result_of(studies.trip_duration_model).toPandas()
    assert (
        len(actual_pdf) == holdout_count
        and actual_pdf.predicted_seconds.between(60, 10_800).all()
    )
    mae = (actual_pdf.actual_seconds - actual_pdf.predicted_seconds).abs().mean()
    assert mae <= 0.5 * (actual_pdf.actual_seconds - median).abs().mean()


def test_tip_model_meets_minimum_auc(result_of, larger_dir):
    valid_trips_clause = "FROM latest WHERE payment_type = 1 AND tip_amount >= 0 AND isfinite(tip_amount)"
    [(holdout_count,)] = query_layers(
        larger_dir, f"SELECT count_if({HELD_OUT}) {valid_trips_clause}"
    )
    actual_pdf = result_of(studies.tip_likelihood_model).toPandas()
    assert (
        len(actual_pdf) == holdout_count
        and actual_pdf.tip_probability.between(0, 1).all()
    )
    positive_ranks = actual_pdf.tip_probability.rank()[actual_pdf.tipped]
    roc_auc = (positive_ranks.mean() - (len(positive_ranks) + 1) / 2) / (
        holdout_count - len(positive_ranks)
    )
    assert roc_auc >= 0.70


def test_card_probability_brier_score_beats_base_rate(result_of, larger_dir):
    aggregates_sql = f"avg(2 - payment_type) FILTER ({LEARNED}), count_if({HELD_OUT} OR payment_type IS NULL)"
    [(base_rate, expected_count)] = query_layers(
        larger_dir,
        f"SELECT {aggregates_sql} FROM latest WHERE coalesce(payment_type, 1) IN (1, 2)",
    )
    actual_pdf = result_of(studies.payment_type_imputation).toPandas()
    assert (
        len(actual_pdf) == expected_count
        and actual_pdf.card_probability.between(0, 1).all()
    )
    labels = actual_pdf.is_card.dropna().astype(float)
    assert ((actual_pdf.card_probability - labels) ** 2).mean() <= 0.8 * (
        (base_rate - labels) ** 2
    ).mean()


@pytest.mark.parametrize(
    "earlier_tips", [[], [0.0, 0.0], [2.0, 2.0], [0.0, 2.0]], ids=str
)
def test_models_score_edge_case_trips_with_minimal_training_data(spark, earlier_tips):
    training_records = (
        make_trip_record(-minute, tip_amount=tip)
        for minute, tip in enumerate(earlier_tips, start=1)
    )
    trips_df = silver_trips(
        spark,
        *training_records,
        make_trip_record(vendorid=None, pulocationid=999, fare_amount=NAN),
    )
    assert (
        0
        <= predictions.predict_tip_probabilities(trips_df, NOON).first().tip_probability
        <= 1
    )
    assert (
        60
        <= predictions.predict_durations(trips_df, NOON).first().predicted_seconds
        < 1000
    )


def test_demand_forecast_error_is_comparable_to_weekday_mean_baseline(
    spark, awkward_dir
):
    pickups_sql = "SELECT pickup_location_id, pickup_date FROM trips WHERE pickup_location_id IS NOT NULL"
    counts = Counter(query_layers(awkward_dir, pickups_sql))
    forecast_start = date(2025, 6, 1)
    forecasts = collect_sorted_tuples(studies.zone_demand_forecast(spark, awkward_dir))
    assert len(forecasts) == 30 * len(
        {zone_id for zone_id, day in counts if day < forecast_start}
    )
    model_error = baseline_error = 0
    for zone_id, day, actual, forecast in forecasts:
        assert actual == counts[zone_id, day] and forecast >= 0
        first_same_weekday = forecast_start + timedelta((day - forecast_start).days % 7)
        baseline = (
            sum(
                counts[zone_id, first_same_weekday - timedelta(weeks=lag)]
                for lag in range(1, 9)
            )
            / 8
        )
        model_error = model_error + (forecast - actual) ** 2
        baseline_error = baseline_error + (baseline - actual) ** 2
    assert model_error <= 1.2 * baseline_error


def test_zones_are_assigned_to_nearest_centroid(result_of, awkward_dir):
    pickups_pdf = pd.DataFrame(
        query_layers(
            awkward_dir, "SELECT pickup_location_id, hour(pickup_datetime) FROM trips"
        )
    ).dropna()
    counts = pd.crosstab(pickups_pdf[0], pickups_pdf[1]).loc[
        lambda hourly_counts: hourly_counts.sum(axis=1) >= 20
    ]
    profiles = counts.div(counts.sum(axis=1), axis=0)
    actual_pdf = (
        result_of(studies.zone_profile_clusters)
        .toPandas()
        .set_index("pickup_location_id")
        .sort_index()
    )
    assert actual_pdf.trips.to_dict() == counts.sum(axis=1).to_dict()
    centroids = profiles.groupby(actual_pdf.cluster_id.to_numpy()).mean()
    assert (
        list(centroids.index) == list(actual_pdf.drop_duplicates("cluster_id").index)
        and len(centroids) == 4
    )
    for zone_id, row in actual_pdf.iterrows():
        distances = ((centroids - profiles.loc[zone_id]) ** 2).sum(axis=1)
        assert (
            row.squared_distance
            == pytest.approx(distances[row.cluster_id])
            == distances.min()
        )


def test_identical_profiles_share_a_cluster(spark):
    hour_by_zone = {1: 0, 2: 0, 3: 5}
    trips_df = silver_trips(
        spark,
        *(
            make_trip_record(60 * hour, pulocationid=zone_id)
            for zone_id, hour in hour_by_zone.items()
        ),
    )
    assert collect_sorted_tuples(
        rhythms.cluster_zone_profiles(trips_df, least_trips=1)
    ) == [(1, 1, 1, 0), (2, 1, 1, 0), (3, 1, 3, 0)]


def test_injected_meter_faults_score_highest_with_expected_reasons(spark):
    rng = random.Random(4)
    normal_records = [
        make_trip_record(minute, rng.uniform(500, 700), fare_amount=rng.uniform(9, 12))
        for minute in range(100)
    ]
    normal_records.append(make_trip_record(start=NOON - timedelta(weeks=30)))
    faults_by_reason = {
        "clock_high": make_trip_record(start=datetime(2008, 12, 31)),
        "distance_high": make_trip_record(101, trip_distance=80.0),
        "duration_high": make_trip_record(102, seconds=80_000),
        "fare_broken": make_trip_record(103, fare_amount=NAN),
        "fare_high": make_trip_record(104, fare_amount=95.0),
    }
    scores_df = anomalies.compute_anomaly_scores(
        silver_trips(spark, *normal_records, *faults_by_reason.values())
    )
    expected = [
        (reason, record["lpep_pickup_datetime"])
        for reason, record in faults_by_reason.items()
    ]
    assert (
        collect_sorted_tuples(
            scores_df.where("anomaly_score > 5"), "reason", "pickup_datetime"
        )
        == expected
    )


def test_every_trip_gets_a_finite_anomaly_score(result_of, awkward_dir):
    scores = values(result_of(studies.trip_anomaly_scores), "anomaly_score")
    assert [(len(scores),)] == query_layers(awkward_dir, "SELECT count(*) FROM trips")
    assert all(map(math.isfinite, scores))


def test_fee_effect_separates_injected_effect_from_common_trend(spark):
    # Demand doubles in every zone. The treated zones (1 and 2) lose 25% of that demand and their trip durations drop by 20%.
    fee_start, records = datetime(2025, 1, 1), []
    for zone_id in (1, 2, 3, 4):
        for day in range(-14, 14):
            is_treated = zone_id <= 2 and day >= 0
            trip_kwargs = {
                "pulocationid": zone_id,
                "cbd_congestion_fee": 0.75 * is_treated,
                "seconds": 480 if is_treated else 600,
            }
            trip_count = zone_id * (2 if day < 0 else 3 if is_treated else 4)
            trip_kwargs["start"] = fee_start + timedelta(day)
            records += [
                make_trip_record(minute, dolocationid=zone_id, **trip_kwargs)
                for minute in range(trip_count)
            ]
            # Trips from control zones into zone 1 stop once the fee starts. This spillover must not count toward the common trend.
            records += [make_trip_record(99, dolocationid=1, **trip_kwargs)] * (
                zone_id > 2 and day < 0
            )
    zones_df = silver.clean_zones(
        create_zones_df(
            spark,
            make_zone_record(1),
            make_zone_record(2),
            make_zone_record(3),
            make_zone_record(4),
        )
    )
    effects_df = fee_effect.estimate_fee_effect(
        silver_trips(spark, *records), zones_df, fee_start.date(), weeks=2
    ).where("all_boroughs")
    injected_effects = {
        "daily_pickups_per_zone": -0.25,
        "minutes_per_trip": -0.2,
        "minutes_per_mile": -0.2,
    }
    actual = effects_df.collect()
    assert len(actual) == 2 * len(injected_effects)
    for row in actual:
        expected = injected_effects[row.metric] if row.comparison == "fee" else 0
        assert (row.affected_zones, row.other_zones) == (2, 2)
        assert [row.effect_low, row.effect, row.effect_high] == pytest.approx(
            [expected] * 3, abs=1e-9
        )


def test_fee_effect_confidence_interval_reflects_variance_across_zones(spark):
    # Each zone has 10 trips before the fee. The treated zones have 4 and 6 after it, so each shifts the log ratio by 0.1.
    fee_start, records = datetime(2025, 1, 1), []
    for zone_id, post_fee_count in {1: 4, 2: 6, 3: 10, 4: 10}.items():
        trip_kwargs = {
            "pulocationid": zone_id,
            "dolocationid": zone_id,
            "start": fee_start,
        }
        records += [make_trip_record(-minute, **trip_kwargs) for minute in range(1, 11)]
        records += [
            make_trip_record(
                minute, cbd_congestion_fee=0.75 * (zone_id <= 2), **trip_kwargs
            )
            for minute in range(post_fee_count)
        ]
    zones_df = silver.clean_zones(create_zones_df(spark, make_zone_record(1)))
    effects_df = fee_effect.estimate_fee_effect(
        silver_trips(spark, *records), zones_df, fee_start.date(), weeks=2
    )
    row = effects_df.where(
        "all_boroughs AND comparison = 'fee' AND metric = 'daily_pickups_per_zone'"
    ).first()
    expected = [0.5 * math.exp(sign * 1.96 * 0.2) - 1 for sign in (-1, 0, 1)]
    assert [row.effect_low, row.effect, row.effect_high] == pytest.approx(expected)


def test_fee_effect_is_within_confidence_interval(spark, larger_dir):
    actual = (
        studies.congestion_fee_effect(spark, larger_dir).where("all_boroughs").collect()
    )
    assert actual and all(
        row.effect_low < row.effect < row.effect_high for row in actual
    )


def test_fit_raises_when_it_does_not_converge(spark, monkeypatch):
    monkeypatch.setattr(predictions, "MOST_ITERATIONS", 1)
    trips_df = silver_trips(
        spark,
        *(
            make_trip_record(n * 50, 100 + 30 * n, trip_distance=1.0 + n % 7)
            for n in range(40)
        ),
    )
    with pytest.raises(RuntimeError, match="did not converge"):
        predictions.predict_durations(trips_df, NOON + timedelta(days=9))
