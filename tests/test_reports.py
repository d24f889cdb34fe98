"""Test reports, histories and correction audits against hand-calculated results for a few synthetic trips."""

from datetime import date, timedelta

import pytest
from farehouse.operators.scratch import materialize
from farehouse.quality import zone_lists
from farehouse.reports import demand, durations, flows, revenue
from farehouse.warehouse import gold, silver
from tests.compare import collect_sorted_tuples
from tests.rows import (
    APRIL,
    FEBRUARY,
    MARCH,
    NAN,
    NOON,
    create_bronze_trips_df,
    make_trip_record,
    silver_trips,
    make_zone_record,
    create_zones_df,
)

MINUTES_PER_DAY = 24 * 60
JAN, FEB = date(2025, 1, 1), date(2025, 2, 1)
WEDNESDAY = NOON.date()
SATURDAY = date(2025, 1, 18)


@pytest.fixture(scope="module")
def zones(spark):
    return materialize(
        silver.clean_zones(
            create_zones_df(spark, make_zone_record(1), make_zone_record(2, "South"))
        )
    )


@pytest.fixture(scope="module")
def trips(spark):
    """Return three trips on a Wednesday, one from an unknown zone that Saturday, and one on Saturday, 1 February."""
    return_trip_fields = {
        "pulocationid": 2,
        "dolocationid": 1,
        "payment_type": 2,
        "tip_amount": 0.0,
    }
    records = [
        make_trip_record(0, tolls_amount=3.0),
        make_trip_record(
            5,
            1200,
            total_amount=20.0,
            tip_amount=0.0,
            trip_distance=2.5,
            passenger_count=3,
            tolls_amount=-1.0,
        ),
        make_trip_record(
            12, 300, total_amount=8.0, passenger_count=0, **return_trip_fields
        ),
        make_trip_record(
            3 * MINUTES_PER_DAY,
            pulocationid=9,
            total_amount=NAN,
            trip_distance=-1.0,
            passenger_count=None,
        ),
        make_trip_record(
            17 * MINUTES_PER_DAY,
            900,
            total_amount=30.0,
            trip_distance=25.0,
            tip_amount=5.0,
        ),
    ]
    return materialize(silver_trips(spark, *records))


@pytest.fixture(scope="module")
def loads(spark):
    """Return bronze trips: 0 is resent, then corrected twice in one load; 1 is reversed; 2 arrives late; 3 is only a refund."""
    february = [
        make_trip_record(0),
        make_trip_record(1, total_amount=5.0),
        make_trip_record(3, total_amount=-7.0),
    ]
    march = [
        make_trip_record(0),
        make_trip_record(1, total_amount=-5.0),
        make_trip_record(2, ratecodeid=99, passenger_count=None),
    ]
    april = [
        make_trip_record(0, total_amount=30.0),
        make_trip_record(0, total_amount=20.0),
    ]
    batches = (FEBRUARY, february), (MARCH, march), (APRIL, april)
    return materialize(
        create_bronze_trips_df(
            spark,
            *(
                record | {"ingestion_ts": ts}
                for ts, records in batches
                for record in records
            )
        )
    )


def test_revenue_per_month_and_borough(trips, zones):
    dimensions = (
        gold.build_date_rows(trips),
        gold.build_location_rows(zones),
        gold.build_payment_rows(trips),
    )
    assert collect_sorted_tuples(
        revenue.by_month_and_borough(
            gold.Star(gold.build_fact_rows(trips, *dimensions), *dimensions)
        )
    ) == [
        (2025, 1, None, 1, 0.0, None),
        (2025, 1, "North", 2, 32.0, 2.25),
        (2025, 1, "South", 1, 8.0, 2.0),
        (2025, 2, "North", 1, 30.0, 25.0),
    ]


def test_revenue_per_payment_type_and_weekend(trips):
    assert collect_sorted_tuples(revenue.by_payment_and_weekend(trips)) == [
        ("Cash", False, 1, 8.0, 0.0, 8.0, 0.2),
        ("Credit card", False, 2, 32.0, 2.0, 16.0, 0.8),
        ("Credit card", True, 2, 30.0, 7.0, 30.0, 1.0),
    ]


def test_rollup_distinguishes_total_from_null_borough(trips, zones):
    totals_df = revenue.rollup(trips, zones).where(
        "period = 'all' OR (period = 'month' AND all_boroughs)"
    )
    assert collect_sorted_tuples(
        totals_df,
        "month",
        "all_boroughs",
        "borough",
        "trips",
        "revenue",
        "active_zones",
    ) == [
        (None, False, None, 1, 0.0, 1),
        (None, False, "North", 3, 62.0, 1),
        (None, False, "South", 1, 8.0, 1),
        (None, True, None, 5, 70.0, 3),
        (1, True, None, 4, 40.0, 3),
        (2, True, None, 1, 30.0, 1),
    ]


def test_daily_trend_fills_missing_dates(trips):
    days = collect_sorted_tuples(
        revenue.daily_trend(trips),
        "pickup_date",
        "trips",
        "avg_revenue_7d",
        "ytd_revenue",
    )
    assert len(days) == 18
    assert [day[1:] for day in (days[0], *days[6:8], days[-1])] == [
        (3, 40 / 7, 40.0),
        (0, 40 / 7, 40.0),
        (0, 0.0, 40.0),
        (1, 30 / 7, 70.0),
    ]


def test_fare_components_separate_charges_and_refunds(trips):
    tolls_df = (
        revenue.components_by_rate(trips)
        .where("component = 'tolls_amount'")
        .drop("rate_code", "component")
    )
    assert collect_sorted_tuples(tolls_df) == [(JAN, 1, 3.0, -1.0), (FEB, 0, 0.0, 0.0)]


def test_tips_include_only_card_trips_with_valid_distance(trips):
    assert collect_sorted_tuples(revenue.tips_by_distance(trips).drop("trip_type")) == [
        (2, 2, 0.5, 0.1),
        (20, 1, 1.0, 0.5),
    ]


def test_top_routes_break_ties_by_zone_id(spark, zones):
    trips_df = silver_trips(
        spark,
        *(
            make_trip_record(minute, dolocationid=dropoff_id)
            for minute, dropoff_id in enumerate((7, 7, 5, 3))
        )
    )
    routes_df = revenue.top_routes(trips_df, zones, top=2)
    assert collect_sorted_tuples(
        routes_df, "route_rank", "dropoff_location_id", "trips", "revenue"
    ) == [(1, 7, 2, 24.0), (2, 3, 1, 12.0)]


def test_passenger_quality_per_day(trips):
    columns = "pickup_date", "zero_reported", "missing", "valid_rate", "avg_passengers"
    expected = [
        (WEDNESDAY, 1, 0, 2 / 3, 2.0),
        (SATURDAY, 0, 1, 0.0, None),
        (FEB, 0, 0, 1.0, 1.0),
    ]
    assert (
        collect_sorted_tuples(demand.passenger_quality_by_day(trips), *columns)
        == expected
    )


def test_zone_growth_assigns_same_rank_and_share_to_ties(trips):
    assert collect_sorted_tuples(demand.zone_growth(trips)) == [
        (JAN, 1, 2, 0, None, 1, 0.5),
        (JAN, 2, 1, 0, None, 2, 1.0),
        (JAN, 9, 1, 0, None, 2, 1.0),
        (FEB, 1, 1, 2, 0.5, 1, 1.0),
    ]


def test_weekly_pattern_averages_over_all_occurrences_of_weekday(trips, zones):
    north_rows = collect_sorted_tuples(
        demand.weekly_pattern(trips, zones).where("borough = 'North'").drop("borough")
    )
    assert len(north_rows) == 168
    assert [row for row in north_rows if row[2]] == [
        (4, 12, 2, 2.0, 2 / 3),
        (7, 12, 1, 0.5, 1 / 3),
    ]


def test_spike_detection_uses_same_weekday_baseline(spark):
    counts = {0: 12, 7: 9, 8: 9, 14: 9}
    trips_df = silver_trips(
        spark,
        *(
            make_trip_record(day * MINUTES_PER_DAY + n)
            for day, count in counts.items()
            for n in range(count)
        )
    )
    assert collect_sorted_tuples(demand.detect_spikes(trips_df)) == [
        (1, date(2025, 1, 22), 9, 3.0, 3.0)
    ]


def test_daily_peak_concurrency_reports_earliest_peak_time(trips):
    assert collect_sorted_tuples(demand.daily_peak_concurrency(trips))[0] == (
        WEDNESDAY,
        3,
        2,
        NOON + timedelta(minutes=5),
    )


def test_borough_and_zone_flows(trips, zones):
    expected_matrix = [
        (None, "South", 1, 1.0, 0),
        ("North", "South", 3, 1.0, 1),
        ("South", "North", 1, 1.0, 3),
    ]
    assert collect_sorted_tuples(flows.borough_matrix(trips, zones)) == expected_matrix
    net_flow_df = (
        flows.daily_net_flow(trips).where("location_id = 2").drop("location_id")
    )
    assert collect_sorted_tuples(net_flow_df) == [
        (WEDNESDAY, 1, 2, 1, 1),
        (SATURDAY, 0, 1, 1, 2),
        (FEB, 0, 1, 1, 1),
    ]
    assert collect_sorted_tuples(flows.waits_after_dropoff(trips)) == [
        (1, 12, 1, 0, None),
        (2, 12, 4, 1, 120.0),
    ]


def test_durations_per_route_and_zone(trips, zones):
    expected_pairs = [
        (1, 2, "Zone 1", "Zone 2", 3, 900.0),
        (2, 1, "Zone 2", "Zone 1", 1, 300.0),
    ]
    assert collect_sorted_tuples(durations.by_zone_pair(trips, zones)) == expected_pairs
    assert collect_sorted_tuples(durations.percentiles_by_zone(trips))[0] == (
        1,
        3,
        900,
        1200,
        1200,
        1200,
    )


def test_route_outliers_are_strictly_outside_iqr_bounds(spark):
    durations_seconds = (199, 500, 500, 550, 600, 600, 900, 901)
    outliers_df = durations.route_outliers(
        silver_trips(
            spark,
            *(
                make_trip_record(n, duration)
                for n, duration in enumerate(durations_seconds)
            )
        )
    )
    columns = "trip_duration_seconds", "q1_seconds", "q3_seconds", "direction"
    assert collect_sorted_tuples(outliers_df, *columns) == [
        (199, 500, 600, "short"),
        (901, 500, 600, "long"),
    ]


def test_zone_change_preview_counts_affected_trips(spark, zones, trips):
    changes_df = zone_lists.preview_changes(
        create_zones_df(
            spark, make_zone_record(1, " East ", zone="New name"), make_zone_record(3)
        ),
        zones,
        trips,
    )
    assert collect_sorted_tuples(changes_df, "location_id", "change", "trips") == [
        (1, "moved", 3),
        (2, "omitted", 1),
        (3, "added", 0),
    ]
