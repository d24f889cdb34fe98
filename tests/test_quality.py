"""Test that data quality checks pass valid rows and detect injected violations. All data is synthetic."""

from farehouse.quality import checks, profiles
from farehouse.quality.deliveries import (
    check_completeness,
    find_duplicate_origins,
    find_overlaps,
)
from farehouse.quality.rules import trip_fault_conditions
from tests.compare import collect_sorted_tuples, values
from tests.rows import (
    APRIL,
    FEBRUARY,
    MARCH,
    create_bronze_trips_df,
    deliveries,
    make_trip_record,
    make_zone_record,
    create_zones_df,
)

QUALITY_VIOLATION_RECORDS = {
    "null_vendor": make_trip_record(vendorid=None),
    "bad_times": make_trip_record(seconds=-0.000001),
    "odd_flag": make_trip_record(store_and_fwd_flag="Y "),
    "unknown_rate": make_trip_record(ratecodeid=99),
    "null_location": make_trip_record(dolocationid=None),
    "passenger_not_positive": make_trip_record(passenger_count=0),
    "negative_total": make_trip_record(total_amount=-1.0),
}


def test_each_rule_flags_only_its_own_violation(spark):
    violations_df = checks.find_faulty_rows(
        deliveries(
            spark,
            *QUALITY_VIOLATION_RECORDS.values(),
            make_trip_record(),
            make_trip_record(seconds=0),
        )
    )
    assert collect_sorted_tuples(violations_df, "file_row", "faults") == list(
        enumerate(trip_fault_conditions(), start=1)
    )


def test_bad_times_count_is_reported_even_when_zero(spark):
    for records, expected_count in (
        ([], 0),
        ([make_trip_record()], 0),
        (
            [
                QUALITY_VIOLATION_RECORDS["bad_times"],
                make_trip_record(lpep_pickup_datetime=None),
            ],
            2,
        ),
    ):
        result_df = checks.check_bronze_trips(deliveries(spark, *records))
        assert values(result_df.where("check_name = 'bad_times'"), "row_count") == [
            expected_count
        ]


def test_zone_checks_allow_null_and_empty_strings_but_flag_untrimmed_values(spark):
    valid_records = [
        make_zone_record(1),
        make_zone_record(2, None, zone="", service_zone="a  b\u200b"),
    ]
    invalid_records = [
        make_zone_record(None),
        make_zone_record(3, " ", service_zone="Outer\xa0"),
        make_zone_record(3, "\tNorth"),
    ]
    assert collect_sorted_tuples(
        checks.check_bronze_zones(
            create_zones_df(spark, *valid_records, *invalid_records)
        )
    ) == [
        ("null_id", None, 1),
        ("untrimmed_borough", 3, 2),
        ("untrimmed_service_zone", 3, 1),
    ]


def test_alerts_only_on_significant_fault_rate_increase(spark):
    fault_counts = {FEBRUARY: 2, MARCH: 4, APRIL: 30}
    records = [
        make_trip_record(i, vendorid=None if i < fault_count else 2, ingestion_ts=ts)
        for ts, fault_count in fault_counts.items()
        for i in range(100)
    ]
    alerts_df = profiles.detect_fault_rate_spikes(deliveries(spark, *records)).where(
        "is_alert"
    )
    assert collect_sorted_tuples(
        alerts_df, "ingestion_ts", "fault", "rate", "earlier_rate"
    ) == [(APRIL, "null_vendor", 0.3, 0.03)]


def test_completeness_check_counts_missing_and_duplicate_row_numbers(spark):
    df = deliveries(
        spark,
        *(
            make_trip_record(file_row=row_number)
            for row_number in (-1, 0, 63, 63, 63, 64, 127)
        ),
    )
    assert collect_sorted_tuples(
        check_completeness(df), "row_count", "missing_rows", "repeated_rows"
    ) == [(7, 124, 2)]


def test_renamed_file_is_flagged_as_duplicate_but_subset_is_not(spark):
    files = [
        ("a", FEBRUARY, (0, 1)),
        ("renamed", MARCH, (1, 0, 0)),
        ("part", APRIL, (1,)),
        ("other", APRIL, (7,)),
    ]
    records = [
        make_trip_record(minute, source_file=file, ingestion_ts=ts)
        for file, ts, minutes in files
        for minute in minutes
    ]
    assert collect_sorted_tuples(
        find_overlaps(create_bronze_trips_df(spark, *records)),
        "earlier_file",
        "later_file",
        "shared_trips",
        "is_copy",
    ) == [
        ("a", "part", 1, False),
        ("a", "renamed", 2, True),
        ("renamed", "part", 1, False),
    ]


def test_trip_duplicated_across_many_files_is_traced_only_to_first_file(spark):
    origins_df = find_duplicate_origins(
        create_bronze_trips_df(
            spark,
            *(make_trip_record(source_file=f"{number:04}") for number in range(1000)),
        )
    )
    assert collect_sorted_tuples(
        origins_df, "earlier_file", "later_file", "is_copy"
    ) == [("0000", f"{n:04}", True) for n in range(1, 1000)]
