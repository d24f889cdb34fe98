"""Tests for column expressions against hand-computed values and Python's standard library. Malformed inputs are synthetic."""

import hashlib
import math
import random
from datetime import date, datetime, timedelta

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from farehouse.functions import codes, keys, measures, parsing, times
from farehouse.functions.fingerprint import farm_fingerprint, fingerprints
from farehouse.schemas import TRIP_KEY, TRIP_KEY_COLUMNS
from tests.rows import INF, NAN, NOON, create_df


@pytest.fixture
def check(spark):
    def check_cases(column_fn, data_type: str, cases: list[tuple]) -> None:
        actual_df = create_df(
            spark, [(value,) for value, _ in cases], given=data_type
        ).select("given", column_fn(col("given")))
        # Compare reprs so that -0.0 differs from 0.0 and NaN equals itself.
        assert [repr(tuple(row)) for row in actual_df.collect()] == list(
            map(repr, cases)
        )

    return check_cases


def make_unparseable_cases(*texts: str) -> list[tuple]:
    return [(text, None) for text in (*texts, "", " ", "NULL", None)]


def test_parse_integer_accepts_trimmed_ascii_digits_within_64_bits(check):
    valid_cases = [("12", 12), (" +007\u3000", 7), ("-9223372036854775808", -(2**63))]
    check(
        parsing.parse_integer,
        "string",
        valid_cases
        + make_unparseable_cases("12.0", "#12", "1 2", "\u0667", "9223372036854775808"),
    )


def test_parse_double_accepts_decimals_nan_and_infinity(check):
    valid_cases = [
        (".5", 0.5),
        ("5.", 5.0),
        ("\t-1E2", -100.0),
        ("-nan", NAN),
        ("INF", INF),
        ("-Infinity", -INF),
    ]
    check(
        parsing.parse_double,
        "string",
        valid_cases
        + make_unparseable_cases("7.40d", "7,40", "$7.40", "0x1p3", ".", "1e"),
    )


def test_parse_time_accepts_iso_format_without_timezone_or_padding(check):
    valid_cases = [
        ("2025-01-15", datetime(2025, 1, 15)),
        ("2025-01-15T12:00", NOON),
        ("2025-03-09 02:30:07.1", datetime(2025, 3, 9, 2, 30, 7, 100_000)),
    ]
    invalid_inputs = [
        "2025-02-30",
        "0000-01-01",
        "2025-01-15 24:00",
        "2025-01-15 12:00:60",
        "2025-01-15 12:00+01:00",
    ]
    check(
        parsing.parse_time,
        "string",
        valid_cases
        + make_unparseable_cases(
            *invalid_inputs, " 2025-01-15", "2025-01-15\n", "01/15/2025"
        ),
    )


def test_parse_double_rejects_long_input_with_invalid_suffix(check):
    check(parsing.parse_double, "string", make_unparseable_cases("1" * 100_000 + "x"))


def test_coerce_truncates_fractional_ids_and_nulls_nan_and_overflow(check):
    cases = [(3.9, 3), (-3.9, -3), (NAN, None), (1e30, None)]
    check(lambda value: parsing.coerce(value, "double", "bigint"), "double", cases)


def test_trimming_removes_only_unicode_whitespace(check):
    cases = [
        ("\xa0\tA b\u3000\n", "A b"),
        ("\u200bA", "\u200bA"),
        ("  ", ""),
        (None, None),
    ]
    check(parsing.trimmed, "string", cases)


def test_unmapped_codes_decode_to_unknown(check):
    cases = [
        (2.0, "JFK"),
        (6.0, "Group ride"),
        *((code, "Unknown") for code in (99.0, 1.5, NAN, None)),
    ]
    check(lambda code: codes.decode(code, codes.RATE_LABELS), "double", cases)


def test_passenger_counts_round_half_away_from_zero(check):
    cases = [
        (None, None, "missing"),
        (NAN, None, "invalid"),
        (2.0**63, None, "invalid"),
        (-0.5, None, "out_of_range"),
        (math.nextafter(0.5, 0), None, "zero_reported"),
        (0.5, 1, "valid"),
        (2.5, 3, "valid"),
        (6.5, 7, "out_of_range"),
    ]
    check(
        codes.passenger_count,
        "double",
        [(raw_value, count) for raw_value, count, _ in cases],
    )
    check(
        codes.passenger_status,
        "double",
        [(raw_value, status) for raw_value, _, status in cases],
    )


def test_measures_handle_negative_and_non_finite_values(check):
    check(
        measures.unless_negative,
        "double",
        [(-0.01, None), (-INF, None), (-0.0, -0.0), (NAN, NAN), (INF, INF)],
    )
    check(
        lambda _: measures.non_negative_or_null("given"),
        "double",
        [(-0.01, None), (3.0, 3.0), (NAN, None), (INF, None)],
    )


def test_calendar_fields_match_the_standard_library(check):
    days = [date(2020, 12, 20) + timedelta(offset) for offset in range(1600)]
    check(times.sunday_week, "date", [(day, int(f"{day:%U}")) for day in days])
    check(times.month_name, "date", [(day, f"{day:%B}") for day in days])
    check(times.day_name, "date", [(day, f"{day:%A}") for day in days])
    check(times.is_weekend, "date", [(day, day.weekday() >= 5) for day in days])
    check(keys.date_key, "date", [(day, int(f"{day:%Y%m%d}")) for day in days])


def test_timestamp_arithmetic_ignores_daylight_saving(check):
    before_gap, in_gap, after_gap = (
        datetime(2025, 3, 9, hour, 30, 0, 900_000) for hour in (1, 2, 3)
    )
    before_epoch = datetime(1969, 12, 31, 23, 59)
    hour_cases = [
        (in_gap, datetime(2025, 3, 9, 2)),
        (before_epoch, datetime(1969, 12, 31, 23)),
    ]
    check(times.hour_start, "timestamp_ntz", hour_cases)
    elapsed_cases = [
        (in_gap, 3600),
        (after_gap, 7200),
        (after_gap.replace(microsecond=0), 7199),
    ]
    check(
        lambda end: times.seconds_between(times.timestamp_ntz_literal(before_gap), end),
        "timestamp_ntz",
        elapsed_cases,
    )


def test_trip_id_is_md5_of_concatenated_key_columns(spark):
    trips = [
        (
            None,
            datetime(2025, 1, 5, 8, 0, 7, 100_000),
            datetime(2025, 1, 5, 8, 10),
            7,
            12,
        ),
        (2, datetime(2025, 3, 9, 2, 30), datetime(2025, 3, 9, 2, 30, 0, 1), None, -1),
        (2, datetime(1, 1, 1), datetime(9999, 12, 31, 23, 59, 59), -1, None),
    ]
    key_strings = (
        f"{vendor}-{start.isoformat()}-{end.isoformat()}-{pickup_id}-{dropoff_id}"
        for vendor, start, end, pickup_id, dropoff_id in trips
    )
    actual = (
        create_df(spark, trips, **TRIP_KEY_COLUMNS)
        .select(keys.trip_id(*TRIP_KEY))
        .collect()
    )
    assert [row[0] for row in actual] == [
        hashlib.md5(key.encode()).hexdigest() for key in key_strings
    ]


def test_surrogate_keys_match_known_values(check):
    check(
        keys.location_key,
        "bigint",
        [(1, "-9142586270102516767"), (74, "-6562801194158926200"), (None, None)],
    )
    check(
        farm_fingerprint,
        "string",
        [("Credit card", -6019165086441587441), ("Cash", 6114303896073408804)],
    )


def test_fingerprint_matches_guava_across_input_lengths(spark):
    guava = spark._jvm.com.google.common.hash.Hashing.farmHashFingerprint64()
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("0123456789-~ Zz", k=length))
        for length in (*range(301), 10_000)
    ] + ["é", "Bargeld €"]
    rng.shuffle(texts)
    expected = [guava.hashBytes(text.encode()).asLong() for text in texts]
    assert fingerprints(pa.array([None, *texts])).to_pylist() == [None, *expected]
    assert fingerprints(pa.array([], pa.string())).to_pylist() == []
