"""Input tables extended with edge cases for every rule. The added rows are synthetic and deliberately malformed."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from farehouse.schemas import SOURCE
from tests.compare import TABLES
from tests.rows import (
    INF,
    NAN,
    NOON,
    add_file_row_numbers,
    make_trip_record,
    make_zone_record,
)

_MICROSECOND = timedelta(microseconds=1)
_NEW_YEAR = datetime(2025, 1, 1)

_PICKUPS = [
    NOON,
    NOON + timedelta(seconds=10),
    NOON + timedelta(seconds=20) + _MICROSECOND,
    NOON + timedelta(minutes=30, seconds=10),
    _NEW_YEAR - _MICROSECOND,
    _NEW_YEAR + timedelta(minutes=30) - _MICROSECOND,
    datetime(1969, 12, 31, 23, 59, 59, 500_000),
    # Nonexistent and ambiguous local times at the DST transitions of the test time zone.
    datetime(2025, 3, 9, 2, 30),
    datetime(2024, 11, 3, 1, 30, 0, 100_000),
    datetime(2025, 5, 1),
]
_INGESTION_TIMESTAMPS = [
    datetime(2024, 11, 3, 1, 30),
    _NEW_YEAR - _MICROSECOND,
    _NEW_YEAR,
    _NEW_YEAR + timedelta(hours=5),
    datetime(2025, 2, 1),
    datetime(2025, 3, 1),
    datetime(2025, 3, 9, 2, 30),
    _NEW_YEAR + timedelta(days=90),
]
_AMOUNTS = [12.0, -12.0, 12.0, -12.0, 7.5, 0.0, -0.0, None, NAN, INF, -INF]
_EDGE_CASE_VALUES = {
    "store_and_fwd_flag": ["y", "Y", "n", " N", "", "Unknown", "\uff39", None],
    "ratecodeid": [6, 99, 1.5, -0.0, NAN, None],
    "passenger_count": [
        0.4,
        0.5,
        -0.5,
        -0.0,
        0.0,
        6.49,
        6.5,
        2.0**63,
        -(2.0**63),
        INF,
        NAN,
        None,
    ],
    "payment_type": [2, 3, 4, 5, 1.5, NAN, None],
    "trip_type": [2, 0.0, NAN, None],
    "trip_distance": [20.0, 1e6, *_AMOUNTS],
    **dict.fromkeys(
        ["fare_amount", "tip_amount", "congestion_surcharge", "cbd_congestion_fee"],
        _AMOUNTS,
    ),
}
_EDGE_CASE_STRINGS = {
    "bigint": [
        "+7",
        "\xa07\u3000",
        "7\n",
        "7.0",
        "\u0667",
        "9223372036854775808",
        "-9223372036854775808",
        "1_0",
    ],
    "double": [
        ".5",
        "5.",
        "1e3",
        "1e999",
        "-nan",
        "+INF",
        "Infinity",
        "7.40d",
        "0x1p3",
        ".",
        "1e",
        "\u200b1",
        " ",
    ],
    "timestamp_ntz": [
        "2025-01-15",
        "2025-01-15T12:05",
        "2025-02-30",
        "0000-01-01",
        "2025-01-15 24:00",
    ]
    + [
        "2025-01-15 12:05:00.1234567",
        "2025-01-15 12:05:00Z",
        "2025-01-15 12:05\n",
        "2025-1-15",
        "2025-03-09 02:30",
    ],
}


def make_colliding_records(count: int, seed: int) -> list[dict]:
    """Generate records from a small pool of keys, timestamps and files so that most trips have multiple versions."""
    rng = random.Random(seed)

    def make_random_record() -> dict:
        overrides = {
            name: rng.choice(values)
            for name, values in _EDGE_CASE_VALUES.items()
            if rng.random() < 0.15
        }
        return make_trip_record(
            start=rng.choice(_PICKUPS),
            seconds=rng.choice([600, 600, 600, 0, 0.9, 90_000, -0.000001]),
            vendorid=rng.choice([2, 2, 2, None]),
            pulocationid=rng.choice([1, 1, 1, 700, None]),
            dolocationid=rng.choice([2, 2, 1, 701, None]),
            total_amount=rng.choice(_AMOUNTS),
            ingestion_ts=rng.choice(_INGESTION_TIMESTAMPS),
            source_file=rng.choice(["a.parquet", "B.parquet", "é.parquet"]),
            **overrides,
        )

    records = add_file_row_numbers([make_random_record() for _ in range(count)])
    return records + rng.sample(records, count // 20)


def _make_archive_records() -> list[dict]:
    overrides = {
        "ratecodeid": 1,
        "passenger_count": 1,
        "payment_type": 1,
        "trip_type": 1,
        "source_file": "old.parquet",
    }
    return [row | overrides for row in make_colliding_records(100, seed=2)]


def _make_text_records() -> list[dict]:
    base_record = {
        name: str(value) if name in SOURCE else value
        for name, value in make_trip_record().items()
    }
    columns_to_corrupt = (
        "vendorid",
        "fare_amount",
        "lpep_pickup_datetime",
        "lpep_dropoff_datetime",
    )
    return add_file_row_numbers(
        [
            base_record | {name: text}
            for name in columns_to_corrupt
            for text in _EDGE_CASE_STRINGS[SOURCE[name]]
        ]
    )


def _make_zones() -> list[dict]:
    return [
        make_zone_record(700, "\u3000East\n", NOON),
        make_zone_record(700, "East", NOON),
        make_zone_record(700, None, NOON),
        make_zone_record(700, "east", datetime(2025, 3, 9, 2, 30)),
        make_zone_record(701, "\U0001f695", _NEW_YEAR),
        make_zone_record(701, "\uff39", _NEW_YEAR),
        make_zone_record(701, " ", datetime(2025, 2, 1), zone=None),
        make_zone_record(None, "\u200b", _NEW_YEAR),
    ]


def _make_zone_lines() -> list[dict]:
    lines = [
        '"700","A ""B""",", ",""',
        "701,a\\,b,c",
        ",,,",
        '702,a"b,c,d',
        '703,"a"b,c,d',
        " 704,a,b,c",
        "705,a,b",
    ]
    return [
        {"source_file": "odd.csv", "line_no": line_no, "line_text": line}
        for line_no, line in enumerate(lines, 1)
    ]


def write_edge_case_tables(source: Path, target: Path) -> None:
    extra_rows = (
        make_colliding_records(600, seed=1),
        _make_archive_records(),
        _make_text_records(),
        _make_zones(),
        _make_zone_lines(),
    )
    for name, rows in zip(TABLES, extra_rows, strict=True):
        table = pq.read_table(source / f"{name}.parquet")
        pq.write_table(
            pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)]),
            target / f"{name}.parquet",
        )
