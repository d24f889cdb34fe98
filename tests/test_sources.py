"""Test reading trip files with varying schemas and zone lookup files."""

from datetime import UTC

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from farehouse import schemas
from farehouse.functions.times import utc_now
from farehouse.sources.trip_files import read_trip_files
from farehouse.sources.zone_files import read_zone_files
from tests.compare import collect_sorted_tuples
from tests.rows import FEBRUARY, MARCH, NOON, make_trip_record, write_trip_file


def write_parquet_with_columns(path, **columns) -> None:
    pq.write_table(
        pa.table(
            {"lpep_pickup_datetime": [NOON], "lpep_dropoff_datetime": [NOON]} | columns
        ),
        path,
    )


def test_reads_mixed_schemas_from_single_glob(spark, tmp_path):
    input_dir = tmp_path / "new files"
    input_dir.mkdir()
    write_parquet_with_columns(
        input_dir / "1.parquet",
        VendorID=pa.array([1], pa.int32()),
        passenger_count=[3],
        note=["x"],
    )
    write_parquet_with_columns(
        input_dir / "2.parquet",
        vendorid=[2],
        passenger_count=[1.5],
        cbd_congestion_fee=[0.75],
    )
    write_parquet_with_columns(
        input_dir / "3.parquet",
        vendorid=["3"],
        passenger_count=["?"],
        lpep_pickup_datetime=[str(NOON)],
    )
    write_parquet_with_columns(
        input_dir / "4.parquet",
        vendorid=[4.0],
        lpep_pickup_datetime=[NOON.replace(tzinfo=UTC)],
    )
    df = read_trip_files(spark, f"{input_dir}/*.parquet")
    assert dict(df.dtypes) == schemas.DELIVERIES
    assert collect_sorted_tuples(
        df, "vendorid", "passenger_count", "cbd_congestion_fee", "lpep_pickup_datetime"
    ) == [
        (1, 3.0, None, NOON),
        (2, 1.5, 0.75, NOON),
        (3, None, None, NOON),
        (4, None, None, NOON),
    ]


def test_reads_null_typed_columns(spark, tmp_path):
    write_parquet_with_columns(
        tmp_path / "trips.parquet",
        ehail_fee=pa.nulls(1),
        store_and_fwd_flag=pa.nulls(1),
    )
    assert collect_sorted_tuples(
        read_trip_files(spark, str(tmp_path)), "ehail_fee", "store_and_fwd_flag"
    ) == [(None, None)]


def test_adds_ingestion_metadata_to_raw_files(spark, tmp_path):
    path = write_trip_file(
        tmp_path / "trips.parquet",
        [make_trip_record(0), make_trip_record(1)],
        schemas.SOURCE,
    )
    actual = collect_sorted_tuples(
        read_trip_files(spark, path, MARCH), *schemas.INGESTION_METADATA
    )
    assert actual == [(MARCH, f"file:{path}", 1), (MARCH, f"file:{path}", 2)]
    start_time = utc_now()
    assert start_time <= read_trip_files(spark, path).first().ingestion_ts <= utc_now()


def test_preserves_existing_ingestion_metadata(spark, tmp_path):
    path = write_trip_file(tmp_path / "copy.parquet", [make_trip_record()])
    assert collect_sorted_tuples(
        read_trip_files(spark, path, MARCH), *schemas.INGESTION_METADATA
    ) == [(FEBRUARY, "trips.parquet", 1)]


def test_rejects_file_without_trip_timestamp_columns(spark, tmp_path):
    pq.write_table(pa.table({"vendorid": [1]}), tmp_path / "other.parquet")
    with pytest.raises(ValueError, match="not a trip file"):
        read_trip_files(spark, str(tmp_path))


def test_zone_reader_drops_malformed_lines(spark, tmp_path):
    # Synthetic zone lookup with deliberately malformed lines.
    valid_lines = [
        '1,"North, upper","The ""Docks""", Outer ',
        '"+2",a\\,"",',
        ",North,No id,Outer",
    ]
    invalid_lines = [
        "LocationID,Borough,Zone,service_zone",
        "",
        '3,a,b,"cut',
        '4,a"b,c,d',
        "5,a,b",
        "6,a,b,c,d",
        " 7,a,b,c",
    ]
    (tmp_path / "zones.csv").write_text("\r\n".join(invalid_lines + valid_lines))
    assert collect_sorted_tuples(
        read_zone_files(spark, str(tmp_path / "zones.csv"), MARCH)
    ) == [
        (None, "North", "No id", "Outer", MARCH),
        (1, "North, upper", 'The "Docks"', " Outer ", MARCH),
        (2, "a\\", None, None, MARCH),
    ]
