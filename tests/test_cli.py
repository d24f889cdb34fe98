"""End-to-end CLI tests, from initializing an empty warehouse to reports and revisions."""

import pyarrow.parquet as pq
import pytest

from farehouse import schemas
from farehouse.cli import main
from farehouse.warehouse import Warehouse, run_files
from farehouse.warehouse.catalog import DIM_DATE
from farehouse.warehouse.gold import STAR_TABLES
from tests.compare import collect_sorted_tuples
from tests.rows import make_trip_record, write_trip_file

REVENUE_SQL = "SELECT count(*) AS trips, count(pickup_location_key) AS placed, sum(total_amount) AS total FROM fact_trips"


@pytest.fixture
def command(spark, tmp_path_factory):
    def run_cli(*args) -> list[dict] | None:
        output_path = tmp_path_factory.mktemp("result") / "rows"
        main([*map(str, args), "--output", str(output_path)], spark)
        return pq.read_table(output_path).to_pylist() if output_path.exists() else None

    return run_cli


@pytest.fixture(scope="module")
def loaded_warehouse(spark, awkward_dir, tmp_path_factory) -> str:
    warehouse_dir = str(tmp_path_factory.mktemp("loaded"))
    run_files(
        spark,
        warehouse_dir,
        "all",
        f"{awkward_dir}/trip_records.parquet",
        f"{awkward_dir}/zone_lookup.parquet",
    )
    return warehouse_dir


def test_warehouse_lifecycle_from_initial_load_to_rollback(spark, command, tmp_path):
    warehouse_dir = tmp_path / "warehouse"
    zones_path = tmp_path / "zones.csv"
    zones_path.write_text("LocationID,Borough,Zone,service_zone\n1,North,Docks,Outer\n")
    records = [
        make_trip_record(0),
        make_trip_record(0),
        make_trip_record(1),
        make_trip_record(2, seconds=-1),
    ]
    trips_path = write_trip_file(tmp_path / "trips.parquet", records, schemas.SOURCE)
    archive_path = write_trip_file(
        tmp_path / "archive.parquet",
        [make_trip_record(2, total_amount=5.0)],
        schemas.SOURCE,
    )
    write_trip_file(
        tmp_path / "inbox/late.parquet",
        [make_trip_record(1, total_amount=20.0)],
        schemas.SOURCE,
    )

    assert [table["row_count"] for table in command("init", warehouse_dir)] == [0] * 8
    command("load-trips", warehouse_dir, trips_path)
    assert command("sql", warehouse_dir, "SELECT file_row FROM rejected_trips") == [
        {"file_row": 4}
    ]
    command("run", warehouse_dir, "--batch-id", "first")
    command("run", warehouse_dir, "--batch-id", "second", "--zones", zones_path)
    assert command("sql", warehouse_dir, REVENUE_SQL) == [
        {"trips": 2, "placed": 0, "total": 24.0}
    ]
    assert len(command("repair", warehouse_dir)) == 2

    command("stream", warehouse_dir, tmp_path / "inbox")
    command("marts", warehouse_dir)
    command(
        "backfill",
        warehouse_dir,
        archive_path,
        "--batch-id",
        "old",
        "--loaded-at",
        "2025-02-01",
    )
    assert command("sql", warehouse_dir, REVENUE_SQL) == [
        {"trips": 3, "placed": 3, "total": 37.0}
    ]
    assert command("sql", warehouse_dir, "SELECT revenue FROM daily_summary") == [
        {"revenue": 37.0}
    ]

    command(
        "rollback", warehouse_dir, "--since", "2025-02-01", "--before", "2025-02-02"
    )
    command("compact", warehouse_dir)
    row_counts = {
        table["table_name"]: table["row_count"]
        for table in command("status", warehouse_dir)
    }
    assert (
        row_counts["bronze_trips"],
        row_counts["silver_trips"],
        row_counts["fact_trips"],
    ) == (4, 2, 2)
    key_check_sql = "SELECT payment_key = farm_fingerprint(payment_type) AS agrees FROM dim_payments"
    assert command("sql", warehouse_dir, key_check_sql) == [{"agrees": True}]

    assert len(command("check", warehouse_dir)) == 11
    Warehouse(spark, warehouse_dir).create(DIM_DATE, replace=True)
    with pytest.raises(SystemExit, match="dangling_keys"):
        command("check", warehouse_dir)


def test_load_trips_does_not_create_missing_warehouse(command, tmp_path):
    with pytest.raises(SystemExit, match="no warehouse"):
        command("load-trips", tmp_path / "absent", "trips.parquet")
    assert not (tmp_path / "absent").exists()


def test_load_table_requires_existing_table_and_maps_columns_by_name(
    spark, command, tmp_path
):
    trips_path = write_trip_file(
        tmp_path / "trips.parquet",
        [make_trip_record(0), make_trip_record(1, seconds=-1)],
    )
    with pytest.raises(SystemExit, match="no table own_trips"):
        command("load-table", "own_trips", trips_path)
    spark.sql(
        "CREATE TABLE own_trips (Total_Amount double, note string, VendorID int) USING parquet"
    )
    command("load-table", "own_trips", trips_path)
    assert collect_sorted_tuples(spark.table("own_trips")) == [(12.0, None, 2)]
