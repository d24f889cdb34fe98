"""Tests that loads and table maintenance keep shuffle volume and write amplification low."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import array, col, explode, isnull, lit

from farehouse import schemas
from farehouse.operators import incremental, joins, sieve, versions
from farehouse.operators.scratch import Scratch
from farehouse.operators.tables import ReusedBatchId
from farehouse.plans import streams
from farehouse.quality.deliveries import find_unmerged_trips
from farehouse.streaming import ingest
from farehouse.warehouse import Warehouse, bronze, maintenance, run, silver
from farehouse.warehouse.catalog import BRONZE_TRIPS, FACT_TRIPS, SILVER_TRIPS
from tests.compare import collect_sorted_tuples
from tests.rows import FEBRUARY, MARCH, make_trip_record, write_trip_file
from tests.traffic import traffic

TRIP_COUNT = 3000


@pytest.fixture(autouse=True)
def every_batch_is_large(monkeypatch):
    monkeypatch.setattr(sieve, "FEW_ROWS", 0)
    monkeypatch.setattr(incremental, "FEW_KEYS", 0)


@pytest.fixture
def load(spark, tmp_path):
    """Return a function that writes the same trips across three files with a given ingestion timestamp and reads them back."""

    def create_batch_df(ingestion_ts, **overrides):
        batch_dir = tmp_path / f"load-{ingestion_ts:%m}"
        for file_index in range(3):
            metadata = {
                "ingestion_ts": ingestion_ts,
                "source_file": f"{file_index}.parquet",
            }
            records = [
                make_trip_record(minute, **metadata, **overrides)
                for minute in range(file_index, TRIP_COUNT, 3)
            ]
            write_trip_file(batch_dir / f"{file_index}.parquet", records)
        return spark.read.schema(schemas.to_ddl(schemas.DELIVERIES)).parquet(
            str(batch_dir)
        )

    return create_batch_df


def test_corrected_trips_are_written_without_repartitioning(warehouse, load):
    run.run_feed(warehouse, "both", load(FEBRUARY).union(load(MARCH, total_amount=7.0)))
    for table in (warehouse[SILVER_TRIPS], warehouse[FACT_TRIPS]):
        assert collect_sorted_tuples(
            table.rows().groupBy("ingestion_ts", "total_amount").count()
        ) == [(MARCH, 7.0, TRIP_COUNT)]
        assert len(table.segments()) == 3


def test_latest_rows_are_exact_with_nulls_duplicates_and_saturated_filters(
    spark, monkeypatch
):
    monkeypatch.setattr(sieve, "_MOST_SLOT_BITS", 3)
    df = spark.range(1500).selectExpr(
        "nullif(id % 900, 0) AS key", "nullif(id % 7, 0) AS version"
    )
    df = df.union(df.where("key % 10 = 1"))
    with Scratch() as scratch:
        marked_df = versions.mark_latest(df, ["key"], ["version"], scratch)
        resolved_df = versions.latest_per_key(
            marked_df.where(isnull(versions.IS_LATEST)), ["key"], ["version"]
        )
        latest_df = (
            marked_df.where(versions.IS_LATEST)
            .union(resolved_df)
            .drop(versions.IS_LATEST)
        )
        assert collect_sorted_tuples(latest_df) == collect_sorted_tuples(
            df.groupBy("key").max("version")
        )
        assert {row[versions.IS_LATEST] for row in marked_df.collect()} == {
            True,
            False,
            None,
        }


def test_bloom_left_join_avoids_full_shuffle_of_large_side(spark):
    large_df = spark.range(50_000).withColumn("found", lit(True))
    with traffic(spark) as metrics, Scratch() as scratch:
        joined_rows = joins.bloom_left_join(
            spark.range(-2, 2), large_df, "id", scratch
        ).collect()
    assert sorted(map(tuple, joined_rows)) == [
        (-2, None),
        (-1, None),
        (0, True),
        (1, True),
    ]
    assert 0 < metrics["shuffled_rows"] < 500


def test_stream_input_files_use_same_compression_as_tables(
    warehouse, load, tmp_path, monkeypatch
):
    monkeypatch.setattr(streams, "scratch_folder", lambda *_: str(tmp_path / "inbox"))
    streams._stream_with_restart(
        load(FEBRUARY).union(load(MARCH)), warehouse, ingest.into_bronze, MARCH
    )
    footers = [pq.read_metadata(file) for file in tmp_path.glob("inbox/*.parquet")]
    assert {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    } == {"ZSTD"}
    assert warehouse[BRONZE_TRIPS].rows().count() == 2 * TRIP_COUNT


@pytest.fixture
def too_large_to_broadcast(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_replayed_batch_is_detected_without_shuffling_its_rows(
    spark, warehouse, load, too_large_to_broadcast
):
    table = warehouse.create(BRONZE_TRIPS)[BRONZE_TRIPS]
    batch_df = load(FEBRUARY)
    bronze.append_trips(table, batch_df, "first")
    with traffic(spark) as metrics:
        bronze.append_trips(table, batch_df, "first")
    assert 0 < metrics["shuffled_rows"] < 20
    assert (
        bronze.append_trips(table, batch_df.where("file_row > 5"), "first").count()
        == TRIP_COUNT
    )
    with pytest.raises(ReusedBatchId):
        bronze.append_trips(table, load(MARCH, total_amount=7.0), "first")


def test_compaction_keeps_latest_duplicates_without_repartitioning(warehouse, load):
    table = warehouse.create(BRONZE_TRIPS)[BRONZE_TRIPS]
    duplicated_df = load(FEBRUARY).withColumn(
        "file_row", explode(array("file_row", col("file_row") + TRIP_COUNT))
    )
    bronze.append_trips(table, duplicated_df)
    maintenance.compact_bronze(warehouse)
    assert collect_sorted_tuples(
        table.rows().groupBy(col("file_row") > TRIP_COUNT).count()
    ) == [(True, TRIP_COUNT)]
    assert len(table.segments()) == 3


def test_unmerged_trips_are_found_without_shuffling_trip_ids(spark, warehouse, load):
    february_df = load(FEBRUARY, vendorid=None)
    march_df = load(MARCH, vendorid=None).where("file_row = 2")
    bronze_df = bronze.append_trips(
        warehouse.create(BRONZE_TRIPS)[BRONZE_TRIPS],
        february_df.union(march_df).where("file_row != 3"),
    )
    silver_df = silver.trip_versions(
        bronze.filter_accepted(february_df.where("file_row > 1"))
    )
    with traffic(spark) as metrics:
        unmerged_counts = find_unmerged_trips(
            bronze_df, silver_df.hint("merge")
        ).collect()
    assert sorted(map(tuple, unmerged_counts)) == [(FEBRUARY, 3, 0), (MARCH, 0, 3)]
    assert (
        0 < metrics["shuffled_bytes"] < 2 * TRIP_COUNT * len(bronze_df.first().trip_id)
    )


def test_merge_does_not_write_a_copy_of_its_keys(spark, warehouse, load):
    table = warehouse.create(SILVER_TRIPS)[SILVER_TRIPS]
    table.append(
        silver.current_trips(bronze.filter_accepted(load(FEBRUARY, vendorid=1)))
    )
    with traffic(spark) as metrics:
        silver.merge_trips(table, bronze.filter_accepted(load(MARCH)))
    assert table.rows().count() == 2 * TRIP_COUNT
    assert TRIP_COUNT <= metrics["written_rows"] <= 2 * TRIP_COUNT


def test_backfill_shuffles_only_matching_existing_trips(
    spark, warehouse, load, too_large_to_broadcast
):
    existing_df, archive_df = (
        bronze.filter_accepted(load(ingestion_ts)) for ingestion_ts in (MARCH, FEBRUARY)
    )
    table = warehouse.create(SILVER_TRIPS)[SILVER_TRIPS]
    table.append(silver.current_trips(existing_df.where("file_row > 1")))
    with traffic(spark) as metrics:
        actions_df = maintenance.backfill(table, archive_df.where("file_row <= 3"))
    assert collect_sorted_tuples(actions_df.groupBy("action").count()) == [
        ("inserted", 3),
        ("kept", 6),
    ]
    assert 0 < metrics["shuffled_rows"] < TRIP_COUNT / 10


def test_merged_trips_use_parquet_delta_encodings(warehouse, load, tmp_path):
    silver.merge_trips(
        warehouse.create(SILVER_TRIPS)[SILVER_TRIPS],
        bronze.filter_accepted(load(FEBRUARY)),
    )
    files = [
        pq.ParquetFile(file)
        for file in tmp_path.glob("*/silver/silver_trips/**/*.parquet")
    ]
    assert sum(file.read().num_rows for file in files) == TRIP_COUNT
    for column_name, encoding in {
        "trip_id": "DELTA_BYTE_ARRAY",
        "file_row": "DELTA_BINARY_PACKED",
    }.items():
        assert (
            encoding
            in files[0]
            .metadata.row_group(0)
            .column(files[0].schema.names.index(column_name))
            .encodings
        )
