"""Tests for large batches, where only rows that share a key with another row are shuffled."""

import pytest

from farehouse import schemas
from farehouse.operators import joins, sieve
from farehouse.plans import loads
from farehouse.warehouse import bronze, gold, maintenance, revisions, run, silver
from farehouse.warehouse.catalog import BRONZE_TRIPS, FACT_TRIPS, SILVER_TRIPS
from tests.compare import assert_same_rows, collect_sorted_tuples
from tests.rows import (
    APRIL,
    FEBRUARY,
    MARCH,
    NAN,
    deliveries,
    make_trip_record,
    write_trip_file,
)


@pytest.fixture(autouse=True)
def every_batch_is_large(monkeypatch):
    monkeypatch.setattr(sieve, "FEW_ROWS", 0)
    monkeypatch.setattr(joins, "MOST_BROADCAST_KEYS", 0)


@pytest.fixture
def three_files(spark, tmp_path):
    """Return one batch of twelve distinct trips read from three files. A shuffle would coalesce them into one file."""
    for file_index in range(3):
        records = [
            make_trip_record(
                4 * file_index + minute, source_file=f"{file_index}.parquet"
            )
            for minute in range(4)
        ]
        write_trip_file(tmp_path / f"inbox/{file_index}.parquet", records)
    return spark.read.schema(schemas.to_ddl(schemas.DELIVERIES)).parquet(
        str(tmp_path / "inbox")
    )


def test_silver_merge_does_not_shuffle_unique_trips(warehouse, three_files):
    table = warehouse.create(SILVER_TRIPS)[SILVER_TRIPS]
    silver.merge_trips(table, bronze.filter_accepted(three_files))
    assert (len(table.segments()), table.rows().count()) == (3, 12)


def test_compaction_rewrites_only_files_with_removed_rows(
    spark, warehouse, three_files
):
    table = warehouse.create(BRONZE_TRIPS)[BRONZE_TRIPS]
    bronze.append_trips(
        table,
        three_files.union(deliveries(spark, make_trip_record(0, ingestion_ts=MARCH))),
    )
    segments_before = table.segments()
    maintenance.compact_bronze(warehouse)
    assert (len(segments_before), len(segments_before - table.segments())) == (4, 1)
    assert collect_sorted_tuples(table.rows().groupBy("ingestion_ts").count()) == [
        (FEBRUARY, 11),
        (MARCH, 1),
    ]


def test_feed_preserves_partitioning_and_handles_corrections_compaction_and_rollback(
    spark, warehouse, three_files
):
    def assert_tables_match(source_df) -> None:
        expected_df = silver.current_trips(bronze.filter_accepted(source_df)).select(
            *SILVER_TRIPS.columns
        )
        assert_same_rows(warehouse[SILVER_TRIPS].rows(), expected_df)
        value_cols = "ingestion_ts", "total_amount"
        assert collect_sorted_tuples(
            warehouse[FACT_TRIPS].rows(), "trip_key", *value_cols
        ) == collect_sorted_tuples(expected_df, "trip_id", *value_cols)

    run.run_feed(warehouse, "first", three_files)
    assert [len(warehouse[spec].segments()) for spec in (SILVER_TRIPS, FACT_TRIPS)] == [
        3,
        3,
    ]

    edge_case = make_trip_record(20, vendorid=None, extra=NAN)
    bad_records = [
        record | {"ingestion_ts": MARCH}
        for record in (
            make_trip_record(0),
            make_trip_record(5, total_amount=7.0),
            make_trip_record(21),
            edge_case,
            edge_case,
        )
    ]
    late_records = [
        edge_case,
        make_trip_record(9, total_amount=1.0, source_file="0.parquet"),
    ]
    second_batch_df = deliveries(spark, *late_records, *bad_records)
    run.run_feed(warehouse, "second", second_batch_df)
    assert_tables_match(three_files.union(second_batch_df))

    maintenance.compact_bronze(warehouse)
    revisions.withdraw(warehouse, MARCH, APRIL)
    assert_tables_match(three_files.union(deliveries(spark, *late_records)))


def test_backfill_does_not_shuffle_new_trips(spark, warehouse, three_files):
    table = warehouse.create(SILVER_TRIPS)[SILVER_TRIPS]
    table.append(
        silver.current_trips(
            bronze.filter_accepted(
                deliveries(spark, make_trip_record(0, ingestion_ts=MARCH))
            )
        )
    )
    actions_df = maintenance.backfill(table, bronze.filter_accepted(three_files))
    assert collect_sorted_tuples(actions_df.groupBy("action").count()) == [
        ("inserted", 11),
        ("kept", 1),
    ]
    assert (len(table.segments()), table.rows().count()) == (4, 12)


def test_fact_merge_does_not_shuffle_unique_trips(warehouse, three_files):
    loads._merge_into_fact(
        warehouse.create(*gold.STAR_TABLES), bronze.filter_accepted(three_files)
    )
    assert (
        len(warehouse[FACT_TRIPS].segments()),
        warehouse[FACT_TRIPS].rows().count(),
    ) == (3, 12)
