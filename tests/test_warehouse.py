"""End-to-end tests of warehouse runs, rollbacks and backfills on small synthetic trip datasets."""

from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, when

from farehouse.functions.fingerprint import fingerprint64
from farehouse.operators.scratch import materialize
from farehouse.operators.tables import WRITE_ID, ReusedBatchId
from farehouse.quality import checks
from farehouse.quality.deliveries import find_unmerged_trips
from farehouse.warehouse import (
    Warehouse,
    bronze,
    gold,
    maintenance,
    marts,
    revisions,
    run,
    run_batch,
    silver,
)
from farehouse.warehouse.catalog import (
    BRONZE_TRIPS,
    FACT_TRIPS,
    REJECTED_TRIPS,
    SILVER_TRIPS,
    TABLES,
)
from tests.compare import assert_same_rows, collect_sorted_tuples, values
from tests.rows import (
    APRIL,
    FEBRUARY,
    MARCH,
    NAN,
    create_bronze_trips_df,
    deliveries,
    make_trip_record,
    silver_trips,
    make_zone_record,
    create_zones_df,
)

MINUTES_PER_DAY = 24 * 60


def get_trip_totals(warehouse: Warehouse) -> list[float]:
    """Return the stored total_amount values, asserting that the silver and fact tables match."""
    silver_totals, fact_totals = (
        values(warehouse[spec].rows(), "total_amount")
        for spec in (SILVER_TRIPS, FACT_TRIPS)
    )
    assert silver_totals == fact_totals
    return fact_totals


def test_refund_filter_also_drops_possible_refunds(spark):
    eligible = [
        (1, 5.0),
        (1, NAN),
        (2, -0.0),
        (None, 5.0),
        (3, -5.0),
        (4, None),
        (NAN, -5.0),
    ]
    ineligible = [(1, -5.0), (2, None), (None, -5.0), (None, None)]
    bronze_df = create_bronze_trips_df(
        spark,
        *(
            make_trip_record(payment_type=code, total_amount=total)
            for code, total in eligible + ineligible
        ),
    )
    assert values(silver.filter_eligible(bronze_df), "file_row") == list(
        range(1, len(eligible) + 1)
    )


def test_latest_version_is_selected_by_ingestion_ts_then_file_then_row(spark):
    versions = [
        (MARCH, "b", 2, 1.0),
        (MARCH, "b", 1, 2.0),
        (MARCH, "a", 9, 3.0),
        (FEBRUARY, "z", 9, 4.0),
    ]
    rows = (
        make_trip_record(ingestion_ts=ts, source_file=file, file_row=row, extra=extra)
        for ts, file, row, extra in versions
    )
    assert values(silver_trips(spark, *rows), "extra") == [1.0]


def test_append_is_idempotent_only_with_batch_id(spark, warehouse):
    table = warehouse.create(BRONZE_TRIPS)[BRONZE_TRIPS]
    batch_df = deliveries(spark, make_trip_record(), make_trip_record(seconds=-1))
    for batch_id in ("first", "first", None, None):
        bronze.append_trips(table, batch_df, batch_id)
    assert table.rows().count() == 3
    with pytest.raises(ValueError, match="batch id"):
        bronze.append_trips(table, batch_df, "../elsewhere")


def test_reused_batch_id_raises_unless_rows_are_already_stored(spark, warehouse):
    table = warehouse.create(BRONZE_TRIPS)[BRONZE_TRIPS]
    bronze.append_trips(
        table, deliveries(spark, make_trip_record(0), make_trip_record(1)), "first"
    )
    bronze.append_trips(
        table, deliveries(spark, make_trip_record(0, ingestion_ts=MARCH)), "second"
    )
    maintenance.compact_bronze(warehouse)
    bronze.append_trips(
        table,
        deliveries(spark, make_trip_record(0, ingestion_ts=APRIL), make_trip_record(1)),
        "first",
    )
    with pytest.raises(ReusedBatchId):
        bronze.append_trips(
            table, deliveries(spark, make_trip_record(1), make_trip_record(2)), "first"
        )
    assert table.rows().count() == 2


def test_rollback_restores_duplicates_removed_by_compaction(spark, warehouse):
    records = [
        make_trip_record(minute, ingestion_ts=ts)
        for ts in (FEBRUARY, MARCH)
        for minute in (0, 1)
    ]
    summary = warehouse.create(marts.DAILY_SUMMARY)[marts.DAILY_SUMMARY]
    run.run_feed(warehouse, "twice", deliveries(spark, *records))
    maintenance.compact_bronze(warehouse)
    revisions.withdraw(warehouse, MARCH, APRIL)
    assert (
        get_trip_totals(warehouse) == [12.0, 12.0]
        and values(warehouse[FACT_TRIPS].rows(), "ingestion_ts") == [FEBRUARY] * 2
    )
    revisions.withdraw(warehouse, FEBRUARY, MARCH)
    assert get_trip_totals(warehouse) == [] and summary.rows().isEmpty()


def test_late_feed_updates_summary_without_skipping_pending_loads(spark, warehouse):
    run_batch(
        warehouse,
        "waiting",
        deliveries(spark, make_trip_record(0, ingestion_ts=MARCH)),
        through="bronze",
    )
    run.run_feed(
        warehouse,
        "recent",
        deliveries(spark, make_trip_record(MINUTES_PER_DAY, ingestion_ts=APRIL)),
    )
    marts.refresh_all(warehouse)
    run.run_feed(
        warehouse, "late", deliveries(spark, make_trip_record(2 * MINUTES_PER_DAY))
    )
    assert (
        collect_sorted_tuples(run.get_status_by_month(warehouse), "trips", "revenue")
        == [(3, 36.0)] * 3
    )


def test_runs_apply_corrections_and_reruns_are_idempotent(spark, warehouse, tmp_path):
    zones_df = create_zones_df(
        spark,
        make_zone_record(1),
        make_zone_record(1, "South"),
        make_zone_record(2),
        make_zone_record(3),
    )
    first_batch = [
        make_trip_record(0),
        make_trip_record(1, pulocationid=3),
        make_trip_record(2, pulocationid=2),
        make_trip_record(3, seconds=-1),
    ]
    second_batch = [
        make_trip_record(0, total_amount=20.0, ingestion_ts=MARCH),
        make_trip_record(4, cbd_congestion_fee=0.75, ingestion_ts=MARCH),
    ]
    run_batch(
        warehouse,
        "02",
        deliveries(
            spark,
            *first_batch,
            make_trip_record(5),
            make_trip_record(6, pulocationid=3),
        ),
        zones_df,
    )
    run_batch(warehouse, "03", deliveries(spark, *second_batch))
    assert get_trip_totals(warehouse) == [12.0] * 5 + [20.0]
    assert values(
        warehouse[SILVER_TRIPS].rows().dropna(subset="cbd_congestion_fee"),
        "cbd_congestion_fee",
    ) == [0.75]
    assert values(warehouse[REJECTED_TRIPS].rows(), "reason") == ["inverted"]
    (file,) = tmp_path.glob(f"*/gold/fact_trips/*{FEBRUARY.date()}/*/*.parquet")
    keys = pq.ParquetFile(file).read()["pickup_location_key"].to_pylist()
    assert keys == sorted(keys)

    snapshots = [warehouse[spec].rows().toArrow() for spec in TABLES]
    restarted = Warehouse(spark, str(warehouse.location), "rerun")
    run_batch(restarted, "02", deliveries(spark, *first_batch), zones_df)
    for spec, snapshot in zip(TABLES, snapshots):
        assert_same_rows(restarted[spec].rows(), snapshot)


def test_rolled_back_load_stays_excluded_from_downstream_layers(spark, warehouse):
    good_rows = [make_trip_record(0), make_trip_record(1, total_amount=5.0)]
    bad_rows = [
        make_trip_record(0, total_amount=99.0),
        make_trip_record(1, total_amount=5.0),
        make_trip_record(MINUTES_PER_DAY, total_amount=99.0),
    ]
    run_batch(
        warehouse,
        "both",
        deliveries(
            spark, *good_rows, *(row | {"ingestion_ts": MARCH} for row in bad_rows)
        ),
    )
    summary = warehouse.create(marts.DAILY_SUMMARY)[marts.DAILY_SUMMARY]
    marts.refresh_daily_summary(summary, warehouse[SILVER_TRIPS].read())

    rebuilt_partitions_df = revisions.withdraw(warehouse, MARCH, APRIL)
    assert collect_sorted_tuples(rebuilt_partitions_df) == [
        (FEBRUARY.date(), 0, 2),
        (MARCH.date(), 3, 0),
    ]
    assert collect_sorted_tuples(summary.rows(), "trips", "revenue") == [(2, 17.0)]
    assert revisions.withdraw(warehouse, MARCH, APRIL).isEmpty()

    maintenance.compact_bronze(warehouse)
    run_batch(warehouse, "nothing")
    assert get_trip_totals(warehouse) == [5.0, 12.0]
    assert warehouse[BRONZE_TRIPS].rows().count() == 5


def test_rollback_does_not_advance_watermark_past_pending_bronze_loads(
    spark, warehouse
):
    run_batch(
        warehouse, "bad", deliveries(spark, make_trip_record(0, total_amount=99.0))
    )
    pending_rows = make_trip_record(
        1, total_amount=5.0, ingestion_ts=MARCH
    ), make_trip_record(0, ingestion_ts=APRIL)
    run_batch(warehouse, "waiting", deliveries(spark, *pending_rows), through="bronze")
    revisions.withdraw(warehouse, FEBRUARY, MARCH)
    run_batch(warehouse, "nothing")
    assert get_trip_totals(warehouse) == [5.0, 12.0]


def test_archive_older_than_watermark_requires_backfill(spark, warehouse):
    run_batch(
        warehouse,
        "live",
        deliveries(
            spark,
            make_trip_record(0, ingestion_ts=MARCH),
            make_trip_record(1, ingestion_ts=APRIL),
        ),
    )
    historical_rows = [
        make_trip_record(0, ingestion_ts=MARCH),
        make_trip_record(1),
        make_trip_record(2),
    ]
    archive_df = deliveries(
        spark,
        *(row | {"total_amount": 7.0, "source_file": "z"} for row in historical_rows),
    )
    bronze.store_deliveries(warehouse, archive_df.where("file_row > 1"), "stray")
    run_batch(warehouse, "nothing")
    unmerged_df = find_unmerged_trips(
        warehouse[BRONZE_TRIPS].read(), warehouse[SILVER_TRIPS].read()
    )
    assert collect_sorted_tuples(unmerged_df) == [(FEBRUARY, 1, 0)]

    assert collect_sorted_tuples(
        revisions.add_archive(warehouse, "archive", archive_df)
    ) == [(FEBRUARY.date(), 0, 1)]
    assert get_trip_totals(warehouse) == [7.0, 12.0, 12.0]
    assert revisions.add_archive(warehouse, "archive", archive_df).isEmpty()


def test_late_zone_repair_is_idempotent_and_only_fills_missing_keys(spark, warehouse):
    trips_df = deliveries(
        spark,
        make_trip_record(0),
        make_trip_record(1, pulocationid=9, dolocationid=None),
    )
    run_batch(warehouse, "trips", trips_df, create_zones_df(spark, make_zone_record(1)))
    run_batch(
        warehouse,
        "zones",
        zones=create_zones_df(spark, make_zone_record(2, stamp=MARCH)),
    )
    fact_table = warehouse[FACT_TRIPS]
    silver_df = warehouse[SILVER_TRIPS].read()
    other_columns_before = (
        fact_table.read().drop("dropoff_location_key", WRITE_ID).toArrow()
    )

    repairs_df = maintenance.repair_location_keys(warehouse, silver_df)
    assert collect_sorted_tuples(repairs_df, "pickup_repaired", "dropoff_repaired") == [
        (False, True)
    ]
    assert values(fact_table.rows(), "dropoff_location_key") == [
        None,
        str(fingerprint64("2")),
    ]
    assert_same_rows(
        fact_table.read().drop("dropoff_location_key", WRITE_ID), other_columns_before
    )
    assert maintenance.repair_location_keys(warehouse, silver_df).isEmpty()


def test_compaction_keeps_latest_copy_of_each_version(spark, warehouse):
    extras = [0.0, NAN, -0.0, None, NAN, None]
    rows = [
        make_trip_record(extra=extra, ingestion_ts=FEBRUARY + timedelta(day))
        for day, extra in enumerate(extras)
    ]
    table = warehouse.create(BRONZE_TRIPS)[BRONZE_TRIPS]
    bronze.append_trips(table, deliveries(spark, *rows))
    expected_trips = silver.current_trips(table.read()).toArrow()

    maintenance.compact_bronze(warehouse)
    assert values(table.rows(), "file_row") == [3, 5, 6]
    assert_same_rows(silver.current_trips(table.read()), expected_trips)
    compacted_files = set(table.read().inputFiles())
    maintenance.compact_bronze(warehouse)
    assert set(table.read().inputFiles()) == compacted_files


def test_summary_regroups_corrected_trip_without_rewriting_other_months(
    spark, warehouse
):
    table = warehouse.create(marts.DAILY_SUMMARY)[marts.DAILY_SUMMARY]
    rows = [
        make_trip_record(-31 * MINUTES_PER_DAY),
        make_trip_record(0, ingestion_ts=MARCH),
    ]
    marts.refresh_daily_summary(table, silver_trips(spark, *rows))
    december_files = {file for file in table.read().inputFiles() if "2024-12" in file}
    corrected_row = make_trip_record(
        0, payment_type=2, total_amount=9.0, ingestion_ts=APRIL
    )
    marts.refresh_daily_summary(table, silver_trips(spark, *rows, corrected_row))
    assert collect_sorted_tuples(table.rows().drop("pickup_date")) == [
        ("Cash", 1, 9.0),
        ("Credit card", 1, 12.0),
    ]
    assert december_files and december_files < set(table.read().inputFiles())


def test_export_overwrites_previous_export(spark, warehouse):
    table = warehouse.create(marts.WIDE_TRIPS)[marts.WIDE_TRIPS]
    zones_df = silver.clean_zones(create_zones_df(spark, make_zone_record(1)))
    marts.export_wide_trips(
        table,
        silver_trips(
            spark, make_trip_record(-31 * MINUTES_PER_DAY), make_trip_record(0)
        ),
        zones_df,
    )
    marts.export_wide_trips(
        table, silver_trips(spark, make_trip_record(0, total_amount=9.0)), zones_df
    )
    assert collect_sorted_tuples(
        table.rows(), "pickup_zone", "dropoff_zone", "total_amount"
    ) == [("Zone 1", None, 9.0)]


def test_integrity_checks_detect_each_injected_violation(spark):
    trips_df = materialize(
        silver_trips(
            spark, *(make_trip_record(index, extra=float(index)) for index in range(4))
        )
    )
    zones_df = silver.clean_zones(
        create_zones_df(spark, make_zone_record(1), make_zone_record(2))
    )
    dimensions = (
        gold.build_date_rows(trips_df),
        gold.build_location_rows(zones_df),
        gold.build_payment_rows(trips_df),
    )
    dates_df, locations_df, payments_df = map(materialize, dimensions)
    fact_df = materialize(
        gold.build_fact_rows(trips_df, dates_df, locations_df, payments_df)
    )
    assert (
        checks.get_invariant_violations(
            checks.check_star_integrity(
                gold.Star(fact_df, dates_df, locations_df, payments_df), trips_df
            )
        )
        == {}
    )

    invalid_key_exprs = {
        "payment_type_key": when(col("extra") != 2, col("payment_type_key")),
        "pickup_date_key": when(col("extra") == 3, 19990101).otherwise(
            col("pickup_date_key")
        ),
    }
    corrupted_fact_df = (
        fact_df.where("extra != 0")
        .union(fact_df.where("extra = 1"))
        .withColumns(invalid_key_exprs)
    )
    star = gold.Star(
        corrupted_fact_df,
        dates_df.union(dates_df),
        locations_df,
        payments_df.union(payments_df),
    )
    assert checks.get_invariant_violations(
        checks.check_star_integrity(star, trips_df)
    ) == dict.fromkeys(checks.INVARIANTS, 1)
