"""Streams reach the batch result although rows arrive in random order and a stored batch is delivered again."""

import shutil
import time
from concurrent.futures import wait
from contextlib import nullcontext
from pathlib import Path
from threading import Lock

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from farehouse import schemas
from farehouse.functions.times import utc_now
from farehouse.plans.inputs import Inputs
from farehouse.quality.deliveries import count_stored_rows
from farehouse.streaming import demand, drain, files, ingest, monitor, revenue, watch
from farehouse.warehouse import Warehouse, gold, silver
from farehouse.warehouse.catalog import (
    BRONZE_TRIPS,
    DIM_LOCATIONS,
    FACT_TRIPS,
    REJECTED_TRIPS,
    SILVER_TRIPS,
)
from tests.compare import assert_same_rows, run_reference_sql, collect_sorted_tuples
from tests.rows import (
    MARCH,
    make_trip_record,
    write_trip_file,
    make_zone_record,
    create_zones_df,
)

# Each job and its table, by the SQL statement that gives the table's final rows.
STREAMING_TABLES = {
    "stream_hourly_zone_demand": (demand.hourly_demand, demand.HOURLY_DEMAND),
    "stream_zone_busy_periods": (demand.busy_periods, demand.BUSY_PERIODS),
    "stream_borough_revenue": (revenue.borough_revenue, revenue.BOROUGH_REVENUE),
    "stream_reversal_match": (revenue.reversal_matches, revenue.REVERSAL_MATCHES),
    "stream_quality_monitor": (monitor.vendor_faults, monitor.VENDOR_FAULTS),
}


def fail_once_before_commit(foreach_batch):
    """`foreachBatch` for jobs that die after they have stored their second batch, before Spark records it as done."""
    # PySpark sets up its callbacks on first use, without a lock of its own.
    one_at_a_time = Lock()

    def register(writer, store):
        died = []

        def store_and_die(batch, number):
            store(batch, number)
            if number == 1 and not died:
                died.append(number)
                raise RuntimeError("stopped by the test")

        with one_at_a_time:
            return foreach_batch(writer, store_and_die)

    return register


def stream_trips_in_batches(
    writer: DataStreamWriter, trips: pa.Table, inbox: Path
) -> None:
    """Deal the trips at random into three files of falling size, and start the job anew for each."""
    file_of_row = np.random.default_rng(1).choice(
        3, trips.num_rows, p=[0.55, 0.35, 0.1]
    )
    for number in range(3):
        pq.write_table(trips.filter(file_of_row == number), inbox / f"{number}.parquet")
        with (
            pytest.raises(StreamingQueryException, match="stopped by the test")
            if number == 1
            else nullcontext()
        ):
            drain(writer)


@pytest.fixture(scope="module")
def warehouse_after(spark, awkward_dir, tmp_path_factory, pool):
    """The warehouse that a job leaves once it has been fed."""
    inputs = Inputs(spark, str(awkward_dir))
    trips = pq.read_table(awkward_dir / "trip_records.parquet")

    def run(job, folder: Path) -> Warehouse:
        warehouse = Warehouse(spark, folder / "warehouse")
        inbox = folder / "inbox"
        inbox.mkdir()
        if job is ingest.into_star:
            gold.load_locations(
                warehouse.create(DIM_LOCATIONS)[DIM_LOCATIONS], inputs.silver_zones
            )
        zones = [inputs.zones] if job is revenue.borough_revenue else []
        stream_trips_in_batches(
            job(watch(spark, str(inbox), files_per_batch=1), warehouse, *zones),
            trips,
            inbox,
        )
        return warehouse

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            DataStreamWriter,
            "foreachBatch",
            fail_once_before_commit(DataStreamWriter.foreachBatch),
        )
        patch.setattr(files, "BATCHES_PER_MERGE", 1)
        jobs = [ingest.into_star, *(job for job, _ in STREAMING_TABLES.values())]
        started = {
            job: pool.submit(run, job, tmp_path_factory.mktemp(job.__name__))
            for job in jobs
        }
        wait(started.values())
    return lambda job: started[job].result()


def test_all_layers(warehouse_after, awkward_dir):
    warehouse = warehouse_after(ingest.into_star)
    stored = count_stored_rows(
        warehouse[BRONZE_TRIPS].rows(), warehouse[REJECTED_TRIPS].rows()
    )
    assert_same_rows(stored, run_reference_sql(awkward_dir, "stream_bronze_load"))
    assert_same_rows(
        warehouse[SILVER_TRIPS].rows(),
        run_reference_sql(awkward_dir, "silver_trips_merge"),
    )
    assert_same_rows(
        warehouse[FACT_TRIPS].rows(),
        run_reference_sql(awkward_dir, "gold_fact_trips_merge"),
    )


@pytest.mark.parametrize("statement", STREAMING_TABLES)
def test_live_table(warehouse_after, awkward_dir, statement):
    job, spec = STREAMING_TABLES[statement]
    assert_same_rows(
        warehouse_after(job)[spec].rows(), run_reference_sql(awkward_dir, statement)
    )


def test_a_corrected_absurd_total_leaves_no_trace_in_the_revenue(
    spark, warehouse, tmp_path
):
    zones = silver.clean_zones(create_zones_df(spark, make_zone_record(1)))
    batches = [
        make_trip_record(0, total_amount=1e30),
        make_trip_record(1, total_amount=5.25),
    ], [make_trip_record(0, ingestion_ts=MARCH)]
    for number, records in enumerate(batches):
        write_trip_file(tmp_path / f"inbox/{number}.parquet", records)
        drain(
            revenue.borough_revenue(
                watch(spark, str(tmp_path / "inbox")), warehouse, zones
            )
        )
    assert collect_sorted_tuples(
        warehouse[revenue.BOROUGH_REVENUE].rows().drop("pickup_month")
    ) == [("North", 2, 17.25)]


def test_a_stream_that_lost_its_checkpoint_neither_skips_nor_doubles_trips(
    spark, warehouse, tmp_path
):
    for minute in (0, 1):
        write_trip_file(
            tmp_path / f"inbox/{minute}.parquet", [make_trip_record(minute)]
        )
        drain(demand.hourly_demand(watch(spark, str(tmp_path / "inbox")), warehouse))
        shutil.rmtree(tmp_path / "trip warehouse/_streams")
    assert collect_sorted_tuples(
        warehouse[demand.HOURLY_DEMAND].rows(), "trips", "busy_seconds"
    ) == [(2, 1200)]


def test_plain_files_are_stamped_on_arrival(spark, warehouse, tmp_path):
    write_trip_file(
        tmp_path / "inbox/plain.parquet", [make_trip_record()], schemas.SOURCE
    )
    started = utc_now()
    drain(ingest.into_bronze(watch(spark, str(tmp_path / "inbox")), warehouse))
    (row,) = warehouse[BRONZE_TRIPS].rows().collect()
    assert started <= row.ingestion_ts <= utc_now()
    assert row.source_file.endswith("plain.parquet") and row.file_row == 1


def test_one_more_row_reads_no_other_month_and_no_amounts_of_other_trips(
    spark, warehouse, tmp_path, monkeypatch
):
    zones = silver.clean_zones(create_zones_df(spark, make_zone_record(1)))
    inbox = str(tmp_path / "inbox")
    write_trip_file(
        tmp_path / "inbox/history.parquet",
        [make_trip_record(-days * 24 * 60) for days in range(100)],
    )
    drain(revenue.borough_revenue(watch(spark, inbox), warehouse, zones))
    # The files of all other months are deliberately ruined, so that reading any of them fails.
    others = list(tmp_path.glob("trip*/*/*/pickup_month=2024*/**/*.parquet"))
    for file in others:
        file.write_bytes(b"ruined")
    folded, count_amounts = [], revenue._count_amounts

    def watched(zones, entries, stored):
        folded.append(entries.count())
        return count_amounts(zones, entries, stored)

    monkeypatch.setattr(revenue, "_count_amounts", watched)
    write_trip_file(
        tmp_path / "inbox/late.parquet",
        [make_trip_record(0, total_amount=20.0, ingestion_ts=MARCH)],
    )
    drain(revenue.borough_revenue(watch(spark, inbox), warehouse, zones))
    january = (
        warehouse[revenue.BOROUGH_REVENUE]
        .rows()
        .where("pickup_month = DATE '2025-01-01'")
    )
    assert (
        others
        and folded == [1]
        and collect_sorted_tuples(january, "trips", "revenue")
        == [(15, 14 * 12.0 + 20.0)]
    )


def test_a_retried_batch_reaches_a_named_table_once(spark, tmp_path, monkeypatch):
    spark.sql(
        "CREATE TABLE streamed (Ingestion_TS timestamp, extra double) USING parquet"
    )
    for number in range(3):
        write_trip_file(
            tmp_path / f"inbox/{number}.parquet",
            [make_trip_record(extra=1.0)] * 2 + [make_trip_record(seconds=-1)],
        )
    monkeypatch.setattr(
        DataStreamWriter,
        "foreachBatch",
        fail_once_before_commit(DataStreamWriter.foreachBatch),
    )
    started = time.time()
    for outcome in (
        pytest.raises(StreamingQueryException),
        nullcontext(),
        nullcontext(),
    ):
        with outcome:
            ingest.load_feeds(
                spark,
                [str(tmp_path / "inbox")],
                "streamed",
                str(tmp_path / "state"),
                files_per_batch=1,
            )
        monkeypatch.undo()
    stored = collect_sorted_tuples(
        spark.table("streamed").selectExpr("double(ingestion_ts)", "extra")
    )
    assert len(stored) == 6 and all(
        started <= stamp <= time.time() and extra == 1.0 for stamp, extra in stored
    )
