"""Test table definitions, transactional writes, high-water marks and upserts."""

import random
import time
import uuid
from datetime import date

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import lit

from farehouse.functions.times import EPOCH, utc_now
from farehouse.operators import joins, lease
from farehouse.operators.incremental import (
    filter_after_watermark,
    filter_from_watermark,
    high_water_mark,
    possible_matches,
)
from farehouse.operators.journal import OpenWrite
from farehouse.operators.tables import Table, TableSpec, WriteConflict
from farehouse.operators.upsert import count_partition_moves, upsert
from farehouse.warehouse import Warehouse
from farehouse.warehouse.catalog import (
    BRONZE_ZONES,
    FACT_TRIPS,
    LAYERS,
    TABLES,
    MissingTable,
)
from tests.compare import get_physical_plan, collect_sorted_tuples, values
from tests.rows import APRIL, FEBRUARY, MARCH, create_df

ITEMS_SPEC = TableSpec(
    "silver",
    "items",
    "A test's table",
    {
        "id": "bigint",
        "text": "string",
        "ingestion_ts": "timestamp_ntz",
        "ingestion_date": "date",
    },
    partition_by=("ingestion_date",),
)


@pytest.fixture
def items(spark):
    return lambda *rows: create_df(
        spark, [(*row, row[-1].date()) for row in rows], **ITEMS_SPEC.columns
    )


@pytest.fixture
def table(warehouse, items) -> Table:
    table = warehouse.create(ITEMS_SPEC)[ITEMS_SPEC]
    table.append(items((1, "a", FEBRUARY), (2, "b", MARCH), (3, "c", MARCH)))
    return table


def merge(table: Table, rows):
    return upsert(table, rows, "id", ["ingestion_ts"])


def get_partition_files(table: Table, partition_date: date) -> set[str]:
    return {file for file in table.read().inputFiles() if str(partition_date) in file}


def read_texts_from_parquet(table: Table) -> list[str]:
    return values(table.spark.read.parquet(str(table.location)), "text")


def stop(*_) -> None:
    raise KeyboardInterrupt


def test_create_sets_descriptions_schemas_and_partitioning(spark, warehouse):
    warehouse.create()
    for layer, description in LAYERS.items():
        assert (
            spark.catalog.getDatabase(warehouse.database(layer)).description
            == description
        )
    for spec in TABLES:
        assert (
            spark.catalog.getTable(warehouse[spec].name).description == spec.description
        )
        assert warehouse[spec].rows().dtypes == list(spec.columns.items())
    columns = spark.catalog.listColumns(warehouse[FACT_TRIPS].name)
    assert [column.name for column in columns if column.isPartition] == [
        "ingestion_date",
        "write_id",
    ]


def test_zone_ingestion_ts_defaults_to_current_utc_time(spark, warehouse):
    table = warehouse.create(BRONZE_ZONES)[BRONZE_ZONES]
    start_time = utc_now()
    spark.sql(f"INSERT INTO {table.name} (locationid, batch_id) VALUES (1, 'manual')")
    assert start_time <= table.rows().first().ingestion_ts <= utc_now()


def test_existing_data_can_be_registered_under_another_warehouse_name(
    spark, warehouse, table
):
    registered_table = Warehouse(spark, str(warehouse.location), "adopter").existing(
        ITEMS_SPEC
    )
    assert registered_table.name != table.name
    assert collect_sorted_tuples(registered_table.rows()) == collect_sorted_tuples(
        table.rows()
    )


def test_replaced_table_stays_empty(spark, warehouse, table):
    assert warehouse.create(ITEMS_SPEC)[ITEMS_SPEC].rows().count() == 3
    warehouse.create(ITEMS_SPEC, replace=True)
    assert table.rows().isEmpty()
    assert (
        Warehouse(spark, str(warehouse.location), "after_replace")
        .existing(ITEMS_SPEC)
        .rows()
        .isEmpty()
    )


def test_missing_table_is_not_created_implicitly(warehouse, items):
    with pytest.raises(MissingTable):
        warehouse.existing(ITEMS_SPEC)
    with pytest.raises(AnalysisException):
        warehouse[ITEMS_SPEC].append(items((1, "a", MARCH)))
    assert not warehouse.exists()


def test_append_rejects_column_type_mismatch(table, items):
    with pytest.raises(TypeError, match="id string"):
        table.append(items((4, "d", APRIL)).withColumn("id", lit("4")))


def test_only_inclusive_watermark_filter_rereads_latest_load(warehouse, table):
    assert high_water_mark(table) == MARCH
    assert values(filter_from_watermark(table.read(), table), "id") == [2, 3]
    assert values(filter_after_watermark(table.read(), table), "id") == []
    assert set(
        filter_from_watermark(table.read(), table).inputFiles()
    ) == get_partition_files(table, MARCH.date())
    assert (
        high_water_mark(warehouse.create(ITEMS_SPEC, replace=True)[ITEMS_SPEC]) == EPOCH
    )


def test_upsert_does_not_rewrite_unaffected_partitions(table, items):
    february_files = get_partition_files(table, FEBRUARY.date())
    merge(table, items((1, "tie", FEBRUARY), (2, "new", APRIL), (4, "d", APRIL)))
    assert collect_sorted_tuples(table.rows(), "id", "text") == [
        (1, "a"),
        (2, "new"),
        (3, "c"),
        (4, "d"),
    ]
    assert get_partition_files(table, FEBRUARY.date()) == february_files


def test_upsert_appends_to_partition_without_rewrite_until_compaction(table, items):
    files_before = set(table.read().inputFiles())
    february_files = get_partition_files(table, FEBRUARY.date())
    merge(table, items((4, "d", MARCH)))
    assert files_before < set(table.read().inputFiles())
    table.consolidate(most_writes=1)
    assert (
        len(get_partition_files(table, MARCH.date())) == 1
        and get_partition_files(table, FEBRUARY.date()) == february_files
    )
    assert values(table.rows(), "text") == ["a", "b", "c", "d"]


def test_upsert_drops_emptied_partition(table, items):
    updates = merge(table, items((1, "moved", MARCH)))
    assert table.partitions() == {(str(MARCH.date()),)}
    assert collect_sorted_tuples(count_partition_moves(table, updates)) == [
        (FEBRUARY.date(), 1, 0),
        (MARCH.date(), 0, 1),
    ]
    assert read_texts_from_parquet(table) == ["b", "c", "moved"]


def test_upsert_of_stale_rows_is_noop(table, items):
    files_before = set(table.read().inputFiles())
    assert merge(table, items((1, "tie", FEBRUARY), (2, "older", FEBRUARY))) == []
    assert set(table.read().inputFiles()) == files_before


@pytest.mark.parametrize(
    "most_broadcast_keys", [joins.MOST_BROADCAST_KEYS, 0], ids=["broadcast", "shuffled"]
)
def test_out_of_order_upserts_match_in_memory_reference(
    table, items, monkeypatch, most_broadcast_keys
):
    monkeypatch.setattr(joins, "MOST_BROADCAST_KEYS", most_broadcast_keys)
    rng, expected = random.Random(3), {
        row[0]: row
        for row in collect_sorted_tuples(table.rows().drop("ingestion_date"))
    }
    timestamps = [
        ts.replace(hour=hour) for ts in (FEBRUARY, MARCH, APRIL) for hour in (3, 20)
    ]
    for batch_id in range(3):
        rows = [
            (key, f"batch {batch_id}", rng.choice(timestamps))
            for key in rng.sample(range(30), 20)
        ]
        merge(table, items(*rows))
        expected |= {
            row[0]: row
            for row in rows
            if row[0] not in expected or row[2] > expected[row[0]][2]
        }
        assert collect_sorted_tuples(table.rows().drop("ingestion_date")) == sorted(
            expected.values()
        )


def test_possible_matches_filters_by_key_only_within_broadcast_limit(
    table, items, monkeypatch
):
    table.append(items(*((key, "b", APRIL) for key in range(4, 9))))
    batch_df = items((2, "b", APRIL), (30, "c", APRIL))
    assert values(possible_matches(table, batch_df, ["id"], "text"), "id") == [2]
    monkeypatch.setattr(joins, "MOST_BROADCAST_KEYS", 0)
    assert values(possible_matches(table, batch_df, ["id"], "text"), "id") == [
        2,
        3,
        4,
        5,
        6,
        7,
        8,
    ]


@pytest.mark.parametrize(
    "rebalance", [False, True], ids=["laid out already", "fills one partition"]
)
def test_small_upsert_does_not_shuffle_written_rows(
    table, items, monkeypatch, rebalance
):
    plans = []
    if rebalance:
        monkeypatch.setattr("farehouse.operators.upsert._MANY_ROWS", 1)
    monkeypatch.setattr(
        table, "insert", lambda rows, _: plans.append(get_physical_plan(rows))
    )
    upsert(table, items((2, "new", APRIL)), "id", ["ingestion_ts"], rebalance=rebalance)
    [plan] = plans
    assert "BroadcastHashJoin LeftAnti" in plan and " Exchange" not in plan


def test_write_interrupted_before_commit_is_rolled_back(table, items, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(OpenWrite, "commit", stop)
        merge(table, items((2, "new", APRIL)))
    assert "new" in read_texts_from_parquet(table)
    assert (
        values(table.rows(), "text") == ["a", "b", "c"]
        and high_water_mark(table) == MARCH
    )
    table.recover()
    assert read_texts_from_parquet(table) == ["a", "b", "c"]
    merge(table, items((2, "new", APRIL)))
    assert (
        values(table.rows(), "text")
        == read_texts_from_parquet(table)
        == ["a", "c", "new"]
    )


def test_write_interrupted_after_commit_is_fully_applied(
    spark, warehouse, table, items, monkeypatch
):
    monkeypatch.setattr(table, "_drop", stop)
    with pytest.raises(KeyboardInterrupt):
        merge(table, items((2, "new", APRIL)))
    reopened_table = Warehouse(spark, str(warehouse.location), "after_commit").existing(
        ITEMS_SPEC
    )
    assert "b" in read_texts_from_parquet(table)
    assert values(reopened_table.rows(), "text") == ["a", "c", "new"]
    reopened_table.recover()
    assert read_texts_from_parquet(table) == ["a", "c", "new"]


def test_recovery_discards_orphaned_task_output(table, items, monkeypatch):
    def crash_after_first_task(rows, write_id):
        task_dir = f"{table.location}/_temporary/0/task_202504050300_0001_m_000000"
        rows.drop("ingestion_date").write.parquet(
            f"{task_dir}/ingestion_date={APRIL.date()}/write_id={write_id}"
        )
        stop()

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(table, "insert", crash_after_first_task)
        table.append(items((4, "d", APRIL)))
    table.recover()
    table.append(items((4, "d", APRIL)))
    assert (
        values(table.rows(), "text")
        == read_texts_from_parquet(table)
        == ["a", "b", "c", "d"]
    )


def test_warehouse_name_cannot_be_reused_for_another_location(
    spark, warehouse, table, tmp_path
):
    with pytest.raises(ValueError, match="another name"):
        Warehouse(spark, tmp_path / "elsewhere", warehouse.name).create(ITEMS_SPEC)


def inject_before_commit(table: Table, monkeypatch, callback) -> None:
    """Patch the table to run `callback` after a write has stored its data files but before it commits."""
    original_insert = table.insert
    monkeypatch.setattr(
        table, "insert", lambda *args: (original_insert(*args), callback())
    )


def create_concurrent_warehouse(warehouse: Warehouse, patience: float = 0) -> Warehouse:
    return Warehouse(
        warehouse.spark, str(warehouse.location), f"other_{uuid.uuid4().hex}", patience
    )


@pytest.mark.parametrize(
    ("write", "texts"), [(merge, "a c new"), (Table.append, "a b c new")]
)
def test_active_write_allows_concurrent_reads_but_rejects_writes(
    warehouse, table, items, monkeypatch, write, texts
):
    concurrent_tables = []

    def attempt_concurrent_access() -> None:
        concurrent_tables.append(
            create_concurrent_warehouse(warehouse).open(ITEMS_SPEC)[ITEMS_SPEC]
        )
        assert values(concurrent_tables[0].rows(), "text") == ["a", "b", "c"]
        with pytest.raises(lease.LeaseUnavailable):
            merge(concurrent_tables[0], items((3, "later", APRIL)))

    inject_before_commit(table, monkeypatch, attempt_concurrent_access)
    write(table, items((2, "new", APRIL)))
    assert read_texts_from_parquet(table) == texts.split()
    merge(concurrent_tables[0], items((3, "later", APRIL)))
    assert (
        values(concurrent_tables[0].rows(), "text")
        == read_texts_from_parquet(table)
        == texts.replace("c", "later").split()
    )


@pytest.mark.parametrize("write", [merge, Table.append])
def test_writer_with_expired_lease_fails_without_data_loss(
    warehouse, table, items, monkeypatch, write
):
    monkeypatch.setattr(lease, "LAPSE_SECONDS", -10)
    inject_before_commit(
        table,
        monkeypatch,
        lambda: create_concurrent_warehouse(warehouse).open(ITEMS_SPEC),
    )
    with pytest.raises(WriteConflict):
        write(table, items((2, "new", APRIL)))
    assert (
        values(table.rows(), "text")
        == read_texts_from_parquet(table)
        == ["a", "b", "c"]
    )


def test_concurrent_run_waits_for_lease_renewed_past_initial_expiry(
    warehouse, table, items, monkeypatch, pool
):
    monkeypatch.setattr(lease, "LAPSE_SECONDS", 3)
    monkeypatch.setattr(lease, "_RENEWAL_SECONDS", 0.2)
    concurrent_table = create_concurrent_warehouse(warehouse, patience=120).existing(
        ITEMS_SPEC
    )
    with table.writing():
        recovery_future = pool.submit(concurrent_table.recover)
        time.sleep(5)
        assert not recovery_future.done()
        merge(table, items((2, "new", APRIL)))
    recovery_future.result()
    assert values(concurrent_table.rows(), "text") == ["a", "c", "new"]


def test_replacing_stale_segments_raises_write_conflict(warehouse, table, items):
    segments = table.segments()
    merge(
        create_concurrent_warehouse(warehouse).existing(ITEMS_SPEC),
        items((2, "new", APRIL)),
    )
    with pytest.raises(WriteConflict):
        table.replace(segments, items((9, "stale", APRIL)))
    assert read_texts_from_parquet(table) == ["a", "c", "new"]


def test_upsert_rewrites_only_affected_files_in_constant_number_of_jobs(
    spark, warehouse, table, items
):
    table.append(
        items(*((key, "old", MARCH) for key in range(10, 130))).repartition(12, "id"),
        rebalance=False,
    )
    reopened_table = create_concurrent_warehouse(warehouse).existing(ITEMS_SPEC)
    sc = spark.sparkContext

    def measure_upsert(keys: range) -> tuple[int, int]:
        files_before = set(reopened_table.read().inputFiles())
        job_group = uuid.uuid4().hex
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        merge(reopened_table, items(*((key, "new", APRIL) for key in keys)))
        sc.setLocalProperty("spark.jobGroup.id", None)
        return len(files_before - set(reopened_table.read().inputFiles())), len(
            sc.statusTracker().getJobIdsForGroup(job_group)
        )

    (small_batch_files, small_batch_jobs), (large_batch_files, large_batch_jobs) = (
        measure_upsert(range(10, 11)),
        measure_upsert(range(11, 100)),
    )
    assert (small_batch_files, large_batch_files) == (
        1,
        12,
    ) and large_batch_jobs <= small_batch_jobs + 1
