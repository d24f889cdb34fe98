"""Tests that jobs with per-task sorts or aggregations use small partitions and restore the session config."""

import pytest

from farehouse.operators import tasks
from farehouse.operators.tasks import MAX_PARTITION_BYTES_CONF, small_tasks
from farehouse.plans import dashboards
from farehouse.warehouse import Warehouse, bronze
from farehouse.warehouse.catalog import BRONZE_TRIPS
from tests.rows import make_trip_record, write_trip_file


@pytest.fixture
def roomy(spark, tmp_path, monkeypatch):
    """Write three trip files and return a session that reads them in one task, with TASK_BYTES sized to one file."""
    for index in range(3):
        write_trip_file(
            file := tmp_path / f"trip_records.parquet/{index}.parquet",
            [make_trip_record(index)],
        )
    monkeypatch.setattr(tasks, "TASK_BYTES", file.stat().st_size + 100)
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", 1)
    session.conf.set(MAX_PARTITION_BYTES_CONF, "1g")
    return session


@pytest.mark.parametrize(
    ("own", "inside"), [(None, str(2**24)), ("128MB", str(2**24)), ("64k", "64k")]
)
def test_overlapping_contexts_only_lower_config_and_restore_it_on_last_exit(
    spark, own, inside
):
    session = spark.newSession()
    if own:
        session.conf.set(MAX_PARTITION_BYTES_CONF, own)
    first_context = small_tasks(session, MAX_PARTITION_BYTES_CONF)
    first_context.__enter__()
    with small_tasks(session, MAX_PARTITION_BYTES_CONF):
        first_context.__exit__(None, None, None)
        assert session.conf.get(MAX_PARTITION_BYTES_CONF) == inside
    assert session.conf.get(MAX_PARTITION_BYTES_CONF, None) == own


def test_bronze_load_is_split_into_small_tasks(roomy, tmp_path):
    table = Warehouse(roomy, tmp_path / "warehouse").create(BRONZE_TRIPS)[BRONZE_TRIPS]
    bronze.load_trip_files(str(tmp_path / "trip_records.parquet"), table)
    assert len(table.segments()) == table.rows().count() == 3
    assert roomy.conf.get(MAX_PARTITION_BYTES_CONF) == "1g"


def collect_rows_and_max_tasks(session, job, input_dir) -> tuple[list, int]:
    """Run a job and return its rows and the maximum task count across its stages."""
    sc = session.sparkContext
    tracker = session.sparkContext.statusTracker()
    session.conf.set("spark.sql.shuffle.partitions", 1)
    sc.setLocalProperty("spark.jobGroup.id", str(input_dir))
    rows = job(session, str(input_dir)).collect()
    sc.setLocalProperty("spark.jobGroup.id", None)
    job_infos = map(tracker.getJobInfo, tracker.getJobIdsForGroup(str(input_dir)))
    stages = (
        tracker.getStageInfo(stage_id)
        for job_info in job_infos
        for stage_id in job_info.stageIds
    )
    return rows, max(stage.numTasks for stage in stages if stage)


def test_dropoff_to_next_pickup_runs_in_small_tasks(roomy, tmp_path):
    rows, max_tasks = collect_rows_and_max_tasks(
        roomy, dashboards.dropoff_to_next_pickup, tmp_path
    )
    assert ([row.dropoffs for row in rows], max_tasks) == ([3], 3)
