"""Test the physical plan properties that jobs rely on at scale."""

import re

import pytest

from farehouse.plans import dashboards, studies
from farehouse.plans.inputs import Inputs
from farehouse.warehouse import bronze
from farehouse.warehouse.catalog import BRONZE_TRIPS
from tests.compare import get_physical_plan


@pytest.fixture
def inputs(spark, awkward_dir) -> Inputs:
    return Inputs(spark, str(awkward_dir))


def get_plan_operators(plan: str) -> list[str]:
    """Return the plan's operator names in bottom-up order, starting with the scans."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_bronze_append_does_not_shuffle(inputs, warehouse, monkeypatch):
    table = warehouse.create(BRONZE_TRIPS)[BRONZE_TRIPS]
    inserted_dfs = []
    monkeypatch.setattr(
        table, "insert", lambda rows, write_id: inserted_dfs.append(rows)
    )
    bronze.append_trips(table, inputs.deliveries)
    [df] = inserted_dfs
    assert get_plan_operators(get_physical_plan(df)) == [
        "Scan",
        "ColumnarToRow",
        "Filter",
        "Project",
    ]


def test_trips_are_partially_deduplicated_before_single_shuffle(inputs):
    operators = get_plan_operators(get_physical_plan(inputs.trips))
    assert operators.count("Exchange") == 1
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


def test_reports_prune_columns_and_push_down_filters(spark, awkward_dir):
    plan = get_physical_plan(
        dashboards.revenue_by_payment_weekend(spark, str(awkward_dir))
    )
    (read_schema,) = re.findall(r"ReadSchema: (.*)", plan)
    assert (
        "tip_amount" in read_schema
        and "fare_amount" not in read_schema
        and "store_and_fwd_flag" not in read_schema
    )
    assert "md5" not in plan
    assert (
        "IsNotNull(lpep_pickup_datetime)" in re.search(r"PushedFilters: (.*)", plan)[1]
    )


@pytest.fixture
def unaided(spark):
    """Return a session with automatic broadcast joins disabled to simulate production-sized inputs."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


def test_monthly_borough_report_scans_trips_once(unaided, awkward_dir):
    plan = get_physical_plan(
        dashboards.trips_by_month_borough(unaided, str(awkward_dir))
    )
    assert len(re.findall("ReadSchema: .*lpep_pickup_datetime", plan)) == 1


@pytest.mark.parametrize(
    "job", [dashboards.route_duration_outliers, studies.trip_anomaly_scores]
)
def test_group_statistics_are_broadcast_joined_without_shuffle(
    unaided, awkward_dir, job
):
    operators = get_plan_operators(get_physical_plan(job(unaided, str(awkward_dir))))
    assert "BroadcastHashJoin" in operators and "Exchange" not in operators
