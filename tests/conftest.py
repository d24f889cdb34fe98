import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from farehouse.session import build_session
from farehouse.warehouse import Warehouse
from tests.awkward import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        # Use a time zone with DST to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.sql.ui.retainedExecutions": "10",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(data_root, tmp_path_factory) -> Path:
    """Return a directory containing the smallest input tables plus edge-case rows."""
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_root / "sf0.001", output_dir)
    return output_dir


@pytest.fixture(scope="module")
def pool():
    """Provide a thread pool to run a module's slow jobs concurrently, since small inputs leave most cores idle."""
    executor = ThreadPoolExecutor(4)
    yield executor
    executor.shutdown(cancel_futures=True)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    """Return a warehouse with no tables created yet. The space in its path checks that paths are not re-encoded."""
    return Warehouse(spark, tmp_path / "trip warehouse")
