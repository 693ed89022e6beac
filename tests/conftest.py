import os
from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.support.compare import collect_rows
from tests.support.odd_rows import write_tables
from tests.support.world import Row, ReferenceDataset
from wildgrid import build_session
from wildgrid.sources.workspace import Workspace


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        help="check the jobs on this folder of tables instead of the small, awkward ones",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a local session. Its time zone is deliberately far from UTC, since no result may depend on it."""
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "Pacific/Kiritimati",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytest.ExitCode.USAGE_ERROR,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def world(request, data_root, tmp_path_factory) -> ReferenceDataset:
    if tables_option := request.config.getoption("--tables"):
        return ReferenceDataset(data_root / tables_option)
    tables_dir = tmp_path_factory.mktemp("tables")
    write_tables(data_root / "sf0.001", tables_dir)
    return ReferenceDataset(tables_dir)


@pytest.fixture(scope="session")
def run(spark, world) -> Callable[..., list[Row]]:
    """Run a job on the reference dataset and assert that its final plan has only equi-joins and no BatchEvalPython."""

    def run_job(job, **options) -> list[Row]:
        result_df = job(spark, world.folder, **options)
        rows = collect_rows(result_df)
        plan = result_df._jdf.queryExecution().executedPlan().toString()
        assert not any(
            node in plan
            for node in (
                "CartesianProduct",
                "BroadcastNestedLoopJoin",
                "BatchEvalPython",
            )
        )
        return rows

    return run_job


@pytest.fixture(scope="session")
def stored(spark, world) -> Callable[[str], list[Row]]:
    """Read a table that a job wrote to the reference dataset's workspace."""
    return lambda name: collect_rows(
        Workspace.for_input(spark, world.folder).read(name)
    )


@pytest.fixture
def workspace(spark, tmp_path) -> Workspace:
    return Workspace(spark, str(tmp_path / "workspace"))
