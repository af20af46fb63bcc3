from __future__ import annotations

import os
from pathlib import Path

import pytest

from kerbside.session import build_session
from tests.support import run_jobs


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tables(data_root) -> str:
    """Return the input directory for end-to-end job tests. Set TEST_SCALE to select another scale factor."""
    return str(data_root / os.environ.get("TEST_SCALE", "sf0.01"))


@pytest.fixture(scope="session")
def small_tables(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def lakes(tmp_path_factory) -> Path:
    return tmp_path_factory.mktemp("lakes")


@pytest.fixture(scope="module")
def result_of(request, spark, tables, lakes):
    """Run the test module's ``JOBS`` on the test tables and return a function that gets a job's rows by name."""
    results = run_jobs(spark, tables, request.module.JOBS, lakes)
    return lambda name: results[name].result()


@pytest.fixture
def lake_dir(tmp_path) -> str:
    return str(tmp_path / "lake")


@pytest.fixture
def input_dir(tmp_path) -> Path:
    """Create an empty directory for tests that write their own input tables."""
    directory = tmp_path / "input"
    directory.mkdir()
    return directory
