from __future__ import annotations

import os
import uuid

import pytest

from eventfold.session import build_session
from eventfold.sources import files
from eventfold.sources.catalog import Namespace
from tests.awkward import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a session whose time zone has a DST transition within the test data. Results must be unaffected."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
    }
    session = build_session("eventfold-tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _data_folder(name: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def data_dir() -> str:
    return _data_folder("sf0.01")


@pytest.fixture(scope="session")
def larger_data_dir() -> str:
    return _data_folder("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("awkward"))
    write_edge_case_tables(folder)
    return folder


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path / "job")


@pytest.fixture
def namespace(spark, tmp_path) -> Namespace:
    return Namespace(spark, f"test_{uuid.uuid4().hex}", str(tmp_path / "namespace"))


@pytest.fixture
def new_run(monkeypatch):
    """Return a callable that simulates a new process by resetting the library's record of the files it created."""
    return lambda: monkeypatch.setattr(files, "_OWN_PATHS", set())
