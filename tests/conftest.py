import os
from pathlib import Path

import pytest

from tests.awkward import write_edge_case_tables
from tickloom.session import build_session

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session in UTC+05:45 to expose any dependence on the session time zone."""
    options = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        "spark.sql.maxMetadataStringLength": "2000",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[4]", options)
    session.sparkContext.setLogLevel("ERROR")
    return session


def _get_sample_path(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def sample_dir():
    return _get_sample_path("sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir():
    return _get_sample_path("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    path = str(tmp_path_factory.mktemp("awkward"))
    write_edge_case_tables(path)
    return path


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def folder(tmp_path):
    """Return the path of an empty data directory."""
    return str(tmp_path)
