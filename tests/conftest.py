import os
from pathlib import Path

import pytest

from mailsift.operators import joins
from mailsift.session import build_session
from mailsift.sources.workspace import Workspace
from tests import awkward_tables
from tests.support import TABLE_SPECS, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace(spark, tmp_path / "work")


def get_test_data_path(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def data_dir():
    """Return the path to a supplied dataset large enough to train models on."""
    return get_test_data_path("sf0.01")


@pytest.fixture(scope="session")
def small_dir():
    return get_test_data_path("sf0.001")


@pytest.fixture(scope="session")
def large_dir():
    return get_test_data_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **awkward_tables.generate_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), **{name: [] for name in TABLE_SPECS}
    )


@pytest.fixture(params=["data_dir", "awkward_dir", "empty_dir"])
def any_dir(request):
    """Parametrize a test over the supplied, edge-case and empty datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def nothing_fits_broadcast(spark, monkeypatch):
    """Disable broadcast joins so every lookup uses the large-table code path."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
