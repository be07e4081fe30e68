"""Shared fixtures: the Spark session and the data folders for end-to-end job tests."""

import os
from pathlib import Path

import pytest

from spokewise.operators import skew
from spokewise.session import build_session
from spokewise.sources.store import Store
from tests.support.awkward import generate_edge_case_tables
from tests.support.awkward_records import generate_price_and_archive_tables
from tests.support.tables import DataFolder


def pytest_addoption(parser):
    parser.addoption(
        "--data",
        action="append",
        help="run whole jobs on this folder under TEST_DATA_DIR, on 'empty' or on 'awkward-<seed>'",
    )


def pytest_generate_tests(metafunc):
    if "data" in metafunc.fixturenames:
        dataset_names = metafunc.config.getoption("data") or ["sf0.01", "awkward-1"]
        metafunc.parametrize("data", dataset_names, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        # A time zone with DST and a half-hour offset exposes any dependence on local time.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data():
    """Return the directory containing the sample tables for each scale factor."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data(request, tmp_path_factory):
    name = request.param
    if name == "empty":
        return DataFolder.create(tmp_path_factory.mktemp(name))
    if name.startswith("awkward-"):
        return create_edge_case_folder(
            tmp_path_factory.mktemp(name), int(name.removeprefix("awkward-"))
        )
    return DataFolder(request.getfixturevalue("sample_data") / name)


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return create_edge_case_folder(tmp_path_factory.mktemp("awkward"), seed=2)


def create_edge_case_folder(folder, seed):
    tables = generate_edge_case_tables(seed)
    return DataFolder.create(
        folder, **tables, **generate_price_and_archive_tables(seed, tables["trips"])
    )


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def settings(spark):
    """Yield a function that overrides a Spark config value for the duration of the test."""
    original_values = {}

    def set_conf(name, value):
        original_values.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_values.items():
        spark.conf.set(name, value)


@pytest.fixture
def many_tasks(settings):
    """Disable AQE partition coalescing so small tables run across many tasks, as large ones do."""
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    settings("spark.sql.shuffle.partitions", "11")


@pytest.fixture
def without_broadcasts(monkeypatch, settings):
    """Disable broadcast joins and lower the salting threshold so common keys count as skewed."""
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 5)
