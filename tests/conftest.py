"""Fixtures for the shared Spark session and the input datasets used in query tests."""

import os

import pytest

from faresift.operators import joins, running
from faresift.plans import itineraries, stores
from faresift.session import build_session
from tests.support.made_up import write_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a cluster-like local session: tasks are retried and workers lack this package."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.driver.memory": "4g",
        # Test inputs are too small for the optimizing JIT compiler to pay off.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "true",
        # This time zone has a DST transition on 2026-03-29, which must not affect any result.
        "spark.sql.session.timeZone": "Europe/Berlin",
    }
    with pytest.MonkeyPatch.context() as patch:
        patch.chdir(tmp_path_factory.mktemp("workers"))
        session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tables_root():
    """Return the root folder of the sample datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(tables_root):
    """Return the folder of realistic sample tables."""
    return os.path.join(tables_root, "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Return a folder of small synthetic tables with ties, nulls, duplicates and hot keys."""
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Return a folder in which every table is empty."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def tiny_parts(monkeypatch):
    """Lower the skew thresholds so that small groups are split like hot keys."""
    monkeypatch.setattr(joins, "ROWS_PER_PART", 3)
    monkeypatch.setattr(joins, "MAX_SPLIT_KEYS", 4)
    monkeypatch.setattr(running, "BLOCK_BITS", 3)
    monkeypatch.setattr(itineraries, "LANDINGS_PER_BUCKET", 1)
    monkeypatch.setattr(stores, "ROWS_PER_MERGE", 3)


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request):
    """Parametrize a test over the sample and edge case datasets."""
    if request.param == "awkward":
        request.getfixturevalue("tiny_parts")
    return request.getfixturevalue(f"{request.param}_dir")
