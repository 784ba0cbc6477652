"""Shared Spark session and test data fixtures."""

import os

import pytest

from panelrates.session import get_local_session
from tests.awkward_tables import generate_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark():
    return get_local_session(cores=8, memory="6g")


@pytest.fixture(scope="session")
def data_folder():
    """Root directory of the generated tables at each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_folder(data_folder):
    """Generated tables with about 30,000 panel rows."""
    return os.path.join(data_folder, "sf0.01")


@pytest.fixture(scope="session")
def small_folder(data_folder):
    """Generated tables with about 3,000 panel rows."""
    return os.path.join(data_folder, "sf0.001")


@pytest.fixture(scope="session")
def awkward_folder(spark, tmp_path_factory):
    """Small edge-case tables with nulls, ties, duplicates and skewed keys."""
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture
def configure(spark):
    """Override the Spark session config for one test."""
    original_conf = {}

    def set_conf(settings):
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def many_partitions(configure):
    """Disable partition coalescing and automatic broadcast joins so that small tables behave like large ones."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
