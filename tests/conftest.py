"""Shared fixtures for the Spark session and test data directories."""

import pytest

from redletter.session import open_session
from redletter.sources.lake import Lake
from tests import odd_tables
from tests.support import get_test_data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a local Spark session that allows two attempts per task.

    The session time zone has had DST transitions that skip midnight, which must not affect results.
    """
    session = open_session(
        {
            "spark.master": "local[4,2]",
            "spark.driver.memory": "4g",
            "spark.log.level": "ERROR",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "America/Sao_Paulo",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        }
    )
    yield session
    session.stop()


@pytest.fixture
def settings(spark):
    """Yield a function that overrides a Spark config value for the duration of the test."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def lake(tmp_path_factory):
    """Return an empty lake with a separate store directory."""
    root_dir = tmp_path_factory.mktemp("lake")
    return Lake(
        str(root_dir / "zones"), str(root_dir / "store"), database=root_dir.name
    )


@pytest.fixture(scope="session")
def data_dirs(spark, tmp_path_factory):
    """Return the directories of the fixture, edge-case and empty datasets."""
    return {
        "given": get_test_data_dir("sf0.001"),
        "odd": odd_tables.write_all_tables(tmp_path_factory.mktemp("odd")),
        "empty": odd_tables.write_all_tables(
            tmp_path_factory.mktemp("empty"), empty=True
        ),
    }
