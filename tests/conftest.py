from __future__ import annotations

import os

import pytest

from tastevote.session import create_session
from tests import awkward_data

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "3g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Results are defined in UTC, so a zone with daylight saving exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = create_session("tastevote tests", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """Return the folder containing the sample data at three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the sample data")
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Create a data folder of small tables covering edge cases."""
    return awkward_data.write_tables(
        tmp_path_factory.mktemp("awkward"), awkward_data.tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Create a data folder of empty tables."""
    tables = {name: table.slice(0, 0) for name, table in awkward_data.tables().items()}
    return awkward_data.write_tables(tmp_path_factory.mktemp("empty"), tables)


@pytest.fixture
def set_conf(spark):
    """Override Spark config values for one test and restore them afterwards."""
    original_conf = {}

    def override_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def fine_grid(set_conf):
    """Force large-scale code paths on a few hundred ratings: many strips, shards and chunks, and no broadcast joins."""
    set_conf("spark.tastevote.valuesPerStrip", 400)
    set_conf("spark.tastevote.valuesPerShard", 100)
    set_conf("spark.tastevote.bytesPerChunk", 1)
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 4)
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
