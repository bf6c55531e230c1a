"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from atrium.dictionary import table_schema
from atrium.session import build_session
from tests import messy
from tests.support import make_arrow_table, session_settings, write_data_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
        "spark.sql.ui.explainMode": "simple",
        "spark.ui.showConsoleProgress": "false",
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark):
    """Disable broadcast joins and partition coalescing to get the query plans of large tables."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "4",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture
def table(spark):
    """Return a factory that builds a data dictionary table from tuples or partial-row dicts."""
    return lambda name, rows: spark.createDataFrame(
        make_arrow_table(name, rows), table_schema(name)
    )


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Data directory with a realistic portfolio of about twenty malls."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    """Data directory with a small portfolio of nulls, ties, duplicates and orphaned keys."""
    return write_data_folder(
        tmp_path_factory.mktemp("messy"), **messy.generate_portfolio(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Data directory in which every table is empty."""
    return write_data_folder(tmp_path_factory.mktemp("empty"))
