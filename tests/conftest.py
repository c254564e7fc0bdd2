"""Shared fixtures: a local SparkSession, a fresh warehouse per test, and input tables with dirty data."""

from __future__ import annotations

from unittest import mock

import pytest

from lanewise import Warehouse, build_session
from lanewise.sources import files
from tests.rough_tables import write_dirty_tables
from tests.support import data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in UTC+05:45 to expose any accidental use of local minutes, hours or days."""
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def rough_dir(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("rough")
    write_dirty_tables(data_dir("sf0.01"), tmp_dir)
    return str(tmp_dir)


@pytest.fixture
def earlier_run():
    """Return a context manager factory. Files written in the context are later treated as another process's."""
    return lambda: mock.patch.object(files, "_made_in_this_run", set())
