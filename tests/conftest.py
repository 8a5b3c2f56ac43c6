import os
from collections.abc import Callable
from pathlib import Path

import pytest
from tallyward.session import open_session
from tests.support.messy import generate_messy_tables
from tests.support.tables import Tables, write_tables

pytest.register_assert_rewrite("tests.support.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = open_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "3g",
            "spark.buffer.pageSize": "1m",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Use a large UTC offset to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Chatham",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample tables at scale factors sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR names no sample tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def folder_of(spark, tmp_path_factory) -> Callable[[Tables], str]:
    """Return a function that writes tables to a new source directory. Omitted tables are empty."""
    return lambda tables: write_tables(tmp_path_factory.mktemp("source"), tables)


@pytest.fixture(scope="session")
def messy(folder_of) -> str:
    return folder_of(generate_messy_tables(seed=1))
