"""Shared Spark session and archive fixtures."""

import pytest

from racelake.session import SHUFFLE_PARTITIONS_KEY, get_session
from tests.messy import generate_messy_tables
from tests.support import write_archive


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        SHUFFLE_PARTITIONS_KEY: "8",
        "spark.driver.memory": "4g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = get_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def messy(tmp_path_factory):
    """Create a small archive with every kind of data quality issue that the schemas allow."""
    return write_archive(
        tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=1)
    )
