import os
import uuid
from pathlib import Path

import pytest

from inkmeter import build_session
from tests import madeup


@pytest.fixture(scope="session")
def spark():
    """Create a session in a time zone other than UTC or the reporting zone, to expose session time zone dependencies."""
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Australia/Lord_Howe",
        "spark.driver.memory": "6g",
    }
    session = build_session("local[*]", options)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds the samples sf0.001, sf0.01 and sf0.1",
            returncode=4,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_data(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_data(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_data(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    return madeup.write_tables(
        tmp_path_factory.mktemp("awkward"), **madeup.generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def no_data(tmp_path_factory) -> str:
    return madeup.write_tables(tmp_path_factory.mktemp("empty"), site_settings=[])


@pytest.fixture
def make_data(tmp_path_factory):
    """Return a factory that writes tables to a data directory. Omitted tables are empty, except for one ROI site, ``a``."""
    return lambda **tables: madeup.write_tables(
        tmp_path_factory.mktemp("data"), **tables
    )
