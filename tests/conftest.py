import os
from pathlib import Path

import pytest

from nightledger.session import start_session
from tests.support.awkward import make_edge_case_bank
from tests.support.calendar import SAMPLE_CALENDAR
from tests.support.tables import write_tables

os.environ.update(SAMPLE_CALENDAR)


def sample_data_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def spark():
    """Shared SparkSession, in a time zone with DST to verify that results do not depend on it."""
    session = start_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Europe/Berlin",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def small_bank():
    return sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_bank():
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), make_edge_case_bank(seed=2))


@pytest.fixture
def warehouse_dir(tmp_path):
    return str(tmp_path / "warehouse")
