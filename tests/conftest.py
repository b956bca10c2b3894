from __future__ import annotations

import os
from pathlib import Path

import pytest

from featureloom.operators.skew import MIN_SLICE_ROWS_KEY
from featureloom.session import build_session
from featureloom.sources.files import Location
from featureloom.sources.stores import Stores
from tests import awkward_tables
from tests.builders import write_tables


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        # Tests run each plan once on a few rows, so the optimising JIT compiler (C2) is not worth its overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        # An unusual UTC offset with daylight saving exposes results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    session = build_session("local[4]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def tiny_slices(spark):
    """Lower the minimum slice size so that skew handling splits keys with only a few rows."""
    spark.conf.set(MIN_SLICE_ROWS_KEY, "5")
    yield
    spark.conf.unset(MIN_SLICE_ROWS_KEY)


def sample_data(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def small_data() -> str:
    return sample_data("sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return sample_data("sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward_tables.build())


@pytest.fixture
def folder(spark, tmp_path) -> Location:
    return Location(spark, str(tmp_path))


@pytest.fixture
def stores(folder) -> Stores:
    return Stores(folder / "stores")
