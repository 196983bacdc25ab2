from __future__ import annotations

import os
from itertools import count
from pathlib import Path

import pytest

from tests.large_tables import treated_as_large
from tests.shops import write_shop
from tillwork.session import build_session

SMALL_TABLE_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "10",
    "spark.ui.showConsoleProgress": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    warehouse_conf = {
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse"))
    }
    session = build_session("local[*]", SMALL_TABLE_SETTINGS | warehouse_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables at all three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture
def shop(spark, tmp_path):
    """Factory that writes dict rows as tables and returns the path. Omitted tables are empty."""
    counter = count()
    return lambda **rows_by_table: write_shop(
        tmp_path / f"shop-{next(counter)}", rows_by_table
    )


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_if_large(spark):
    with treated_as_large(spark):
        yield


@pytest.fixture
def two_partitions(configure):
    """Use two shuffle partitions to cut state store and file overhead across many micro-batches."""
    configure("spark.sql.shuffle.partitions", 2)
