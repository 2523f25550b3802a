"""Shared fixtures. `TEST_DATA_DIR` points to the directory containing sf0.001, sf0.01 and sf0.1."""

import os
from pathlib import Path

import pytest

from batledger.session import build_session
from batledger.sources.datasets import Datasets
from batledger.sources.warehouse import Warehouse
from tests import awkward


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Use a non-UTC zone to check that results do not depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return awkward.write_datasets(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def awkward_data(spark, awkward_dir):
    return Datasets(spark, awkward_dir)


@pytest.fixture
def warehouse(spark):
    return Warehouse.temporary(spark)
