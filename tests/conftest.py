from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tallyward.functions.joins import HOT_KEY_SETTING
from tallyward.session import build_session, session_settings
from tallyward.sources.partitioned import IDS_PER_RANGE_SETTING
from tests.feeds import write_feeds
from tests.messy import generate_messy_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("tallyward tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the folder containing the sample data sets sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("Set TEST_DATA_DIR to run the tests on the sample data sets.")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def feeds(tmp_path_factory: pytest.TempPathFactory) -> Callable[..., str]:
    """Return a factory that writes the given feeds to a new source folder, with empty tables for the rest."""
    return lambda **tables: write_feeds(tmp_path_factory.mktemp("feeds"), tables)


@pytest.fixture(scope="session")
def messy(feeds: Callable[..., str]) -> str:
    return feeds(**generate_messy_tables(seed=1))


@pytest.fixture
def target(tmp_path: Path) -> str:
    return str(tmp_path / "target")


@pytest.fixture
def small_ranges(spark: SparkSession) -> Iterator[None]:
    """Partition stored tables into ranges of 100 ids."""
    with session_settings(spark, {IDS_PER_RANGE_SETTING: "100"}):
        yield


@pytest.fixture
def hot_keys(spark: SparkSession) -> Iterator[None]:
    """Lower the hot key threshold to three rows, and stop AQE from coalescing a hot key's range partitions."""
    with session_settings(
        spark,
        {
            HOT_KEY_SETTING: "3",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        yield
