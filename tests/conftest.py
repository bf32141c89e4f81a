from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from reelmart.session import start_session
from tests.catalogs import edge_case_catalog, clean_catalog, write_catalog

QUICK_START_JVM = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    warehouse_dir = tmp_path_factory.mktemp("spark")
    # A time zone with a half-hour offset exposes code that depends on the session time zone.
    session = start_session(
        "reelmart tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"{QUICK_START_JVM} -Dderby.system.home={warehouse_dir}",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Asia/Kolkata",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.warehouse.dir": str(warehouse_dir),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that overrides Spark session settings, and restore them after the test."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


def sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_catalog(tmp_path_factory.mktemp("awkward"), **edge_case_catalog())


@pytest.fixture(scope="session")
def clean_dir(tmp_path_factory) -> str:
    return write_catalog(tmp_path_factory.mktemp("clean"), **clean_catalog())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_catalog(tmp_path_factory.mktemp("empty"))
