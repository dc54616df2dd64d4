"""Shared fixtures: one Spark session, and input directories of clean, dirty and fuzzed data."""

import os
from collections.abc import Callable, Iterator
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from areapulse.session import SHARED_DIR_KEY, build_session
from tests.support.build import write_inputs
from tests.support.jumble import write_fuzzed_inputs
from tests.support.roughen import write_dirty_copy


def sample_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample tables in {scale_factor}/",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        SHARED_DIR_KEY: str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    """Sample tables for one economy."""
    return sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Sample tables for eight economies."""
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def rough_dir(sample_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Sample tables with injected nulls, duplicates, infinities, name collisions and very large ids."""
    return write_dirty_copy(sample_dir, tmp_path_factory.mktemp("rough"))


@pytest.fixture(scope="session")
def jumbled_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Fuzzed tables constrained only by their schemas and the invariant that rows sharing an id are duplicates."""
    return write_fuzzed_inputs(tmp_path_factory.mktemp("jumble"))


@pytest.fixture
def inputs(tmp_path: Path) -> Callable[..., str]:
    """Return a factory that builds an input directory from rows keyed by table name. Omitted tables are empty."""
    counter = count()
    return lambda **tables: write_inputs(tmp_path / f"input-{next(counter)}", **tables)


@pytest.fixture
def settings(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Yield a function that overrides Spark config for one test. The original values are restored on teardown."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
