"""Shared fixtures: the Spark session, sample tables and small synthetic datasets."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from leafline.operators.ordered import SLICE_ROWS_SETTING
from leafline.session import build_session, overridden
from tests import learnable_rows, odd_rows
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    return build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Results must not depend on the session time zone, so use a fractional-hour offset.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
            "spark.driver.memory": "4g",
            # The suite's many short queries run faster without the optimising JIT compiler.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseSerialGC"
            ),
        }
    )


@pytest.fixture(scope="session")
def sample_tables() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR doesn't name a folder of sample tables")
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_farm(sample_tables) -> str:
    return os.path.join(sample_tables, "sf0.01")


@pytest.fixture(scope="session")
def large_farm(sample_tables) -> str:
    return os.path.join(sample_tables, "sf0.1")


@pytest.fixture(scope="session")
def odd_farm(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd_farm"), **odd_rows.all_tables())


@pytest.fixture(scope="session")
def learnable_farm(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("learnable_farm"), **learnable_rows.make_tables()
    )


@pytest.fixture(params=["learnable_farm", "small_farm"])
def training_farm(request) -> str:
    """Run model tests against both the synthetic dataset and the sample tables."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def tiny_slices(spark) -> Iterator[None]:
    """Lower the slice size so that a few dozen rows exercise the hot-key code path."""
    with overridden(spark, {SLICE_ROWS_SETTING: "3"}):
        yield
