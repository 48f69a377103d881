"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from cardsieve.operators.ordered import SLICE_ROWS_SETTING
from cardsieve.session import create_session
from cardsieve.sources import scratch
from tests.awkward_tables import generate_edge_case_tables
from tests.support import TINY_SLICE_ROWS, settings, write_tables

pytest.register_assert_rewrite("tests.comparison")

# The tests run thousands of short stages, which finish faster with the JIT limited to the C1 compiler.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark():
    session = create_session(
        "local[*]",
        {
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.driver.memory": "4g",
            "spark.log.level": "ERROR",
            # Shuffles with more partitions than this report approximate block sizes, as they do on a large cluster.
            "spark.shuffle.minNumPartitionsToHighlyCompress": "16",
            # Skewed keys must be split even when AQE is not allowed to add an extra shuffle.
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            # A time zone with DST exposes code that treats a wall-clock time as an instant.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    with scratch.scope(session):
        yield session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Directory of realistic tables that are large enough for model training."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Directory of small edge-case tables with ties, nulls, extreme values and malformed lines."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Directory of empty tables."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def tiny_slices(spark):
    """Lower the slice size so that any group with more than a few rows is treated as skewed and split."""
    with settings(spark, {SLICE_ROWS_SETTING: TINY_SLICE_ROWS}):
        yield
