"""Shared pytest fixtures for the Spark session and test data folders."""

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tallyhouse.session import session_builder
from tallyhouse.sources.warehouse import Warehouse
from tests.awkward import write_edge_case_extract
from tests.support import LARGE_SCALE_SETTINGS, settings

_FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Provide a local session in a time zone with DST to expose any reliance on UTC."""
    session = (
        session_builder("tallyhouse-tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", _FAST_STARTUP_JVM_OPTIONS)
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.log.level", "ERROR")
        .getOrCreate()
    )
    yield session
    session.stop()


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path) -> Warehouse:
    """Return an empty warehouse."""
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the path of a small extract with many ties, nulls and boundary values."""
    return write_edge_case_extract(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def as_at_scale(spark: SparkSession) -> Iterator[None]:
    """Run a test with settings that force the query plans used for large tables."""
    with settings(spark, LARGE_SCALE_SETTINGS):
        yield
