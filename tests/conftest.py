"""Fixtures shared by all tests."""

import os
from collections.abc import Callable, Iterator
from contextlib import ExitStack

import pytest
from pyspark.sql import SparkSession

from quayside.operators.grouping import MAX_GROUP_ROWS_SETTING
from quayside.session import settings
from tests.builders import write_tables
from tests.odd_tables import generate_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = (
        SparkSession.builder.master("local[4]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "4")
        # A zone with daylight saving time exposes jobs that depend on the session time zone.
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.sql.codegen.cache.maxEntries", "1000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def generated_data() -> str:
    """Return the directory containing the generated tables at several scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def data_dir(generated_data) -> str:
    """Return a generated data directory large enough to cover every type of data quality issue."""
    return f"{generated_data}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Return a directory of small tables consisting almost entirely of edge cases."""
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Return a directory in which every input table is empty."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def make_data(tmp_path_factory) -> Callable[..., str]:
    """Return a factory that writes the given tables to a data directory, leaving the rest empty."""
    return lambda **tables: write_tables(tmp_path_factory.mktemp("data"), **tables)


@pytest.fixture
def root(tmp_path) -> str:
    """Return a storage root whose name needs escaping in a URI."""
    return str(tmp_path / "the root")


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict], None]]:
    """Yield a function that overrides session settings for the duration of one test."""
    with ExitStack() as stack:
        yield lambda overrides: stack.enter_context(settings(spark, overrides))


@pytest.fixture(params=["ordinary groups", "large groups"])
def either_group_size(request, configure) -> None:
    """Run a test twice: with the default group size limit, then with a limit of five rows."""
    if request.param == "large groups":
        configure({MAX_GROUP_ROWS_SETTING: 5})
