"""Shared pytest fixtures for the Spark session and test datasets."""

import os
from pathlib import Path

import pytest

from formlearn.session import get_session
from tests.awkward_tables import write_edge_case_tables
from tests.helpers import duck_tables, force_large_scale_strategies


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.001,awkward",
        help="table sets for the job tests: folders of TEST_DATA_DIR, or 'awkward'",
    )


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        metafunc.parametrize(
            "data_dir", metafunc.config.getoption("tables").split(","), indirect=True
        )


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.driver.memory": "4g",
        # Disable the C2 JIT compiler: its overhead outweighs the speedup for jobs this small.
        "spark.driver.extraJavaOptions": (
            "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
        ),
    }
    session = get_session("local[4,2]", **settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tables_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def learning_dir(tables_root):
    """Return the directory of a dataset large enough to train reasonably accurate models."""
    return str(tables_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, tables_root):
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(output_dir, networks_from=tables_root / "sf0.001")
    return str(output_dir)


@pytest.fixture
def data_dir(request, spark, tables_root):
    """Yield a dataset directory, forcing large-scale strategies for the edge-case dataset."""
    if request.param == "awkward":
        with force_large_scale_strategies(spark):
            yield request.getfixturevalue("awkward_dir")
    else:
        yield str(tables_root / request.param)


@pytest.fixture(params=["small", "large"])
def any_strategy(request, spark):
    """Run a test with both the small-scale and the large-scale execution strategies."""
    if request.param == "large":
        with force_large_scale_strategies(spark):
            yield request.param
    else:
        yield request.param


@pytest.fixture
def duck(data_dir):
    return duck_tables(data_dir)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")
