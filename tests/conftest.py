import os
from pathlib import Path

import pytest

from lendlens.session import create_local_session
from lendlens.sources.store import Store
from tests import made_up
from tests.support import ParallelJobRunner


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        # Disable AQE coalescing so that even tiny inputs span multiple partitions.
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        # Use a non-UTC zone, since results must not depend on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        # Test jobs are too short to benefit from the optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.log.level": "ERROR",
    }
    session = create_local_session(8, spark_conf)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """The smallest of the sample data sets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample data sets.")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def data_dir(tmp_path_factory):
    """Write synthetic tables with a known signal and edge-case rows, and return their directory."""
    return made_up.write_tables(tmp_path_factory.mktemp("made-up"))


@pytest.fixture(scope="session")
def run_jobs(spark, data_dir, tmp_path_factory):
    """Return a function that runs the named jobs in parallel, on the synthetic tables by default."""
    return lambda *names, on=data_dir: ParallelJobRunner(
        spark, names, on, tmp_path_factory.mktemp("runs")
    )


def pytest_collection_modifyitems(items):
    items.sort(key=lambda item: "large_runs" in item.fixturenames)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "out"))
