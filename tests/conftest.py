import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from bookvalue.session import build_session

# Tests run many tiny jobs, for which the optimizing JIT compiler costs more than it saves.
_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = build_session(
        "bookvalue tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": _JVM_OPTIONS,
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.shuffle.partitions": "8",
            # Use a non-UTC zone to catch results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def scattered(spark) -> SparkSession:
    """Return a session with AQE coalescing disabled, so even tiny data spans several partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "4")
    return session


@pytest.fixture(scope="session")
def sample_folder() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder that holds the sample tables")
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_tables(sample_folder) -> str:
    return f"{sample_folder}/sf0.001"


@pytest.fixture(scope="session")
def medium_tables(sample_folder) -> str:
    return f"{sample_folder}/sf0.01"
