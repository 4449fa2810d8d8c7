import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.traces import OddTrace, write_trace
from tracemill.operators.groups import HOT_KEY_ROWS_CONF
from tracemill.session import build_session


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    spark_conf = {
        # Retry failed tasks, as a cluster would.
        "spark.master": "local[*,2]",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # The same plans run on many small tables, so caching the generated code saves most of the runtime.
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "10000",
    }
    session = build_session("tracemill tests", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def splitting_spark(spark: SparkSession) -> SparkSession:
    """Return a session with a very low hot-key threshold and AQE partition coalescing disabled."""
    session = spark.newSession()
    session.conf.set(HOT_KEY_ROWS_CONF, "4")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture(params=["spark", "splitting_spark"])
def either_spark(request: pytest.FixtureRequest) -> SparkSession:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_trace(data_dir: Path) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def large_trace(data_dir: Path) -> str:
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="session")
def odd_trace(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_trace(tmp_path_factory.mktemp("odd"), **OddTrace(seed=1).tables())


@pytest.fixture(scope="session")
def empty_trace(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_trace(tmp_path_factory.mktemp("empty"))
