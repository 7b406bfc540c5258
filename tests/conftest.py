import os
from collections.abc import Callable, Iterator
from contextlib import chdir

import pytest
from hypothesis import HealthCheck, Phase, settings
from pyspark.sql import SparkSession

from corpuslab.operators.lookup import BROADCAST_SETTING
from corpuslab.session import build_session, run_concurrently
from tests.awkward_data import build_edge_case_tables
from tests.helpers import session_settings, write_data_folder

# Each example runs a Spark job over many generated rows, so a few are enough. Skip shrinking, which takes minutes.
settings.register_profile(
    "spark",
    max_examples=8,
    phases=[Phase.generate],
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")

SESSION_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    # The test tables are tiny, so low parallelism and C1-only JIT compilation are fastest.
    "spark.default.parallelism": "2",
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    # Disable checksum files: without Hadoop's native library, every file write spawns a subprocess.
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.hadoop.fs.AbstractFileSystem.file.impl": "org.apache.hadoop.fs.local.RawLocalFs",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    checkpoint_dir = str(tmp_path_factory.mktemp("shared"))
    # Start workers outside the repository so that, as on a cluster, they cannot import the package.
    with chdir(tmp_path_factory.mktemp("workers")):
        session = build_session(
            "local[*]", SESSION_SETTINGS | {"spark.checkpoint.dir": checkpoint_dir}
        )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def no_broadcasts(spark) -> Iterator[None]:
    """Disable broadcast joins by treating every table as too large to broadcast."""
    with session_settings(
        spark, {BROADCAST_SETTING: "-1", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        yield


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_data_folder(
        tmp_path_factory.mktemp("awkward"), **build_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_data_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def on_every_folder(
    spark, sample_dir, awkward_dir, empty_dir
) -> Callable[[Callable[[str], None]], None]:
    """Return a function that runs a check concurrently on the sample, edge-case and empty data folders."""
    return lambda check: run_concurrently(
        spark, check, [sample_dir, awkward_dir, empty_dir]
    )
