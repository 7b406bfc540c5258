"""Working space in the shared folder named by ``spark.checkpoint.dir``, which outlives any executor."""

import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from corpuslab.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_LOCAL_MASTER_PATTERN = re.compile(r"local(\[.*\])?")
_scoped_staging_paths: ContextVar[list[str]] = ContextVar("staged_in_block")
_scoped_broadcasts: ContextVar[list[Broadcast]] = ContextVar("shared_in_block")


def get_scratch_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary one on the default file system.

    Raises ``RuntimeError`` if the fallback is on local disk outside local mode, since executors could not share it.
    """
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir.rstrip("/")
    fallback = files.temporary_space(spark)
    if fallback.startswith("file:") and not _LOCAL_MASTER_PATTERN.fullmatch(sc.master):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    return f"{fallback}/corpuslab-{sc.applicationId}"


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{get_scratch_dir(spark)}/{name}-{uuid.uuid4().hex}"


def staged(df: DataFrame, name: str, *partition_by: str) -> DataFrame:
    """Materialize ``df`` as Parquet in the scratch directory and read it back.

    Use for expensive results shared by several branches of a job. Unlike a cache, the data survives executor loss.
    It is deleted when the innermost enclosing ``temporary_tables`` context exits.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.partitionBy(*partition_by).parquet(path)
    _scoped_staging_paths.get([]).append(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[list[str]]:
    """On exit, delete the tables written by ``staged`` in this context. They must not be read afterwards."""
    staging_paths: list[str] = []
    token = _scoped_staging_paths.set(staging_paths)
    try:
        yield staging_paths
    finally:
        _scoped_staging_paths.reset(token)
        for path in staging_paths:
            files.remove_own_folder(spark, path)


def stage_and_clean_up(
    spark: SparkSession, build: Callable[[], DataFrame], name: str
) -> DataFrame:
    """Stage the DataFrame returned by ``build`` and delete its intermediate staged tables."""
    with temporary_tables(spark) as staging_paths:
        result = staged(build(), name)
        path = staging_paths.pop()
    _scoped_staging_paths.get([]).append(path)
    return result


def scoped_broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast ``value`` until the innermost ``temporary_values`` context exits, or while in use if there is none."""
    broadcast = spark.sparkContext.broadcast(value)
    _scoped_broadcasts.get([]).append(broadcast)
    return broadcast


@contextmanager
def temporary_values() -> Iterator[None]:
    """On exit, destroy each ``scoped_broadcast`` variable created in this context. They must not be read afterwards."""
    broadcasts: list[Broadcast] = []
    token = _scoped_broadcasts.set(broadcasts)
    try:
        yield
    finally:
        _scoped_broadcasts.reset(token)
        for broadcast in broadcasts:
            broadcast.destroy()
