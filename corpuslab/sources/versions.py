"""Publish versioned outputs atomically, without deleting data or exposing partial writes.

Each run writes to a new directory (``PATH/v000001``, ``PATH/v000002``, ...) and marks it as published on
completion. Readers use the latest published version, so an interrupted run does not affect them.
Concurrent writers to the same output are not supported.
"""

import posixpath
import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from corpuslab.sources import files

_VERSION_NAME = re.compile(r"v([0-9]{6,})")
_PUBLISHED_MARKER = "_PUBLISHED"
_RETIRED_MARKER = "_RETIRED"


def _version_numbers(spark: SparkSession, path: str) -> list[int]:
    matches = map(_VERSION_NAME.fullmatch, files.list_names(spark, path, "v[0-9]*"))
    return sorted(int(match[1]) for match in matches if match)


def _version_folder(path: str, version: int) -> str:
    return f"{path.rstrip('/')}/v{version:06d}"


@contextmanager
def new_version(
    spark: SparkSession, path: str, notes: dict | None = None
) -> Iterator[str]:
    """Yield a new version directory under ``path``, and publish it if the context exits without an error.

    The contents of ``notes`` at publish time are saved as the version's metadata.
    """
    version_dir = _version_folder(
        path, max(_version_numbers(spark, path), default=0) + 1
    )
    yield version_dir
    files.write_json(spark, f"{version_dir}/{_PUBLISHED_MARKER}", notes or {})


def publish_table(df: DataFrame, path: str, notes: dict | None = None) -> str:
    """Write ``df`` as a new Parquet version of ``path`` and return the version directory."""
    with new_version(df.sparkSession, path, notes) as version_dir:
        df.write.parquet(version_dir)
    return version_dir


def published_versions(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield the published, non-retired version directories under ``path``, newest first."""
    for version in reversed(_version_numbers(spark, path)):
        version_dir = _version_folder(path, version)
        if files.exists(
            spark, f"{version_dir}/{_PUBLISHED_MARKER}"
        ) and not files.exists(spark, f"{version_dir}/{_RETIRED_MARKER}"):
            yield version_dir


def retire_versions(spark: SparkSession, path: str) -> None:
    """Mark all published versions of ``path`` as retired. Deletion is left to the directory's retention policy."""
    for version_dir in reversed(list(published_versions(spark, path))):
        files.write_bytes(spark, f"{version_dir}/{_RETIRED_MARKER}", b"")


def is_published(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` has a published version."""
    return any(published_versions(spark, path))


def current_version(spark: SparkSession, path: str) -> str:
    """Return the latest published version directory of ``path``, or raise ``FileNotFoundError`` if there is none."""
    for version_dir in published_versions(spark, path):
        return version_dir
    raise FileNotFoundError(f"{path!r} holds no complete output")


def read_version_metadata(spark: SparkSession, version_dir: str) -> dict:
    """Read the metadata saved when a version was published."""
    return files.read_json(spark, f"{version_dir}/{_PUBLISHED_MARKER}")


def resolve_data_path(spark: SparkSession, path: str) -> str:
    """Resolve ``path`` to its physical location, so callers do not need to specify a version.

    ``path`` may be a plain file or directory, a versioned output, or a path inside a versioned output, such as
    ``clean/train/all``. Raises ``FileNotFoundError`` if it is none of these.
    """
    base_path, subpath_parts = path, []
    while base_path.strip("/") and not files.exists(spark, base_path):
        base_path, name = posixpath.split(base_path.rstrip("/"))
        subpath_parts.insert(0, name)
    if base_path and _version_numbers(spark, base_path):
        path = posixpath.join(current_version(spark, base_path), *subpath_parts)
    return files.require_path(spark, path)
