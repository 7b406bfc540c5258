"""File utilities for any Hadoop-compatible file system."""

import json
import posixpath
import time
import uuid
from collections.abc import Iterable
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession

_READ_CHUNK_BYTES = 16 << 20
_TRUNCATE_TIMEOUT_SECONDS = 120


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _get_raw_fs_and_path(spark: SparkSession, path: str):
    """Bypass the local checksum file system, which does not support append and would reject an appended file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    for child_fs in (
        fs.getUri().getScheme() == "file" and fs.getChildFileSystems()
    ) or ():
        fs = child_fs
    return fs, hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists as a file or directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def require_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` unchanged, or raise ``FileNotFoundError`` if it does not exist."""
    if not path or not exists(spark, path):
        raise FileNotFoundError(f"{path!r} does not exist")
    return path


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isDirectory(hadoop_path)


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, without scheme or host."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getPath()


def qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI, including scheme and host, for use by other libraries."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def temporary_space(spark: SparkSession) -> str:
    """Return the temporary directory on the session's default file system."""
    fs, hadoop_path = _get_fs_and_path(
        spark, spark._jsc.hadoopConfiguration().get("hadoop.tmp.dir")
    )
    return fs.makeQualified(hadoop_path).toString()


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the ``uri`` of each input file of ``df``, without copying the listing out of the JVM."""
    spark = df.sparkSession
    uris = getattr(spark._jvm, "scala.collection.immutable.ArraySeq").unsafeWrapArray(
        df._jdf.inputFiles()
    )
    string_encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(uris, string_encoder).toDF(), spark
    ).toDF("uri")


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def partition_name(spark: SparkSession, column: str, value: str) -> str:
    """Return the directory name that Spark uses for the given partition column and value."""
    catalog_utils = getattr(
        spark._jvm, "org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils"
    )
    return catalog_utils.getPartitionPathString(column, value)


def list_names(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """Return the sorted entry names matching a glob pattern, or an empty list if ``folder`` is not a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.isDirectory(hadoop_path):
        return []
    glob_filter = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)
    return sorted(
        status.getPath().getName() for status in fs.listStatus(hadoop_path, glob_filter)
    )


def file_sizes(spark: SparkSession, folder: str, pattern: str = "*") -> dict[str, int]:
    """Return the size in bytes of each file in ``folder`` matching a glob pattern, keyed by file name."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    glob_filter = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)
    return {
        status.getPath().getName(): status.getLen()
        for status in fs.listStatus(hadoop_path, glob_filter)
    }


def first_data_file(spark: SparkSession, path: str) -> str | None:
    """Return the name of the first file found at or under ``path`` that Spark would read, or ``None``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    for status in fs.listStatus(hadoop_path):
        name = status.getPath().getName()
        if name.startswith(("_", ".")):
            continue
        if file_name := (
            first_data_file(spark, f"{path}/{name}") if status.isDirectory() else name
        ):
            return file_name
    return None


def is_parquet(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a Parquet file or directory, based on the file extension."""
    return path.rstrip("/").endswith(".parquet") or (
        first_data_file(spark, path) or ""
    ).endswith(".parquet")


def read_bytes(spark: SparkSession, path: str, max_bytes: int) -> bytes:
    """Read an entire file, or raise ``ValueError`` if it is larger than ``max_bytes``."""
    fs, hadoop_path = _get_fs_and_path(spark, require_path(spark, path))
    size = fs.getFileStatus(hadoop_path).getLen()
    if size > max_bytes:
        raise ValueError(
            f"{path!r} has {size} bytes, more than the {max_bytes} that such a file may have"
        )
    with closing(fs.open(hadoop_path)) as stream:
        return b"".join(
            stream.readNBytes(_READ_CHUNK_BYTES)
            for _ in range(0, size, _READ_CHUNK_BYTES)
        )


def read_range(spark: SparkSession, path: str, start: int, end: int) -> bytes:
    """Read a small byte range ``[start, end)``, stopping early at the end of the file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        stream.seek(start)
        return bytes(stream.readNBytes(end - start))


def read_json(spark: SparkSession, path: str) -> dict:
    """Read and parse a small JSON file."""
    return json.loads(read_bytes(spark, path, _READ_CHUNK_BYTES))


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a file atomically, or raise ``FileExistsError`` if it already exists."""
    fs, hadoop_path = _get_raw_fs_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(f"{path!r} already exists")
    # Spark ignores dot-prefixed files, so a stream reading this directory never picks up the temporary file.
    _, temp_path = _get_fs_and_path(
        spark, f"{posixpath.dirname(path) or '.'}/.{uuid.uuid4().hex}.draft"
    )
    with closing(fs.create(temp_path, False)) as stream:
        stream.write(content)
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"could not create {path!r}")


def write_json(spark: SparkSession, path: str, content: dict) -> None:
    """Create a small JSON file."""
    write_bytes(spark, path, json.dumps(content, sort_keys=True).encode())


def append_files(
    spark: SparkSession, path: str, opening: bytes, sources: Iterable[str]
) -> None:
    """Append ``opening`` to ``path``, followed by the streamed contents of each file in ``sources``."""
    fs, hadoop_path = _get_raw_fs_and_path(spark, path)
    with closing(fs.append(hadoop_path)) as target:
        target.write(opening)
        for source in sources:
            source_fs, source_path = _get_fs_and_path(spark, source)
            with closing(source_fs.open(source_path)) as stream:
                stream.transferTo(target)


def copy_range(
    spark: SparkSession, path: str, start: int, end: int, new_path: str
) -> None:
    """Stream the byte range ``[start, end)`` of ``path`` into a new file."""
    (source_fs, source_path), (target_fs, target_path) = _get_fs_and_path(
        spark, path
    ), _get_fs_and_path(spark, new_path)
    with closing(source_fs.open(source_path)) as stream, closing(
        target_fs.create(target_path, False)
    ) as target:
        stream.seek(start)
        getattr(spark._jvm, "org.apache.commons.io.IOUtils").copyLarge(
            stream, target, 0, end - start
        )


def truncate(spark: SparkSession, path: str, size: int) -> None:
    """Truncate a file to ``size`` bytes, waiting for completion if the file system truncates asynchronously."""
    fs, hadoop_path = _get_raw_fs_and_path(spark, path)
    is_done = fs.truncate(hadoop_path, size)
    deadline = time.monotonic() + _TRUNCATE_TIMEOUT_SECONDS
    while not (is_done or fs.isFileClosed(hadoop_path)):
        if time.monotonic() > deadline:
            raise TimeoutError(f"{path!r} is still being truncated")
        time.sleep(1)


def remove_own_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a directory. Use only on directories that the caller created in the same run."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.delete(hadoop_path, True)
