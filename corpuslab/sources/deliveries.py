"""Read and validate raw corpus deliveries: CSV files with headers, each accepted or rejected as a whole.

Deliveries arrive as a folder of optionally compressed ``.csv`` files, or packed into a ``(path, content)`` Parquet
table to avoid the small files problem. Parsing is a map-only operation over the files. Oversized and compressed
files are read in chunks, which go through the same parser.
"""

import posixpath
import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Self

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpuslab.functions.csv_text import (
    csv_fields,
    csv_records,
    ends_inside_quotes,
    first_record,
    unquote,
)
from corpuslab.operators.frames import repartition_small_scan, stack
from corpuslab.operators.lookup import lookup_join
from corpuslab.settings import RAW_COLUMNS
from corpuslab.sources import files, schemas
from corpuslab.sources.byte_ranges import (
    CODECS,
    RANGE_BYTES,
    RangeReader,
    plan_chunks,
    read_one_header,
    read_chunks,
)
from corpuslab.sources.csv_format import parse_integer, normalize_nulls
from corpuslab.sources.large_files import LINES_PER_BLOCK, split_into_chunks
from corpuslab.sources.scratch import staged

MAX_WHOLE_FILE_BYTES = 32 << 20
CSV_GLOB = "*.[cC][sS][vV]{,.*}"

# Extensions of files that only Spark can decompress.
_SPARK_CODECS = ("deflate", "lz4", "snappy")
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
# File context columns carried by each chunk, with their values for a single-chunk file.
_CHUNK_CONTEXT_DEFAULTS = {
    "is_last": "true",
    "records_before": "0L",
    "most_fields": "0L",
    "ends_open": "false",
}
# Paths visible to a CSV_GLOB scan, which skips file and folder names that start with a dot or an underscore.
_VISIBLE_CSV = re.compile(r"(?:[^/._][^/]*/)*[^/._][^/]*\.csv", re.IGNORECASE)
# Sentinel that cannot collide with a real file path.
_OVERSIZED_MARKER = "\0"
# A file takes the first status in this list that any of its chunks has.
_STATUS_PRECEDENCE = "find_in_set(status, 'missing_columns,extra_columns,open_quote,too_many_fields,ok,empty')"


@dataclass(frozen=True)
class Deliveries:
    """CSV files that must all have ``columns``. Each row of ``pieces`` is a whole file or a chunk with its header.

    Two DataFrames are much cheaper than a full parse: ``counts`` has each chunk's ``path`` and ``n_records``, and the
    ``content`` of ``openings`` starts with a header. If ``exact``, extra columns reject a file as "extra_columns".
    """

    pieces: DataFrame
    counts: DataFrame
    openings: DataFrame
    columns: Sequence[str] = RAW_COLUMNS
    exact: bool = False

    @classmethod
    def of_whole_files(
        cls, contents: DataFrame, columns: Sequence[str] = RAW_COLUMNS
    ) -> Self:
        """Build deliveries from a ``(path, content)`` DataFrame, treating each file as a single chunk."""
        chunks = contents.selectExpr(
            "path",
            "content",
            *(f"{value} AS {name}" for name, value in _CHUNK_CONTEXT_DEFAULTS.items()),
        )
        n_records = F.greatest(F.size(csv_records("content")) - 1, F.lit(0)).cast(
            "bigint"
        )
        return cls(
            chunks,
            contents.select("path", n_records.alias("n_records")),
            contents.select("content"),
            columns,
        )

    def verdicts(self) -> DataFrame:
        """Return each file's ``status``, ``missing_columns`` and, if valid, its total and short record counts.

        The status is the first match among "empty" (no header), "missing_columns", "open_quote" (the file
        ends inside a quoted field), "too_many_fields" (a record has more fields than the header) and "ok".
        """
        per_file = self._parsed().groupBy("path")
        per_file = per_file.agg(
            F.expr(
                f"min_by(struct(status, missing_columns), {_STATUS_PRECEDENCE}) AS verdict"
            ),
            F.expr("sum(size(records)) AS n_records"),
            F.expr(
                "sum(size(filter(records, fields -> size(fields) < size(header)))) AS n_short"
            ),
        )
        count_exprs = [
            f"if(verdict.status = 'ok', {name}, NULL) AS {name}"
            for name in ("n_records", "n_short")
        ]
        return per_file.selectExpr("path", "verdict.*", *count_exprs)

    def rows(self, error_message: Column | None = None) -> DataFrame:
        """Return the records of valid files, plus one row per rejected file with the rejection ``reason``.

        ``record_no`` is zero-based within each file. Fields are mapped by header name and kept as strings;
        fields missing from a short record are null.

        If ``error_message`` (an expression over ``path`` and ``reason``) is given, empty files are skipped and any
        other invalid file fails the job that reads it.
        """
        positions = F.transform(
            F.lit(list(self.columns)),
            lambda name: F.array_position("header", name).cast("int"),
        )
        validated = self._parsed().withColumns(
            {"reason": F.expr("nullif(status, 'ok')"), "places": positions}
        )
        # Apply the condition inside the generator; a separate filter would make Spark parse each file again.
        output_records = F.when(F.isnull("reason"), F.col("records"))
        if error_message is None:
            output_records = output_records.when(
                F.col("is_last"), F.expr("array(NULL)")
            )
        else:
            output_records = output_records.when(
                F.col("reason") != "empty", F.raise_error(error_message)
            )
        exploded = F.posexplode(output_records).alias("number", "fields")
        rows = validated.select("path", "reason", "records_before", "places", exploded)
        mapped_fields = F.transform(
            F.expr("transform(places, place -> get(fields, place - 1))"), unquote
        )
        projected = rows.withColumn("bound", mapped_fields).selectExpr(
            "path",
            "reason",
            "if(reason IS NULL, records_before + number, NULL)",
            *(f"bound[{index}]" for index in range(len(self.columns))),
        )
        return projected.toDF("path", "reason", "record_no", *self.columns)

    def _parsed(self) -> DataFrame:
        return _parse_chunks(self.pieces, self.columns, self.exact)


def read_deliveries(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] | None = RAW_COLUMNS,
    pattern: str = CSV_GLOB,
    whole_file_bytes: int = MAX_WHOLE_FILE_BYTES,
    lines_per_block: int = LINES_PER_BLOCK,
    range_bytes: int = RANGE_BYTES,
) -> Deliveries:
    """Read the deliveries at ``path``. Raises ``FileNotFoundError`` if it does not exist.

    For a folder, read the files matching the glob ``pattern``, identified by relative path. Files larger than
    ``whole_file_bytes`` are split across tasks. If ``columns`` is ``None``, all files must have the same columns.
    """
    if files.is_parquet(spark, files.require_path(spark, path)):
        parts = list(_read_packed(spark, path, whole_file_bytes, lines_per_block))
    else:
        parts = list(
            _read_folder(
                spark, path, pattern, whole_file_bytes, lines_per_block, range_bytes
            )
        )
    if exact := columns is None:
        columns = next(
            filter(None, (_sample_header(part.openings) for part in parts)), []
        )
    df_groups = zip(*((part.pieces, part.counts, part.openings) for part in parts))
    return Deliveries(*map(stack, df_groups), columns, exact)


def stage_deliveries(
    spark: SparkSession,
    path: str,
    view: Callable[[Deliveries], DataFrame],
    whole_file_bytes: int = MAX_WHOLE_FILE_BYTES,
    lines_per_block: int = LINES_PER_BLOCK,
) -> DataFrame:
    """Stage a ``view`` of ``read_deliveries`` in shared storage. The view must return rows with every file's ``path``.

    A packed table is not pre-scanned for oversized files. They are replaced with a sentinel while the other files
    are parsed, and the table is read a second time only if the sentinel is found.
    """

    def stage_view(deliveries: Deliveries) -> DataFrame:
        return staged(view(deliveries), "deliveries")

    if not files.is_parquet(spark, files.require_path(spark, path)):
        return stage_view(
            read_deliveries(
                spark,
                path,
                whole_file_bytes=whole_file_bytes,
                lines_per_block=lines_per_block,
            )
        )

    packed = _scan_packed_files(spark, path, whole_file_bytes)
    marked = packed.select(
        F.when(packed["is_large"], _OVERSIZED_MARKER)
        .otherwise(packed["path"])
        .alias("path"),
        F.when(packed["is_large"], "").otherwise(packed["content"]).alias("content"),
    )
    small_file_results = stage_view(
        Deliveries.of_whole_files(repartition_small_scan(marked, "path"))
    )
    is_sentinel = F.col("path").eqNullSafe(_OVERSIZED_MARKER)
    if small_file_results.where(is_sentinel).isEmpty():
        return small_file_results
    return stack(
        [
            small_file_results.where(~is_sentinel),
            stage_view(
                _build_deliveries_from_lines(
                    _explode_lines(packed.where("is_large")), lines_per_block
                )
            ),
        ]
    )


def unpack_deliveries(packed: DataFrame, folder: str) -> None:
    """Write each ``(path, content)`` row as a file in a new ``folder``, which executors access via ``pyarrow.fs``.

    Fails if a path escapes the folder or would be skipped by a later scan.
    """
    spark = packed.sparkSession
    if files.exists(spark, folder):
        raise FileExistsError(f"{folder!r} already exists")
    uri = files.qualified_uri(spark, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(uri)
        # Write to a temporary path and then rename, so a retried task cannot leave a partial file.
        temp_path = f"{root}/.{uuid.uuid4().hex}"
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                if not _VISIBLE_CSV.fullmatch(path):
                    raise ValueError(
                        f"{path!r} is not the relative path of a visible .csv file"
                    )
                filesystem.create_dir(posixpath.dirname(f"{root}/{path}"))
                with filesystem.open_output_stream(temp_path) as stream:
                    stream.write(content.as_buffer())
                filesystem.move(temp_path, f"{root}/{path}")
        yield from ()

    repartition_small_scan(packed.select(*schemas.DELIVERIES), "path").mapInArrow(
        write_partition, "path string"
    ).collect()
    files.write_bytes(spark, f"{folder}/_SUCCESS", b"")


def normalize_fields(records: DataFrame) -> DataFrame:
    """Replace empty strings and null markers with null, and parse ``label`` as an integer."""
    return normalize_nulls(records, RAW_COLUMNS).withColumn(
        "label", parse_integer("label")
    )


def _read_packed(
    spark: SparkSession, path: str, whole_file_bytes: int, lines_per_block: int
) -> Iterator[Deliveries]:
    """Yield deliveries for the small files in a packed table, then for the large files, if any."""
    packed = _scan_packed_files(spark, path, whole_file_bytes)
    yield Deliveries.of_whole_files(
        repartition_small_scan(packed, "path").where("is_large IS NOT TRUE")
    )
    if not (large_files := packed.where("is_large")).isEmpty():
        yield _build_deliveries_from_lines(_explode_lines(large_files), lines_per_block)


def _scan_packed_files(
    spark: SparkSession, path: str, whole_file_bytes: int
) -> DataFrame:
    packed = schemas.require_columns(
        spark.read.parquet(path), schemas.DELIVERIES, repr(path)
    )
    return packed.selectExpr(
        "path", "content", f"octet_length(content) > {whole_file_bytes} AS is_large"
    )


def _explode_lines(packed: DataFrame) -> DataFrame:
    lines = r"explode(split(regexp_replace(content, '^\uFEFF', ''), '\n')) AS line"
    return packed.selectExpr("path", "0L AS split_start", lines)


def _read_folder(
    spark: SparkSession,
    path: str,
    pattern: str,
    whole_file_bytes: int,
    lines_per_block: int,
    range_bytes: int,
) -> Iterator[Deliveries]:
    """Yield deliveries for the small files, then for any large files read by byte range or by Spark's text reader."""
    base_dir = path if files.is_folder(spark, path) else posixpath.dirname(path) or "."
    folder = files.absolute_path(spark, base_dir)
    reader = RangeReader.at(files.qualified_uri(spark, base_dir), range_bytes)
    read_options = {"recursiveFileLookup": True, "pathGlobFilter": pattern}
    with _limit_listing_parallelism(spark):
        scanned_files = spark.read.load(path, "binaryFile", **read_options)
        relative_path = _relative_path(folder, "_metadata.file_path")
    # Treat all compressed files as large, since file size is a poor estimate of their uncompressed size.
    size = F.col("_metadata.file_size")
    is_large = (size > whole_file_bytes) | _has_extension([*CODECS, *_SPARK_CODECS])
    read_by_range = (
        is_large & ~_has_extension(_SPARK_CODECS) & F.lit(reader is not None)
    )
    read_by_line = is_large & ~read_by_range
    n_scanned, n_bytes, n_read_by_line = scanned_files.agg(
        F.count("*"), F.sum(F.when(read_by_range, size)), F.count_if(read_by_line)
    ).first()

    small_files = scanned_files.where(~is_large).select(
        relative_path, F.expr("make_valid_utf8(string(content)) AS content")
    )
    # The scan skips zero-byte files, but they still count as deliveries.
    if (listed_files := files.list_input_files(scanned_files)).count() > n_scanned:
        empty_files = listed_files.select(_relative_path(folder, "uri")).join(
            scanned_files.select(relative_path), "path", "anti"
        )
        small_files = stack([small_files, empty_files.withColumn("content", F.lit(""))])
    yield Deliveries.of_whole_files(small_files)
    if n_bytes:
        plan = plan_chunks(
            reader,
            scanned_files.where(read_by_range).select(
                relative_path, size.alias("size")
            ),
            n_bytes,
        )
        chunks = read_chunks(reader, plan, n_bytes).select(
            "path", "content", *_CHUNK_CONTEXT_DEFAULTS
        )
        yield Deliveries(
            chunks, plan.select("path", "n_records"), read_one_header(reader, plan)
        )
    if n_read_by_line:
        text_df = spark.read.options(**read_options).text(path, lineSep="\n")
        lines = text_df.where(read_by_line).select(
            relative_path,
            F.expr("_metadata.file_block_start AS split_start"),
            F.expr("make_valid_utf8(value) AS line"),
        )
        # A compressed file may have no lines. Prepend a blank line, which the parser ignores, so it still gets a status.
        placeholder_lines = scanned_files.where(read_by_line).select(
            relative_path, F.expr("-1L AS split_start"), F.lit("").alias("line")
        )
        yield _build_deliveries_from_lines(
            stack([placeholder_lines, lines]), lines_per_block
        )


@contextmanager
def _limit_listing_parallelism(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap file listing parallelism unless already configured. Spark defaults to one task per subfolder."""
    if spark.conf.get(_LISTING_PARALLELISM_KEY, None) is not None:
        yield
        return
    spark.conf.set(_LISTING_PARALLELISM_KEY, spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        spark.conf.unset(_LISTING_PARALLELISM_KEY)


def _has_extension(extensions: Sequence[str]) -> Column:
    return F.col("_metadata.file_name").rlike(rf"\.(?:{'|'.join(extensions)})\z")


def _sample_header(pieces: DataFrame) -> list[str] | None:
    records = pieces.select(first_record("content").alias("record")).where(
        "record != ''"
    )
    header_row = records.select(F.transform(csv_fields("record"), unquote)).first()
    return header_row and header_row[0]


def _relative_path(folder: str, uri_column: str) -> Column:
    # In a file URI, a plus sign is a literal character, not an encoded space.
    path = f"url_decode(replace(parse_url({uri_column}, 'PATH'), '+', '%2B'))"
    return F.expr(f"substr({path}, {len(folder.rstrip('/')) + 2}) AS path")


def _split(pieces: DataFrame) -> DataFrame:
    """Split each chunk into ``header`` and ``records`` (arrays of still-quoted fields) and flag an ``open_quote``."""
    return pieces.withColumn("lines", csv_records("content")).withColumns(
        {
            "header": F.transform(csv_fields(F.get("lines", 0)), unquote),
            "records": F.transform(F.expr("slice(lines, 2, size(lines))"), csv_fields),
            "open_quote": ends_inside_quotes(F.expr("try_element_at(lines, -1)")),
        }
    )


def _parse_chunks(pieces: DataFrame, columns: Sequence[str], exact: bool) -> DataFrame:
    """Parse each chunk with ``_split`` and add its file's ``missing_columns`` and validation ``status``."""
    missing_columns = F.array_except(
        F.lit(list(columns)), F.expr("coalesce(header, array())")
    )
    status = f"""CASE
        WHEN header IS NULL THEN 'empty'
        WHEN size(missing_columns) > 0 THEN 'missing_columns'
        WHEN {exact} AND size(header) > {len(set(columns))} THEN 'extra_columns'
        WHEN ends_open OR open_quote THEN 'open_quote'
        WHEN most_fields > size(header) OR exists(records, fields -> size(fields) > size(header)) THEN 'too_many_fields'
        ELSE 'ok' END"""
    return (
        _split(pieces)
        .withColumn("missing_columns", missing_columns)
        .withColumn("status", F.expr(status))
    )


def _build_deliveries_from_lines(lines: DataFrame, lines_per_block: int) -> Deliveries:
    """Group the lines of large files into chunks, and parse them once to attach file-level context to each chunk."""
    chunks = split_into_chunks(lines, lines_per_block)
    max_fields_expr = "array_max(transform(records, fields -> size(fields))) AS widest"
    chunk_stats = _split(chunks).selectExpr(
        "path",
        "piece",
        "open_quote",
        "bigint(size(records)) AS n_records",
        max_fields_expr,
    )
    file_window = Window.partitionBy("path")
    context = chunk_stats.select(
        *("path", "piece", "n_records"),
        (F.col("piece") == F.max("piece").over(file_window)).alias("is_last"),
        (
            F.sum("n_records").over(file_window.orderBy("piece")) - F.col("n_records")
        ).alias("records_before"),
        F.max("widest").over(file_window).alias("most_fields"),
        F.bool_or("open_quote").over(file_window).alias("ends_open"),
    )
    context = staged(context, "csv-context")
    chunks_with_context = lookup_join(chunks, context, ["path", "piece"]).select(
        "path", "content", *_CHUNK_CONTEXT_DEFAULTS
    )
    return Deliveries(
        chunks_with_context,
        context.select("path", "n_records"),
        chunks.select("content"),
    )
