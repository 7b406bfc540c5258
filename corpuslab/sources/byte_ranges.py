"""Read large or compressed CSV files as self-contained CSV chunks, without shuffling file contents.

Tasks first scan a file's byte ranges and compute statistics for each. ``quote_states`` uses these to find record
boundaries. The same statistics give the number of records before each chunk and show whether the file is
malformed. Each chunk is then read directly from the file, prefixed with the header, and parsed once.

Compressed files are not seekable, so a single task streams each one, a range at a time.
"""

import io
import math
import re
from codecs import BOM_UTF8
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from corpuslab.functions.csv_text import FIELD, INSIDE_QUOTES
from corpuslab.sources.quote_states import assign_blocks_to_chunks
from corpuslab.sources.scratch import staged

RANGE_BYTES = 8 << 20
# File extensions that support streaming decompression, mapped to their codecs.
CODECS = {"gz": "gzip", "gzip": "gzip", "bz2": "bz2", "zst": "zstd", "zstd": "zstd"}

_BYTES_PER_TASK = 32 << 20
# A quote opens a field only at the start of the text or after a comma or line feed.
_QUOTED_FIELD = re.compile(rf'"(?<![^,\n]"){INSIDE_QUOTES}"?'.encode())
_NEXT_RECORD = re.compile(rf"(?:\r?\n)*+{FIELD}(?:,{FIELD})*+(?:\r?\n)?".encode())
_COUNTS = (
    "lead",
    "lead_commas",
    "n_records",
    "first_end",
    "most_commas",
    "last_commas",
)
_BLOCK_STATS_TYPE = pa.struct(
    {**dict.fromkeys(_COUNTS, pa.int64()), "ends_open": pa.bool_()}
)
_RANGE_STATS_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "start": pa.int64(),
        "length": pa.int64(),
        "closed": _BLOCK_STATS_TYPE,
        "open": _BLOCK_STATS_TYPE,
    }
)


@dataclass(frozen=True)
class RangeReader:
    """Reads byte ranges of files under ``root`` directly on the executors."""

    system: fs.FileSystem
    root: str
    range_bytes: int = RANGE_BYTES

    @classmethod
    def at(cls, folder_uri: str, range_bytes: int = RANGE_BYTES) -> Self | None:
        """Create a reader for a folder, or return ``None`` if PyArrow cannot access it and Spark must read it."""
        try:
            filesystem, root = fs.FileSystem.from_uri(folder_uri)
            is_directory = filesystem.get_file_info(root).type == fs.FileType.Directory
        except (pa.ArrowException, OSError):
            return None
        return cls(filesystem, root, range_bytes) if is_directory else None

    def _open(self, path: str) -> io.BufferedReader:
        full_path = f"{self.root}/{path}"
        codec = _detect_codec(path)
        source = (
            self.system.open_input_stream(full_path, codec)
            if codec
            else self.system.open_input_file(full_path)
        )
        return io.BufferedReader(source)

    def _blocks(self, path: str, start: int) -> Iterator[tuple[int, bytes]]:
        """Yield ``(offset, block)`` for the full lines starting in one range, or in each range of a compressed file."""

        def read_full_lines(size: int) -> bytes:
            block = source.read(size)
            return block if block.endswith(b"\n") else block + source.readline()

        with self._open(path) as source:
            end = start + self.range_bytes
            if start:
                source.seek(start - 1)
                start += len(source.readline(self.range_bytes + 1)) - 1
            if start < end:
                yield start, (block := read_full_lines(end - start))
            while _detect_codec(path) and (
                next_block := read_full_lines(self.range_bytes)
            ):
                start, block = start + len(block), next_block
                yield start, block

    def survey(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compute block statistics for each ``(path, start)`` under both initial quote states. Runs on executors."""
        for byte_range in (row for batch in batches for row in batch.to_pylist()):
            for start, block in self._blocks(**byte_range):
                if start == 0 and block.startswith(BOM_UTF8):
                    block = block.replace(BOM_UTF8, b"\n" * len(BOM_UTF8), 1)
                # A file's first block cannot start inside quotes.
                stats = {
                    "closed": _compute_block_stats(block, False),
                    "open": _compute_block_stats(block if start else b"", True),
                }
                yield pa.RecordBatch.from_pylist(
                    [byte_range | {"start": start, "length": len(block)} | stats],
                    _RANGE_STATS_SCHEMA,
                )

    def contents(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Read the chunks in ``pieces`` on executors. A compressed ``path`` must list all of its chunks, in order."""
        for path, chunks in (
            row
            for batch in batches
            for row in zip(batch["path"].to_pylist(), batch["pieces"])
        ):
            plan = pa.RecordBatch.from_struct_array(chunks.values)
            with self._open(path) as source:
                header = source.read(plan["header_end"][0].as_py())
                for index, chunk in enumerate(
                    plan.select(["start", "end"]).to_pylist()
                ):
                    start, end = (max(offset, len(header)) for offset in chunk.values())
                    if not _detect_codec(path):
                        source.seek(start)
                    content = pa.array([header + source.read(end - start)])
                    yield plan.slice(index, 1).append_column("content", content)


def plan_chunks(reader: RangeReader, listing: DataFrame, n_bytes: int) -> DataFrame:
    """Scan the files in a ``(path, size)`` listing, totaling ``n_bytes``, and stage one row per chunk.

    Each row has the chunk's offsets, ``n_records``, ``records_before`` and ``is_last``, plus the file-level
    ``most_fields`` (maximum fields per record) and ``ends_open`` (the file ends inside a quoted field).
    """
    range_offsets = F.expr(
        f"sequence(0L, greatest(size - 1, 0), {reader.range_bytes}L)"
    )
    starts = F.explode(
        F.when(_is_compressed(), F.array(F.lit(0))).otherwise(range_offsets)
    ).alias("start")
    ranges = _repartition_by_size(
        listing.select("path", starts), n_bytes, "path", "start"
    )
    return staged(
        _build_chunk_plan(
            ranges.mapInArrow(reader.survey, from_arrow_schema(_RANGE_STATS_SCHEMA))
        ),
        "csv-ranges",
    )


def read_chunks(reader: RangeReader, plan: DataFrame, n_bytes: int) -> DataFrame:
    """Read the chunks planned by ``plan_chunks`` and return the plan rows with a ``content`` column added."""
    chunk_struct = F.struct(
        "start", *(name for name in plan.columns if name != "start")
    )
    read_groups = plan.groupBy(
        "path", F.when(~_is_compressed(), F.col("start")).alias("entry")
    )
    read_groups = _repartition_by_size(
        read_groups.agg(F.sort_array(F.collect_list(chunk_struct)).alias("pieces")),
        n_bytes,
        "path",
        "entry",
    )
    output_schema = f"{plan.select(chunk_struct.alias('piece')).select('piece.*').schema.toDDL()}, content binary"
    chunks = read_groups.select("path", "pieces").mapInArrow(
        reader.contents, output_schema
    )
    return chunks.withColumn("content", F.expr("make_valid_utf8(string(content))"))


def read_one_header(reader: RangeReader, plan: DataFrame) -> DataFrame:
    """Return the header of an arbitrary file in ``plan`` as ``content``, or no rows if no file has a header."""
    header_plan = (
        plan.where("header_end > 0")
        .limit(1)
        .selectExpr("path", "0L AS start", "0L AS end", "header_end")
    )
    return read_chunks(reader, header_plan, n_bytes=0).select("content")


def _detect_codec(path: str) -> str | None:
    return CODECS.get(path.rpartition(".")[2]) if "." in path else None


def _is_compressed() -> Column:
    return F.col("path").rlike(rf"\.(?:{'|'.join(CODECS)})\z")


def _repartition_by_size(df: DataFrame, n_bytes: int, *keys: str) -> DataFrame:
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(
        max(math.ceil(n_bytes / _BYTES_PER_TASK), 2 * parallelism), *keys
    )


def _compute_block_stats(block: bytes, starts_in_quotes: bool) -> dict:
    """Compute a block's record boundaries and comma counts. Its first ``lead`` bytes belong to an earlier record."""
    text = b'"' * starts_in_quotes + block
    # Mask each quoted field with one letter so every record is one line. An unclosed field consumes the NUL sentinel.
    masked = np.frombuffer(_QUOTED_FIELD.sub(b"x", text + b"\0"), np.uint8)
    ends_in_quotes = bool(masked[-1])
    line_feeds = np.flatnonzero(masked == ord("\n"))
    line_ends = np.append(line_feeds, len(masked) - (not ends_in_quotes))
    comma_counts = np.diff(
        np.searchsorted(np.flatnonzero(masked == ord(",")), line_ends), prepend=0
    )
    is_record = np.diff(line_ends, prepend=-1) - 1 > np.append(
        masked[line_feeds - 1] == ord("\r"), False
    )

    n_records = int(is_record[int(starts_in_quotes) :].sum())
    lead_bytes = _NEXT_RECORD.match(text).end() - 1 if starts_in_quotes else 0
    first_record_end = (
        _NEXT_RECORD.match(block, lead_bytes).end()
        if n_records > ends_in_quotes
        else None
    )
    counts = (
        lead_bytes,
        int(comma_counts[0]) * starts_in_quotes,
        n_records,
        first_record_end,
        int(comma_counts.max()),
        int(comma_counts[-1]),
    )
    return dict(zip(_COUNTS, counts, strict=True), ends_open=ends_in_quotes)


def _build_chunk_plan(range_stats: DataFrame) -> DataFrame:
    quote_state_exprs = (
        "closed.ends_open AS opens",
        "open.ends_open AS stays_open",
        "open.lead AS lead_if_open",
    )
    blocks = assign_blocks_to_chunks(
        range_stats.selectExpr("*", *quote_state_exprs), "start"
    )
    blocks = blocks.withColumn("own", F.expr("if(starts_open, open, closed)"))
    segments = blocks.selectExpr(
        "path",
        "ends_open",
        """stack(2,
            earlier_piece, start, start + lead, 0L, bigint(NULL), 0L, own.lead_commas,
            own_piece, start + lead, start + length, own.n_records, start + own.first_end,
                own.most_commas, own.last_commas
        ) AS (piece, start, end, n_records, first_end, most_commas, last_commas)""",
    )
    chunks = segments.where("piece IS NOT NULL").groupBy("path", "piece")
    chunks = chunks.agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.sum("n_records").alias("n_records"),
        F.max("first_end").alias("first_end"),
        F.expr("1 + greatest(max(most_commas), sum(last_commas)) AS most_fields"),
        F.max_by("ends_open", "end").alias("ends_open"),
    )
    running_window = Window.partitionBy("path").orderBy("piece")
    file_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Exclude the header, which is the file's first record, from the count.
    cumulative_records = F.sum("n_records").over(running_window) - 1
    records_before = F.greatest(cumulative_records - F.col("n_records"), F.lit(0))
    header_end = F.min(
        F.expr("if(n_records > 0, coalesce(first_end, end), NULL)")
    ).over(file_window)
    return chunks.select(
        *("path", "start", "end"),
        F.coalesce(header_end, F.lit(0)).alias("header_end"),
        (F.greatest(cumulative_records, F.lit(0)) - records_before).alias("n_records"),
        records_before.alias("records_before"),
        (F.col("piece") == F.max("piece").over(file_window)).alias("is_last"),
        F.max("most_fields").over(file_window).alias("most_fields"),
        F.last("ends_open").over(file_window).alias("ends_open"),
    )
