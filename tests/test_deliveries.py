"""Tests for parsing raw CSV deliveries, using Python's ``csv`` module as the reference."""

import bz2
import csv
import gzip
import io
import re
import zlib
from collections import defaultdict
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from corpuslab.operators.frames import literal_frame
from corpuslab.plans.cleaning import Mode, read_clean_sets
from corpuslab.plans.ingestion import clean_deliveries, ingest_deliveries
from corpuslab.queries import preparation
from corpuslab.settings import LANGUAGES, RAW_COLUMNS
from corpuslab.sources.byte_ranges import RangeReader
from corpuslab.sources.csv_format import NULL_MARKERS
from corpuslab.sources.deliveries import (
    Deliveries,
    read_deliveries,
    stage_deliveries,
    unpack_deliveries,
)
from corpuslab.sources.schemas import RAW_POSTS
from corpuslab.sources.scratch import temporary_tables
from corpuslab.sources.tables import read_table
from tests.awkward_data import FILES, HEADER
from tests.helpers import (
    assert_same_rows,
    read_rows,
    session_settings,
    shuffled_columns,
)

# Random combinations of these fragments deliberately produce all kinds of malformed files.
FRAGMENTS = st.sampled_from(
    ['"', '"', '""', ",", ",", "\n", "\n", "\r\n", "a", "é😀", " ", "\\"]
)
CONTENTS = st.lists(FRAGMENTS, max_size=30).map(
    lambda body: f"{HEADER}\n{''.join(body)}"
)


def reference_parse_csv(
    content: str,
) -> tuple[str, list[str], list[str], list[list[str]]]:
    """Parse CSV content and return its validation status, missing columns, header and records."""
    sentinel = "\nEND OF FILE"
    rows = [
        row
        for row in csv.reader(
            io.StringIO(content.removeprefix("\ufeff") + sentinel, newline="")
        )
        if row
    ]
    quotes_closed = rows[-1] == [sentinel.strip()]
    header, *records = (rows[:-1] if quotes_closed else rows) or [[]]
    missing = [name for name in RAW_COLUMNS if name not in header]
    errors = {
        "empty": not header,
        "missing_columns": missing,
        "open_quote": not quotes_closed,
        "too_many_fields": any(len(record) > len(header) for record in records),
    }
    return (
        next((error for error, detected in errors.items() if detected), "ok"),
        missing,
        header,
        records,
    )


def expected_verdicts(files: dict[str, str]):
    for path, content in files.items():
        status, missing, header, records = reference_parse_csv(content)
        counts = len(records), sum(len(record) < len(header) for record in records)
        yield path, status, missing, *(counts if status == "ok" else (None, None))


def expected_rows(files: dict[str, str]):
    for path, content in files.items():
        status, _, header, records = reference_parse_csv(content)
        if status != "ok":
            yield path, status, None, *[None] * len(RAW_COLUMNS)
            continue
        for record_no, record in enumerate(records):
            yield path, None, record_no, *map(
                dict(zip(header, record)).get, RAW_COLUMNS
            )


def expected_table(files: dict[str, str]):
    for path, reason, record_no, *fields, label in expected_rows(files):
        if reason is None:
            typed_label = (
                int(float(label))
                if re.fullmatch(r"-?[0-9]{1,9}(\.0)?", label or "")
                else None
            )
            yield path, record_no, *(
                None if field in ("", *NULL_MARKERS) else field for field in fields
            ), typed_label


def expected_sets(files: dict[str, str]):
    datasets = defaultdict(list)
    for path, reason, *_, language, _, label in expected_rows(files):
        for output in ("all", language) if reason is None else ():
            datasets[
                "dev" if Path(path).name.startswith("dev") else "train", output
            ].append((path, label))
    for mode in ("train", "dev"):
        for output in (*LANGUAGES, "all"):
            paths, labels = (
                zip(*datasets[mode, output]) if datasets[mode, output] else ((), ())
            )
            positives = labels.count("1") + labels.count("1.0")
            yield mode, output, len(paths), positives, len(set(paths)), (
                mode,
                output,
            ) == ("train", "all")


def write_files(directory: Path, files: dict[str, str]) -> str:
    for path, content in files.items():
        (directory / path).parent.mkdir(parents=True, exist_ok=True)
        (directory / path).write_bytes(content.encode())
    return str(directory)


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (preparation.validate_corpus_files, expected_verdicts),
        (preparation.ingest_corpus_files, expected_table),
        (preparation.clean_corpus_files, expected_sets),
    ],
)
def test_packed_delivery_queries_match_reference(
    spark, on_every_folder, query, expected
):
    def assert_matches_reference(data_dir: str) -> None:
        files = {
            row["path"]: row["content"] for row in read_rows(data_dir, "corpus_files")
        }
        assert_same_rows(query(spark, data_dir), expected(files))

    on_every_folder(assert_matches_reference)


@given(st.lists(CONTENTS, min_size=100, max_size=100))
def test_parser_matches_python_csv_on_arbitrary_text(spark, contents):
    files = {str(index): content for index, content in enumerate(contents)}
    deliveries = Deliveries.of_whole_files(
        literal_frame(spark, files.items(), "path string, content string")
    )
    assert_same_rows(deliveries.rows(), expected_rows(files))


def test_parses_large_field_with_escaped_quotes(spark):
    content = f'{HEADER}\n,,,,,en,"{'a""' * 300_000}",1\n'
    deliveries = Deliveries.of_whole_files(
        literal_frame(spark, [("big.csv", content)], "path string, content string")
    )
    assert deliveries.rows().first().text == 'a"' * 300_000


def test_ingests_directory_and_reports_rejected_files(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "in coming", FILES | {"notes.txt": "not a delivery"}
    )
    result = ingest_deliveries(spark, input_dir, str(tmp_path / "table"))
    assert_same_rows(result.accepted, expected_table(FILES))
    assert_same_rows(
        result.rejected, [row[:2] for row in expected_rows(FILES) if row[1]]
    )
    corpus = read_table(spark, f"{tmp_path}/table/outcome=accepted", RAW_POSTS)
    assert_same_rows(corpus.select("row_id"), zip(range(result.accepted.count())))


def test_validates_and_parses_compressed_deliveries(spark, tmp_path):
    compressors = {"gz": gzip.compress, "bz2": bz2.compress, "deflate": zlib.compress}
    contents = {
        f"{index}.CSV.{suffix}": text
        for index, text in enumerate(FILES.values())
        for suffix in compressors
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(
            compressors[name.split(".")[-1]](content.encode())
        )
    deliveries = read_deliveries(spark, str(tmp_path), range_bytes=9)
    assert_same_rows(deliveries.verdicts(), expected_verdicts(contents))
    assert_same_rows(deliveries.rows(), expected_rows(contents))


def test_reads_all_concatenated_compressed_streams(spark, tmp_path):
    content = HEADER + "".join(f'\n{row},,,,,en,"two\nlines",1' for row in range(20))
    codecs = {"a.csv.gz": "gzip", "b.csv.bz2": "bz2", "c.csv.zst": "zstd"}
    for name, codec in codecs.items():
        for start in range(0, len(content), 100):
            with pa.CompressedOutputStream(
                open(tmp_path / name, "ab"), codec
            ) as stream:
                stream.write(content[start : start + 100].encode())
    deliveries = read_deliveries(spark, str(tmp_path), range_bytes=70)
    assert_same_rows(deliveries.rows(), expected_rows(dict.fromkeys(codecs, content)))


def test_unpacking_rejects_path_traversal(spark, tmp_path):
    packed = literal_frame(
        spark, [("data/../../escaped.csv", "")], "path string, content string"
    )
    with pytest.raises(PythonException, match="relative path"):
        unpack_deliveries(packed, str(tmp_path / "folder"))
    assert not (tmp_path / "escaped.csv").exists()


@pytest.mark.parametrize("range_bytes", [5, 60, None])
@settings(max_examples=2)
@given(contents=st.lists(CONTENTS, min_size=60, max_size=60))
def test_splitting_large_files_preserves_rows(
    spark, tmp_path_factory, monkeypatch, range_bytes, contents
):
    if range_bytes is None:
        monkeypatch.setattr(RangeReader, "at", lambda *args: None)
    files = FILES | {f"{index}.csv": content for index, content in enumerate(contents)}
    files["long.csv"] = HEADER + "".join(
        f'\n{row},,,,,en,"{"line\n" * (row % 7)}",1' for row in range(100)
    )
    files["late header é+.csv"] = (
        f'\ufeff\n\r\n{"\n" * 70}"two\nlines",{HEADER}\n"a\n",\n\n,"b\n\n",c'
    )
    files["wide.csv"] = f'{HEADER}\n,,,"\n{"x" * 70}\n",,,"\n{"x" * 70}\n",,\n'
    input_dir = write_files(tmp_path_factory.mktemp("large"), files)
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        deliveries = read_deliveries(
            spark,
            input_dir,
            whole_file_bytes=2,
            lines_per_block=2,
            range_bytes=range_bytes,
        )
    assert_same_rows(deliveries.rows(), expected_rows(files))
    assert_same_rows(deliveries.verdicts(), expected_verdicts(files))
    record_counts = dict(deliveries.counts.groupBy("path").sum("n_records").collect())
    assert all(
        record_counts[path] == n
        for path, status, _, n, _ in expected_verdicts(files)
        if status == "ok"
    )


def test_large_file_is_parsed_in_parallel_without_shuffling_or_staging_text(
    spark, tmp_path
):
    input_dir = write_files(
        tmp_path, {"large.csv": HEADER + '\n,,,,,en,"two\nlines",1' * 500}
    )
    with temporary_tables(spark) as staged_paths:
        rows = read_deliveries(
            spark, input_dir, whole_file_bytes=100, range_bytes=300
        ).rows()
        (split_plan,) = (spark.read.parquet(path) for path in staged_paths)
        assert [
            name
            for name, dtype in split_plan.dtypes
            if dtype not in ("bigint", "boolean")
        ] == ["path"]
        shuffled = shuffled_columns(rows)
        assert "pieces" in shuffled and not shuffled & {
            "content",
            "lines",
            "records",
            "text",
        }
        rows_per_partition = [
            count for _, count in rows.groupBy(F.spark_partition_id()).count().collect()
        ]
        assert sum(rows_per_partition) == 500 and max(rows_per_partition) < 300


def test_splitting_large_packed_files_preserves_rows(spark, awkward_dir):
    deliveries = read_deliveries(
        spark,
        f"{awkward_dir}/corpus_files.parquet",
        whole_file_bytes=2,
        lines_per_block=2,
    )
    assert_same_rows(deliveries.rows(), expected_rows(FILES))


@pytest.mark.parametrize(
    ("view", "expected"),
    [(Deliveries.rows, expected_rows), (Deliveries.verdicts, expected_verdicts)],
)
def test_staging_includes_deferred_oversized_packed_files(
    spark, awkward_dir, view, expected
):
    median_size = sorted(len(content.encode()) for content in FILES.values())[
        len(FILES) // 2
    ]
    staged = stage_deliveries(
        spark,
        f"{awkward_dir}/corpus_files.parquet",
        view,
        median_size,
        lines_per_block=2,
    )
    assert_same_rows(staged, expected(FILES))


def test_rerun_after_interrupted_cleaning_writes_each_record_once(spark, tmp_path):
    input_dir = write_files(tmp_path / "in", FILES)
    output = tmp_path / "clean"
    write_files(
        output, {"train/v000001/all/part-0.csv": "left behind by a run that stopped"}
    )
    result = clean_deliveries(spark, input_dir, str(output))
    assert_same_rows(result.accepted, expected_sets(FILES))
    assert result.rejected.count() == 5
    assert read_clean_sets(spark, str(output), Mode.DEV).columns == [
        "output",
        "path",
        "record_no",
        "text",
        "label",
    ]


@pytest.mark.parametrize("job", [ingest_deliveries, clean_deliveries])
def test_missing_input_directory_raises(spark, tmp_path, job):
    with pytest.raises(FileNotFoundError):
        job(spark, str(tmp_path / "absent"), str(tmp_path / "out"))
