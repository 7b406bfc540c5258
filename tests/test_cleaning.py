"""Tests for the cleaning job and its input and output tables."""

import gzip
from functools import partial
from pathlib import Path

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from corpuslab.plans.cleaning import (
    Format,
    Mode,
    clean_corpus,
    read_clean_sets,
    read_label_sets,
)
from corpuslab.plans.profiling import chart_corpus, profile_corpus
from corpuslab.queries.preparation import preprocess_texts
from corpuslab.session import run_concurrently
from corpuslab.sources import deliveries, files, versions
from corpuslab.sources.csv_format import csv_reader, write_csv
from corpuslab.sources.deliveries import read_deliveries
from corpuslab.sources.schemas import LABELLED_TEXTS, SCORES, TEXTS, MissingColumnsError
from corpuslab.sources.tables import read_table
from tests import awkward_data
from tests.helpers import (
    assert_same_rows,
    raw_post,
    read_rows,
    collect_sorted_rows,
    texts_frame,
    write_table,
)

POSTS = [
    raw_post(0, "en", "NA", 1),
    raw_post(4, "ru", "два", 0),
    raw_post(9, "es", "tres", 1),
]


@pytest.fixture
def corpus(tmp_path) -> str:
    return write_table(tmp_path / "raw.parquet", "train_posts", POSTS)


@settings(max_examples=4)
@given(
    st.lists(
        st.text(st.sampled_from('a ,"\\\r\n\t#\x00\ufeff\uffff😀'), max_size=6),
        min_size=300,
        max_size=300,
    )
)
def test_csv_round_trips_arbitrary_text(spark, tmp_path_factory, texts):
    path = str(tmp_path_factory.mktemp("csv") / "texts")
    df = texts_frame(spark, texts)
    write_csv(df, path)
    assert_same_rows(
        csv_reader(spark).csv(path, df.schema),
        [(row_id, text or None) for row_id, text in enumerate(texts)],
    )


def test_written_csv_is_readable_by_pandas(spark, tmp_path):
    texts = [text for text in awkward_data.TEXTS if text and "\x00" not in text]
    write_csv(texts_frame(spark, texts).coalesce(1), str(tmp_path / "texts"))
    (csv_path,) = (tmp_path / "texts").glob("*.csv")
    assert pd.read_csv(csv_path, keep_default_na=False).text.tolist() == texts


def test_dev_flag_takes_precedence_over_by_label():
    assert Mode.from_flags() is Mode.TRAIN
    assert Mode.from_flags(by_label=True) is Mode.BY_LABEL
    assert Mode.from_flags(dev=True, by_label=True) is Mode.DEV


def test_rerun_overwrites_only_selected_mode(spark, corpus, tmp_path):
    output = str(tmp_path / "clean")
    subset_path = write_table(tmp_path / "smaller.parquet", "train_posts", POSTS[1:2])
    for mode in Mode:
        clean_corpus(spark, corpus, output, mode)
    clean_corpus(spark, subset_path, output, Mode.DEV)
    clean_corpus(spark, subset_path, output, Mode.BY_LABEL)
    assert_same_rows(
        read_clean_sets(spark, output, Mode.DEV),
        [("all", 4, "два", 0), ("ru", 4, "два", 0)],
    )
    assert_same_rows(
        read_label_sets(spark, output), [(0, 4, "два", 0, "ru", "negative")]
    )
    assert read_clean_sets(spark, output, Mode.TRAIN).count() == 5


@pytest.mark.parametrize("file_format", Format)
def test_language_partition_is_readable_as_standalone_corpus(
    spark, corpus, tmp_path, file_format
):
    clean_corpus(spark, corpus, str(tmp_path), file_format=file_format)
    english = read_table(
        spark, f"{tmp_path}/train/by_language/language=en", LABELLED_TEXTS
    )
    assert english.dtypes == list(LABELLED_TEXTS.items())
    assert collect_sorted_rows(english) == [(0, "NA", 1)]
    assert read_table(
        spark, f"{tmp_path}/train/by_language/language=fr", LABELLED_TEXTS
    ).isEmpty()
    all_languages = read_table(spark, f"{tmp_path}/train/by_language", LABELLED_TEXTS)
    assert collect_sorted_rows(all_languages.select("row_id", "language")) == [
        (0, "en"),
        (4, "ru"),
    ]


def test_raw_csv_corpus_gets_row_ids_and_keeps_extra_columns(spark, tmp_path):
    header = "﻿label,text,note,language,id,file_name,origin,type,split"
    lines = [header, '1.0,"a\r\nb",x,en,,,,,', "yes,NA,y,en,,,,,"]
    (tmp_path / "raw.csv").write_bytes("\r\n".join(lines).encode())
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    staged_before = set(checkpoint_dir.iterdir())
    cleaned = clean_corpus(
        spark, str(tmp_path / "raw.csv"), str(tmp_path / "clean")
    ).where("output = 'en'")
    assert set(checkpoint_dir.iterdir()) == staged_before
    assert_same_rows(
        cleaned.select("row_id", "text", "label", "note"),
        [(0, "a\r\nb", 1, "x"), (1, None, None, "y")],
    )


@pytest.mark.parametrize("mode", [Mode.TRAIN, Mode.BY_LABEL])
def test_csv_input_is_validated_on_write_without_staging_text(
    spark, tmp_path, monkeypatch, mode
):
    (raw_dir := tmp_path / "raw").mkdir()
    (raw_dir / "a.csv").write_text(f"{awkward_data.HEADER}\n,,,,,en,first,1\n")
    (raw_dir / "b.csv.gz").write_bytes(
        gzip.compress(f'{awkward_data.HEADER}\n,,,,,en,"sec\nond",1\n'.encode())
    )
    output = str(tmp_path / "clean")
    staged_columns = set()
    original_remove = files.remove_own_folder

    def record_columns_and_remove(session, folder: str) -> None:
        staged_columns.update(session.read.parquet(folder).columns)
        original_remove(session, folder)

    monkeypatch.setattr(files, "remove_own_folder", record_columns_and_remove)
    cleaned = clean_corpus(spark, str(raw_dir), output, mode)
    assert_same_rows(
        cleaned.select("row_id", "text").distinct(), [(0, "first"), (1, "sec\nond")]
    )
    assert staged_columns and not staged_columns & {"text", "content"}

    # Deliberately malformed file, in a language that has no output partition of its own.
    (raw_dir / "c.csv").write_text(f'{awkward_data.HEADER}\n,,,,,es,"never closed,1\n')
    with pytest.raises(ValueError, match="'c.csv' of .* cannot be read: open_quote"):
        clean_corpus(spark, str(raw_dir), output, mode)
    assert versions.current_version(spark, f"{output}/{mode}").endswith("v000001")


def test_csv_row_ids_are_ordered_by_file_name_then_record_position(spark, tmp_path):
    for name, count in (("b", 50), ("a", 3), ("c", 20)):
        (tmp_path / f"{name}.csv").write_text(
            "Question\n" + "".join(f"{name}{row:02d}\n" for row in range(count))
        )
    rows = sorted(collect_sorted_rows(read_table(spark, str(tmp_path), TEXTS)))
    assert rows == list(enumerate(sorted(text for _, text in rows))) and len(rows) == 73


def test_large_csv_corpus_is_read_in_byte_ranges(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        deliveries,
        "read_deliveries",
        partial(read_deliveries, whole_file_bytes=10, range_bytes=70),
    )
    texts = [f"post {row_id}" + "\nmore" * (row_id % 4) for row_id in range(40)]
    pd.DataFrame({"row_id": range(40), "text": texts, "path": "kept"}).to_csv(
        tmp_path / "large.csv", index=False
    )
    df = read_table(spark, str(tmp_path / "large.csv"), TEXTS)
    assert_same_rows(df, [(row_id, text, "kept") for row_id, text in enumerate(texts)])


def test_compressed_csv_corpus_gets_row_ids(spark, tmp_path):
    pd.DataFrame({"text": ["one\ntwo", "three"]}).to_csv(
        tmp_path / "posts.csv.gz", index=False
    )
    assert collect_sorted_rows(read_table(spark, str(tmp_path), TEXTS)) == [
        (0, "one\ntwo"),
        (1, "three"),
    ]


@pytest.mark.parametrize(
    ("suffix", "whole_file_bytes"), [(".csv", 1000), (".csv", 5), (".csv.gz", 1000)]
)
def test_malformed_file_is_rejected_on_every_read_path(
    spark, tmp_path, monkeypatch, suffix, whole_file_bytes
):
    monkeypatch.setattr(
        deliveries,
        "read_deliveries",
        partial(read_deliveries, whole_file_bytes=whole_file_bytes),
    )
    # Deliberately malformed file contents and the error each should raise.
    expected_errors = {
        'text\n"never closed\nsecond\nthird\n': "open_quote",
        'row_id,text\n0,"never closed\n1,second\n': "open_quote",
        "text\nhello, world\n": "too_many_fields",
        "row_id,text,label\n0,hello, world,1\n": "too_many_fields",
    }

    def assert_rejected(content: str) -> None:
        path = tmp_path / f"{len(content)}{suffix}"
        path.write_bytes(
            gzip.compress(content.encode())
            if suffix.endswith(".gz")
            else content.encode()
        )
        with pytest.raises(ValueError, match=expected_errors[content]):
            read_table(spark, str(path), TEXTS)

    run_concurrently(spark, assert_rejected, expected_errors)


def test_reads_all_rows_from_mixed_compression_directory_regardless_of_file_order(
    spark, tmp_path
):
    def assert_reads_all_rows(names: tuple[str, str]) -> None:
        (input_dir := tmp_path / f"first-{len(names[0])}").mkdir()
        for name, texts in zip(names, (["one", "two\nlines"], ["three", "four"])):
            pd.DataFrame({"text": texts}).to_csv(input_dir / name, index=False)
        assert collect_sorted_rows(read_table(spark, str(input_dir), TEXTS)) == list(
            enumerate(["one", "two\nlines", "three", "four"])
        )

    run_concurrently(
        spark, assert_reads_all_rows, [("a.csv.gz", "b.csv"), ("a.txt", "b.csv.gz")]
    )


def test_rejects_files_with_mismatched_schemas(spark, tmp_path):
    for name, content in {
        "a.csv": "text\none\n",
        "b.csv": "text,note\ntwo,lost\n",
    }.items():
        (tmp_path / name).write_text(content)
    with pytest.raises(ValueError, match="(missing|extra)_columns"):
        read_table(spark, str(tmp_path), TEXTS)


def test_rejects_scores_without_row_id(spark, awkward_dir, tmp_path):
    pd.read_parquet(f"{awkward_dir}/dev_scores.parquet").drop(
        columns="row_id"
    ).to_parquet(tmp_path / "scores.parquet")
    with pytest.raises(MissingColumnsError, match="row_id"):
        read_table(spark, str(tmp_path / "scores.parquet"), SCORES)


def test_missing_input_or_column_fails_without_writing_output(spark, corpus, tmp_path):
    spark.read.parquet(corpus).drop("origin").write.parquet(str(tmp_path / "partial"))
    with pytest.raises(FileNotFoundError):
        clean_corpus(spark, str(tmp_path / "absent.parquet"), str(tmp_path / "clean"))
    with pytest.raises(MissingColumnsError, match="origin"):
        clean_corpus(spark, str(tmp_path / "partial"), str(tmp_path / "clean"))
    assert not (tmp_path / "clean").exists()


def test_profiling_uses_question_column_as_text_and_writes_all_charts(spark, tmp_path):
    path = write_table(
        tmp_path / "generated.parquet", "generated_posts", [(0, "ouch 😀", 1)]
    )
    assert profile_corpus(spark, path).first().top_tokens == ["ouch", "😀"]
    chart_corpus(spark, path, str(tmp_path / "charts"))
    assert (
        len(
            list(
                Path(versions.current_version(spark, str(tmp_path / "charts"))).glob(
                    "section=*"
                )
            )
        )
        == 5
    )
    with pytest.raises(FileNotFoundError):
        profile_corpus(spark, str(tmp_path / "absent"))


def test_texts_are_transformed_before_validation_split(spark, awkward_dir):
    @F.pandas_udf("string")
    def keep_short(texts: pd.Series) -> pd.Series:
        return texts.where(texts.str.len() < 10)

    posts = preprocess_texts(spark, awkward_dir, keep_short).toPandas()
    split_posts = posts[posts.part.notna()]
    assert len(posts) == len(awkward_data.ROW_IDS) and posts.changed.any()
    assert split_posts.text.str.len().max() < 10 and not split_posts.changed.any()
    assert (split_posts.part == "validation").sum() == -(-len(split_posts) // 5)


def test_default_transform_collapses_whitespace(spark, awkward_dir):
    posts = read_rows(awkward_dir, "train_posts")
    expected = [
        (post["row_id"], post["text"] and " ".join(post["text"].split()))
        for post in posts
    ]
    assert_same_rows(
        preprocess_texts(spark, awkward_dir).select("row_id", "text"), expected
    )
