"""Skew tests on a corpus where a third of the rows are identical, with broadcast joins and AQE disabled."""

import pytest
from pyspark.sql import functions as F

from corpuslab.llm.documents import (
    apply_text_edits,
    select_keyed_texts,
    deduplicate_by_key,
    exclude_documents,
)
from corpuslab.llm.packing import pack_documents
from corpuslab.llm.tables import labelled_texts
from corpuslab.llm.token_files import read_token_files, write_token_files
from tests.helpers import assert_same_rows, session_settings
from tests.llm.corpora import with_conflicting_columns

N_ROWS = 30_000
N_COPIES = N_ROWS // 3


@pytest.fixture
def documents(spark, no_broadcasts):
    with session_settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "16"},
    ):
        ids = spark.range(0, N_ROWS, numPartitions=16).selectExpr(
            "if(id % 3 = 0, 0, id) AS doc_id"
        )
        yield ids.selectExpr("doc_id", "concat('text ', doc_id) AS text")


def with_edge_case_columns(documents):
    return with_conflicting_columns(documents).selectExpr(
        "*", "map(1, 2) AS document", "1 AS _salt", "2 AS _key"
    )


def assert_no_partition_skew(df, n_rows: int) -> None:
    partition_sizes = [
        count for _, count in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == n_rows and max(partition_sizes) < N_COPIES / 2


def test_excluding_other_rows_avoids_skew(documents):
    input_df = with_edge_case_columns(documents)
    filtered = exclude_documents(
        input_df, select_keyed_texts(documents).where("key.doc_id % 3 = 1")
    )
    assert filtered.dtypes == input_df.dtypes
    assert_no_partition_skew(filtered, N_ROWS - N_COPIES)


def test_editing_duplicate_rows_avoids_skew(documents):
    edits = (
        select_keyed_texts(documents)
        .where("key.doc_id = 0")
        .selectExpr("key", "array(7) AS places")
        .distinct()
    )
    input_df = with_edge_case_columns(documents)
    edited = apply_text_edits(
        input_df,
        edits,
        lambda text, positions: {"text": F.when(positions.isNull(), text)},
    )
    assert (
        edited.dtypes == input_df.dtypes
        and edited.where("text IS NULL").count() == N_COPIES
    )
    assert_no_partition_skew(edited, N_ROWS)


def test_deduplicate_by_key_removes_duplicate_rows(documents):
    deduplicated = deduplicate_by_key(
        with_edge_case_columns(documents),
        select_keyed_texts(documents).where("key.doc_id = 0"),
    )
    assert_same_rows(deduplicated.select("doc_id", "text"), documents.distinct())


def test_duplicate_labels_with_int_ids_do_not_fan_out_rows(documents):
    labels = documents.selectExpr("int(doc_id)", "1 AS toxic")
    assert_no_partition_skew(labelled_texts(documents, labels, "toxic"), N_ROWS)


def test_packing_distributes_duplicates_across_lanes(documents, vocabulary):
    packed = pack_documents(
        documents, vocabulary, capacity=1 << 20, open_bins=64, lane_pieces=N_ROWS // 10
    )
    # At this capacity, each lane fits into a single sequence.
    lane_sizes = [count for _, count in packed.groupBy("sequence_id").count().collect()]
    assert sum(lane_sizes) == N_ROWS and max(lane_sizes) < N_COPIES / 2


def test_duplicates_are_written_to_multiple_shards_in_order(
    spark, documents, vocabulary, tmp_path
):
    manifest = write_token_files(documents, str(tmp_path), vocabulary).toPandas()
    assert (
        manifest.n_documents.sum() == N_ROWS
        and manifest.n_documents.max() < N_COPIES / 2
    )
    stored = (
        read_token_files(spark, str(tmp_path))
        .drop("ids")
        .toPandas()
        .sort_values("start")
    )
    assert (
        stored.doc_id.is_monotonic_increasing
        and (stored.start + stored.n_tokens == stored.n_tokens.cumsum()).all()
    )
