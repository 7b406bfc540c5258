"""End-to-end pipeline tests: each stage's output feeds the next, and clean documents are retained."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from corpuslab.session import run_concurrently
from corpuslab.sources.scratch import staged
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents_frame,
    junk,
    prose,
    with_conflicting_columns,
)

CLEAN_DOCS = {doc_id: prose(doc_id) for doc_id in range(100, 140)} | {
    140: prose(140, n_lines=3000)
}
PASSAGE = prose(900, n_lines=5).replace("\n", " ")
ONE_LONG_LINE = prose(901, n_lines=20).replace("\n", " ")
INJECTED_DOCS = {
    200: junk(0),
    201: CLEAN_DOCS[100],
    202: f"{prose(202)}\n{PASSAGE}",
    203: f"{PASSAGE}\n{prose(203)}",
    204: ONE_LONG_LINE,
    205: f"{ONE_LONG_LINE} The end.",
    206: prose(206),
    207: "",
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    """Create a directory containing labels, a benchmark and an empty documents table."""
    tmp_dir = tmp_path_factory.mktemp("pipeline")
    pd.DataFrame(
        {"doc_id": list(CLEAN_DOCS)[:25], "quality": 1, "toxic": 0}
    ).to_parquet(tmp_dir / "labels.parquet")
    pd.DataFrame({"item_id": [1], "text": prose(206).split("\n")[3]}).to_parquet(
        tmp_dir / "benchmark.parquet"
    )
    empty_documents = (
        pd.DataFrame({"doc_id": [1], "text": "", "lang": ""}).convert_dtypes().head(0)
    )
    empty_documents.to_parquet(tmp_dir / "documents.parquet")
    return str(tmp_dir)


@pytest.fixture(scope="module")
def outputs(spark, data_dir) -> dict:
    """Return the input and each stage's output for the test corpus, plus the final output for the empty corpus."""

    def run_test_corpus() -> dict:
        docs = documents_frame(
            spark, [*CLEAN_DOCS.items(), *INJECTED_DOCS.items(), *EDGE_CASE_ROWS]
        )
        metadata_columns = {
            "lang": F.when(F.col("doc_id") > 8, "en"),
            "n_chars": F.length("text").cast("bigint"),
        }
        results = {
            "input": (
                docs := with_conflicting_columns(docs.withColumns(metadata_columns))
            )
        }
        for name, stage in corpus_pipeline.STAGES:
            results[name] = docs = staged(stage(spark, docs, data_dir), name)
        return results

    jobs = [run_test_corpus, lambda: {"empty": corpus_pipeline.run(spark, data_dir)}]
    stage_outputs, empty_outputs = run_concurrently(spark, lambda job: job(), jobs)
    return stage_outputs | empty_outputs


def test_each_stage_drops_expected_documents_and_preserves_schema(outputs):
    dropped_ids_by_stage = {
        "quality_classifier": [200, 207, None],
        "line_dedup": [201],
        "near_dedup": [205, 7],
        "decontamination": [206],
    }
    remaining_ids = [row.doc_id for row in outputs["input"].collect()]
    for name, doc_ids in dropped_ids_by_stage.items():
        for doc_id in doc_ids:
            remaining_ids.remove(doc_id)
        assert sorted(
            (row.doc_id for row in outputs[name].collect()), key=str
        ) == sorted(remaining_ids, key=str)
        assert outputs[name].dtypes == outputs["input"].dtypes


def test_removes_only_duplicate_passage_from_texts(outputs):
    rows = outputs["decontamination"].collect()
    texts = {row.doc_id: row.text for row in rows}
    assert (
        texts.items()
        >= (CLEAN_DOCS | {202: INJECTED_DOCS[202], 203: prose(203)}).items()
    )
    assert all(row.n_chars == len(row.text) for row in rows)


def test_packs_all_remaining_tokens(outputs, plain_ids):
    n_tokens = sum(
        len(plain_ids(row.text)) for row in outputs["decontamination"].collect()
    )
    assert outputs["packing"].agg(F.sum("length")).first()[0] == n_tokens


def test_empty_input_returns_empty_output_with_packing_schema(outputs):
    assert (
        outputs["empty"].isEmpty()
        and outputs["empty"].dtypes == outputs["packing"].dtypes
    )
