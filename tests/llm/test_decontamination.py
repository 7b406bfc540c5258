"""Test benchmark decontamination against a brute-force n-gram search in pure Python."""

import hashlib
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from corpuslab.llm import decontamination
from corpuslab.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from corpuslab.llm.queries import benchmark_overlap
from corpuslab.operators.frames import literal_frame
from corpuslab.sources.scratch import staged
from tests.helpers import assert_same_rows, physical_plan, read_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    documents_frame,
    prose,
    with_conflicting_columns,
)


def reference_words(text: str | None) -> tuple[str, ...]:
    return tuple(
        re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
    )


def reference_overlap(texts: dict, items: list[tuple], ngram_size: int):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = reference_words(text)
        for start in range(max(len(words) - ngram_size + 1, bool(words))):
            ngram_index[words[start : start + ngram_size]].add(item_id)
    lengths = set(map(len, ngram_index))
    for doc_id, text in texts.items():
        words = reference_words(text)
        matches = [
            (pos, n)
            for n in lengths
            for pos in range(len(words) - n + 1)
            if words[pos : pos + n] in ngram_index
        ]
        item_ids = {
            str(item)
            for pos, n in matches
            for item in ngram_index[words[pos : pos + n]]
            if item is not None
        }
        yield doc_id, len(words), sorted(
            {pos + offset for pos, n in matches for offset in range(n)}
        ), sorted(item_ids)


def benchmark_frame(spark, items):
    return literal_frame(spark, items, "item_id bigint, text string")


def random_case() -> tuple[dict, list[tuple]]:
    rng = random.Random(0)

    def generate_text(length: int) -> str:
        return "".join(
            rng.choice("abcABÉé") + rng.choice([" ", "_", ", ", "\n"])
            for _ in range(length)
        )

    items = [
        *((i % 25, generate_text(rng.randrange(2, 8))) for i in range(30)),
        (None, "two words"),
        (40, None),
    ]
    return dict(
        enumerate(
            [*EDGE_CASE_TEXTS, *(generate_text(rng.randrange(30)) for _ in range(150))]
        )
    ), [*items, (41, "ha " * 9)]


@pytest.mark.parametrize("max_bytes", [1 << 20, 2000, 1])
def test_finds_all_matching_ngrams_in_one_scan_regardless_of_hash_set_size(
    spark, tmp_path, monkeypatch, max_bytes
):
    (texts, items), plans = random_case(), []
    documents_frame(spark, texts.items()).write.parquet(str(tmp_path / "corpus"))

    def record_plan_and_stage(df, name: str):
        plans.append(physical_plan(df))
        return staged(df, name)

    monkeypatch.setattr(decontamination, "staged", record_plan_and_stage)
    actual_df = find_contamination(
        spark.read.parquet(str(tmp_path / "corpus")),
        benchmark_frame(spark, items),
        4,
        max_bytes,
    )
    all_plans = "".join([*plans, physical_plan(actual_df)])
    assert all_plans.count("struct<doc_id:bigint,text:string>") == 1 and not re.search(
        "Python|Arrow", all_plans
    )
    assert_same_rows(actual_df.drop("key"), reference_overlap(texts, items, 4))


def test_hash_collisions_cause_no_false_positives(spark, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda *cols: (F.hash(*cols) % 3).cast("bigint"))
    texts, items = random_case()
    actual_df = find_contamination(
        documents_frame(spark, texts.items()), benchmark_frame(spark, items), 4
    )
    assert_same_rows(actual_df.drop("key"), reference_overlap(texts, items, 4))


def test_removes_contaminated_spans_and_preserves_other_content(spark):
    rows = [
        (1, "  Keep THIS: What is-the ANSWER? Then\nmore."),
        (2, "What is the"),
        (3, None),
    ]
    documents_df = with_conflicting_columns(documents_frame(spark, rows))
    cleaned_df = remove_contaminated_spans(
        documents_df, benchmark_frame(spark, [(0, "what is the answer")])
    )
    assert_same_rows(
        cleaned_df,
        [
            (*row, *CONFLICTING_COLUMN_NAMES)
            for row in [(1, "  Keep THIS: Then\nmore."), *rows[1:]]
        ],
    )


def test_drops_only_contaminated_rows_given_null_and_duplicate_ids(spark):
    documents_df = with_conflicting_columns(documents_frame(spark, EDGE_CASE_ROWS))
    benchmark_df = with_conflicting_columns(
        benchmark_frame(spark, [(0, prose(2)), (1, prose(4))])
    )
    expected = [
        (*row, *CONFLICTING_COLUMN_NAMES)
        for row in EDGE_CASE_ROWS
        if row[1] not in (prose(2), prose(4))
    ]
    assert_same_rows(drop_contaminated(documents_df, benchmark_df), expected)
    assert_same_rows(
        drop_contaminated(documents_df, benchmark_df.limit(0)), documents_df
    )
    assert drop_contaminated(documents_df.limit(0), benchmark_df).isEmpty()


def test_sample_corpus_matches_reference(spark, sample_dir, sample_texts):
    items = [
        (row["item_id"], row["text"]) for row in read_rows(sample_dir, "benchmark")
    ]
    expected = [
        (
            doc_id,
            n_words,
            len(positions),
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            bool(positions),
        )
        for doc_id, n_words, positions, ids in reference_overlap(
            sample_texts, items, 10
        )
    ]
    assert any(row[-1] for row in expected)
    assert_same_rows(benchmark_overlap(spark, sample_dir), expected)
