"""Test the phrase graph and collocations against brute-force n-gram counts in pure Python."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from corpuslab.llm.collocations import find_collocations, score_phrases
from corpuslab.llm.de_bruijn import build_phrase_graph, gram_language, gram_text
from corpuslab.llm.gram_shards import gram_hashes, plan_shards
from corpuslab.llm.queries import top_collocations
from corpuslab.operators.frames import literal_frame
from tests.helpers import assert_same_rows, read_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    documents_frame,
    with_conflicting_columns,
)


def reference_ngram_counts(texts: list[tuple], max_length: int) -> dict[str, Counter]:
    counts = defaultdict(Counter)
    for lang, text in texts:
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = tuple(re.findall(r"[^\x20\x09]+", segment))
            phrases = (
                words[pos : pos + n]
                for n in range(1, max_length + 1)
                for pos in range(len(words) - n + 1)
            )
            counts["und" if lang is None else lang].update(phrases)
    return counts


def reference_collocations(
    texts: list[tuple], max_length: int = 4, least: int = 30, top: int = 2000
):
    for lang, counts in reference_ngram_counts(texts, max_length).items():
        frequent = {
            phrase: count
            for phrase, count in counts.items()
            if len(phrase) > 1 and count >= least
        }
        subsumed = {
            phrase[pos : pos + n]
            for phrase, count in frequent.items()
            for n in range(2, len(phrase))
            for pos in range(len(phrase) - n + 1)
            if 100 * count >= 80 * counts[phrase[pos : pos + n]]
        }
        n_words, rows = (
            sum(count for phrase, count in counts.items() if len(phrase) == 1),
            [],
        )
        for phrase in frequent.keys() - subsumed:
            splits = [
                (counts[phrase[:pos]], counts[phrase[pos:]])
                for pos in range(1, len(phrase))
            ]
            scores = [
                2_000_000 * counts[phrase] // sum(split_counts)
                for split_counts in splits
            ]
            rows.append(
                (
                    " ".join(phrase),
                    counts[phrase],
                    *splits[scores.index(min(scores))],
                    n_words,
                    min(scores),
                )
            )
        rows.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        yield from ((lang, rank, *row) for rank, row in enumerate(rows[:top], start=1))


def make_overlapping_phrase_texts() -> list[tuple]:
    """Generate small-vocabulary texts whose graph paths branch, merge and cycle, plus fixed passages and edge cases."""
    rng = random.Random(0)
    parts = [
        "a",
        "B",
        "b",
        "é",
        "É",
        "😀",
        "￿",
        "\x01",
        "x y",
        "new york",
        "one two three four five six",
    ]

    def generate_text() -> str:
        separators = [" "] * 12 + ["\t ", ", ", "\x0b", "?!"]
        return "".join(
            rng.choice(parts) + rng.choice(separators) for _ in range(rng.randrange(25))
        )

    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text() for _ in range(500)),
        *["p q r s t p q r s t p q r"] * 9,
    ]
    return [(rng.choice(["en", "en", None, "und", "", "a b"]), text) for text in texts]


def corpus_frame(spark, texts: list[tuple]):
    return literal_frame(
        spark,
        [(None, *row) for row in texts],
        "doc_id bigint, lang string, text string",
    )


@pytest.mark.parametrize(
    ("order", "least", "sample_share"), [(2, 1, 0.3), (4, 1, 1), (5, 3, 0), (4, 9, 1)]
)
def test_phrase_graph_counts_match_reference_regardless_of_skew(
    spark, order, least, sample_share
):
    texts = [
        *make_overlapping_phrase_texts(),
        *(("en", f"all of the w{i % 40} " * 3) for i in range(200)),
    ]
    graph = build_phrase_graph(
        corpus_frame(spark, texts).repartition(3),
        order,
        least,
        sample_share=sample_share,
    )
    counts_df = graph.counts().where("length > 0")
    expected = [
        (lang, " ".join(phrase), len(phrase), count)
        for lang, phrase_counts in reference_ngram_counts(texts, order).items()
        for phrase, count in phrase_counts.items()
        if count >= least
    ]
    assert_same_rows(
        counts_df.select(gram_language(), gram_text(), "length", "count"), expected
    )


def test_hot_prefix_meets_min_count_when_summed_across_shards(spark):
    corpus_df = corpus_frame(spark, [("en", f"of the w{i}") for i in range(200)])
    counts_df = (
        build_phrase_graph(corpus_df, order=3, min_count=200, sample_share=1)
        .counts()
        .where("length > 0")
    )
    assert_same_rows(
        counts_df.select(gram_text(), "count"),
        [("of", 200), ("the", 200), ("of the", 200)],
    )


def test_sharding_splits_hot_prefixes_and_colocates_the_rest(spark):
    ngrams = [
        f"656E of the w{n} end" if n % 3 == 0 else f"656E w{n % 3000} and w{n} end"
        for n in range(9000)
    ]
    texts_df = literal_frame(spark, zip(ngrams), "text string")
    plan = plan_shards(
        texts_df,
        lambda batch: pa.table({"gram": batch["text"]}),
        len(ngrams),
        10,
        sample_share=0.5,
    )
    shards = plan.locate(pa.table({"gram": ngrams}))
    assert (
        np.bincount(shards).max() < 1.2 * 900
        and (shards[1:3000:3] == shards[3001:6000:3]).all()
    )
    prefixes = pa.array(
        [
            f"656E {words}".encode()
            for words in ("of", "of the", "of the w0", "w1", "w2")
        ]
    )
    assert plan.n_crowded == 2 and plan.are_crowded(gram_hashes(prefixes)).tolist() == [
        True,
        True,
        False,
        False,
        False,
    ]


def test_path_compaction_stops_at_branches_and_segment_boundaries(spark):
    long_passage = " ".join(f"w{i}" for i in range(3000))
    texts = (
        [long_passage] * 2
        + ["a b c d e f g", "a b c d e x y"] * 2
        + ["k l m n o p", "m n o p"] * 2
    )
    paths_df = build_phrase_graph(
        corpus_frame(spark, [("en", text) for text in texts]), order=3, min_count=2
    ).paths
    expected = [
        (long_passage, 2),
        ("a b c d e", 4),
        ("d e f g", 2),
        ("d e x y", 2),
        ("k l m n", 2),
        ("m n o p", 4),
    ]
    assert_same_rows(paths_df.select(gram_text(), "count"), expected)


def test_scores_ties_and_subsumed_phrases_match_reference_without_broadcast(
    spark, no_broadcasts
):
    texts = make_overlapping_phrase_texts()
    actual_df = find_collocations(
        with_conflicting_columns(corpus_frame(spark, texts)),
        min_count=3,
        per_language=150,
    )
    assert_same_rows(
        actual_df.drop("passage"), reference_collocations(texts, least=3, top=150)
    )
    assert {
        row.passage
        for row in actual_df.where("phrase = 'two three four five'").collect()
    } == {"one two three four five six"}


def test_scores_are_exact_when_products_exceed_64_bits(spark):
    base = 2**62
    counts = {
        "x": 2 * base - 1,
        "y": 2 * base - 1,
        "z": base,
        "x y": base + 2,
        "y z": base,
        "x y z": base * 4 // 5 + 1,
    }
    rows = [
        (0, f"656E {phrase}", len(phrase.split()), count)
        for phrase, count in counts.items()
    ]
    scored_df = score_phrases(
        literal_frame(spark, rows, "id bigint, gram string, length int, count bigint")
    )
    expected = [
        ("x y", 2_000_000 * counts["x y"] // (counts["x"] + counts["y"])),
        ("x y z", 2_000_000 * counts["x y z"] // (counts["x"] + counts["y z"])),
    ]
    assert_same_rows(scored_df.select(gram_text(), "score"), expected)


def test_counts_duplicate_rows_and_defaults_missing_language_column(spark):
    actual_df = find_collocations(documents_frame(spark, EDGE_CASE_ROWS), min_count=2)
    expected = list(
        reference_collocations([(None, text) for _, text in EDGE_CASE_ROWS], least=2)
    )
    assert expected
    assert_same_rows(actual_df.drop("passage"), expected)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, ""), (3, " ., ")]])
def test_input_without_words_returns_no_collocations(spark, rows):
    assert find_collocations(documents_frame(spark, rows), min_count=1).isEmpty()


def test_sample_corpus_matches_reference(spark, sample_dir):
    texts = [(row["lang"], row["text"]) for row in read_rows(sample_dir, "documents")]
    assert_same_rows(
        top_collocations(spark, sample_dir).drop("passage_words"),
        reference_collocations(texts),
    )
