"""Tests for signals against Python, the label model against known accuracies, and predictions against held-out labels."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from corpuslab.llm.documents import exclude_documents
from corpuslab.llm.label_model import ABSTAIN, BAD, GOOD, fit_label_model
from corpuslab.llm.quality_rules import (
    MAX_RULES,
    RULES,
    classify_by_rules,
    compute_text_signals,
)
from corpuslab.llm.queries import quality_by_rules
from tests.helpers import assert_same_rows, physical_plan
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    documents_frame,
    junk,
    prose,
    with_conflicting_columns,
)

SIGNALS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def reference_signals(text: str | None) -> tuple[int, ...]:
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text or "")
    lines = [line for line in (text or "").split("\n") if word_pattern.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_signals_match_reference_on_edge_case_and_random_texts(spark):
    rng = random.Random(0)
    fragments = ["a", "b", "É", "#", "|", " ", " ", "\n", "\r", "\u00a0"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randrange(80))) for _ in range(300)),
    ]
    actual = compute_text_signals(documents_frame(spark, enumerate(texts))).select(
        "doc_id", *SIGNALS
    )
    assert_same_rows(
        actual,
        [(doc_id, *reference_signals(text)) for doc_id, text in enumerate(texts)],
    )


def test_label_model_recovers_accuracies_from_votes_alone():
    rng = random.Random(1)
    accuracy_on_good = (0.95, 0.9, 0.8, 0.99, 0.6)
    accuracy_on_bad = (0.9, 0.6, 0.8, 0.5, 0.55)

    def sample_votes(label: int) -> tuple[int, ...]:
        accuracies = accuracy_on_good if label == GOOD else accuracy_on_bad
        return tuple(
            rng.choices([label, -label, ABSTAIN], [accuracy, 1 - accuracy, 0.4])[0]
            for accuracy in accuracies
        )

    model = fit_label_model(
        Counter(map(sample_votes, rng.choices([GOOD, BAD], [0.7, 0.3], k=40_000))),
        len(accuracy_on_good),
    )
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracy_on_good + model.accuracy_on_bad == pytest.approx(
        accuracy_on_good + accuracy_on_bad, abs=0.03
    )


def test_keeps_document_with_one_bad_vote_and_rejects_with_several(spark):
    without_full_stops = prose(500).replace(".", "")
    texts = [without_full_stops, *map(prose, range(60)), *map(junk, range(12))]
    rows = sorted(classify_by_rules(documents_frame(spark, enumerate(texts))).collect())
    assert rows[0].votes.sentences == BAD
    assert [row.kept for row in rows] == [True] * 61 + [False] * 12
    assert all(row.quality < 0.5 for row in rows[61:]) and not rows[61].base_failed


def test_keeps_all_documents_in_clean_corpus(spark):
    assert (
        classify_by_rules(documents_frame(spark, enumerate(map(prose, range(100)))))
        .where("NOT kept")
        .isEmpty()
    )


def test_edge_case_rows_are_classified_individually(spark):
    documents = with_conflicting_columns(documents_frame(spark, EDGE_CASE_ROWS))
    classified = classify_by_rules(documents)
    assert_same_rows(
        classified.select("doc_id", "kept"),
        [(doc_id, text is not None) for doc_id, text in EDGE_CASE_ROWS],
    )
    assert_same_rows(
        exclude_documents(documents, classified.where("NOT kept")),
        documents.where("text IS NOT NULL"),
    )
    assert classify_by_rules(documents.limit(0)).isEmpty()
    with pytest.raises(ValueError, match="rules"):
        classify_by_rules(documents, RULES[:1] * (MAX_RULES + 1))


def test_sample_corpus_classification_matches_labels(
    spark, sample_dir, sample_texts, sample_labels
):
    rows = quality_by_rules(spark, sample_dir).toPandas().set_index("doc_id")
    assert {doc_id: tuple(rows.loc[doc_id, SIGNALS]) for doc_id in rows.index} == {
        doc_id: reference_signals(text) for doc_id, text in sample_texts.items()
    }
    assert (
        rows.base_failed
        == ((rows.n_words < 50) | (2 * rows.n_repeat_words > rows.n_words))
    ).all()
    assert not rows.kept[rows.base_failed].any()
    labelled = sample_labels.join(rows[["kept", "base_failed"]], on="doc_id").query(
        "not base_failed"
    )
    assert (labelled.kept == labelled.quality).mean() > 0.99


def test_signals_plan_has_no_python_udfs_or_shuffle_and_tokenizes_once(spark, tiny_dir):
    plan = physical_plan(
        compute_text_signals(spark.read.parquet(f"{tiny_dir}/documents.parquet"))
    )
    assert (
        not re.search("Python|Arrow|Exchange", plan)
        and plan.count("AS words#") == plan.count("sort_array") == 1
    )


def test_posterior_matches_per_document_expectation_maximisation(spark, sample_dir):
    rows = quality_by_rules(spark, sample_dir).toPandas()
    votes = rows.filter(like="vote_").to_numpy()
    good_votes = votes == GOOD
    bad_votes = votes == BAD
    prior = 0.8
    accuracy_on_good = np.full(votes.shape[1], 0.98)
    accuracy_on_bad = np.full(votes.shape[1], 0.4)
    for _ in range(1000):
        joint_good = prior * (
            accuracy_on_good**good_votes * (1 - accuracy_on_good) ** bad_votes
        ).prod(axis=1)
        posterior = joint_good / (
            joint_good
            + (1 - prior)
            * (accuracy_on_bad**bad_votes * (1 - accuracy_on_bad) ** good_votes).prod(
                axis=1
            )
        )
        # Smooth each rate with a pseudo-count of ten documents.
        prior = (posterior.sum() + 8) / (len(posterior) + 10)
        accuracy_on_good = (posterior @ good_votes + 9.8) / (
            posterior @ (good_votes | bad_votes) + 10
        )
        accuracy_on_bad = np.maximum(
            ((1 - posterior) @ bad_votes + 4)
            / ((1 - posterior) @ (good_votes | bad_votes) + 10),
            1 - accuracy_on_good,
        )
    assert rows.quality.to_numpy() == pytest.approx(posterior, abs=1e-5)


def test_label_model_logs_non_convergence(monkeypatch, caplog):
    monkeypatch.setattr("corpuslab.llm.label_model._MAX_STEPS", 1)
    fit_label_model({(GOOD, BAD): 50, (BAD, BAD): 70}, n_rules=2)
    assert "had not converged" in caplog.text
