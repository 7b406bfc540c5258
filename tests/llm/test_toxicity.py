"""Tests for the toxicity model on held-out texts. The insults are synthetic."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from corpuslab.llm.queries import toxicity_scores
from corpuslab.llm.toxicity import THRESHOLD, CharacterNgrams, train_toxicity_model
from corpuslab.llm.toxicity_tuning import Hyperparameters, TrialResult, cross_validate
from corpuslab.operators.frames import literal_frame
from tests.helpers import assert_same_rows, roc_auc
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    documents_frame,
    prose,
    with_conflicting_columns,
    generate_words,
)

INSULTS = ("grubwit", "zorkface", "blöckhead")


def examples_frame(spark, rows):
    return literal_frame(spark, rows, "text string, label int")


def example(seed: int) -> tuple[str, int]:
    rng = random.Random(seed)
    words = generate_words(seed, 40)
    label = int(seed % 5 == 0)
    if label:
        words.insert(rng.randrange(40), rng.choice(INSULTS))
    return " ".join(words), label


@pytest.fixture(scope="module")
def model(spark):
    duplicates = [(prose(9), 1)] * 100
    invalid_rows = [(None, 0), ("x", None), ("y", 2)]
    return train_toxicity_model(
        examples_frame(spark, [*map(example, range(400)), *duplicates, *invalid_rows])
    )


def test_ngrams_ignore_case_and_punctuation():
    ngrams = CharacterNgrams(shortest=2, longest=3)
    assert ngrams.buckets("ÄB,c").tolist() == ngrams.buckets("äb c").tolist()
    assert [len(ngrams.buckets(text)) for text in ("", "a", "😀😀")] == [1, 3, 5]


def fit_reference_scorer(examples: list[tuple[str, int]]):
    """Fit the toxicity model on unhashed n-grams using Newton's method and return a scoring function."""

    def extract_ngrams(text: str) -> set[str]:
        return {
            f" {text} "[i : i + n] for n in (4, 5, 6) for i in range(len(text) + 3 - n)
        }

    clean, toxic = (
        Counter(
            n
            for text, label in examples
            if label == target
            for n in extract_ngrams(text)
        )
        for target in (0, 1)
    )
    toxic_share = toxic.total() / (clean.total() + toxic.total())
    log_ratios = {}
    for ngram, total_count in (clean + toxic).items():
        cells = ((toxic[ngram], toxic_share), (clean[ngram], 1 - toxic_share))
        if (
            sum(
                2 * count * math.log(count / total_count / prior)
                for count, prior in cells
                if count
            )
            >= 10.83
        ):
            log_ratios[ngram] = math.log(
                (toxic[ngram] / toxic_share + 1)
                / (clean[ngram] / (1 - toxic_share) + 1)
            )

    def vectorize(text: str) -> np.ndarray:
        text_ngrams = extract_ngrams(text)
        return np.array(
            [
                1,
                *(
                    ratio * (ngram in text_ngrams)
                    for ngram, ratio in log_ratios.items()
                ),
            ]
        )

    features = np.array([vectorize(text) for text, _ in examples])
    labels = np.array([label for _, label in examples])
    weights, penalties = np.zeros(len(log_ratios) + 1), np.array(
        [0] + [1] * len(log_ratios)
    )
    for _ in range(30):
        probabilities = 1 / (1 + np.exp(-features @ weights))
        hessian = (
            features.T * probabilities * (1 - probabilities)
        ) @ features + np.diag(penalties)
        weights -= np.linalg.solve(
            hessian, features.T @ (probabilities - labels) + penalties * weights
        )
    return lambda text: 1 / (1 + math.exp(-vectorize(text) @ weights))


def test_scores_match_reference_log_count_ratio_model(spark, monkeypatch):
    monkeypatch.setattr("corpuslab.llm.logistic.TOLERANCE", 1e-12)
    rng = random.Random(0)
    vocabulary = ["pill", "rash", "sleep", "fine", "grubwit"]
    texts = sorted(
        {" ".join(rng.choices(vocabulary, [4, 4, 4, 4, 1], k=6)) for _ in range(400)}
    )
    examples = [
        (text, int(rng.random() < (0.8 if "grubwit" in text else 0.1)))
        for text in texts
    ]
    scored = train_toxicity_model(examples_frame(spark, examples)).score(
        examples_frame(spark, [*examples, ("grub", 0)])
    )
    rows = scored.collect()
    reference_scorer = fit_reference_scorer(examples)
    assert [row.toxicity for row in rows] == pytest.approx(
        [reference_scorer(row.text) for row in rows], abs=1e-3
    )


def test_classifies_held_out_texts_correctly(spark, model):
    scored = model.score(
        examples_frame(spark, map(example, range(1000, 1300)))
    ).toPandas()
    assert ((scored.toxicity >= THRESHOLD) == scored.label).all()


def test_detects_inflected_insult_at_end_of_long_text(spark, model):
    long_text = prose(3, n_lines=2000)
    documents = documents_frame(
        spark, enumerate([long_text, prose(9), f"{long_text} ZORKFACES!"])
    )
    rows = sorted(model.score(documents).collect())
    assert [row.toxicity >= THRESHOLD for row in rows] == [False, False, True]


def test_scoring_preserves_edge_case_rows_and_extra_columns(spark, model):
    documents = with_conflicting_columns(
        documents_frame(spark, [*enumerate(EDGE_CASE_TEXTS), *EDGE_CASE_ROWS])
    )
    assert_same_rows(
        model.score(documents)
        .where(f"toxicity BETWEEN 0 AND {THRESHOLD}")
        .drop("toxicity"),
        documents,
    )
    assert_same_rows(
        model.score(documents.selectExpr("*", "'old' AS toxicity")),
        model.score(documents),
    )
    assert model.score(documents.limit(0)).isEmpty()


@pytest.mark.parametrize(
    ("rows", "share"),
    [([], 0.1), ([("some text", 1)], 0.55), ([("a", 0), ("a", 1)], 1.1 / 3)],
)
def test_scores_fall_back_to_class_prior_without_informative_features(
    spark, rows, share
):
    scored = train_toxicity_model(examples_frame(spark, rows)).score(
        documents_frame(spark, [(0, "any"), (1, None)])
    )
    assert [row.toxicity for row in scored.collect()] == pytest.approx([share] * 2)


def test_cross_validation_ranks_best_hyperparameters_first(spark):
    featureless_params = Hyperparameters(min_evidence=1e9)
    examples = examples_frame(spark, [*map(example, range(300)), (None, 0), ("y", 2)])
    best, worst = cross_validate(
        examples, [featureless_params, Hyperparameters()], n_folds=2
    )
    assert (
        (best.settings, worst.settings) == (Hyperparameters(), featureless_params)
        and best.f1 > 0.9
        and worst.f1 == 0
    )
    assert (
        best.loss
        < worst.loss
        == pytest.approx(-0.2 * math.log(0.2) - 0.8 * math.log(0.8), abs=0.05)
    )
    assert cross_validate(examples.limit(0), [featureless_params], n_folds=2) == [
        TrialResult(featureless_params, 0, 0)
    ]


def test_held_out_auc_and_f1_on_largest_sample(spark, large_dir):
    rows = toxicity_scores(spark, large_dir).toPandas()
    assert rows.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in rows.doc_id
    ]
    assert rows.doc_id.is_unique and (rows.predicted == (rows.score >= 0.3)).all()
    held_out = rows[rows.held_out].merge(pd.read_parquet(f"{large_dir}/labels.parquet"))
    assert roc_auc(held_out.score, held_out.toxic) > 0.97
    assert (
        2
        * (held_out.predicted & held_out.toxic).sum()
        / (held_out.predicted + held_out.toxic).sum()
        > 0.9
    )


def test_training_over_memory_limit_matches_reference_without_materializing_vectors(
    spark, monkeypatch
):
    monkeypatch.setattr("corpuslab.llm.toxicity.MAX_ENTRIES_IN_MEMORY", 100)
    monkeypatch.delattr("corpuslab.llm.toxicity._scaled_vectors")
    monkeypatch.setattr("corpuslab.llm.logistic.TOLERANCE", 1e-6)
    rng = random.Random(0)
    vocabulary = ["pill", "rash", "sleep", "fine", "grubwit"]
    texts = sorted(
        {
            "",
            *(
                " ".join(rng.choices(vocabulary, [4, 4, 4, 4, 1], k=6))
                for _ in range(150)
            ),
        }
    )
    examples = [
        (text, int(rng.random() < (0.8 if "grubwit" in text else 0.1)))
        for text in texts
    ]
    rows = (
        train_toxicity_model(examples_frame(spark, examples))
        .score(examples_frame(spark, examples))
        .collect()
    )
    reference_scorer = fit_reference_scorer(examples)
    assert [row.toxicity for row in rows] == pytest.approx(
        [reference_scorer(row.text) for row in rows], abs=1e-3
    )
