"""Tests for the sharded Kneser-Ney model against a recursive reference, and its classifications against labels."""

import math
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from corpuslab.llm.kneser_ney import (
    FALLBACK_DISCOUNTS,
    START,
    estimate_discounts,
    train_kneser_ney,
)
from corpuslab.llm.perplexity import (
    classify_with_trusted_corpus,
    classify_by_perplexity,
    compute_language_thresholds,
    compute_perplexities,
)
from corpuslab.llm.queries import quality_by_perplexity
from corpuslab.operators.frames import literal_frame
from corpuslab.session import run_concurrently
from tests.helpers import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    documents_frame,
    junk,
    prose,
    with_conflicting_columns,
)

NGRAM_ORDER = 4
TRUSTED_TEXTS = [*map(prose, range(100, 130)), "", "once é"]


def reference_ngrams(text: str) -> list[bytes]:
    padded = b"\xfe" * (NGRAM_ORDER - 1) + text.encode() + b"\xff"
    return [
        padded[start : start + NGRAM_ORDER]
        for start in range(len(padded) - NGRAM_ORDER + 1)
    ]


def fit_reference_model(texts: list[str]):
    counts = {
        NGRAM_ORDER: Counter(
            ngram for text in texts for ngram in reference_ngrams(text)
        )
    }
    for order in range(NGRAM_ORDER - 1, 0, -1):
        counts[order] = Counter(ngram[1:] for ngram in counts[order + 1])
    discounts = {
        n: (0, *estimate_discounts(Counter(c for c in order_counts.values() if c <= 4)))
        for n, order_counts in counts.items()
    }
    counts_by_context = defaultdict(list)
    for ngram, count in (
        pair for order_counts in counts.values() for pair in order_counts.items()
    ):
        counts_by_context[ngram[:-1]].append(count)

    @cache
    def probability(ngram: bytes) -> float:
        backoff_prob = probability(ngram[1:]) if len(ngram) > 1 else 1 / 255
        if not (context_counts := counts_by_context[ngram[:-1]]):
            return backoff_prob
        count = counts[len(ngram)][ngram]
        discount = discounts[len(ngram)]
        return (
            count
            - discount[min(count, 3)]
            + sum(discount[min(c, 3)] for c in context_counts) * backoff_prob
        ) / sum(context_counts)

    return lambda text: math.exp(
        -np.mean([math.log(probability(ngram)) for ngram in reference_ngrams(text)])
    )


def documents_frame_with_language(spark, rows, language="en"):
    return documents_frame(spark, rows).withColumn(
        "lang", F.lit(language).cast("string")
    )


@pytest.fixture(scope="module")
def model(spark):
    return train_kneser_ney(
        documents_frame(spark, enumerate(TRUSTED_TEXTS)).repartition(3), NGRAM_ORDER
    )


def test_estimate_discounts():
    assert estimate_discounts({1: 100, 2: 50, 3: 20, 4: 10}) == pytest.approx(
        (0.5, 1.4, 2.0)
    )
    assert (
        estimate_discounts({1: 5, 2: 1})
        == estimate_discounts({1: 9, 2: 1, 3: 9, 4: 1})
        == FALLBACK_DISCOUNTS
    )


def test_probabilities_sum_to_one_for_each_context(spark, model):
    contexts = [
        int.from_bytes(context) for context in (b"the", b"?he", b"???", b"\xfe\xfe\xfe")
    ]
    ngrams = [
        (context << 8 | symbol,)
        for context in contexts
        for symbol in range(256)
        if symbol != START
    ]
    actual = model.probabilities(literal_frame(spark, ngrams, "ngram bigint"))
    assert_same_rows(
        actual.groupBy(F.shiftright("ngram", 8)).sum("probability"),
        [(context, 1.0) for context in contexts],
    )


@pytest.mark.parametrize("max_hot_ngrams", [0, 300, 1 << 20])
def test_perplexities_match_reference_for_any_hot_ngram_limit(
    spark, model, max_hot_ngrams
):
    texts = [*EDGE_CASE_TEXTS, junk(0), TRUSTED_TEXTS[0]]
    perplexity = fit_reference_model(TRUSTED_TEXTS)
    rows = sorted(
        compute_perplexities(
            documents_frame_with_language(spark, enumerate(texts)),
            model,
            max_hot_ngrams,
        ).collect()
    )
    assert [row.perplexity for row in rows] == [
        pytest.approx(perplexity(text)) if text else None for text in texts
    ]


def test_thresholds_use_per_language_quantiles_of_distinct_texts(spark):
    scores_by_lang = {"en": np.linspace(2, 4, 101), None: np.linspace(20, 90, 41)}
    rows = [
        ({"text_hash": n}, lang, score)
        for lang, scores in scores_by_lang.items()
        for n, score in enumerate(scores)
    ]
    scored = literal_frame(
        spark,
        rows + rows[:1] * 500,
        "key struct<text_hash: int>, lang string, perplexity double",
    )
    quantile_thresholds = dict(
        compute_language_thresholds(scored, (0.5, 0.9), fence=0, min_ratio=1)
        .drop("n_texts")
        .collect()
    )
    assert quantile_thresholds == pytest.approx(
        {lang: np.quantile(scores, 0.9) for lang, scores in scores_by_lang.items()},
        rel=2e-3,
    )
    english = compute_language_thresholds(scored).where("lang = 'en'").first()
    assert (english.threshold, english.n_texts) == (
        pytest.approx(3.5 * (3.5 / 2.5) ** 3, rel=1e-2),
        101,
    )


def test_min_ratio_overrides_outlier_fence_only_when_iqr_is_near_zero(spark):
    upper_quartiles = {"equal": 3.0, "meeting": 3.015, "tight": 3.12, "wide": 3.6}
    rows = [
        ({"text_hash": n}, lang, score)
        for lang, q3 in upper_quartiles.items()
        for n, score in enumerate([3.0, q3] * 2)
    ]
    scored = literal_frame(
        spark, rows, "key struct<text_hash: int>, lang string, perplexity double"
    )
    expected = {
        "equal": 3.0 * 1.1,
        "meeting": 3.015 * 1.1,
        "tight": 3.12 * 1.04**3,
        "wide": 3.6 * 1.2**3,
    }
    assert dict(
        compute_language_thresholds(scored).drop("n_texts").collect()
    ) == pytest.approx(expected, rel=5e-3)


def test_rejects_junk_and_empty_texts_and_keeps_unseen_clean_texts(spark, model):
    clean = [
        *((doc_id, prose(doc_id)) for doc_id in range(10, 50)),
        (50, "Mo."),
        *EDGE_CASE_ROWS[2:],
        EDGE_CASE_ROWS[0],
    ]
    rejected = [
        *((doc_id, junk(doc_id)) for doc_id in range(60, 66)),
        (70, ""),
        (None, None),
    ]
    documents = with_conflicting_columns(
        documents_frame_with_language(spark, clean + rejected, None)
    )
    expected = [(doc_id, True) for doc_id, _ in clean] + [
        (doc_id, False) for doc_id, _ in rejected
    ]
    assert_same_rows(
        classify_by_perplexity(documents, model).select("doc_id", "kept"), expected
    )


def test_classification_uses_reference_corpus_threshold_without_language_column(
    spark, model
):
    perplexity = fit_reference_model(TRUSTED_TEXTS)
    reference_texts = [prose(seed, n_lines=2) for seed in range(200, 220)]
    q1, q3 = np.quantile(
        list(map(perplexity, reference_texts)), [0.25, 0.75], method="inverted_cdf"
    )
    threshold = q3 * max((q3 / q1) ** 3, 1.1)
    texts = [f"{prose(seed)} {junk(seed)[: 40 * seed]}" for seed in range(20)]
    expected_kept = [
        (len(text.encode()) + 1) * math.log(perplexity(text) / threshold) <= 100
        for text in texts
    ]
    documents, reference_df = (
        documents_frame(spark, enumerate(corpus)) for corpus in (texts, reference_texts)
    )
    rows = sorted(classify_by_perplexity(documents, model, reference_df).collect())
    assert [row.kept for row in rows] == expected_kept and 0 < sum(expected_kept) < 10
    assert (
        rows[0].threshold == pytest.approx(threshold, rel=5e-3)
        and rows[0].is_calibrated
    )


def test_rejects_junk_regardless_of_class_balance(spark, large_dir):
    labelled = pd.read_parquet(f"{large_dir}/documents.parquet").merge(
        pd.read_parquet(f"{large_dir}/labels.parquet")
    )
    good, bad = (
        labelled[labelled.quality == quality][["doc_id", "text", "lang"]]
        for quality in (1, 0)
    )
    trusted = spark.createDataFrame(good[good.doc_id % 2 == 0])
    held_out = good[good.doc_id % 2 == 1]

    def assert_keep_rates(bad_fraction: float) -> None:
        n_bad = min(len(bad), round(len(held_out) * bad_fraction / (1 - bad_fraction)))
        corpus = pd.concat(
            [bad[:n_bad], held_out[: round(n_bad / bad_fraction) - n_bad]]
        )
        rows = classify_with_trusted_corpus(
            spark.createDataFrame(corpus), trusted
        ).toPandas()
        keep_rates = rows.groupby(rows.doc_id.isin(bad.doc_id)).kept.mean()
        assert keep_rates[True] <= 0.15 and keep_rates[False] >= 0.98, (
            bad_fraction,
            keep_rates.tolist(),
        )

    run_concurrently(spark, assert_keep_rates, [0.15, 0.4, 0.7])


def test_empty_input_returns_no_rows(spark, model):
    assert classify_by_perplexity(
        documents_frame(spark, []),
        model,
        documents_frame_with_language(spark, [(1, prose(1))]),
    ).isEmpty()


def test_model_trained_on_empty_corpus_rejects_nothing(spark):
    documents = documents_frame_with_language(spark, enumerate([prose(0), junk(1)]))
    rows = classify_by_perplexity(
        documents, train_kneser_ney(documents.limit(0), order=2)
    ).collect()
    assert [(row.perplexity, row.kept) for row in rows] == [
        (pytest.approx(255), True)
    ] * 2


def test_sample_corpus_classification_matches_labels(
    spark, sample_dir, sample_texts, sample_labels
):
    rows = quality_by_perplexity(spark, sample_dir).toPandas()
    keep_rates = rows.merge(sample_labels).groupby("quality").kept.mean()
    assert (
        sorted(rows.doc_id) == sorted(sample_texts)
        and keep_rates[1] > 0.99
        and keep_rates[0] < 0.35
    )
    assert (
        rows[~rows.doc_id.isin(sample_labels.doc_id)].kept.mean()
        > sample_labels.quality.mean() - 0.03
    )
