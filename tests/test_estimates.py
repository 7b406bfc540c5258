"""Test that sketches and bootstrap confidence intervals stay within their stated error bounds."""

from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from corpuslab.operators.bootstrap import mean_with_interval
from corpuslab.operators.frames import literal_frame
from corpuslab.operators.sketches import estimate_most_frequent_tokens
from corpuslab.queries import profiles, reports, scores, vocabulary
from corpuslab.settings import LANGUAGES
from tests.helpers import assert_same_rows, plain_tokens, read_rows


def texts_by_language(data_dir: str) -> dict[str, list[str]]:
    texts = defaultdict(list)
    for post in read_rows(data_dir, "train_posts"):
        if post["language"] in LANGUAGES and post["text"] is not None:
            texts[post["language"]].append(post["text"])
    return texts


def token_counts(data_dir: str) -> dict[str, Counter]:
    return {
        language: Counter(plain_tokens(" ".join(texts)))
        for language, texts in texts_by_language(data_dir).items()
    }


def assert_bounds_near_percentiles(
    ci_low: float, ci_high: float, bootstrap_stats: np.ndarray
) -> None:
    percentiles = np.percentile(bootstrap_stats, [0.5, 6, 94, 99.5])
    assert (
        percentiles[0] <= ci_low <= percentiles[1]
        and percentiles[2] <= ci_high <= percentiles[3]
    )


def resample(values: np.ndarray) -> np.ndarray:
    return np.random.default_rng(0).choice(values, (5000, len(values)))


def test_approx_vocabulary_size(spark, on_every_folder):
    def check(data_dir: str) -> None:
        counts = token_counts(data_dir)
        counts |= {"all": sum(counts.values(), Counter())} if counts else {}
        rows = vocabulary.approx_vocabulary_size(spark, data_dir).collect()
        assert sorted(row.language for row in rows) == sorted(counts)
        for language, n_tokens, n_distinct in rows:
            assert n_tokens == counts[language].total()
            assert n_distinct == pytest.approx(len(counts[language]), rel=0.05, abs=2)

    on_every_folder(check)


def test_approx_length_quantiles(spark, on_every_folder):
    def check(data_dir: str) -> None:
        lengths = {}
        for language, texts in texts_by_language(data_dir).items():
            lengths[language, "characters"] = np.array([len(text) for text in texts])
            lengths[language, "tokens"] = np.array(
                [len(plain_tokens(text)) for text in texts]
            )
        rows = profiles.approx_length_quantiles(spark, data_dir).collect()
        assert len({row[:3] for row in rows}) == len(rows) == 5 * len(lengths)
        for language, unit, percentile, n_texts, value in rows:
            exact = lengths[language, unit]
            assert n_texts == len(exact) and value in exact
            assert (
                100 * np.mean(exact < value) - 0.5
                <= percentile
                <= 100 * np.mean(exact <= value) + 0.5
            )

    on_every_folder(check)


def test_approx_frequent_tokens(spark, on_every_folder):
    def check(data_dir: str) -> None:
        actual_pdf = (
            vocabulary.approx_frequent_tokens(spark, data_dir)
            .toPandas()
            .sort_values("rank")
        )
        counts = token_counts(data_dir)
        assert set(actual_pdf.language) == set(counts)
        for language, top_pdf in actual_pdf.groupby("language"):
            exact, total = counts[language], counts[language].total()
            true_counts = np.array([exact.pop(token) for token in top_pdf.token])
            assert top_pdf["rank"].tolist() == list(range(1, len(top_pdf) + 1)) and (
                len(top_pdf) == 20 or not exact
            )
            assert (
                top_pdf.estimated_n.is_monotonic_decreasing
                and (top_pdf.total_tokens == total).all()
            )
            assert abs(top_pdf.estimated_n - true_counts).max() <= 0.0005 * total
            assert max(exact.values(), default=0) <= true_counts.min() + 0.001 * total

    on_every_folder(check)


def test_frequent_tokens_returns_full_top_k_without_heavy_hitters(spark):
    posts_df = spark.range(200_000).selectExpr(
        "'en' AS language", "concat('t', id) AS text"
    )
    top_tokens_df = estimate_most_frequent_tokens(posts_df, ["language"])
    assert_same_rows(
        top_tokens_df.drop("token"), [("en", rank, 1, 200_000) for rank in range(1, 21)]
    )


def test_f1_confidence_interval(spark, on_every_folder):
    def check(data_dir: str) -> None:
        aligned_pdf = scores.align_predictions(spark, data_dir).toPandas()
        rows = scores.f1_bootstrap_interval(spark, data_dir).collect()
        assert sorted(row.model_name for row in rows) == sorted(
            set(aligned_pdf.model_name)
        )

        def compute_f1(outcomes: np.ndarray) -> np.ndarray:
            return (
                2 * (outcomes == 2).sum(axis=-1) / np.maximum(outcomes.sum(axis=-1), 1)
            )

        for model_name, n, label_1_f1, ci_low, ci_high in rows:
            outcomes = (aligned_pdf.label + aligned_pdf.prediction)[
                aligned_pdf.model_name == model_name
            ].to_numpy()
            assert (n, label_1_f1) == (
                len(outcomes),
                pytest.approx(compute_f1(outcomes)),
            ) and 0 <= ci_low <= ci_high <= 1
            assert_bounds_near_percentiles(
                ci_low, ci_high, compute_f1(resample(outcomes))
            )

    on_every_folder(check)


def test_mean_f1_confidence_interval(spark, on_every_folder):
    def check(data_dir: str) -> None:
        report_pdf = pd.read_parquet(f"{data_dir}/eval_report.parquet").dropna(
            subset=["model_name", "label_1_f1"]
        )
        rows = reports.compare_models(spark, data_dir).collect()
        assert sorted(row.model_name for row in rows) == sorted(
            set(report_pdf.model_name)
        )
        for model_name, n_runs, mean_f1, ci_low, ci_high in rows:
            values = report_pdf.label_1_f1[
                report_pdf.model_name == model_name
            ].to_numpy()
            assert (n_runs, mean_f1) == (len(values), pytest.approx(values.mean()))
            assert (
                (ci_low, ci_high) == (None, None)
                if n_runs == 1
                else values.min() <= ci_low <= ci_high <= values.max()
            )
            if n_runs >= 30:
                assert_bounds_near_percentiles(
                    ci_low, ci_high, resample(values).mean(axis=1)
                )

    on_every_folder(check)


@pytest.mark.parametrize(("n_rows", "rows_per_shard"), [(2000, 200), (200, 2)])
def test_sharded_key_interval_is_independent_of_partitioning(
    spark, n_rows, rows_per_shard
):
    values = np.sort(np.random.default_rng(1).exponential(size=n_rows))
    df = literal_frame(
        spark,
        [("hot", *pair) for pair in enumerate(values)],
        "key string, id bigint, value double",
    )
    baseline, repartitioned = (
        mean_with_interval(
            input_df, "key", "value", "id", rows_per_shard=rows_per_shard
        ).first()
        for input_df in (df, df.repartition(3))
    )
    assert_same_rows([baseline], [repartitioned])
    assert_bounds_near_percentiles(
        baseline.ci_low, baseline.ci_high, resample(values).mean(axis=1)
    )
