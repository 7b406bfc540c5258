"""Tests for the training jobs: model quality on held-out data and failure handling."""

import json
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from corpuslab.operators.splitting import Split, split_examples
from corpuslab.plans.workspace import Workspace
from corpuslab.queries import training as queries
from corpuslab.session import run_concurrently
from tests.helpers import posts_frame, roc_auc

# Minimum classifier scores on the sample corpus, which has a few thousand training rows.
MIN_ROC_AUC = 0.75
MIN_F1 = 0.3

QUERIES = [
    queries.train_classifier,
    queries.train_weighted_classifier,
    queries.evaluate_model,
    queries.train_model_sweep,
    queries.rank_trained_models,
    queries.train_with_generated_rows,
    queries.train_language_classifiers,
    queries.train_multilingual_classifier,
    queries.fit_weighted_logistic_model,
    queries.validation_curve,
    queries.resume_training,
    queries.train_on_schedule,
    queries.continue_saved_models,
    queries.fine_tune_with_validation,
    queries.run_experiment,
]


@pytest.fixture
def workspace(spark, tmp_path) -> Workspace:
    return Workspace(spark, str(tmp_path))


@pytest.fixture(scope="module")
def split(spark) -> Split:
    texts = ("fine pill", "ouch pill")
    return split_examples(
        posts_frame(spark, [(i, texts[i % 2], i % 2) for i in range(50)])
    )


def load_english_posts(data_dir: str, table: str) -> pd.DataFrame:
    posts = pd.read_parquet(f"{data_dir}/{table}.parquet")
    return posts[(posts.language == "en") & posts.text.notna()]


@pytest.fixture(scope="module")
def examples(sample_dir) -> pd.DataFrame:
    return load_english_posts(sample_dir, "train_posts").query("label in (0, 1)")


@pytest.fixture(scope="module")
def results(spark, sample_dir) -> dict:
    """Collect each training query's result on the sample corpus, concurrently since they mostly wait on Spark."""
    return dict(
        zip(
            QUERIES,
            run_concurrently(
                spark, lambda query: query(spark, sample_dir).toPandas(), QUERIES
            ),
        )
    )


def compute_f1(counts):
    return 2 * counts.tp / (2 * counts.tp + counts.fp + counts.fn)


def assert_counts_add_up(df: pd.DataFrame, examples: pd.DataFrame) -> None:
    assert (
        set(df.tn + df.fp + df.fn + df.tp)
        == set(df.n_validation)
        == {-(-len(examples) // 5)}
    )
    assert (df.tp + df.fn).nunique() == 1


def test_classifier_exceeds_min_roc_auc_on_validation_set(results, examples):
    df = results[queries.train_classifier]
    val_df = df[df.part == "validation"]
    assert (
        sorted(df.row_id) == sorted(examples.row_id)
        and (df.prediction == (df.margin > 0)).all()
    )
    assert roc_auc(val_df.margin, val_df.label) > MIN_ROC_AUC
    assert (df.merge(examples, on="row_id").groupby("text").margin.nunique() == 1).all()


def test_class_weights_increase_recall(results):
    val_df = results[queries.train_weighted_classifier].query("part == 'validation'")
    positives = val_df[val_df.label == 1]
    assert (positives.margin_weighted > 0).sum() > (positives.margin_plain > 0).sum()
    assert (
        min(
            roc_auc(val_df[column], val_df.label)
            for column in ("margin_plain", "margin_weighted")
        )
        > MIN_ROC_AUC
    )


def test_baseline_is_evaluated_on_validation_set(results, examples):
    df = results[queries.evaluate_model]
    assert_counts_add_up(df, examples)
    assert df.model_name.tolist() == ["baseline_results"]
    assert MIN_F1 < df.label_1_f1[0] == pytest.approx(compute_f1(df)[0])


def test_sweep_trains_all_seven_known_models(results, examples):
    df = results[queries.train_model_sweep].set_index("model_id")
    trained = df.drop("sweep/unknown")
    assert df.status["sweep/unknown"] == "failed" and pd.isna(df.tp["sweep/unknown"])
    assert trained.status.tolist() == ["trained"] * 7 and set(
        df.n_train + df.n_validation
    ) == {len(examples)}
    assert_counts_add_up(trained, examples)
    assert compute_f1(trained).min() > 0.2 and compute_f1(trained).max() > MIN_F1


def test_generated_rows_are_added_to_training_set_only(results, sample_dir, examples):
    df = results[queries.train_with_generated_rows].set_index("use_generation")
    generated = pd.read_parquet(f"{sample_dir}/generated_posts.parquet").query(
        "question.notna() and label in (0, 1)"
    )
    assert_counts_add_up(df, examples)
    assert (
        df.n_train[1] - df.n_train[0] == len(generated) and df.label_1_f1.min() > MIN_F1
    )


def test_each_language_is_scored_by_its_own_model(results, examples):
    df = results[queries.train_language_classifiers]
    english_df = df[df.language == "en"]
    assert set(df.language) == {"en", "ru", "fr", "de"} and df.row_id.is_unique
    assert (
        set(english_df.n_train) == {len(examples)}
        and roc_auc(english_df.margin, english_df.label) > MIN_ROC_AUC
    )


def test_multilingual_classifier_scores_all_languages(results, sample_dir):
    df = results[queries.train_multilingual_classifier]
    assert len(df) == pd.read_parquet(f"{sample_dir}/dev_posts.parquet").text.count()
    assert roc_auc(df.margin, df.label) > MIN_ROC_AUC


def test_weighted_logistic_model_returns_probabilities(results, sample_dir):
    df = results[queries.fit_weighted_logistic_model]
    assert (
        len(df) == len(load_english_posts(sample_dir, "dev_posts"))
        and df.probability.between(0, 1).all()
    )
    assert roc_auc(df.probability, df.label) > MIN_ROC_AUC


def test_validation_curve_improves(results, examples):
    curve = results[queries.validation_curve].sort_values("point")
    assert_counts_add_up(curve, examples)
    assert curve.point.tolist() == [1, 2, 3, 4, 5] and curve.step.diff().nunique() == 1
    assert (
        curve.train_loss.iloc[-1] < curve.train_loss.iloc[0]
        and curve.f1_macro.max() > 0.6
    )


def test_resumed_training_matches_uninterrupted_margins(results, sample_dir):
    df = results[queries.resume_training]
    assert len(df) == len(load_english_posts(sample_dir, "dev_posts"))
    assert np.allclose(df.margin_resumed, df.margin_unbroken, atol=1e-6)
    assert roc_auc(df.margin_resumed, df.label) > MIN_ROC_AUC


def test_scheduled_training_logs_every_100_steps_and_validates_last_step(
    results, sample_dir, examples
):
    df = results[queries.train_on_schedule].sort_values("step")
    generated = pd.read_parquet(f"{sample_dir}/generated_posts.parquet").query(
        "question.notna() and label in (0, 1)"
    )
    n_train = len(examples) * 4 // 5 + len(generated)
    last_step = 3 * -(-n_train // 16)
    assert df.step.tolist() == [*range(100, last_step, 100), last_step] and set(
        df.epoch
    ) == {1, 2, 3}
    assert df.rows_seen.iloc[[0, -1]].tolist() == [1600, 3 * n_train]
    assert df.train_loss.iloc[-1] < df.train_loss.iloc[0]
    assert (
        df.is_kept.tolist() == df.tp.notna().tolist() == (df.step == last_step).tolist()
    )
    assert_counts_add_up(df[df.is_kept], examples)
    assert compute_f1(df.iloc[-1]) > MIN_F1


def test_sweep_models_resume_from_latest_checkpoint_or_report_failure(
    results, sample_dir, examples
):
    df = results[queries.continue_saved_models].set_index("model_id")
    paths = pd.read_parquet(
        f"{sample_dir}/checkpoint_weights.parquet"
    ).path.drop_duplicates()
    checkpoints = paths.str.extract(
        r"^\./results/(?P<name>[^/]+)_results/checkpoint-(?P<step>\d{1,9})$"
    ).dropna()
    latest_steps = checkpoints.step.astype(int).groupby(checkpoints.name).max()
    models = set(pd.read_parquet(f"{sample_dir}/sweep_models.parquet").model_id)
    assert df.start_step.fillna(-1).to_dict() == {
        m: latest_steps.get(m.replace("/", "-"), -1) for m in models
    }
    trained = df[df.status == "trained"]
    failed = df[df.status == "failed"]
    assert (
        len(failed)
        and failed.drop(columns="status").isna().all(axis=None)
        and trained.notna().all(axis=None)
    )
    assert (
        set(trained.n_train) == {len(examples)}
        and (trained.train_loss_after < trained.train_loss_before).all()
    )
    assert trained.dev_loss_after.max() < 0.25


def test_fine_tuning_validates_every_logged_step_and_reduces_validation_loss(
    results, examples
):
    df = results[queries.fine_tune_with_validation].sort_values("step")
    last_step = 3 * -(-(len(examples) * 4 // 5) // 16)
    assert df.step.tolist() == [*range(0, last_step, 100), last_step] and set(
        df.rows_per_step
    ) == {16}
    assert_counts_add_up(df, examples)
    assert df.validation_loss.iloc[-1] < df.validation_loss.iloc[0]


def test_larger_corpus_improves_models_in_every_language(spark, large_dir):
    jobs = [
        queries.evaluate_model,
        queries.train_on_schedule,
        queries.train_language_classifiers,
    ]
    baseline, scheduled, by_language = run_concurrently(
        spark, lambda query: query(spark, large_dir).toPandas(), jobs
    )
    assert 4 * baseline.n_validation[0] > 20_000 and baseline.label_1_f1[0] > 0.45
    retained = scheduled[scheduled.is_kept].sort_values("step")
    assert (
        len(retained) == 5
        and retained.step.iloc[-1] == scheduled.step.max()
        and compute_f1(retained.iloc[-1]) > 0.45
    )
    auc_scores = {
        language: roc_auc(df.margin, df.label)
        for language, df in by_language.groupby("language")
    }
    assert len(auc_scores) == 4 and min(auc_scores.values()) > 0.8


def test_experiment_ranks_both_models_without_duplicates(results, sample_dir, examples):
    df = results[queries.run_experiment].sort_values("rank")
    assert set(df.n_clean) == {
        (pd.read_parquet(f"{sample_dir}/train_posts.parquet").language == "en").sum()
    }
    assert set(df.n_train + df.n_validation) == {(examples.text != "").sum()}
    assert df.report_rows.tolist() == [1, 1] and df.accuracy.is_monotonic_decreasing
    assert df.label_1_f1.max() > MIN_F1


def test_skips_languages_without_both_classes(spark, awkward_dir):
    df = queries.train_language_classifiers(spark, awkward_dir).toPandas()
    assert set(df.language) == {"en", "ru"} and np.isfinite(df.margin).all()
