"""Model evaluation queries based on logits produced for the dev posts or logged during training."""

from pyspark.sql import DataFrame, SparkSession

from corpuslab.functions.confusion import CONFUSION_CELLS, REPORT_METRICS, metrics
from corpuslab.functions.text import format_class
from corpuslab.operators import evaluation, scores
from corpuslab.operators.balance import class_weights
from corpuslab.operators.bootstrap import with_f1_interval
from corpuslab.operators.checkpoints import best_checkpoints
from corpuslab.operators.cleaning import (
    examples,
    filter_language,
    filter_languages,
    filter_valid_labels,
    drop_null_texts,
)
from corpuslab.operators.leaderboard import with_rank
from corpuslab.sources.tables import load_table

_MODEL_KEYS = ["model_name"]


def _load_scores_and_posts(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load_table(spark, data_dir, "dev_scores"), load_table(
        spark, data_dir, "dev_posts"
    )


def _load_aligned_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return scores.align_with_labels(*_load_scores_and_posts(spark, data_dir))


def _counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.confusion_counts(
        _load_aligned_predictions(spark, data_dir), _MODEL_KEYS
    )


def _load_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.pair_counts(
        _load_aligned_predictions(spark, data_dir), _MODEL_KEYS
    )


def _load_step_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return scores.valid_predictions(
        filter_valid_labels(load_table(spark, data_dir, "step_scores"))
    )


def align_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each model's latest prediction for each labelled post to the true label, dropping invalid predictions."""
    return _load_aligned_predictions(spark, data_dir).selectExpr(
        "model_name",
        "row_id",
        "score_id",
        "label",
        "prediction",
        "prediction = label AS is_correct",
    )


def audit_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each model's duplicate, superseded, unmatched, invalid and usable scores, and its unscored posts."""
    return scores.audit(*_load_scores_and_posts(spark, data_dir))


def confusion_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix for each model."""
    return evaluation.confusion_matrix(_load_pair_counts(spark, data_dir), _MODEL_KEYS)


def classification_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's per-class precision, recall, F1 and support, with micro, macro and weighted averages."""
    return evaluation.classification_report(
        _load_pair_counts(spark, data_dir), _MODEL_KEYS
    )


def f1_bootstrap_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's positive-class F1, with a 95% bootstrap confidence interval to quantify sampling noise."""
    intervals = with_f1_interval(_counts(spark, data_dir))
    return intervals.select(
        "model_name", *metrics("n", "label_1_f1"), "ci_low", "ci_high"
    )


def cross_entropy_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's mean cross-entropy, unweighted and with class weights from the English training examples."""
    weights = class_weights(
        examples(filter_language(load_table(spark, data_dir, "train_posts")))
    )
    return evaluation.mean_loss(
        _load_aligned_predictions(spark, data_dir), weights, _MODEL_KEYS
    )


def metrics_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the report metrics and rank the models within each language."""
    raw_scores, posts = _load_scores_and_posts(spark, data_dir)
    predictions = scores.align_with_labels(
        raw_scores, filter_languages(posts), ["language"]
    )
    counts = evaluation.confusion_counts(predictions, ["language", *_MODEL_KEYS])
    ranked = with_rank(evaluation.with_report_metrics(counts), ["language"])
    return ranked.select("language", "model_name", "rank", "n", *REPORT_METRICS)


def metrics_by_format_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts, accuracy and F1 by model and format class (HTML, Markdown, LaTeX, emoji or plain)."""
    raw_scores, posts = _load_scores_and_posts(spark, data_dir)
    posts_with_format = drop_null_texts(posts).withColumn(
        "format_class", format_class("text")
    )
    keys = [*_MODEL_KEYS, "format_class"]
    counts = evaluation.confusion_counts(
        scores.align_with_labels(raw_scores, posts_with_format, ["format_class"]), keys
    )
    return counts.select(*keys, *CONFUSION_CELLS, *metrics("accuracy", "label_1_f1"))


def hardest_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 highest-loss posts for each model, including their text."""
    raw_scores, posts = _load_scores_and_posts(spark, data_dir)
    return evaluation.highest_losses(
        scores.align_with_labels(raw_scores, posts), posts, _MODEL_KEYS
    )


def best_decision_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the margin threshold that maximizes positive-class F1 for each model."""
    return evaluation.best_threshold(
        _load_aligned_predictions(spark, data_dir), _MODEL_KEYS
    )


def model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the agreement rate for each pair of models on the posts that both scored."""
    return scores.agreement(
        scores.get_latest_predictions(load_table(spark, data_dir, "dev_scores"))
    )


def ensemble_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the majority-vote prediction across models for each dev post."""
    raw_scores, posts = _load_scores_and_posts(spark, data_dir)
    return scores.majority_vote(scores.get_latest_predictions(raw_scores), posts)


def validation_metrics_by_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's validation metrics and loss at every logged training step."""
    return evaluation.validation_metrics(
        _load_step_predictions(spark, data_dir), [*_MODEL_KEYS, "step"]
    )


def best_saved_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's best retained checkpoint by F1, along with the F1 at the default step (2000)."""
    counts = evaluation.confusion_counts(
        _load_step_predictions(spark, data_dir), [*_MODEL_KEYS, "step"]
    )
    return best_checkpoints(counts, load_table(spark, data_dir, "result_paths"))
