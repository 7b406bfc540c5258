"""Queries that update the evaluation report and results directory and use them to compare models."""

from pyspark.sql import DataFrame, SparkSession

from corpuslab.functions.confusion import REPORT_METRICS
from corpuslab.models.scoring import score_with_each_model
from corpuslab.operators import checkpoints, leaderboard
from corpuslab.plans.evaluation import evaluate_listed_checkpoints, log_delivered_scores
from corpuslab.queries.inputs import english_posts
from corpuslab.settings import TOP_MODELS
from corpuslab.sources.report import extend_report, read_report, start_report
from corpuslab.sources.scratch import scratch_path
from corpuslab.sources.tables import load_table, load_texts, table_path


def _load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_report(spark, table_path(data_dir, "eval_report"))


def append_report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append one row per scored model to a copy of the report and return the full report."""
    path = scratch_path(spark, "report")
    start_report(_load_report(spark, data_dir), path)
    log_delivered_scores(
        load_table(spark, data_dir, "dev_scores"),
        load_table(spark, data_dir, "dev_posts"),
        path,
    )
    return read_report(spark, path)


def export_csv_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the report to a single CSV file in two batches (create, then append) and read it back."""
    report = _load_report(spark, data_dir)
    path = f"{scratch_path(spark, 'export')}/report.csv"
    median_line_id = report.selectExpr(
        "coalesce(approx_percentile(line_id, 0.5), 0)"
    ).first()[0]
    start_report(report.where(report.line_id <= median_line_id), path)
    extend_report(report.where(report.line_id > median_line_id), path)
    return read_report(spark, path).withColumnRenamed("line_id", "record_no")


def best_and_worst_models(
    spark: SparkSession, data_dir: str, k: int = TOP_MODELS
) -> DataFrame:
    """Return the top ``k`` and bottom ``k`` evaluation runs by accuracy."""
    return leaderboard.best_and_worst(_load_report(spark, data_dir), k)


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's mean positive-class F1 across logged runs, with a 95% bootstrap confidence interval."""
    return leaderboard.compare_by_f1(_load_report(spark, data_dir))


def report_metric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, range and margin of error of all eight logged metrics per model."""
    return leaderboard.summarize_metrics(_load_report(spark, data_dir))


def generation_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's positive-class F1 between runs with and without generated training data."""
    return leaderboard.generation_gain(_load_report(spark, data_dir))


def sweep_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sweep model's checkpoint and evaluation status, so an interrupted sweep can be resumed."""
    models = load_table(spark, data_dir, "sweep_models")
    result_paths = load_table(spark, data_dir, "result_paths")
    return checkpoints.sweep_progress(
        models, result_paths, _load_report(spark, data_dir)
    )


def predict_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every dev post with every saved checkpoint and return the logits and predicted classes."""
    weights = load_table(spark, data_dir, "checkpoint_weights")
    return score_with_each_model(
        load_texts(spark, data_dir, "dev_posts"), weights, "path"
    ).drop("margin")


def evaluate_model_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each model's step-2000 checkpoint on the English dev posts, then log and rank the results."""
    evaluation = evaluate_listed_checkpoints(
        english_posts(spark, data_dir, "dev_posts"),
        load_table(spark, data_dir, "result_paths"),
        load_table(spark, data_dir, "checkpoint_weights"),
        scratch_path(spark, "report"),
    )
    return evaluation.results.select(
        "model_name", "rank", "n", *REPORT_METRICS, "use_generation"
    )
