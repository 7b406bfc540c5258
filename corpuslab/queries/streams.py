"""Queries that run the streaming jobs over the table files currently available in the data directory."""

from pyspark.sql import DataFrame, SparkSession

from corpuslab.sources.scratch import scratch_path
from corpuslab.sources.tables import load_table, table_path
from corpuslab.streaming.posts import (
    ClassBalanceStream,
    CleaningStream,
    ProfileStream,
    ScoringStream,
    TokenCountStream,
)
from corpuslab.streaming.scores import HourlyPredictionsStream, ModelMetricsStream

SERVING_CHECKPOINT = "./results/torvane-base_results/checkpoint-2000"


def stream_clean_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the stream of training posts and return the per-language datasets."""
    return CleaningStream(spark, scratch_path(spark, "stream")).run(
        table_path(data_dir, "train_posts")
    )


def stream_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute the class balance per language from the stream of training posts."""
    return ClassBalanceStream(spark, scratch_path(spark, "stream")).run(
        table_path(data_dir, "train_posts")
    )


def stream_corpus_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute length, markup and emoji statistics per language from the stream of training posts."""
    return ProfileStream(spark, scratch_path(spark, "stream")).run(
        table_path(data_dir, "train_posts")
    )


def stream_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute token frequencies per language from the stream of training posts."""
    return TokenCountStream(spark, scratch_path(spark, "stream")).run(
        table_path(data_dir, "train_posts")
    )


def stream_score_posts(
    spark: SparkSession, data_dir: str, checkpoint: str = SERVING_CHECKPOINT
) -> DataFrame:
    """Score the stream of English dev posts with a saved model checkpoint and return the stored predictions."""
    weights = load_table(spark, data_dir, "checkpoint_weights")
    job = ScoringStream.of_checkpoint(
        spark, scratch_path(spark, "stream"), checkpoint, weights, allow_empty=True
    )
    return job.run(table_path(data_dir, "dev_posts"))


def stream_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute each model's confusion counts and F1, handling late, duplicate and updated scores."""
    job = ModelMetricsStream(
        spark, scratch_path(spark, "stream"), load_table(spark, data_dir, "dev_posts")
    )
    return job.run(table_path(data_dir, "dev_scores"))


def stream_hourly_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute each model's hourly positive rate and count of scores with invalid logits."""
    return HourlyPredictionsStream(spark, scratch_path(spark, "stream")).run(
        table_path(data_dir, "dev_scores")
    )
