"""Token and emoji statistics for the training corpus."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslab.functions.text import tokenize
from corpuslab.operators import sketches, tokens
from corpuslab.operators.cleaning import (
    filter_languages,
    filter_valid_labels,
    drop_null_texts,
)
from corpuslab.sources.tables import load_table, load_texts


def _load_supported_language_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_languages(load_texts(spark, data_dir, "train_posts"))


def tokenize_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each post into word and symbol tokens, preserving their order."""
    posts = drop_null_texts(load_texts(spark, data_dir, "train_posts"))
    return posts.select("row_id", tokenize("text").alias("tokens")).withColumn(
        "n_tokens", F.size("tokens")
    )


def token_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full token frequency table, with rank by first occurrence and word and emoji flags."""
    return tokens.frequency_table(load_texts(spark, data_dir, "train_posts"))


def emoji_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and rank all emoji per language."""
    return tokens.rank_emoji(
        filter_languages(load_table(spark, data_dir, "train_posts")), ["language"]
    )


def top_tokens_by_language_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent tokens and the earliest single-occurrence tokens per language and label."""
    keys = ["language", "label"]
    counts = tokens.count_tokens(
        filter_valid_labels(_load_supported_language_posts(spark, data_dir)), keys
    )
    return tokens.top_and_rare_tokens(counts, keys)


def label_distinctive_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tokens that best distinguish positive from negative posts in each language."""
    return tokens.distinctive_tokens(
        _load_supported_language_posts(spark, data_dir), ["language"]
    )


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct tokens per language and across all languages."""
    return sketches.estimate_vocabulary_size(
        _load_supported_language_posts(spark, data_dir), "language"
    )


def approx_frequent_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 20 most frequent tokens per language without building the full frequency table."""
    return sketches.estimate_most_frequent_tokens(
        _load_supported_language_posts(spark, data_dir), ["language"]
    )
