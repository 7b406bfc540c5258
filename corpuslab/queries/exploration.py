"""Exploratory queries on the raw training corpus and its class balance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslab.operators import balance, exploration
from corpuslab.operators.cleaning import filter_language
from corpuslab.operators.distributions import frequencies, histogram
from corpuslab.settings import LABEL_BINS, RAW_COLUMNS
from corpuslab.sources.scratch import staged
from corpuslab.sources.tables import load_table


def _load_raw_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "train_posts").select("row_id", *RAW_COLUMNS)


def head_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 records in file order."""
    return exploration.first_rows(_load_raw_corpus(spark, data_dir))


def table_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's data type and non-null count."""
    return exploration.column_summary(_load_raw_corpus(spark, data_dir))


def explore_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corpus shape, non-null counts per column, and row counts by label, by language and by both."""
    return exploration.corpus_outline(_load_raw_corpus(spark, data_dir))


def label_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 30-bin histogram of the raw labels to show class imbalance and invalid values."""
    return histogram(
        frequencies(_load_raw_corpus(spark, data_dir), F.col("label")), LABEL_BINS
    )


def class_quota_sample(
    spark: SparkSession, data_dir: str, language: str = "ru"
) -> DataFrame:
    """Sample one language's posts for manual review, taking rows in file order until each class has at least 10."""
    sample = balance.quota_sample(
        filter_language(_load_raw_corpus(spark, data_dir), language)
    )
    return sample.select("row_id", "ordinal", "polarity", "text")


def class_balance_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class balance, invalid label count and share of the language's rows per source file and language."""
    keys = ["file_name", "language"]
    counts = balance.class_balance(
        _load_raw_corpus(spark, data_dir).dropna(subset=keys), keys
    )
    return balance.with_share(
        staged(counts, "class-balance"), ["language"], "n_rows", "language_share"
    )
