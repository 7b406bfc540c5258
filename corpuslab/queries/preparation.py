"""Queries that turn raw input files into cleaned, split and encoded training data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslab.functions.text import collapse_white_space
from corpuslab.operators import balance, splitting, subwords
from corpuslab.operators.cleaning import (
    TextTransform,
    examples,
    filter_language,
    filter_languages,
    is_example,
    transform_texts,
)
from corpuslab.plans.cleaning import Mode, clean_corpus
from corpuslab.plans.ingestion import clean_deliveries, ingest_deliveries
from corpuslab.queries.inputs import languages_frame, english_posts
from corpuslab.settings import MAIN_LANGUAGE
from corpuslab.sources import files
from corpuslab.sources.deliveries import Deliveries, stage_deliveries, unpack_deliveries
from corpuslab.sources.scratch import scratch_path
from corpuslab.sources.tables import load_table, load_texts, table_path


def validate_corpus_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejection reason for each invalid CSV file and the record count for each valid one."""
    return stage_deliveries(
        spark, table_path(data_dir, "corpus_files"), Deliveries.verdicts
    )


def ingest_corpus_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack the raw files to a staging directory, ingest the valid ones into one typed table and return it."""
    staging_dir = scratch_path(spark, "deliveries")
    unpack_deliveries(load_table(spark, data_dir, "corpus_files"), staging_dir)
    result = ingest_deliveries(spark, staging_dir, scratch_path(spark, "ingested"))
    files.remove_own_folder(spark, staging_dir)
    return result.accepted


def clean_corpus_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write clean train and dev datasets from the raw files and return summary counts for each dataset."""
    return clean_deliveries(
        spark, table_path(data_dir, "corpus_files"), scratch_path(spark, "clean")
    ).accepted


def clean_train_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the training corpus without metadata: per-language CSVs, plus "all" with a language column."""
    datasets = clean_corpus(
        spark,
        table_path(data_dir, "train_posts"),
        scratch_path(spark, "clean"),
        Mode.TRAIN,
    )
    return datasets.select("output", "row_id", "language", "text", "label")


def clean_dev_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the dev corpus without metadata or language columns: per-language CSVs, plus "all"."""
    datasets = clean_corpus(
        spark, table_path(data_dir, "dev_posts"), scratch_path(spark, "clean"), Mode.DEV
    )
    return datasets.select("output", "row_id", "text", "label")


def split_corpus_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the training posts as separately numbered CSV datasets per language and polarity."""
    datasets = clean_corpus(
        spark,
        table_path(data_dir, "train_posts"),
        scratch_path(spark, "clean"),
        Mode.BY_LABEL,
    )
    return datasets.select("row_id", "language", "polarity", "ordinal", "text", "label")


def preprocess_texts(
    spark: SparkSession, data_dir: str, transform: TextTransform = collapse_white_space
) -> DataFrame:
    """Apply ``transform`` to every training post, adding a ``changed`` flag and its ``part`` of the English split.

    The split is computed after the transform, so texts that become null are excluded from it. ``part`` is null for
    posts outside the split.
    """
    posts = load_table(spark, data_dir, "train_posts")
    posts = posts.selectExpr("row_id", "language", "text", "label", "text AS before")
    posts = transform_texts(posts, transform)
    holdout = splitting.split_examples(filter_language(posts)).holdout
    part = F.when((F.col("language") == MAIN_LANGUAGE) & is_example(), holdout.part())
    return posts.withColumns(
        {"changed": F.expr("NOT (text <=> before)"), "part": part}
    ).drop("before")


def prepare_training_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the English examples 80/20, number them in shuffled order and add class weights to the training rows."""
    split = splitting.split_examples(
        filter_language(load_table(spark, data_dir, "train_posts"))
    )
    return split.numbered().select(
        "row_id", "part", "ordinal", "text", "label", "weight"
    )


def augment_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the English split with synthetic examples added to the training set and class weights recomputed."""
    split = splitting.split_examples(
        filter_language(load_table(spark, data_dir, "train_posts"))
    )
    augmented_df = split.augmented(load_table(spark, data_dir, "generated_posts"))
    return augmented_df.select(
        "is_generated", "row_id", "part", "text", "label", "weight"
    )


def split_each_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each language 80/20 independently, numbering each part in shuffled order."""
    split_df = splitting.split_by_language(load_table(spark, data_dir, "train_posts"))
    return split_df.select("row_id", "language", "label", "part", "ordinal")


def class_weights_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute balanced weights for the two classes in each language's training examples."""
    posts = examples(filter_languages(load_table(spark, data_dir, "train_posts")))
    return balance.class_weights(posts, languages_frame(spark))


def encode_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each English training post as 256 subword IDs with an attention mask."""
    posts = english_posts(spark, data_dir, "train_posts")
    return subwords.encode(
        posts, load_table(spark, data_dir, "vocab_pieces"), ["label"]
    )


def encoding_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count out-of-vocabulary subwords and subwords truncated by the 256-ID sequence limit, per language."""
    posts = filter_languages(load_texts(spark, data_dir, "train_posts"))
    return subwords.coverage(
        posts, load_table(spark, data_dir, "vocab_pieces"), ["language"]
    )
