"""Input loaders shared by several queries."""

from pyspark.sql import DataFrame, SparkSession

from corpuslab.operators.cleaning import (
    examples,
    filter_language,
    with_label_from_column,
)
from corpuslab.operators.frames import literal_frame, repartition_small_scan
from corpuslab.operators.splitting import Split, split_examples
from corpuslab.settings import LANGUAGES, POST_TYPES
from corpuslab.sources.tables import load_table, load_texts


def english_posts(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Load the English posts from ``table``, partitioned for expensive text processing."""
    return filter_language(load_texts(spark, data_dir, table)).select(
        "row_id", "text", "label"
    )


def english_split(spark: SparkSession, data_dir: str) -> Split:
    """Load the English training examples with a 20% holdout, partitioned for expensive text processing."""
    posts = filter_language(load_table(spark, data_dir, "train_posts")).select(
        "row_id", "text", "label"
    )
    return Split(repartition_small_scan(examples(posts)), split_examples(posts).holdout)


def english_post_types(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Load the English posts from ``table`` with non-null text and a known type, using the type as the label."""
    posts = with_label_from_column(
        filter_language(load_texts(spark, data_dir, table)), "type", POST_TYPES
    )
    return examples(posts, len(POST_TYPES)).select("row_id", "text", "label")


def languages_frame(spark: SparkSession) -> DataFrame:
    """Return a DataFrame with one row per supported language."""
    return literal_frame(spark, zip(LANGUAGES), "language string")
