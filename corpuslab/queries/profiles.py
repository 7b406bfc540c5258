"""Text profiling queries: length, markup and emoji statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslab.operators import profiling, sketches
from corpuslab.operators.cleaning import (
    examples,
    filter_language,
    filter_languages,
    filter_valid_labels,
)
from corpuslab.operators.distributions import density_curve, frequencies
from corpuslab.operators.frames import stack
from corpuslab.plans.profiling import chart_corpus, profile_corpus
from corpuslab.queries.inputs import languages_frame, english_posts
from corpuslab.settings import MAIN_LANGUAGE
from corpuslab.sources.scratch import scratch_path
from corpuslab.sources.tables import load_table, load_texts, table_path


def corpus_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the English training texts in one row: lengths, markup, emoji, top tokens and first singleton tokens."""
    return profile_corpus(spark, table_path(data_dir, "train_posts"), MAIN_LANGUAGE)


def corpus_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bar chart data for the English training texts: text lengths, tokens, formats, emoji and word lengths."""
    return chart_corpus(
        spark,
        table_path(data_dir, "train_posts"),
        scratch_path(spark, "charts"),
        MAIN_LANGUAGE,
    )


def text_format_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text length, markup and emoji flags, and format class of each training post."""
    return profiling.with_format_flags(
        load_table(spark, data_dir, "train_posts").select("row_id", "text")
    ).drop("text")


def text_length_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate of English text lengths to overlay on the histogram."""
    return density_curve(
        frequencies(
            filter_language(load_table(spark, data_dir, "train_posts")),
            F.length("text"),
        )
    )


def profile_by_language_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute length, markup and emoji statistics for the training posts by language and label."""
    posts = filter_valid_labels(
        filter_languages(load_table(spark, data_dir, "train_posts"))
    )
    return profiling.text_profile(posts, ["language", "label"])


def length_histograms_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute text and word length histograms per language, with ``kind`` set to "text" or "word"."""
    posts = filter_languages(load_texts(spark, data_dir, "train_posts"))
    builders = {
        "text": profiling.text_length_histogram,
        "word": profiling.word_length_histogram,
    }
    histograms = stack(
        build(posts, ["language"]).withColumn("kind", F.lit(kind))
        for kind, build in builders.items()
    )
    return histograms.select("language", "kind", "bin", "bin_start", "bin_end", "n")


def format_distribution_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count texts by origin site and format class (HTML, Markdown, LaTeX, emoji or plain)."""
    posts = load_table(spark, data_dir, "train_posts").where("origin IS NOT NULL")
    return profiling.format_distribution(posts, ["origin"]).drop("position")


def compare_train_and_dev(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each language's training and dev examples by row count, class balance, text length and vocabulary."""
    train, dev = (
        examples(filter_languages(load_texts(spark, data_dir, name)))
        for name in ("train_posts", "dev_posts")
    )
    return profiling.compare_corpora(train, dev, languages_frame(spark))


def compare_generated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the profiles of generated examples and real English posts for each label."""
    sources = {
        "real": english_posts(spark, data_dir, "train_posts"),
        "generated": load_table(spark, data_dir, "generated_posts"),
    }
    posts = stack(
        df.select(F.lit(source).alias("source"), "text", "label")
        for source, df in sources.items()
    )
    return profiling.profile_with_vocabulary(
        filter_valid_labels(posts), ["source", "label"]
    )


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate text length percentiles per language, in characters and tokens, to help choose a model input length."""
    return sketches.estimate_length_percentiles(
        filter_languages(load_texts(spark, data_dir, "train_posts")), ["language"]
    )
