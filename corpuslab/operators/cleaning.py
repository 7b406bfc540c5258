"""Filter and clean the rows and columns of a corpus. All functions support streaming DataFrames."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpuslab.settings import LANGUAGES, MAIN_LANGUAGE, METADATA_COLUMNS, N_CLASSES
from corpuslab.sources.schemas import require_columns

type TextTransform = Callable[[Column], Column]

OTHER_TEXT_COLUMN_NAMES = ("question", "Question")


def normalize_text_column_name(posts: DataFrame) -> DataFrame:
    """Rename ``question`` or ``Question`` to ``text`` unless a ``text`` column already exists."""
    for name in OTHER_TEXT_COLUMN_NAMES:
        if name in posts.columns and "text" not in posts.columns:
            return posts.withColumnRenamed(name, "text")
    return posts


def drop_metadata(
    posts: DataFrame, columns: Sequence[str] = METADATA_COLUMNS
) -> DataFrame:
    """Drop the source metadata columns. Raises if any are missing, since the input is then not a raw corpus."""
    return require_columns(posts, columns, "the raw corpus").drop(*columns)


def filter_languages(
    posts: DataFrame, languages: Sequence[str] = LANGUAGES
) -> DataFrame:
    """Keep posts whose language is in ``languages``. Matching is case- and whitespace-sensitive."""
    return posts.where(F.col("language").isin(*languages))


def filter_language(posts: DataFrame, language: str = MAIN_LANGUAGE) -> DataFrame:
    """Keep posts in ``language`` and drop the language column."""
    return filter_languages(posts, [language]).drop("language")


def drop_null_texts(posts: DataFrame) -> DataFrame:
    """Drop posts with null text."""
    return posts.where("text IS NOT NULL")


def filter_valid_labels(df: DataFrame, n_classes: int = N_CLASSES) -> DataFrame:
    """Keep rows whose label is in ``range(n_classes)``."""
    return df.where(_has_valid_label(n_classes))


def is_example(n_classes: int = N_CLASSES) -> Column:
    """Return a predicate for posts usable in training or evaluation: non-null text and a valid label."""
    return F.isnotnull("text") & _has_valid_label(n_classes)


def examples(posts: DataFrame, n_classes: int = N_CLASSES) -> DataFrame:
    """Keep posts with non-null text and a valid label."""
    return posts.where(is_example(n_classes))


def with_label_from_column(
    posts: DataFrame, source_col: str, classes: Sequence[str]
) -> DataFrame:
    """Set ``label`` to the zero-based index of the ``source_col`` value in ``classes``, or null if not found."""
    position = F.array_position(
        F.lit(list(classes)), F.col(source_col).cast("string")
    ).cast("int")
    return posts.withColumn("label", F.nullifzero(position) - 1)


def with_polarity(posts: DataFrame) -> DataFrame:
    """Add ``polarity``: "positive" for label 1 and "negative" for any other label."""
    return posts.withColumn("polarity", F.expr("if(label = 1, 'positive', 'negative')"))


def transform_texts(posts: DataFrame, transform: TextTransform | None) -> DataFrame:
    """Apply an optional column function or pandas UDF to the ``text`` column."""
    return (
        posts
        if transform is None
        else posts.withColumn("text", transform(F.col("text")))
    )


def _has_valid_label(n_classes: int) -> Column:
    if n_classes < 2:
        raise ValueError(f"a classifier needs at least two classes, not {n_classes}")
    return F.col("label").isin(*range(n_classes))
