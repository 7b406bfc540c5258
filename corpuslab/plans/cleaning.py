"""Drop metadata columns from a raw corpus and write the clean datasets used for profiling and training.

Each mode has its own versioned output directory, so a rerun atomically replaces that mode's datasets without
affecting the other modes::

    train/by_language/language=en   train/all
    dev/by_language/language=en     dev/all
    by_label/language=en/polarity=positive

Empty datasets are still written, as header-only files.
"""

from collections.abc import Mapping, Sequence
from enum import StrEnum
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslab.operators.cleaning import (
    drop_metadata,
    filter_languages,
    filter_valid_labels,
    with_polarity,
)
from corpuslab.operators.frames import stack
from corpuslab.operators.ordering import with_ordinal
from corpuslab.session import run_concurrently
from corpuslab.settings import LANGUAGES
from corpuslab.sources import files, versions
from corpuslab.sources.csv_format import NULL_MARKERS, csv_reader, write_csv
from corpuslab.sources.schemas import RAW_POSTS, to_ddl
from corpuslab.sources.scratch import staged, temporary_tables
from corpuslab.sources.tables import scanned_table

COMBINED = "all"
BY_LANGUAGE = "by_language"


class Mode(StrEnum):
    """Output mode of the cleaning job; the value is the output directory name."""

    TRAIN = "train"
    DEV = "dev"
    BY_LABEL = "by_label"

    @classmethod
    def from_flags(cls, dev: bool = False, by_label: bool = False) -> "Mode":
        """Resolve the mode from flags. Defaults to train; ``dev`` takes precedence over ``by_label``."""
        return cls.DEV if dev else cls.BY_LABEL if by_label else cls.TRAIN

    @property
    def keeps_language(self) -> bool:
        """Whether the combined dataset has a language column."""
        return self is Mode.TRAIN


class Format(StrEnum):
    """Output file format. Parquet is smaller and faster, and distinguishes empty strings from nulls."""

    CSV = "csv"
    PARQUET = "parquet"


def clean_corpus(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    mode: Mode = Mode.TRAIN,
    languages: Sequence[str] = LANGUAGES,
    file_format: Format = Format.CSV,
) -> DataFrame:
    """Clean the raw Parquet or CSV corpus at ``input_path``, write the datasets and read them back.

    Nothing is written if the input or one of its columns is missing. CSV files are validated during the write, with
    no staging copy. A malformed file raises ``ValueError`` and the previous output version remains current.
    """
    mode = Mode(mode)
    with temporary_tables(spark), scanned_table(
        spark, input_path, RAW_POSTS, NULL_MARKERS
    ) as raw:
        if mode is Mode.BY_LABEL:
            is_csv = not files.is_parquet(
                spark, versions.resolve_data_path(spark, input_path)
            )
            write_label_sets(
                drop_metadata(raw),
                output_dir,
                languages,
                file_format,
                store_keys=is_csv,
            )
            return read_label_sets(spark, output_dir)
        write_clean_sets(drop_metadata(raw), output_dir, mode, languages, file_format)
        return read_clean_sets(spark, output_dir, mode)


def write_clean_sets(
    posts: DataFrame,
    output_dir: str,
    mode: Mode,
    languages: Sequence[str] = LANGUAGES,
    file_format: Format = Format.CSV,
) -> None:
    """Write one dataset per language and a combined dataset of all languages, without a shuffle."""
    spark = posts.sparkSession
    datasets = {
        BY_LANGUAGE: (filter_languages(posts, languages), {"language": languages}),
        COMBINED: (posts if mode.keeps_language else posts.drop("language"), {}),
    }
    metadata = {
        name: _build_read_options(df, file_format) for name, (df, _) in datasets.items()
    }
    with versions.new_version(spark, f"{output_dir}/{mode}", metadata) as version_dir:
        run_concurrently(
            spark,
            lambda name: _write(*datasets[name], f"{version_dir}/{name}", file_format),
            datasets,
        )


def read_clean_sets(spark: SparkSession, output_dir: str, mode: Mode) -> DataFrame:
    """Read all current datasets for ``mode``; the ``output`` column holds each row's language partition, or "all"."""
    version_dir = versions.current_version(spark, f"{output_dir}/{mode}")
    metadata = versions.read_version_metadata(spark, version_dir)
    combined = _read(spark, f"{version_dir}/{COMBINED}", metadata[COMBINED]).select(
        F.lit(COMBINED).alias("output"), "*"
    )
    per_language = _read(
        spark, f"{version_dir}/{BY_LANGUAGE}", metadata[BY_LANGUAGE]
    ).withColumnRenamed("language", "output")
    return stack([combined, per_language])


def write_label_sets(
    posts: DataFrame,
    output_dir: str,
    languages: Sequence[str] = LANGUAGES,
    file_format: Format = Format.CSV,
    store_keys: bool = False,
) -> None:
    """Write posts partitioned by language and polarity, numbered from 0 in file order within each partition.

    Numbering scans three columns several times. Set ``store_keys`` to stage them when the source is not columnar.
    """
    partition_values = {"language": languages, "polarity": ("positive", "negative")}
    valid_posts = with_polarity(filter_valid_labels(filter_languages(posts, languages)))
    staged_keys = (
        staged(valid_posts.select("row_id", *partition_values), "set-keys")
        if store_keys
        else None
    )
    numbered = with_ordinal(valid_posts, list(partition_values), same_keys=staged_keys)
    numbered = numbered.select(
        "ordinal", *(name for name in numbered.columns if name != "ordinal")
    )
    metadata = _build_read_options(numbered, file_format)
    with versions.new_version(
        posts.sparkSession, f"{output_dir}/{Mode.BY_LABEL}", metadata
    ) as version_dir:
        _write(numbered, partition_values, version_dir, file_format)


def read_label_sets(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the current positive and negative datasets, with their ``language`` and ``polarity`` columns."""
    version_dir = versions.current_version(spark, f"{output_dir}/{Mode.BY_LABEL}")
    return _read(spark, version_dir, versions.read_version_metadata(spark, version_dir))


def _build_read_options(df: DataFrame, file_format: Format) -> dict:
    return {"format": Format(file_format), "schema": to_ddl(dict(df.dtypes))}


def _write(
    df: DataFrame,
    partition_values: Mapping[str, Sequence[str]],
    path: str,
    file_format: Format,
) -> None:
    """Write a partition directory for every combination of ``partition_values``, including empty partitions."""
    if file_format == Format.CSV:
        write_csv(df, path, list(partition_values))
    else:
        df.write.partitionBy(*partition_values).parquet(path)
    spark = df.sparkSession
    for values in product(*partition_values.values()):
        partition_dir = "/".join(
            [
                path,
                *(
                    files.partition_name(spark, *pair)
                    for pair in zip(partition_values, values)
                ),
            ]
        )
        if not files.exists(spark, partition_dir):
            _write(df.drop(*partition_values).limit(0), {}, partition_dir, file_format)


def _read(spark: SparkSession, path: str, read_options: dict) -> DataFrame:
    reader = csv_reader(spark) if read_options["format"] == Format.CSV else spark.read
    return reader.load(path, **read_options)
