"""Ingest a directory of raw CSV files into a typed table, or directly into the clean datasets."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslab.operators.cleaning import drop_metadata
from corpuslab.operators.frames import literal_frame, stack
from corpuslab.plans.cleaning import (
    COMBINED,
    Format,
    Mode,
    read_clean_sets,
    write_clean_sets,
)
from corpuslab.session import run_concurrently
from corpuslab.settings import LANGUAGES
from corpuslab.sources import versions
from corpuslab.sources.deliveries import (
    read_deliveries,
    stage_deliveries,
    normalize_fields,
)
from corpuslab.sources.scratch import temporary_tables

_MODES = (Mode.TRAIN, Mode.DEV)


@dataclass(frozen=True)
class IngestionResult:
    """A job's output for the valid files, and the ``rejected`` files as ``(path, reason)`` rows."""

    accepted: DataFrame
    rejected: DataFrame


def ingest_deliveries(
    spark: SparkSession, input_path: str, output_dir: str
) -> IngestionResult:
    """Write typed records from the valid files to the Parquet table ``output_dir/outcome=accepted``.

    The same write lists rejected files in the ``outcome=rejected`` partition, so each file is parsed only once.
    """
    with temporary_tables(spark), versions.new_version(
        spark, output_dir
    ) as version_dir:
        df = normalize_fields(read_deliveries(spark, input_path).rows())
        df = df.withColumn(
            "outcome", F.expr("if(reason IS NULL, 'accepted', 'rejected')")
        )
        df.write.partitionBy("outcome").parquet(version_dir)
    output_df = spark.read.schema(df.schema).parquet(version_dir)
    return IngestionResult(
        output_df.where("outcome = 'accepted'").drop("reason", "outcome"),
        output_df.where("outcome = 'rejected'").select("path", "reason"),
    )


def clean_deliveries(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    languages: Sequence[str] = LANGUAGES,
    file_format: Format = Format.CSV,
) -> IngestionResult:
    """Write clean train and dev datasets from the valid files, and list invalid files in ``output_dir/rejected``.

    Files whose name starts with "dev" are routed to the dev datasets. Every record keeps its ``path``,
    ``record_no`` and raw field values. ``accepted`` holds summary counts for each dataset.
    """
    mode_expr = F.expr(
        f"if(startswith(substring_index(path, '/', -1), 'dev'), '{Mode.DEV}', '{Mode.TRAIN}')"
    )
    with temporary_tables(spark):
        staged_df = stage_deliveries(
            spark, input_path, lambda deliveries: drop_metadata(deliveries.rows())
        )
        rejected_df = staged_df.where("reason IS NOT NULL").select("path", "reason")
        rejected_dir = versions.publish_table(rejected_df, f"{output_dir}/rejected")
        valid_df = staged_df.where("reason IS NULL").drop("reason")

        def write_datasets(mode: Mode) -> None:
            write_clean_sets(
                valid_df.where(mode_expr == mode.value),
                output_dir,
                mode,
                languages,
                file_format,
            )

        run_concurrently(spark, write_datasets, _MODES)
    rejected_df = spark.read.schema(rejected_df.schema).parquet(rejected_dir)
    return IngestionResult(_count_sets(spark, output_dir, languages), rejected_df)


def _count_sets(
    spark: SparkSession, output_dir: str, languages: Sequence[str]
) -> DataFrame:
    datasets = [
        read_clean_sets(spark, output_dir, mode).withColumn("mode", F.lit(mode.value))
        for mode in _MODES
    ]
    expected_keys = [
        (mode.value, output) for mode in _MODES for output in (*languages, COMBINED)
    ]
    modes_with_language = [mode.value for mode in _MODES if mode.keeps_language]
    return (
        stack(
            [
                *datasets,
                literal_frame(spark, expected_keys, "mode string, output string"),
            ]
        )
        .groupBy("mode", "output")
        .agg(
            F.expr("count(record_no) AS n_rows"),
            F.expr("count_if(label IN ('1', '1.0')) AS n_positive"),
            F.expr("count(DISTINCT path) AS n_files"),
        )
        .withColumn(
            "keeps_language",
            F.col("mode").isin(modes_with_language) & (F.col("output") == COMBINED),
        )
    )
