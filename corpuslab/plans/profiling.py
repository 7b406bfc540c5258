"""Profile a stored corpus."""

from pyspark.sql import DataFrame, SparkSession

from corpuslab.operators.cleaning import filter_language
from corpuslab.operators.frames import repartition_small_scan
from corpuslab.operators.profiling import chart_data, full_profile
from corpuslab.settings import TOP_TOKENS
from corpuslab.sources import versions
from corpuslab.sources.schemas import TEXTS, Schema
from corpuslab.sources.tables import read_table


def read_corpus(
    spark: SparkSession, path: str, language: str | None = None, schema: Schema = TEXTS
) -> DataFrame:
    """Read the Parquet or CSV corpus at ``path``, optionally filtered by ``language``."""
    if language is None:
        return repartition_small_scan(read_table(spark, path, schema))
    return filter_language(
        repartition_small_scan(
            read_table(spark, path, {**schema, "language": "string"})
        ),
        language,
    )


def profile_corpus(
    spark: SparkSession, path: str, language: str | None = None, k: int = TOP_TOKENS
) -> DataFrame:
    """Return one row with text lengths, markup and emoji counts, top tokens and the first tokens that occur once."""
    return full_profile(read_corpus(spark, path, language), k)


def chart_corpus(
    spark: SparkSession,
    path: str,
    output_dir: str,
    language: str | None = None,
    k: int = TOP_TOKENS,
) -> DataFrame:
    """Write the data for each overview chart to ``output_dir/section=NAME`` and read all partitions back."""
    chart_df = chart_data(read_corpus(spark, path, language), k)
    with versions.new_version(spark, output_dir) as version_dir:
        chart_df.write.partitionBy("section").parquet(version_dir)
    return (
        spark.read.schema(chart_df.schema).parquet(version_dir).select(chart_df.columns)
    )
