"""Read Parquet and CSV tables, validating and casting their columns before processing."""

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpuslab.operators.cleaning import normalize_text_column_name
from corpuslab.operators.frames import repartition_small_scan
from corpuslab.operators.lookup import lookup_join
from corpuslab.sources import deliveries, files, schemas, versions
from corpuslab.sources.csv_format import parse_integer, normalize_nulls
from corpuslab.sources.schemas import Schema, require_columns
from corpuslab.sources.scratch import stage_and_clean_up, staged

# As a schema's first column, these hold a row's position in its source. They are generated on read if missing.
POSITION_COLUMNS = ("row_id", "line_id")
# Spark's placeholder for a null value in a partition directory name.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_READ_ERROR_PATTERN = re.compile(
    r"\[USER_RAISED_EXCEPTION\] (.*? cannot be read: \w+)", re.DOTALL
)


def read_table(
    spark: SparkSession, path: str, schema: Schema, null_words: Sequence[str] = ()
) -> DataFrame:
    """Read a Parquet table or a CSV table with a header, casting the columns in ``schema`` and keeping any others.

    The text column may also be named ``question`` or ``Question``. In CSV, ``null_words`` are read as null.
    Raises ``FileNotFoundError`` for a missing path and ``MissingColumnsError`` for a missing column.

    All CSV files use the same parser regardless of name, size or compression. Raises ``ValueError`` if a file has an
    unterminated quote, a record with too many fields or columns that differ from the other files. The parsed
    rows are staged in the scratch directory, since most jobs read them many times.
    """
    location = versions.resolve_data_path(spark, path)
    if files.is_parquet(spark, location):
        return _cast_to_schema(_read_parquet(spark, location, schema), schema, path)
    with _translate_read_errors():
        return stage_and_clean_up(
            spark,
            partial(_read_csv, spark, location, schema, null_words),
            "csv-records",
        )


@contextmanager
def scanned_table(
    spark: SparkSession, path: str, schema: Schema, null_words: Sequence[str] = ()
) -> Iterator[DataFrame]:
    """Yield the same table as ``read_table`` without staging the parsed rows, for pass-through jobs.

    CSV files are validated when an action reads the table inside the context. A malformed file raises ``ValueError``.
    """
    location = versions.resolve_data_path(spark, path)
    with _translate_read_errors():
        yield (read_table if files.is_parquet(spark, location) else _read_csv)(
            spark, location, schema, null_words
        )


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a table registered in ``schemas.TABLES``."""
    return read_table(spark, table_path(data_dir, name), schemas.TABLES[name])


def load_texts(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a posts table for heavy text processing, repartitioning small scans to use all cores."""
    return repartition_small_scan(load_table(spark, data_dir, name))


@contextmanager
def _translate_read_errors() -> Iterator[None]:
    try:
        yield
    except (PySparkException, Py4JJavaError) as exc:
        if match := _READ_ERROR_PATTERN.search(str(exc)):
            raise ValueError(match[1]) from None
        raise


def _cast_to_schema(df: DataFrame, schema: Schema, path: str) -> DataFrame:
    actual_types = dict(require_columns(df, schema, repr(path)).dtypes)
    casts = {
        name: F.col(name).cast(dtype)
        for name, dtype in schema.items()
        if actual_types[name] != dtype
    }
    return df.withColumns(casts) if casts else df


def _find_missing_position_column(df: DataFrame, schema: Schema) -> str | None:
    first_column = next(iter(schema))
    return (
        first_column
        if first_column in POSITION_COLUMNS and first_column not in df.columns
        else None
    )


def _read_parquet(spark: SparkSession, location: str, schema: Schema) -> DataFrame:
    df = spark.read.parquet(location)
    if position_column := _find_missing_position_column(df, schema):
        records = df.selectExpr(
            "*", "_metadata.file_path AS _file", "_metadata.row_index AS _serial"
        )
        df = _add_row_index(
            records, records.groupBy("_file").count(), position_column
        ).drop("_file", "_serial")
    return normalize_text_column_name(df)


def _read_csv(
    spark: SparkSession, location: str, schema: Schema, null_words: Sequence[str]
) -> DataFrame:
    csv_files = deliveries.read_deliveries(spark, location, columns=None, pattern="*")
    if not csv_files.columns:
        raise schemas.MissingColumnsError(f"{location!r} has no header")
    if len({name.lower() for name in csv_files.columns}) < len(csv_files.columns):
        raise ValueError(f"{location!r} has two columns of the same name")
    column_names = [
        name or f"_c{index}" for index, name in enumerate(csv_files.columns)
    ]
    error_message = F.format_string(
        "'%s' of %s cannot be read: %s", "path", F.lit(repr(location)), "reason"
    )
    records = (
        csv_files.rows(error_message)
        .toDF("_file", "_reason", "_serial", *column_names)
        .drop("_reason")
    )

    first_path = (
        csv_files.counts.agg(F.min("path")).first()[0]
        if files.is_folder(spark, location)
        else ""
    )
    partition_columns = (
        name
        for name in re.findall("([^/=]+)=[^/]*/", first_path)
        if name not in column_names
    )
    records = records.withColumns(
        {name: _partition_value(name) for name in partition_columns}
    )
    if position_column := _find_missing_position_column(records, schema):
        records = _add_row_index(
            records,
            csv_files.counts.groupBy("path").sum("n_records") if first_path else None,
            position_column,
        )

    df = normalize_text_column_name(records.drop("_file", "_serial"))
    string_columns = [
        name for name, dtype in df.dtypes if dtype == "string" and name in schema
    ]
    int_casts = {
        name: parse_integer(name) for name in string_columns if schema[name] == "int"
    }
    return _cast_to_schema(
        normalize_nulls(df, string_columns, null_words).withColumns(int_casts),
        schema,
        location,
    )


def _partition_value(name: str) -> Column:
    escaped = F.regexp_extract("_file", f"(?:^|/){re.escape(name)}=([^/]*)/", 1)
    return F.when(
        ~escaped.isin("", _NULL_PARTITION),
        F.url_decode(F.replace(escaped, F.lit("+"), F.lit("%2B"))),
    )


def _add_row_index(
    records: DataFrame, file_row_counts: DataFrame | None, position_column: str
) -> DataFrame:
    """Prepend a zero-based index ordered by ``_file`` and ``_serial``. Multiple files require ``file_row_counts``."""
    if file_row_counts is None:
        return records.selectExpr(f"_serial AS {position_column}", "*")
    # The unpartitioned window has one row per file, so it is no larger than Spark's own file listing.
    offsets = file_row_counts.toDF("_file", "n").withColumn(
        "through", F.sum("n").over(Window.orderBy("_file"))
    )
    joined = lookup_join(
        records,
        staged(offsets.selectExpr("_file", "through - n AS _shift"), "file-shifts"),
        ["_file"],
    )
    return joined.selectExpr(f"_serial + _shift AS {position_column}", "*").drop(
        "_shift"
    )
