"""CSV with a header that round-trips any text, including surrounding whitespace, quotes, backslashes and newlines."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

# Strings that spreadsheet and statistics tools write for a missing value.
NULL_MARKERS = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)
INTEGER_PATTERN = r"\A(-?[0-9]{1,9})(?:\.0)?\z"

# Multiline CSV is not splittable (one task reads each file), so keep output files small.
RECORDS_PER_FILE = 1_000_000

# With the default options, the parser rewrites CR inside quoted fields and drops a NUL adjacent to a quote.
_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
}
_PRESERVE_WHITESPACE_OPTIONS = {
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def normalize_nulls(
    df: DataFrame, columns: Sequence[str], null_markers: Sequence[str] = NULL_MARKERS
) -> DataFrame:
    """Replace empty strings and ``null_markers`` in ``columns`` with null."""
    marker_literals = [F.lit(marker) for marker in ("", *null_markers)]
    return df.withColumns(
        {
            name: F.when(~F.col(name).isin(marker_literals), F.col(name))
            for name in columns
        }
    )


def parse_integer(column: str) -> Column:
    """Parse strings such as ``1``, ``-1`` or ``1.0`` as integers; return null for anything else."""
    return F.regexp_extract(column, INTEGER_PATTERN, 1).try_cast("int")


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` to a new CSV folder. CSV cannot distinguish an empty string from null, so both read back as null."""
    options = {
        **_DIALECT,
        **_PRESERVE_WHITESPACE_OPTIONS,
        "quoteAll": True,
        "maxRecordsPerFile": RECORDS_PER_FILE,
    }
    df.write.options(**options).partitionBy(*partition_by).csv(path)


def csv_reader(spark: SparkSession, line_sep: str = "\n") -> DataFrameReader:
    """Return a reader for the ``write_csv`` dialect. Reads fail if a header does not match the schema."""
    options = {
        **_DIALECT,
        **_PRESERVE_WHITESPACE_OPTIONS,
        "lineSep": line_sep,
        "multiLine": True,
        "enforceSchema": False,
    }
    return spark.read.options(**options)
