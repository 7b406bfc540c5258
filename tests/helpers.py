"""Helpers for building small test tables and comparing results."""

import math
import random
import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from corpuslab.operators.frames import literal_frame
from corpuslab.session import CONCURRENT_JOBS
from corpuslab.sources.schemas import TABLES, TOKEN_WEIGHTS, to_ddl

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "array<double>": pa.list_(pa.float64()),
    "timestamp": pa.timestamp("us", "UTC"),
}
SPARK_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "VARCHAR": "string",
}


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def started_together(
    request, test: Callable, job: Callable
) -> Iterator[dict[tuple, Future]]:
    """Submit ``job`` to a thread pool with the parameters of each selected case of ``test``.

    On tiny tables, query planning dominates the runtime, so running the cases concurrently saves minutes.
    """
    cases = [
        item.callspec.params for item in request.session.items if item.function is test
    ]
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        yield {
            tuple(case[name] for name in sorted(case)): pool.submit(job, **case)
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


def physical_plan(df: DataFrame) -> str:
    """Return the initial physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def shuffled_columns(df: DataFrame) -> set[str]:
    """Return the input column names of every exchange in the DataFrame's plan."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return set(
        re.findall(r"(\w+)#", " ".join(re.findall(r"\) \w*Exchange\nInput .*", plan)))
    )


def posts_frame(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a posts DataFrame from ``(row_id, text, label)`` rows."""
    return literal_frame(spark, rows, "row_id bigint, text string, label int")


def weights_frame(spark: SparkSession, *rows: Sequence) -> DataFrame:
    """Create a token weights DataFrame from ``(token, weight_0, weight_1)`` rows."""
    return literal_frame(spark, rows, to_ddl(TOKEN_WEIGHTS))


def make_noisy_posts(n: int) -> list[tuple]:
    """Generate posts where "ouch" correlates with class 1, with two common and many rare words as noise."""
    rng, posts = random.Random(3), []
    for row_id in range(n):
        label = int(rng.random() < 0.25)
        words = [
            *rng.choices(["the", "pill"], k=2),
            *(f"w{rng.randrange(n // 2)}" for _ in range(2)),
        ]
        posts.append(
            (
                row_id,
                " ".join(words + ["ouch"] * (rng.random() < (0.8 if label else 0.1))),
                label,
            )
        )
    return [*posts, (n, "", 0)]


def texts_frame(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of texts with sequential row IDs starting at 0."""
    return literal_frame(spark, enumerate(texts), "row_id bigint, text string")


def raw_post(
    row_id: int, language: str | None, text: str | None, label: int | None
) -> tuple:
    """Build a raw corpus row with placeholder metadata."""
    metadata = (
        f"post-{row_id}",
        f"dump-{row_id % 3}",
        f"site-{row_id % 2}",
        "review",
        "train",
    )
    return (row_id, *metadata, language, text, label)


def write_table(path: Path, name: str, rows: Iterable[Sequence]) -> str:
    """Write ``rows`` to a single Parquet file using the schema of table ``name``."""
    text_col = "question" if name == "generated_posts" else "text"
    schema = pa.schema(
        {
            text_col if col == "text" else col: ARROW_TYPES[dtype]
            for col, dtype in TABLES[name].items()
        }
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )
    return str(path)


def write_data_folder(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write every table to ``folder``, leaving those not in ``tables`` empty."""
    for name in TABLES:
        write_table(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def read_rows(data_dir: str, name: str) -> list[dict]:
    """Read a table from ``data_dir`` with PyArrow, bypassing Spark."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows as tuples in a deterministic order."""
    columns = (column.to_pylist() for column in df.toArrow().columns)
    return sorted(
        (tuple(map(_normalize_value, row)) for row in zip(*columns)), key=_sort_key
    )


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows are equal, ignoring order and comparing floats to nine significant digits."""
    actual_rows, expected_rows = (
        (
            collect_sorted_rows(data)
            if isinstance(data, DataFrame)
            else sorted(map(tuple, data), key=_sort_key)
        )
        for data in (actual, expected)
    )
    for found, wanted in zip(actual_rows, expected_rows):
        assert len(found) == len(wanted) and all(
            map(_values_equal, found, wanted)
        ), f"{found!r:.600} != {wanted!r:.600}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the schema and rows match the result of running ``sql`` in DuckDB over ``data_dir``."""
    with duckdb.connect() as conn:
        for name in TABLES:
            conn.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')"
            )
        expected_dtypes = [
            (name, _spark_type(dtype))
            for name, dtype, *_ in conn.sql(f"DESCRIBE {sql}").fetchall()
        ]
        assert (
            actual_df.dtypes == expected_dtypes
        ), f"{actual_df.dtypes} != {expected_dtypes}"
        assert_same_rows(actual_df, conn.sql(sql).fetchall())


def plain_tokens(text: str) -> list[str]:
    """Tokenize ``text`` in pure Python."""
    return re.findall(r"\w+|\S", text)


def roc_auc(margins: pd.Series, labels: pd.Series) -> float:
    """Compute ROC AUC, the probability that a positive row has a larger margin than a negative one."""
    has_valid_label = labels.isin([0, 1])
    ranks = margins[has_valid_label].rank()
    is_positive = labels[has_valid_label] == 1
    n_positive = is_positive.sum()
    n_negative = (~is_positive).sum()
    return (ranks[is_positive].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * n_negative
    )


def _spark_type(dtype: str) -> str:
    return (
        f"array<{_spark_type(dtype[:-2])}>"
        if dtype.endswith("[]")
        else SPARK_TYPES.get(dtype, dtype.lower())
    )


def _normalize_value(value):
    return (
        value.astimezone(UTC).replace(tzinfo=None)
        if isinstance(value, datetime) and value.tzinfo
        else value
    )


def _sort_key(row: Sequence) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        f"{value:.6e}" for value in row if isinstance(value, float)
    ]


def _values_equal(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, int | float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(found) and math.isnan(wanted)
        )
    return found == wanted
