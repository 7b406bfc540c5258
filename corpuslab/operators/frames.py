"""General helpers for building and combining DataFrames."""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def literal_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame from literal rows that Spark can scan without starting Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def stack(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), frames)


def merge_summaries(frames: Iterable[DataFrame], keys: Sequence[str] = ()) -> DataFrame:
    """Merge summaries into a single row per key with all their columns. Each input must have one row per key."""
    union_df = stack(frames)
    agg_exprs = [
        F.expr(f"any_value(`{name}`, true) AS `{name}`")
        for name in union_df.columns
        if name not in keys
    ]
    return union_df.groupBy(*keys).agg(*agg_exprs)


def repartition_small_scan(df: DataFrame, key: str = "row_id") -> DataFrame:
    """Repartition ``df`` by ``key`` to the default parallelism if it has at most half that many partitions."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, key)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


@contextmanager
def cached(table: DataFrame) -> Iterator[DataFrame]:
    """Cache ``table`` for the duration of the ``with`` block. Lost partitions are recomputed from the source."""
    try:
        yield table.persist()
    finally:
        table.unpersist()
