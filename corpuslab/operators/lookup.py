"""Skew-aware joins to a lookup table, for data where hot keys, such as common tokens, account for many of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslab.operators.frames import cached
from corpuslab.settings import SEED
from corpuslab.sources.scratch import staged

BROADCAST_SETTING = "spark.corpuslab.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 128 << 20

_BYTES_PER_VALUE = 16
_HOT_KEY_SAMPLE = 0.01
_MAX_HOT_KEYS = 1 << 20
_SLICES_PER_PARTITION = 4


def broadcast_limit(spark: SparkSession) -> int:
    """Return the session's size limit, in bytes, for a single broadcast by this library."""
    return int(spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def measure_size_bytes(df: DataFrame) -> int:
    """Estimate the in-memory size of a DataFrame of numbers, strings, numeric arrays and numeric structs."""
    n_values = sum(
        1 + len(getattr(field.dataType, "fields", ())) for field in df.schema
    )
    size_exprs = [f"{_BYTES_PER_VALUE * n_values}L"]
    for name, dtype in df.dtypes:
        if dtype == "string":
            size_exprs.append(f"coalesce(octet_length(`{name}`), 0)")
        elif dtype.startswith("array"):
            size_exprs.append(
                f"coalesce(array_size(`{name}`), 0) * {_BYTES_PER_VALUE}L"
            )
    return df.agg(F.expr(f"sum({' + '.join(size_exprs)})")).first()[0] or 0


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the measured size of ``df`` is within the ``BROADCAST_SETTING`` limit."""
    return measure_size_bytes(df) <= broadcast_limit(df.sparkSession)


def sample_for_hot_keys(df: DataFrame) -> DataFrame:
    """Return a seeded sample of ``df`` for hot key detection."""
    return df.sample(fraction=_HOT_KEY_SAMPLE, seed=SEED)


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    sample: DataFrame | None = None,
) -> DataFrame:
    """Inner or left join ``df`` to ``lookup_df``, using the first strategy that the measured sizes allow.

    1. Broadcast the whole lookup table.
    2. Broadcast the lookup rows for hot keys, and shuffle only the rows with other keys.
    3. Shuffle all rows, salting each hot key in proportion to its frequency.

    Hot keys are detected from ``sample``. Pass one if it is cheaper than computing all of ``df``.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"a lookup is an inner or a left join, not {how!r}")
    keys = list(keys)
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), keys, how)

    hot_keys = find_hot_keys(
        sample_for_hot_keys(df) if sample is None else sample, keys
    )
    hot_lookup_df = _join_hot_keys(lookup_df, keys, hot_keys, "semi")
    if not fits_broadcast(hot_lookup_df):
        return salted_join(df, lookup_df, keys, hot_keys, how)
    hot_joined_df = _join_hot_keys(df, keys, hot_keys, "semi").join(
        F.broadcast(hot_lookup_df), keys, how
    )
    return hot_joined_df.unionByName(
        _join_hot_keys(df, keys, hot_keys, "anti").join(lookup_df, keys, how)
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    hot_keys: DataFrame,
    how: str = "inner",
    salt_by: Column | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti shuffle join, salting the keys returned by ``find_hot_keys``.

    A key's rows in ``lookup_df`` are replicated to each of its salt buckets, so the result matches a plain join. The
    salt defaults to a hash of all columns. To spread identical rows, pass another integer expression as ``salt_by``.
    """
    salt_by = F.hash(*df.columns) if salt_by is None else salt_by
    keys_to_salt = hot_keys.where("_slices > 1")
    n_buckets = F.coalesce("_slices", F.lit(1))
    salted_df = _join_hot_keys(df, keys, keys_to_salt, "left").withColumn(
        "_salt", F.pmod(salt_by, n_buckets)
    )
    replicated_df = _join_hot_keys(lookup_df, keys, keys_to_salt, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_buckets - 1))
    )
    # Force a sort-merge join: if Spark broadcast the salted side, one task would process all buckets of a key.
    return (
        salted_df.drop("_slices")
        .join(replicated_df.drop("_slices").hint("merge"), [*keys, "_salt"], how)
        .drop("_salt")
    )


def find_hot_keys(sample: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the hash and salt bucket count of each key that has at least ``1 / _MAX_HOT_KEYS`` of the rows.

    Key frequencies are estimated from a sample. They only affect how work is distributed, never the join result.
    """
    n_buckets = _SLICES_PER_PARTITION * int(
        sample.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    with cached(sample.groupBy(F.xxhash64(*keys).alias("_key")).count()) as counts:
        total = counts.agg(F.sum("count")).first()[0] or 1
        hot_keys = counts.where(F.col("count") >= total / _MAX_HOT_KEYS)
        return staged(
            hot_keys.selectExpr(
                "_key", f"int(ceil(count / {total} * {n_buckets})) AS _slices"
            ),
            "hot-keys",
        )


def _join_hot_keys(
    df: DataFrame, keys: Sequence[str], hot_keys: DataFrame, how: str
) -> DataFrame:
    return (
        df.withColumn("_key", F.xxhash64(*keys))
        .join(F.broadcast(hot_keys), "_key", how)
        .drop("_key")
    )
