"""Join corpus-sized tables to operator results while limiting broadcast size and handling skew."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpuslab.operators.lookup import (
    broadcast_limit,
    find_hot_keys,
    measure_size_bytes,
    salted_join,
    sample_for_hot_keys,
)
from corpuslab.sources.scratch import staged

# Tasks that hold full texts have little memory headroom, so this cap applies even if the session's limit is higher.
MAX_BROADCAST_BYTES = 32 << 20


def broadcast_if_small(staged_df: DataFrame) -> DataFrame:
    """Broadcast one side of an unskewed join if its measured size is small; otherwise both sides are shuffled."""
    return F.broadcast(staged_df) if _is_broadcastable(staged_df) else staged_df


def stage_join_side(df: DataFrame, name: str) -> DataFrame:
    """Stage ``df`` so that the size check does not recompute it, then apply ``broadcast_if_small``."""
    return broadcast_if_small(staged(df, name))


def skew_join(
    df: DataFrame,
    staged_df: DataFrame,
    key: str,
    how: str = "inner",
    same_keys: DataFrame | None = None,
    deal_by: Column | None = None,
) -> DataFrame:
    """Join on a ``key`` that may be arbitrarily skewed in ``df``, such as a bucket or a chunk hash.

    Broadcasts ``staged_df`` if it is small, and salts the hot keys otherwise. Pass ``same_keys`` to detect hot keys
    from a table that is cheaper to scan than ``df``. The join key must have the same type in all of these tables.
    """
    if _is_broadcastable(staged_df):
        return df.join(F.broadcast(staged_df), key, how)
    sample = sample_for_hot_keys((df if same_keys is None else same_keys).select(key))
    return salted_join(df, staged_df, [key], find_hot_keys(sample, [key]), how, deal_by)


def skew_join_corpus(
    df: DataFrame, staged_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Apply ``skew_join`` to a corpus that may contain any number of fully identical rows.

    Salts by partition id, the only thing that distinguishes such rows. Unlike a random salt, it is stable on retry.
    """
    return skew_join(df, staged_df, key, how, deal_by=F.spark_partition_id())


def join_to_counts(df: DataFrame, counts: DataFrame, key: str) -> DataFrame:
    """Shuffle-join ``df`` to a staged table of ``count`` per integer ``key`` that has nearly as many rows.

    The counts identify exactly which keys exceed one task's share of the rows, and those keys are salted. The number
    of hot keys is bounded by the number of tasks.
    """
    n_tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows_per_task = max((counts.agg(F.sum("count")).first()[0] or 0) / n_tasks, 1)
    hot_keys = (
        counts.where(F.col("count") > rows_per_task)
        .groupBy(F.ceil(F.log2(F.col("count") / rows_per_task)))
        .agg(F.collect_list(key))
    )
    tiers = (
        F.when(F.expr(f"{key} IN ({', '.join(map(str, keys))})"), 1 << bits)
        for bits, keys in hot_keys.collect()
    )
    n_salts = F.coalesce(*tiers, F.lit(1))
    salted = df.withColumn("_salt", F.pmod(F.hash(*df.columns), n_salts))
    replicated_counts = counts.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted.join(replicated_counts.hint("merge"), [key, "_salt"]).drop("_salt")


def _is_broadcastable(staged_df: DataFrame) -> bool:
    return measure_size_bytes(staged_df) <= min(
        broadcast_limit(staged_df.sparkSession), MAX_BROADCAST_BYTES
    )
