"""Seeded 95% bootstrap confidence intervals. Results are deterministic regardless of input partitioning."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpuslab.operators.lookup import lookup_join
from corpuslab.settings import BOOTSTRAP_RESAMPLES, SEED

INTERVAL = (0.025, 0.975)
ROWS_PER_SHARD = 4096

_DRAWS_PER_BATCH = 1 << 18


def _create_rng(seed: int, *spawn_key: int) -> np.random.Generator:
    return np.random.default_rng(
        np.random.SeedSequence(int(seed) % (1 << 64), spawn_key=spawn_key)
    )


def with_f1_interval(
    counts: DataFrame, n_resamples: int = BOOTSTRAP_RESAMPLES, seed: int = SEED
) -> DataFrame:
    """Add ``ci_low`` and ``ci_high`` for the positive-class F1 of each row of confusion counts.

    F1 depends only on the four counts, and resampling the predictions is equivalent to a multinomial draw over
    them, so the cost is independent of the number of predictions.
    """

    @F.pandas_udf("array<double>")
    def f1_interval_udf(cells: pd.Series, seeds: pd.Series) -> pd.Series:
        def compute_interval(observed: np.ndarray, row_seed: int) -> np.ndarray:
            n = observed.sum()
            _, fp, fn, tp = (
                _create_rng(row_seed)
                .multinomial(n, observed / max(n, 1), n_resamples)
                .T
            )
            return np.quantile(2 * tp / np.maximum(2 * tp + fp + fn, 1), INTERVAL)

        return pd.Series(list(map(compute_interval, cells, seeds)), dtype=object)

    cells = F.array("tn", "fp", "fn", "tp")
    interval_df = counts.withColumn(
        "_interval", f1_interval_udf(cells, F.xxhash64(F.lit(seed), cells))
    )
    return interval_df.selectExpr(
        "*", "_interval[0] AS ci_low", "_interval[1] AS ci_high"
    ).drop("_interval")


def mean_with_interval(
    df: DataFrame,
    key: str,
    value_col: str,
    id_col: str,
    n_resamples: int = BOOTSTRAP_RESAMPLES,
    seed: int = SEED,
    rows_per_shard: int = ROWS_PER_SHARD,
) -> DataFrame:
    """Compute the count ``n``, the ``mean`` of ``value_col`` and its confidence interval per non-null ``key``.

    ``id_col`` uniquely identifies a row. The interval is null for single-row groups.

    Groups with more than ``rows_per_shard`` rows are hashed into shards of about that size. Every resample still
    draws from the whole group: a shared seed determines how many of its draws are allocated to each shard.
    """

    @F.pandas_udf("array<double>")
    def partial_sums_udf(
        shards: pd.Series, seeds: pd.Series, offsets: pd.Series, group_sizes: pd.Series
    ) -> pd.Series:
        shard_args = zip(shards, seeds, offsets, group_sizes)
        return pd.Series(
            [_resampled_sums(*args, n_resamples) for args in shard_args], dtype=object
        )

    @F.pandas_udf("array<double>")
    def sum_interval_udf(shards: pd.Series, seeds: pd.Series) -> pd.Series:
        sums = [
            _resampled_sums(shard, row_seed, 0, len(shard), n_resamples)
            for shard, row_seed in zip(shards, seeds)
        ]
        return pd.Series(list(np.quantile(sums, INTERVAL, axis=1).T), dtype=object)

    values = df.select(
        key,
        F.col(value_col).alias("value"),
        F.xxhash64(F.lit(seed), id_col).alias("draw"),
    )
    summary = values.groupBy(key).agg(
        F.expr("count(*) AS n"),
        F.expr("avg(value) AS mean"),
        F.expr("min(value) AS lo"),
        F.expr("max(value) AS hi"),
    )
    large_groups = summary.where(f"n > {rows_per_shard}").selectExpr(
        key, f"ceil(n / {rows_per_shard}) AS shards"
    )
    assigned_df = lookup_join(values, large_groups, [key], "left").withColumn(
        "shard", F.pmod("draw", "shards")
    )

    def collect_shard_values(values_df: DataFrame) -> DataFrame:
        return values_df.groupBy(key, "shard").agg(
            F.expr("sort_array(collect_list(value)) AS members")
        )

    def repartition_shards(shards: DataFrame) -> DataFrame:
        # Resampling is expensive relative to a shard's size, so prevent Spark from coalescing partitions by size.
        n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return shards.repartition(n_partitions, F.xxhash64(key, "shard"))

    key_seed = F.xxhash64(F.lit(seed), key)
    key_window = Window.partitionBy(key)
    unsharded = repartition_shards(
        collect_shard_values(assigned_df.where("shards IS NULL"))
    )
    unsharded = unsharded.select(
        key, sum_interval_udf("members", key_seed).alias("bounds")
    )
    sharded = assigned_df.where("shards IS NOT NULL")
    offset = F.sum("count").over(key_window.orderBy("shard")) - F.col("count")
    shard_offsets = (
        sharded.groupBy(key, "shard")
        .count()
        .withColumns({"before": offset, "n": F.sum("count").over(key_window)})
    )
    partial_sums = repartition_shards(
        collect_shard_values(sharded).join(shard_offsets, [key, "shard"])
    )
    partial_sums = partial_sums.select(
        key, F.posexplode(partial_sums_udf("members", key_seed, "before", "n"))
    )
    totals = partial_sums.groupBy(key, "pos").agg(F.sum("col").alias("total"))
    bounds = unsharded.unionByName(
        totals.groupBy(key).agg(F.percentile("total", list(INTERVAL)).alias("bounds"))
    )
    ci_exprs = [
        f"if(n > 1, least(greatest(bounds[{index}] / n, lo), hi), NULL) AS {name}"
        for index, name in enumerate(("ci_low", "ci_high"))
    ]
    return summary.join(bounds, key).selectExpr(key, "n", "mean", *ci_exprs)


def _resampled_sums(
    values: np.ndarray, seed: int, offset: int, n: int, n_resamples: int
) -> np.ndarray:
    """Return a shard's partial sum for each resample of ``n`` rows. The shard's ``values`` start at row ``offset``."""
    counts = _count_draws_below(
        offset + len(values), n, seed, n_resamples
    ) - _count_draws_below(offset, n, seed, n_resamples)
    rng = _create_rng(seed, offset)
    batch_size = max(_DRAWS_PER_BATCH // len(values), 1)
    sums = []
    for start in range(0, n_resamples, batch_size):
        ends = np.cumsum(counts[start : start + batch_size])
        prefix_sums = np.concatenate(
            [[0], np.cumsum(values[rng.integers(len(values), size=ends[-1])])]
        )
        sums.append(np.diff(prefix_sums[ends], prepend=0))
    return np.concatenate(sums)


def _count_draws_below(offset: int, n: int, seed: int, n_resamples: int) -> np.ndarray:
    """Count how many of each resample's ``n`` draws fall within the first ``offset`` rows.

    A range's draws are split between its halves by a binomial draw seeded with that range. Each shard bisects down
    to its own boundaries, so all shards get consistent slices of the same multinomial draw.
    """
    low = 0
    high = n
    n_below = np.zeros(n_resamples, np.int64)
    n_in_range = np.full(n_resamples, n)
    while low < offset < high:
        mid = (low + high) // 2
        n_lower_half = _create_rng(seed, low, high).binomial(
            n_in_range, (mid - low) / (high - low)
        )
        if offset < mid:
            high, n_in_range = mid, n_lower_half
        else:
            low = mid
            n_below = n_below + n_lower_half
            n_in_range = n_in_range - n_lower_half
    return n_below + n_in_range if offset == high else n_below
