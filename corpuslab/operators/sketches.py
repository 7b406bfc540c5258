"""Approximate statistics for corpora too costly to count exactly. Tasks shuffle fixed-size sketches, not tokens."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpuslab.functions.text import tokenize
from corpuslab.operators.cleaning import drop_null_texts
from corpuslab.operators.frames import stack
from corpuslab.operators.lookup import lookup_join
from corpuslab.operators.ordering import top_k_per_group
from corpuslab.operators.tokens import token_occurrences
from corpuslab.settings import TOP_TOKENS
from corpuslab.sources.scratch import staged

PERCENTILES = (25, 50, 75, 95, 99)
ALL_GROUPS = "all"

# 2**14 registers give a standard error of 0.8%.
_HLL_PRECISION = 14
# A percentile's rank error is at most 1/2000 of the number of texts.
_PERCENTILE_ACCURACY = 2000
# A count's error is at most 0.022% of all token occurrences.
_MAX_TRACKED_TOKENS = 10_000


def estimate_vocabulary_size(posts: DataFrame, key: str) -> DataFrame:
    """Return the exact total and approximate distinct token counts per value of ``key``, plus an "all" rollup row."""
    sketches = token_occurrences(posts, [key]).groupBy(key)
    sketches = sketches.agg(
        F.count("*").alias("n"),
        F.hll_sketch_agg("token", _HLL_PRECISION).alias("sketch"),
    )
    rollup_df = sketches.withColumn(key, F.explode(F.array(key, F.lit(ALL_GROUPS))))
    return rollup_df.groupBy(key).agg(
        F.sum("n").alias("n_tokens"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_tokens"),
    )


def estimate_length_percentiles(
    posts: DataFrame, keys: Sequence[str], percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate the text length ``value`` at each percentile ``pct``, per key and ``unit`` ("characters", "tokens")."""
    quantiles = [percentile / 100 for percentile in percentiles]
    lengths = drop_null_texts(posts).withColumns(
        {"characters": F.length("text"), "tokens": F.size(tokenize("text"))}
    )
    estimates = lengths.groupBy(*keys).agg(
        F.count("*").alias("n_texts"),
        *(
            F.percentile_approx(unit, quantiles, _PERCENTILE_ACCURACY).alias(unit)
            for unit in ("characters", "tokens")
        ),
    )
    by_unit = estimates.unpivot(
        [*keys, "n_texts"], ["characters", "tokens"], "unit", "values"
    )
    by_percentile = F.explode(
        F.map_from_arrays(F.lit(list(percentiles)), "values")
    ).alias("pct", "value")
    return by_unit.select(*keys, "unit", "n_texts", by_percentile).select(
        *keys, "unit", "pct", "n_texts", "value"
    )


def estimate_most_frequent_tokens(
    posts: DataFrame, keys: Sequence[str], k: int = TOP_TOKENS
) -> DataFrame:
    """Return the approximate top ``k`` tokens per key, with ``rank``, ``estimated_n`` and the exact ``total_tokens``.

    A sketch only reports tokens whose counts exceed its error bound. Keys with fewer than ``k`` such tokens fall
    back to exact counts.
    """
    sketch_expr = F.expr(
        f"approx_top_k(token, {k}, {max(k, _MAX_TRACKED_TOKENS)}) AS found"
    )
    sketches = (
        token_occurrences(posts, keys)
        .groupBy(*keys)
        .agg(F.count("*").alias("total_tokens"), sketch_expr)
    )
    sketches = staged(sketches, "token-sketches")
    counts = sketches.where(f"size(found) = {k}").selectExpr(
        *keys, "total_tokens", "inline(found) AS (token, count)"
    )
    fallback_keys = sketches.where(f"size(found) < {k}").drop("found")
    if not fallback_keys.isEmpty():
        occurrences = token_occurrences(
            lookup_join(posts, fallback_keys, keys), fallback_keys.columns
        )
        counts = stack(
            [counts, occurrences.groupBy(*fallback_keys.columns, "token").count()]
        )
    ranked_tokens = top_k_per_group(counts, keys, [F.desc("count"), "token"], k)
    return ranked_tokens.selectExpr(
        *keys, "rank", "token", "count AS estimated_n", "total_tokens"
    )
