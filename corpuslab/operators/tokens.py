"""Token frequency tables and the rankings derived from them.

Counts are partially aggregated before the shuffle, so even the most frequent token shuffles only one row per task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpuslab.functions.text import has_emoji, is_emoji, is_word, tokenize
from corpuslab.operators.cleaning import filter_valid_labels
from corpuslab.operators.frames import stack
from corpuslab.operators.ordering import (
    id_ranges,
    top_k_per_group,
    with_exclusive_prefix_sums,
)
from corpuslab.settings import TOP_TOKENS
from corpuslab.sources.scratch import staged


def token_occurrences(posts: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Explode posts into one row per ``token``, with its position (``place``) and the post's ``columns``."""
    return posts.select(
        *columns, F.posexplode(tokenize("text")).alias("place", "token")
    )


def count_tokens(posts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return the count ``n``, ``first_row_id`` and first-occurrence sort key ``first_seen`` per key and token."""
    return _aggregate_occurrences(token_occurrences(posts, [*keys, "row_id"]), keys)


def _aggregate_occurrences(occurrences: DataFrame, keys: Sequence[str]) -> DataFrame:
    # Pack (row_id, place) into one number, because min() over a struct would force a sort of all occurrences.
    # Most pairs fit in a 64-bit integer; only the rest fall back to the slower decimal type.
    fits_bigint = "shiftright(row_id, 43) = 0 AND shiftright(place, 20) = 0"
    bigint_min = f"min(if({fits_bigint}, shiftleft(bigint(row_id), 20) + place, NULL))"
    decimal_min = (
        f"min(if({fits_bigint}, NULL, {_occurrence_order_sql('row_id', 'place')}))"
    )
    widened_min = _occurrence_order_sql(
        f"shiftright({bigint_min}, 20)", f"({bigint_min} & {(1 << 20) - 1})"
    )
    return occurrences.groupBy(*keys, "token").agg(
        F.expr("count(*) AS n"),
        F.expr("min(row_id) AS first_row_id"),
        F.expr(f"least({widened_min}, {decimal_min}) AS first_seen"),
    )


def _occurrence_order_sql(row_id: str, position: str) -> str:
    return f"CAST({row_id} AS DECIMAL(19, 0)) * {1 << 31} + {position}"


def frequency_table(posts: DataFrame) -> DataFrame:
    """Return each token with its count, 1-based rank by first occurrence, and word and emoji flags."""
    counts = staged(count_tokens(posts), "token-counts")
    ranges = id_ranges(counts, "first_row_id")
    ranked = with_exclusive_prefix_sums(
        counts, [], F.col("first_seen"), ranges, {"earlier": F.lit(1)}
    )
    return ranked.select(
        "token",
        "n",
        F.expr("earlier + 1 AS first_rank"),
        is_word("token").alias("is_alpha"),
        is_emoji("token").alias("is_emoji"),
    )


def most_frequent_tokens(
    counts: DataFrame, keys: Sequence[str] = (), k: int = TOP_TOKENS
) -> DataFrame:
    """Return the ``k`` most frequent tokens per key with their ``rank``, breaking ties by first occurrence."""
    return top_k_per_group(counts, keys, [F.desc("n"), "first_seen"], k)


def top_and_rare_tokens(
    counts: DataFrame, keys: Sequence[str] = (), k: int = TOP_TOKENS
) -> DataFrame:
    """Return each key's ``k`` most frequent tokens (``kind`` "top") and first ``k`` that occur only once ("rare")."""
    candidates = counts.selectExpr(
        "*", "explode(if(n = 1, array('top', 'rare'), array('top'))) AS kind"
    )
    return most_frequent_tokens(candidates, [*keys, "kind"], k).select(
        *keys, "kind", "rank", "token", "n"
    )


def rank_emoji(posts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Count and rank every ``emoji`` per key. Unicode has few enough emoji that window partitions stay small.

    Emoji are counted as tokens, so ZWJ sequences are counted by component, and flags and keycaps are excluded.
    """
    occurrences = token_occurrences(posts.where(has_emoji("text")), [*keys, "row_id"])
    counts = _aggregate_occurrences(occurrences.where(is_emoji("token")), keys)
    rank = F.row_number().over(
        Window.partitionBy(*keys).orderBy(F.desc("n"), "first_seen")
    )
    return counts.select(*keys, F.col("token").alias("emoji"), "n", rank.alias("rank"))


def vocabulary_size(posts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return the total and distinct token counts per key."""
    counts = token_occurrences(posts, keys).groupBy(*keys, "token").count()
    return counts.groupBy(*keys).agg(
        F.sum("count").alias("n_tokens"), F.count("*").alias("distinct_tokens")
    )


def distinctive_tokens(
    posts: DataFrame, keys: Sequence[str] = (), k: int = TOP_TOKENS
) -> DataFrame:
    """Return the top ``k`` tokens per key by smoothed ratio of occurrences in positive to negative posts."""
    occurrences = token_occurrences(filter_valid_labels(posts), [*keys, "label"])
    counts = occurrences.groupBy(*keys, "token").agg(
        F.expr("count_if(label = 1) AS n_positive"),
        F.expr("count_if(label = 0) AS n_negative"),
    )
    ratios = counts.withColumn("ratio", F.expr("(n_positive + 1) / (n_negative + 1)"))
    top_tokens = top_k_per_group(
        ratios, keys, [F.desc("ratio"), F.desc("n_positive"), "token"], k
    )
    return top_tokens.select(
        *keys, "rank", "token", "n_positive", "n_negative", "ratio"
    )


def unseen_tokens(
    train: DataFrame, dev: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Count total and out-of-vocabulary (absent from ``train``) token occurrences in ``dev`` per key."""
    posts = stack(
        [
            train.selectExpr(*keys, "text", "false AS is_dev"),
            dev.selectExpr(*keys, "text", "true AS is_dev"),
        ]
    )
    counts = token_occurrences(posts, [*keys, "is_dev"]).groupBy(*keys, "token")
    counts = counts.agg(
        F.expr("count_if(is_dev) AS n"), F.expr("bool_and(is_dev) AS unseen")
    )
    return counts.groupBy(*keys).agg(
        F.expr("sum(n) AS dev_tokens"), F.expr("sum(if(unseen, n, 0)) AS unseen_tokens")
    )
