"""Apply token models to posts.

A token model is a table ``(token, weight_0, weight_1, ...)`` holding what one occurrence of a token adds to each
class's logit. The ``[CLS]`` token, which no text can contain, holds the intercept. Unknown tokens and non-finite
weights contribute zero.

Since a model is a table, scoring is a join and a sum regardless of model size. If the model is small enough to
broadcast, a post's token weights are summed map-side and only one narrow row per post is shuffled.
"""

from collections.abc import Sequence
from itertools import batched, count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpuslab.functions.logits import argmax_class, finite_or_zero, predicted_class
from corpuslab.models.encoder import TOKEN_COUNTS, TextEncoder
from corpuslab.operators.frames import stack
from corpuslab.operators.lookup import lookup_join, sample_for_hot_keys
from corpuslab.settings import CLASSES
from corpuslab.sources.scratch import staged

BIAS_TOKEN = "[CLS]"

# Spark skips whole-stage codegen for aggregates much wider than this many pairs of logits.
MODELS_PER_PASS = 32


def score_posts(
    posts: DataFrame,
    weights: DataFrame,
    encoder: TextEncoder = TOKEN_COUNTS,
    columns: Sequence[str] = ("label",),
    match: Sequence[str] = (),
) -> DataFrame:
    """Return ``row_id``, ``columns``, class logits, ``margin`` (if binary) and ``prediction`` for each post with text.

    ``match`` lists extra join keys, such as ``["language"]``. ``weights`` then holds one model per value of those
    keys, and each post is scored by its matching model.
    """
    logits = (f"weight_{label} AS logit_{label}" for label in infer_classes(weights))
    lookup_df = with_finite_weights(weights).selectExpr(*match, "token", *logits)
    return with_decision(
        _sum_token_weights(posts, lookup_df, encoder, [*match, *columns], match)
    )


def score_with_each_model(
    posts: DataFrame,
    weights: DataFrame,
    model_col: str,
    names: Sequence[str] | None = None,
    encoder: TextEncoder = TOKEN_COUNTS,
    columns: Sequence[str] = ("label",),
) -> DataFrame:
    """Like ``score_posts``, but for every model identified by ``model_col``, or only those in ``names`` if given.

    The weights are pivoted to wide format, so each token is extracted and looked up once per batch of models.
    """
    if names is None:
        names = sorted(
            name for (name,) in weights.select(model_col).distinct().collect()
        )
    if not names:
        return score_posts(posts.limit(0), weights.limit(0), encoder, columns).select(
            F.lit("").alias(model_col), "*"
        )
    scored_dfs, classes = [], infer_classes(weights)
    for batch_names in batched(
        names, max(MODELS_PER_PASS * len(CLASSES) // len(classes), 1)
    ):
        logits = _compute_logits_wide(
            posts, weights, model_col, batch_names, encoder, columns
        )
        model_structs = [
            F.struct(
                F.lit(name).alias(model_col),
                *(F.col(f"logit_{c}_{i}").alias(f"logit_{c}") for c in classes),
            )
            for i, name in enumerate(batch_names)
        ]
        scored_dfs.append(
            logits.select("row_id", *columns, F.inline(F.array(*model_structs)))
        )
    return with_decision(
        stack(scored_dfs).select(
            model_col, "row_id", *columns, *(f"logit_{c}" for c in classes)
        )
    )


def score_margins_wide(
    posts: DataFrame,
    weights: DataFrame,
    model_col: str,
    names: Sequence[str],
    encoder: TextEncoder,
    columns: Sequence[str],
) -> DataFrame:
    """Like ``score_with_each_model`` for a few models, but return one row per post with a ``margin_NAME`` per model."""
    margins = [
        f"logit_1_{i} - logit_0_{i} AS `margin_{name}`" for i, name in enumerate(names)
    ]
    return _compute_logits_wide(
        posts, weights, model_col, names, encoder, columns
    ).selectExpr("row_id", *columns, *margins)


def with_finite_weights(weights: DataFrame) -> DataFrame:
    """Replace null, NaN and infinite weights with 0."""
    return weights.withColumns(
        {
            f"weight_{label}": finite_or_zero(f"weight_{label}")
            for label in infer_classes(weights)
        }
    )


def infer_classes(df: DataFrame, prefix: str = "weight") -> range:
    """Infer the class labels from column names such as ``weight_0``."""
    column_names = set(df.columns)
    return range(
        next(label for label in count() if f"{prefix}_{label}" not in column_names)
    )


def with_logits(scored_df: DataFrame) -> DataFrame:
    """Add a ``logits`` array column holding the logits of all classes."""
    return scored_df.withColumn(
        "logits",
        F.array(*(f"logit_{label}" for label in infer_classes(scored_df, "logit"))),
    )


def with_decision(logits: DataFrame) -> DataFrame:
    """Add ``prediction`` from the per-class logit columns, preceded by ``margin`` for binary classification."""
    if len(infer_classes(logits, "logit")) > len(CLASSES):
        return (
            with_logits(logits).withColumn("prediction", argmax_class()).drop("logits")
        )
    return logits.selectExpr("*", "logit_1 - logit_0 AS margin").withColumn(
        "prediction", predicted_class()
    )


def _compute_logits_wide(
    posts: DataFrame,
    weights: DataFrame,
    model_col: str,
    names: Sequence[str],
    encoder: TextEncoder,
    columns: Sequence[str],
) -> DataFrame:
    selected_df = with_finite_weights(weights.where(F.col(model_col).isin(*names)))
    indexed_df = selected_df.withColumn(
        "place", F.array_position(F.lit(list(names)), F.col(model_col)) - 1
    )
    agg_exprs = [
        F.expr(f"sum(if(place = {i}, weight_{label}, 0D)) AS logit_{label}_{i}")
        for i in range(len(names))
        for label in infer_classes(weights)
    ]
    return _sum_token_weights(
        posts,
        staged(indexed_df.groupBy("token").agg(*agg_exprs), "weights"),
        encoder,
        columns,
    )


def _sum_token_weights(
    posts: DataFrame,
    lookup_df: DataFrame,
    encoder: TextEncoder,
    columns: Sequence[str],
    match: Sequence[str] = (),
) -> DataFrame:
    join_keys = [*match, "token"]
    tokens = F.explode(F.array_prepend(encoder.tokens(), BIAS_TOKEN)).alias("token")
    sums = [
        F.expr(f"coalesce(sum({name}), 0D) AS {name}")
        for name in lookup_df.columns
        if name not in join_keys
    ]
    sample_df = sample_for_hot_keys(posts).select(*match, tokens)
    joined_df = lookup_join(
        posts.select("row_id", *columns, tokens),
        lookup_df,
        join_keys,
        "left",
        sample_df,
    )
    return joined_df.groupBy("row_id", *columns).agg(*sums)
