"""Operators for ingested model scores, which may be duplicated, superseded, invalid or have no matching post."""

from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpuslab.functions.logits import (
    are_valid_logits,
    argmax_class,
    logit_margin,
    predicted_class,
)
from corpuslab.operators.cleaning import filter_valid_labels
from corpuslab.settings import CLASSES, N_CLASSES

# Pack the timestamp and id into one number. A struct would order the same way, but forces a sort-based aggregation.
_RECENCY = f"CAST(unix_micros(scored_at) AS decimal(19, 0)) * {1 << 64} + score_id"
_AGREEMENT_CELLS = {
    "both_0": (0, 0),
    "only_a": (1, 0),
    "only_b": (0, 1),
    "both_1": (1, 1),
}
_MAX_MATRIX_CELLS = 1 << 20


def with_margin(scores: DataFrame) -> DataFrame:
    """Replace ``logits`` with ``margin``, which is all the metrics need. The margin is null for invalid logits."""
    return scores.withColumn("margin", logit_margin()).drop("logits")


def with_prediction(scores: DataFrame) -> DataFrame:
    """Drop rows with a null ``margin`` and add ``prediction``."""
    return scores.where("margin IS NOT NULL").withColumn(
        "prediction", predicted_class()
    )


def valid_predictions(scores: DataFrame, n_classes: int = N_CLASSES) -> DataFrame:
    """Keep rows with valid ``logits`` and add ``prediction``, plus ``margin`` for binary classification."""
    predictions = scores.where(are_valid_logits(n_classes)).withColumn(
        "prediction", argmax_class()
    )
    return (
        predictions.withColumn("margin", logit_margin())
        if n_classes == len(CLASSES)
        else predictions
    )


def keep_latest(scores: DataFrame, values: Sequence[str] = ("margin",)) -> DataFrame:
    """Return the latest row's ``values``, even if null, per model and post, ordered by ``scored_at``, ``score_id``.

    Uses an aggregate instead of a window so that partial aggregation reduces heavily rescored posts before the shuffle.
    """
    per_post = scores.withColumn("recency", F.expr(_RECENCY)).groupBy(
        "model_name", "row_id"
    )
    latest_exprs = (
        F.max_by(name, "recency").alias(name) for name in ("score_id", *values)
    )
    return per_post.agg(F.max("scored_at").alias("scored_at"), *latest_exprs)


def get_latest_predictions(scores: DataFrame, n_classes: int = N_CLASSES) -> DataFrame:
    """Apply ``valid_predictions`` to the latest score per model and post. An invalid latest score yields no row."""
    # Use one column per class, because aggregating arrays forces a sort-based aggregation.
    logit_cols = {
        f"logit_{c}": F.expr(f"if(size(logits) = {n_classes}, get(logits, {c}), NULL)")
        for c in range(n_classes)
    }
    latest_df = keep_latest(scores.withColumns(logit_cols), list(logit_cols))
    return valid_predictions(
        latest_df.withColumn("logits", F.array(*logit_cols)).drop(*logit_cols),
        n_classes,
    )


def with_labels(
    predictions: DataFrame,
    posts: DataFrame,
    columns: Sequence[str] = (),
    n_classes: int = N_CLASSES,
) -> DataFrame:
    """Inner join predictions to posts with a valid label, adding the post's ``label`` and ``columns``."""
    return predictions.join(
        filter_valid_labels(posts, n_classes).select("row_id", "label", *columns),
        "row_id",
    )


def align_with_labels(
    scores: DataFrame,
    posts: DataFrame,
    columns: Sequence[str] = (),
    n_classes: int = N_CLASSES,
) -> DataFrame:
    """Join the output of ``get_latest_predictions`` to the labels for model evaluation."""
    return with_labels(
        get_latest_predictions(scores, n_classes), posts, columns, n_classes
    )


def audit(scores: DataFrame, posts: DataFrame) -> DataFrame:
    """Count each model's ingested rows by outcome, along with the posts it never scored."""
    per_post = (
        with_margin(scores)
        .withColumn("recency", F.expr(_RECENCY))
        .groupBy("model_name", "row_id")
    )
    per_post = per_post.agg(
        F.expr("count(*) AS n_rows"),
        F.expr("count(DISTINCT score_id) AS n_scores"),
        F.expr("max_by(margin, recency) AS margin"),
    )
    outcome_expr = f"""CASE
        WHEN is_post IS NULL THEN 'unknown_post'
        WHEN margin IS NULL THEN 'bad_logits'
        WHEN label IN {CLASSES} THEN 'usable'
        ELSE 'bad_label' END"""
    joined_df = per_post.join(
        posts.selectExpr("row_id", "label", "true AS is_post"), "row_id", "left"
    )
    outcomes = ("unknown_post", "bad_logits", "bad_label", "usable")
    totals = (
        joined_df.withColumn("outcome", F.expr(outcome_expr))
        .groupBy("model_name")
        .agg(
            F.expr("sum(n_rows) AS n_rows"),
            F.expr("sum(n_rows - n_scores) AS n_copies"),
            F.expr("sum(n_scores - 1) AS n_superseded"),
            *(F.expr(f"count_if(outcome = '{name}') AS n_{name}") for name in outcomes),
        )
    )
    n_posts = posts.select(F.count("*")).scalar()
    return totals.withColumn(
        "n_unscored", n_posts - F.expr("n_bad_logits + n_bad_label + n_usable")
    )


def majority_vote(predictions: DataFrame, posts: DataFrame) -> DataFrame:
    """Return each post's vote counts and majority ``prediction``, which is 0 on a tie and null without votes."""
    votes = predictions.groupBy("row_id")
    votes = votes.agg(
        F.expr("count(*) AS n_votes"), F.expr("sum(prediction) AS positive_votes")
    )
    return (
        posts.select("row_id", "label")
        .join(votes, "row_id", "left")
        .withColumn("prediction", F.expr("int(2 * positive_votes > n_votes)"))
        .fillna(0, ["n_votes", "positive_votes"])
    )


def agreement(predictions: DataFrame) -> DataFrame:
    """Compute the contingency table and agreement rate for each pair of models with posts in common.

    To avoid generating model pairs per post, each task multiplies its one-hot vote matrices to get partial
    contingency tables for all pairs at once. Only those tables are then summed.
    """
    votes_per_post = predictions.groupBy("row_id").agg(
        F.expr("collect_list(struct(model_name, prediction)) AS votes")
    )
    schema = "model_a string, model_b string, " + ", ".join(
        f"{cell} bigint" for cell in _AGREEMENT_CELLS
    )
    per_pair = (
        votes_per_post.select("votes")
        .mapInArrow(_cross_tables, schema)
        .groupBy("model_a", "model_b")
    )
    totals = per_pair.agg(*(F.sum(cell).alias(cell) for cell in _AGREEMENT_CELLS))
    total_expr = " + ".join(_AGREEMENT_CELLS)
    rate_expr = f"(both_0 + both_1) / ({total_expr})"
    return totals.selectExpr(
        "model_a",
        "model_b",
        f"{total_expr} AS n",
        *_AGREEMENT_CELLS,
        f"{rate_expr} AS agreement",
    )


def _split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    n_models = len(batch["votes"].flatten().field("model_name").unique())
    chunk_size = max(_MAX_MATRIX_CELLS // n_models, 1)
    return (
        batch.take(np.arange(start, min(start + chunk_size, len(batch))))
        for start in range(0, len(batch), chunk_size)
    )


def _cross_tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chain.from_iterable(map(_split_batch, batches)):
        votes = batch["votes"].flatten()
        models = votes.field("model_name").dictionary_encode()
        model_names = models.dictionary.to_numpy(zero_copy_only=False)
        one_hot = np.zeros((2, batch.num_rows, len(model_names)))
        one_hot[
            votes.field("prediction"),
            batch["votes"].value_parent_indices(),
            models.indices,
        ] = 1
        cells = {
            cell: one_hot[a].T @ one_hot[b] for cell, (a, b) in _AGREEMENT_CELLS.items()
        }
        idx_a, idx_b = np.nonzero(
            (sum(cells.values()) > 0) & (model_names[:, None] < model_names[None, :])
        )
        pairs = {
            "model_a": models.dictionary.take(idx_a),
            "model_b": models.dictionary.take(idx_b),
        }
        yield pa.record_batch(
            pairs
            | {
                cell: counts[idx_a, idx_b].astype(np.int64)
                for cell, counts in cells.items()
            }
        )
