"""Class-weighted logistic regression on token presence, fitted to convergence over a vocabulary of any size.

MLlib holds all coefficients in one process and standardizes features, so with a fixed penalty on rare tokens,
convergence slows as the corpus grows. Here a bounded number of frequent tokens is fitted by L-BFGS on unscaled
features. If the vocabulary exceeds that bound, the rare tokens' coefficients stay in a table and are updated by
joins. Block coordinate descent alternates between the two sets until both gradients vanish, which takes few
iterations because a rare token has little effect on the loss.
"""

from collections import deque
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpuslab.models.encoder import TOKEN_PRESENCE
from corpuslab.models.features import BIAS, coalesce_small_partitions
from corpuslab.models.frequent_tokens import FrequentTokens, count_document_frequencies
from corpuslab.models.passes import Block, Passes, gradient_and_loss, with_margins
from corpuslab.operators.balance import ClassCounts
from corpuslab.operators.frames import cached, stack
from corpuslab.sources.scratch import staged

PENALTY = 0.01
# The fit has converged when no coefficient update would exceed this value.
TOLERANCE = 1e-4
MAX_FREQUENT_TOKENS = 1 << 20

_MAX_PASSES = 500
_MAX_OUTER_ITERATIONS = 200
_LBFGS_HISTORY_SIZE = 20
_SUFFICIENT_DECREASE = 1e-4

type VectorMap = Callable[[np.ndarray], np.ndarray]


class NotConvergedError(RuntimeError):
    """The optimizer did not converge within the iteration limit."""


def fit_exact_logistic(
    examples: DataFrame,
    class_counts: ClassCounts,
    penalty: float = PENALTY,
    tolerance: float = TOLERANCE,
    max_frequent_tokens: int = MAX_FREQUENT_TOKENS,
) -> DataFrame:
    """Fit ``TOKEN_PRESENCE`` weights that minimize the class-weighted mean loss plus ``penalty / 2 * |w|**2``.

    Every token that appears in at least two examples is a feature. The intercept is not penalized.
    """
    if not class_counts.has_several:
        raise ValueError("a logistic model needs examples of both classes")
    doc_freqs = staged(
        count_document_frequencies(examples, TOKEN_PRESENCE), "vocabulary"
    )
    vocabulary = FrequentTokens(doc_freqs, TOKEN_PRESENCE, max_frequent_tokens)
    weight = (class_counts.row_weight() / class_counts.total).alias("weight")
    features_df = vocabulary.with_feature_ids(
        examples.select("row_id", "text", "label", weight)
    )
    frequent_coefs = np.zeros(len(vocabulary))

    def fit_frequent(cached_df: DataFrame, initial_coefs: np.ndarray) -> np.ndarray:
        passes = Passes(
            coalesce_small_partitions(
                cached_df.drop("row_id", "n_rare"), cached_df.count()
            )
        )
        return _fit_frequent_coefficients(
            passes, vocabulary, initial_coefs, penalty, tolerance
        )

    if not vocabulary.rare_up_to:
        with cached(features_df):
            return vocabulary.to_weights(fit_frequent(features_df, frequent_coefs))

    # Excluding the frequent tokens leaves no hot keys to skew the joins.
    rare_df = doc_freqs.where(f"n_rows <= {vocabulary.rare_up_to}").selectExpr(
        "token", "0D AS coefficient"
    )
    occurrences = examples.select(
        "row_id", F.explode(TOKEN_PRESENCE.tokens()).alias("token")
    )
    rare_occurrences = staged(
        vocabulary.outside(occurrences).join(rare_df, "token", "semi"),
        "rare-occurrences",
    )
    features_df = staged(features_df, "features")
    for _ in range(_MAX_OUTER_ITERATIONS):
        offsets = rare_occurrences.join(rare_df, "token").groupBy("row_id")
        offsets = offsets.agg(
            F.sum("coefficient").alias("offset"), F.count("*").alias("n_rare")
        )
        with cached(
            features_df.join(offsets, "row_id", "left").fillna(0, ["offset", "n_rare"])
        ) as train_df:
            frequent_coefs = fit_frequent(train_df, frequent_coefs)
            margins = with_margins(train_df.where("n_rare > 0"), frequent_coefs)
            rare_df = staged(
                _update_rare_coefficients(
                    rare_df, rare_occurrences.join(margins, "row_id"), penalty
                ),
                "rare-weights",
            )
        if rare_df.agg(F.max(F.abs("gradient"))).first()[0] / penalty <= tolerance:
            rare_weights = rare_df.selectExpr(
                "token", "0D AS weight_0", "coefficient AS weight_1"
            )
            return stack([vocabulary.to_weights(frequent_coefs), rare_weights])
    raise NotConvergedError(
        f"the rare tokens' coefficients still moved after {_MAX_OUTER_ITERATIONS} turns"
    )


def _update_rare_coefficients(
    rare_df: DataFrame, occurrences: DataFrame, penalty: float
) -> DataFrame:
    """Update each rare coefficient by minimizing a quadratic upper bound on the loss, so no step can overshoot."""
    sums = occurrences.groupBy("token").agg(
        F.expr("sum(weight * (1 / (1 + exp(-margin)) - label)) AS slope"),
        F.expr("sum(weight * n_rare) / 4 AS bound"),
    )
    gradient = f"(slope + {penalty}D * coefficient)"
    updated = f"coefficient - {gradient} / (bound + {penalty}D)"
    return rare_df.join(sums, "token").selectExpr(
        "token", f"{gradient} AS gradient", f"{updated} AS coefficient"
    )


def _fit_frequent_coefficients(
    passes: Passes,
    vocabulary: FrequentTokens,
    initial_coefs: np.ndarray,
    penalty: float,
    tolerance: float,
) -> np.ndarray:
    is_token = np.arange(len(vocabulary)) != BIAS
    penalties = penalty * is_token

    def objective(coefficients: np.ndarray) -> tuple[float, np.ndarray]:
        sums = passes.total(gradient_and_loss, coefficients)
        return (
            sums[-2] + penalties @ coefficients**2 / 2,
            sums[:-2] + penalties * coefficients,
        )

    hessian_diag = passes.total(_hessian_diagonal, initial_coefs)
    means = is_token * hessian_diag / hessian_diag[BIAS]

    def precondition(gradient: np.ndarray) -> np.ndarray:
        """Return the Newton step for independent tokens, correcting for collinearity with the intercept."""
        step = (gradient - means * gradient[BIAS]) / (
            hessian_diag * (1 - means) + penalties
        )
        step[BIAS] -= means @ step
        return step

    return _minimize(objective, initial_coefs, precondition, tolerance)


def _hessian_diagonal(block: Block) -> np.ndarray:
    probabilities = block.probabilities()
    return block.sum_by_feature(
        block.column("weight") * probabilities * (1 - probabilities)
    )


def _minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x: np.ndarray,
    precondition: VectorMap,
    tolerance: float,
) -> np.ndarray:
    """Run L-BFGS with backtracking line search. ``precondition`` applies the initial inverse Hessian estimate."""
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    value, gradient = objective(x)
    step = _quasi_newton_step(gradient, precondition, history)
    for _ in range(_MAX_PASSES):
        if max(np.abs(precondition(gradient)).max(), np.abs(step).max()) <= tolerance:
            return x
        new_value, new_gradient = objective(x + step)
        if new_value > value + _SUFFICIENT_DECREASE * (gradient @ step):
            step = step / 2
            continue
        history.append((step, new_gradient - gradient))
        x = x + step
        value = new_value
        gradient = new_gradient
        step = _quasi_newton_step(gradient, precondition, history)
    raise NotConvergedError(f"the coefficients still moved after {_MAX_PASSES} passes")


def _quasi_newton_step(
    gradient: np.ndarray, precondition: VectorMap, history: deque
) -> np.ndarray:
    direction, alphas = -gradient, []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction = direction - alphas[-1] * grad_delta
    direction = precondition(direction)
    if history:
        step, grad_delta = history[-1]
        direction *= step @ grad_delta / (grad_delta @ precondition(grad_delta))
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_delta @ direction / (step @ grad_delta)) * step
    return direction
