"""Fit a logistic regression until it converges."""

import logging

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.sql import DataFrame

from corpuslab.models.sharded import Objective, fit_sharded

log = logging.getLogger(__name__)

# Training stops when the relative decrease in the objective falls below this. The iteration limit is only a safeguard.
TOLERANCE = 1e-4
MAX_PASSES = 1000


def fit_logistic(training_data: DataFrame, reg_param: float) -> LogisticRegressionModel:
    """Fit a model on unscaled ``features`` and ``label``, logging a warning if the iteration limit is reached."""
    estimator = LogisticRegression(
        regParam=reg_param, standardization=False, maxIter=MAX_PASSES, tol=TOLERANCE
    )
    model = estimator.fit(training_data)
    _warn_if_not_converged(model.summary.totalIterations)
    return model


def fit_packed_logistic(
    blocks: DataFrame, values: np.ndarray, reg_param: float
) -> tuple[np.ndarray, float]:
    """Fit like ``fit_logistic`` on packed blocks with these feature ``values``; return coefficients and intercept."""
    objective = Objective(1 + len(values), reg_param)
    # Scaling up a feature is equivalent to reducing the regularization on its weight.
    (weights,), n_iterations = fit_sharded(
        blocks, objective, TOLERANCE, MAX_PASSES, np.append(0, values**-2)
    )
    _warn_if_not_converged(n_iterations)
    return weights[1:] / values, float(weights[0])


def _warn_if_not_converged(n_iterations: int) -> None:
    if n_iterations >= MAX_PASSES:
        log.warning(
            "the logistic regression had not converged after %d passes", MAX_PASSES
        )
