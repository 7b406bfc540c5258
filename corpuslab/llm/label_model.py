"""Estimate the accuracy of labeling rules without ground-truth labels (Dawid and Skene, 1979)."""

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

GOOD, ABSTAIN, BAD = 1, 0, -1

# The priors, and their weight as a pseudo-count of documents. A bad document usually has only some of the defects
# that the rules check for, so the prior accuracy is lower on bad documents.
PRIOR_GOOD_SHARE = 0.8
PRIOR_ACCURACY = {GOOD: 0.98, BAD: 0.4}
PRIOR_WEIGHT = 10.0

_TOLERANCE = 1e-8
_MAX_STEPS = 1000


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good documents, and each rule's accuracy when it votes on good and on bad documents.

    Assumes that rule errors are independent and that abstentions carry no information.
    """

    good_share: float
    accuracy_on_good: tuple[float, ...]
    accuracy_on_bad: tuple[float, ...]

    def evidence(self) -> list[dict[int, float]]:
        """Return, per rule, the log-likelihood ratio that each vote adds to the log-odds that a document is good."""
        return [
            {
                BAD: math.log((1 - on_good) / on_bad),
                ABSTAIN: 0.0,
                GOOD: math.log(on_good / (1 - on_bad)),
            }
            for on_good, on_bad in zip(
                self.accuracy_on_good, self.accuracy_on_bad, strict=True
            )
        ]

    def prior_log_odds(self) -> float:
        """Return the log-odds that a document is good when all rules abstain."""
        return math.log(self.good_share / (1 - self.good_share))

    def posterior(self, votes: Column) -> Column:
        """Return the probability that a document is good given its array of votes."""
        terms = (
            F.lit([weights[BAD], weights[ABSTAIN], weights[GOOD]])[votes[rule] - BAD]
            for rule, weights in enumerate(self.evidence())
        )
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.prior_log_odds()))))


def fit_label_model(
    pattern_counts: Mapping[tuple[int, ...], int], n_rules: int
) -> LabelModel:
    """Fit the model by expectation-maximisation on the document count of each vote pattern."""
    patterns = sorted(pattern_counts.items())
    model = LabelModel(
        PRIOR_GOOD_SHARE,
        (PRIOR_ACCURACY[GOOD],) * n_rules,
        (PRIOR_ACCURACY[BAD],) * n_rules,
    )
    for _ in range(_MAX_STEPS):
        previous = model
        model = _run_em_step(model, patterns)
        if (
            math.dist(_flatten_parameters(previous), _flatten_parameters(model))
            < _TOLERANCE
        ):
            return model
    log.warning("the label model had not converged after %d steps", _MAX_STEPS)
    return model


def _flatten_parameters(model: LabelModel) -> tuple[float, ...]:
    return model.good_share, *model.accuracy_on_good, *model.accuracy_on_bad


def _run_em_step(
    model: LabelModel, patterns: Sequence[tuple[tuple[int, ...], int]]
) -> LabelModel:
    """Compute each pattern's expected class counts (E-step), then re-estimate the parameters from them (M-step)."""
    evidence = model.evidence()
    expected: dict[int, list[float]] = {GOOD: [], BAD: []}
    for votes, count in patterns:
        log_odds = model.prior_log_odds() + sum(
            weights[vote] for weights, vote in zip(evidence, votes, strict=True)
        )
        n_good = count * (1 + math.tanh(log_odds / 2)) / 2
        expected[GOOD].append(n_good)
        expected[BAD].append(count - n_good)

    def estimate_accuracy(rule: int, label: int) -> float:
        vote_counts = [
            (votes[rule], n)
            for (votes, _), n in zip(patterns, expected[label])
            if votes[rule] != ABSTAIN
        ]
        return _smoothed_rate(
            sum(n for vote, n in vote_counts if vote == label),
            sum(n for _, n in vote_counts),
            PRIOR_ACCURACY[label],
        )

    on_good = tuple(estimate_accuracy(rule, GOOD) for rule in range(len(evidence)))
    # Clamp the accuracy so that a rule can be uninformative but its vote is never inverted.
    on_bad = tuple(
        max(estimate_accuracy(rule, BAD), 1 - accuracy)
        for rule, accuracy in enumerate(on_good)
    )
    return LabelModel(
        _smoothed_rate(
            sum(expected[GOOD]), sum(n for _, n in patterns), PRIOR_GOOD_SHARE
        ),
        on_good,
        on_bad,
    )


def _smoothed_rate(successes: float, total: float, prior: float) -> float:
    return (successes + PRIOR_WEIGHT * prior) / (total + PRIOR_WEIGHT)
