"""Tune the toxicity model's hyperparameters by cross-validation to avoid leakage from held-out labels."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpuslab.functions.confusion import confusion_counts, metric
from corpuslab.llm.documents import text_or_empty
from corpuslab.llm.toxicity import (
    MIN_EVIDENCE,
    PENALTY,
    THRESHOLD,
    CharacterNgrams,
    ToxicityModel,
    train_toxicity_model,
)
from corpuslab.operators.frames import stack
from corpuslab.session import run_concurrently
from corpuslab.sources.scratch import staged, temporary_tables

FOLDS = 3

_MIN_PROBABILITY = 1e-15


@dataclass(frozen=True)
class Hyperparameters:
    """The tunable parameters of ``train_toxicity_model``."""

    ngrams: CharacterNgrams = CharacterNgrams()
    min_evidence: float = MIN_EVIDENCE
    penalty: float = PENALTY

    def train(self, examples: DataFrame) -> ToxicityModel:
        """Train a model on ``examples`` with these hyperparameters."""
        return train_toxicity_model(
            examples, self.ngrams, self.min_evidence, self.penalty
        )


@dataclass(frozen=True)
class TrialResult:
    """Out-of-fold metrics for one candidate: ``f1`` at ``THRESHOLD`` and mean cross-entropy ``loss``."""

    settings: Hyperparameters
    f1: float
    loss: float


def cross_validate(
    examples: DataFrame, candidates: Iterable[Hyperparameters], n_folds: int = FOLDS
) -> list[TrialResult]:
    """Cross-validate all ``candidates`` and return the results sorted by descending F1, then ascending loss.

    Texts are deduplicated per label and assigned to folds by hash, so the same text is never in both the training
    and validation sets. Labels other than 0 and 1 are ignored, and a null text is treated as empty. With no
    examples, both metrics are 0 and the candidate order is preserved.
    """
    if n_folds < 2:
        raise ValueError("cross-validation needs at least two folds")
    labelled = examples.select(
        text_or_empty(examples).alias("text"), examples["label"].cast("int")
    )
    fold = F.pmod(F.xxhash64("text"), F.lit(n_folds))
    toxicity = F.col("toxicity")
    true_class_prob = F.greatest(
        F.when(F.col("label") == 1, toxicity).otherwise(1 - toxicity),
        F.lit(_MIN_PROBABILITY),
    )

    def run_trial(params: Hyperparameters) -> TrialResult:
        scored = stack(
            params.train(deduped.where(fold != n)).score(deduped.where(fold == n))
            for n in range(n_folds)
        )
        predictions = scored.withColumn(
            "prediction", (toxicity >= THRESHOLD).cast("int")
        )
        totals = predictions.agg(
            *confusion_counts(),
            F.coalesce(F.avg(-F.log(true_class_prob)), F.lit(0.0)).alias("loss")
        )
        return TrialResult(params, *totals.select(metric("f1"), "loss").first())

    with temporary_tables(examples.sparkSession):
        deduped = staged(
            labelled.where("label IN (0, 1)").distinct(), "tuning-examples"
        )
        trials = run_concurrently(examples.sparkSession, run_trial, candidates)
    return sorted(trials, key=lambda trial: (-trial.f1, trial.loss))
