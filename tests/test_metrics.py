"""Test evaluation metrics against hand-computed values."""

import math

import pytest

from corpuslab.operators import evaluation
from corpuslab.operators.balance import class_weights
from corpuslab.operators.frames import literal_frame
from corpuslab.operators.scores import agreement, valid_predictions
from tests.helpers import assert_same_rows


def predictions_frame(spark, rows):
    logits = [("m", label, [0.0, margin]) for label, margin in rows]
    return valid_predictions(
        literal_frame(spark, logits, "model string, label int, logits array<double>")
    )


@pytest.fixture
def ten_rows(spark):
    return predictions_frame(
        spark, [(0, -1.0)] * 5 + [(0, 1.0)] + [(1, -1.0)] * 2 + [(1, 1.0)] * 2
    )


def test_classification_report(ten_rows):
    assert_same_rows(
        evaluation.classification_report(evaluation.pair_counts(ten_rows)),
        [
            ("0", 5 / 7, 5 / 6, 10 / 13, 6),
            ("1", 2 / 3, 1 / 2, 4 / 7, 4),
            ("micro", 0.7, 0.7, 0.7, 10),
            ("macro", 29 / 42, 2 / 3, 61 / 91, 10),
            ("weighted", 73 / 105, 0.7, 314 / 455, 10),
        ],
    )


@pytest.mark.parametrize(
    ("swap", "precision", "recall"), [(False, 2 / 3, 1 / 2), (True, 1 / 2, 2 / 3)]
)
def test_validation_metrics(ten_rows, swap, precision, recall):
    actual_df = evaluation.validation_metrics(ten_rows, swap_precision_recall=swap)
    assert_same_rows(
        actual_df,
        [(10, 0.7, precision, recall, 0.7, 61 / 91, math.log1p(1 / math.e) + 0.3)],
    )


def test_absent_class_is_omitted_from_confusion_matrix_and_scores_zero(spark):
    predictions_df = predictions_frame(spark, [(0, 0.0), (0, -2.0)])
    counts_df = evaluation.confusion_counts(predictions_df)
    assert_same_rows(
        evaluation.confusion_matrix(evaluation.pair_counts(predictions_df)), [(0, 0, 2)]
    )
    assert_same_rows(
        evaluation.with_report_metrics(counts_df),
        [(2, 0, 0, 0, 2, *[1.0] * 5, *[0.0] * 3)],
    )


def test_loss_is_finite_and_normalized_by_total_weight(spark):
    predictions_df = predictions_frame(
        spark, [(0, 0.0), (0, 0.0), (0, -1e6), (1, -1e6)]
    )
    negative_class_loss = 2 * math.log(2)
    expected = (4, (negative_class_loss + 1e6) / 4, (negative_class_loss / 3 + 1e6) / 2)
    assert_same_rows(
        evaluation.mean_loss(predictions_df, class_weights(predictions_df)), [expected]
    )


def test_best_threshold_breaks_ties_by_highest_threshold(spark):
    predictions_df = predictions_frame(
        spark, [(1, -1.0), (0, -2.0), (0, -3.0), (1, -4.0)]
    )
    assert_same_rows(
        evaluation.best_threshold(predictions_df, ["model"]),
        [("m", -1.0, 1, 0, 1, 2 / 3, 0.0)],
    )


def test_agreement_with_many_models_returns_only_pairs_with_shared_posts(spark):
    predictions = [
        (f"m{row_id + offset:04d}", row_id, offset)
        for row_id in range(2000)
        for offset in (0, 1)
    ]
    actual_df = agreement(
        literal_frame(
            spark, predictions, "model_name string, row_id bigint, prediction int"
        )
    )
    assert_same_rows(
        actual_df,
        [
            (f"m{row_id:04d}", f"m{row_id + 1:04d}", 1, 0, 0, 1, 0, 0.0)
            for row_id in range(2000)
        ],
    )
