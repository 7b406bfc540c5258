"""Test multiclass predictions, losses and metrics against Python references, and model training end to end."""

import math
import random
from collections import Counter
from datetime import UTC, datetime
from decimal import Decimal, localcontext
from itertools import product
from math import inf, nan

import numpy as np
import pandas as pd
import pytest

from corpuslab.cli import main
from corpuslab.functions.logits import softmax_loss
from corpuslab.models.encoder import TOKEN_COUNTS
from corpuslab.operators import evaluation
from corpuslab.operators.balance import class_weights
from corpuslab.operators.frames import literal_frame
from corpuslab.operators.scores import align_with_labels, valid_predictions
from corpuslab.operators.splitting import split_examples
from corpuslab.queries.training import run_multiclass_experiment
from corpuslab.settings import POST_TYPES
from corpuslab.sources.schemas import SCORES, to_ddl
from tests.helpers import assert_same_rows, posts_frame, raw_post, write_table

# Class 2 has no posts, and labels 4 and null are invalid.
TOPIC_POSTS = [
    (row_id, *(("rash pill", 0), ("sleep pill", 1), ("price pill", 3))[row_id % 3])
    for row_id in range(90)
]
INVALID_POSTS = [(90, "rash", 4), (91, "sleep", None), (92, None, 0)]


def reference_cross_entropy(logits: list[float], label: int) -> float:
    with localcontext(prec=400):
        shifted = [Decimal(logit) - Decimal(max(logits)) for logit in logits]
        return float(sum(logit.exp() for logit in shifted).ln() - shifted[label])


def reference_classification_report(pairs: list[tuple[int, int]]) -> list[tuple]:
    rows = []
    for class_id in {label for pair in pairs for label in pair}:
        tp, support, n_predicted = pairs.count((class_id, class_id)), *(
            column.count(class_id) for column in zip(*pairs)
        )
        f1 = 2 * tp / (support + n_predicted)
        rows.append(
            (str(class_id), tp / (n_predicted or 1), tp / (support or 1), f1, support)
        )
    metrics = np.array([row[1:4] for row in rows])
    accuracy = sum(a == b for a, b in pairs) / len(pairs)
    averages = {
        "macro": metrics.mean(axis=0),
        "weighted": np.average(metrics, 0, [row[4] for row in rows]),
    }
    averages["micro"] = [accuracy] * 3
    return rows + [
        (name, *map(float, values), len(pairs)) for name, values in averages.items()
    ]


def logits_frame(spark, rows):
    return literal_frame(spark, rows, "model string, label int, logits array<double>")


def test_argmax_and_loss_with_ties_and_extreme_values(spark):
    valid_logits = [
        list(logits)
        for logits in product([-1e300, -745.0, -0.0, 0.0, 0.5, 40.0, 1e300], repeat=3)
    ]
    invalid_logits = [
        None,
        [],
        [1.0, 2.0],
        [1.0] * 4,
        [0.0, nan, 1.0],
        [inf, 0.0, 0.0],
        [0.0, None, 0.0],
    ]
    rows = [
        (str(i), i % 3, logits)
        for i, logits in enumerate(valid_logits + invalid_logits)
    ]
    actual_df = valid_predictions(logits_frame(spark, rows), 3).select(
        "model", "prediction", softmax_loss()
    )
    expected = [
        (name, logits.index(max(logits)), reference_cross_entropy(logits, label))
        for name, label, logits in rows[: len(valid_logits)]
    ]
    for row, expected_row in zip(
        sorted(actual_df.collect()), sorted(expected), strict=True
    ):
        assert row[:2] == expected_row[:2] and math.isclose(
            row[2], expected_row[2], rel_tol=1e-12, abs_tol=1e-300
        )


def test_confusion_matrix_report_and_weighted_loss_per_model(spark):
    rng = random.Random(0)
    rows = [
        ("all", rng.randrange(5), [float(rng.randrange(3)) for _ in range(5)])
        for _ in range(300)
    ]
    rows += [
        ("some", rng.choice([0, 3]), [rng.random(), 0.5, 0.0, 0.0, 0.0])
        for _ in range(50)
    ]
    scored_df = valid_predictions(logits_frame(spark, rows), 5)
    class_counts = Counter(label for _, label, _ in rows)
    expected_matrix = []
    expected_report = []
    expected_losses = []
    for model in ("all", "some"):
        model_rows = [(label, logits) for name, label, logits in rows if name == model]
        pairs = [(label, logits.index(max(logits))) for label, logits in model_rows]
        expected_matrix += [
            (model, *cell, pairs.count(cell))
            for cell in product(set(sum(pairs, ())), repeat=2)
        ]
        expected_report += [
            (model, *row) for row in reference_classification_report(pairs)
        ]
        losses = [
            reference_cross_entropy(logits, label) for label, logits in model_rows
        ]
        weights = [1 / class_counts[label] for label, _ in model_rows]
        expected_losses.append(
            (
                model,
                len(model_rows),
                np.mean(losses),
                np.average(losses, weights=weights),
            )
        )
    counts_df = evaluation.pair_counts(scored_df, ["model"])
    assert_same_rows(evaluation.confusion_matrix(counts_df, ["model"]), expected_matrix)
    assert_same_rows(
        evaluation.classification_report(counts_df, ["model"]), expected_report
    )
    assert_same_rows(
        evaluation.mean_loss(
            scored_df, class_weights(scored_df, n_classes=5), ["model"]
        ),
        expected_losses,
    )


def test_multiclass_alignment_uses_latest_scores_and_drops_invalid_rows(spark):
    score_records = [
        (0, [9.0, 0.0, 0.0]),
        (0, [0.0, 1.0, 2.0]),
        (1, [0.0, 1.0, 0.0]),
        (1, [0.0, 1.0]),
        (2, [1.0] * 3),
    ]
    rows = [
        (i, "m", *row, datetime(2024, 1, 1, tzinfo=UTC))
        for i, row in enumerate(score_records)
    ]
    posts_df = posts_frame(spark, [(0, "", 2), (1, "", 1), (2, "", 3)])
    aligned_df = align_with_labels(
        literal_frame(spark, rows, to_ddl(SCORES)), posts_df, n_classes=3
    )
    assert_same_rows(aligned_df.select("row_id", "label", "prediction"), [(0, 2, 2)])


def test_class_results_include_all_cells_and_zero_fill_models_without_rows(spark):
    rng = random.Random(1)
    rows = [
        ("busy", rng.randrange(3), [rng.random() for _ in range(4)]) for _ in range(100)
    ]
    models_df = literal_frame(spark, [("busy",), ("idle",)], "model string")
    scored, unscored = sorted(
        evaluation.class_results(
            valid_predictions(logits_frame(spark, rows), 4), models_df, 4
        ).collect()
    )
    pairs = [(label, logits.index(max(logits))) for _, label, logits in rows]
    f1 = {entry: f1 for entry, _, _, f1, _ in reference_classification_report(pairs)}
    assert scored.confusion == [
        [pairs.count((label, prediction)) for prediction in range(4)]
        for label in range(4)
    ]
    assert (scored.accuracy, scored.macro_f1, scored.label_1_f1) == pytest.approx(
        (f1["micro"], f1["macro"], f1["1"])
    )
    assert (unscored.confusion, unscored.n, unscored.accuracy, unscored.loss) == (
        [[0] * 4] * 4,
        0,
        0,
        None,
    )


def test_experiment_rejects_rerun_with_different_class_count(spark, tmp_path, capsys):
    posts = [
        raw_post(row_id, "en", text, label)
        for row_id, text, label in TOPIC_POSTS + INVALID_POSTS
    ]
    corpus = write_table(tmp_path / "topics.parquet", "train_posts", posts)
    command = [
        "experiment",
        corpus,
        str(tmp_path / "work"),
        "--models",
        "naive-bayes",
        "--format",
        "parquet",
    ]
    assert main([*command, "--classes", "4", "--save", str(tmp_path / "ranking")]) == 0
    ranking_df = spark.read.parquet(str(tmp_path / "ranking")).select(
        "n_train", "n_validation", "accuracy"
    )
    assert_same_rows(ranking_df, [(72, 18, 1.0)])
    assert main(command) == 1 and "with 4 classes" in capsys.readouterr().err


def test_class_count_is_configurable_via_cli(spark, tmp_path, capsys):
    corpus = str(tmp_path / "topics.csv")
    checkpoint = str(tmp_path / "results/topics_results/checkpoint-2000")
    pd.DataFrame(TOPIC_POSTS, columns=["row_id", "text", "label"]).to_csv(
        corpus, index=False
    )
    assert (
        main(
            [
                "train",
                corpus,
                str(tmp_path),
                "--model",
                "topics",
                "--design",
                "naive-bayes",
                "--classes",
                "4",
            ]
        )
        == 0
    )
    report_path = str(tmp_path / "report.csv")
    assert (
        main(
            [
                "evaluate-classes",
                corpus,
                checkpoint,
                str(tmp_path / "found"),
                "--report",
                report_path,
            ]
        )
        == 0
    )
    assert "weighted" in capsys.readouterr().out and pd.read_csv(
        report_path
    ).accuracy.tolist() == [1]
    assert main(["evaluate", corpus, checkpoint, report_path]) == 1


def test_multiclass_experiment_classifies_sample_post_types(spark, sample_dir):
    results = (
        run_multiclass_experiment(spark, sample_dir).toPandas().sort_values("class_id")
    )
    posts_pdf = pd.read_parquet(f"{sample_dir}/train_posts.parquet").query(
        "language == 'en' and text.notna()"
    )
    matrix = np.stack(results.predicted)
    assert results.n_rows.tolist() == [
        (posts_pdf.type == post_type).sum() for post_type in POST_TYPES
    ]
    assert matrix.sum(
        axis=1
    ).tolist() == results.support.tolist() and matrix.sum() == -(
        -results.n_rows.sum() // 5
    )
    assert results.f1.tolist() == pytest.approx(
        2 * matrix.diagonal() / (matrix.sum(axis=0) + matrix.sum(axis=1))
    )
    assert results.f1.mean() > 0.3 and np.isfinite(results.loss).all()
