"""Binary classification metrics computed from the confusion matrix counts ``tn``, ``fp``, ``fn`` and ``tp``.

Class 1 is the positive class. Division by zero yields 0.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The (label, prediction) pair for each confusion matrix cell.
CONFUSION_CELLS = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}

# Metrics in the evaluation report, in column order.
REPORT_METRICS = (
    "accuracy",
    "micro_f1",
    "label_0_precision",
    "label_0_recall",
    "label_0_f1",
    "label_1_precision",
    "label_1_recall",
    "label_1_f1",
)
# Metrics logged during training.
VALIDATION_METRICS = ("accuracy", "precision", "recall", "f1_micro", "f1_macro")


def safe_divide_sql(numerator: str, denominator: str) -> str:
    """Build a SQL division expression that returns 0 when the denominator is 0."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def _build_metric_formulas() -> dict[str, str]:
    total = "(tn + fp + fn + tp)"
    formulas = {"n": total, "accuracy": safe_divide_sql("tn + tp", total)}
    for label, true_pos, false_pos, false_neg in (
        (0, "tn", "fn", "fp"),
        (1, "tp", "fp", "fn"),
    ):
        formulas[f"label_{label}_precision"] = safe_divide_sql(
            true_pos, f"{true_pos} + {false_pos}"
        )
        formulas[f"label_{label}_recall"] = safe_divide_sql(
            true_pos, f"{true_pos} + {false_neg}"
        )
        formulas[f"label_{label}_f1"] = safe_divide_sql(
            f"2 * {true_pos}", f"2 * {true_pos} + fp + fn"
        )
        formulas[f"label_{label}_support"] = f"({true_pos} + {false_neg})"
        formulas[f"label_{label}_occurs"] = f"({true_pos} + fp + fn > 0)"
    n_present_classes = (
        f"int{formulas['label_0_occurs']} + int{formulas['label_1_occurs']}"
    )
    for name in ("precision", "recall", "f1"):
        negative = formulas[f"label_0_{name}"]
        positive = formulas[f"label_1_{name}"]
        formulas[name] = positive
        formulas[f"micro_{name}"] = formulas["accuracy"]
        formulas[f"macro_{name}"] = safe_divide_sql(
            f"{negative} + {positive}", n_present_classes
        )
        formulas[f"weighted_{name}"] = safe_divide_sql(
            f"{negative} * (tn + fp) + {positive} * (tp + fn)", total
        )
    return formulas | {
        "f1_micro": formulas["micro_f1"],
        "f1_macro": formulas["macro_f1"],
    }


METRIC_FORMULAS = _build_metric_formulas()


def confusion_counts(
    label: str = "label", prediction: str = "prediction"
) -> list[Column]:
    """Return aggregate expressions for ``tn``, ``fp``, ``fn`` and ``tp``."""
    return [
        F.expr(f"count_if({label} = {actual} AND {prediction} = {predicted}) AS {cell}")
        for cell, (actual, predicted) in CONFUSION_CELLS.items()
    ]


def metric(name: str) -> Column:
    """Return a metric from ``METRIC_FORMULAS``. Macro averages cover the classes present in labels or predictions."""
    return F.expr(METRIC_FORMULAS[name])


def metrics(*names: str) -> list[Column]:
    """Return one column per metric, aliased to the metric name."""
    return [F.expr(f"{METRIC_FORMULAS[name]} AS `{name}`") for name in names]
