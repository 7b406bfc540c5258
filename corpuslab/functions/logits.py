"""Validate model logits and compute predictions and losses from them.

Functions accept column names or SQL expressions. Logit arrays support any number of classes. For binary
classification, the margin between the two logits is sufficient and cheaper to process.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _is_finite_sql(value: str) -> str:
    """Build a SQL finiteness check. Spark orders NaN above infinity, so one comparison excludes both."""
    return f"abs({value}) < double('Infinity')"


def is_finite(value: str) -> Column:
    """Check whether a value is neither NaN nor infinite. Null input returns null."""
    return F.expr(_is_finite_sql(value))


def finite_or_zero(value: str) -> Column:
    """Replace null, NaN and infinite values with 0."""
    return F.expr(f"if({_is_finite_sql(value)}, {value}, 0D)")


def are_valid_logits(n_classes: int, logits: str = "logits") -> Column:
    """Check whether ``logits`` has exactly one finite value per class. The result is never null."""
    finite_checks = (
        _is_finite_sql(f"get({logits}, {label})") for label in range(n_classes)
    )
    return F.expr(
        f"(size({logits}) = {n_classes} AND {' AND '.join(finite_checks)}) IS TRUE"
    )


def argmax_class(logits: str = "logits") -> Column:
    """Return the class with the largest logit, breaking ties by lowest index. The logits must be valid."""
    return F.expr(f"int(array_position({logits}, array_max({logits}))) - 1")


def softmax_loss(logits: str = "logits", label: str = "label") -> Column:
    """Compute cross-entropy from valid logits as their log-sum-exp minus the true class logit.

    The maximum logit is factored out of the sum to avoid overflow and preserve precision for losses near zero.
    """
    tail_exp_sum = "aggregate(slice(falling, 2, size(falling)), 0D, (total, logit) -> total + exp(logit - falling[0]))"
    loss = f"falling[0] - {logits}[{label}] + log1p({tail_exp_sum})"
    return F.expr(
        f"transform(array(sort_array({logits}, false)), falling -> {loss})[0]"
    )


def logit_margin(logits: str = "logits") -> Column:
    """Return the class 1 logit minus the class 0 logit, or null unless ``logits`` is exactly two finite values."""
    logit_0 = f"get({logits}, 0)"
    logit_1 = f"get({logits}, 1)"
    return F.expr(
        f"if(size({logits}) = 2 AND {_is_finite_sql(logit_0)} AND {_is_finite_sql(logit_1)}, {logit_1} - {logit_0}, NULL)"
    )


def predicted_class(margin: str = "margin") -> Column:
    """Return the class with the larger logit, or class 0 on a tie."""
    return F.expr(f"int({margin} > 0)")


def wrong_class_margin(margin: str = "margin", label: str = "label") -> Column:
    """Return the incorrect class logit minus the true class logit."""
    return F.expr(f"if({label} = 1, -({margin}), {margin})")


def cross_entropy(margin: str = "margin", label: str = "label") -> Column:
    """Compute per-example binary cross-entropy in a numerically stable form that avoids overflow."""
    return F.greatest(wrong_class_margin(margin, label), F.lit(0.0)) + F.expr(
        f"log1p(exp(-abs({margin})))"
    )
