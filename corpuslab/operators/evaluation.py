"""Evaluate predictions against labels for any number of models in a single pass.

``scored`` rows have a ``label``, a ``prediction`` and, if losses are needed, ``logits``. For any number of classes,
they are aggregated map-side into ``pairs``, a count per label and prediction, from which the metrics are derived.
Binary results with one column per confusion matrix cell use ``counts`` instead, and thresholds use a ``margin``.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpuslab.functions import confusion
from corpuslab.functions.confusion import (
    METRIC_FORMULAS,
    REPORT_METRICS,
    VALIDATION_METRICS,
    metrics,
    safe_divide_sql,
)
from corpuslab.functions.logits import cross_entropy, softmax_loss, wrong_class_margin
from corpuslab.operators.frames import merge_summaries
from corpuslab.operators.lookup import lookup_join
from corpuslab.operators.ordering import (
    magnitude_ranges,
    top_k_per_group,
    with_exclusive_prefix_sums,
)
from corpuslab.settings import HARDEST_EXAMPLES
from corpuslab.sources.scratch import staged

_CLASS_METRICS = ("precision", "recall", "f1")
_AVERAGES = {
    "micro": safe_divide_sql("sum(hits)", "sum(support)"),
    "macro": safe_divide_sql("sum({})", "count(*)"),
    "weighted": safe_divide_sql("sum({} * support)", "sum(support)"),
}


def confusion_counts(scored: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute the ``tn``, ``fp``, ``fn`` and ``tp`` counts per key."""
    return scored.groupBy(*keys).agg(*confusion.confusion_counts())


def pair_counts(scored: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute the row count ``n`` and ``summed_loss`` per key and observed ``(label, prediction)`` pair."""
    loss = softmax_loss() if "logits" in scored.columns else F.lit(None).cast("double")
    return scored.groupBy(*keys, "label", "prediction").agg(
        F.count("*").alias("n"), F.sum(loss).alias("summed_loss")
    )


def confusion_matrix(
    pairs: DataFrame, keys: Sequence[str] = (), n_classes: int | None = None
) -> DataFrame:
    """Return ``(label, prediction, n)`` rows, including zero counts, for the observed classes or all ``n_classes``."""
    per_key = pairs.groupBy(*keys).agg(
        F.expr("collect_list(struct(label, prediction, n)) AS cells")
    )
    classes = (
        f"sequence(0, {n_classes - 1})"
        if n_classes
        else "array_union(cells.label, cells.prediction)"
    )
    zero_cells = "flatten(transform(classes, a -> transform(classes, b -> struct(a AS label, b AS prediction, 0L AS n))))"
    cells = per_key.withColumn("classes", F.expr(classes)).selectExpr(
        *keys, f"inline(cells || {zero_cells})"
    )
    return cells.groupBy(*keys, "label", "prediction").agg(F.sum("n").alias("n"))


def per_class_metrics(
    pairs: DataFrame, keys: Sequence[str] = (), n_classes: int | None = None
) -> DataFrame:
    """Compute ``support``, ``n_predicted``, ``hits``, ``summed_loss``, precision, recall and F1 per key and class.

    Covers all ``n_classes`` if given, otherwise those observed as a label or prediction. ``label`` holds the class.
    """
    classes = (
        f"sequence(0, {n_classes - 1})"
        if n_classes
        else "array_distinct(array(label, prediction))"
    )
    # Each key has few pairs, and colocating them in one partition avoids further shuffles downstream.
    partitioned = pairs.repartition(*keys) if keys else pairs.repartition(1)
    per_class = partitioned.withColumn("class", F.expr(f"explode({classes})")).groupBy(
        *keys, "class"
    )
    per_class = per_class.agg(
        F.expr("sum(if(label = class, n, 0)) AS support"),
        F.expr("sum(if(prediction = class, n, 0)) AS n_predicted"),
        F.expr("sum(if(label = class AND prediction = class, n, 0)) AS hits"),
        F.expr("sum(summed_loss) FILTER (WHERE label = class) AS summed_loss"),
    )
    metric_exprs = (
        safe_divide_sql("hits", "n_predicted"),
        safe_divide_sql("hits", "support"),
        safe_divide_sql("2 * hits", "n_predicted + support"),
    )
    return per_class.withColumnRenamed("class", "label").withColumns(
        dict(zip(_CLASS_METRICS, map(F.expr, metric_exprs)))
    )


def classification_report(pairs: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute precision, recall, F1 and support per ``entry``: each observed class, "micro", "macro" and "weighted"."""

    def build_entry_sql(
        name: str, formula: str, support: str = "coalesce(sum(support), 0)"
    ) -> str:
        metrics_sql = ", ".join(
            f"{formula.format(metric)} AS {metric}" for metric in _CLASS_METRICS
        )
        return f"struct({name} AS entry, {metrics_sql}, {support} AS support)"

    averages = ", ".join(
        build_entry_sql(f"'{name}'", formula) for name, formula in _AVERAGES.items()
    )
    entries = f"collect_list({build_entry_sql('string(label)', '{}', 'support')}) || array({averages}) AS entries"
    return (
        per_class_metrics(pairs, keys)
        .groupBy(*keys)
        .agg(F.expr(entries))
        .selectExpr(*keys, "inline(entries)")
    )


def summary_metrics(pairs: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute ``n``, the eight evaluation report metrics, macro and weighted F1, and mean ``loss`` per key."""
    formulas = {
        "n": "coalesce(sum(support), 0)",
        "accuracy": _AVERAGES["micro"],
        "micro_f1": _AVERAGES["micro"],
    }
    for label, name in product((0, 1), _CLASS_METRICS):
        formulas[f"label_{label}_{name}"] = (
            f"coalesce(max({name}) FILTER (WHERE label = {label}), 0)"
        )
    formulas |= {
        f"{average}_f1": _AVERAGES[average].format("f1")
        for average in ("macro", "weighted")
    }
    formulas["loss"] = "sum(summed_loss) / sum(support)"
    return (
        per_class_metrics(pairs, keys)
        .groupBy(*keys)
        .agg(*(F.expr(sql).alias(name) for name, sql in formulas.items()))
    )


def class_results(
    scored: DataFrame, model_keys: DataFrame, n_classes: int
) -> DataFrame:
    """Compute the ``confusion`` matrix and ``summary_metrics`` for each row of ``model_keys``.

    The matrix is a nested array indexed by label, then prediction. Models with no predictions get zeros and null loss.
    """
    keys = model_keys.columns
    classes = f"sequence(0, {n_classes - 1})"
    pairs = staged(pair_counts(scored, keys), "class-pairs")
    cells = F.expr(
        f"map_from_entries(collect_list(struct(label * {n_classes} + prediction, n))) AS cells"
    )
    matrix = f"transform({classes}, a -> transform({classes}, b -> coalesce(cells[a * {n_classes} + b], 0)))"
    summary = summary_metrics(pairs, keys)
    metric_cols = summary.drop(*keys, "loss").columns
    results = merge_summaries(
        [model_keys, pairs.groupBy(*keys).agg(cells), summary], keys
    ).fillna(0, metric_cols)
    return results.selectExpr(*keys, f"{matrix} AS confusion", *metric_cols, "loss")


def with_report_metrics(counts: DataFrame) -> DataFrame:
    """Add ``n`` and the eight evaluation report metrics."""
    return counts.select("*", *metrics("n", *REPORT_METRICS))


def validation_metrics(
    scored: DataFrame, keys: Sequence[str] = (), swap_precision_recall: bool = False
) -> DataFrame:
    """Compute ``n``, the metrics tracked during training, and mean ``loss`` per key.

    Precision and recall are for class 1. ``swap_precision_recall`` matches logs from tools that swapped the
    prediction and label arguments.
    """
    precision_recall_cols = ("label_1_precision", "label_1_recall")[
        :: -1 if swap_precision_recall else 1
    ]
    summary = summary_metrics(pair_counts(scored, keys), keys)
    metrics_df = summary.select(
        *keys, "n", "accuracy", *precision_recall_cols, "micro_f1", "macro_f1", "loss"
    )
    return metrics_df.toDF(*keys, "n", *VALIDATION_METRICS, "loss")


def mean_loss(
    scored: DataFrame, class_weights: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute the mean cross-entropy per key, both unweighted and weighted by true class.

    The weighted loss is null if any class weight is null.
    """
    per_class = scored.groupBy(*keys, "label").agg(
        F.count("*").alias("n"), F.sum(softmax_loss()).alias("total")
    )
    weight_map = class_weights.selectExpr(
        "map_from_entries(collect_list(struct(label, weight)))"
    ).scalar()
    weighted = per_class.withColumn("weights", weight_map).withColumn(
        "weight",
        F.expr("if(exists(map_values(weights), w -> w IS NULL), NULL, weights[label])"),
    )
    return weighted.groupBy(*keys).agg(
        F.expr("sum(n) AS n"),
        F.expr("sum(total) / sum(n) AS loss"),
        F.expr("try_divide(sum(weight * total), sum(weight * n)) AS weighted_loss"),
    )


def highest_losses(
    scored: DataFrame, posts: DataFrame, keys: Sequence[str], k: int = HARDEST_EXAMPLES
) -> DataFrame:
    """Return the ``k`` highest-loss posts per key. Text is joined after ranking to avoid shuffling the other texts."""
    top_k = top_k_per_group(
        scored.withColumn("lead", wrong_class_margin()),
        keys,
        [F.desc("lead"), "row_id"],
        k,
    )
    top_k = staged(
        top_k.select(
            *keys,
            "rank",
            "row_id",
            "label",
            "prediction",
            cross_entropy().alias("loss"),
        ),
        "worst",
    )
    return lookup_join(posts.select("row_id", "text"), top_k, ["row_id"]).select(
        *top_k.columns, "text"
    )


def best_threshold(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find the margin threshold that maximizes F1 per key, and report the F1 at the default threshold.

    Margins at or above the chosen threshold predict 1, and ties go to the highest threshold. Every distinct margin
    is evaluated exactly, using cumulative sums in descending margin order.
    """
    margins = scored.groupBy(*keys, F.col("margin").alias("threshold"))
    margins = margins.agg(
        F.expr("count_if(label = 1) AS positives"),
        F.expr("count_if(label = 0) AS negatives"),
    )
    margins = staged(margins, "margins")
    default_counts = margins.groupBy(*keys).agg(
        F.expr("sum(if(threshold > 0, positives, 0)) AS tp"),
        F.expr("sum(if(threshold > 0, negatives, 0)) AS fp"),
        F.expr("sum(if(threshold > 0, 0, positives)) AS fn"),
    )
    totals = default_counts.selectExpr(
        *keys, "tp + fn AS all_positives", f"{METRIC_FORMULAS['f1']} AS default_f1"
    )
    prefix_sum_cols = {
        "positives_above": F.col("positives"),
        "negatives_above": F.col("negatives"),
    }
    ranges = magnitude_ranges(margins, "-threshold")
    cumulative_counts = with_exclusive_prefix_sums(
        margins, keys, F.negative("threshold"), ranges, prefix_sum_cols
    )
    candidates = lookup_join(cumulative_counts, totals, keys).selectExpr(
        *keys,
        "threshold",
        "default_f1",
        "positives_above + positives AS tp",
        "negatives_above + negatives AS fp",
        "all_positives - positives_above - positives AS fn",
    )
    f1_scores = candidates.withColumn("best_f1", confusion.metric("f1"))
    best = top_k_per_group(f1_scores, keys, [F.desc("best_f1"), F.desc("threshold")], 1)
    return best.select(*keys, "threshold", "tp", "fp", "fn", "best_f1", "default_f1")
