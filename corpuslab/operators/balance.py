"""Class distribution statistics and weights for correcting class imbalance."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpuslab.operators.cleaning import with_polarity
from corpuslab.operators.frames import stack
from corpuslab.operators.lookup import lookup_join
from corpuslab.operators.ordering import top_k_per_group, with_ordinal
from corpuslab.settings import SAMPLES_PER_CLASS, CLASSES, N_CLASSES


@dataclass(frozen=True)
class ClassCounts:
    """Example counts per class, indexed by label."""

    sizes: tuple[int, ...]

    @staticmethod
    def aggregates(n_classes: int = N_CLASSES) -> list[Column]:
        """Return one count aggregate expression per class."""
        return [F.expr(f"count_if(label = {label})") for label in range(n_classes)]

    @classmethod
    def of(cls, examples: DataFrame, n_classes: int = N_CLASSES) -> Self:
        """Count the ``examples`` in each class."""
        return cls(tuple(examples.agg(*cls.aggregates(n_classes)).first()))

    def __add__(self, other: Self) -> Self:
        return type(self)(
            tuple(
                left + right
                for left, right in zip(self.sizes, other.sizes, strict=True)
            )
        )

    def __sub__(self, other: Self) -> Self:
        return type(self)(
            tuple(
                left - right
                for left, right in zip(self.sizes, other.sizes, strict=True)
            )
        )

    @property
    def total(self) -> int:
        """The total number of examples."""
        return sum(self.sizes)

    @property
    def present(self) -> list[int]:
        """The classes that have examples."""
        return [label for label, size in enumerate(self.sizes) if size]

    @property
    def has_several(self) -> bool:
        """Whether at least two classes have examples."""
        return len(self.present) > 1

    def class_size(self) -> Column:
        """Return an expression for the number of examples that share a row's ``label``."""
        return F.expr(
            f"get(array({', '.join(f'{size}L' for size in self.sizes)}), label)"
        )

    def row_weight(self, balanced: bool = True) -> Column:
        """Return the sample weight that gives each class the same total weight, or 1 if not ``balanced``."""
        return (
            F.try_divide(F.lit(self.total), len(self.sizes) * self.class_size())
            if balanced
            else F.lit(1.0)
        )


def label_counts(posts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Count rows per key and label as ``n``, excluding null keys and labels. Supports streaming DataFrames."""
    return (
        posts.dropna(subset=[*keys, "label"])
        .groupBy(*keys, "label")
        .agg(F.count("*").alias("n"))
    )


def class_balance(posts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count positive, negative and other rows per key, and compute positives / (positives + negatives)."""
    counts = posts.groupBy(*keys).agg(
        F.expr("count(*) AS n_rows"),
        F.expr("count_if(label = 1) AS n_positive"),
        F.expr("count_if(label = 0) AS n_negative"),
    )
    return counts.selectExpr(
        "*",
        "n_rows - n_positive - n_negative AS n_other",
        "try_divide(n_positive, n_positive + n_negative) AS positive_share",
    )


def with_share(
    counts: DataFrame,
    keys: Sequence[str],
    count_col: str = "n",
    output_col: str = "share",
) -> DataFrame:
    """Add each row's share of its group total. Expects materialized ``counts`` with non-null ``keys``."""
    totals = counts.groupBy(*keys).agg(F.sum(count_col).alias("_total"))
    return lookup_join(counts, totals, keys).select(
        *counts.columns, F.expr(f"try_divide({count_col}, _total) AS {output_col}")
    )


def class_weights(
    posts: DataFrame, groups: DataFrame | None = None, n_classes: int = N_CLASSES
) -> DataFrame:
    """Compute the row count ``n`` and balanced ``weight`` of each class. The weight is null for an absent class.

    If ``groups`` is given, weights are computed separately for each combination of its column values, and every
    group appears in the result even if it has no posts.
    """
    keys = [] if groups is None else groups.columns
    labels = posts if groups is None else stack([posts.select(*keys, "label"), groups])
    count_exprs = ClassCounts.aggregates(n_classes)
    counts = labels.groupBy(*keys).agg(
        F.array(*count_exprs).alias("counts"), sum(count_exprs).alias("total")
    )
    class_counts = counts.selectExpr(*keys, "total", "posexplode(counts) AS (label, n)")
    return class_counts.selectExpr(
        *keys, "label", "n", f"try_divide(total, {n_classes} * n) AS weight"
    )


def quota_sample(
    posts: DataFrame, quota: int = SAMPLES_PER_CLASS, exact: bool = False
) -> DataFrame:
    """Sample posts for manual review, taking them in file order until every polarity has ``quota`` posts.

    If a polarity never reaches the quota, all posts are taken. With ``exact``, each polarity is capped at ``quota``.
    ``ordinal`` is the post's position in ``posts``.
    """
    polarity_df = with_polarity(posts)
    ranked = top_k_per_group(
        polarity_df.select("polarity", "row_id"), ["polarity"], ["row_id"], quota
    )
    cutoff_ids = dict(
        ranked.where(f"rank = {quota}").select("polarity", "row_id").collect()
    )
    if len(cutoff_ids) == len(CLASSES):
        polarity_df = polarity_df.where(F.col("row_id") <= max(cutoff_ids.values()))
    sample = with_ordinal(polarity_df)
    if exact:
        for polarity, cutoff_id in cutoff_ids.items():
            sample = sample.where(
                (F.col("polarity") != polarity) | (F.col("row_id") <= cutoff_id)
            )
    return sample
