"""Exact, deterministic train/validation split.

Each row's shuffle key is a seeded hash of its ``row_id``, and the rows with the lowest keys are held out. The hash
is one-to-one on 64-bit ids, so keys never collide. Once the cutoff key is known, the split is a plain filter:
no text is shuffled, and any later job reproduces the same split regardless of input order or partitioning.
"""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from fractions import Fraction
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpuslab.operators.balance import ClassCounts
from corpuslab.operators.cleaning import (
    examples,
    filter_languages,
    normalize_text_column_name,
)
from corpuslab.operators.frames import cached, stack
from corpuslab.operators.ordering import with_exclusive_prefix_sums
from corpuslab.settings import LANGUAGES, N_CLASSES, SEED, VALIDATION_FRACTION

TRAIN = "train"
VALIDATION = "validation"

_SHUFFLE_KEY_BITS = 64
_BITS_PER_PASS = 10
_MAX_COLLECTED_KEYS = 1 << 14
_ROWS_PER_RANGE = 1 << 20


def shuffle_key(seed: int = SEED) -> Column:
    """Return the seeded hash of ``row_id`` that defines the shuffled row order."""
    return F.expr(f"xxhash64({int(seed)}, bigint(row_id))")


@dataclass(frozen=True)
class Holdout:
    """Train and validation class counts, and the inclusive cutoff key (``None`` if no rows are held out)."""

    train: ClassCounts
    validation: ClassCounts
    last_draw: int | None
    seed: int

    @classmethod
    def from_dict(cls, data: Mapping) -> Self:
        """Deserialize a holdout from the output of ``dataclasses.asdict``."""
        return cls(
            **{
                **data,
                **{
                    part: ClassCounts(tuple(data[part]["sizes"]))
                    for part in (TRAIN, VALIDATION)
                },
            }
        )

    @property
    def total(self) -> int:
        """The total number of training and validation rows."""
        return self.train.total + self.validation.total

    def holds_out(self) -> Column:
        """Return a predicate that matches validation rows."""
        return (
            F.lit(False)
            if self.last_draw is None
            else shuffle_key(self.seed) <= self.last_draw
        )

    def part(self) -> Column:
        """Return an expression that assigns each row to "train" or "validation"."""
        return F.when(self.holds_out(), VALIDATION).otherwise(TRAIN)


@dataclass(frozen=True)
class Split:
    """A corpus, its holdout, and optional ``generated`` examples used only for training."""

    posts: DataFrame
    holdout: Holdout
    generated: DataFrame | None = None

    def with_generated(self, generated: DataFrame) -> Self:
        """Return a copy of this split with the valid generated rows added to ``train``."""
        valid_df = examples(normalize_text_column_name(generated), self.n_classes)
        return replace(self, generated=valid_df.select("row_id", "text", "label"))

    @property
    def n_classes(self) -> int:
        """The number of classes, including empty ones."""
        return len(self.holdout.train.sizes)

    @property
    def uses_generation(self) -> bool:
        """Whether generated rows were added."""
        return self.generated is not None

    def count_train(self) -> int:
        """Return the number of rows in ``train``."""
        return self.holdout.train.total + (
            self.generated.count() if self.uses_generation else 0
        )

    @property
    def train(self) -> DataFrame:
        """The training rows, with an ``is_generated`` flag if generated rows were added."""
        real_df = self.posts.where(~self.holdout.holds_out())
        return (
            _with_generated_rows(real_df, self.generated)
            if self.uses_generation
            else real_df
        )

    @property
    def validation(self) -> DataFrame:
        """The held-out rows used for model evaluation."""
        return self.posts.where(self.holdout.holds_out())

    @property
    def parts(self) -> DataFrame:
        """All posts, with their split assignment in the ``part`` column."""
        return self.posts.withColumn("part", self.holdout.part())

    def numbered(self) -> DataFrame:
        """Return ``parts`` with the class ``weight`` and a zero-based ``ordinal`` per part, in shuffled order."""
        numbered = with_shuffled_ordinal(
            self.parts, ["part"], self.holdout.total, shuffle_key(self.holdout.seed)
        )
        return with_class_weight(numbered, self.holdout.train)

    def augmented(self, generated: DataFrame) -> DataFrame:
        """Return ``parts`` with the valid generated rows added to the training set and flagged ``is_generated``.

        They are added after splitting, so validation contains only real posts. The class ``weight`` includes them.
        """
        generated_train = self.with_generated(generated).generated.withColumn(
            "part", F.lit(TRAIN)
        )
        train_counts = self.holdout.train + ClassCounts.of(
            generated_train, self.n_classes
        )
        return with_class_weight(
            _with_generated_rows(self.parts, generated_train), train_counts
        )


def _with_generated_rows(real: DataFrame, generated: DataFrame) -> DataFrame:
    return stack(
        [
            real.withColumn("is_generated", F.lit(False)),
            generated.withColumn("is_generated", F.lit(True)),
        ]
    )


def with_class_weight(df: DataFrame, train_counts: ClassCounts) -> DataFrame:
    """Add a class-balancing ``weight`` column, which is null for validation rows."""
    return df.withColumn(
        "weight", F.when(F.col("part") == TRAIN, train_counts.row_weight())
    )


def split_examples(
    posts: DataFrame,
    share: float = VALIDATION_FRACTION,
    seed: int = SEED,
    n_classes: int = N_CLASSES,
) -> Split:
    """Drop posts without text or a valid label, and hold out exactly ``ceil(share * N)`` of the remaining N."""
    valid_df = examples(posts, n_classes)
    (holdout,) = _find_holdouts(valid_df, F.lit(0), 1, share, seed, n_classes)
    return Split(valid_df, holdout)


def split_by_language(
    posts: DataFrame,
    languages: Sequence[str] = LANGUAGES,
    share: float = VALIDATION_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Split the examples of each of ``languages`` independently, adding ``part`` and ``ordinal`` columns."""
    valid_df = examples(filter_languages(posts, languages))
    language_index = (
        F.array_position(F.lit(list(languages)), F.col("language")) - 1
    ).cast("int")
    holdouts = _find_holdouts(valid_df, language_index, len(languages), share, seed)
    parts = valid_df.withColumn(
        "part",
        F.get(F.array(*(holdout.part() for holdout in holdouts)), language_index),
    )
    return with_shuffled_ordinal(
        parts,
        ["language", "part"],
        max(holdout.total for holdout in holdouts),
        shuffle_key(seed),
    )


def with_shuffled_ordinal(
    df: DataFrame, keys: Sequence[str], max_group_size: int, sort_key: Column
) -> DataFrame:
    """Number each group's rows by ``sort_key``, using its leading bits to bucket them into equal-width ranges."""
    bits = max((max_group_size // _ROWS_PER_RANGE).bit_length(), 8)
    return with_exclusive_prefix_sums(
        df,
        keys,
        sort_key,
        [F.shiftright(sort_key, _SHUFFLE_KEY_BITS - bits)],
        {"ordinal": F.lit(1)},
    )


class _HoldoutCutoffSearch:
    """Finds one corpus's holdout cutoff from class counts over progressively narrower shuffle key ranges."""

    def __init__(self, share: float, n_classes: int):
        self._share = Fraction(str(share))
        self.everything: ClassCounts | None = None
        self.held_out = ClassCounts((0,) * n_classes)
        self.last_draw: int | None = None
        self.lowest = -(1 << _SHUFFLE_KEY_BITS - 1)
        self.highest = (1 << _SHUFFLE_KEY_BITS - 1) - 1
        self.shift = _SHUFFLE_KEY_BITS - _BITS_PER_PASS
        self.done = False

    def narrow(self, counts_by_prefix: Mapping[int, ClassCounts]) -> None:
        """Hold out whole key ranges up to the target size, then narrow the search to the first that exceeds it."""
        self.everything = self.everything or sum(
            counts_by_prefix.values(), self.held_out
        )
        target_size = math.ceil(self._share * self.everything.total)
        for prefix, counts in sorted(counts_by_prefix.items()):
            self.lowest, self.highest = (
                prefix << self.shift,
                (prefix + 1 << self.shift) - 1,
            )
            if (self.held_out + counts).total > target_size:
                if self.shift == 0 and self.held_out.total < target_size:
                    raise ValueError(
                        "the corpus cannot be split exactly, because row_id is not unique"
                    )
                self.shift = (
                    0
                    if counts.total <= _MAX_COLLECTED_KEYS
                    else max(self.shift - _BITS_PER_PASS, 0)
                )
                break
            self.held_out, self.last_draw = self.held_out + counts, self.highest
        self.done = self.held_out.total == target_size


def _find_holdouts(
    valid_df: DataFrame,
    corpus_index: Column,
    n_corpora: int,
    share: float,
    seed: int,
    n_classes: int = N_CLASSES,
) -> list[Holdout]:
    """Return the holdout for each corpus index. Posts are scanned once; later passes aggregate cached shuffle keys."""
    if not 0 <= share <= 1:
        raise ValueError(f"the validation share must lie between 0 and 1, not {share}")
    searches = [_HoldoutCutoffSearch(share, n_classes) for _ in range(n_corpora)]
    with cached(
        valid_df.select(
            corpus_index.alias("corpus"), shuffle_key(seed).alias("draw"), "label"
        )
    ) as keys_df:
        while active_searches := {
            index: search for index, search in enumerate(searches) if not search.done
        }:
            cases = " ".join(
                f"WHEN corpus = {index} AND draw BETWEEN {search.lowest}L AND {search.highest}L "
                f"THEN shiftright(draw, {search.shift})"
                for index, search in active_searches.items()
            )
            candidates = keys_df.withColumn(
                "prefix", F.expr(f"CASE {cases} END")
            ).where("prefix IS NOT NULL")
            counts = candidates.groupBy("corpus", "prefix").agg(
                *ClassCounts.aggregates(n_classes)
            )
            counts_by_corpus = defaultdict(dict)
            for index, prefix, *sizes in counts.collect():
                counts_by_corpus[index][prefix] = ClassCounts(tuple(sizes))
            for index, search in active_searches.items():
                search.narrow(counts_by_corpus[index])
    return [
        Holdout(
            result.everything - result.held_out, result.held_out, result.last_draw, seed
        )
        for result in searches
    ]
