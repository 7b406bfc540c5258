"""Classify quality with weak supervision: rules vote or abstain, and a label model estimates their accuracy.

Votes are combined, so a document does not have to pass every rule. Signals, votes and the posterior are row-level
expressions of built-in Spark functions; only the document count per vote pattern is shuffled.
"""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpuslab.llm.documents import select_keyed_texts
from corpuslab.llm.expressions import covered_positions, index_range, matches
from corpuslab.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel, fit_label_model
from corpuslab.sources.scratch import staged

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MIN_QUALITY = 0.5
REPEAT_WINDOW = 3
# The model is fitted to at most 3 ** MAX_RULES vote patterns, regardless of corpus size.
MAX_RULES = 12

# The most common function words in English, French, German and Spanish.
FUNCTION_WORDS = (
    *("the", "of", "and", "to", "in", "is", "that", "for", "with", "it"),
    *("le", "la", "les", "de", "des", "et", "un", "est", "dans", "pour"),
    *("der", "die", "das", "und", "den", "von", "zu", "mit", "ist", "nicht"),
    *("el", "los", "las", "que", "y", "en", "del", "se", "por", "con"),
)

_SPACE = r"\x20\x09-\x0D"
_LETTERLESS_WORD = rf"[{_SPACE}][^{_SPACE}\p{{L}}]++(?![^{_SPACE}])"
_SENTENCE_AT_LINE_END = r"""[.!?…。]["')”»]*+[ \t\r]*+(?:\n|\z)"""


@dataclass(frozen=True)
class Rule:
    """A labelling function with two SQL predicates over ``compute_text_signals`` output. Abstains if neither holds."""

    name: str
    good_if: str
    bad_if: str

    def vote(self) -> Column:
        """Return a column that evaluates to ``GOOD``, ``BAD`` or ``ABSTAIN``."""
        return (
            F.when(F.expr(self.bad_if), BAD)
            .when(F.expr(self.good_if), GOOD)
            .otherwise(ABSTAIN)
        )


RULES = (
    Rule("symbols", "n_symbols < 0.02 * n_words", "n_symbols > 0.1 * n_words"),
    Rule(
        "letters",
        "n_non_letters < 0.08 * word_chars",
        "n_non_letters > 0.2 * word_chars",
    ),
    Rule(
        "real_words",
        "n_letterless_words < 0.05 * n_words",
        "n_letterless_words > 0.2 * n_words",
    ),
    Rule("shouting", "n_capitals < 0.1 * word_chars", "n_capitals > 0.4 * word_chars"),
    Rule(
        "punctuation_runs",
        "n_punctuation_runs < 0.02 * n_words",
        "n_punctuation_runs > 0.1 * n_words",
    ),
    Rule(
        "repeated_phrases",
        "n_repeat_words < 0.15 * n_words",
        "n_repeat_words > 0.4 * n_words",
    ),
    Rule(
        "repeated_lines",
        "n_dup_lines = 0 AND n_lines > 2",
        "n_dup_lines > 0.3 * n_lines",
    ),
    Rule(
        "vocabulary",
        "n_distinct_words > 5 * sqrt(n_words)",
        "n_distinct_words < least(n_words / 4, 100)",
    ),
    Rule(
        "function_words",
        "n_function_words >= 4",
        "n_function_words < 2 AND n_words >= 50",
    ),
    Rule(
        "word_length",
        "mean_word_length BETWEEN 3.5 AND 8",
        "mean_word_length NOT BETWEEN 3 AND 10",
    ),
    Rule("sentences", "n_ended_lines > 0.8 * n_lines", "n_ended_lines < 0.3 * n_lines"),
)


def compute_text_signals(documents: DataFrame) -> DataFrame:
    """Return ``key``, ``doc_id`` and the quality signals for every row. All signals are 0 for null or empty text.

    Words are split on ASCII whitespace, and blank lines are ignored. ``n_dup_lines`` counts lines that duplicate an
    earlier line. ``n_repeat_words`` counts words covered by a trigram that occurs more than once in the text.
    """
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")
    marks = F.col("marks")
    tokenized_df = select_keyed_texts(documents).withColumns(
        {
            "words": matches(text, f"[^{_SPACE}]+"),
            "lines": F.filter(
                F.split(text, "\n"), lambda line: line.rlike(f"[^{_SPACE}]")
            ),
            # Text is mostly lowercase letters and spaces, so collapse them once to speed up the other character counts.
            "marks": F.regexp_replace(text, "[a-z ]+", " "),
        }
    )
    tokenized_df = tokenized_df.withColumns(
        {"distinct_words": F.array_distinct(words), "windows": _sorted_windows(words)}
    )

    def count_matches(column: Column, pattern: str) -> Column:
        return F.regexp_count(column, F.lit(pattern))

    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": count_matches(marks, "[#*$%&|<>]"),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(F.col("windows")),
        "n_lines": F.size(lines),
        "n_ended_lines": count_matches(text, _SENTENCE_AT_LINE_END),
        "n_distinct_words": F.size("distinct_words"),
        "n_function_words": F.size(
            F.array_intersect("distinct_words", F.lit(list(FUNCTION_WORDS)))
        ),
        "n_letterless_words": count_matches(
            F.concat(F.lit(" "), text), _LETTERLESS_WORD
        ),
        "n_non_letters": count_matches(marks, rf"[^{_SPACE}\p{{L}}\p{{M}}]"),
        "n_capitals": count_matches(marks, r"\p{Lu}"),
        "n_punctuation_runs": count_matches(marks, "[!?#*$%&~^=+]{2,}"),
    }
    counts_df = tokenized_df.select(
        "key",
        "key.doc_id",
        *(count.cast("bigint").alias(name) for name, count in counts.items()),
    )
    return counts_df.withColumn(
        "mean_word_length", F.col("word_chars") / F.greatest("n_words", F.lit(1))
    )


def fit_rules(signals: DataFrame, rules: Sequence[Rule] = RULES) -> LabelModel:
    """Estimate the accuracy of each rule from its agreement with the others on all rows of ``signals``."""
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"there must be 1 to {MAX_RULES} rules")
    pattern_counts = signals.groupBy(_rule_votes(rules)).count().collect()
    return fit_label_model(
        {tuple(votes): count for votes, count in pattern_counts}, len(rules)
    )


def classify_by_rules(
    documents: DataFrame,
    rules: Sequence[Rule] = RULES,
    min_quality: float = MIN_QUALITY,
    min_words: int = MIN_WORDS,
    max_repeat_percent: int = MAX_REPEAT_PERCENT,
) -> DataFrame:
    """Return ``compute_text_signals`` output plus per-rule ``votes``, ``quality``, ``base_failed`` and ``kept``.

    ``quality`` is the posterior probability that a document is good; it is kept if that is at least ``min_quality``.
    Regardless of the votes, it is rejected if ``base_failed``: it has fewer than ``min_words`` words (including null
    and empty text), or more than ``max_repeat_percent`` percent of its words are repeated. Duplicate rows are counted
    separately and get the same result.
    """
    signals = staged(compute_text_signals(documents), "text-signals")
    scored_df = signals.withColumns(
        {
            "votes": F.struct(*(rule.vote().alias(rule.name) for rule in rules)),
            "quality": fit_rules(signals, rules).posterior(_rule_votes(rules)),
            "base_failed": F.expr(
                f"n_words < {min_words} OR 100 * n_repeat_words > {max_repeat_percent} * n_words"
            ),
        }
    )
    return scored_df.withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality") >= min_quality)
    )


def _rule_votes(rules: Sequence[Rule]) -> Column:
    return F.array(*(rule.vote() for rule in rules))


def _sorted_windows(words: Column) -> Column:
    """Return word n-grams with their start positions, sorted so that duplicates are adjacent without a shuffle.

    Avoiding a lambda here lets Spark use code generation.
    """
    n_windows = F.greatest(F.size(words) - REPEAT_WINDOW + 1, F.lit(0))
    shifted = (
        F.slice(words, offset + 1, n_windows).alias(f"word_{offset}")
        for offset in range(REPEAT_WINDOW)
    )
    return F.sort_array(F.arrays_zip(*shifted, index_range(n_windows).alias("start")))


def _count_repeated_words(windows: Column) -> Column:
    def equals_next(i: Column) -> Column:
        field_names = (f"word_{offset}" for offset in reversed(range(REPEAT_WINDOW)))
        return reduce(
            operator.and_,
            (windows[i][name] == windows[i + 1][name] for name in field_names),
        )

    duplicate_indices = F.filter(index_range(F.size(windows) - 1), equals_next)
    starts = F.flatten(
        F.transform(
            duplicate_indices,
            lambda i: F.array(windows[i]["start"], windows[i + 1]["start"]),
        )
    )
    return F.size(covered_positions(F.array_distinct(starts), REPEAT_WINDOW))
