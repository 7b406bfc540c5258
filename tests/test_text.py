"""Test tokenization, markup detection and profiling against Python regexes and hand-computed values."""

import re
import time

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from corpuslab.functions import text
from corpuslab.operators import profiling
from corpuslab.operators.distributions import density_curve, frequencies, histogram
from corpuslab.operators.frames import literal_frame
from corpuslab.operators.tokens import frequency_table
from tests.helpers import (
    assert_same_rows,
    plain_tokens,
    collect_sorted_rows,
    texts_frame,
)

EXAMPLE_TEXTS = [
    "<b>pain</b> **bad**",
    "took `x` for $5 or $6",
    "C:\\tmp",
    "Голова болит 😀😀",
    None,
    "très müde_2 pain",
    "*a\nb*",
    "\\begin{eq} 😀",
]
# Scripts, marks, spaces and symbols from Unicode versions old enough that Python and Java classify them identically.
EDGE_CASE_CHARACTERS = " ‍ 　️﻿あ中٣Ⅳ𝒜𠀀😀🏽"
CHARACTERS = st.characters(max_codepoint=0x52F) | st.sampled_from(EDGE_CASE_CHARACTERS)
MARKUP = st.lists(
    st.sampled_from([*"<>*`$\\{}\n\ra ", "\\begin{", "\\end{"]), max_size=8
).map("".join)


@given(st.lists(st.text(CHARACTERS, max_size=20), min_size=60, max_size=60))
def test_tokens_and_words_match_python_reference(spark, texts):
    actual_df = texts_frame(spark, texts).select(
        "row_id", text.tokenize("text"), text.words("text")
    )
    expected = map(plain_tokens, texts)
    assert_same_rows(
        actual_df,
        [
            (i, tokens, list(filter(str.isalpha, tokens)))
            for i, tokens in enumerate(expected)
        ],
    )


@given(st.lists(MARKUP, min_size=200, max_size=200))
def test_markup_flags_match_reference_regexes(spark, texts):
    patterns = {
        text.has_html: r"<[^>]+>",
        text.has_markdown: r"\*.*\*|`.*`",
        text.has_latex: r"\\(begin|end)\{.*\}|\$.*\$",
        text.has_latex_loose: r"\\|\$.*\$",
    }
    actual_df = texts_frame(spark, texts).select(
        "text", *(flag_fn("text") for flag_fn in patterns)
    )
    assert_same_rows(
        actual_df,
        [
            (value, *(bool(re.search(pattern, value)) for pattern in patterns.values()))
            for value in texts
        ],
    )


def test_unclosed_markup_is_processed_in_linear_time(spark):
    start_time = time.monotonic()
    formats_df = texts_frame(spark, ["<" * 1_000_000, "\\begin{" * 200_000]).select(
        text.format_class("text")
    )
    assert collect_sorted_rows(formats_df) == [("None",), ("None",)]
    assert time.monotonic() - start_time < 30


def test_emoji_detection_in_texts_and_tokens(spark):
    cases = [
        ("😀", True, True),
        ("©", True, True),
        ("🏽", True, True),
        ("🇫🇷", True, False),
        ("1\ufe0f\u20e3", True, False),
        ("#\u20e3", True, False),
        ("🇫 🇷", False, False),
        ("a\u20e3", False, False),
        ("1 # *", False, False),
        ("боль → 中", False, False),
    ]
    texts_df = texts_frame(spark, [case[0] for case in cases])
    assert_same_rows(
        texts_df.select("text", text.has_emoji("text"), text.is_emoji("text")), cases
    )


def test_profile_of_example_texts(spark):
    profile = profiling.full_profile(texts_frame(spark, EXAMPLE_TEXTS), k=4).first()
    assert profile[:8] == (8, 11.75, 21, 5, 1, 2, 3, 2)
    assert (profile.top_tokens, profile.top_counts) == (
        ["*", "b", "😀", "<"],
        [6, 3, 3, 2],
    )
    assert profile.rare_tokens == ["/", "bad", "took", "x"]


def test_each_text_has_one_format_class(spark):
    formats_df = profiling.with_format_flags(texts_frame(spark, EXAMPLE_TEXTS)).select(
        "row_id", "format_class"
    )
    assert_same_rows(
        formats_df,
        enumerate(["HTML", "Markdown", "None", "Emoji", None, "None", "None", "LaTeX"]),
    )


def test_first_occurrence_rank_is_correct_beyond_one_million_tokens(spark):
    posts_df = texts_frame(spark, ["a " * 2**20 + "z y", "b y z"])
    ranks_df = frequency_table(posts_df).select("token", "first_rank")
    assert_same_rows(ranks_df, [("a", 1), ("z", 2), ("y", 3), ("b", 4)])


def test_histogram_bins_are_half_open_except_the_last(spark):
    bins_df = histogram(frequencies(spark.range(11), F.col("id")), 5)
    assert_same_rows(
        bins_df,
        [
            (0, 0.0, 2.0, 2),
            (1, 2.0, 4.0, 2),
            (2, 4.0, 6.0, 2),
            (3, 6.0, 8.0, 2),
            (4, 8.0, 10.0, 3),
        ],
    )


def test_constant_column_uses_middle_bin_and_has_no_density_curve(spark):
    counts_df = frequencies(
        literal_frame(spark, [[7], [7], [None]], "value int"), F.col("value")
    )
    assert_same_rows(histogram(counts_df, 50).where("n > 0"), [(25, 7.0, 7.02, 2)])
    assert collect_sorted_rows(density_curve(counts_df)) == []


def test_histogram_spans_full_integer_range(spark):
    counts_df = frequencies(
        literal_frame(spark, [[-(2**31)], [0], [2**31 - 1]], "value int"),
        F.col("value"),
    )
    assert_same_rows(
        histogram(counts_df, 30).where("n > 0").select("bin"), [[0], [15], [29]]
    )
