"""Tokenization and markup detection. All functions return null for null input."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from corpuslab.functions.emoji import any_emoji_pattern, leading_emoji_pattern

# Java's \w and \s match only ASCII, so the Unicode classes are listed explicitly.
WHITE_SPACE = r"\p{Z}\x09-\x0D\x1C-\x1F\x85"
TOKEN = rf"[\p{{L}}\p{{N}}_]+|[^{WHITE_SPACE}]"
WORD_OR_OTHER_RUN = r"(\p{L}++(?![\p{N}_]))|[\p{L}\p{N}_]++"
UNUSUAL_WHITE_SPACE = f"[{WHITE_SPACE}](?:[{WHITE_SPACE}]++|(?<! ))"
ONLY_LETTERS = r"\A\p{L}++\z"

# Each markup pattern stops at the next opening delimiter, so matching stays linear even with many unclosed ones.
HTML_TAG = r"<[^<>]*[^>]>"
EMPHASIS = r"\*[^\n*]*+\*"
INLINE_CODE = r"`[^\n`]*+`"
INLINE_MATH = r"\$[^\n$]*+\$"
LATEX_ENVIRONMENT = r"\\(?:begin|end)\{(?:[^\n}\\]++|\\(?!(?:begin|end)\{))*+\}"

FORMAT_CLASSES = ("HTML", "Markdown", "LaTeX", "Emoji", "None")


def tokenize(text: Column | str) -> Column:
    """Split text into runs of letters, digits and underscores, plus individual symbols, preserving case."""
    return F.regexp_extract_all(text, F.lit(TOKEN), 0)


def words(text: Column | str) -> Column:
    """Extract the tokens that contain only letters."""
    return F.array_remove(F.regexp_extract_all(text, F.lit(WORD_OR_OTHER_RUN), 1), "")


def is_word(token: Column | str) -> Column:
    """Check whether a token contains only letters."""
    return F.rlike(token, F.lit(ONLY_LETTERS))


def is_emoji(token: Column | str) -> Column:
    """Check whether a token starts with an emoji character."""
    return F.rlike(token, F.lit(leading_emoji_pattern()))


def collapse_white_space(text: Column | str) -> Column:
    """Collapse consecutive whitespace to a single space and trim both ends."""
    return F.trim(F.regexp_replace(text, UNUSUAL_WHITE_SPACE, " "))


def _has_markup(text: Column | str, delimiter: str, pattern: str) -> Column:
    """Match ``pattern`` after a much cheaper substring check for ``delimiter``, which most texts lack."""
    return F.contains(text, F.lit(delimiter)) & F.rlike(text, F.lit(pattern))


def has_html(text: Column | str) -> Column:
    """Check whether the text has any content between ``<`` and ``>``, including across lines."""
    return _has_markup(text, "<", HTML_TAG)


def has_markdown(text: Column | str) -> Column:
    """Check whether any line contains two asterisks or two backticks."""
    return _has_markup(text, "*", EMPHASIS) | _has_markup(text, "`", INLINE_CODE)


def has_latex(text: Column | str) -> Column:
    """Check whether any line opens or closes a LaTeX environment or contains two dollar signs."""
    return _has_markup(text, "\\", LATEX_ENVIRONMENT) | _has_markup(
        text, "$", INLINE_MATH
    )


def has_latex_loose(text: Column | str) -> Column:
    """Check whether the text contains any backslash, or two dollar signs on the same line."""
    return F.contains(text, F.lit("\\")) | _has_markup(text, "$", INLINE_MATH)


def has_emoji(text: Column | str) -> Column:
    """Check whether the text contains an emoji character, flag or keycap."""
    has_non_ascii = F.octet_length(text) > F.length(text)
    return has_non_ascii & F.rlike(text, F.lit(any_emoji_pattern()))


def format_class(text: Column | str) -> Column:
    """Classify the text as the first matching format in ``FORMAT_CLASSES``."""
    html, markdown, latex, emoji, plain = FORMAT_CLASSES
    return (
        F.when(has_html(text), html)
        .when(has_markdown(text), markdown)
        .when(has_latex(text), latex)
        .when(has_emoji(text), emoji)
        .when(F.isnotnull(text), plain)
    )
