"""Detect and mask PII. Regexes find candidate spans, validators check them, and context words adjust the score.

Detection is a single row-level expression of built-in Spark functions, so it needs no shuffle.
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpuslab.llm.documents import text_or_empty
from corpuslab.llm.expressions import let, matches, prefix_scan

MIN_SCORE = 0.5
CONTEXT_CHARACTERS = 40
CONTEXT_BONUS = 0.3
NEGATIVE_CONTEXT_PENALTY = 0.2
# Words suggesting that a nearby number or address is not PII.
NEGATIVE_CONTEXT_WORDS = (
    "example",
    "sample",
    "dummy",
    "version",
    "order",
    "invoice",
    "serial",
    "isbn",
    "tracking",
)

_SPANS_TYPE = "array<struct<start: int, end: int, kind: string, score: double>>"


def passes_luhn(digits: Column) -> Column:
    """Return whether a digit string passes the Luhn checksum used by payment cards."""

    def weight_digit(digit: Column, position: Column) -> Column:
        product = digit.cast("int") * (position % 2 + 1)
        return F.when(product > 9, product - 9).otherwise(product)

    terms = F.transform(F.split(F.reverse(digits), ""), weight_digit)
    return F.aggregate(terms, F.lit(0), lambda total, term: total + term) % 10 == 0


def passes_mod_97(account: Column) -> Column:
    """Return whether an IBAN, given in uppercase letters and digits, passes the mod-97 checksum."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(value > 9, 100).otherwise(10) + value) % 97

    rotated = F.regexp_replace(F.replace(account, F.lit(" ")), "^(.{4})(.*)", "$2$1")
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _make_card_validator(min_digits: int) -> Callable[[Column], Column]:
    return lambda match: let(
        _extract_digits(match),
        lambda digits: F.length(digits).between(min_digits, 19) & passes_luhn(digits),
    )


def _is_phone(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(8, 15)


def _is_ip(match: Column) -> Column:
    return F.forall(F.split(match, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_issued_ssn(match: Column) -> Column:
    return ~match.rlike("^(?:000|666|9)|-00-|-0000")


@dataclass(frozen=True)
class Recognizer:
    """Detection settings for one type of PII.

    A match of ``pattern`` that passes the ``confirm`` validator gets the base ``score``. ``CONTEXT_BONUS`` is added
    if one of ``cues`` appears nearby, and ``NEGATIVE_CONTEXT_PENALTY`` is subtracted if one of
    ``NEGATIVE_CONTEXT_WORDS`` does. ``sign`` is a cheap prefilter regex that must occur in every match, which lets
    most texts be skipped.
    """

    kind: str
    pattern: str
    score: float
    cues: tuple[str, ...]
    confirm: Callable[[Column], Column] | None = None
    sign: str = "[0-9]"


# Country codes by IBAN length.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ",
    24: "AD CZ ES MD PK RO SA SE SK TN",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC SM",
    28: "AL AZ BY CY DO GT HU LB PL",
    29: "BR EG QA UA",
    30: "JO KW MU",
    31: "MT",
}
_IBAN_FORMS = "|".join(
    f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
    for length, countries in _IBAN_COUNTRIES.items()
)

# Lookbehinds and possessive quantifiers keep matching time linear and stack depth constant for any input.
_MAILBOX = "[A-Za-z0-9._%+-]"
_EMAIL = rf"(?:\G|(?<!{_MAILBOX})){_MAILBOX}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
_DIGIT_RUN = "[0-9](?:[ -]?[0-9])++"
_INTERNATIONAL_PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
_IBAN = rf"(?=[A-Z]{{2}}[0-9])\b(?:{_IBAN_FORMS})\b"
_PRINTED_CARD = r"(?=[2-6])\b(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5})\b"
_AMERICAN_PHONE = r"(?:\([0-9]{3}\) ?|\b[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}"
_NATIONAL_PHONE = rf"(?=[(0-9])(?:{_AMERICAN_PHONE}|\b0[1-9](?:[ ./-]?[0-9]){{7,10}})\b"
_SSN = r"(?=[0-9])\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b"

# Context words for card and phone numbers in English, French, German and Spanish.
_CARD_CONTEXT_WORDS = (
    "card",
    "visa",
    "mastercard",
    "amex",
    "credit",
    "debit",
    "carte",
    "karte",
    "kreditkarte",
    "tarjeta",
)
_PHONE_CONTEXT_WORDS = (
    "phone",
    "tel",
    "call",
    "mobile",
    "fax",
    "téléphone",
    "tél",
    "telefon",
    "handy",
    "teléfono",
    "móvil",
)

# These base scores are high enough for matches to be reported regardless of context.
CORE_RECOGNIZERS = (
    Recognizer(
        "email",
        _EMAIL,
        0.9,
        ("email", "mail", "contact", "courriel", "kontakt", "correo"),
        sign="@",
    ),
    Recognizer(
        "ip",
        _IP,
        0.7,
        ("ip", "host", "server", "client", "address", "adresse", "dirección"),
        _is_ip,
    ),
    Recognizer("card", _DIGIT_RUN, 0.8, _CARD_CONTEXT_WORDS, _make_card_validator(16)),
    Recognizer("phone", _INTERNATIONAL_PHONE, 0.7, _PHONE_CONTEXT_WORDS, _is_phone),
)
RECOGNIZERS = (
    *CORE_RECOGNIZERS,
    Recognizer(
        "iban",
        _IBAN,
        0.8,
        ("iban", "account", "bank", "compte", "konto", "cuenta"),
        passes_mod_97,
    ),
    Recognizer(
        "printed_card",
        _PRINTED_CARD,
        0.5,
        _CARD_CONTEXT_WORDS,
        _make_card_validator(13),
    ),
    Recognizer("national_phone", _NATIONAL_PHONE, 0.4, _PHONE_CONTEXT_WORDS),
    Recognizer("ssn", _SSN, 0.3, ("ssn", "social security"), _is_issued_ssn),
)


def find_personal_data(
    documents: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add a ``spans`` column with the ``start``, ``end``, ``kind`` and ``score`` of each PII match.

    Spans use zero-based, end-exclusive code point offsets and are sorted by start. Each recognizer takes the leftmost
    non-overlapping matches of its pattern and drops those that fail validation or score below ``min_score``. Spans
    from ``CORE_RECOGNIZERS`` may overlap; other spans are dropped when nested inside a reported span. Rows are
    processed independently, and null or empty text has no spans.
    """
    text = text_or_empty(documents)
    spans = F.concat(
        *(_find_spans(text, recognizer, min_score) for recognizer in recognizers)
    )
    passes_prefilter = text.rlike(
        "|".join(dict.fromkeys(recognizer.sign for recognizer in recognizers))
    )
    return documents.withColumn(
        "spans",
        F.when(passes_prefilter, _drop_nested_spans(spans)).otherwise(
            F.array().cast(_SPANS_TYPE)
        ),
    )


def mask_personal_data(
    documents: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Run ``find_personal_data`` and replace each span in ``text`` with a placeholder such as ``[EMAIL]``.

    Overlapping spans are merged under the first span's placeholder. Offsets in ``spans`` still refer to the original
    text, and null text stays null.
    """
    spans = F.col("spans")

    def mask_text(characters: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(characters, start + 1, end - start), "")

        def build_masked_segment(span: Column, i: Column) -> Column:
            placeholder = F.format_string("[%s]", F.upper(span["kind"]))
            return F.when(
                span["start"] >= max_ends[i],
                F.concat(slice_text(max_ends[i], span["start"]), placeholder),
            )

        suffix = slice_text(F.element_at(max_ends, -1), F.size(characters))
        return F.concat(
            F.array_join(F.transform(spans, build_masked_segment), ""), suffix
        )

    masked_text = let(
        F.split("text", ""),
        lambda characters: let(
            _running_max_end(spans), lambda ends: mask_text(characters, ends)
        ),
    )
    spans_df = find_personal_data(documents, recognizers, min_score)
    return spans_df.withColumn(
        "text", F.when(F.size(spans) > 0, masked_text).otherwise(F.col("text"))
    )


def _find_spans(text: Column, recognizer: Recognizer, min_score: float) -> Column:
    """Return one recognizer's scored spans, computing offsets as a running sum of match and gap lengths."""

    def build_spans(candidates: Column, gaps: Column) -> Column:
        def build_span(match_info: Column, i: Column) -> Column:
            end = match_info["end"]
            score = _score_match(recognizer, match_info["before"], match_info["after"])
            if recognizer.confirm:
                score = F.when(recognizer.confirm(candidates[i]), score)
            return F.struct(
                end - F.length(candidates[i]), end, F.lit(recognizer.kind), score
            )

        ends = prefix_scan(
            F.transform(
                candidates, lambda match, i: F.length(gaps[i]) + F.length(match)
            ),
            operator.add,
        )
        before, after = _extract_match_context(candidates, gaps)
        match_infos = F.arrays_zip(ends, before, after).cast(
            "array<struct<end: int, before: string, after: string>>"
        )
        return F.filter(
            F.transform(match_infos, build_span).cast(_SPANS_TYPE),
            lambda span: span["score"] >= min_score,
        )

    def build_spans_or_empty(candidates: Column) -> Column:
        spans = let(
            F.split(text, recognizer.pattern),
            lambda gaps: build_spans(candidates, gaps),
        )
        return F.when(F.size(candidates) > 0, spans).otherwise(
            F.array().cast(_SPANS_TYPE)
        )

    return let(matches(text, recognizer.pattern), build_spans_or_empty)


def _extract_match_context(candidates: Column, gaps: Column) -> tuple[Column, Column]:
    """Return up to ``CONTEXT_CHARACTERS`` characters before and after each match, including text of other matches.

    Context is built from the matches and gaps, because a substring would rescan the text from the start per match.
    """
    context_length = F.lit(CONTEXT_CHARACTERS)

    def merge_left_context(farther: Column, nearer: Column) -> Column:
        return F.right(F.concat_ws("", farther, nearer), context_length)

    def merge_right_context(farther: Column, nearer: Column) -> Column:
        return F.left(F.concat_ws("", nearer, farther), context_length)

    leading = F.transform(
        candidates, lambda _, i: merge_left_context(F.get(candidates, i - 1), gaps[i])
    )
    trailing = F.transform(
        candidates,
        lambda _, i: merge_right_context(F.get(candidates, i + 1), gaps[i + 1]),
    )
    return prefix_scan(leading, merge_left_context), F.reverse(
        prefix_scan(F.reverse(trailing), merge_right_context)
    )


def _score_match(recognizer: Recognizer, before: Column, after: Column) -> Column:
    context = F.concat_ws("\n", before, after)

    def contains_any(words: Sequence[str]) -> Column:
        quoted = "|".join(rf"\Q{word}\E" for word in words) or "(?!)"
        return context.rlike(rf"(?iU)\b(?:{quoted})\b").cast("int")

    adjusted_score = (
        recognizer.score
        + CONTEXT_BONUS * contains_any(recognizer.cues)
        - NEGATIVE_CONTEXT_PENALTY * contains_any(NEGATIVE_CONTEXT_WORDS)
    )
    return F.round(F.least(adjusted_score, F.lit(1.0)), 4)


def _running_max_end(spans: Column) -> Column:
    """Return an array whose element i is the maximum end offset of the first i spans."""
    return prefix_scan(F.array_prepend(spans["end"], 0), F.greatest)


def _drop_nested_spans(spans: Column) -> Column:
    def is_core(span: Column) -> Column:
        return span["kind"].isin([recognizer.kind for recognizer in CORE_RECOGNIZERS])

    def build_sort_key(span: Column) -> Column:
        return F.struct(span["start"], -span["end"], ~is_core(span), span.alias("span"))

    def keep_core_or_outermost(ordered: Column, max_ends: Column) -> Column:
        return F.filter(
            ordered, lambda span, i: is_core(span) | (span["end"] > max_ends[i])
        )

    sorted_spans = F.sort_array(F.transform(spans, build_sort_key))["span"]
    return let(
        sorted_spans,
        lambda ordered: let(
            _running_max_end(ordered),
            lambda max_ends: keep_core_or_outermost(ordered, max_ends),
        ),
    )
