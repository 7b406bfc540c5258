"""Tests for PII detection against a Python regex reference. All addresses and numbers here are synthetic."""

import hashlib
import random
import re

import pytest

from corpuslab.llm.pii import CORE_RECOGNIZERS, find_personal_data, mask_personal_data
from corpuslab.llm.queries import personal_data
from tests.helpers import assert_same_rows, physical_plan
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    documents_frame,
    with_conflicting_columns,
)


def extract_digits(match: str) -> list[int]:
    return [int(character) for character in match if character.isdigit()]


def is_card(match: str) -> bool:
    luhn_sum = sum(
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(extract_digits(match)))
    )
    return 16 <= len(extract_digits(match)) <= 19 and luhn_sum % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(float, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 8 <= len(extract_digits(match)) <= 15,
    ),
}
MASKING_CASES = {
    "😀 mail ann@mail.test, é 10.0.0.1.": "😀 mail [EMAIL], é [IP].",
    "4111 1111 1111 1111 but not 4111 1111 1111 1112": "[CARD] but not 4111 1111 1111 1112",
    "to DE89 3704 0044 0532 0130 00 NOW or GB82WEST12345698765432": "to [IBAN] NOW or [IBAN]",
    "wrong check digits GB83WEST12345698765432": "wrong check digits GB83WEST12345698765432",
    "paid with 3782 822463 10005": "paid with [PRINTED_CARD]",
    "tracking 3782 822463 10005": "tracking 3782 822463 10005",
    "10.0.0.254 4111111111111111": "[IP] [PRINTED_CARD]",
    "Call (202) 555-0100": "Call [NATIONAL_PHONE]",
    "part 202-555-0100": "part 202-555-0100",
    "call +1 (202) 555-0100": "call [PHONE]",
    "my SSN is 123-45-6789": "my SSN is [SSN]",
    "row 123-45-6789": "row 123-45-6789",
    "SSN 000-45-6789": "SSN 000-45-6789",
    "root@10.0.0.1 and 999.1.1.1": "[EMAIL] and 999.1.1.1",
}


def reference_spans(text: str | None) -> list[tuple[str, int, int]]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        if re.search("[0-9@]", text or "")
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def detect_core_pii_spans(spark, texts: list) -> list[list[tuple]]:
    rows = sorted(
        find_personal_data(documents_frame(spark, enumerate(texts))).collect()
    )
    return [
        sorted(
            (s.kind, s.start, s.end) for s in row.spans if s.kind in REFERENCE_DETECTORS
        )
        for row in rows
    ]


def test_core_spans_match_reference_on_edge_case_and_random_texts(spark):
    rng = random.Random(0)
    fragments = [
        *"@@..+- (_a😀\n",
        "1",
        "25",
        "007",
        "256",
        "a.b",
        "1.2.3",
        "+49 30",
        "4111111111111111",
        "4111-1111 ",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *MASKING_CASES,
        "a@b.c_d@e.f",
        *("".join(rng.choices(fragments, k=30)) for _ in range(2000)),
    ]
    expected = [sorted(reference_spans(text)) for text in texts]
    assert {kind for spans in expected for kind, *_ in spans} == set(
        REFERENCE_DETECTORS
    )
    assert detect_core_pii_spans(spark, texts) == expected


def test_handles_long_matches_and_high_match_counts(spark):
    texts = [
        "1" * 300_000,
        "1 " * 200_000,
        "a" * 300_000 + " @",
        "a@b" + ".c" * 100_000,
        "é a@b.c " * 20_000,
    ]
    email_spans = [("email", start, start + 5) for start in range(2, 160_000, 8)]
    assert detect_core_pii_spans(spark, texts) == [
        [],
        [],
        [],
        [("email", 0, 200_003)],
        email_spans,
    ]


def test_masking_uses_checksums_and_context(spark):
    masked = mask_personal_data(documents_frame(spark, enumerate(MASKING_CASES)))
    assert_same_rows(masked.drop("spans"), enumerate(MASKING_CASES.values()))


def test_context_words_adjust_score(spark):
    texts = [
        "version 10.0.0.1",
        "at 10.0.0.1",
        "10.0.0.1 is the Server",
        "server" + " " * 50 + "10.0.0.1",
    ]
    rows = sorted(
        find_personal_data(
            documents_frame(spark, enumerate(texts)), CORE_RECOGNIZERS
        ).collect()
    )
    assert [row.spans[0].score for row in rows] == pytest.approx([0.5, 0.7, 1.0, 0.7])


def test_context_window_extends_across_other_matches(spark):
    # These phone, social security and card numbers are synthetic test data.
    ssn_pair = "123-45-6789, 234-56-7890"
    cases = {
        "Call 202-555-0100 or 202-555-0101": "Call [NATIONAL_PHONE] or [NATIONAL_PHONE]",
        f"SSN: {ssn_pair}, {ssn_pair}": "SSN: [SSN], [SSN], [SSN], 234-56-7890",
        f"{ssn_pair}, {ssn_pair} (SSN)": "123-45-6789, [SSN], [SSN], [SSN] (SSN)",
        f"SSN {'😀' * 22} {ssn_pair}": f"SSN {'😀' * 22} [SSN], [SSN]",
        f"SSN {'😀' * 23} {ssn_pair}": f"SSN {'😀' * 23} [SSN], 234-56-7890",
        f"{ssn_pair} {'é' * 22} SSN": f"[SSN], [SSN] {'é' * 22} SSN",
        f"{ssn_pair} {'é' * 23} SSN": f"123-45-6789, [SSN] {'é' * 23} SSN",
        "tracking 3782 822463 10005, 3782 822463 10005": "tracking 3782 822463 10005, 3782 822463 10005",
    }
    masked = mask_personal_data(documents_frame(spark, enumerate(cases)))
    assert_same_rows(masked.drop("spans"), enumerate(cases.values()))


def test_preserves_edge_case_rows_and_conflicting_columns(spark):
    documents = with_conflicting_columns(
        documents_frame(spark, EDGE_CASE_ROWS)
    ).selectExpr("*", "1 AS spans")
    assert_same_rows(
        mask_personal_data(documents),
        [(*row, *CONFLICTING_COLUMN_NAMES, []) for row in EDGE_CASE_ROWS],
    )
    assert mask_personal_data(documents.limit(0)).isEmpty()


def test_sample_corpus_matches_reference(spark, sample_dir, sample_texts):
    actual = personal_data(spark, sample_dir)
    assert not re.search("Python|Arrow", physical_plan(actual))
    rows = actual.collect()
    assert len(rows) == len(sample_texts)
    for doc_id, *counts, digest, spans in rows:
        expected = reference_spans(sample_texts[doc_id])
        serialized = [":".join(map(str, span)) for span in expected]
        assert counts == [
            sum(span[0] == kind for span in expected) for kind in REFERENCE_DETECTORS
        ]
        assert digest == hashlib.sha256(
            ",".join(serialized).encode()
        ).hexdigest() and spans.startswith(",".join(serialized))


def test_overwrites_existing_output_column(spark):
    # The email address is synthetic.
    documents = documents_frame(spark, [(1, "write to a@b.test"), (2, None)])
    assert_same_rows(
        find_personal_data(documents.selectExpr("*", "'old' AS spans")),
        find_personal_data(documents),
    )
