"""Small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslab.operators.frames import literal_frame

SYLLABLES = ("ta", "ren", "mo", "li", "su", "den", "ka", "vor", "pi", "nel", "ost", "é")
FUNCTION_WORDS = ("the", "of", "and", "to", "in", "is")
# Column names that operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "key",
    "places",
    "words",
    "node",
    "count",
    "hash",
    "serial",
    "kept",
    "label",
    "start",
    "a.b",
)


def generate_words(seed: int, n_words: int) -> list[str]:
    """Generate synthetic words, about a third of which are function words."""
    rng = random.Random(seed)
    return [
        (
            rng.choice(FUNCTION_WORDS)
            if rng.random() < 0.33
            else "".join(rng.choices(SYLLABLES, k=3))
        )
        for _ in range(n_words)
    ]


def prose(seed: int, n_lines: int = 8) -> str:
    """Generate text with one twelve-word sentence per line."""
    return "\n".join(
        " ".join(generate_words(seed * 100_003 + line, 12)).capitalize() + "."
        for line in range(n_lines)
    )


def junk(seed: int) -> str:
    """Generate low-quality text by corrupting prose in one of three ways."""
    corrupt_word = (lambda word: f"{word.upper()}!!", "{}$$$".format, "{} |".format)[
        seed % 3
    ]
    return " ".join(map(corrupt_word, prose(seed).split()))


def templated_pages(n_pages: int, n_slots: int = 15, n_values: int = 12) -> list[str]:
    """Generate pages from a 300-word template, filling each evenly spaced slot with one of ``n_values`` values."""
    rng = random.Random(4)
    template = [f"t{pos}" for pos in range(300)]
    stride = 300 // n_slots
    return [
        " ".join(
            f"v{rng.randrange(n_values)}" if pos % stride == 9 else word
            for pos, word in enumerate(template)
        )
        for _ in range(n_pages)
    ]


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "two words",
    "ÀB àb İ\u00a0x\u2028y\x85z \x00 😀😀 e\u0301 日本語 <|endoftext|>  it's  42\n\n",
    "a b c a b c a b\r\na b c a b c a b\r\n\n \n \nx",
    "x" * 100_000,
    "ha " * 5000,
    prose(1, n_lines=2000),
]
# Null IDs, a duplicate row, and two different texts with the same ID.
EDGE_CASE_ROWS = [
    (None, prose(2)),
    (None, None),
    (7, prose(3)),
    (7, prose(3)),
    (8, prose(4)),
    (8, prose(5)),
]


def documents_frame(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` rows."""
    return literal_frame(spark, rows, "doc_id bigint, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a literal column for each of ``CONFLICTING_COLUMN_NAMES``, using the column name as its value."""
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES})
