"""Tokenization settings for model input."""

from dataclasses import asdict, dataclass, replace
from typing import Self

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from corpuslab.functions.text import tokenize
from corpuslab.settings import MAX_TOKENS
from corpuslab.sources import files, versions

_SETTINGS_FILE = "encoder.json"


@dataclass(frozen=True)
class TextEncoder:
    """Converts text to input tokens. It is saved with the model so that training and scoring tokenize identically.

    ``max_tokens`` is the maximum input length, or ``None`` for no truncation. With ``presence``, tokens are
    deduplicated within each text.
    """

    max_tokens: int | None = MAX_TOKENS
    lowercase: bool = False
    presence: bool = False

    def tokens(self, text: Column | str = "text") -> Column:
        """Return the model's input tokens for a text."""
        tokens = tokenize(F.lower(text) if self.lowercase else text)
        if self.max_tokens is not None:
            tokens = F.slice(tokens, 1, self.max_tokens)
        return F.array_distinct(tokens) if self.presence else tokens

    def distinct_tokens(self, text: Column | str = "text") -> Column:
        """Return the distinct input tokens for a text."""
        return replace(self, presence=True).tokens(text)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the encoder as a new version at ``path``."""
        with versions.new_version(spark, path) as version_dir:
            files.write_json(spark, f"{version_dir}/{_SETTINGS_FILE}", asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the encoder saved at ``path``; raises ``FileNotFoundError`` if there is none."""
        return cls(
            **files.read_json(
                spark, f"{versions.current_version(spark, path)}/{_SETTINGS_FILE}"
            )
        )


TOKEN_COUNTS = TextEncoder()
TOKEN_PRESENCE = TextEncoder(presence=True)
CASELESS_PRESENCE = TextEncoder(lowercase=True, presence=True)
WHOLE_TEXT = replace(CASELESS_PRESENCE, max_tokens=None)
