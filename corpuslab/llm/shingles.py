"""Build the word shingle sets used to measure document similarity."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from corpuslab.llm.batches import map_text_batches, sorted_distinct, utf8_values
from corpuslab.llm.joins import skew_join_corpus

SHINGLE_WORDS = 5
MIN_PERCENT = 80

_WORD_MULTIPLIER = 0x9E3779B97F4A7C15


def validate_similarity_params(shingle_words: int, min_percent: int) -> None:
    """Raise ``ValueError`` if the shingle size or similarity threshold is out of range."""
    if shingle_words < 1 or not 0 < min_percent <= 100:
        raise ValueError(
            "a shingle needs a word, and the similarity must be from 1 to 100 percent"
        )


def shingle_hashes(text: bytes, shingle_words: int) -> np.ndarray:
    """Return the sorted 64-bit hashes of a text's distinct shingles.

    Words are split on ASCII whitespace, and ASCII letters are lowercased. A text with at least one word but fewer
    than ``shingle_words`` yields a single shingle.
    """
    word_hashes = np.fromiter(map(xxh3_64_intdigest, text.lower().split()), np.uint64)
    hashes = word_hashes
    for offset in range(1, min(shingle_words, len(word_hashes))):
        hashes = hashes[:-1] * _WORD_MULTIPLIER + word_hashes[offset:]
    return sorted_distinct(hashes)


def shingle_sets(texts: DataFrame, nodes: DataFrame, shingle_words: int) -> DataFrame:
    """Join the materialized ``nodes`` to ``texts`` on ``key`` and replace the key with the text's ``shingles``."""

    def add_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [
                shingle_hashes(text, shingle_words).view(np.int64)
                for text in utf8_values(batch["text"])
            ]
            yield batch.drop_columns("text").append_column(
                "shingles", pa.array(sets, pa.list_(pa.int64()))
            )

    node_texts = skew_join_corpus(texts, nodes, "key").drop("key").distinct()
    return map_text_batches(
        node_texts,
        add_shingles,
        f"{node_texts.drop('text').schema.toDDL()}, shingles array<bigint>",
    )
