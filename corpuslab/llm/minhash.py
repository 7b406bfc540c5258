"""Compute b-bit MinHash signatures from the word shingles of texts (Li and König, 2010)."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_128_hexdigest

from corpuslab.llm.batches import map_text_batches, mix_hash64, utf8_values
from corpuslab.llm.documents import KEY_FIELD
from corpuslab.llm.hamming import HammingIndex
from corpuslab.llm.shingles import shingle_hashes

MAX_FALSE_NEGATIVE_RATE = 1e-4

_SHINGLE_BATCH_SIZE = 512


def false_negative_rate(index: HammingIndex, similarity: float) -> float:
    """Return the probability that two sets with this Jaccard similarity have signatures beyond the index's radius."""
    n = index.length
    distances = range(index.radius + 1, n + 1)
    return sum(
        math.comb(n, k) * (1 - similarity) ** k * similarity ** (n - k)
        for k in distances
    )


def choose_hamming_index(similarity: float) -> HammingIndex:
    """Return the index with the longest chunks, and so the smallest buckets, within ``MAX_FALSE_NEGATIVE_RATE``."""
    for chunk_length in range(HammingIndex.chunk_length, 1, -1):
        if (
            false_negative_rate(
                index := HammingIndex(chunk_length=chunk_length), similarity
            )
            <= MAX_FALSE_NEGATIVE_RATE
        ):
            return index
    raise ValueError(f"a similarity of {similarity} is too low to search for")


def compute_minhash_sketches(
    texts: DataFrame, shingle_words: int, index: HammingIndex
) -> DataFrame:
    """Return each text's ``key``, ``n_shingles``, 128-bit shingle set ``fingerprint`` and MinHash ``signature``."""
    # Multiplying by an odd number permutes the 32-bit integers.
    permutations = (
        mix_hash64(np.arange(1, index.length + 1, dtype=np.uint64)).astype(np.uint32)
        | 1
    )

    def compute_min_hashes(shingles: np.ndarray) -> np.ndarray:
        min_hashes = np.full(index.length, 0xFFFFFFFF, np.uint32)
        hashes = (shingles >> 32).astype(np.uint32)
        for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
            permuted = (
                permutations[:, None] * hashes[start : start + _SHINGLE_BATCH_SIZE]
            )
            np.minimum(min_hashes, permuted.min(axis=1), out=min_hashes)
        return min_hashes

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [
                shingle_hashes(text, shingle_words)
                for text in utf8_values(batch["text"])
            ]
            symbols = mix_hash64(
                np.concatenate(list(map(compute_min_hashes, sets)), dtype=np.uint64)
            ) >> (64 - index.bits)
            offsets = np.arange(len(sets) + 1) * index.n_chunks
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "n_shingles": list(map(len, sets)),
                    "fingerprint": list(map(xxh3_128_hexdigest, sets)),
                    "signature": pa.ListArray.from_arrays(offsets, index.pack(symbols)),
                }
            )

    return map_text_batches(
        texts,
        sketch_batches,
        f"{KEY_FIELD}, n_shingles bigint, fingerprint string, signature array<bigint>",
    )
