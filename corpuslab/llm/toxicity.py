"""Score toxicity with a linear model on character n-grams scaled by naive Bayes log-count ratios.

The scaling follows Wang and Manning (2012). Character n-grams are language-agnostic, need no tokenizer, and still
match inflected or misspelt words.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from corpuslab.llm.batches import map_text_batches, sorted_distinct
from corpuslab.llm.documents import text_or_empty
from corpuslab.llm.logistic import fit_logistic, fit_packed_logistic
from corpuslab.models.packing import BLOCK_SCHEMA, pack_block
from corpuslab.sources.scratch import staged, temporary_tables

THRESHOLD = 0.3
PENALTY = 1.0
# Critical value of the likelihood-ratio statistic (G-test) at p = 0.001.
MIN_EVIDENCE = 10.83
PRIOR_TOXIC_SHARE = 0.1
# More examples make more n-grams significant, so non-zero vector entries grow much faster than the row count. MLlib
# keeps them on the heap; above this limit, about 200 MB, they are streamed from disk instead.
MAX_ENTRIES_IN_MEMORY = 1 << 24

_VECTORS_PER_TASK = 50_000
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_PUNCTUATION_TO_SPACE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
)


@dataclass(frozen=True)
class CharacterNgrams:
    """Hashes n-grams into ``2 ** bits`` buckets after lowercasing the text and replacing ASCII punctuation with spaces."""

    shortest: int = 4
    longest: int = 6
    bits: int = 22

    def buckets(self, text: str) -> np.ndarray:
        """Return the hash bucket of every n-gram, including duplicates."""
        normalized = (
            f" {text.lower()} ".encode().translate(_PUNCTUATION_TO_SPACE).decode()
        )
        code_points = np.frombuffer(normalized.encode("utf-32-le"), np.uint32)
        hashes = np.ones(len(code_points) + 1, np.uint64)
        bucket_arrays = []
        for length in range(1, self.longest + 1):
            hashes = (hashes[:-1] + code_points[length - 1 :]) * _HASH_MULTIPLIER
            if length >= self.shortest:
                bucket_arrays.append((hashes >> (64 - self.bits)).astype(np.int32))
        return np.concatenate(bucket_arrays)

    def held(
        self, texts: pa.Array, selected_buckets: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield the buckets present in each text, as indices into the sorted ``selected_buckets``."""
        is_selected = np.zeros(1 << self.bits, bool)
        is_selected[selected_buckets] = True
        for text in texts:
            buckets = self.buckets(text.as_py())
            yield np.searchsorted(
                selected_buckets, sorted_distinct(buckets[is_selected.take(buckets)])
            )


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model over sorted ``buckets``. Each bucket present in a text adds its weight to the log-odds once."""

    ngrams: CharacterNgrams
    buckets: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, documents: DataFrame) -> DataFrame:
        """Add a ``toxicity`` score from 0 to 1 to ``documents``, computed only from each row's full text.

        Rows are scored independently, without a shuffle. A null or empty text is scored on the bias alone.
        """
        broadcast = documents.sparkSession.sparkContext.broadcast(
            (self.buckets, self.weights)
        )
        ngrams, bias = self.ngrams, self.bias

        @F.arrow_udf("double")
        def sum_weights(texts: pa.Array) -> pa.Array:
            buckets, weights = broadcast.value
            return pa.array(
                [weights[indices].sum() for indices in ngrams.held(texts, buckets)],
                pa.float64(),
            )

        return documents.withColumn(
            "toxicity", 1 / (1 + F.exp(-bias - sum_weights(text_or_empty(documents))))
        )


def train_toxicity_model(
    examples: DataFrame,
    ngrams: CharacterNgrams = CharacterNgrams(),
    min_evidence: float = MIN_EVIDENCE,
    penalty: float = PENALTY,
) -> ToxicityModel:
    """Fit a model on ``examples``, which has ``text`` and ``label`` columns (1 for toxic, 0 for clean).

    An n-gram's log-count ratio is treated as 0 unless its likelihood-ratio statistic reaches ``min_evidence``.
    Without this feature selection, thousands of noisy ratios in a long text would outweigh a single insult.

    Rows with any other label are ignored, and texts are deduplicated per label. If a class is missing or no n-gram
    is significant, the model predicts the toxic base rate for every text.
    """
    labelled = examples.select(
        text_or_empty(examples).alias("text"), examples["label"].cast("int")
    )
    with temporary_tables(examples.sparkSession):
        deduped = staged(
            labelled.where("label IN (0, 1)").distinct(), "toxicity-examples"
        )
        n_examples, n_toxic = deduped.selectExpr(
            "count(*)", "count_if(label = 1)"
        ).first()
        buckets, ratios, doc_freqs = _log_count_ratios(deduped, ngrams, min_evidence)
        if not len(buckets):
            base_rate = (n_toxic + PRIOR_TOXIC_SHARE) / (n_examples + 1)
            return ToxicityModel(
                ngrams, buckets, ratios, math.log(base_rate / (1 - base_rate))
            )

        if doc_freqs.sum() > MAX_ENTRIES_IN_MEMORY:
            return _fit_from_packed_blocks(
                deduped, ngrams, buckets, ratios, doc_freqs, penalty / n_examples
            )
        vectors = staged(
            _scaled_vectors(deduped, ngrams, buckets, ratios), "toxicity-vectors"
        )
        lr_model = fit_logistic(
            vectors.coalesce(math.ceil(n_examples / _VECTORS_PER_TASK)),
            penalty / n_examples,
        )
    return ToxicityModel(
        ngrams, buckets, lr_model.coefficients.toArray() * ratios, lr_model.intercept
    )


def _fit_from_packed_blocks(
    examples: DataFrame,
    ngrams: CharacterNgrams,
    buckets: np.ndarray,
    ratios: np.ndarray,
    doc_freqs: np.ndarray,
    penalty_per_row: float,
) -> ToxicityModel:
    """Fit the same regression as on ``_scaled_vectors``, using packed blocks that store only bucket presence."""
    # Ordering features by descending frequency keeps the deltas between a text's indices small, so they compress well.
    frequency_order = np.argsort(-doc_freqs, kind="stable")
    ranks = np.argsort(frequency_order).astype(np.int32)
    broadcast = examples.sparkSession.sparkContext.broadcast((buckets, ranks + 1))

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        selected_buckets, feature_ids = broadcast.value
        for batch in batches:
            features = [
                np.sort(feature_ids[indices])
                for indices in ngrams.held(batch["text"], selected_buckets)
            ]
            lengths = np.fromiter(map(len, features), int)
            yield pack_block(
                np.concatenate(features),
                lengths,
                batch["label"].to_numpy(),
                np.ones(len(features)),
            )

    blocks = map_text_batches(examples, pack_batches, BLOCK_SCHEMA)
    coefficients, bias = fit_packed_logistic(
        blocks, ratios[frequency_order], penalty_per_row
    )
    return ToxicityModel(ngrams, buckets, coefficients[ranks] * ratios, bias)


def _log_count_ratios(
    examples: DataFrame, ngrams: CharacterNgrams, min_evidence: float
) -> tuple[np.ndarray, ...]:
    """Return the significant buckets, their toxic-to-clean log-count ratios and their document frequencies."""

    def count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros((2, 1 << ngrams.bits), np.int32)
        for batch in batches:
            for text, label in zip(
                batch["text"].to_pylist(), batch["label"].to_pylist()
            ):
                doc_freqs[label][sorted_distinct(ngrams.buckets(text))] += 1
        seen = np.flatnonzero(doc_freqs.any(axis=0)).astype(np.int32)
        yield pa.record_batch(
            {"bucket": seen, "clean": doc_freqs[0][seen], "toxic": doc_freqs[1][seen]}
        )

    sum_exprs = (F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    partial_counts = map_text_batches(
        examples, count_buckets, "bucket int, clean int, toxic int"
    )
    counts = staged(partial_counts.groupBy("bucket").agg(*sum_exprs), "toxicity-counts")
    total_clean, total_toxic = counts.agg(*sum_exprs).first()
    if not total_clean or not total_toxic:
        return np.zeros(0, np.int32), np.zeros(0), np.zeros(0, int)

    clean = F.col("clean")
    toxic = F.col("toxic")
    toxic_rate = total_toxic / (total_clean + total_toxic)

    def g_test_term(observed: Column, expected_rate: float) -> Column:
        return F.coalesce(
            2 * observed * F.log(observed / ((clean + toxic) * expected_rate)),
            F.lit(0.0),
        )

    # Smooth with one pseudo-count, split between the classes in proportion to their total n-gram counts.
    ratio = F.log((toxic + toxic_rate) / toxic_rate) - F.log(
        (clean + 1 - toxic_rate) / (1 - toxic_rate)
    )
    significant = counts.where(
        g_test_term(toxic, toxic_rate) + g_test_term(clean, 1 - toxic_rate)
        >= min_evidence
    )
    table = (
        significant.select(
            "bucket", ratio.alias("ratio"), (clean + toxic).alias("holders")
        )
        .toArrow()
        .sort_by("bucket")
    )
    return (
        table["bucket"].to_numpy(),
        table["ratio"].to_numpy(),
        table["holders"].to_numpy(),
    )


def _scaled_vectors(
    examples: DataFrame,
    ngrams: CharacterNgrams,
    buckets: np.ndarray,
    ratios: np.ndarray,
) -> DataFrame:
    broadcast = examples.sparkSession.sparkContext.broadcast((buckets, ratios))

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        selected_buckets, scales = broadcast.value
        for batch in batches:
            indices_per_text = list(ngrams.held(batch["text"], selected_buckets))
            # These fields match MLlib's storage format for sparse vectors.
            fields = {
                "type": np.zeros(len(batch), np.int8),
                "size": np.full(len(batch), len(selected_buckets), np.int32),
                "indices": pa.array(
                    [indices.astype(np.int32) for indices in indices_per_text],
                    pa.list_(pa.int32()),
                ),
                "values": pa.array(
                    [scales[indices] for indices in indices_per_text],
                    pa.list_(pa.float64()),
                ),
            }
            yield pa.record_batch(
                {
                    "label": batch["label"],
                    "features": pa.record_batch(fields).to_struct_array(),
                }
            )

    return map_text_batches(
        examples,
        vectorize,
        StructType().add("label", "integer").add("features", VectorUDT()),
    )
