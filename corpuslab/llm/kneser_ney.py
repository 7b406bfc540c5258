"""An interpolated modified Kneser-Ney language model (Chen and Goodman, 1998) stored in sharded tables.

Symbols are UTF-8 bytes, so the model is language-independent, has no out-of-vocabulary words, and packs each n-gram
into one integer: the last symbol in the lowest byte and the context in the higher bytes. An n-gram has at most 256
one-symbol extensions, so no join or window here can have a hot key.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpuslab.llm.batches import flatten_bytes, map_text_batches
from corpuslab.llm.documents import eager, text_or_empty
from corpuslab.sources.scratch import staged

ORDER = 5
MAX_ORDER = 7
# Sentinel bytes that never occur in UTF-8. START pads the beginning of a text and is never predicted; END ends it.
START, END = 0xFE, 0xFF
N_SYMBOLS = 255
# Discounts for counts of 1, 2 and 3 or more, used when there is too little training data to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

_NGRAMS_PER_TASK = 1 << 21


def byte_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams ending at each byte and at each end marker, and the offsets that delimit the texts."""
    padded = pc.binary_join_element_wise(
        bytes([START]) * MAX_ORDER, texts.cast(pa.binary()), bytes([END]), b""
    )
    data, offsets = flatten_bytes(padded)
    byte_windows = np.ndarray(len(data) - MAX_ORDER, ">i8", data, strides=1)
    ngrams = (byte_windows & _byte_mask(order))[data[MAX_ORDER:] != START]
    return ngrams, offsets - MAX_ORDER * np.arange(len(offsets))


def count_ngrams(documents: DataFrame, order: int) -> DataFrame:
    """Return the ``count`` of each ``ngram`` in the full texts, pre-aggregating within each task before the shuffle."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ngrams = counts = np.zeros(0, np.int64)
        for batch in batches:
            batch_ngrams, batch_counts = np.unique(
                byte_ngrams(batch["text"], order)[0], return_counts=True
            )
            ngrams, counts = _sum_by_key(
                np.concatenate([ngrams, batch_ngrams]),
                np.concatenate([counts, batch_counts]),
            )
            if len(ngrams) > _NGRAMS_PER_TASK:
                yield pa.record_batch({"ngram": ngrams, "count": counts})
                ngrams, counts = ngrams[:0], counts[:0]
        yield pa.record_batch({"ngram": ngrams, "count": counts})

    partial_counts = map_text_batches(
        documents.select(text_or_empty(documents).alias("text")),
        count_partition,
        "ngram bigint, count bigint",
    )
    return partial_counts.groupBy("ngram").agg(F.sum("count").alias("count"))


@dataclass(frozen=True)
class KneserNeyModel:
    """The discounted probability (``share``) and context ``backoff`` weight per observed ``length`` and ``ngram``."""

    order: int
    table: DataFrame

    def probabilities(self, ngrams: DataFrame) -> DataFrame:
        """Return the conditional ``probability`` of the last symbol of each distinct ``ngram`` of the model's order."""
        lengths = range(1, self.order + 1)
        contexts = self.table.select(
            "length", _ngram_context().alias("context"), "backoff"
        ).distinct()
        terms = (
            _distinct_suffixes(ngrams, lengths)
            .join(self.table.drop("backoff"), ["length", "ngram"], "left")
            .withColumn("context", _ngram_context())
            .join(contexts, ["length", "context"], "left")
        )
        # An unseen context backs off entirely to the next lower order.
        terms = staged(
            terms.drop("context").fillna({"share": 0.0, "backoff": 1.0}), "ngram-terms"
        )

        interpolated = terms.where("length = 1").selectExpr(
            "ngram", f"share + backoff / {N_SYMBOLS} AS probability"
        )
        for length in lengths[1:]:
            level = terms.where(F.col("length") == length).withColumn(
                "suffix", _ngram_suffix(length - 1)
            )
            level = level.join(interpolated.toDF("suffix", "shorter"), "suffix")
            interpolated = level.selectExpr(
                "ngram", "share + backoff * shorter AS probability"
            )
        return interpolated


def train_kneser_ney(trusted: DataFrame, order: int = ORDER) -> KneserNeyModel:
    """Train on the full text of every ``trusted`` row, including duplicates. Empty input gives a uniform model."""
    if not 2 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be from 2 to {MAX_ORDER}")
    return KneserNeyModel(order, _model_table(trusted, order))


@eager
def _model_table(trusted: DataFrame, order: int) -> DataFrame:
    highest_order = staged(count_ngrams(trusted, order), "trusted-ngrams")
    # Lower orders use continuation counts: the number of distinct symbols that precede the n-gram.
    suffixes = _distinct_suffixes(highest_order, range(2, order + 1))
    lower_order = suffixes.selectExpr(
        "length - 1 AS length", "ngram & (shiftleft(1L, 8 * length - 8) - 1) AS ngram"
    )
    counts = (
        lower_order.groupBy("length", "ngram")
        .count()
        .unionByName(highest_order.withColumn("length", F.lit(order)))
    )
    counts = staged(counts, "ngram-counts")

    count_of_counts = (
        counts.where("count <= 4")
        .groupBy("length", "count")
        .agg(F.count("*"))
        .collect()
    )
    discounts = [
        estimate_discounts(
            {
                count: n
                for ngram_length, count, n in count_of_counts
                if ngram_length == length
            }
        )
        for length in range(1, order + 1)
    ]
    row_discounts = F.lit([list(values) for values in discounts])[F.col("length") - 1]
    bucket = F.least("count", F.lit(3)).cast("int") - 1
    context_window = Window.partitionBy("length", _ngram_context())
    total = F.sum("count").over(context_window)
    discount_mass = sum(
        row_discounts[i] * F.count_if(bucket == i).over(context_window)
        for i in range(3)
    )
    return counts.select(
        "length",
        "ngram",
        ((F.col("count") - row_discounts[bucket]) / total).alias("share"),
        (discount_mass / total).alias("backoff"),
    )


def estimate_discounts(count_of_counts: Mapping[int, int]) -> tuple[float, ...]:
    """Estimate discounts for counts of 1, 2 and 3 or more from the number of n-grams with each count from 1 to 4."""
    if len(n := count_of_counts) < 4:
        return FALLBACK_DISCOUNTS
    base = n[1] / (n[1] + 2 * n[2])
    discounts = tuple(
        count - (count + 1) * base * n[count + 1] / n[count] for count in (1, 2, 3)
    )
    return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS


def _byte_mask(length: int) -> int:
    return (1 << 8 * length) - 1


def _ngram_context() -> Column:
    return F.shiftright("ngram", 8)


def _ngram_suffix(length: int) -> Column:
    return F.col("ngram").bitwiseAND(_byte_mask(length))


def _distinct_suffixes(ngrams: DataFrame, lengths: range) -> DataFrame:
    suffixes = (
        F.struct(F.lit(length).alias("length"), _ngram_suffix(length).alias("ngram"))
        for length in lengths
    )
    return ngrams.select(F.inline(F.array(*suffixes))).distinct()


def _sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    group_starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
    return keys[order[group_starts]], np.add.reduceat(counts[order], group_starts)
