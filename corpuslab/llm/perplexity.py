"""Filter out documents whose perplexity under a model of trusted text far exceeds that of held-out trusted text."""

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpuslab.llm.batches import map_text_batches
from corpuslab.llm.documents import (
    KEY_FIELD,
    eager,
    select_keyed_texts,
    language,
    text_or_empty,
)
from corpuslab.llm.joins import skew_join_corpus
from corpuslab.llm.kneser_ney import (
    ORDER,
    KneserNeyModel,
    byte_ngrams,
    count_ngrams,
    train_kneser_ney,
)
from corpuslab.sources.scratch import staged

QUANTILES = (0.25, 0.75)
IQR_MULTIPLIER = 3.0
MIN_RATIO = 1.1
# One in this many trusted texts is held out from training, to measure how the model scores unseen good text.
REFERENCE_SPLIT_MODULUS = 5
MIN_REFERENCE_TEXTS = 4
# Approximate cost (negative log-likelihood) of one long name, number or code, in nats.
ALLOWANCE = 100.0
MAX_HOT_NGRAMS = 1 << 20

# Costs are fixed-point integers with this many units per nat, so sums do not depend on partitioning.
_COST_SCALE = 1 << 24
_BINS_PER_NAT = 1000


def compute_perplexities(
    documents: DataFrame, model: KneserNeyModel, max_hot_ngrams: int = MAX_HOT_NGRAMS
) -> DataFrame:
    """Return each row's ``key``, ``doc_id``, ``lang``, ``n_ngrams`` and per-byte ``perplexity`` (null without text).

    The distinct n-grams of the corpus are joined with the model's shards to get their costs. The most frequent, up to
    ``max_hot_ngrams``, would be hot keys in a join with the documents, so their costs are broadcast instead. All
    others are joined. The result does not depend on this cutoff.
    """
    return _scored(
        _with_reference_flag(documents, is_reference=False), model, max_hot_ngrams
    ).drop("is_reference")


def compute_language_thresholds(
    scored: DataFrame,
    quantiles: tuple[float, float] = QUANTILES,
    fence: float = IQR_MULTIPLIER,
    min_ratio: float = MIN_RATIO,
) -> DataFrame:
    """Compute the ``threshold`` per ``lang``: its upper perplexity quantile times ``(upper / lower) ** fence``.

    Thresholding at the quantile itself (``fence=0, min_ratio=1``) drops a fixed fraction of even a clean corpus,
    whereas Tukey's fence drops only outliers. Since few or very similar texts bring the two quantiles close together,
    the threshold is at least ``min_ratio`` times the upper one. The quantiles cover all ``n_texts`` distinct texts and
    are rounded up to a tenth of a percent.
    """
    bins = F.ceil(F.log("perplexity") * _BINS_PER_NAT).alias("bin")
    texts = (
        scored.where("perplexity IS NOT NULL")
        .select("lang", "key.text_hash", bins)
        .distinct()
    )

    def quantile(level: float) -> Column:
        # Spark keeps a count per distinct value, and a language has a few thousand bins regardless of corpus size.
        return F.exp(
            F.expr(f"percentile_disc({level}D) WITHIN GROUP (ORDER BY bin)")
            / _BINS_PER_NAT
        )

    lower, upper = map(quantile, quantiles)
    threshold = upper * F.greatest((upper / lower) ** fence, F.lit(min_ratio))
    return texts.groupBy("lang").agg(
        threshold.alias("threshold"), F.count("*").alias("n_texts")
    )


def classify_by_perplexity(
    documents: DataFrame,
    model: KneserNeyModel,
    reference: DataFrame | None = None,
    quantiles: tuple[float, float] = QUANTILES,
    fence: float = IQR_MULTIPLIER,
    min_ratio: float = MIN_RATIO,
    allowance: float = ALLOWANCE,
) -> DataFrame:
    """Return ``compute_perplexities`` plus each row's language ``threshold`` and a ``kept`` flag for rows within it.

    Thresholds are calibrated on ``reference``, held-out good texts, so no amount of junk in the corpus can shift them.
    A language with fewer than ``MIN_REFERENCE_TEXTS`` of those falls back on the quantiles of its own documents, which
    are reliable only if less than a quarter of them are junk; ``is_calibrated`` is false for its rows.

    A text's total cost may exceed the threshold by ``allowance`` nats, so one rare word cannot reject a short text.

    Rows with a null ``lang``, or all rows if the column is missing, count as a separate language. Null and empty texts
    are not kept. Identical texts in one language, including duplicate rows, get the same result, and ties are kept.
    """
    texts = _with_reference_flag(documents, is_reference=False)
    scored = _scored(
        (
            texts
            if reference is None
            else texts.union(_with_reference_flag(reference, is_reference=True))
        ),
        model,
    )
    corpus, held_out = (
        scored.where(F.col("is_reference") == flag).drop("is_reference")
        for flag in (False, True)
    )
    fallback, calibrated = (
        compute_language_thresholds(df, quantiles, fence, min_ratio)
        for df in (corpus, held_out)
    )
    calibrated = calibrated.where(F.col("n_texts") >= MIN_REFERENCE_TEXTS).withColumn(
        "is_calibrated", F.lit(True)
    )

    # Unlike ``lang``, this join key is never null, so rows without a language also match their threshold.
    join_key = F.concat_ws(":", F.lit("lang"), "lang").alias("group")
    by_lang = calibrated.union(
        fallback.withColumn("is_calibrated", F.lit(False))
    ).groupBy(join_key)
    thresholds = by_lang.agg(
        F.max(F.struct("is_calibrated", "threshold")).alias("best")
    ).select("group", "best.*")
    joined = skew_join_corpus(
        corpus.select("*", join_key), staged(thresholds, "thresholds"), "group", "left"
    )
    excess_cost = F.col("n_ngrams") * F.log(F.col("perplexity") / F.col("threshold"))
    is_kept = F.coalesce(excess_cost <= allowance, F.lit(False)).alias("kept")
    return joined.select(
        *corpus.columns,
        "threshold",
        is_kept,
        F.expr("is_calibrated IS TRUE AS is_calibrated"),
    )


def classify_with_trusted_corpus(
    documents: DataFrame, trusted: DataFrame, order: int = ORDER
) -> DataFrame:
    """Split ``trusted`` by hash into training and reference sets, train a model and run ``classify_by_perplexity``."""
    is_reference = (
        F.pmod(F.xxhash64(text_or_empty(trusted)), F.lit(REFERENCE_SPLIT_MODULUS)) == 0
    )
    model = train_kneser_ney(trusted.where(~is_reference), order)
    return classify_by_perplexity(documents, model, trusted.where(is_reference))


def _with_reference_flag(documents: DataFrame, is_reference: bool) -> DataFrame:
    df = documents.withColumn("doc_id", F.lit(None)) if is_reference else documents
    return select_keyed_texts(
        df, language(df), F.lit(is_reference).alias("is_reference")
    )


@eager
def _scored(
    texts: DataFrame, model: KneserNeyModel, max_hot_ngrams: int = MAX_HOT_NGRAMS
) -> DataFrame:
    ngrams = staged(count_ngrams(texts, model.order), "corpus-ngrams")
    cost = F.round(-F.log("probability") * _COST_SCALE).cast("bigint").alias("cost")
    costs = staged(
        model.probabilities(ngrams)
        .join(ngrams, "ngram")
        .select("ngram", "count", cost),
        "ngram-costs",
    )
    is_hot = F.col("count") > _find_hot_ngram_threshold(costs, max_hot_ngrams)

    partial_sums = _sum_hot_costs(texts, costs.where(is_hot), model.order)
    partial_sums = staged(
        partial_sums.withColumn("serial", F.monotonically_increasing_id()),
        "document-costs",
    )
    cold = partial_sums.selectExpr(
        "serial", "inline(arrays_zip(cold_ngrams, cold_counts)) AS (ngram, times)"
    )
    cold = (
        cold.join(costs.where(~is_hot), "ngram")
        .groupBy("serial")
        .agg(F.expr("sum(times * cost) AS cold_cost"))
    )
    mean_cost = f"(hot_cost + coalesce(cold_cost, 0)) / n_ngrams / {_COST_SCALE}"
    perplexity = f"if(n_ngrams > 1, exp({mean_cost}), NULL) AS perplexity"
    document_costs = partial_sums.join(cold, "serial", "left")
    return document_costs.selectExpr(
        "key", "key.doc_id", "lang", "n_ngrams", perplexity, "is_reference"
    )


def _find_hot_ngram_threshold(ngrams: DataFrame, max_hot: int) -> int:
    """Return a count that at most ``max_hot`` n-grams exceed, using a histogram with four bins per doubling."""
    histogram = ngrams.groupBy(F.floor(4 * F.log2("count"))).agg(
        F.max("count").alias("top"), F.count("*").alias("size")
    )
    bins_desc = sorted(histogram.select("top", "size").collect(), reverse=True)
    cumulative_sizes = accumulate(size for _, size in bins_desc)
    return next(
        (
            max_count
            for (max_count, _), total in zip(bins_desc, cumulative_sizes)
            if total > max_hot
        ),
        0,
    )


def _sum_hot_costs(texts: DataFrame, hot_costs: DataFrame, order: int) -> DataFrame:
    table = hot_costs.select("ngram", "cost").toArrow()
    broadcast_costs = texts.sparkSession.sparkContext.broadcast(
        (table["ngram"].to_numpy(), table["cost"].to_numpy())
    )

    def sum_batch_costs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Cold n-grams get index -1, which selects the appended cost of 0.
        hot_ngrams = pd.Index(broadcast_costs.value[0])
        costs = np.append(broadcast_costs.value[1], 0)
        for batch in batches:
            ngrams, offsets = byte_ngrams(batch["text"], order)
            cost_indices = hot_ngrams.get_indexer(ngrams)
            cold_positions = np.flatnonzero(cost_indices < 0)
            # Deduplicate the cold n-grams within each text and count their occurrences.
            cold_ngrams, ngram_ids = np.unique(
                ngrams[cold_positions], return_inverse=True
            )
            text_ids = np.searchsorted(offsets, cold_positions, side="right") - 1
            pair_keys, counts = np.unique(
                text_ids * len(cold_ngrams) + ngram_ids, return_counts=True
            )
            cold_offsets = np.searchsorted(
                pair_keys, np.arange(len(offsets)) * len(cold_ngrams)
            )
            yield pa.record_batch(
                {
                    **{name: batch[name] for name in ("key", "lang", "is_reference")},
                    "n_ngrams": np.diff(offsets),
                    "hot_cost": np.add.reduceat(costs[cost_indices], offsets[:-1]),
                    "cold_ngrams": pa.ListArray.from_arrays(
                        cold_offsets, cold_ngrams[pair_keys % len(cold_ngrams)]
                    ),
                    "cold_counts": pa.ListArray.from_arrays(cold_offsets, counts),
                }
            )

    cost_fields = "n_ngrams bigint, hot_cost bigint, cold_ngrams array<bigint>, cold_counts array<bigint>"
    return map_text_batches(
        texts,
        sum_batch_costs,
        f"{KEY_FIELD}, lang string, is_reference boolean, {cost_fields}",
    )
