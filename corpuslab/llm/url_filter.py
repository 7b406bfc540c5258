"""Classify pages by URL alone, using logistic regression on hashed character n-grams of the host and path.

Scoring is a single row-level expression of built-in Spark functions with the weights embedded as a literal, so it
needs no shuffle and never reads page content.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpuslab.llm.expressions import ascii_lower, index_range, let
from corpuslab.llm.logistic import fit_logistic
from corpuslab.models.features import coalesce_small_partitions
from corpuslab.session import run_concurrently
from corpuslab.sources.scratch import staged, temporary_tables

ALLOW, BLOCK = "allow", "block"
NGRAM_LENGTHS = (3, 4, 5)
N_BUCKETS = 1 << 16
PENALTY = 1.0
THRESHOLD = 0.5
PRIOR_BLOCKED_SHARE = 0.1
HOLDOUT_MODULUS = 5

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_WEIGHT_SCALE = 100_000
_WEIGHT_WIDTH = 9


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty without ``://``."""
    return ascii_lower(F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, 1))


def url_path(url: Column) -> Column:
    """Extract the path after the host, up to ``?`` or ``#``; empty if the URL is null or has no ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, 2)


def url_ngrams(host: Column, path: Column) -> Column:
    """Hash each character n-gram. Host and path get boundary markers and separate hash namespaces."""

    def hash_ngrams(namespace: str, text: Column) -> Column:
        def hash_windows(characters: Column, n: int) -> Column:
            starts = index_range(F.size(characters) - n + 1)
            return F.transform(
                starts,
                lambda start: F.xxhash64(
                    F.lit(namespace), F.slice(characters, start + 1, n)
                ),
            )

        padded = F.split(F.concat(F.lit("^"), text, F.lit("$")), "")
        return let(
            padded,
            lambda characters: F.concat(
                *(hash_windows(characters, n) for n in NGRAM_LENGTHS)
            ),
        )

    return F.concat(hash_ngrams("host", host), hash_ngrams("path", ascii_lower(path)))


def _url_buckets(host: Column, path: Column, n_buckets: int) -> Column:
    """Return the distinct hash buckets of a URL's n-grams, matching ``HashingTF``."""
    buckets = F.transform(
        url_ngrams(host, path), lambda ngram: F.pmod(F.hash(ngram), F.lit(n_buckets))
    )
    return F.array_distinct(buckets)


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and its subdomains under the ``path`` prefix. It overrides the model."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"a verdict is {ALLOW!r} or {BLOCK!r}, not {self.verdict!r}"
            )

    @property
    def name(self) -> str:
        """The rule's display name in results."""
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Return whether the rule matches a URL's host and path."""
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class UrlModel:
    """A linear model in which each n-gram bucket present in a URL adds its weight to the log-odds of blocking it."""

    weights: tuple[float, ...]
    bias: float

    def probability(self, host: Column, path: Column) -> Column:
        """Return the probability that a URL should be blocked."""
        # One literal of fixed-width fields is much faster to pass to Spark than one literal per weight.
        packed = F.lit(
            b"".join(
                b"%0*d" % (_WEIGHT_WIDTH, round(weight * _WEIGHT_SCALE))
                for weight in self.weights
            )
        )

        def add_weight(acc: Column, bucket: Column) -> Column:
            return acc + F.substring(
                packed, bucket * _WEIGHT_WIDTH + 1, _WEIGHT_WIDTH
            ).cast("string").cast("bigint")

        buckets = _url_buckets(host, path, len(self.weights))
        weight_sum = (
            F.aggregate(buckets, F.lit(0).cast("bigint"), add_weight) / _WEIGHT_SCALE
        )
        return 1 / (1 + F.exp(-self.bias - weight_sum))


def train_url_model(
    labelled: DataFrame, n_buckets: int = N_BUCKETS, penalty: float = PENALTY
) -> UrlModel:
    """Fit a model on ``labelled``, which has ``url`` and ``label`` columns (1 to block, 0 to allow).

    Rows with any other label are ignored, and rows are not deduplicated. If a class is missing, the model predicts
    the blocked base rate for every URL.
    """
    buckets = _url_buckets(
        url_host(labelled["url"]), url_path(labelled["url"]), n_buckets
    ).cast("array<string>")
    examples = labelled.select(
        buckets.alias("buckets"), labelled["label"].cast("int")
    ).where("label IN (0, 1)")
    with temporary_tables(labelled.sparkSession):
        examples = staged(examples, "url-examples")
        n_examples, n_blocked = examples.selectExpr(
            "count(*)", "count_if(label = 1)"
        ).first()
        if n_blocked in (0, n_examples):
            base_rate = (n_blocked + PRIOR_BLOCKED_SHARE) / (n_examples + 1)
            return UrlModel((0.0,), math.log(base_rate / (1 - base_rate)))

        # The optimizer keeps dozens of vectors on the driver, so drop unused buckets, whose weights can only be 0.
        vectorizer = CountVectorizer(
            inputCol="buckets", outputCol="features", vocabSize=n_buckets
        ).fit(examples)
        if not (used_buckets := vectorizer.vocabulary):
            return UrlModel(
                (0.0,) * n_buckets, math.log(n_blocked / (n_examples - n_blocked))
            )
        lr_model = fit_logistic(
            coalesce_small_partitions(vectorizer.transform(examples), n_examples),
            penalty / n_examples,
        )
    weights = dict(
        zip(
            map(int, used_buckets),
            lr_model.coefficients.toArray().tolist(),
            strict=True,
        )
    )
    return UrlModel(
        tuple(weights.get(bucket, 0.0) for bucket in range(n_buckets)),
        lr_model.intercept,
    )


def train_and_validate(
    labelled: DataFrame, threshold: float = THRESHOLD
) -> tuple[UrlModel, float | None]:
    """Return a model trained on all URLs and a second model's holdout accuracy (``None`` if the holdout is empty).

    The split is by host hash to avoid leakage: a model can memorize a host from just one of its pages.
    """
    with temporary_tables(labelled.sparkSession):
        urls = staged(
            labelled.select("url", labelled["label"].cast("int")).where(
                "label IN (0, 1)"
            ),
            "labelled-urls",
        )
        is_held_out = (
            F.pmod(F.xxhash64(url_host(urls["url"])), F.lit(HOLDOUT_MODULUS)) == 0
        )
        model, validation_model = run_concurrently(
            urls.sparkSession, train_url_model, [urls, urls.where(~is_held_out)]
        )
        predictions = classify_urls(
            urls.where(is_held_out), validation_model, threshold=threshold
        )
        return (
            model,
            predictions.selectExpr(
                f"avg(int((verdict = '{BLOCK}') = (label = 1)))"
            ).first()[0],
        )


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Classify ``pages`` by ``url``, adding ``host``, ``path``, ``score``, ``rule`` and ``verdict`` columns.

    ``rules`` is a short list of overrides. The longest match takes precedence, with ties broken by list order. If
    none matches, ``rule`` is null and the page is blocked when its score is at least ``threshold``. Rows are
    classified independently; a null or malformed URL is scored as an empty host and path.
    """
    host, path = F.col("host"), F.col("path")
    sorted_rules = sorted(rules, key=lambda rule: -len(rule.name))

    def first_match(field: str, default: Column) -> Column:
        return F.coalesce(
            *(
                F.when(rule.fits(host, path), getattr(rule, field))
                for rule in sorted_rules
            ),
            default,
        )

    parsed = pages.withColumns(
        {"host": url_host(pages["url"]), "path": url_path(pages["url"])}
    )
    model_verdict = F.when(F.col("score") >= threshold, BLOCK).otherwise(ALLOW)
    return parsed.withColumn("score", model.probability(host, path)).withColumns(
        {
            "rule": first_match("name", F.lit(None).cast("string")),
            "verdict": first_match("verdict", model_verdict),
        }
    )
