"""Tests for URL parsing, rule matching and model accuracy on held-out hosts. All URLs are synthetic."""

import random
import re

import numpy as np
import pytest
from pyspark.ml.feature import HashingTF
from pyspark.sql import functions as F

from corpuslab.llm import logistic, url_filter
from corpuslab.llm.queries import page_verdicts
from corpuslab.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlModel,
    UrlRule,
    classify_urls,
    train_url_model,
    url_ngrams,
)
from corpuslab.operators.frames import literal_frame
from tests.helpers import assert_same_rows, physical_plan, read_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    with_conflicting_columns,
    generate_words,
)

RULES = [
    UrlRule(BLOCK, "test", "/"),
    UrlRule(ALLOW, "wiki.test", "/en/"),
    UrlRule(BLOCK, "i.test", "/en/abc"),
]
URL_VERDICT_CASES = {
    "https://M.Wiki.TEST/en/Page?q=/x#y": (
        "m.wiki.test",
        "/en/Page",
        "wiki.test/en/",
        ALLOW,
    ),
    "http://wiki.test/en/abc": ("wiki.test", "/en/abc", "wiki.test/en/", ALLOW),
    "http://wiki.test/EN/": ("wiki.test", "/EN/", "test/", BLOCK),
    "http://notwiki.test/en/": ("notwiki.test", "/en/", "test/", BLOCK),
    "http://wiki.test?to=http://a.test/": ("wiki.test", "", None, ALLOW),
    "://contest/": ("contest", "/", None, ALLOW),
    "x://É.test:80/a\nb#c": ("É.test:80", "/a\nb", None, ALLOW),
    "http://a/" + "é" * 100_000: ("a", "/" + "é" * 100_000, None, ALLOW),
    "wiki.test/en/": ("", "", None, ALLOW),
    "": ("", "", None, ALLOW),
    None: ("", "", None, ALLOW),
}


def labelled_urls(spark, seed: int, count: int):
    rng = random.Random(seed)
    topics = (["news", "garden", "recipes", "wiki"], ["casino", "pills", "jackpot"])
    labels = [int(rng.random() < 0.3) for _ in range(count)]

    def make_url(name: str, topic: str) -> str:
        return rng.choice(
            [
                f"https://{name}{topic}.test/{seed}",
                f"http://www.{name}.test/{topic}/{name}.html",
            ]
        )

    rows = [
        (make_url(name, rng.choice(topics[label])), label)
        for name, label in zip(generate_words(seed, count), labels)
    ]
    return literal_frame(spark, rows, "url string, label int")


def test_applies_longest_matching_rule_and_preserves_other_columns(spark):
    pages = with_conflicting_columns(
        literal_frame(
            spark, zip([*URL_VERDICT_CASES, *URL_VERDICT_CASES]), "url string"
        )
    )
    classified = classify_urls(
        pages.selectExpr("*", "1 AS host"), UrlModel((0.0,), -1.0), RULES
    ).drop("score")
    assert_same_rows(
        classified,
        [
            (url, *CONFLICTING_COLUMN_NAMES, *result)
            for url, result in URL_VERDICT_CASES.items()
        ]
        * 2,
    )


def test_model_learns_topics_in_hosts_and_paths(spark):
    invalid_rows = literal_frame(
        spark,
        [(None, 0), ("http://casino.test/", None), ("x", 2)],
        "url string, label int",
    )
    model = train_url_model(labelled_urls(spark, 1, 400).union(invalid_rows))
    classified = classify_urls(labelled_urls(spark, 2, 400), model)
    assert (
        classified.agg(
            F.avg(
                ((classified.verdict == BLOCK) == (classified.label == 1)).cast("int")
            )
        ).first()[0]
        > 0.97
    )


@pytest.mark.parametrize(
    ("labels", "verdict"), [([], ALLOW), ([0, 0], ALLOW), ([1, 1], BLOCK)]
)
def test_empty_or_single_class_training_data_gives_constant_verdict(
    spark, labels, verdict
):
    labelled = literal_frame(
        spark, [("http://a.test/", label) for label in labels], "url string, label int"
    )
    model = train_url_model(labelled)
    pages = labelled_urls(spark, 3, 5)
    assert {row.verdict for row in classify_urls(pages, model).collect()} == {verdict}
    assert classify_urls(pages.limit(0), model).isEmpty()


def test_scoring_plan_prunes_html_and_has_no_udf_or_shuffle(spark, tiny_dir):
    classified = classify_urls(
        spark.read.parquet(f"{tiny_dir}/pages.parquet"),
        UrlModel((0.5, -0.5), 0.0),
        RULES,
    )
    assert not re.search(
        "Python|Arrow|Exchange|UDF|html",
        physical_plan(classified.select("page_id", "verdict")),
    )


def test_sql_score_matches_score_from_hashing_tf_features(spark):
    weights = np.random.default_rng(0).normal(scale=0.2, size=512)
    classified = classify_urls(
        labelled_urls(spark, 4, 50), UrlModel(tuple(weights), 0.3)
    )
    hashing_tf = HashingTF(
        inputCol="ngrams", outputCol="features", numFeatures=512, binary=True
    )
    for row in hashing_tf.transform(
        classified.withColumn("ngrams", url_ngrams(classified.host, classified.path))
    ).collect():
        parts = enumerate([f"^{row.host}$", f"^{row.path}$"])
        expected_ngrams = {
            (index, part[i : i + n])
            for index, part in parts
            for n in (3, 4, 5)
            for i in range(len(part) - n + 1)
        }
        assert len(set(row.ngrams)) == len(expected_ngrams)
        assert row.score == pytest.approx(
            1 / (1 + np.exp(-0.3 - row.features.dot(weights))), abs=1e-4
        )


def test_training_logs_non_convergence(spark, monkeypatch, caplog):
    monkeypatch.setattr(logistic, "MAX_PASSES", 2)
    train_url_model(labelled_urls(spark, 1, 50))
    assert "had not converged" in caplog.text


def test_sample_page_verdicts_follow_rules_and_model_generalizes_to_unseen_hosts(
    spark, sample_dir
):
    rules = {
        "net/": BLOCK,
        "example.net/en/": ALLOW,
        "example.com/de/": BLOCK,
        "org/fr/": ALLOW,
    }
    urls = {page["page_id"]: page["url"] for page in read_rows(sample_dir, "pages")}
    rows = page_verdicts(spark, sample_dir, labelled_urls(spark, 1, 600)).collect()
    assert (
        sorted(row.page_id for row in rows) == sorted(urls)
        and rows[0].held_out_accuracy > 0.97
    )
    for row in rows:
        host, path = re.search("://([^/?#]*)([^?#]*)", urls[row.page_id]).groups()
        matching_rules = [
            rule
            for rule in rules
            if re.match(rf"([^/]*\.)?{re.escape(rule)}", host + path)
        ]
        rule = max(matching_rules, key=len, default=None)
        assert row[1:5] == (
            host,
            path,
            rule,
            rules.get(rule, BLOCK if row.score >= 0.5 else ALLOW),
        )


def test_fits_only_active_buckets_and_matches_full_model(spark, monkeypatch):
    labelled = labelled_urls(spark, 5, 40).repartition(7)
    shapes = []

    def record_shape_and_fit(vectors, penalty):
        shapes.append((vectors.rdd.getNumPartitions(), vectors.first().features.size))
        return logistic.fit_logistic(vectors, penalty)

    monkeypatch.setattr(url_filter, "fit_logistic", record_shape_and_fit)
    model = train_url_model(labelled)
    ngrams = url_ngrams(
        url_filter.url_host(labelled.url), url_filter.url_path(labelled.url)
    )
    hashing_tf = HashingTF(
        inputCol="ngrams",
        outputCol="features",
        numFeatures=url_filter.N_BUCKETS,
        binary=True,
    )
    expected = logistic.fit_logistic(
        hashing_tf.transform(labelled.coalesce(1).withColumn("ngrams", ngrams)), 1 / 40
    )
    assert len(shapes) == 1 and shapes[0][0] == 1 and shapes[0][1] < 5000
    assert np.abs(model.weights - expected.coefficients.toArray()).max() < 1e-5
    assert model.bias == pytest.approx(expected.intercept, abs=1e-5)


def test_urls_without_ngrams_give_intercept_only_model(spark):
    model = train_url_model(
        literal_frame(spark, [(None, 1), ("", 0), ("x", 0)], "url string, label int")
    )
    assert not any(model.weights) and model.bias == pytest.approx(np.log(1 / 2))
