"""Test token model scoring, persistence and exact logistic regression fitting."""

from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from corpuslab.models.encoder import CASELESS_PRESENCE, TOKEN_COUNTS, TextEncoder
from corpuslab.models.exact_logistic import fit_exact_logistic
from corpuslab.models.features import FeatureSpace
from corpuslab.models.scoring import MODELS_PER_PASS, score_posts, score_with_each_model
from corpuslab.models.store import ModelFolder, load_model, score_with_saved_models
from corpuslab.operators.balance import ClassCounts
from corpuslab.operators.frames import literal_frame
from corpuslab.sources.schemas import TOKEN_WEIGHTS, to_ddl
from tests.helpers import (
    assert_same_rows,
    make_noisy_posts,
    plain_tokens,
    posts_frame,
    weights_frame,
)


def fit_newton_reference(posts: list[tuple], penalty: float) -> dict[str, float]:
    doc_frequencies = Counter(
        token for _, text, _ in posts for token in set(plain_tokens(text))
    )
    tokens = [
        "[CLS]",
        *(token for token, count in doc_frequencies.items() if count >= 2),
    ]
    features = np.array(
        [
            [token in ("[CLS]", *plain_tokens(text)) for token in tokens]
            for _, text, _ in posts
        ],
        float,
    )
    labels = np.array([label for *_, label in posts])
    weights = 1 / (2 * np.bincount(labels)[labels])
    penalties = np.array([0] + [penalty] * (len(tokens) - 1))
    coefficients = np.zeros(len(tokens))
    for _ in range(20):
        probs = 1 / (1 + np.exp(-features @ coefficients))
        hessian = (features.T * weights * probs * (1 - probs)) @ features + np.diag(
            penalties
        )
        coefficients -= np.linalg.solve(
            hessian,
            features.T @ (weights * (probs - labels)) + penalties * coefficients,
        )
    return dict(zip(tokens, coefficients))


def test_each_saved_model_uses_its_own_encoder(spark, tmp_path):
    weights_df = weights_frame(spark, ("ouch", 0.0, 1.0), ("[CLS]", 1.0, 0.0))
    encoders = {
        "counts": TOKEN_COUNTS,
        "caseless": CASELESS_PRESENCE,
        "org/short": TextEncoder(max_tokens=1),
    }
    models = {
        name: ModelFolder.of(spark, str(tmp_path), name).save(weights_df, encoder)
        for name, encoder in encoders.items()
    }
    posts_df = posts_frame(spark, [(0, "OUCH ouch ouch", 1), (1, None, 0)])
    scored_df = score_with_saved_models(posts_df, models, "model").select(
        "model", "margin", "prediction"
    )
    assert_same_rows(
        scored_df, [("counts", 1.0, 1), ("caseless", 0.0, 0), ("org/short", -1.0, 0)]
    )
    assert models["org/short"].name == "org-short_results"
    overridden_model = load_model(
        spark, models["counts"].path, f"{tmp_path}/caseless_results/tokenizer"
    )
    assert overridden_model.encoder == CASELESS_PRESENCE


def test_scoring_applies_all_models_across_multiple_passes(spark):
    model_ids = range(MODELS_PER_PASS + 1)
    weights = [
        (f"it's {model_id}", "ouch", 0.0, float(model_id)) for model_id in model_ids
    ]
    weights_df = literal_frame(
        spark, weights, to_ddl({"model": "string"} | TOKEN_WEIGHTS)
    )
    scored_df = score_with_each_model(
        posts_frame(spark, [(0, "ouch ouch", 1)]), weights_df, "model"
    )
    assert_same_rows(
        scored_df.select("model", "margin"),
        [(f"it's {model_id}", 2.0 * model_id) for model_id in model_ids],
    )


def test_colliding_tokens_are_all_counted_and_share_bucket_weight(spark):
    texts = ["b a b once", "", " ".join(f"w{i}" for i in range(50))]
    posts_df = posts_frame(
        spark, [(row_id, text, 0) for row_id, text in enumerate(texts)]
    )
    feature_space = FeatureSpace(posts_df, TOKEN_COUNTS, n_buckets=4)
    vectors = {
        row.row_id: row.features.toArray()
        for row in feature_space.with_vectors(posts_df).collect()
    }
    assert len(feature_space) == 5 and [
        vectors[row_id].sum() for row_id in range(3)
    ] == [4, 0, 50]
    coefficients = np.array([0.5, 1, 2, 4, 8])
    margins_df = score_posts(posts_df, feature_space.to_weights(coefficients)).select(
        "row_id", "margin"
    )
    assert_same_rows(
        margins_df,
        [(row_id, 0.5 + vector @ coefficients) for row_id, vector in vectors.items()],
    )


@pytest.mark.parametrize("frequent_tokens", [1000, 3])
def test_logistic_fit_converges_regardless_of_in_memory_token_limit(
    spark, frequent_tokens
):
    posts = make_noisy_posts(600)
    train_df = posts_frame(spark, posts)
    weights_df = fit_exact_logistic(
        train_df, ClassCounts.of(train_df), max_frequent_tokens=frequent_tokens
    )
    actual = dict(weights_df.selectExpr("token", "weight_1 - weight_0").collect())
    assert actual == pytest.approx(fit_newton_reference(posts, penalty=0.01), abs=1e-3)
