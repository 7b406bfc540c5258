"""Tests for tree ensembles: learning feature interactions that token models cannot, and save/load round trips."""

import random

import numpy as np
import pytest
from corpuslab.models.features import training_set
from corpuslab.models.trees import select_tokens_by_chi_square
from corpuslab.operators.splitting import split_examples
from corpuslab.plans.workspace import Workspace
from tests.helpers import make_noisy_posts, posts_frame, write_table


def make_negation_posts() -> list[tuple]:
    """Generate posts labeled positive when exactly one of "not" and "ouch" is present (XOR)."""
    rng = random.Random(0)
    token_flags = ((rng.random() < 0.4, rng.random() < 0.4) for _ in range(300))
    return [
        (row_id, "pill" + " not" * a + " ouch" * b, int(a != b))
        for row_id, (a, b) in enumerate(token_flags)
    ]


@pytest.fixture(scope="module")
def posts(spark):
    return posts_frame(spark, make_negation_posts())


@pytest.fixture(scope="module")
def workspace(spark, tmp_path_factory) -> Workspace:
    return Workspace(spark, str(tmp_path_factory.mktemp("trees")))


def test_selects_tokens_with_highest_chi_square(spark):
    posts = make_noisy_posts(300)

    def chi_square(token: str) -> float:
        observed = np.zeros((2, 2))
        for _, text, label in posts:
            observed[int(token in text.split()), label] += 1
        expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / len(posts)
        return ((observed - expected) ** 2 / expected).sum()

    with training_set(posts_frame(spark, posts)) as training:
        selected_tokens = select_tokens_by_chi_square(training, 20)
    top_scores = sorted(
        map(chi_square, {token for _, text, _ in posts for token in text.split()}),
        reverse=True,
    )[:20]
    assert selected_tokens[0] == "ouch" and list(
        map(chi_square, selected_tokens)
    ) == pytest.approx(top_scores)
