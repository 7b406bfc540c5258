"""Tree ensembles over binary token features, stored and applied as MLlib pipelines.

Unlike a token weights table, trees can capture interactions between tokens. Each split tests a single token, so the
vocabulary is limited to the most informative ones, selected using the counts of all tokens across all examples.
"""

from collections.abc import Sequence

from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpuslab.models.encoder import TextEncoder
from corpuslab.models.features import TrainingSet
from corpuslab.models.scoring import with_decision
from corpuslab.operators.cleaning import drop_null_texts
from corpuslab.operators.frames import cached
from corpuslab.session import run_concurrently

# A leaf may have no examples of a class. This floor keeps that class's logit, and therefore the loss, finite.
MIN_PROBABILITY = 1e-12


def select_tokens_by_chi_square(training_set: TrainingSet, n_tokens: int) -> list[str]:
    """Return the top ``n_tokens`` tokens by Pearson's chi-square of presence versus class, breaking ties by token."""
    classes = training_set.classes
    tokens = training_set.examples.select(
        "label", F.explode(training_set.space.encoder.distinct_tokens()).alias("token")
    )
    doc_freq = F.count("*")
    expected = {
        label: doc_freq * (classes.sizes[label] / classes.total)
        for label in classes.present
    }
    deviations = sum(
        (F.count_if(F.col("label") == label) - mean) ** 2 / mean
        for label, mean in expected.items()
    )
    scores = tokens.groupBy("token").agg(
        F.try_divide(deviations, 1 - doc_freq / classes.total).alias("chi_square")
    )
    return [
        row.token
        for row in scores.orderBy(F.desc("chi_square"), "token").take(n_tokens)
    ]


def fit_pipeline(
    estimator: Estimator,
    training_set: TrainingSet,
    vocabulary: list[str],
    balanced: bool,
    one_vs_rest: bool = False,
) -> PipelineModel:
    """Fit a pipeline on all examples that maps the ``tokens`` column to class probabilities.

    With ``one_vs_rest``, a binary ensemble is fitted for each class that has examples. These fits run concurrently.
    """
    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary, "tokens", "features", binary=True
    )
    tokens = training_set.space.encoder.tokens()
    weight = training_set.classes.row_weight(balanced)
    features_df = vectorizer.transform(
        training_set.examples.select(
            "label", tokens.alias("tokens"), weight.alias("weight")
        )
    )
    estimator = estimator.copy().setWeightCol("weight")

    def fit_binary_classifier(label: int) -> Model:
        classifier = (
            estimator.copy()
            .setProbabilityCol(f"probability_{label}")
            .setRawPredictionCol(f"margins_{label}")
        )
        binary_label = F.expr(f"int(label = {label})")
        return classifier.setPredictionCol(f"prediction_{label}").fit(
            train_df.withColumn("label", binary_label)
        )

    with cached(features_df.drop("tokens")) as train_df:
        if one_vs_rest:
            return PipelineModel(
                [
                    vectorizer,
                    *run_concurrently(
                        features_df.sparkSession,
                        fit_binary_classifier,
                        training_set.classes.present,
                    ),
                ]
            )
        return PipelineModel([vectorizer, estimator.fit(train_df)])


def score_with_pipeline(
    posts: DataFrame,
    pipeline: PipelineModel,
    encoder: TextEncoder,
    n_classes: int,
    columns: Sequence[str] = ("label",),
) -> DataFrame:
    """Score posts with a pipeline as in ``score_posts``, using log probabilities as logits. Requires no shuffle."""
    # Nest the input columns in a struct to avoid name collisions with the columns the pipeline adds.
    input_df = drop_null_texts(posts).select(
        F.struct("row_id", *columns).alias("post"), encoder.tokens().alias("tokens")
    )
    scored = pipeline.transform(input_df)
    scored = scored.select(
        "post", _class_probabilities(scored, n_classes).alias("chances")
    )
    logits = (
        f"ln(greatest(get(chances, {c}), {MIN_PROBABILITY})) AS logit_{c}"
        for c in range(n_classes)
    )
    return with_decision(scored.selectExpr("post.*", *logits))


def _class_probabilities(scored: DataFrame, n_classes: int) -> Column:
    """Return an array of class probabilities.

    One-vs-rest probabilities are normalized to sum to 1, with 0 for classes that have no ensemble.
    """
    if "probability" in scored.columns:
        return vector_to_array(F.col("probability"))
    prob_cols = (f"probability_{label}" for label in range(n_classes))
    class_probs = [
        vector_to_array(F.col(name))[1] if name in scored.columns else F.lit(0.0)
        for name in prob_cols
    ]
    return F.array(*(F.try_divide(prob, sum(class_probs)) for prob in class_probs))
