"""Multinomial naive Bayes over a vocabulary of any size, counted in a single aggregation and stored as a table."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpuslab.models.encoder import TOKEN_COUNTS, TextEncoder
from corpuslab.models.scoring import BIAS_TOKEN
from corpuslab.operators.frames import literal_frame, stack
from corpuslab.settings import N_CLASSES
from corpuslab.sources.schemas import to_ddl, token_weights_schema
from corpuslab.sources.scratch import staged


def fit_naive_bayes(
    examples: DataFrame, encoder: TextEncoder = TOKEN_COUNTS, n_classes: int = N_CLASSES
) -> DataFrame:
    """Compute log priors and log likelihoods, with add-one smoothing, for tokens found in at least two examples."""
    classes = range(n_classes)
    # [CLS] occurs once in every example, so its counts are the class sizes.
    tokens = F.explode(F.array_prepend(encoder.tokens(), BIAS_TOKEN)).alias("token")
    counts = examples.select("row_id", "label", tokens).groupBy("token")
    counts = counts.agg(
        *(F.expr(f"count_if(label = {label}) AS n_{label}") for label in classes),
        F.expr(
            f"min(row_id) < max(row_id) AND token != '{BIAS_TOKEN}' AS in_vocabulary"
        ),
    )
    counts = staged(
        counts.where(f"in_vocabulary OR token = '{BIAS_TOKEN}'"), "class-token-counts"
    )
    totals = counts.selectExpr(
        *(
            f"coalesce(sum(n_{label}) FILTER (WHERE NOT in_vocabulary), 0) AS rows_{label}"
            for label in classes
        ),
        *(
            f"coalesce(sum(n_{label} + 1) FILTER (WHERE in_vocabulary), 1) AS mass_{label}"
            for label in classes
        ),
    ).first()

    class_sizes = [totals[f"rows_{label}"] + 1 for label in classes]
    priors = [BIAS_TOKEN, *(math.log(size / sum(class_sizes)) for size in class_sizes)]
    likelihoods = counts.where("in_vocabulary").selectExpr(
        "token",
        *(
            f"ln((n_{label} + 1) / {totals[f'mass_{label}']}) AS weight_{label}"
            for label in classes
        ),
    )
    return stack(
        [
            likelihoods,
            literal_frame(
                examples.sparkSession, [priors], to_ddl(token_weights_schema(n_classes))
            ),
        ]
    )
