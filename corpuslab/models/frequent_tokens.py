"""The subset of an exact, unhashed vocabulary that is small enough to broadcast.

``exact_logistic`` fits these tokens' coefficients as one vector, and those of all other tokens in a table.
"""

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpuslab.models.encoder import TextEncoder
from corpuslab.models.features import class_columns, regroup_like
from corpuslab.models.scoring import BIAS_TOKEN

MIN_DOC_FREQUENCY = 2

# A token longer than this counts as several toward the vocabulary size limit.
_BYTES_PER_TOKEN = 32


def count_document_frequencies(examples: DataFrame, encoder: TextEncoder) -> DataFrame:
    """Return the tokens found in at least ``MIN_DOC_FREQUENCY`` examples, with their document frequency ``n_rows``."""
    occurrences = examples.select(F.explode(encoder.distinct_tokens()).alias("token"))
    return (
        occurrences.groupBy("token")
        .agg(F.count("*").alias("n_rows"))
        .where(f"n_rows >= {MIN_DOC_FREQUENCY}")
    )


class FrequentTokens:
    """Maps the most frequent tokens to feature IDs, excluding those found in at most ``rare_up_to`` rows."""

    def __init__(self, doc_freqs: DataFrame, encoder: TextEncoder, max_tokens: int):
        self._spark = doc_freqs.sparkSession
        self._encoder = encoder
        self.rare_up_to = _find_frequency_cutoff(doc_freqs, max_tokens)
        frequent_tokens = (
            doc_freqs.where(f"n_rows > {self.rare_up_to}")
            .select("token")
            .toArrow()["token"]
        )
        self.tokens = pa.concat_arrays(
            [pa.array([BIAS_TOKEN]), *frequent_tokens.cast(pa.string()).sort().chunks]
        )

    def __len__(self) -> int:
        return len(self.tokens)

    def with_feature_ids(self, posts: DataFrame) -> DataFrame:
        """Replace ``text`` with ``features``, an array of its frequent tokens' feature IDs."""
        vocabulary_bc = self._spark.sparkContext.broadcast(self.tokens)

        def index_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids = pc.index_in(batch["tokens"].flatten(), vocabulary_bc.value)
                yield batch.append_column(
                    "features", regroup_like(ids, batch["tokens"])
                ).drop_columns("tokens")

        schema = f"{posts.drop('text').schema.toDDL()}, features array<int>"
        return (
            posts.withColumn("tokens", self._encoder.tokens())
            .drop("text")
            .mapInArrow(index_tokens, schema)
        )

    def outside(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose ``token`` is not in this vocabulary."""
        return df.join(
            F.broadcast(self._spark.createDataFrame(pa.table({"token": self.tokens}))),
            "token",
            "anti",
        )

    def to_weights(self, coefficients: np.ndarray) -> DataFrame:
        """Build a token model from a vector of margin ``coefficients``."""
        return self._spark.createDataFrame(
            pa.table({"token": self.tokens, **class_columns(coefficients)})
        ).coalesce(1)


def _find_frequency_cutoff(doc_freqs: DataFrame, max_tokens: int) -> int:
    bin_size = F.expr(f"sum(ceil(octet_length(token) / {_BYTES_PER_TOKEN})) AS room")
    bins = doc_freqs.groupBy(F.expr("floor(8 * log2(n_rows))")).agg(
        F.max("n_rows").alias("n_rows"), bin_size
    )
    sorted_bins = sorted(bins.collect(), reverse=True)
    cumulative_sizes = accumulate(row.room for row in sorted_bins)
    return next(
        (
            row.n_rows
            for row, total in zip(sorted_bins, cumulative_sizes)
            if total > max_tokens
        ),
        0,
    )
