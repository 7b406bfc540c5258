"""Convert examples to sparse vectors of hashed tokens, and coefficients back to token weights."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, IntegerType, StructField, StructType

from corpuslab.models.encoder import WHOLE_TEXT, TextEncoder
from corpuslab.models.scoring import BIAS_TOKEN
from corpuslab.operators.balance import ClassCounts
from corpuslab.operators.frames import cached, literal_frame
from corpuslab.operators.lookup import lookup_join
from corpuslab.settings import N_CLASSES
from corpuslab.sources.scratch import scoped_broadcast, staged, temporary_tables

BUCKETS = 1 << 20
# Feature ID of [CLS], which represents the intercept and never appears in a feature vector.
BIAS = 0

_ROWS_PER_TASK = 20_000
# Sums of multiples of this value are exact, so identical texts get identical margins regardless of summation order.
_WEIGHT_RESOLUTION = 2.0**-32


class FeatureSpace:
    """Hashes every token in ``examples``, however rare, into ``n_buckets``. Each non-empty bucket is a feature.

    This bounds the size of coefficient vectors for any corpus. The tokens themselves stay in a table.
    """

    def __init__(
        self, examples: DataFrame, encoder: TextEncoder, n_buckets: int = BUCKETS
    ):
        self.spark = examples.sparkSession
        self.encoder = encoder
        self._n_buckets = n_buckets
        tokens = staged(
            examples.select(F.explode(encoder.tokens()).alias("token")).distinct(),
            "vocabulary",
        )
        used_buckets = (
            tokens.select(self._bucket(F.col("token")))
            .distinct()
            .toArrow()[0]
            .to_numpy()
        )
        self._buckets = np.concatenate([[BIAS], np.sort(used_buckets)]).astype(np.int32)
        self._tokens = tokens.union(
            literal_frame(self.spark, [(BIAS_TOKEN,)], "token string")
        )

    def __len__(self) -> int:
        return len(self._buckets)

    def with_feature_ids(self, examples: DataFrame) -> DataFrame:
        """Replace ``text`` with ``features``, an array of its tokens' feature IDs."""
        return self._with_features(
            self._hashed(examples), ArrayType(IntegerType()), lambda ids: ids
        )

    def with_known_feature_ids(self, posts: DataFrame) -> DataFrame:
        """Like ``with_feature_ids``, but for unseen posts: drop out-of-vocabulary tokens, as the saved model does."""
        other_cols = posts.drop("text").columns
        tokens = posts.select(
            *other_cols,
            F.explode(F.array_prepend(self.encoder.tokens(), BIAS_TOKEN)).alias(
                "token"
            ),
        )
        buckets = F.collect_list(
            F.nullif(self._bucket(F.col("token")), F.lit(BIAS))
        ).alias("buckets")
        hashed_df = (
            lookup_join(tokens, self._tokens, ["token"])
            .groupBy(*other_cols)
            .agg(buckets)
        )
        return self._with_features(hashed_df, ArrayType(IntegerType()), lambda ids: ids)

    def with_vectors(self, examples: DataFrame) -> DataFrame:
        """Replace ``text`` with ``features``, an MLlib vector of token counts."""
        size = len(self)
        return self._with_features(
            self._hashed(examples), VectorUDT(), lambda ids: _sparse_vectors(ids, size)
        )

    def to_table(self, vectors: Mapping[str, np.ndarray]) -> DataFrame:
        """Return one row per token, with its feature's value in each of the named vectors.

        The vectors are broadcast as arrays, because table rows would use many times more driver memory.
        """
        lookup_bc = scoped_broadcast(self.spark, (self._buckets, dict(vectors)))

        def look_up_values(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            used_buckets, named_vectors = lookup_bc.value
            for batch in batches:
                ids = np.searchsorted(used_buckets, batch["bucket"].to_numpy())
                yield pa.record_batch(
                    {"token": batch["token"]}
                    | {name: vec[ids] for name, vec in named_vectors.items()}
                )

        schema = ", ".join(["token string", *(f"`{name}` double" for name in vectors)])
        return self._tokens.withColumn(
            "bucket", self._bucket(F.col("token"))
        ).mapInArrow(look_up_values, schema)

    def to_weights(self, coefficients: np.ndarray) -> DataFrame:
        """Build a token model from a vector of margin ``coefficients``, or from a matrix with one row per class."""
        return self.to_table(class_columns(coefficients))

    def _bucket(self, token: Column) -> Column:
        return F.when(token == BIAS_TOKEN, BIAS).otherwise(
            1 + F.pmod(F.hash(token), F.lit(self._n_buckets))
        )

    def _hashed(self, posts: DataFrame) -> DataFrame:
        return posts.withColumn(
            "buckets", F.transform(self.encoder.tokens(), self._bucket)
        ).drop("text")

    def _with_features(
        self,
        df: DataFrame,
        dtype: DataType,
        convert: Callable[[pa.ListArray], pa.Array],
    ) -> DataFrame:
        buckets_bc = self.spark.sparkContext.broadcast(self._buckets)
        n_buckets = self._n_buckets

        def index_buckets(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            bucket_to_id = np.full(n_buckets + 1, -1, np.int32)
            bucket_to_id[buckets_bc.value] = np.arange(len(buckets_bc.value))
            for batch in batches:
                ids = bucket_to_id[batch["buckets"].flatten().to_numpy()]
                features = convert(
                    regroup_like(pa.array(ids, mask=ids < 0), batch["buckets"])
                )
                yield batch.append_column("features", features).drop_columns("buckets")

        return df.mapInArrow(
            index_buckets,
            StructType([*df.drop("buckets").schema, StructField("features", dtype)]),
        )


def regroup_like(values: pa.Array, template: pa.ListArray) -> pa.ListArray:
    """Group flat ``values`` into lists with the same shape as ``template``, then drop the nulls."""
    return _build_list_array(
        values.drop_null(),
        template.value_parent_indices().filter(values.is_valid()).to_numpy(),
        len(template),
    )


def _sparse_vectors(ids: pa.ListArray, size: int) -> pa.StructArray:
    """Build sparse count vectors in the struct layout of MLlib's ``VectorUDT``."""
    n_rows = len(ids)
    flat_indices, counts = np.unique(
        ids.value_parent_indices().to_numpy() * size + ids.flatten(), return_counts=True
    )
    row_indices, feature_indices = np.divmod(flat_indices, size)
    columns = {
        "type": np.zeros(n_rows, np.int8),
        "size": np.full(n_rows, size, np.int32),
        "indices": _build_list_array(
            pa.array(feature_indices, pa.int32()), row_indices, n_rows
        ),
        "values": _build_list_array(
            pa.array(counts.astype(float)), row_indices, n_rows
        ),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def _build_list_array(
    values: pa.Array, sorted_row_indices: np.ndarray, n_rows: int
) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.searchsorted(sorted_row_indices, np.arange(n_rows + 1)), values
    )


def class_columns(coefficients: np.ndarray) -> dict[str, np.ndarray]:
    """Return one weight column per class. A 1-D vector of margin coefficients is split evenly between two logits."""
    per_class = (
        np.outer([-0.5, 0.5], coefficients) if coefficients.ndim == 1 else coefficients
    )
    rounded = np.rint(per_class / _WEIGHT_RESOLUTION) * _WEIGHT_RESOLUTION
    return {f"weight_{label}": weights for label, weights in enumerate(rounded)}


def coalesce_small_partitions(cached_df: DataFrame, n_rows: int) -> DataFrame:
    """Coalesce small partitions, since every task sends a full gradient on every pass."""
    return cached_df.coalesce(n_rows // _ROWS_PER_TASK + 1)


@dataclass(frozen=True)
class TrainingSet:
    """Training ``examples`` and their cached ``vectors``, reusable across model fits."""

    examples: DataFrame
    space: FeatureSpace
    vectors: DataFrame
    classes: ClassCounts


@contextmanager
def training_set(
    examples: DataFrame, encoder: TextEncoder = WHOLE_TEXT, n_classes: int = N_CLASSES
) -> Iterator[TrainingSet]:
    """Vectorize and cache ``examples`` for the duration of the context. Weights must be saved before it exits."""
    with temporary_tables(examples.sparkSession):
        feature_space = FeatureSpace(examples, encoder)
        with cached(
            feature_space.with_vectors(examples.select("label", "text"))
        ) as vectors:
            class_counts = ClassCounts.of(vectors, n_classes)
            yield TrainingSet(
                examples,
                feature_space,
                coalesce_small_partitions(vectors, class_counts.total),
                class_counts,
            )
