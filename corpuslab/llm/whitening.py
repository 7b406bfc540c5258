"""Whiten embeddings by projecting them onto their principal components and scaling each to unit variance.

The components come from a shifted CholeskyQR factorisation of the centred vectors (Fukaya et al., 2020). An
eigendecomposition of the covariance would square the condition number and lose the low-variance components. Instead,
each pass computes the Gram matrix of the partially orthogonalised rows, and its Cholesky factor orthogonalises them
further. The product of the factors is R, which has the same singular values as the centred vectors.

Vectors are never shuffled. Each task emits one square matrix per pass, and these are summed by tree aggregation.
"""

import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from corpuslab.llm.batches import Batches
from corpuslab.operators.frames import literal_frame
from corpuslab.sources import versions

EMBEDDING_COLUMN = "embedding"
MATRICES_PER_SUM = 32

_EPSILON = np.finfo(float).eps
# Blocked summation and tree aggregation bound the rounding error to that of this many terms, regardless of row count.
_TERMS_PER_SUM = 1 << 14
# A Gram matrix with a condition number below this gives a factor that is accurate to working precision.
_MAX_CONDITION_NUMBER = 4.0
# Each shifted pass reduces the condition number about 1000x or more. Directions still unresolved are in the null space.
_MAX_PASSES = 6
_MATRIX_SCHEMA = "matrix binary"
_COMPONENTS_SCHEMA = "component int, variance double, direction array<double>"


@dataclass(frozen=True)
class Whitening:
    """A whitening model fitted on ``n`` vectors. The per-dimension ``sums`` are exact for integer input.

    The rows of ``components`` are unit eigenvectors of the covariance (divisor ``n``), sorted by descending
    ``variances``, each with its largest-magnitude entry positive. Zero-variance directions are dropped.
    """

    n: int
    sums: tuple[float, ...]
    components: np.ndarray
    variances: np.ndarray

    @property
    def mean(self) -> np.ndarray:
        """The mean vector."""
        return np.array([total / self.n for total in self.sums])

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.variances.sum()

    def apply(
        self,
        rows: DataFrame,
        n_components: int | None = None,
        column: str = EMBEDDING_COLUMN,
    ) -> DataFrame:
        """Add a ``whitened`` column with each vector's leading whitened coordinates, or null for an invalid vector."""
        return rows.withColumn(
            "whitened",
            _transform_vector(
                rows[column], len(self.sums), self._projection(n_components)
            ),
        )

    def restore(
        self, rows: DataFrame, n_components: int | None = None, column: str = "whitened"
    ) -> DataFrame:
        """Invert ``apply``: add a ``restored`` column with the reconstructed vector, or null for invalid input.

        With a subset of the components, the result is the closest approximation that they can represent.
        """
        mean = self.mean
        scaled = self.components[:n_components] * np.sqrt(
            self.variances[:n_components, None]
        )
        return rows.withColumn(
            "restored",
            _transform_vector(
                rows[column], len(scaled), lambda block: block @ scaled + mean
            ),
        )

    def components_for(self, variance_ratio: float) -> int:
        """Return the minimum number of leading components that explain ``variance_ratio`` of the variance."""
        return int(
            np.count_nonzero(
                np.cumsum(self.explained) - self.explained < variance_ratio
            )
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Publish the model at ``path`` so that the same transform can be applied to new vectors."""
        rows = zip(
            range(1, len(self.variances) + 1),
            self.variances,
            self.components,
            strict=True,
        )
        table = literal_frame(spark, rows, _COMPONENTS_SCHEMA).coalesce(1)
        versions.publish_table(table, path, {"n": self.n, "sums": self.sums})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the latest model saved at ``path``, bit for bit; raises ``FileNotFoundError`` if there is none."""
        version_dir = versions.current_version(spark, path)
        metadata = versions.read_version_metadata(spark, version_dir)
        table = (
            spark.read.schema(_COMPONENTS_SCHEMA)
            .parquet(version_dir)
            .toArrow()
            .sort_by("component")
        )
        components = (
            pc.list_flatten(table["direction"])
            .to_numpy()
            .reshape(len(table), len(metadata["sums"]))
        )
        return cls(
            metadata["n"],
            tuple(metadata["sums"]),
            components,
            table["variance"].to_numpy(),
        )

    def deviation(self, vector: Column) -> Column:
        """Compute ``|n * vector - sums|**2`` exactly for a valid integer vector; null otherwise or beyond 38 digits.

        This ranks vectors by their distance from the mean without rounding error, so equal distances tie.
        """
        n, width = self.n, len(self.sums)
        # With sums = n * centre + remainder, the terms fit in 64 bits for any n, unless the entries are very large.
        centre, remainder = (
            np.array([divmod(total, n) for total in self.sums], np.int64)
            .reshape(width, 2)
            .T
        )
        limit = min(math.isqrt(2**62 // max(width, 1)), 2**62 // max(n * width, 1))
        constant = sum(value**2 for value in remainder.tolist())

        @F.arrow_udf("decimal(38, 0)")
        def compute_deviation(vectors: pa.Array) -> pa.Array:
            is_valid, entries = _extract_valid_vectors(vectors, width)
            fits_int64 = np.abs(entries - centre.astype(float)).max(initial=0) < limit
            diffs = (
                entries - centre
                if fits_int64
                else entries.astype(object) - centre.astype(object)
            )
            totals = (
                n**2 * (diffs * diffs).sum(axis=1).astype(object)
                - 2 * n * (diffs @ remainder).astype(object)
                + constant
            )
            values = np.full(len(vectors), None)
            values[is_valid] = np.where(totals < 10**38, totals, None)
            return pa.array(values, pa.decimal128(38, 0))

        return compute_deviation(vector)

    def identity_error(
        self,
        rows: DataFrame,
        n_components: int | None = None,
        column: str = EMBEDDING_COLUMN,
    ) -> float:
        """Return the maximum absolute difference between the whitened covariance and the identity; 0 if it is empty.

        On rows other than the training data, this measures distribution drift.
        """
        project = self._projection(n_components)
        width = len(self.sums)

        def project_with_intercept(block: np.ndarray) -> np.ndarray:
            return np.column_stack([np.ones(len(block)), project(block)])

        if (
            gram := _GramPasses(rows, column, width).of(project_with_intercept)
        ) is None:
            return 0.0
        moments = gram / gram[0, 0]
        covariance = moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:])
        return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))

    def _projection(
        self, n_components: int | None
    ) -> Callable[[np.ndarray], np.ndarray]:
        mean = self.mean
        scaled = self.components[:n_components].T / np.sqrt(
            self.variances[:n_components]
        )
        return lambda block: (block - mean) @ scaled


def fit_whitening(
    rows: DataFrame,
    column: str = EMBEDDING_COLUMN,
    matrices_per_sum: int = MATRICES_PER_SUM,
) -> Whitening:
    """Fit a whitening model on all valid vectors in ``column``, including duplicates.

    A vector is invalid if it is null or empty, contains a null, NaN or infinity, or does not have the most common
    width (ties go to the largest width). With no vectors, or only identical ones, there are no components.
    Components of equal variance form an arbitrary orthonormal basis of their subspace.
    """
    n, sums = _count_and_sums(rows, column)
    if not n:
        return Whitening(0, (), np.zeros((0, 0)), np.zeros(0))
    mean = np.array([total / n for total in sums])
    r_factor = _triangular_factor(
        _GramPasses(rows, column, len(sums), matrices_per_sum), mean, n
    )

    _, singular_values, components = np.linalg.svd(r_factor)
    # Rounding error in the factors and the mean can give a zero-variance direction a singular value this large.
    tolerance = (
        _EPSILON
        * len(sums)
        * (singular_values[0] + math.sqrt(n) * np.linalg.norm(mean))
    )
    components = components[singular_values > tolerance]
    signs = np.sign(
        np.take_along_axis(
            components, np.abs(components).argmax(axis=1, keepdims=True), axis=1
        )
    )
    return Whitening(
        n, sums, components * signs, singular_values[: len(components)] ** 2 / n
    )


def solve_triangular(rows: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Solve ``X @ upper == rows`` for X by recursive block substitution."""
    if len(upper) == 1:
        return rows / upper
    half = len(upper) // 2
    left = solve_triangular(rows[:, :half], upper[:half, :half])
    return np.hstack(
        [
            left,
            solve_triangular(
                rows[:, half:] - left @ upper[:half, half:], upper[half:, half:]
            ),
        ]
    )


class _GramPasses:
    """Computes Gram matrices of the valid vectors of one width. Each pass rereads the source, so lost tasks can be retried."""

    def __init__(
        self,
        rows: DataFrame,
        column: str,
        width: int,
        matrices_per_sum: int = MATRICES_PER_SUM,
    ):
        self._vectors = rows.select(rows[column].alias("vector"))
        self._width = width
        self._matrices_per_sum = matrices_per_sum
        self._n_tasks = self._vectors.rdd.getNumPartitions()

    def of(self, transform: Callable[[np.ndarray], np.ndarray]) -> np.ndarray | None:
        """Return the Gram matrix of the valid vectors after ``transform``, or ``None`` if there are none."""
        width = self._width

        def compute_partial_gram(batches: Batches) -> Batches:
            blocks = (
                transform(_extract_valid_vectors(batch["vector"], width)[1])
                for batch in batches
            )
            return _sum_to_batches(block.T @ block for block in blocks if len(block))

        def merge_partials(batches: Batches) -> Batches:
            return _sum_to_batches(
                np.frombuffer(matrix.as_buffer())
                for batch in batches
                for matrix in batch["matrix"]
            )

        matrices = self._vectors.mapInArrow(compute_partial_gram, _MATRIX_SCHEMA)
        n_tasks = self._n_tasks
        while n_tasks > self._matrices_per_sum:
            n_tasks = math.ceil(n_tasks / self._matrices_per_sum)
            matrices = matrices.repartition(n_tasks).mapInArrow(
                merge_partials, _MATRIX_SCHEMA
            )
        if not (partials := matrices.collect()):
            return None
        total = sum(np.frombuffer(row.matrix) for row in partials)
        return total.reshape(math.isqrt(len(total)), -1)


def _count_and_sums(rows: DataFrame, column: str) -> tuple[int, tuple[float, ...]]:
    is_integral = isinstance(rows.schema[column].dataType.elementType, IntegralType)
    sql_type, arrow_type = (
        ("decimal(38, 0)", pa.decimal128(38, 0))
        if is_integral
        else ("double", pa.float64())
    )

    def sum_partition(batches: Batches) -> Batches:
        counts, sums = Counter(), Counter()
        for batch in batches:
            for width in (
                batch["vector"].value_lengths().drop_null().unique().to_pylist()
            ):
                entries = _extract_valid_vectors(batch["vector"], width)[1]
                counts[width] += len(entries)
                sums[width] += (
                    _exact_sums(entries)
                    if is_integral
                    else entries.sum(axis=0, dtype=float)
                )
        for width, n in (+counts).items():
            totals = pa.array(sums[width].tolist(), arrow_type)
            yield pa.record_batch(
                {
                    "width": [width],
                    "n": [n],
                    "totals": pa.ListArray.from_arrays([0, width], totals),
                }
            )

    vectors = rows.select(rows[column].alias("vector"))
    partials = vectors.mapInArrow(
        sum_partition, f"width bigint, n bigint, totals array<{sql_type}>"
    )
    entries = partials.selectExpr("width", "n", "posexplode(totals) AS (place, total)")
    per_dimension = entries.groupBy("width", "place").agg(
        F.sum("n").alias("n"), F.sum("total").alias("total")
    )
    per_width = per_dimension.groupBy("width", "n").agg(
        F.expr("sort_array(collect_list((place, total))).total AS sums")
    )
    most_common = per_width.orderBy(F.desc("n"), F.desc("width")).first()
    return (
        (most_common.n, tuple(map(int if is_integral else float, most_common.sums)))
        if most_common
        else (0, ())
    )


def _exact_sums(entries: np.ndarray) -> np.ndarray:
    """Return column sums as Python integers. The high and low 32 bits are summed separately to avoid overflow."""
    high, low = (
        half.sum(axis=0).astype(object)
        for half in np.divmod(entries.astype(np.int64), 1 << 32)
    )
    return (high << 32) + low


def _triangular_factor(passes: _GramPasses, mean: np.ndarray, n: int) -> np.ndarray:
    """Compute R in the QR factorisation of the centred vectors. Q is never stored; each pass recomputes it."""
    width, factors = len(mean), []
    for _ in range(_MAX_PASSES):
        gram = passes.of(lambda block: reduce(solve_triangular, factors, block - mean))
        min_eigenvalue, max_eigenvalue = np.linalg.eigvalsh(gram)[[0, -1]]
        if max_eigenvalue == 0:
            return np.zeros_like(gram)
        if min_eigenvalue * _MAX_CONDITION_NUMBER > max_eigenvalue:
            factors.append(np.linalg.cholesky(gram, upper=True))
            break
        # The shift exceeds the Gram matrix's rounding errors, so the factorisation cannot break down.
        shift = (
            11
            * width
            * (min(n, _TERMS_PER_SUM) + width + 1)
            * _EPSILON
            / 2
            * max_eigenvalue
        )
        factors.append(np.linalg.cholesky(gram + shift * np.eye(width), upper=True))
    return reduce(np.matmul, reversed(factors))


def _transform_vector(
    vector: Column, width: int, transform: Callable[[np.ndarray], np.ndarray]
) -> Column:
    """Apply ``transform``, which takes a matrix of row vectors, to the valid vectors; invalid ones become null."""

    @F.arrow_udf("array<double>")
    def map_vectors(vectors: pa.Array) -> pa.Array:
        is_valid, entries = _extract_valid_vectors(vectors, width)
        transformed = transform(entries)
        offsets = np.append(0, np.cumsum(is_valid)) * transformed.shape[1]
        return pa.ListArray.from_arrays(
            offsets, transformed.ravel(), mask=pa.array(~is_valid)
        )

    return map_vectors(vector)


def _extract_valid_vectors(
    vectors: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a validity mask and a matrix with the valid vectors as rows."""
    is_valid = (vectors.value_lengths().fill_null(0).to_numpy() == width) & (width > 0)
    entries = vectors.filter(is_valid).flatten()
    shape = (np.count_nonzero(is_valid), width)
    is_finite = (
        pc.is_finite(entries)
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
        .reshape(shape)
        .all(axis=1)
    )
    is_valid[is_valid] = is_finite
    return is_valid, entries.fill_null(0).to_numpy().reshape(shape)[is_finite]


def _sum_to_batches(matrices: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    if isinstance(total := sum(matrices), np.ndarray):
        yield pa.record_batch({"matrix": [total.tobytes()]})
