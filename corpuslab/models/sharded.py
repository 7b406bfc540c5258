"""Fit a linear model whose coefficients stay on the executors, using vector-free L-BFGS (Chen, Wang and Zhou, 2014).

MLlib uses twelve bytes of heap per feature per example and collects a full gradient to the driver on every pass.
Here the examples stream from disk in compressed blocks, and the coefficients are split into shards that each store
their slice of the optimizer history. Each pass shuffles the required coefficients to each example partition, and its
gradient back to the shards. The driver receives only the inner products of the basis vectors, which are enough to
express the next step as a linear combination of them. An L1 penalty is handled as in OWL-QN (Andrew and Gao, 2007).

Shards and examples are pair RDDs with one key per partition. A union of co-partitioned RDDs merges corresponding
partitions, so only the messages are shuffled while the shards and examples stay in place.
"""

import math
import pickle
from collections.abc import Callable, Iterator
from contextlib import closing
from dataclasses import dataclass
from functools import partial
from itertools import groupby, islice
from operator import itemgetter
from types import SimpleNamespace

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

from corpuslab.models.features import BIAS
from corpuslab.models.packing import unpacked_block
from corpuslab.sources import files
from corpuslab.sources.scratch import scratch_path

COEFFICIENTS_PER_SHARD = 1 << 17

_LBFGS_HISTORY_SIZE = 10
_STEPS_PER_CHECKPOINT = 10
_SHARD_CHECKPOINT_SCHEMA = "shard binary"
_SUFFICIENT_DECREASE = 1e-4
_MIN_STEP_SIZE = 1e-7
# Estimated second derivative of the loss, as a fraction of the loss. Affects the number of passes, not the optimum.
_CURVATURE = 0.5


def logistic_loss(
    outputs: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-example cross-entropy and derivatives. ``outputs`` has a row per class, or a row of binary margins."""
    logits = (
        outputs if len(outputs) > 1 else np.vstack([np.zeros_like(outputs), outputs])
    )
    log_probs = logits - np.logaddexp.reduce(logits)
    one_hot = labels == np.arange(len(logits))[:, None]
    return (
        -(log_probs * one_hot).sum(axis=0),
        (np.exp(log_probs) - one_hot)[-len(outputs) :],
    )


def hinge_loss(
    outputs: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-example hinge loss and its derivative for binary classification."""
    signs = 2.0 * labels - 1
    losses = np.maximum(1 - signs * outputs, 0)
    return losses[0], -signs * (losses > 0)


@dataclass(frozen=True)
class Objective:
    """The weighted mean ``loss`` plus ``l2 / 2 * w**2 + l1 * |w|`` for every coefficient except the intercepts.

    ``n_features`` includes the intercept, and each feature has ``n_outputs`` coefficients.
    """

    n_features: int
    l2: float
    l1: float = 0.0
    n_outputs: int = 1
    loss: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]] = (
        logistic_loss
    )


def fit_sharded(
    blocks: DataFrame,
    objective: Objective,
    tolerance: float,
    max_passes: int,
    l2_factors: np.ndarray | None = None,
) -> tuple[np.ndarray, int]:
    """Minimize ``objective`` over ``pack_block`` rows. Return the coefficients (a row per output) and the pass count.

    ``l2_factors`` scales each feature's L2 penalty. The fit stops when the improvement over the history window,
    relative to the initial objective value, is at most ``tolerance / 4``, or when no step improves the objective.
    """
    with closing(_OptimizerState(blocks, objective)) as optimizer:
        current = optimizer.start(l2_factors)
        objective_history, step_size, n_passes = [current.value], 1.0, 0
        while (
            n_passes < max_passes
            and step_size >= _MIN_STEP_SIZE
            and current.products[-1, -1] > 0
        ):
            trial, n_passes = (
                optimizer.try_step(
                    step_size * _lbfgs_basis_coefficients(current.products)
                ),
                n_passes + 1,
            )
            delta = trial.value - current.value
            if not delta < min(_SUFFICIENT_DECREASE * trial.slope, 0):
                step_size *= (
                    np.clip(trial.slope / (trial.slope - delta) / 2, 0.1, 0.5)
                    if delta > trial.slope
                    else 0.1
                )
                continue
            optimizer.keep_step()
            current, step_size = trial, 1.0
            objective_history.append(current.value)
            if len(objective_history) > _LBFGS_HISTORY_SIZE:
                if (
                    objective_history[-1 - _LBFGS_HISTORY_SIZE] - objective_history[-1]
                    <= tolerance * objective_history[0] / 4
                ):
                    break
        return optimizer.coefficients(), n_passes


@dataclass(frozen=True)
class _StepResult:
    """The objective value after a step, the change predicted by the gradient, and the Gram matrix of the new basis."""

    value: float
    slope: float
    products: np.ndarray


def _lbfgs_basis_coefficients(gram: np.ndarray) -> np.ndarray:
    """Express the L-BFGS step in terms of the basis: the stored (step, gradient delta) pairs, then the gradient."""
    direction = np.append(np.zeros(len(gram) - 1), -1)
    alphas = []
    pairs = [
        (s_idx, s_idx + 1)
        for s_idx in range(0, len(gram) - 1, 2)
        if gram[s_idx, s_idx + 1] > 0
    ]
    for s_idx, y_idx in reversed(pairs):
        alphas.append(gram[s_idx] @ direction / gram[s_idx, y_idx])
        direction[y_idx] -= alphas[-1]
    if pairs:
        s_idx, y_idx = pairs[-1]
        direction *= gram[s_idx, y_idx] / gram[y_idx, y_idx]
    for (s_idx, y_idx), alpha in zip(pairs, reversed(alphas)):
        direction[s_idx] += alpha - gram[y_idx] @ direction / gram[s_idx, y_idx]
    return direction


class _OptimizerState:
    """Holds the persisted examples and the shards for both the last accepted step and the current trial step."""

    def __init__(self, blocks: DataFrame, objective: Objective):
        self._spark = blocks.sparkSession
        self._objective = objective
        n_shards = math.ceil(
            objective.n_features * objective.n_outputs / COEFFICIENTS_PER_SHARD
        )
        shard_size = math.ceil(objective.n_features / n_shards)
        self._ranges = [
            slice(start, start + shard_size)
            for start in range(0, objective.n_features, shard_size)
        ]
        self._n_parts = n_partitions = min(
            blocks.rdd.getNumPartitions(), self._spark.sparkContext.defaultParallelism
        )
        keyed_blocks = blocks.rdd.mapPartitionsWithIndex(
            lambda partition_id, rows: (
                (i % n_partitions, tuple(row))
                for i, row in enumerate(rows, partition_id)
            )
        )
        self._blocks = keyed_blocks.partitionBy(n_partitions).persist(
            StorageLevel.DISK_ONLY
        )
        self._shards = self._trial = self._checkpoint = None
        self._n_steps = 0

    def start(self, l2_factors: np.ndarray | None) -> _StepResult:
        """Initialize the shards and evaluate the objective at zero."""
        stats = _map_partitions_by_key(
            self._blocks, partial(_compute_feature_stats, self._objective, self._ranges)
        )
        stats = stats.flatMap(itemgetter(1)).partitionBy(len(self._ranges))
        self._shards = _map_partitions_by_key(
            stats, partial(_init_shard, self._objective, self._ranges, l2_factors)
        )
        result = self.try_step(np.zeros(0))
        self.keep_step()
        return result

    def try_step(self, mix: np.ndarray) -> _StepResult:
        """Evaluate the step given by the basis coefficients ``mix`` in one pass over all examples."""
        if self._trial is not None:
            self._trial.unpersist()
        coef_slices = self._shards.flatMap(
            lambda pair: _scatter_coefficients(mix, *pair)
        ).partitionBy(self._n_parts)
        grads = _map_partitions_by_key(
            coef_slices.union(self._blocks),
            partial(_compute_partition_gradients, self._objective, self._ranges),
        )
        grads = grads.flatMap(itemgetter(1)).partitionBy(len(self._ranges))
        self._trial = _map_partitions_by_key(
            grads.union(self._shards), partial(_update_shard, mix)
        ).persist(StorageLevel.DISK_ONLY)
        return _StepResult(
            *map(sum, zip(*self._trial.map(lambda pair: pair[1].outcome).collect()))
        )

    def keep_step(self) -> None:
        """Accept the trial step. Periodically checkpoint the shards to truncate lineage and free shuffle files."""
        self._shards.unpersist()
        self._shards, self._trial, self._n_steps = self._trial, None, self._n_steps + 1
        if self._n_steps % _STEPS_PER_CHECKPOINT == 0:
            path = scratch_path(self._spark, "shards")
            self._shards.map(lambda pair: (pickle.dumps(pair),)).toDF(
                _SHARD_CHECKPOINT_SCHEMA
            ).write.parquet(path)
            self._release_shards()
            checkpoint_df = self._spark.read.schema(_SHARD_CHECKPOINT_SCHEMA).parquet(
                path
            )
            self._shards = checkpoint_df.rdd.map(
                lambda row: pickle.loads(row.shard)
            ).partitionBy(len(self._ranges))
            self._checkpoint = path

    def coefficients(self) -> np.ndarray:
        """Collect the model coefficients as of the last accepted step."""
        coef_slices, offsets = zip(
            *self._shards.values().map(lambda s: (s.point, s.point @ s.means)).collect()
        )
        coefficients = np.hstack(coef_slices, dtype=float)
        coefficients[:, BIAS] -= sum(offsets)
        return coefficients

    def close(self) -> None:
        """Release all persisted RDDs and checkpoint files."""
        if self._trial is not None:
            self._trial.unpersist()
        if self._shards is not None:
            self._release_shards()
        self._blocks.unpersist()

    def _release_shards(self) -> None:
        self._shards.unpersist().cleanShuffleDependencies()
        if self._checkpoint is not None:
            files.remove_own_folder(self._spark, self._checkpoint)


def _map_partitions_by_key(pair_rdd: RDD, func: Callable) -> RDD:
    """Apply ``func(key, values)`` to each partition's key, passing the values as a lazy iterator."""

    def map_partition(arriving: Iterator[tuple]) -> Iterator[tuple]:
        return (
            (key, func(key, map(itemgetter(1), group)))
            for key, group in groupby(arriving, itemgetter(0))
        )

    return pair_rdd.mapPartitions(map_partition, preservesPartitioning=True)


def _compute_feature_stats(
    objective: Objective, ranges: list[slice], part: int, blocks: Iterator
) -> list[tuple]:
    """Return, for each shard, this partition's feature bitmap, weighted feature counts and total example weight."""
    totals = np.zeros(objective.n_features)
    for features, lengths, _, weights in map(unpacked_block, blocks):
        np.add.at(totals, features, np.repeat(weights, lengths))
    totals_by_shard = (totals[shard_range] for shard_range in ranges)
    return list(
        enumerate(
            (part, np.packbits(sums > 0), sums[sums > 0], totals[BIAS])
            for sums in totals_by_shard
        )
    )


def _bitmap_to_indices(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(bitmap).view(bool))


def _init_shard(
    objective: Objective,
    ranges: list[slice],
    l2_factors: np.ndarray | None,
    number: int,
    holdings: Iterator,
) -> SimpleNamespace:
    """Initialize a shard at zero. Features are centred on their ``means`` to decouple them from the intercept."""
    is_token = np.arange(objective.n_features)[ranges[number]] != BIAS
    totals = np.zeros(len(is_token))
    total_weight = 0.0
    bitmaps = {}
    for part, bitmap, sums, part_weight in holdings:
        bitmaps[part] = bitmap
        totals[_bitmap_to_indices(bitmap)] += sums
        total_weight += part_weight
    l2 = (
        objective.l2
        * is_token
        * (1 if l2_factors is None else l2_factors[ranges[number]])
    )
    return SimpleNamespace(
        held=bitmaps,
        weight=total_weight,
        is_intercept=~is_token,
        l1=objective.l1 * is_token,
        l2=l2,
        means=is_token * totals / total_weight,
        point=np.zeros((objective.n_outputs, len(is_token)), np.float32),
        basis=[],
    )


def _apply_step(shard: SimpleNamespace, mix: np.ndarray) -> np.ndarray:
    """Return the shard's coefficients after a step, applying OWL-QN's orthant projection under an L1 penalty.

    The projection lets a coefficient leave zero only in the descent direction, and clips it to zero on a sign change.
    """
    if not shard.basis:
        return shard.point
    coefs = shard.point + shard.units * sum(
        factor * vector for factor, vector in zip(mix, shard.basis, strict=True)
    )
    if shard.l1.any():
        orthant = np.where(shard.point == 0, -shard.basis[-1], shard.point)
        coefs[(coefs * orthant <= 0) & (shard.l1 > 0)] = 0
    return coefs.astype(np.float32)


def _scatter_coefficients(
    mix: np.ndarray, number: int, shard: SimpleNamespace
) -> Iterator[tuple]:
    coefs = _apply_step(shard, mix)
    offset = coefs @ shard.means
    return (
        (part, (number, bitmap, coefs[:, _bitmap_to_indices(bitmap)], offset))
        for part, bitmap in shard.held.items()
    )


def _compute_partition_gradients(
    objective: Objective, ranges: list[slice], part: int, arriving: Iterator
) -> list[tuple]:
    """Return this partition's gradient and loss for each shard.

    ``arriving`` must yield one coefficient slice per shard, followed by the partition's blocks.
    """
    coefficients, gradient = np.zeros((2, objective.n_outputs, objective.n_features))
    ids_by_shard, offset, loss = [], np.zeros((objective.n_outputs, 1)), 0.0
    for shard_id, bitmap, values, shard_offset in sorted(
        islice(arriving, len(ranges)), key=itemgetter(0)
    ):
        ids_by_shard.append(ranges[shard_id].start + _bitmap_to_indices(bitmap))
        coefficients[:, ids_by_shard[-1]] = values
        offset += shard_offset[:, None]
    for features, lengths, labels, weights in map(unpacked_block, arriving):
        starts = np.cumsum(lengths) - lengths
        outputs = (
            np.array(
                [
                    np.add.reduceat(coef_row.take(features), starts)
                    for coef_row in coefficients
                ]
            )
            - offset
        )
        losses, derivatives = objective.loss(outputs, labels)
        loss += weights @ losses
        for gradient_row, derivative_row in zip(gradient, derivatives):
            np.add.at(
                gradient_row, features, np.repeat(weights * derivative_row, lengths)
            )
    return list(
        enumerate(
            (part, gradient[:, ids].astype(np.float32), gradient[:, BIAS], loss)
            for ids in ids_by_shard
        )
    )


def _update_shard(mix: np.ndarray, _: int, arriving: Iterator) -> SimpleNamespace:
    """Return the shard's state after the step, including its contribution to the step result.

    ``arriving`` must yield each partition's gradient, followed by the shard.
    """
    *partition_results, shard = arriving
    coefs = _apply_step(shard, mix)
    grad_sum = np.zeros(coefs.shape)
    bias_grad = np.zeros(len(coefs))
    loss = 0.0
    for part, part_grad, part_bias_grad, part_loss in sorted(
        partition_results, key=itemgetter(0)
    ):
        grad_sum[:, _bitmap_to_indices(shard.held[part])] += part_grad
        bias_grad = bias_grad + part_bias_grad
        loss = loss + part_loss
    gradient = (
        grad_sum - np.outer(bias_grad, shard.means)
    ) / shard.weight + shard.l2 * coefs
    pseudo_grad = gradient + np.where(
        coefs == 0, -np.clip(gradient, -shard.l1, shard.l1), shard.l1 * np.sign(coefs)
    )

    # Diagonal preconditioning: scale the basis so that all coefficients have roughly the same curvature.
    sqrt_curvature = np.sqrt(
        _CURVATURE * loss / shard.weight * (shard.means + shard.is_intercept) + shard.l2
    )
    scales = np.divide(
        1, sqrt_curvature, out=np.ones_like(sqrt_curvature), where=sqrt_curvature > 0
    )
    history, slope = [], 0.0
    if shard.basis:
        step = coefs - shard.point
        ratio = (scales / shard.units).astype(np.float32)
        history = [
            vector * ratio if i % 2 else vector / ratio
            for i, vector in enumerate(shard.basis[:-1])
        ]
        history = [*history, step / scales, (gradient - shard.gradient) * scales][
            -2 * _LBFGS_HISTORY_SIZE :
        ]
        slope = np.vdot(step / shard.units, shard.basis[-1])
    basis = [
        vector.astype(np.float32, copy=False)
        for vector in (*history, pseudo_grad * scales)
    ]
    basis_matrix = np.array(basis, float).reshape(len(basis), -1)
    penalty = (shard.l2 / 2 * coefs * coefs + shard.l1 * np.abs(coefs)).sum()
    result = (
        shard.is_intercept.any() * loss / shard.weight + penalty,
        slope,
        basis_matrix @ basis_matrix.T,
    )
    updates = {
        "point": coefs,
        "gradient": gradient,
        "units": scales,
        "basis": basis,
        "outcome": result,
    }
    return SimpleNamespace(**vars(shard) | updates)
