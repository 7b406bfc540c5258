"""Compact serialization for arrays that are persisted across training passes or sent between processes."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpuslab.models.features import BIAS

BLOCK_SCHEMA = "gaps binary, lengths binary, labels binary, weights binary"

_SIZE_BYTES = 8


def compress_array(values: np.ndarray, dtype: type) -> bytes:
    """Cast a vector to ``dtype``, byte-shuffle it (group bytes by position) and compress it with zstd."""
    byte_planes = (
        values.astype(dtype)
        .view(np.uint8)
        .reshape(-1, np.dtype(dtype).itemsize)
        .T.tobytes()
    )
    return len(byte_planes).to_bytes(_SIZE_BYTES) + pa.compress(
        byte_planes, "zstd", asbytes=True
    )


def decompress_array(data: bytes, dtype: type) -> np.ndarray:
    """Restore a vector serialized by ``compress_array``."""
    byte_planes = pa.decompress(
        data[_SIZE_BYTES:], int.from_bytes(data[:_SIZE_BYTES]), "zstd", asbytes=True
    )
    return (
        np.stack(
            np.frombuffer(byte_planes, np.uint8).reshape(np.dtype(dtype).itemsize, -1),
            axis=1,
        )
        .ravel()
        .view(dtype)
    )


def pack_block(
    features: np.ndarray, lengths: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> pa.RecordBatch:
    """Pack examples into one ``BLOCK_SCHEMA`` row. ``features`` holds their concatenated 1-based feature IDs.

    The intercept is prepended to each example. IDs are delta-encoded, so they compress best in ascending order.
    """
    deltas = np.diff(np.insert(features, np.cumsum(lengths) - lengths, BIAS), prepend=0)
    int_columns = {"gaps": deltas, "lengths": lengths + 1, "labels": labels}
    columns = {
        name: [compress_array(values, np.int32)] for name, values in int_columns.items()
    }
    return pa.record_batch(columns | {"weights": [compress_array(weights, np.float64)]})


def pack_count_vectors(vectors: DataFrame) -> DataFrame:
    """Pack rows of ``label``, ``weight`` and ``features`` (a sparse count vector) into ``BLOCK_SCHEMA`` rows."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indices = batch["indices"]
            counts = batch["values"].flatten().to_numpy().astype(int)
            lengths = np.bincount(
                indices.value_parent_indices().to_numpy(), counts, len(batch)
            ).astype(int)
            features = np.repeat(indices.flatten().to_numpy(), counts)
            yield pack_block(
                features, lengths, batch["label"].to_numpy(), batch["weight"].to_numpy()
            )

    fields = (
        F.unwrap_udt("features")[name].alias(name) for name in ("indices", "values")
    )
    return vectors.select("label", "weight", *fields).mapInArrow(pack, BLOCK_SCHEMA)


def unpacked_block(block: Sequence[bytes]) -> tuple[np.ndarray, ...]:
    """Unpack a ``BLOCK_SCHEMA`` row into features, lengths, labels and weights, including the intercepts."""
    deltas, lengths, labels = (
        decompress_array(column, np.int32) for column in block[:-1]
    )
    return (
        np.cumsum(deltas, dtype=np.intp),
        lengths,
        labels,
        decompress_array(block[-1], np.float64),
    )
