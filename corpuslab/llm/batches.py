"""Utilities for processing size-limited Arrow batches on executors."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

MAX_BATCH_BYTES = 1 << 20
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# Avoid a ``type`` statement: it would be pickled by reference, and executors may not have this package installed.
Batches = Iterator[pa.RecordBatch]


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the session's Arrow batch size unless it is already configured. Intended for job entry points.

    Spark defaults to 64 MB, and each task holds several copies in memory. Batch size does not affect results.
    """
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, 7 * MAX_BATCH_BYTES // 4)


def map_text_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Run ``mapInArrow`` over batches with at most ``MAX_BATCH_BYTES`` of ``text``, or a single oversized row."""
    return df.mapInArrow(lambda batches: func(_split_batches(batches)), schema)


def iter_batch_bounds(offsets: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Yield ``(start, end)`` ranges spanning at most ``max_size`` offset units; an oversized value gets its own."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, side="right")) - 1,
        )
        yield start, end
        start = end


def _split_batches(batches: Iterable[pa.RecordBatch]) -> Batches:
    for batch in batches:
        offsets = np.concatenate(
            [[0], np.cumsum(pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64)]
        )
        for start, end in iter_batch_bounds(offsets, MAX_BATCH_BYTES):
            yield batch.slice(start, end - start)
        # Release explicitly: the allocators retain freed memory, and workers are reused across many stages.
        pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous byte buffer and value offsets of a string or binary array."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a byte buffer and offsets; the inverse of ``flatten_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def utf8_values(texts: pa.Array) -> list[bytes]:
    """Return the raw UTF-8 bytes of each string without decoding."""
    return texts.cast(pa.large_binary()).to_pylist()


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. For integers this is several times faster than ``np.unique``."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit values, so each output bit depends on every input bit."""
    # Shifts and multipliers are from the SplitMix64 finalizer.
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)
