"""Shard grams by prefix, so each edge is co-located with the nodes whose counts it contributes to.

Prefixes such as "of the" start too many distinct grams for one shard. To avoid skew, grams with such a *hot* prefix
are sharded by a prefix one word longer. Hot prefixes are estimated from a sample of the texts. The estimate only
affects where a gram is counted: the counts are the same for any set of hot prefixes, provided all tasks use that set.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from corpuslab.llm.batches import Batches, binary_array, flatten_bytes, map_text_batches

SAMPLE_SHARE = 1 / 128

# A prefix is hot if this many prefixes of the same frequency would fill a shard.
_PREFIXES_PER_SHARD = 16
# Hot prefixes are flagged by hash in a bitmap of at most 16 MB. A false positive just means sharding by a longer prefix.
_FLAGS_PER_SHARD = 1 << 12
_MAX_FLAGS = 1 << 27


class GramPrefixes:
    """Extracts word prefixes from ``grams``. ``lengths`` holds the precomputed word count of each gram."""

    def __init__(self, grams: pa.ChunkedArray):
        self._data, self._offsets = flatten_bytes(grams.combine_chunks())
        self._spaces = np.flatnonzero(self._data == ord(" "))
        self._spaces_before = np.searchsorted(self._spaces, self._offsets)
        self.lengths = np.diff(self._spaces_before)

    def of(self, rows: np.ndarray, n_words: int) -> tuple[pa.Array, np.ndarray]:
        """Return the distinct ``n_words``-word prefixes of ``rows`` (must be ascending) and each row's index into them."""
        ends = self._offsets[rows + 1]
        is_longer = self.lengths[rows] > n_words
        ends[is_longer] = self._spaces[self._spaces_before[rows[is_longer]] + n_words]
        encoded = byte_slices(self._data, self._offsets[rows], ends).dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()


@dataclass(frozen=True)
class GramShards:
    """A plan for ``n_shards`` shards, with a broadcast bitmap that flags ``n_crowded`` hot prefixes."""

    n_shards: int
    n_crowded: int
    flags: Broadcast

    def locate(self, records: pa.Table) -> np.ndarray:
        """Assign each ``gram`` a shard by hashing its shortest non-hot prefix, or the whole gram if all are hot."""
        prefixes = GramPrefixes(records["gram"])
        shard_ids = np.zeros(len(records), np.int64)
        pending_rows, n_words = np.arange(len(records)), 1
        while len(pending_rows):
            distinct, indices = prefixes.of(pending_rows, n_words)
            hashes = gram_hashes(distinct)
            shard_ids[pending_rows] = (hashes % self.n_shards)[indices]
            should_extend = self.are_crowded(hashes)[indices] & (
                prefixes.lengths[pending_rows] > n_words
            )
            pending_rows = pending_rows[should_extend]
            n_words = n_words + 1
        return shard_ids

    def are_crowded(self, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the prefixes flagged as hot, given their ``gram_hashes``."""
        flags = self.flags.value
        return (flags[(hashes >> 6) % len(flags)] >> (hashes & 63)) & 1 == 1


def plan_shards(
    texts: DataFrame,
    extract_grams: Callable[[pa.RecordBatch], pa.Table],
    n_grams: int,
    n_shards: int,
    sample_share: float,
) -> GramShards:
    """Build a shard plan by detecting hot prefixes in a sample of ``texts``.

    ``n_grams`` is the approximate number of grams that ``extract_grams`` produces for all ``texts``.
    """

    def count_prefixes(batches: Batches) -> Batches:
        for batch in batches:
            prefixes = GramPrefixes(extract_grams(batch)["gram"])
            for n_words in range(1, prefixes.lengths.max(initial=0) + 1):
                distinct, indices = prefixes.of(
                    np.flatnonzero(prefixes.lengths >= n_words), n_words
                )
                yield pa.record_batch(
                    {"hash": gram_hashes(distinct), "count": np.bincount(indices)}
                )

    sample_counts = map_text_batches(
        texts.sample(float(sample_share), seed=0),
        count_prefixes,
        "hash bigint, count bigint",
    )
    totals = sample_counts.groupBy("hash").agg(F.sum("count").alias("count"))
    hot_prefixes = totals.where(
        F.col("count") > sample_share * n_grams / (n_shards * _PREFIXES_PER_SHARD)
    )
    flags = np.zeros(min(n_shards * _FLAGS_PER_SHARD, _MAX_FLAGS) // 64, np.int64)
    slots = hot_prefixes.groupBy(
        F.expr(f"pmod(shiftright(hash, 6), {len(flags)}) AS place")
    )
    slots = slots.agg(
        F.expr("bit_or(shiftleft(1L, int(hash & 63))) AS bits"), F.count("*").alias("n")
    ).toArrow()
    flags[slots["place"].to_numpy()] = slots["bits"].to_numpy()
    return GramShards(
        n_shards,
        int(slots["n"].to_numpy().sum()),
        texts.sparkSession.sparkContext.broadcast(flags),
    )


def byte_slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Return the given byte ranges of ``data`` as a binary array. The ranges must be sorted and must not overlap."""
    with_gaps = binary_array(
        data, np.append(np.column_stack([starts, ends]), len(data))
    )
    return with_gaps.take(2 * np.arange(len(starts)))


def gram_hashes(grams: pa.Array) -> np.ndarray:
    """Return a signed 64-bit hash of each gram."""
    hashes = map(xxh3_64_intdigest, grams.to_numpy(zero_copy_only=False))
    return np.fromiter(hashes, np.uint64, len(grams)).view(np.int64)
