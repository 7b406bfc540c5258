"""Multi-index hashing (Norouzi, Punjani and Fleet, 2012): find all signatures within a Hamming distance.

If two signatures of m chunks differ in fewer than m * (e + 1) symbols, then by the pigeonhole principle one of the
chunks differs in at most e. Each way of masking e symbols of a chunk is a probe, so the two signatures match on at
least one probe and hash to the same bucket.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpuslab.llm.batches import mix_hash64, sorted_distinct

_PROBES_PER_SHARD = 1 << 19
_SHARD_LIST_COLUMNS = ("buckets", "nodes", "crowded")


@dataclass(frozen=True)
class HammingIndex:
    """An index over signatures of ``n_chunks`` integers, each packing ``chunk_length`` symbols of ``bits`` bits."""

    bits: int = 10
    chunk_length: int = 6
    n_chunks: int = 32
    chunk_errors: int = 1

    def __post_init__(self):
        if (
            self.bits * self.chunk_length > 62
            or not 0 <= self.chunk_errors < self.chunk_length
        ):
            raise ValueError(
                "a chunk must fit in 62 bits and have more symbols than allowed errors"
            )

    @property
    def length(self) -> int:
        """The number of symbols in a signature."""
        return self.n_chunks * self.chunk_length

    @property
    def radius(self) -> int:
        """The maximum Hamming distance at which two signatures are guaranteed to share a bucket."""
        return self.n_chunks * (self.chunk_errors + 1) - 1

    def pack(self, symbols: np.ndarray) -> np.ndarray:
        """Bit-pack the concatenated symbols of one or more signatures into integer chunks."""
        shifts = self.bits * np.arange(self.chunk_length)
        return (symbols.astype(np.int64).reshape(-1, self.chunk_length) << shifts).sum(
            axis=1
        )

    def distance(self, left: Column, right: Column) -> Column:
        """Return the Hamming distance between two signatures, in symbols."""
        top_bits = sum(
            1 << (self.bits * (position + 1) - 1)
            for position in range(self.chunk_length)
        )
        lower_bits = (1 << self.bits * self.chunk_length) - 1 - top_bits

        def count_mismatches(left_chunk: Column, right_chunk: Column) -> Column:
            # Adding an all-ones mask to a symbol's lower bits carries into its top bit unless they are all zero.
            differing = left_chunk.bitwiseXOR(right_chunk)
            carried = differing.bitwiseAND(lower_bits) + lower_bits
            return F.bit_count(carried.bitwiseOR(differing).bitwiseAND(top_bits))

        return F.aggregate(
            F.zip_with(left, right, count_mismatches),
            F.lit(0),
            lambda total, count: total + count,
        )

    def buckets(self, signatures: DataFrame) -> DataFrame:
        """Explode each ``signature`` into one row per probe, with its ``node``, ``probe`` index and ``bucket``."""
        masks = self._masks()
        chunks = signatures.select(
            "node", F.posexplode("signature").alias("chunk_number", "chunk")
        )
        probes = chunks.select(
            "*", F.posexplode(F.lit(masks)).alias("mask_number", "mask")
        )
        probes = probes.withColumn(
            "probe", F.col("chunk_number") * len(masks) + F.col("mask_number")
        )
        return probes.selectExpr(
            "node", "probe", "xxhash64(probe, chunk & mask) AS bucket"
        )

    def crowded_nodes(self, signatures: DataFrame) -> DataFrame:
        """Return each ``node`` that shares a bucket with another node.

        Most nodes have no collisions, and ruling them out dominates the cost, so probes are shuffled as packed arrays
        instead of rows. To avoid skew, a batch emits each bucket once, however many of its nodes fall into it.
        """
        masks = np.array(self._masks(), np.uint64)
        n_probes = self.n_chunks * len(masks)
        n_shards = max(math.ceil(signatures.count() * n_probes / _PROBES_PER_SHARD), 1)
        batch_size = max(_PROBES_PER_SHARD // n_probes, 1)
        salts = mix_hash64(np.arange(1, n_probes + 1, dtype=np.uint64))

        def shard_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in (
                source.slice(i, batch_size)
                for source in batches
                for i in range(0, len(source), batch_size)
            ):
                chunks = batch["signature"].flatten().to_numpy().view(np.uint64)
                buckets = mix_hash64(
                    (chunks[:, None] & masks).reshape(-1, n_probes) ^ salts
                ).ravel()
                yield _group_by_shard(
                    buckets, np.repeat(batch["node"].to_numpy(), n_probes), n_shards
                )

        def find_collisions(shard: pa.Table) -> pa.Table:
            buckets, nodes, batch_collisions = (
                shard[name].combine_chunks().flatten().to_numpy()
                for name in _SHARD_LIST_COLUMNS
            )
            order = np.argsort(buckets)
            shard_collisions = nodes[order][_has_equal_neighbour(buckets[order])]
            return pa.table(
                {
                    "node": sorted_distinct(
                        np.concatenate([batch_collisions, shard_collisions])
                    )
                }
            )

        schema = ", ".join(
            ["shard bigint", *(f"{name} array<bigint>" for name in _SHARD_LIST_COLUMNS)]
        )
        packed_probes = signatures.select("node", "signature").mapInArrow(
            shard_probes, schema
        )
        return (
            packed_probes.groupBy("shard")
            .applyInArrow(find_collisions, "node bigint")
            .distinct()
        )

    def _masks(self) -> list[int]:
        symbol_masks = [
            ((1 << self.bits) - 1) << (self.bits * position)
            for position in range(self.chunk_length)
        ]
        return [
            sum(subset)
            for subset in combinations(
                symbol_masks, self.chunk_length - self.chunk_errors
            )
        ]


def _has_equal_neighbour(sorted_values: np.ndarray) -> np.ndarray:
    equal = np.concatenate([[False], sorted_values[1:] == sorted_values[:-1], [False]])
    return equal[:-1] | equal[1:]


def _group_by_shard(
    buckets: np.ndarray, nodes: np.ndarray, n_shards: int
) -> pa.RecordBatch:
    """Build one row per shard: its distinct buckets, one node per bucket, and a slice of this batch's colliding nodes."""
    order = np.argsort(buckets)
    buckets, nodes = buckets[order], nodes[order]
    batch_collisions = sorted_distinct(nodes[_has_equal_neighbour(buckets)])
    is_first = np.concatenate([[True], buckets[1:] != buckets[:-1]])
    buckets = buckets[is_first]
    nodes = nodes[is_first]
    shards = (((buckets >> 32) * n_shards) >> 32).astype(np.int64)
    starts = np.flatnonzero(np.diff(shards, prepend=-1))
    offsets = np.append(starts, len(buckets))
    list_columns = [
        pa.ListArray.from_arrays(offsets, buckets.view(np.int64)),
        pa.ListArray.from_arrays(offsets, nodes),
        pa.ListArray.from_arrays(
            offsets * len(batch_collisions) // len(buckets), batch_collisions
        ),
    ]
    return pa.record_batch(
        [shards[starts], *list_columns], names=["shard", *_SHARD_LIST_COLUMNS]
    )
