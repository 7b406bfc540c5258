"""Pack documents into training sequences by bounded-space online best-fit (Csirik and Johnson, 2001)."""

import math
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpuslab.llm.expressions import index_range
from corpuslab.llm.joins import skew_join
from corpuslab.llm.tokenizer import (
    ID_TYPE,
    Vocabulary,
    encode_documents,
    decode_id_array,
)
from corpuslab.sources.scratch import staged

SEQUENCE_LENGTH = 1024
MAX_OPEN_BINS = 2048
PIECES_PER_SHARD = 8192


class OpenBins:
    """Track up to ``limit`` partially filled bins. Bit f of a bitset is set if any bin has exactly f free slots."""

    def __init__(self, capacity: int, limit: int):
        self._capacity, self._limit = capacity, limit
        self._with_free: dict[int, list[int]] = defaultdict(list)
        self._bitset = 0
        self._count = 0

    def __len__(self) -> int:
        return self._count

    def place(self, length: int, new_bin_id: int) -> tuple[int, int]:
        """Assign an item to the best-fitting open bin, or to ``new_bin_id`` if none fits; return its bin and offset.

        If a new bin is needed while at the limit, the fullest open bin is closed permanently.
        """
        if free_slots := self._least_free(length):
            bin_id = self._take(free_slots)
        else:
            if self._count == self._limit:
                self._take(self._least_free(1))
            bin_id, free_slots = new_bin_id, self._capacity
        if free_slots > length:
            self._with_free[free_slots - length].append(bin_id)
            self._bitset |= 1 << (free_slots - length)
            self._count += 1
        return bin_id, self._capacity - free_slots

    def _least_free(self, min_slots: int) -> int:
        fit_mask = self._bitset >> min_slots
        return min_slots + (fit_mask & -fit_mask).bit_length() - 1 if fit_mask else 0

    def _take(self, free_slots: int) -> int:
        bins = self._with_free[free_slots]
        if len(bins) == 1:
            self._bitset ^= 1 << free_slots
        self._count -= 1
        return bins.pop()


def pack_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = SEQUENCE_LENGTH,
    open_bins: int = MAX_OPEN_BINS,
    lane_pieces: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Pack every token of every document into sequences of at most ``capacity`` tokens.

    Only longer documents are split, into full-length pieces preceded by the shorter remainder. A full-length piece
    forms its own sequence and is never shuffled. The others are hash-partitioned into shards of about ``lane_pieces``,
    and each shard is packed as a stream with at most ``open_bins`` open sequences. Duplicates of a row go to the same
    shard, unless there are more than ``open_bins`` of them.

    Returns one row per piece: ``doc_id``, ``piece`` (zero-based), ``start`` (in its document), ``length``,
    ``sequence_id``, ``offset`` (in the sequence, without gaps) and the binary ``ids``. A null or empty text encodes to
    just the end token. Every row is packed, including duplicates and rows without an id. Pieces of equal length are
    ordered by ``doc_id``.
    """
    if min(capacity, open_bins, lane_pieces) < 1:
        raise ValueError("capacity, open_bins and lane_pieces must be positive")
    exploded = encode_documents(documents, vocabulary).select(
        "key", F.inline(_split_into_pieces(F.col("ids"), capacity))
    )
    # Materialize the pieces so that serial numbers are stable across retries and texts are encoded only once.
    pieces = staged(
        exploded.withColumn("serial", F.monotonically_increasing_id()), "pieces"
    )

    full = pieces.where(F.col("length") == capacity).selectExpr(
        "*", "serial AS sequence_id", "0L AS offset"
    )
    short = pieces.where(F.col("length") < capacity)
    packed = full.unionByName(
        short.join(
            _assign_to_sequences(short, capacity, open_bins, lane_pieces), "serial"
        )
    )
    return packed.select(
        "key.doc_id", "piece", "start", "length", "sequence_id", "offset", "ids"
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate ``pack_documents`` pieces into one row per sequence, with ``input_ids``, ``doc_ids``, ``offsets``."""
    part = F.struct(
        "offset", "doc_id", decode_id_array(F.col("ids")).alias("ids")
    ).alias("part")
    parts = pieces.select("sequence_id", part).groupBy("sequence_id")
    ordered = parts.agg(F.sort_array(F.collect_list("part")).alias("parts"))
    return ordered.selectExpr(
        "sequence_id",
        "flatten(parts.ids) AS input_ids",
        "parts.doc_id AS doc_ids",
        "parts.offset AS offsets",
    )


def _split_into_pieces(ids: Column, capacity: int) -> Column:
    id_width = ID_TYPE.itemsize
    n_tokens = (F.length(ids) / id_width).cast("bigint")

    def build_piece(index: Column) -> Column:
        end = (n_tokens - 1) % capacity + 1 + index * capacity
        start = F.greatest(end - capacity, F.lit(0))
        token_ids = F.substring(
            ids,
            (start * id_width + 1).cast("int"),
            ((end - start) * id_width).cast("int"),
        )
        fields = {
            "piece": index,
            "start": start,
            "length": end - start,
            "ids": token_ids,
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    return F.transform(index_range(F.ceil(n_tokens / capacity)), build_piece)


def _assign_to_sequences(
    pieces: DataFrame, capacity: int, open_bins: int, lane_pieces: int
) -> DataFrame:
    """Return ``sequence_id`` and ``offset`` per ``serial``. A sequence's id is the serial of its first piece."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_shard, bins = None, None
        for batch in batches:
            sequence_ids, offsets = [], []
            for shard, length, serial in zip(
                *(batch[name].to_pylist() for name in ("lane", "length", "serial"))
            ):
                if shard != current_shard:
                    current_shard = shard
                    bins = OpenBins(capacity, open_bins)
                sequence_id, offset = bins.place(length, serial)
                sequence_ids.append(sequence_id)
                offsets.append(offset)
            yield pa.record_batch(
                {
                    "serial": batch["serial"],
                    "sequence_id": sequence_ids,
                    "offset": offsets,
                }
            )

    n_pieces = max(pieces.count(), 1)
    n_shards = math.ceil(n_pieces / lane_pieces)
    # Pieces arrive in sorted runs, longest first. About half of a run opens bins, which stay open for the other half.
    n_runs = math.ceil(n_pieces / n_shards / (2 * open_bins))
    shard_expr = f"pmod(xxhash64(key, copy), {n_shards}) AS lane"
    run_expr = f"pmod(hash(key, copy), {n_runs}) AS wave"
    sharded = _with_copy_numbers(pieces, open_bins).selectExpr(
        "key", "serial", "length", shard_expr, run_expr
    )
    ordered = sharded.repartition("lane").sortWithinPartitions(
        "lane", "wave", F.desc("length"), "key", "serial"
    )
    return ordered.drop("key", "wave").mapInArrow(
        pack_batches, "serial bigint, sequence_id bigint, offset bigint"
    )


def _with_copy_numbers(pieces: DataFrame, max_per_key: int) -> DataFrame:
    """Add a ``copy`` column that salts the keys shared by more than ``max_per_key`` pieces.

    It is null for all other pieces, so their placement does not depend on how the corpus is partitioned.
    """
    hot_keys = staged(
        pieces.groupBy("key").count().where(F.col("count") > max_per_key), "hot-rows"
    )
    with_counts = skew_join(
        pieces.select("key", "serial", "length"), hot_keys, "key", "left"
    )
    return with_counts.withColumn(
        "copy", F.when(F.col("count").isNotNull(), F.col("serial"))
    )
