"""Shuffle records by key when a corpus yields a record for nearly every word.

A Spark row would be several times the size of such a record, so each task combines its records for a shard map-side
and shuffles them as one compressed block. A block holds each key once, so a hot key cannot skew a shard.

With very many shards, a block would shrink to a single record. Each task therefore writes to at most ``fan_out``
addresses; beyond that, records reach their shard in several hops and are merged again at each.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import count
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from corpuslab.llm.batches import Batches, map_text_batches, mix_hash64

RECORDS_PER_SHARD = 1 << 20
FAN_OUT = 1 << 12

_SHARDS_PER_TASK = 4
_SHUFFLE_BLOCK_SCHEMA = "address bigint, records binary"

TableTransform = Callable[[pa.Table], pa.Table]


def estimate_shard_count(spark: SparkSession, n_records: int) -> int:
    """Return a shard count high enough for each shard to fit in a task and for every core to get one."""
    return max(
        math.ceil(n_records / RECORDS_PER_SHARD), spark.sparkContext.defaultParallelism
    )


def summed_by_key(records: pa.Table) -> pa.Table:
    """Group (key, integer) records by key and sum the integers."""
    keys = records[0].combine_chunks().dictionary_encode()
    sums = np.zeros(len(keys.dictionary), np.int64)
    np.add.at(sums, keys.indices.to_numpy(), records[1].to_numpy())
    return pa.table([keys.dictionary, sums], records.column_names)


@dataclass(frozen=True)
class Shards:
    """Shuffle records of integers and bytes. ``merge`` reduces by key, and ``locate`` maps each key to its shard."""

    n_shards: int
    merge: TableTransform
    locate: Callable[[pa.Table], np.ndarray]
    fan_out: int = FAN_OUT

    def send(
        self, texts: DataFrame, extract_records: Callable[[pa.RecordBatch], pa.Table]
    ) -> DataFrame:
        """Apply ``extract_records`` to batches of ``texts`` and return the records as shuffle blocks."""

        def build_blocks(batches: Batches) -> Batches:
            buffer = []
            for batch in batches:
                buffer.append(extract_records(batch))
                if sum(map(len, buffer)) >= RECORDS_PER_SHARD:
                    yield from self._from_this_task(
                        pa.concat_tables(buffer)
                    ).to_batches()
                    buffer = []
            if buffer:
                yield from self._from_this_task(pa.concat_tables(buffer)).to_batches()

        return map_text_batches(texts, build_blocks, _SHUFFLE_BLOCK_SCHEMA)

    def receive(
        self, blocks: DataFrame, transform: TableTransform, schema: str
    ) -> DataFrame:
        """Shuffle ``blocks`` to their shards and apply ``transform`` to each shard's fully merged records."""

        def forward(hop: int, group: pa.Table) -> pa.Table:
            return self._packed(
                _deserialize_records(group), group["address"][0].as_py(), hop
            )

        for hop in range(2, self._n_hops + 1):
            blocks = self._per_address(
                blocks, partial(forward, hop), _SHUFFLE_BLOCK_SCHEMA
            )
        return self._per_address(
            blocks,
            lambda group: transform(self.merge(_deserialize_records(group))),
            schema,
        )

    def relay(
        self, blocks: DataFrame, transform: TableTransform, to: Self | None = None
    ) -> DataFrame:
        """Like ``receive``, but pack the output of ``transform`` into blocks for the shards ``to`` (default: these)."""
        return self.receive(
            blocks,
            lambda records: (to or self)._from_this_task(transform(records)),
            _SHUFFLE_BLOCK_SCHEMA,
        )

    @property
    def _n_hops(self) -> int:
        return next(hops for hops in count(1) if self.fan_out**hops >= self.n_shards)

    @property
    def _radix(self) -> int:
        return next(radix for radix in count(1) if radix**self._n_hops >= self.n_shards)

    def _per_address(
        self, blocks: DataFrame, transform: TableTransform, schema: str
    ) -> DataFrame:
        def process_group(group: pa.Table) -> pa.Table:
            result = transform(group)
            pa.default_memory_pool().release_unused()
            return result

        n_cores = blocks.sparkSession.sparkContext.defaultParallelism
        n_tasks = max(math.ceil(self.n_shards / _SHARDS_PER_TASK), 2 * n_cores)
        return (
            blocks.repartition(n_tasks, "address")
            .groupBy("address")
            .applyInArrow(process_group, schema)
        )

    def _from_this_task(self, records: pa.Table) -> pa.Table:
        # Unlike a batch number, the partition id is stable across retries, so routing is deterministic.
        (origin,) = mix_hash64(
            np.array([TaskContext.get().partitionId()], np.uint64)
        ).tolist()
        return self._packed(records, origin % self._radix**self._n_hops, hop=1)

    def _packed(self, records: pa.Table, origin: int, hop: int) -> pa.Table:
        """Build one block per address. Each hop replaces one more digit of ``origin`` with the target shard's."""
        records, modulus = self.merge(records), self._radix**hop
        addresses = (
            origin - origin % modulus + self.locate(records).astype(np.int64) % modulus
        )
        digits = (addresses % modulus // (modulus // self._radix)).astype(
            np.min_scalar_type(self._radix)
        )
        order = np.argsort(digits, kind="stable")
        starts = np.flatnonzero(np.diff(addresses[order], prepend=-1))
        payloads = [
            _serialize_records(records.take(rows))
            for rows in np.split(order, starts)[1:]
        ]
        return pa.table(
            {
                "address": addresses[order[starts]],
                "records": pa.array(payloads, pa.binary()),
            }
        )


def _serialize_records(records: pa.Table) -> bytes:
    # Adjacent byte strings share prefixes once sorted, which delta encoding omits.
    string_cols = [
        field.name for field in records.schema if not pa.types.is_integer(field.type)
    ]
    records = records.sort_by(string_cols[0]) if string_cols else records
    encodings = dict.fromkeys(
        records.column_names, "DELTA_BINARY_PACKED"
    ) | dict.fromkeys(string_cols, "DELTA_BYTE_ARRAY")
    sink = pa.BufferOutputStream()
    options = {
        "use_dictionary": False,
        "write_statistics": False,
        "store_schema": False,
    }
    pq.write_table(
        records, sink, compression="zstd", column_encoding=encodings, **options
    )
    return sink.getvalue().to_pybytes()


def _deserialize_records(blocks: pa.Table) -> pa.Table:
    readers = (
        pq.ParquetFile(pa.BufferReader(block.as_buffer()))
        for block in blocks["records"]
    )
    return pa.concat_tables(reader.read(use_threads=False) for reader in readers)
