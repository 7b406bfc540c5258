"""Store a tokenized corpus as flat binary files that a trainer can memory-map.

A folder holds shards in ascending ``doc_id`` order. Each shard consists of three headerless little-endian files:

``NAME.bin``
    The concatenated token ids of its documents, as unsigned 16-bit integers, or 32-bit for a larger vocabulary.
``NAME.idx``
    Unsigned 64-bit offsets, in tokens: one for the start of each document and one for the end of the last.
``NAME.docs``
    The signed 64-bit ``doc_id`` of each document. Documents with a null ``doc_id`` come last and have no entry.

The Parquet table ``manifest`` lists the shards with their global document and token offsets. It is written last, and
only the files it lists are valid: failed or retried tasks leave orphan files under other names.
"""

import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpuslab.llm.batches import (
    MAX_BATCH_BYTES,
    binary_array,
    flatten_bytes,
    map_text_batches,
    iter_batch_bounds,
)
from corpuslab.llm.documents import select_keyed_texts
from corpuslab.llm.tokenizer import ID_TYPE, Vocabulary
from corpuslab.sources import files

OFFSET_TYPE = np.dtype("<u8")
DOC_ID_TYPE = np.dtype("<i8")

_SHARD_FIELDS = (
    "shard bigint, name string, id_bytes bigint, n_documents bigint, n_tokens bigint"
)


def write_token_files(
    documents: DataFrame, folder: str, vocabulary: Vocabulary, shards: int | None = None
) -> DataFrame:
    """Tokenize all documents into ``folder`` and return the manifest. Raises ``FileExistsError`` if one exists.

    The texts are shuffled once, into at most ``shards`` range partitions by ``doc_id`` (by default the session's
    shuffle partitions), and each task streams its partition to its own files. ``folder`` must be accessible from every
    executor through ``pyarrow.fs``.

    Null or empty text is encoded as just the end-of-text token. Every row is written, including duplicates; rows with
    the same ``doc_id`` are ordered by text hash. Empty input produces an empty manifest.
    """
    spark = documents.sparkSession
    if files.exists(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder!r} already holds token files")
    uri = files.qualified_uri(spark, folder)

    # Duplicate rows are interchangeable. Sorting by source partition lets a range boundary split a long run of them.
    sort_order = [F.asc_nulls_last("doc_id"), F.asc("text_hash"), F.asc("origin")]
    texts = select_keyed_texts(documents).select(
        "key.*", "text", F.spark_partition_id().alias("origin")
    )
    partitioned_df = (
        texts.repartitionByRange(shards, *sort_order)
        if shards
        else texts.repartitionByRange(*sort_order)
    )
    sorted_df = partitioned_df.sortWithinPartitions(*sort_order)
    shard_entries = map_text_batches(
        sorted_df, lambda batches: _write_shard(batches, uri, vocabulary), _SHARD_FIELDS
    )

    # This unpartitioned window only processes one row per shard.
    cumulative_window = Window.orderBy("shard")
    base_offsets = {
        "document_base": F.sum("n_documents").over(cumulative_window)
        - F.col("n_documents"),
        "token_base": F.sum("n_tokens").over(cumulative_window) - F.col("n_tokens"),
    }
    shard_entries.withColumns(base_offsets).write.parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per shard in ``folder``. Raises ``FileNotFoundError`` if the write never completed."""
    return spark.read.parquet(files.require_path(spark, f"{folder}/manifest"))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``doc_id``, ``start`` (global token offset), ``n_tokens`` and binary ``ids`` for each stored document."""
    manifest = read_manifest(spark, folder)
    uri = files.qualified_uri(spark, folder)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield from Shard(uri, entry["name"], entry["id_bytes"]).batches(
                entry["token_base"]
            )

    partitioned_manifest = manifest.repartitionByRange(
        max(manifest.count(), 1), "shard"
    )
    return partitioned_manifest.mapInArrow(
        read_shards, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


class Shard:
    """Random-access reader for one shard. Local files are memory-mapped; remote files use range reads."""

    def __init__(self, folder_uri: str, name: str, id_bytes: int):
        filesystem, folder = fs.FileSystem.from_uri(folder_uri)
        open_file = (
            pa.memory_map
            if isinstance(filesystem, fs.LocalFileSystem)
            else filesystem.open_input_file
        )
        with (
            open_file(f"{folder}/{name}.idx") as index_file,
            open_file(f"{folder}/{name}.docs") as doc_id_file,
        ):
            self.offsets = np.frombuffer(index_file.read_buffer(), OFFSET_TYPE)
            self.doc_ids = np.frombuffer(doc_id_file.read_buffer(), DOC_ID_TYPE)
        self._ids = open_file(f"{folder}/{name}.bin")
        self._id_type = np.dtype(f"<u{id_bytes}")

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, number: int) -> np.ndarray:
        """Return the token ids of the document at zero-based index ``number`` in this shard."""
        number = range(len(self))[number]
        return self.tokens(int(self.offsets[number]), int(self.offsets[number + 1]))

    def tokens(self, start: int, end: int) -> np.ndarray:
        """Return the token ids in ``[start, end)``, which may cross document boundaries."""
        self._ids.seek(start * self._id_type.itemsize)
        return np.frombuffer(
            self._ids.read_buffer((end - start) * self._id_type.itemsize),
            self._id_type,
            end - start,
        )

    def batches(self, token_base: int) -> Iterator[pa.RecordBatch]:
        """Yield all documents as record batches with the ``read_token_files`` schema."""
        for start, end in iter_batch_bounds(
            self.offsets, MAX_BATCH_BYTES // ID_TYPE.itemsize
        ):
            offsets = self.offsets[start : end + 1].astype(np.int64)
            token_ids = self.tokens(int(offsets[0]), int(offsets[-1])).astype(ID_TYPE)
            doc_ids = pa.array(self.doc_ids[start:end])
            yield pa.record_batch(
                {
                    "doc_id": pa.concat_arrays(
                        [doc_ids, pa.nulls(end - start - len(doc_ids), doc_ids.type)]
                    ),
                    "start": token_base + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": binary_array(
                        token_ids, (offsets - offsets[0]) * ID_TYPE.itemsize
                    ).cast(pa.binary()),
                }
            )


def _write_shard(
    batches: Iterator[pa.RecordBatch], uri: str, vocabulary: Vocabulary
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    shard_id = TaskContext.get().partitionId()
    name = f"shard-{shard_id:06d}-{uuid.uuid4().hex[:12]}"
    id_type = np.dtype("<u2" if vocabulary.size <= 1 << 16 else "<u4")
    encoder = vocabulary.encoder()
    filesystem, folder = fs.FileSystem.from_uri(uri)
    filesystem.create_dir(folder)

    n_documents = n_tokens = 0
    with (
        filesystem.open_output_stream(f"{folder}/{name}.bin") as token_file,
        filesystem.open_output_stream(f"{folder}/{name}.idx") as index_file,
        filesystem.open_output_stream(f"{folder}/{name}.docs") as doc_id_file,
    ):
        index_file.write(np.zeros(1, OFFSET_TYPE))
        for batch in chain([first_batch], batches):
            token_bytes, byte_offsets = flatten_bytes(encoder.encode(batch["text"]))
            end_offsets = n_tokens + byte_offsets[1:] // ID_TYPE.itemsize
            token_file.write(token_bytes.view(ID_TYPE).astype(id_type))
            index_file.write(end_offsets.astype(OFFSET_TYPE))
            doc_id_file.write(
                batch["doc_id"].drop_null().to_numpy().astype(DOC_ID_TYPE)
            )
            n_documents, n_tokens = n_documents + len(batch), int(end_offsets[-1])
    entry = dict(
        shard=shard_id,
        name=name,
        id_bytes=id_type.itemsize,
        n_documents=n_documents,
        n_tokens=n_tokens,
    )
    yield pa.RecordBatch.from_pylist([entry])
