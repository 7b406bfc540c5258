"""Round-trip tests for encoding, packing and token files against the tokenizer's reference IDs."""

import json
import random
import struct
import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from corpuslab.llm.packing import OpenBins, assemble_sequences, pack_documents
from corpuslab.llm.queries import packed_pieces, stored_tokens
from corpuslab.llm.token_files import Shard, read_token_files, write_token_files
from corpuslab.llm.tokenizer import END_ID, load_vocabulary
from tests.helpers import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    documents_frame,
    with_conflicting_columns,
)

FRAGMENTS = [*"   \n\t\u00a0\u2003\x85aZéя語1'.,!", "'s", "'ll", "<|endoftext|>"]


def packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def reference_chunks(ids: list[int], capacity: int):
    ends = range(len(ids) % capacity or capacity, len(ids) + 1, capacity)
    for chunk_index, (start, end) in enumerate(zip([0, *ends], ends)):
        yield chunk_index, start, end - start, packed(ids[start:end])


def assert_contiguous_packing(chunks: list, capacity: int) -> int:
    """Assert that each sequence is contiguous and within capacity, and return the number of sequences."""
    sequences = defaultdict(list)
    for chunk in chunks:
        sequences[chunk.sequence_id].append((chunk.offset, chunk.length))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert (
            list(offsets) == [0, *accumulate(lengths)][:-1] and sum(lengths) <= capacity
        )
    return len(sequences)


@pytest.mark.parametrize("add_prefix_space", [False, True])
def test_encoder_matches_full_text_tokenization(
    spark, vocabulary, tmp_path, monkeypatch, add_prefix_space
):
    monkeypatch.setattr("corpuslab.llm.tokenizer._CACHE_BYTES", 5000)
    definition = json.loads(vocabulary.definition)
    definition["pre_tokenizer"]["add_prefix_space"] = add_prefix_space
    (path := tmp_path / "tokenizer.json").write_text(json.dumps(definition))
    encoder = load_vocabulary(spark, str(path)).encoder()
    tokenizer = Tokenizer.from_file(str(path))
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(12))) for _ in range(5000)]
    for batch in (texts[:100], [""], ["a"], texts):
        expected = [
            packed([*tokenizer.encode(text, add_special_tokens=False).ids, END_ID])
            for text in batch
        ]
        assert (
            encoder.encode(pa.array(["sliced off", *batch])[1:]).to_pylist() == expected
        )


@settings(max_examples=200)
@given(st.lists(st.integers(1, 20), max_size=60), st.integers(1, 5))
def test_open_bins_match_linear_best_fit_search(lengths, limit):
    bins, open_loads, load_by_bin = OpenBins(20, limit), [], defaultdict(int)
    for index, length in enumerate(lengths):
        best_fit_load = max(
            (load for load in open_loads if load + length <= 20), default=0
        )
        if best_fit_load or len(open_loads) == limit:
            open_loads.remove(best_fit_load or max(open_loads))
        open_loads += [best_fit_load + length] * (best_fit_load + length < 20)
        bin_id, offset = bins.place(length, index)
        assert (
            offset == best_fit_load == load_by_bin[bin_id]
            and len(bins) == len(open_loads) <= limit
        )
        load_by_bin[bin_id] += length


def test_packing_round_trips_edge_case_documents(spark, vocabulary, plain_ids):
    boundary_rows = [(200 + n, " a" * (n - 1)) for n in (63, 64, 65, 128)]
    rows = [*enumerate(EDGE_CASE_TEXTS, start=100), *boundary_rows, *EDGE_CASE_ROWS]
    documents = with_conflicting_columns(documents_frame(spark, rows))
    chunks = pack_documents(
        documents, vocabulary, capacity=64, open_bins=2, lane_pieces=8
    )
    expected = [
        (doc_id, *chunk)
        for doc_id, text in rows
        for chunk in reference_chunks(plain_ids(text), 64)
    ]
    assert_same_rows(
        chunks.select("doc_id", "piece", "start", "length", "ids"), expected
    )

    sequences = {row.sequence_id: row for row in assemble_sequences(chunks).collect()}
    chunk_rows = chunks.collect()
    assert assert_contiguous_packing(chunk_rows, 64) == len(sequences)
    for chunk in chunk_rows:
        sequence = sequences[chunk.sequence_id]
        assert (
            packed(sequence.input_ids[chunk.offset : chunk.offset + chunk.length])
            == chunk.ids
        )
        assert sequence.doc_ids[sequence.offsets.index(chunk.offset)] == chunk.doc_id
    assert assemble_sequences(pack_documents(documents.limit(0), vocabulary)).isEmpty()


def test_sample_corpus_packs_with_low_overhead(
    spark, sample_dir, sample_texts, plain_ids
):
    chunks = packed_pieces(spark, sample_dir).collect()
    expected = [
        (doc_id, *position, zlib.crc32(ids))
        for doc_id, text in sample_texts.items()
        for *position, ids in reference_chunks(plain_ids(text), 1024)
    ]
    assert_same_rows([chunk[:5] for chunk in chunks], expected)
    assert (
        assert_contiguous_packing(chunks, 1024)
        < 1.02 * sum(chunk.length for chunk in chunks) / 1024
    )


def test_token_files_are_flat_arrays_sorted_by_doc_id(
    spark, vocabulary, plain_ids, tmp_path
):
    texts = dict(enumerate(EDGE_CASE_TEXTS * 2, start=-3))
    output_dir = tmp_path / "token files"
    documents = documents_frame(spark, reversed(texts.items())).repartition(3)
    shards = sorted(
        write_token_files(documents, str(output_dir), vocabulary, shards=4).collect()
    )
    expected = list(map(plain_ids, texts.values()))

    def memmap_shards(suffix: str, dtype: str) -> list[np.ndarray]:
        return [
            np.memmap(output_dir / f"{shard.name}.{suffix}", dtype, "r")
            for shard in shards
        ]

    assert len(shards) == 4 and np.concatenate(
        memmap_shards("docs", "<i8")
    ).tolist() == list(texts)
    assert np.concatenate(memmap_shards("bin", "<u2")).tolist() == [
        token_id for ids in expected for token_id in ids
    ]
    ends = [
        shard.token_base + end
        for shard, offsets in zip(shards, memmap_shards("idx", "<u8"))
        for end in offsets[1:]
    ]
    assert ends == list(accumulate(map(len, expected)))
    last_shard = Shard(output_dir.as_uri(), shards[-1].name, shards[-1].id_bytes)
    assert [ids.tolist() for ids in last_shard] == expected[shards[-1].document_base :]

    # Simulate a partial file left by a lost executor.
    (output_dir / "shard-000001-000000000000.bin").write_bytes(b"cut off")
    assert_same_rows(
        read_token_files(spark, str(output_dir)).select("doc_id", "ids"),
        zip(texts, map(packed, expected)),
    )
    with pytest.raises(FileExistsError):
        write_token_files(documents, str(output_dir), vocabulary)


def test_token_files_round_trip_edge_case_rows_and_32_bit_ids(
    spark, plain_ids, tmp_path
):
    uint32_vocab = load_vocabulary(spark, end_id=70_000)
    documents = with_conflicting_columns(documents_frame(spark, EDGE_CASE_ROWS))
    assert {
        shard.id_bytes
        for shard in write_token_files(
            documents, f"{tmp_path}/odd", uint32_vocab
        ).collect()
    } == {4}
    rows = read_token_files(spark, f"{tmp_path}/odd").orderBy("start").collect()
    assert [row.doc_id for row in rows] == [7, 7, 8, 8, None, None]
    expected = [
        (doc_id, packed([*plain_ids(text)[:-1], 70_000]))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_same_rows([(row.doc_id, row.ids) for row in rows], expected)

    write_token_files(documents.limit(0), f"{tmp_path}/empty", uint32_vocab)
    assert read_token_files(spark, f"{tmp_path}/empty").isEmpty()
    with pytest.raises(FileNotFoundError):
        read_token_files(spark, f"{tmp_path}/absent")


def test_token_files_round_trip_sample_corpus(
    spark, sample_dir, sample_texts, plain_ids
):
    ids_by_doc = {
        doc_id: plain_ids(text) for doc_id, text in sorted(sample_texts.items())
    }
    starts = accumulate(map(len, ids_by_doc.values()), initial=0)
    expected = [
        (doc_id, start, len(ids), zlib.crc32(packed(ids)))
        for (doc_id, ids), start in zip(ids_by_doc.items(), starts)
    ]
    assert_same_rows(stored_tokens(spark, sample_dir), expected)
