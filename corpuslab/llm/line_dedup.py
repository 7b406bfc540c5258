"""Deduplicate blocks of lines across a corpus using content-defined chunking."""

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from corpuslab.llm.batches import Batches, map_text_batches, utf8_values
from corpuslab.llm.documents import (
    KEY_FIELD,
    eager,
    apply_text_edits,
    select_keyed_texts,
)
from corpuslab.llm.expressions import remove_at_positions, let
from corpuslab.llm.joins import skew_join_corpus, skew_join
from corpuslab.sources.scratch import staged

# Base and prime modulus of the polynomial rolling hash.
_HASH_BASE = 1_000_003
_HASH_MODULUS = (1 << 61) - 1

_POSITION_COLUMNS = ["key", "first_line", "n_lines"]
_CHUNK_SCHEMA = f"{KEY_FIELD}, first_line int, n_lines int, hash bigint"


@dataclass(frozen=True)
class Chunker:
    """Splits a text into chunks of lines. Blank lines may fall within or between chunks but are never counted.

    A chunk ends where the rolling hash of the last ``window`` line hashes is a multiple of ``divisor``, provided that
    both it and the remaining text have at least ``min_lines`` lines. Boundaries are content-defined, so a block splits
    the same way wherever it appears, except for its first and last few lines, which share chunks with adjacent text.

    A passage is a run of one or more lines with more than ``passage_words`` words. The shortest passages starting and
    ending at each line are also emitted as chunks; ``None`` disables this. Those within a longer passage cover all of
    its lines, regardless of the surrounding text. Chunks are first compared by a hash truncated to ``hash_bits`` bits.
    """

    window: int = 2
    divisor: int = 2
    min_lines: int = 2
    passage_words: int | None = 50
    hash_bits: int = 63

    def boundaries(self, line_hashes: Sequence[int]) -> list[int]:
        """Return chunk boundaries as line offsets, from 0 to the line count. Too few lines produce no chunks."""
        offsets, rolling_hash = [0], 0
        outgoing_weight = pow(_HASH_BASE, self.window, _HASH_MODULUS)
        for offset, line_hash in enumerate(line_hashes, start=1):
            outgoing_hash = (
                line_hashes[offset - 1 - self.window] if offset > self.window else 0
            )
            rolling_hash = (
                rolling_hash * _HASH_BASE + line_hash - outgoing_hash * outgoing_weight
            ) % _HASH_MODULUS
            n_remaining = len(line_hashes) - offset
            can_split = n_remaining == 0 or (
                n_remaining >= self.min_lines and rolling_hash % self.divisor == 0
            )
            if can_split and offset - offsets[-1] >= self.min_lines:
                offsets.append(offset)
        return offsets

    def passages(self, lines: Sequence[bytes]) -> list[tuple[int, int]]:
        """Return the half-open bounds of the shortest passages starting and ending at each line."""
        if (threshold := self.passage_words) is None:
            return []
        totals = [0, *accumulate(len(line.split(None, threshold)) for line in lines)]
        forward = [
            (start, bisect_right(totals, total + threshold))
            for start, total in enumerate(totals)
        ]
        backward = [
            (bisect_left(totals, total - threshold) - 1, end)
            for end, total in enumerate(totals)
        ]
        return [
            (start, end)
            for start, end in forward + backward
            if start >= 0 and end <= len(lines)
        ]

    def chunks(self, text: bytes) -> list[tuple[int, int, int]]:
        """Return the first line, line count and hash of each chunk. Chunks may overlap."""
        lines = text.split(b"\n")
        non_blank = [index for index, line in enumerate(lines) if line.strip()]
        offsets = self.boundaries(
            [xxh3_64_intdigest(lines[index]) for index in non_blank]
        )
        passages = self.passages([lines[index] for index in non_blank])
        spans = {
            (non_blank[start], non_blank[end - 1] + 1)
            for start, end in (*pairwise(offsets), *passages)
        }
        shift = 64 - self.hash_bits
        return [
            (
                start,
                end - start,
                xxh3_64_intdigest(b"\n".join(lines[start:end])) >> shift,
            )
            for start, end in spans
        ]


@eager
def repeated_chunks(documents: DataFrame, chunker: Chunker = Chunker()) -> DataFrame:
    """Return ``key``, ``first_line`` (0-based) and ``n_lines`` of chunks whose bytes also occur earlier in the corpus.

    The result covers every line of every duplicate chunk. Occurrences are ordered by ``doc_id`` (nulls first), then
    text hash, then line. Rows with the same id and text count as one document, not as duplicates of each other.

    Among a document's chunks whose hash occurs earlier, only a minimum cover is verified byte for byte against each
    hash's first occurrence, so a line is in at most two verified chunks. On a mismatch, all of that document's
    candidates are verified. Identical chunks are pre-aggregated per task, so a very common chunk causes no skew.
    """
    texts = select_keyed_texts(documents)
    chunks = staged(_build_chunk_table(texts, chunker), "chunks")
    candidates = staged(
        _semi_join_on_hash(
            chunks, chunks.groupBy("hash").count().where("count > 1")
        ).distinct(),
        "suspects",
    )
    first_occurrences = staged(
        _get_first_occurrences(candidates, "hash"), "first-chunks"
    )
    later_occurrences = candidates.join(first_occurrences, _POSITION_COLUMNS, "anti")
    cover = staged(_select_covering_chunks(later_occurrences), "covering-chunks")

    chunk_contents = _with_content(
        cover.unionByName(_semi_join_on_hash(first_occurrences, cover)), texts
    )
    distinct_contents = chunk_contents.select("hash", "content").distinct()
    collisions = staged(
        distinct_contents.groupBy("hash").count().where("count > 1"), "collisions"
    )
    if collisions.isEmpty():
        return cover.select(_POSITION_COLUMNS)
    collision_docs = staged(
        _semi_join_on_hash(cover, collisions).select("key").distinct(),
        "doubtful-documents",
    )
    unverified = staged(
        later_occurrences.join(collision_docs, "key", "semi"), "doubtful-chunks"
    )
    originals = _get_first_occurrences(
        _with_content(_semi_join_on_hash(candidates, unverified), texts), "content"
    )
    return (
        cover.join(collision_docs, "key", "anti")
        .unionByName(unverified.join(originals, _POSITION_COLUMNS, "anti"))
        .select(_POSITION_COLUMNS)
    )


def find_min_interval_cover(starts: Sequence[int], ends: Sequence[int]) -> list[int]:
    """Return the indices of the fewest half-open intervals that cover the union of all. Input is sorted by start."""
    selected, required_start, covered_end = [], -1, -1
    for index, (start, end) in enumerate(zip(starts, ends, strict=True)):
        if end <= covered_end:
            continue
        if start <= required_start:
            selected.pop()
        else:
            required_start = max(start, covered_end)
        selected.append(index)
        covered_end = end
    return selected


def remove_repeated_chunks(
    documents: DataFrame, chunker: Chunker = Chunker()
) -> DataFrame:
    """Remove the lines of ``repeated_chunks`` from ``text`` and add ``n_removed_lines``, keeping all rows.

    The first occurrence of every line is preserved. Texts without a duplicate chunk, including null and empty ones,
    are returned unchanged; a fully duplicated text becomes empty.
    """

    def remove_lines(text: Column, positions: Column) -> dict[str, Column]:
        deduplicated = F.array_join(
            remove_at_positions(F.split(text, "\n"), positions), "\n"
        )
        return {
            "text": F.when(positions.isNull(), text).otherwise(deduplicated),
            "n_removed_lines": F.coalesce(F.array_size(positions), F.lit(0)).cast(
                "bigint"
            ),
        }

    lines = F.expr(
        "array_distinct(flatten(collect_list(sequence(first_line, first_line + n_lines - 1))))"
    )
    return apply_text_edits(
        documents,
        repeated_chunks(documents, chunker).groupBy("key").agg(lines.alias("places")),
        remove_lines,
    )


def _semi_join_on_hash(chunks: DataFrame, lookup: DataFrame) -> DataFrame:
    return skew_join(
        chunks, staged(lookup.select("hash").distinct(), "chunk-hashes"), "hash", "semi"
    )


def _get_first_occurrences(chunks: DataFrame, column: str) -> DataFrame:
    return (
        chunks.groupBy(column)
        .agg(F.min(F.struct(_POSITION_COLUMNS)).alias("place"))
        .select("place.*", column)
    )


def _group_chunks_by_document(chunks: DataFrame) -> DataFrame:
    return chunks.groupBy("key").agg(
        F.expr("sort_array(collect_list(struct(first_line, n_lines, hash))) AS spans")
    )


def _select_covering_chunks(chunks: DataFrame) -> DataFrame:
    def select_cover(batches: Batches) -> Batches:
        for batch in batches:
            doc_indices = (
                batch["spans"].value_parent_indices().to_numpy().astype(np.int64)
            )
            spans = pa.RecordBatch.from_struct_array(batch["spans"].flatten())
            # Offset each document's line numbers into a disjoint range so that one sweep handles the whole batch.
            starts = (doc_indices << 32) + spans["first_line"].to_numpy()
            selected = find_min_interval_cover(
                starts.tolist(), (starts + spans["n_lines"].to_numpy()).tolist()
            )
            yield spans.take(selected).add_column(
                0, "key", batch["key"].take(doc_indices[selected])
            )

    return _group_chunks_by_document(chunks).mapInArrow(select_cover, _CHUNK_SCHEMA)


def _with_content(chunks: DataFrame, texts: DataFrame) -> DataFrame:
    def extract_contents(lines: Column) -> Column:
        def with_content(span: Column) -> Column:
            content = F.array_join(
                F.slice(lines, span["first_line"] + 1, span["n_lines"]), "\n"
            )
            return span.withField("content", content.cast("binary"))

        return F.transform(F.arrays_zip("first_line", "n_lines", "hash"), with_content)

    spans = _group_chunks_by_document(chunks).select(
        "key", "spans.first_line", "spans.n_lines", "spans.hash"
    )
    texts_with_spans = skew_join_corpus(texts, staged(spans, "spans"), "key")
    return texts_with_spans.select(
        "key", F.inline(let(F.split("text", "\n"), extract_contents))
    )


def _build_chunk_table(texts: DataFrame, chunker: Chunker) -> DataFrame:
    def chunk_batches(batches: Batches) -> Batches:
        for batch in batches:
            chunks = [
                (row, *chunk)
                for row, text in enumerate(utf8_values(batch["text"]))
                for chunk in chunker.chunks(text)
            ]
            row_indices, first_lines, n_lines, hashes = (
                np.array(chunks, np.int64).reshape(-1, 4).T
            )
            yield pa.record_batch(
                {
                    "key": batch["key"].take(row_indices),
                    "first_line": first_lines.astype(np.int32),
                    "n_lines": n_lines.astype(np.int32),
                    "hash": hashes,
                }
            )

    return map_text_batches(texts, chunk_batches, _CHUNK_SCHEMA)
