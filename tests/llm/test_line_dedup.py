"""Tests for content-defined chunking and chunk deduplication against a single-pass Python reference."""

import random
from itertools import accumulate, combinations, pairwise

import pytest
from xxhash import xxh3_64_intdigest

from corpuslab.llm.line_dedup import (
    Chunker,
    find_min_interval_cover,
    remove_repeated_chunks,
    repeated_chunks,
)
from corpuslab.llm.queries import texts_without_repeated_chunks
from tests.helpers import assert_same_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    documents_frame,
    prose,
    with_conflicting_columns,
    generate_words,
)


def reference_chunks(lines: list[bytes], chunker: Chunker) -> set[tuple[int, int]]:
    """Return each chunk's first line and length, computing window hashes and passage word counts by brute force."""
    non_blank = [line_no for line_no, line in enumerate(lines) if line.strip()]
    boundaries = [0]
    for n_seen in range(1, len(non_blank) + 1):
        window = reversed(non_blank[max(n_seen - chunker.window, 0) : n_seen])
        window_hash = sum(
            xxh3_64_intdigest(lines[n]) * 1_000_003**power
            for power, n in enumerate(window)
        ) % (2**61 - 1)
        is_boundary = (
            len(non_blank) - n_seen >= chunker.min_lines
            and window_hash % chunker.divisor == 0
        )
        if (is_boundary or n_seen == len(non_blank)) and n_seen - boundaries[
            -1
        ] >= chunker.min_lines:
            boundaries.append(n_seen)
    spans = {
        (non_blank[first], non_blank[end - 1]) for first, end in pairwise(boundaries)
    }
    for i in range(len(non_blank) if chunker.passage_words else 0):
        for line_nos in (non_blank[i:], non_blank[i::-1]):
            totals = zip(
                line_nos,
                accumulate(len(lines[line_no].split()) for line_no in line_nos),
            )
            if (
                last := next(
                    (n for n, total in totals if total > chunker.passage_words), None
                )
            ) is not None:
                spans.add((min(line_nos[0], last), max(line_nos[0], last)))
    return {(first, last - first + 1) for first, last in spans}


def reference_line_dedup(texts: dict[int, str | None], chunker: Chunker = Chunker()):
    seen = set()
    for doc_id, text in sorted(texts.items()):
        lines, removed = (text or "").split("\n"), set()
        for first, count in sorted(
            reference_chunks([line.encode() for line in lines], chunker)
        ):
            if (content := tuple(lines[first : first + count])) in seen:
                removed.update(range(first, first + count))
            seen.add(content)
        yield doc_id, text and "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        ), len(removed)


def test_chunk_boundaries_realign_after_inserted_lines():
    rng, chunker = random.Random(0), Chunker()
    line_hashes = [rng.getrandbits(64) for _ in range(300)]
    baseline = chunker.boundaries(line_hashes)
    assert (
        len(baseline) > 60
        and min(end - start for start, end in zip(baseline, baseline[1:]))
        == chunker.min_lines
    )
    for shift in range(1, 8):
        shifted = chunker.boundaries(
            [rng.getrandbits(64) for _ in range(shift)] + line_hashes
        )
        assert [pos - shift for pos in shifted if pos - shift > 12] == [
            pos for pos in baseline if pos > 12
        ]


def test_removes_shared_block_at_any_offset_and_keeps_unique_lines(spark):
    block = prose(0, n_lines=40)
    texts = [f"{prose(i, i)}\n{block}\n{prose(i + 50, 3)}" for i in range(1, 12)]
    rows = remove_repeated_chunks(documents_frame(spark, enumerate(texts))).collect()
    first, *rest = (row.text for row in sorted(rows))
    assert first == texts[0]
    for before, after in zip(texts[1:], rest, strict=True):
        removed = set(before.split("\n")) - set(after.split("\n"))
        assert removed <= set(block.split("\n")) and len(removed) >= 30


@pytest.mark.parametrize(
    ("n_words", "most", "is_removed"),
    [(51, 50, True), (50, 50, False), (51, None, False)],
)
def test_removes_single_line_only_above_passage_word_threshold(
    spark, n_words, most, is_removed
):
    line = " ".join(generate_words(9, n_words))
    documents = documents_frame(
        spark,
        [
            (doc_id, f"{prose(doc_id)}\n{line}\n{prose(doc_id + 9)}")
            for doc_id in (1, 2)
        ],
    )
    rows = sorted(
        remove_repeated_chunks(documents, Chunker(passage_words=most)).collect()
    )
    assert [line in row.text for row in rows] == [True, not is_removed]


def test_removes_entire_multiline_passage_at_any_offset(spark):
    layouts = [
        *([51 // n_lines + 1] * n_lines for n_lines in range(2, 9)),
        [30, 30, 2, 1],
        [1, 60, 1],
        [25, 0, 26],
    ]
    texts, expected = [], []
    for i, layout in enumerate(layouts):
        block = "\n".join(
            " ".join(generate_words(10 * i + line_no, n_words))
            for line_no, n_words in enumerate(layout)
        )
        for shift in range(6):
            doc_id = len(texts)
            before = prose(100 + doc_id, shift).splitlines()
            after = prose(200 + doc_id, 5 - shift).splitlines()
            texts.append("\n".join([*before, block, *after]))
            expected.append(
                (doc_id, "\n".join(before + after), len(layout))
                if shift
                else (doc_id, texts[-1], 0)
            )
    assert_same_rows(
        remove_repeated_chunks(documents_frame(spark, enumerate(texts))), expected
    )


def test_interval_cover_uses_fewest_spans():
    def get_covered_lines(spans) -> set[int]:
        return {line for span in spans for line in range(*span)}

    rng = random.Random(1)
    for _ in range(300):
        spans = sorted(
            (start := rng.randrange(12), start + rng.randint(1, 5)) for _ in range(7)
        )
        cover = [spans[i] for i in find_min_interval_cover(*zip(*spans))]
        assert get_covered_lines(cover) == get_covered_lines(spans)
        assert all(
            get_covered_lines(subset) != get_covered_lines(spans)
            for subset in combinations(spans, len(cover) - 1)
        )


def test_repeated_one_word_lines_are_compared_about_once(spark):
    text = "\n".join(f"w{i}" for i in range(1000))
    chunks = repeated_chunks(
        documents_frame(spark, [(1, text), (2, f"own\n{text}"), (3, "same\n" * 1000)])
    )
    n_lines = dict(chunks.groupBy("key.doc_id").sum("n_lines").collect())
    assert n_lines.keys() == {2, 3} and all(
        999 <= n_compared <= 1051 for n_compared in n_lines.values()
    )


@pytest.mark.parametrize("hash_bits", [2, 11])
def test_hash_collisions_do_not_remove_distinct_chunks(spark, no_broadcasts, hash_bits):
    rng = random.Random(2)
    random_texts = (
        "\n".join(rng.choices(["a", "b", "c ", "", " ", "é\r"], k=rng.randrange(25)))
        for _ in range(150)
    )
    texts = dict(
        enumerate(
            [*EDGE_CASE_TEXTS, *random_texts, *map(prose, range(10)), *EDGE_CASE_TEXTS]
        )
    )
    actual = remove_repeated_chunks(
        documents_frame(spark, texts.items()).repartition(3),
        Chunker(hash_bits=hash_bits),
    )
    assert_same_rows(actual, reference_line_dedup(texts))


def test_preserves_edge_case_rows_and_conflicting_columns(spark):
    documents = with_conflicting_columns(
        documents_frame(
            spark, [*EDGE_CASE_ROWS, (9, prose(3)), (9, prose(3)), (1, prose(2))]
        )
    )
    unchanged = [(*row, *CONFLICTING_COLUMN_NAMES, 0) for row in EDGE_CASE_ROWS]
    emptied = [(doc_id, "", *CONFLICTING_COLUMN_NAMES, 8) for doc_id in (9, 9, 1)]
    assert_same_rows(remove_repeated_chunks(documents), unchanged + emptied)
    assert remove_repeated_chunks(documents.limit(0)).isEmpty()


def test_sample_corpus_matches_reference(spark, sample_dir, sample_texts):
    assert_same_rows(
        texts_without_repeated_chunks(spark, sample_dir),
        reference_line_dedup(sample_texts),
    )


def test_overwrites_existing_output_column(spark):
    documents = documents_frame(spark, [(1, prose(1)), (2, prose(1))]).selectExpr(
        "*", "'old' AS n_removed_lines"
    )
    assert_same_rows(remove_repeated_chunks(documents), [(1, prose(1), 0), (2, "", 8)])
