"""Tests for the Hamming index, connected components and near-duplicate groups against an all-pairs reference."""

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpuslab.llm import links, tiles
from corpuslab.llm.components import connected_components
from corpuslab.llm.hamming import HammingIndex
from corpuslab.llm.links import SimilarityEdgeSearch
from corpuslab.llm.minhash import (
    MAX_FALSE_NEGATIVE_RATE,
    choose_hamming_index,
    false_negative_rate,
)
from corpuslab.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from corpuslab.llm.queries import near_duplicate_groups
from corpuslab.operators.frames import literal_frame
from tests.helpers import assert_same_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    documents_frame,
    prose,
    templated_pages,
    with_conflicting_columns,
)
from tests.llm.similarity import (
    reference_connected_components,
    make_similarity_corpus,
    reference_similar_pairs,
    reference_shingles,
    track_staged_row_counts,
)


def reference_components(
    shingle_sets: dict[int, set], threshold_percent: int = 80
) -> dict[int, int]:
    return reference_connected_components(
        shingle_sets, reference_similar_pairs(shingle_sets, threshold_percent)
    )


def reference_duplicate_groups(texts: dict[int, str | None], shingle_size: int):
    shingle_sets = {
        doc_id: reference_shingles(text, shingle_size) for doc_id, text in texts.items()
    }
    return [
        (doc_id, len(shingle_sets[doc_id]), min_id, doc_id == min_id)
        for doc_id, min_id in reference_components(shingle_sets).items()
    ]


@pytest.mark.parametrize(
    "index",
    [HammingIndex(), HammingIndex(bits=1, chunk_length=24, n_chunks=2, chunk_errors=2)],
)
def test_signatures_at_radius_share_bucket_despite_evenly_spread_errors(spark, index):
    rng, rows = np.random.default_rng(0), []
    for pair_id, distance in enumerate([index.radius] * 6 + [index.radius + 1] * 3):
        symbols = rng.integers(
            1 << index.bits, size=(index.n_chunks, index.chunk_length)
        )
        error_mask = (
            np.arange(index.length).reshape(index.chunk_length, index.n_chunks).T
            < distance
        )
        bit_flips = rng.permutation(rng.permuted(error_mask, axis=1)) * rng.integers(
            1, 1 << index.bits, error_mask.shape
        )
        rows += [
            (2 * pair_id, index.pack(symbols)),
            (2 * pair_id + 1, index.pack(symbols ^ bit_flips)),
        ]
    signatures = literal_frame(
        spark, rows, "node bigint, signature array<bigint>"
    ).repartition(3)

    candidate_pairs = (
        index.buckets(signatures)
        .groupBy("bucket")
        .agg(F.min("node"), F.max("node"))
        .toDF("bucket", "one", "other")
    )
    assert_same_rows(
        candidate_pairs.where("one < other").drop("bucket").distinct(),
        [(node, node + 1) for node in range(0, 12, 2)],
    )
    assert_same_rows(index.crowded_nodes(signatures), zip(range(12)))
    signature_pairs = signatures.groupBy(F.expr("node DIV 2")).agg(
        F.collect_list("signature").alias("two")
    )
    distances = signature_pairs.select(index.distance(F.col("two")[0], F.col("two")[1]))
    assert_same_rows(distances, [(index.radius,)] * 6 + [(index.radius + 1,)] * 3)


def test_lower_similarity_threshold_selects_wider_index():
    assert (
        choose_hamming_index(0.8) == HammingIndex()
        and false_negative_rate(choose_hamming_index(0.5), 0.5)
        <= MAX_FALSE_NEGATIVE_RATE
    )
    with pytest.raises(ValueError, match="too low"):
        choose_hamming_index(0.05)


def test_connected_components_of_path_and_star_graphs_split_across_tasks(spark):
    rng = random.Random(0)
    path = rng.sample(range(60), 60)
    leaves = range(100, 140)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in leaves),
        (500, 501),
        (501, 500),
        (600, 600),
    ]
    rng.shuffle(edges)
    actual = connected_components(
        literal_frame(spark, edges, "a bigint, b bigint"), links_per_task=30
    )
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert_same_rows(
        actual, [(node, min_id) for node, min_id in expected.items() if node != min_id]
    )


def test_oversized_bucket_of_unrelated_clusters_is_resolved_in_tiles(
    spark, no_broadcasts
):
    rng = random.Random(1)
    index = HammingIndex(n_chunks=1)
    shingle_sets = {
        node: set(range(30 * (node % 6) + rng.randrange(14), 30 * (node % 6) + 40))
        for node in range(60)
    }
    shingle_sets |= {node: set(rng.sample(range(200), 30)) for node in range(60, 70)}
    signatures = literal_frame(
        spark,
        [(node, [0]) for node in shingle_sets],
        "node bigint, signature array<bigint>",
    )
    shingles_df = literal_frame(
        spark,
        zip(shingle_sets, map(list, shingle_sets.values())),
        "node bigint, shingles array<bigint>",
    )
    actual = SimilarityEdgeSearch(
        signatures, shingles_df, index, 95, tile_nodes=8
    ).components()
    assert_same_rows(
        actual,
        [
            (node, min_id)
            for node, min_id in reference_components(shingle_sets, 95).items()
            if node != min_id
        ],
    )


def test_groups_match_reference_for_duplicates_variants_chains_and_partial_overlaps(
    spark,
):
    texts = make_similarity_corpus()
    assert_same_rows(
        find_near_duplicates(documents_frame(spark, texts.items())).drop("key"),
        reference_duplicate_groups(texts, 5),
    )


def test_templated_pages_are_grouped_without_materializing_all_pairs(
    spark, monkeypatch
):
    texts = dict(enumerate(templated_pages(800)))
    row_counts = track_staged_row_counts(monkeypatch, links, tiles)
    expected = reference_duplicate_groups(texts, 4)
    assert not all(is_kept for *_, is_kept in expected)
    assert_same_rows(
        find_near_duplicates(documents_frame(spark, texts.items()), 4).drop("key"),
        expected,
    )
    assert (
        row_counts["pairs"] < 30 * 800
        and row_counts["links"] < 800
        and 0 < row_counts["routes"] < 10 * 800
    )


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicates(documents_frame(spark, [])).isEmpty()


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (None, None),
        (9, prose(3) + " more"),
        (None, prose(4)),
        (None, prose(2)),
    ]
    deduplicated = drop_near_duplicates(
        with_conflicting_columns(documents_frame(spark, rows))
    )
    assert_same_rows(
        deduplicated,
        [
            (*row, *CONFLICTING_COLUMN_NAMES)
            for row in [*dict.fromkeys(EDGE_CASE_ROWS), (None, None)]
        ],
    )


def test_sample_corpus_matches_reference(spark, sample_dir, sample_texts):
    expected = reference_duplicate_groups(sample_texts, 4)
    texts_by_group = defaultdict(set)
    for doc_id, _, min_id, _ in expected:
        texts_by_group[min_id].add(sample_texts[doc_id])
    assert max(map(len, texts_by_group.values())) > 1
    assert_same_rows(near_duplicate_groups(spark, sample_dir), expected)
