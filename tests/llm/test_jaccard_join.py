"""Test the Jaccard similarity join and its filters against an all-pairs comparison of unhashed shingle sets."""

import random
from collections import Counter
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest

from corpuslab.llm import jaccard_join, tiles
from corpuslab.llm.jaccard_join import (
    find_closest_documents,
    find_similar_documents,
    find_similar_pairs,
)
from corpuslab.llm.overlaps import RankedSets
from corpuslab.llm.queries import similar_document_groups
from corpuslab.session import run_concurrently
from tests.helpers import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents_frame,
    prose,
    templated_pages,
    with_conflicting_columns,
    generate_words,
)
from tests.llm.similarity import (
    reference_connected_components,
    make_similarity_corpus,
    reference_similar_pairs,
    reference_shingles,
    track_staged_row_counts,
)


def reference_jaccard_join(
    texts: dict[int, str | None], shingle_size: int, min_percent: int
) -> list[tuple]:
    sets = {
        doc_id: reference_shingles(text, shingle_size) for doc_id, text in texts.items()
    }
    edges = reference_similar_pairs(sets, min_percent)
    min_id_by_set = {sets[doc_id]: doc_id for doc_id in sorted(sets, reverse=True)}
    degrees = Counter(doc_id for edge in edges for doc_id in edge)
    return [
        (
            doc_id,
            len(sets[doc_id]),
            component_id,
            degrees[doc_id],
            min_id_by_set[sets[doc_id]] if sets[doc_id] else doc_id,
        )
        for doc_id, component_id in reference_connected_components(sets, edges).items()
    ]


def random_sets(seed: int) -> list[set[int]]:
    rng = random.Random(seed)
    base_sets = [rng.sample(range(80), rng.randrange(1, 50)) for _ in range(6)]
    subsets = (
        [element for element in rng.choice(base_sets) if rng.random() < 0.9]
        for _ in range(150)
    )
    return [
        {*elements, *rng.sample(range(400), rng.randrange(4))} or {0}
        for elements in subsets
    ]


@pytest.mark.parametrize("percent", [1, 50, 80, 85, 100])
@pytest.mark.parametrize("seed", range(3))
def test_tile_returns_each_similar_pair_once(seed, percent):
    sets = random_sets(seed)
    all_rows = np.full(150, True)
    is_even = np.arange(150) % 2 == 0
    ranked = RankedSets(pa.array(map(list, sets)), percent)
    cases = [((all_rows, all_rows), combinations(range(150), 2))]
    cases += [
        ((is_even, ~is_even), product(range(0, 150, 2), range(1, 150, 2))),
        ((all_rows, ~all_rows), []),
    ]
    for masks, pairs in cases:
        overlaps = [(a, b, len(sets[a] & sets[b])) for a, b in pairs]
        expected = [
            (a, b, overlap)
            for a, b, overlap in overlaps
            if 100 * overlap >= percent * len(sets[a] | sets[b])
        ]
        assert sorted(zip(*ranked.similar_pairs(*masks))) == expected


def test_each_filter_prunes_additional_candidate_pairs():
    ranked = RankedSets(pa.array(map(list, random_sets(0))), 85)
    all_rows = np.full(150, True)
    pairs = ranked.sharing_a_prefix(all_rows, all_rows)
    assert (
        len(set(zip(ranked.owners[pairs.left], ranked.owners[pairs.right])))
        == len(pairs.left)
        < 150 * 149 / 4
    )
    for passes_filter in (
        ranked.passes_length_filter,
        ranked.passes_positional_filter,
        ranked.passes_suffix_filter,
    ):
        assert 0 < passes_filter(pairs).sum() < len(pairs.left)
        pairs = pairs.where(passes_filter(pairs))


@pytest.mark.parametrize("block_nodes", [16, 512])
def test_duplicates_variants_chains_and_partial_overlaps_match_reference(
    spark, block_nodes
):
    texts = make_similarity_corpus()
    actual_df = find_similar_documents(
        documents_frame(spark, texts.items()).repartition(3), block_nodes=block_nodes
    )
    assert_same_rows(actual_df.drop("key"), reference_jaccard_join(texts, 5, 80))


def test_templated_pages_match_reference_without_broadcast(spark, no_broadcasts):
    texts = dict(enumerate(templated_pages(300, n_slots=6, n_values=3)))
    expected = reference_jaccard_join(texts, 4, 85)
    assert max(row[3] for row in expected) > 10
    assert_same_rows(
        find_similar_documents(documents_frame(spark, texts.items()), 4, 85, 64).drop(
            "key"
        ),
        expected,
    )


def test_owner_tag_collisions_cause_no_false_negatives(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "_SPARE_OWNER_DIGITS", -1)
    texts = dict(
        enumerate(
            [*map(prose, range(60)), *(f"{prose(seed)} more" for seed in range(20))]
        )
    )
    assert_same_rows(
        find_similar_documents(documents_frame(spark, texts.items())).drop("key"),
        reference_jaccard_join(texts, 5, 80),
    )


def test_large_near_duplicate_cluster_is_counted_without_pairwise_comparison(
    spark, monkeypatch
):
    original = " ".join(generate_words(1, 200))
    n = 3000
    rows = enumerate([f"{original} copy{i}" for i in range(n)] + [original] * n)
    row_counts = track_staged_row_counts(monkeypatch, tiles)
    actual_df = find_similar_documents(documents_frame(spark, rows), block_nodes=64)
    assert_same_rows(
        actual_df.select("component_id", "n_links"), [(0, 2 * n - 1)] * (2 * n)
    )
    assert row_counts["routes"] == 0


def test_returns_pairs_between_distinct_sets_only(spark):
    texts = make_similarity_corpus()
    sets = {
        row[4]: reference_shingles(texts[row[4]], 5)
        for row in reference_jaccard_join(texts, 5, 80)
    }
    expected = [
        (
            min(a, b),
            max(a, b),
            len(sets[a] & sets[b]),
            len(sets[a] & sets[b]) / len(sets[a] | sets[b]),
        )
        for a, b in reference_similar_pairs(sets, 80)
    ]
    assert_same_rows(
        find_similar_pairs(documents_frame(spark, texts.items()), block_nodes=32),
        expected,
    )


def test_finds_closest_match_for_each_document_in_another_table(spark):
    texts = list(make_similarity_corpus().items())
    queries = [
        *texts[::3],
        *EDGE_CASE_ROWS,
        (9, f"{prose(3)} more"),
        (10, f"{prose(70)} more"),
    ]
    corpus = [*texts[::2], *EDGE_CASE_ROWS, (None, prose(3)), (None, prose(70))]
    corpus_sets = [(doc_id, reference_shingles(text, 5)) for doc_id, text in corpus]

    def find_expected_match(text: str | None) -> tuple:
        query_set = reference_shingles(text, 5)
        sizes = (
            (doc_id, len(query_set & doc_set), len(query_set | doc_set))
            for doc_id, doc_set in corpus_sets
        )
        matches = [
            (doc_id, overlap / union)
            for doc_id, overlap, union in sizes
            if 100 * overlap >= 80 * union > 0
        ]
        return len(matches), *min(
            matches, key=lambda m: (-m[1], m[0] is None, m[0]), default=(None, None)
        )

    def collect_matches(tables: tuple) -> list[tuple]:
        input_dfs = (
            with_conflicting_columns(documents_frame(spark, rows)) for rows in tables
        )
        return collect_sorted_rows(
            find_closest_documents(*input_dfs, block_nodes=16).drop("key")
        )

    actual, empty_corpus_result, empty_query_result = run_concurrently(
        spark, collect_matches, [(queries, corpus), (queries, []), ([], corpus)]
    )
    assert_same_rows(
        actual, [(doc_id, *find_expected_match(text)) for doc_id, text in queries]
    )
    assert (
        sum(n_matches > 1 and similarity < 1 for _, n_matches, _, similarity in actual)
        > 10
    )
    assert_same_rows(
        empty_corpus_result + empty_query_result,
        [(doc_id, 0, None, None) for doc_id, _ in queries],
    )


def test_handles_null_and_duplicate_ids(spark):
    rows = [*EDGE_CASE_ROWS, (9, f"{prose(3)} more"), (None, f"{prose(4)} more")]
    actual_df = find_similar_documents(
        with_conflicting_columns(documents_frame(spark, rows))
    )
    expected = [
        (None, None, 0),
        (None, None, 0),
        (7, 7, 2),
        (7, 7, 2),
        (8, 8, 1),
        (8, 8, 0),
        (9, 7, 2),
        (None, 8, 1),
    ]
    assert_same_rows(actual_df.select("doc_id", "component_id", "n_links"), expected)


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert find_similar_documents(documents_frame(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="percent"):
        find_similar_documents(documents_frame(spark, []), min_percent=0)


def test_sample_corpus_matches_reference(spark, sample_dir, sample_texts):
    assert_same_rows(
        similar_document_groups(spark, sample_dir),
        reference_jaccard_join(sample_texts, 4, 85),
    )
