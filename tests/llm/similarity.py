"""Near-duplicate test data and brute-force Python references for similar pairs and connected components."""

import random
from collections import Counter
from itertools import combinations

from corpuslab.sources.scratch import staged
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_words


def reference_shingles(text: str | None, size: int) -> frozenset[bytes]:
    words = (text or "").encode().lower().split()
    return frozenset(
        b" ".join(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    )


def reference_similar_pairs(
    sets: dict[int, set], min_percent: int
) -> list[tuple[int, int]]:
    def are_similar(left: set, right: set) -> bool:
        return not left.isdisjoint(right) and 100 * len(
            left & right
        ) >= min_percent * len(left | right)

    return [pair for pair in combinations(sets, 2) if are_similar(*map(sets.get, pair))]


def reference_connected_components(nodes, edges) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def apply_random_edits(words: list[str], n_edits: int, rng: random.Random) -> list[str]:
    edit_positions = set(rng.sample(range(len(words)), n_edits))
    return [
        f"x{rng.randrange(3)}" if pos in edit_positions else word
        for pos, word in enumerate(words)
    ]


def make_similarity_corpus() -> dict[int, str | None]:
    """Generate exact and near duplicates, partial overlaps, a chain, and pairs at and just below 80% similarity."""
    rng = random.Random(2)
    original = generate_words(1, 150)
    passage = generate_words(2, 90)
    variants = [apply_random_edits(original, rng.randrange(7), rng) for _ in range(200)]
    overlapping = [
        passage + generate_words(seed, rng.randrange(5, 40)) for seed in range(100, 200)
    ]
    chained = [
        generate_words(3, 400)[start : start + 100] for start in range(0, 300, 9)
    ]
    unique_words = [f"w{i}" for i in range(200)]
    boundary_cases = [
        unique_words[:84],
        unique_words[:104],
        unique_words[110:153],
        unique_words[110:163],
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *map(" ".join, variants + overlapping + chained + boundary_cases),
    ]
    return dict(zip(rng.sample(range(-500, 500), len(texts)), texts))


def track_staged_row_counts(monkeypatch, *modules) -> Counter:
    """Patch ``staged`` in ``modules`` and return a counter that accumulates staged row counts by table name."""
    row_counts = Counter()

    def stage_and_count(df, name: str):
        staged_df = staged(df, name)
        row_counts[name] += staged_df.count()
        return staged_df

    for module in modules:
        monkeypatch.setattr(module, "staged", stage_and_count)
    return row_counts
