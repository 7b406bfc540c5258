"""Exact Jaccard similarity join on word shingles, using prefix filtering with the rarest shingles first.

Under a global shingle ordering, two similar sets must share a prefix shingle, and sorting rare shingles first keeps
false candidates to a minimum. The join has four steps, none of which introduces false negatives:

1. Deduplicate identical sets into a single node.
2. Prune nodes whose prefix contains only shingles exclusive to that node. Exclusive shingles sort first, so this
   eliminates nearly every node.
3. Join the remaining nodes on their prefix shingles, subject to the length and positional filters, into ``tiles``.
4. Within the tiles, apply the filters in ``overlaps`` and verify each candidate pair once.

Shingles are compared as 64-bit hashes.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_hexdigest

from corpuslab.llm.batches import Batches, map_text_batches, mix_hash64, utf8_values
from corpuslab.llm.components import connected_components, find_local_components
from corpuslab.llm.documents import (
    KEY_FIELD,
    eager,
    min_document_key,
    select_keyed_texts,
)
from corpuslab.llm.joins import broadcast_if_small, join_to_counts, skew_join
from corpuslab.llm.parcels import Shards, estimate_shard_count, summed_by_key
from corpuslab.llm.shingles import (
    MIN_PERCENT,
    SHINGLE_WORDS,
    validate_similarity_params,
    shingle_hashes,
    shingle_sets,
)
from corpuslab.llm.tiles import (
    NODES_PER_BLOCK,
    TileEdges,
    assign_candidate_clusters,
    compare_in_tiles,
    with_block_count,
)
from corpuslab.operators.frames import stack
from corpuslab.sources.scratch import staged

# Step 2 truncates shingle and set hashes, with a collision rate of about 1 in 256. A collision only prevents pruning.
_SHINGLE_HASH_BITS = 28
_SPARE_OWNER_DIGITS = 2
_MULTIPLE_OWNERS = 0


@eager
def find_similar_documents(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_PERCENT,
    block_nodes: int = NODES_PER_BLOCK,
) -> DataFrame:
    """Link all documents whose shingle sets have a Jaccard similarity of at least ``min_percent`` (inclusive).

    Returns, per input row: ``key``, ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its connected
    component), ``n_links`` (the number of other rows linked to it) and ``set_id`` (the smallest id with an identical
    set). Links are aggregated in the task that finds them, so pairs are never materialized or shuffled.

    Null texts and texts without words have no links. Duplicate rows are linked to each other. Rows with a null id are
    included as usual, and an output id is null only if every row it could come from has a null id.
    """
    join = _PrefixJoin(
        select_keyed_texts(documents), shingle_words, min_percent, block_nodes
    )
    links = staged(join.link_summaries(), "link-summaries")
    components = connected_components(
        links.where("node != root").select("node", "root")
    )
    linked = (
        links.groupBy("node")
        .agg(F.sum("n_links").alias("n_links"))
        .join(join.nodes, "node")
    )
    linked = linked.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    linked = staged(linked, "linked-sets")
    component_ids = staged(
        linked.groupBy("component").agg(F.min("key.doc_id").alias("component_id")),
        "least-ids",
    )
    linked = skew_join(linked, component_ids, "component").select(
        "fingerprint", "component_id", "n_links"
    )

    matched_sets = join.distinct_sets.join(linked, "fingerprint", "left").where(
        "copies > 1 OR n_links > 0"
    )
    matched_sets = matched_sets.selectExpr(
        "fingerprint",
        "component_id",
        "copies - 1 + coalesce(n_links, 0) AS n_links",
        "key.doc_id AS set_id",
    )
    return skew_join(
        join.outlines, staged(matched_sets, "known-sets"), "fingerprint", "left"
    ).selectExpr(
        "key",
        "key.doc_id",
        "size AS n_shingles",
        "coalesce(component_id, set_id, key.doc_id) AS component_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(set_id, key.doc_id) AS set_id",
    )


@eager
def find_similar_pairs(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_PERCENT,
    block_nodes: int = NODES_PER_BLOCK,
) -> DataFrame:
    """Return the pairs of distinct sets that ``find_similar_documents`` links, for inspection or downstream joins.

    Each row has the two ``set_id`` values as ``left_id`` and ``right_id`` (ascending, nulls first), their ``overlap``
    and their ``similarity``. Exact duplicates add no rows, but near-duplicates produce one row per pair.
    """
    join = _PrefixJoin(
        select_keyed_texts(documents), shingle_words, min_percent, block_nodes
    )
    return join.pairs().selectExpr(
        "sort_array(array(one, other))[0] AS left_id",
        "sort_array(array(one, other))[1] AS right_id",
        "overlap",
        "overlap / (both_sizes - overlap) AS similarity",
    )


@eager
def find_closest_documents(
    documents: DataFrame,
    collection: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_PERCENT,
    block_nodes: int = NODES_PER_BLOCK,
) -> DataFrame:
    """Run the similarity join across two tables, such as newly crawled ``documents`` and an existing ``collection``.

    Returns, per row of ``documents``: ``key``, ``doc_id``, ``n_matches`` (the number of matching ``collection`` rows),
    and the ``match_id`` and ``similarity`` of the best match, or nulls if there is none. Ties go to the smallest id,
    nulls last. The two tables have independent ids. Texts without words match nothing.

    Texts within a table are never compared. Near-duplicates across tables are compared pairwise to find the best match.
    """
    settings = (shingle_words, min_percent, block_nodes)
    left, right = (
        _PrefixJoin(select_keyed_texts(df), *settings) for df in (documents, collection)
    )
    matches = staged(
        _TwoSidedJoin(
            left.texts.union(right.texts), *settings, (left, right)
        ).matches(),
        "matches",
    )
    matched = skew_join(left.outlines, matches, "fingerprint", "left")
    return matched.selectExpr(
        "key",
        "key.doc_id",
        "coalesce(n_matches, 0) AS n_matches",
        "match_id",
        "similarity",
    )


@dataclass(frozen=True)
class _PrefixJoin:
    """The intermediate tables of a prefix-filtered join, each staged on first access."""

    texts: DataFrame
    shingle_words: int
    min_percent: int
    block_nodes: int

    def __post_init__(self):
        validate_similarity_params(self.shingle_words, self.min_percent)

    @cached_property
    def outlines(self) -> DataFrame:
        """Each row's ``key``, with the ``size`` and 128-bit ``fingerprint`` of its shingle set."""
        shingle_words = self.shingle_words

        def fingerprint_batches(batches: Batches) -> Batches:
            for batch in batches:
                sets = [
                    shingle_hashes(text, shingle_words)
                    for text in utf8_values(batch["text"])
                ]
                metadata = {
                    "size": list(map(len, sets)),
                    "fingerprint": list(map(xxh3_128_hexdigest, sets)),
                }
                yield pa.record_batch({"key": batch["key"], **metadata})

        return staged(
            map_text_batches(
                self.texts,
                fingerprint_batches,
                f"{KEY_FIELD}, size bigint, fingerprint string",
            ),
            "outlines",
        )

    @cached_property
    def distinct_sets(self) -> DataFrame:
        """Each distinct non-empty set, with its smallest ``key`` and its row count as ``copies``."""
        grouped = self.outlines.where("size > 0").groupBy("fingerprint", "size")
        return staged(
            grouped.agg(min_document_key().alias("key"), F.count("*").alias("copies")),
            "distinct-sets",
        )

    @cached_property
    def nodes(self) -> DataFrame:
        """The ``distinct_sets`` whose prefix may share a shingle with another set, each assigned a ``node`` id."""
        n_sets, n_shingles = self.distinct_sets.selectExpr(
            "count(*)", "coalesce(sum(size * copies), 0)"
        ).first()
        digits = len(f"{n_sets:x}") + _SPARE_OWNER_DIGITS
        sets = self.distinct_sets.withColumn(
            "owner", F.expr(f"1 + bigint(conv(left(fingerprint, {digits}), 16, 10))")
        )
        exclusive_counts = _count_exclusive_shingles(
            self.texts, self.shingle_words, n_sets, n_shingles, digits
        )
        counts = sets.join(exclusive_counts, "owner", "left")
        # Ignore the count when two sets collide on the same truncated fingerprint.
        n_exclusive = F.when(
            F.count("*").over(Window.partitionBy("owner")) == 1, F.col("n_private")
        )
        counts = counts.withColumn(
            "n_shared", F.col("size") - F.coalesce(n_exclusive, F.lit(0))
        )
        candidates = counts.where(
            f"100 * n_shared >= {self.min_percent} * size"
        ).select(self.distinct_sets.columns)
        # Staging keeps the generated node ids stable across retries.
        return staged(
            candidates.withColumn("node", F.monotonically_increasing_id()), "nodes"
        )

    @cached_property
    def sets(self) -> DataFrame:
        """The ``shingles``, ``copies`` and ``set_id`` of each ``node``."""
        metadata = self.nodes.selectExpr(
            "key", "node", "copies", "key.doc_id AS set_id"
        )
        return staged(
            shingle_sets(self.texts, metadata, self.shingle_words), "shingle-sets"
        )

    @cached_property
    def prefixes(self) -> DataFrame:
        """The postings for each node's prefix, with shingles ranked by the number of nodes that contain them."""
        postings = self.sets.selectExpr("node", "explode(shingles) AS term")
        frequencies = staged(
            postings.groupBy("term").count().where("count > 1"), "frequencies"
        )
        shared = join_to_counts(postings, frequencies, "term")
        by_frequency_desc = Window.partitionBy("node").orderBy(F.desc("count"), "term")
        full_window = by_frequency_desc.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        ranked = shared.withColumns(
            {
                "remaining": F.row_number().over(by_frequency_desc).cast("bigint"),
                "n_shared": F.count("*").over(full_window),
                "total": F.sum("count").over(full_window),
            }
        )
        # Among variants of a text, the original has the most frequent shingles and so the highest ``pull`` score.
        ranked = ranked.join(self.nodes.select("node", "size"), "node").withColumn(
            "pull", F.expr("total / size")
        )
        # A link requires (100 + p) * overlap >= p * (size + partner size), and ``remaining`` bounds the overlap.
        p = self.min_percent
        prefixes = ranked.where(f"100 * remaining >= {p} * size").selectExpr(
            "term",
            "node",
            "size",
            "n_shared",
            "pull",
            f"({100 + p} * remaining) DIV {p} - size AS largest_partner",
        )
        return staged(prefixes, "prefixes")

    def pairs(self) -> DataFrame:
        """Return every pair of nodes that meets the similarity threshold."""
        members = staged(
            assign_candidate_clusters(self.prefixes).withColumn(
                "settled", F.lit(False)
            ),
            "members",
        )
        return self._compared(
            members,
            _list_similar_pairs,
            "one bigint, other bigint, overlap bigint, both_sizes bigint",
        )

    def link_summaries(self) -> DataFrame:
        """Return each ``node``'s partial ``n_links`` counts to rows of other sets, with a ``root`` in its component."""
        members = self._with_cliques(
            staged(assign_candidate_clusters(self.prefixes), "families")
        )
        clique_members = members.where("settled").join(
            self.nodes.select("node", "copies"), "node"
        )
        clique_sizes = staged(
            clique_members.groupBy("family").agg(F.sum("copies").alias("total")),
            "clique-sizes",
        )
        clique_links = skew_join(clique_members, clique_sizes, "family").selectExpr(
            "node", "family", "total - copies"
        )
        return self._compared(
            members, _summarize_node_edges, "node bigint, root bigint, n_links bigint"
        ).union(clique_links)

    def _compared(
        self,
        members: DataFrame,
        summarize: Callable[[TileEdges], pa.Table],
        schema: str,
    ) -> DataFrame:
        p = self.min_percent
        return compare_in_tiles(
            self.sets, self.prefixes, members, p, summarize, schema, self.block_nodes
        )

    def _with_cliques(self, members: DataFrame) -> DataFrame:
        """Flag as ``settled`` the members of a large cluster that are guaranteed to be linked to each other.

        Two sets containing a and b of the cluster representative's c shared shingles overlap by at least a + b - c.
        Members that each meet half of the required bound therefore form a clique with the representative. Its links are
        counted without pairwise comparison, so a large group of near-duplicates takes linear, not quadratic, work.
        """
        oversized = with_block_count(members, "family", self.block_nodes).where(
            "n_blocks > 1"
        )
        oversized = staged(oversized, "crowded-members")
        p = self.min_percent
        representatives = self.sets.join(
            oversized.select(F.col("family").alias("node")).distinct(), "node"
        )
        representatives = representatives.join(
            self.prefixes.select("node", "n_shared").distinct(), "node"
        )
        representatives = staged(
            representatives.selectExpr(
                "node AS family", "shingles AS core", "n_shared"
            ),
            "founders",
        )
        joined = skew_join(
            self.sets.join(broadcast_if_small(oversized), "node"),
            representatives,
            "family",
            same_keys=oversized,
        )
        joined = joined.withColumn(
            "overlap", F.expr("bigint(size(array_intersect(shingles, core)))")
        )
        cliques = joined.where(
            f"{100 + p} * (2 * overlap - n_shared) >= {2 * p} * size"
        )
        cliques = cliques.where(
            f"{100 + p} * overlap >= {p} * (size + size(core))"
        ).selectExpr("node", "true AS settled")
        return staged(
            members.join(cliques, "node", "left").fillna({"settled": False}), "members"
        )


@dataclass(frozen=True)
class _TwoSidedJoin(_PrefixJoin):
    """A similarity join across two ``sides``. They share a shingle ordering, but a set has a separate node per side."""

    sides: tuple[_PrefixJoin, _PrefixJoin]

    @cached_property
    def outlines(self) -> DataFrame:
        return stack(side.outlines for side in self.sides)

    def matches(self) -> DataFrame:
        """Return ``n_matches`` and the best match on the right side for each matched ``fingerprint`` on the left."""
        left, right = (
            side.distinct_sets.withColumn("side", F.lit(index))
            for index, side in enumerate(self.sides)
        )
        nodes = left.union(right).selectExpr(
            "fingerprint", "side", "copies", "key.doc_id AS set_id"
        )
        nodes = staged(
            self.nodes.select("node", "fingerprint").join(nodes, "fingerprint"),
            "sided-nodes",
        )
        node_id = F.expr("2 * node + side")
        sets = staged(
            self.sets.select("node", "shingles")
            .join(nodes, "node")
            .withColumn("node", node_id),
            "sided-sets",
        )
        prefixes = (
            self.prefixes.join(nodes, "node")
            .withColumn("node", node_id)
            .select(self.prefixes.columns)
        )
        prefixes = staged(prefixes, "sided-prefixes")
        members = staged(
            assign_candidate_clusters(prefixes).withColumn(
                "settled", F.expr("node % 2 = 1")
            ),
            "members",
        )

        schema = (
            "fingerprint string, n_matches bigint, match_id bigint, similarity double"
        )
        near_matches = compare_in_tiles(
            sets,
            prefixes,
            members,
            self.min_percent,
            _select_best_matches,
            schema,
            self.block_nodes,
            across=True,
        )
        exact_matches = right.join(left, "fingerprint", "semi").selectExpr(
            "fingerprint", "copies", "key.doc_id", "1D"
        )
        best_match = F.expr(
            "min_by(match_id, struct(-similarity, match_id IS NULL, match_id)) AS match_id"
        )
        aggregations = (
            F.sum("n_matches").alias("n_matches"),
            best_match,
            F.max("similarity").alias("similarity"),
        )
        return (
            near_matches.union(exact_matches).groupBy("fingerprint").agg(*aggregations)
        )


def _select_best_matches(links: TileEdges) -> pa.Table:
    members = links.members
    endpoints = np.array([links.left, links.right])
    nodes = members["node"].to_numpy()
    sizes = pc.list_value_length(members["shingles"]).to_numpy().astype(np.int64)
    left, right = np.where(nodes[links.left] % 2 == 0, endpoints, endpoints[::-1])
    similarity = links.overlap / (sizes[left] + sizes[right] - links.overlap)
    order = np.lexsort(
        (pc.rank(members["set_id"]).to_numpy()[right], -similarity, left)
    )
    # Skip identical sets: they are matched by fingerprint, whether or not they share a tile.
    order = order[nodes[left[order]] + 1 != nodes[right[order]]]
    group_starts = np.flatnonzero(np.diff(left[order], prepend=-1))
    n_matches = np.add.reduceat(
        members["copies"].to_numpy()[right[order]], group_starts
    )
    best = order[group_starts]
    columns = (
        members["fingerprint"].take(left[best]),
        n_matches,
        members["set_id"].take(right[best]),
        similarity[best],
    )
    return pa.table(
        list(columns), ["fingerprint", "n_matches", "match_id", "similarity"]
    )


def _list_similar_pairs(links: TileEdges) -> pa.Table:
    ids = links.members["set_id"]
    sizes = links.members["shingles"].combine_chunks().value_lengths().to_numpy()
    pairs = {
        "one": ids.take(links.left),
        "other": ids.take(links.right),
        "overlap": links.overlap,
    }
    return pa.table(
        pairs | {"both_sizes": sizes[links.left].astype(np.int64) + sizes[links.right]}
    )


def _summarize_node_edges(links: TileEdges) -> pa.Table:
    nodes, copies = (links.members[name].to_numpy() for name in ("node", "copies"))
    endpoints = np.array([links.left, links.right])
    n_links = np.zeros(len(nodes), np.int64)
    np.add.at(n_links, endpoints.ravel(), copies[endpoints[::-1].ravel()])
    roots = nodes[find_local_components(endpoints, len(nodes))]
    return pa.table({"node": nodes, "root": roots, "n_links": n_links}).filter(
        n_links > 0
    )


def _count_exclusive_shingles(
    texts: DataFrame,
    shingle_words: int,
    n_sets: int,
    n_shingles: int,
    owner_digits: int,
) -> DataFrame:
    """Return ``n_private``, a lower bound on the shingles exclusive to each ``owner`` (a truncated set fingerprint)."""
    n_shards = estimate_shard_count(texts.sparkSession, n_shingles)
    n_owner_shards = estimate_shard_count(
        texts.sparkSession, min(n_shingles, n_sets * n_shards)
    )

    def hash_shingles(batch: pa.RecordBatch) -> pa.Table:
        sets = [
            shingle_hashes(text, shingle_words) for text in utf8_values(batch["text"])
        ]
        owners = [
            1 + int(xxh3_128_hexdigest(shingles)[:owner_digits], 16)
            for shingles in sets
        ]
        hashes = mix_hash64(np.concatenate(sets)) % (n_shards << _SHINGLE_HASH_BITS)
        return pa.table(
            {
                "mark": hashes.view(np.int64),
                "owner": np.repeat(owners, list(map(len, sets))),
            }
        )

    def count_by_owner(records: pa.Table) -> pa.Table:
        owners = records["owner"].to_numpy()
        return pa.table(
            list(np.unique(owners[owners != _MULTIPLE_OWNERS], return_counts=True)),
            ["owner", "n_private"],
        )

    by_hash = Shards(
        n_shards,
        _merge_shingle_owners,
        lambda records: records["mark"].to_numpy() >> _SHINGLE_HASH_BITS,
    )
    by_owner = Shards(
        n_owner_shards,
        summed_by_key,
        lambda records: records["owner"].to_numpy() % n_owner_shards,
    )
    counts = by_hash.relay(
        by_hash.send(texts.select("text"), hash_shingles), count_by_owner, to=by_owner
    )
    return by_owner.receive(
        counts, lambda totals: totals, "owner bigint, n_private bigint"
    )


def _merge_shingle_owners(records: pa.Table) -> pa.Table:
    hashes, owners = (records[name].to_numpy() for name in ("mark", "owner"))
    order = np.argsort(hashes)
    hashes, owners = hashes[order], owners[order]
    is_first = np.diff(hashes, prepend=-1) != 0
    group_ids = np.cumsum(is_first) - 1
    merged_owners = owners[is_first]
    merged_owners[group_ids[owners != merged_owners[group_ids]]] = _MULTIPLE_OWNERS
    return pa.table({"mark": hashes[is_first], "owner": merged_owners})
