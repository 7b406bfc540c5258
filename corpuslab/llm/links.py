"""Cluster similar sets using the buckets of a Hamming index, without materializing all pairs in a bucket.

A bucket may hold a third of the corpus, either near-duplicates of one text or texts that only share a passage. Its
members are first compared with a pivot, which connects almost all near-duplicates. After that, only cross-component
pairs matter. Counting the shingles that a set shares with other components prunes most sets. The rest are compared
by bucket in ``tiles``, which filters and verifies pairs without materializing them. No step drops a pair that could
merge two components.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpuslab.llm.components import connected_components, find_local_components
from corpuslab.llm.hamming import HammingIndex
from corpuslab.llm.joins import broadcast_if_small, stage_join_side, skew_join
from corpuslab.llm.tiles import (
    NODES_PER_BLOCK,
    TileEdges,
    assign_candidate_clusters,
    compare_in_tiles,
)
from corpuslab.sources.scratch import staged


@dataclass(frozen=True)
class SimilarityEdgeSearch:
    """Search staged ``signatures`` and ``sets``, keyed by ``node``, for Jaccard similarity >= ``min_percent``."""

    signatures: DataFrame
    sets: DataFrame
    index: HammingIndex
    min_percent: int
    tile_nodes: int = NODES_PER_BLOCK

    def components(self) -> DataFrame:
        """Return the ``connected_components`` of all edges whose signatures are within the index's radius."""
        members = staged(self._members(), "bucket-members")
        initial = connected_components(self._confirmed(self._pivot_pairs(members)))
        if (candidates := self._contenders(members, initial)).isEmpty():
            return initial
        extra_edges = self._tiled_links(candidates)
        return (
            initial
            if extra_edges.isEmpty()
            else connected_components(initial.union(extra_edges))
        )

    def _members(self) -> DataFrame:
        """Return the members of multi-node buckets, with ``pull``: the total size of all such buckets of the node."""
        members = self.index.buckets(self.signatures).drop("probe")
        shared = skew_join(
            members,
            staged(members.groupBy("bucket").count().where("count > 1"), "buckets"),
            "bucket",
        )
        return shared.withColumn(
            "pull", F.sum("count").over(Window.partitionBy("node"))
        ).drop("count")

    def _pivot_pairs(self, members: DataFrame) -> DataFrame:
        """Pair each node with up to two of its buckets' pivots: the most frequent and the highest in ``pull``.

        A bucket's pivot is its node with the highest ``pull``, which is the one that the others are variants of.
        """
        # Add a hash-based fraction to break ties consistently across buckets.
        members = members.withColumn("pull", F.col("pull") + F.hash("node") / 2**33)
        pivots = members.groupBy("bucket").agg(
            F.max_by("node", "pull").alias("other"), F.max("pull").alias("pull")
        )
        matches = skew_join(
            members.drop("pull"), staged(pivots, "pivots"), "bucket"
        ).where("node != other")
        top_pivots = (
            F.max(F.struct(name, "other"))["other"] for name in ("count", "pull")
        )
        pairs = (
            matches.groupBy("node", "other", "pull")
            .count()
            .groupBy("node")
            .agg(F.array(*top_pivots).alias("others"))
        )
        pairs = pairs.select("node", F.explode("others").alias("other"))
        pairs = _join_pair_values(
            pairs.selectExpr("greatest(node, other)", "least(node, other)").distinct(),
            self.signatures,
        )
        within_radius = (
            self.index.distance(F.col("left"), F.col("right")) <= self.index.radius
        )
        return pairs.where(within_radius).select("node", "other")

    def _contenders(self, members: DataFrame, components: DataFrame) -> DataFrame:
        """Return the members of cross-component buckets, pruning those that cannot connect to another component."""
        members = members.join(broadcast_if_small(components), "node", "left")
        members = members.selectExpr(
            "bucket", "node", "coalesce(component, node) AS component"
        )
        members = staged(_filter_cross_component(members, "bucket"), "open-members")

        unresolved_nodes = stage_join_side(
            members.select("node", "component").distinct(), "undecided"
        )
        shingles = self.sets.join(unresolved_nodes, "node")
        shingles = shingles.selectExpr(
            "node",
            "component",
            "bigint(size(shingles)) AS size",
            "explode(shingles) AS shingle",
        )
        shared_counts = (
            _filter_cross_component(shingles, "shingle").groupBy("node", "size").count()
        )
        # An edge needs (100 + p) * overlap >= p * (size + partner size), and only cross-component shingles can overlap.
        p = self.min_percent
        size_bounds = shared_counts.where(f"100 * count >= {p} * size")
        size_bounds = size_bounds.selectExpr(
            "node", "size", f"({100 + p} * count) DIV {p} - size AS largest_partner"
        )

        members = members.join(stage_join_side(size_bounds, "reach"), "node")
        min_sizes = staged(
            members.groupBy("bucket").agg(F.min("size").alias("smallest")), "smallest"
        )
        members = (
            skew_join(members, min_sizes, "bucket")
            .where("largest_partner >= smallest")
            .drop("smallest")
        )
        return staged(members, "contenders")

    def _tiled_links(self, candidates: DataFrame) -> DataFrame:
        """Return verified spanning edges per tile, skipping comparisons within the largest nearby component."""
        nodes = staged(
            candidates.select("node", "component").distinct(), "contending-nodes"
        )
        sizes = staged(
            nodes.groupBy("component").agg(F.count("*").alias("pull")),
            "component-sizes",
        )
        postings = staged(
            skew_join(candidates, sizes, "component").withColumnRenamed(
                "bucket", "term"
            ),
            "postings",
        )
        clustered = (
            assign_candidate_clusters(postings)
            .withColumnRenamed("family", "founder")
            .join(nodes, "node")
        )
        members = skew_join(
            staged(clustered, "founded"), nodes.toDF("founder", "family"), "founder"
        )
        members = staged(
            members.selectExpr(
                "node", "size", "family", "family = component AS settled"
            ),
            "members",
        )
        sets = staged(
            self.sets.join(broadcast_if_small(nodes), "node", "semi"), "contending-sets"
        )
        schema = "node bigint, other bigint"
        edges = compare_in_tiles(
            sets,
            postings,
            members,
            self.min_percent,
            _build_spanning_edges,
            schema,
            self.tile_nodes,
        )
        return staged(edges, "links")

    def _confirmed(self, pairs: DataFrame) -> DataFrame:
        p = self.min_percent
        is_similar = f"{100 + p}L * size(array_intersect(left, right)) >= {p}L * size(left) + {p}L * size(right)"
        return staged(
            _join_pair_values(pairs, self.sets)
            .where(is_similar)
            .select("node", "other"),
            "links",
        )


def _build_spanning_edges(links: TileEdges) -> pa.Table:
    nodes = links.members["node"].to_numpy()
    roots = nodes[
        find_local_components(np.array([links.left, links.right]), len(nodes))
    ]
    return pa.table({"node": nodes, "other": roots}).filter(nodes != roots)


def _join_pair_values(pairs: DataFrame, node_values: DataFrame) -> DataFrame:
    """Return pairs as ``node`` and ``other``, joined with their ``node_values`` as ``left`` and ``right``."""
    pairs = staged(pairs.toDF("node", "other"), "pairs")
    # Both join keys can be skewed: a pivot is paired with each of its near-duplicates, and may be on either side.
    with_left = skew_join(pairs, node_values.toDF("node", "left"), "node")
    return skew_join(
        with_left, node_values.toDF("other", "right"), "other", same_keys=pairs
    )


def _filter_cross_component(rows: DataFrame, column: str) -> DataFrame:
    """Keep the rows whose value of ``column`` occurs in more than one component."""
    span_flags = rows.groupBy(column).agg(
        (F.min("component") < F.max("component")).alias("spans")
    )
    return skew_join(
        rows,
        staged(span_flags.where("spans").select(column), f"spanning-{column}s"),
        column,
        "semi",
    )
