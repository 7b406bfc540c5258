"""Partition sets that share an index term into bounded-size tiles, without enumerating candidate pairs.

A term is a blocking key that similar sets are guaranteed to share, such as a prefix shingle or an index bucket.
``postings`` lists each ``node``'s ``term`` values, with its ``size`` and ``largest_partner``, the maximum size of a
set it could match on that term.

Each node belongs to a candidate cluster (``family``), and large clusters are hash-partitioned into blocks. A tile
pairs two blocks, or one block with itself. Any two nodes are therefore compared in at most one tile, and a set is sent
to a tile once, regardless of how many terms and candidates it has there.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpuslab.llm.joins import skew_join
from corpuslab.llm.overlaps import RankedSets
from corpuslab.sources.scratch import staged

NODES_PER_BLOCK = 512
# A set is weighted as one node per this many shingles, so blocks of very long texts hold fewer sets.
NODE_SHINGLES = 1024

_NODES_PER_TASK = 1 << 13


@dataclass(frozen=True)
class TileEdges:
    """A tile's ``members``, with the row indices (``left``, ``right``) and ``overlap`` of each similar pair."""

    members: pa.Table
    left: np.ndarray
    right: np.ndarray
    overlap: np.ndarray


def assign_candidate_clusters(postings: DataFrame) -> DataFrame:
    """Return ``node``, ``size`` and a cluster id (``family``) for each node that shares a term with another.

    The cluster id is the node with the highest priority (``pull``) across those terms. Near-duplicates all share a term
    with their top-priority node, so they form one cluster. Clusters only affect how the work is distributed.
    """
    best_per_term = postings.groupBy("term").agg(
        F.max(F.struct("pull", "node")).alias("best"), F.count("*").alias("n_holders")
    )
    shared_postings = skew_join(
        postings,
        staged(best_per_term.where("n_holders > 1").drop("n_holders"), "best-holders"),
        "term",
    )
    return shared_postings.groupBy("node", "size").agg(
        F.max("best")["node"].alias("family")
    )


def with_block_count(
    members: DataFrame, group_column: str, block_nodes: int
) -> DataFrame:
    """Add ``n_blocks``, the number of blocks needed per ``group_column`` value, to the materialized ``members``."""
    total_weight = F.sum(F.greatest(F.col("size") / NODE_SHINGLES, F.lit(1.0)))
    block_counts = members.groupBy(group_column).agg(
        F.ceil(total_weight / block_nodes).cast("int").alias("n_blocks")
    )
    return skew_join(members, staged(block_counts, "block-counts"), group_column)


def compare_in_tiles(
    sets: DataFrame,
    postings: DataFrame,
    members: DataFrame,
    min_percent: int,
    summarize: Callable[[TileEdges], pa.Table],
    schema: str,
    block_nodes: int = NODES_PER_BLOCK,
    across: bool = False,
) -> DataFrame:
    """Apply ``summarize`` to each tile's edges. Every similar pair that shares a term appears in exactly one tile.

    All inputs must be materialized. ``sets`` has ``node``, ``shingles`` and any columns ``summarize`` reads.
    ``members`` has ``node``, ``size``, ``family`` and ``settled``; ``settled`` members of the same cluster are not
    compared with each other. With ``across``, only pairs with exactly one ``settled`` member are compared.
    """

    def compare_tile(tile: pa.Table) -> pa.Table:
        side_masks = (tile[name].to_numpy() for name in ("is_left", "is_right"))
        ranked_sets = RankedSets(tile["shingles"].combine_chunks(), min_percent)
        return summarize(TileEdges(tile, *ranked_sets.similar_pairs(*side_masks)))

    routes = staged(_route_to_tiles(postings, members, block_nodes, across), "routes")
    n_partitions = max(
        math.ceil(routes.count() / _NODES_PER_TASK),
        sets.sparkSession.sparkContext.defaultParallelism,
    )
    # Repartition before the join, so the sets are not shuffled at all when they are small enough to broadcast.
    tiles = skew_join(
        routes.repartition(n_partitions, "tile"), sets, "node", same_keys=routes
    )
    return tiles.groupBy("tile").applyInArrow(compare_tile, schema)


def _route_to_tiles(
    postings: DataFrame, members: DataFrame, block_nodes: int, across: bool
) -> DataFrame:
    """Assign nodes to tiles by joining them on ``term`` to whole groups, keyed by ``family`` and ``settled``."""
    grouped_members = with_block_count(
        members.withColumn("group", F.expr("2 * family + int(settled)")),
        "group",
        block_nodes,
    )
    group_postings = postings.join(
        grouped_members.select("node", "group", "settled", "n_blocks"), "node"
    )
    group_postings = staged(
        group_postings.select(
            "term", "node", "size", "largest_partner", "group", "settled", "n_blocks"
        ),
        "placed",
    )
    term_group_stats = group_postings.groupBy(
        "term", F.col("group").alias("other"), F.col("n_blocks").alias("other_blocks")
    ).agg(
        F.min("size").alias("smallest"),
        F.max("largest_partner").alias("largest_wanted"),
        F.count("*").alias("n_holders"),
    )
    candidates = skew_join(
        group_postings, staged(term_group_stats, "term-holders"), "term"
    )
    candidates = candidates.where(
        "smallest <= largest_partner AND size <= largest_wanted"
    )
    group_filter = (
        "other % 2 != group % 2"
        if across
        else "other != group OR (n_holders > 1 AND NOT settled)"
    )
    candidates = candidates.where(group_filter)
    blocks = candidates.select(
        "node", "group", "n_blocks", "other", "other_blocks"
    ).distinct()
    blocks = blocks.withColumn(
        "number", F.expr("explode(sequence(0, other_blocks - 1))")
    ).selectExpr(
        "node",
        "concat(group, '.', pmod(hash(node), n_blocks)) AS own",
        "concat(other, '.', number) AS met",
    )
    tile_expr = "concat(least(own, met), ' ', greatest(own, met)) AS tile"
    return blocks.selectExpr(
        "node", tile_expr, "own <= met AS is_left", "own >= met AS is_right"
    )
