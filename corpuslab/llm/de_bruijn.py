"""Build a weighted word-level de Bruijn graph that holds the count of every frequent phrase in a corpus.

Texts are split into segments at punctuation and line breaks. Each n-gram of ``order`` words is an edge from its prefix
node to its suffix node, weighted by its number of occurrences. Only edges and segment tails are counted in the text.
Every occurrence of a node either starts an outgoing edge or ends a segment, so its count is its outgoing edge weight
plus its segment tail count, and the same holds for each shorter phrase. Edges are shuffled once, sharded by prefix,
and the counts are aggregated within each shard.

A node is unary if all its occurrences share one incoming edge and one outgoing edge. Paths through unary nodes are
compacted, so a passage repeated across many documents takes one row.

A ``gram`` is the hex-encoded language followed by the words, each preceded by a space. The gram with no words holds the
language's total word count.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpuslab.llm.batches import flatten_bytes
from corpuslab.llm.components import connected_components
from corpuslab.llm.documents import eager, language, text_or_empty
from corpuslab.llm.gram_shards import (
    SAMPLE_SHARE,
    GramShards,
    GramPrefixes,
    byte_slices,
    gram_hashes,
    plan_shards,
)
from corpuslab.llm.parcels import FAN_OUT, Shards, estimate_shard_count, summed_by_key
from corpuslab.operators.frames import stack
from corpuslab.sources.scratch import staged

ORDER = 4
MIN_COUNT = 30
UNKNOWN_LANGUAGE = "und"
# Segment delimiters end a segment; word delimiters only end a word.
SEGMENT_DELIMITERS = b".,;:!?\n\x0b\x0c\r"
WORD_DELIMITERS = b" \t"

_IS_SEGMENT_DELIMITER = np.isin(np.arange(256), list(SEGMENT_DELIMITERS))
_IS_WORD_BYTE = ~np.isin(np.arange(256), list(SEGMENT_DELIMITERS + WORD_DELIMITERS))
_BYTES_PER_WORD = 6


def gram_prefix(n_words: Column | int) -> Column:
    """Return the gram made of the first ``n_words`` words of ``gram``."""
    return F.call_function(
        "substring_index", F.col("gram"), F.lit(" "), F.lit(n_words + 1)
    )


def gram_suffix(n_words: Column | int) -> Column:
    """Return the gram made of the last ``n_words`` words of ``gram``. ``n_words`` must be at least 1."""
    words = F.call_function(
        "substring_index", F.col("gram"), F.lit(" "), F.lit(-n_words)
    )
    return F.concat_ws(" ", gram_prefix(0), words)


def gram_language() -> Column:
    """Return the decoded language of ``gram``."""
    return F.unhex(gram_prefix(0)).cast("string")


def gram_text() -> Column:
    """Return the words of ``gram``, joined by spaces."""
    return F.expr("substr(gram, instr(gram, ' ') + 1)")


@dataclass(frozen=True)
class PhraseGraph:
    """A compacted de Bruijn graph, stored as a table of ``id``, ``gram``, ``length`` (in words) and ``count``.

    Rows with at least ``order`` words are compacted paths. The remaining rows are the nodes where paths meet, start
    or end, and the shorter phrases.
    """

    order: int
    table: DataFrame

    @property
    def paths(self) -> DataFrame:
        """The compacted paths: maximal passages whose edges always occur together."""
        return self.table.where(F.col("length") >= self.order)

    def counts(self) -> DataFrame:
        """Return each frequent ``gram`` of up to ``order`` words with its ``length``, ``count`` and source row ``id``."""
        tokenised = self.paths.select(
            "id", "count", F.split("gram", " ").alias("words")
        )

        def explode_ngrams(length: int, margin: int) -> DataFrame:
            starts = F.sequence(
                F.lit(2 + margin), F.size("words") - length + 1 - margin
            )
            exploded = tokenised.where(
                F.size("words") > length + 2 * margin
            ).withColumn("start", F.explode(starts))
            gram = F.concat_ws(
                " ", F.col("words")[0], F.slice("words", F.col("start"), length)
            )
            return exploded.select(
                "id", gram.alias("gram"), F.lit(length).alias("length"), "count"
            )

        # A path's inner nodes only occur on that path, so they have the same count as its edges.
        edges = explode_ngrams(self.order, margin=0)
        inner_nodes = explode_ngrams(self.order - 1, margin=1)
        return stack(
            [self.table.where(F.col("length") < self.order), edges, inner_nodes]
        )


def build_phrase_graph(
    documents: DataFrame,
    order: int = ORDER,
    min_count: int = MIN_COUNT,
    fan_out: int = FAN_OUT,
    sample_share: float = SAMPLE_SHARE,
) -> PhraseGraph:
    """Build the phrase graph per ``lang`` from the full text of every document, lowercasing ASCII letters.

    Edges and nodes with fewer than ``min_count`` occurrences are dropped, but still contribute to their prefix counts.
    Words are compared as bytes, never by hash, so all counts are exact. Duplicate rows are each counted. A null or
    missing ``lang`` defaults to "und", and null and empty texts are ignored. ``fan_out`` and ``sample_share`` (see
    ``parcels`` and ``gram_shards``) only affect how the work is distributed.
    """
    if order < 2 or min_count < 1:
        raise ValueError(
            "an edge needs two words, and the least count must be positive"
        )
    return PhraseGraph(
        order, _graph_table(documents, order, min_count, fan_out, sample_share)
    )


@eager
def _graph_table(
    documents: DataFrame, order: int, min_count: int, fan_out: int, sample_share: float
) -> DataFrame:
    lang_tag = F.hex(F.coalesce(language(documents), F.lit(UNKNOWN_LANGUAGE)))
    texts = documents.select(
        lang_tag.alias("tag"), text_or_empty(documents).alias("text")
    )
    n_words = (
        texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ) // _BYTES_PER_WORD
    spark = documents.sparkSession
    extract_grams = partial(_extract_edges_and_tails, order=order)
    shard_plan = plan_shards(
        texts,
        extract_grams,
        n_words,
        estimate_shard_count(spark, n_words),
        sample_share,
    )
    # Each shard emits its frequent grams plus a partial count for each hot prefix.
    n_shards = estimate_shard_count(
        spark,
        min(
            order * n_words // min_count + shard_plan.n_crowded * shard_plan.n_shards,
            order * n_words,
        ),
    )
    by_prefix = Shards(shard_plan.n_shards, summed_by_key, shard_plan.locate, fan_out)
    by_gram = Shards(
        n_shards, summed_by_key, partial(_assign_shards, n_shards=n_shards), fan_out
    )

    count_prefixes = partial(
        _count_prefixes, homes=shard_plan, order=order, min_count=min_count
    )
    partial_counts = by_prefix.relay(
        by_prefix.send(texts, extract_grams), count_prefixes, to=by_gram
    )
    grams = by_gram.receive(
        partial_counts,
        partial(_filter_frequent_grams, min_count=min_count),
        "gram binary, count bigint",
    )
    grams = grams.withColumn("gram", F.col("gram").cast("string"))
    derived_columns = {
        "id": F.monotonically_increasing_id(),
        "length": F.size(F.split("gram", " ")) - 1,
    }
    return _compact_paths(
        staged(grams.withColumns(derived_columns), "frequent-grams"), order
    )


def _compact_paths(grams: DataFrame, order: int) -> DataFrame:
    edges = grams.where(F.col("length") == order)
    nodes = grams.where(F.col("length") == order - 1)
    outgoing = edges.select(gram_prefix(order - 1), "id", "count").toDF(
        "gram", "leaving", "outflow"
    )
    incoming = edges.select(gram_suffix(order - 1), "id", "count").toDF(
        "gram", "arriving", "inflow"
    )
    # Aggregate instead of joining, so high-degree nodes are reduced map-side before the shuffle.
    nodes = stack([nodes, outgoing, incoming]).groupBy("gram")
    nodes = nodes.agg(
        *(F.max(name).alias(name) for name in ("id", "length", "count")),
        F.max_by("arriving", "inflow").alias("arriving"),
        F.max_by("leaving", "outflow").alias("leaving"),
        F.expr(
            "max(inflow) <=> max(count) AND max(outflow) <=> max(count) AS is_unary"
        ),
    )
    nodes = staged(nodes, "graph-nodes")

    unary_nodes = nodes.where("is_unary")
    path_ids = connected_components(unary_nodes.select("arriving", "leaving")).toDF(
        "id", "path"
    )
    edges = edges.join(path_ids, "id", "left").join(
        unary_nodes.selectExpr("leaving AS id", "true AS follows"), "id", "left"
    )
    # The full path occurs wherever any of its edges does, so the collected list is bounded by one segment's length.
    paths = edges.groupBy(F.coalesce("path", "id").alias("id"), "count")
    paths = paths.agg(
        F.expr("sort_array(collect_list(struct(follows, gram))).gram AS edges")
    )
    path_columns = {
        "gram": F.pandas_udf(_paths_to_grams, "string")("edges"),
        "length": F.size("edges") + order - 1,
    }
    parts = [
        grams.where(F.col("length") < order - 1),
        nodes.where("NOT is_unary"),
        paths.withColumns(path_columns),
    ]
    return stack(part.select("id", "gram", "length", "count") for part in parts)


def _paths_to_grams(paths: pd.Series) -> pd.Series:
    """Merge each path's edges into one gram. The starting edge must come first; the rest may be in any order."""

    def merge_edges(edges: list[str]) -> str:
        passage, *remaining_edges = (edge.split(" ") for edge in edges)
        next_word = {tuple(edge[1:-1]): edge[-1] for edge in remaining_edges}
        node_length = len(passage) - 2
        for _ in remaining_edges:
            passage.append(next_word[tuple(passage[-node_length:])])
        return " ".join(passage)

    return paths.map(merge_edges)


def _extract_edges_and_tails(batch: pa.RecordBatch, order: int) -> pa.Table:
    """Emit one record per word: the edge starting at it or, if fewer than ``order`` words remain, the segment tail."""
    delimited_texts = pc.binary_join_element_wise(
        ".", pc.ascii_lower(batch["text"].cast(pa.string())), ".", ""
    )
    data, offsets = flatten_bytes(delimited_texts)
    in_word = _IS_WORD_BYTE.take(data)
    is_before_word = np.append(in_word[1:] & ~in_word[:-1], False)
    starts = np.flatnonzero(is_before_word)
    segment_bounds = np.searchsorted(
        starts, np.flatnonzero(_IS_SEGMENT_DELIMITER.take(data))
    )
    segment_ends = np.repeat(segment_bounds[1:], np.diff(segment_bounds))
    text_indices = np.repeat(
        np.arange(len(batch)), np.diff(np.searchsorted(starts, offsets))
    )

    # Collapse the delimiters before each word into a single space.
    normalised = np.where(in_word, data, ord(" "))[in_word | is_before_word]
    bounds = np.append(np.flatnonzero(normalised == ord(" ")), len(normalised))
    tags = batch["tag"].cast(pa.large_binary())
    grams = []
    # Edges that start ``order`` words apart do not overlap, so they can be sliced in one call.
    for indices in (np.arange(first, len(starts), order) for first in range(order)):
        phrases = byte_slices(
            normalised,
            bounds[indices],
            bounds[np.minimum(indices + order, segment_ends[indices])],
        )
        grams.append(
            pc.binary_join_element_wise(
                tags.take(text_indices[indices]), phrases, pa.scalar(b"", tags.type)
            )
        )
    return pa.table(
        {"gram": pa.chunked_array(grams), "count": np.ones(len(starts), np.int64)}
    )


def _count_prefixes(
    records: pa.Table, homes: GramShards, order: int, min_count: int
) -> pa.Table:
    """Count each prefix in a shard by summing the counts of the edges and segment tails that start with it.

    An infrequent prefix is pruned unless the shard plan ``homes`` splits it across shards, making its count partial.
    No extension of a pruned prefix can be frequent, so its records are skipped when counting longer prefixes.
    """
    prefixes = GramPrefixes(records["gram"])
    counts = records["count"].to_numpy()
    results = []
    rows = np.arange(len(records))
    is_parent_split = np.ones(len(records), bool)
    for length in range(order + 1):
        nodes, node_indices = prefixes.of(rows, length)
        totals = np.zeros(len(nodes), np.int64)
        is_split = np.zeros(len(nodes), bool)
        np.add.at(totals, node_indices, counts[rows])
        is_split[node_indices] = is_parent_split
        if length:
            is_split[is_split] = homes.are_crowded(gram_hashes(nodes.filter(is_split)))
        keep_mask = (totals >= min_count) | is_split
        results.append(
            pa.table({"gram": nodes.filter(keep_mask), "count": totals[keep_mask]})
        )
        should_extend = keep_mask[node_indices] & (prefixes.lengths[rows] > length)
        rows = rows[should_extend]
        is_parent_split = is_split[node_indices[should_extend]]
    return pa.concat_tables(results)


def _filter_frequent_grams(records: pa.Table, min_count: int) -> pa.Table:
    frequent = records.filter(
        (records["count"].to_numpy() >= min_count)
        | (GramPrefixes(records["gram"]).lengths == 0)
    )
    return frequent.cast(pa.schema({"gram": pa.binary(), "count": pa.int64()}))


def _assign_shards(records: pa.Table, n_shards: int) -> np.ndarray:
    return gram_hashes(records["gram"].combine_chunks()) % n_shards
