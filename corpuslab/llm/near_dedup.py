"""Cluster near-duplicate documents by word shingle similarity, and keep one document per cluster."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpuslab.llm import minhash
from corpuslab.llm.documents import (
    eager,
    min_document_key,
    select_keyed_texts,
    deduplicate_by_key,
    exclude_documents,
)
from corpuslab.llm.joins import skew_join
from corpuslab.llm.links import SimilarityEdgeSearch
from corpuslab.llm.shingles import (
    MIN_PERCENT,
    SHINGLE_WORDS,
    validate_similarity_params,
    shingle_sets,
)
from corpuslab.sources.scratch import staged


@eager
def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_PERCENT,
) -> DataFrame:
    """Find connected components of documents whose shingle sets have a Jaccard similarity of at least ``min_percent``.

    Identical sets are deduplicated first. A multi-index join then finds every pair of MinHash signatures within a
    Hamming radius, and edges are verified on the full sets, so there are no false positives. A pair exactly at the
    threshold is missed with probability below ``minhash.MAX_FALSE_NEGATIVE_RATE``, a more similar one far less often.

    Returns, per row: ``key``, ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its cluster) and
    ``kept`` (whether it is the document with that id). Texts without words, including nulls, are never matched and
    always kept. A row without an id is kept only if no row in its cluster has one. Rows with the same id and text get
    the same result, and ties between different texts with the same id are broken by text hash.
    """
    validate_similarity_params(shingle_words, min_percent)
    index = minhash.choose_hamming_index(min_percent / 100)
    texts = select_keyed_texts(documents)
    sketches = staged(
        minhash.compute_minhash_sketches(texts, shingle_words, index), "sketches"
    )

    identical_sets = sketches.where("n_shingles > 0").groupBy(
        "fingerprint", "signature"
    )
    distinct = identical_sets.agg(
        min_document_key().alias("key"), (F.count("*") > 1).alias("has_copies")
    )
    # Materialize the nodes so that their ids are stable across retries.
    distinct = staged(
        distinct.withColumn("node", F.monotonically_increasing_id()), "distinct-sets"
    )

    candidates = staged(
        distinct.join(index.crowded_nodes(distinct), "node", "semi"), "crowded-sets"
    )
    sets = staged(
        shingle_sets(texts, candidates.select("key", "node"), shingle_words),
        "shingle-sets",
    )
    components = SimilarityEdgeSearch(
        candidates.select("node", "signature"), sets, index, min_percent
    ).components()

    clustered = candidates.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    canonical_keys = staged(
        clustered.groupBy("component").agg(min_document_key().alias("leader")),
        "leaders",
    )
    mapping = distinct.join(
        skew_join(clustered, canonical_keys, "component").select("node", "leader"),
        "node",
        "left",
    )
    mapping = mapping.where("has_copies OR leader != key").select(
        "fingerprint", F.coalesce("leader", "key").alias("leader")
    )
    labeled = skew_join(sketches, staged(mapping, "set-leaders"), "fingerprint", "left")
    return labeled.withColumn("leader", F.coalesce("leader", "key")).selectExpr(
        "key",
        "key.doc_id",
        "n_shingles",
        "leader.doc_id AS component_id",
        "key = leader AS kept",
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_PERCENT,
) -> DataFrame:
    """Keep exactly one row of ``documents`` per ``find_near_duplicates`` cluster, and all rows without words."""
    labeled = find_near_duplicates(documents, shingle_words, min_percent)
    duplicate_keys = (
        labeled.where("kept AND n_shingles > 0")
        .groupBy("key")
        .count()
        .where("count > 1")
    )
    return deduplicate_by_key(
        exclude_documents(documents, labeled.where("NOT kept")), duplicate_keys
    )
