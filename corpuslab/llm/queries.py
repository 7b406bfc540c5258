"""Queries of the form ``(spark, data_dir) -> DataFrame`` that run each operator on a data directory.

The directory holds the Parquet tables ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings``. Large
outputs are returned as checksums, so that two runs can be compared row by row.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslab.llm import pii, toxicity
from corpuslab.llm.batches import configure_arrow_batch_size
from corpuslab.llm.collocations import find_collocations
from corpuslab.llm.decontamination import find_contamination
from corpuslab.llm.jaccard_join import find_similar_documents
from corpuslab.llm.line_dedup import remove_repeated_chunks
from corpuslab.llm.near_dedup import find_near_duplicates
from corpuslab.llm.packing import pack_documents
from corpuslab.llm.perplexity import classify_with_trusted_corpus
from corpuslab.llm.quality_rules import classify_by_rules
from corpuslab.llm.tables import (
    labelled_texts,
    load_documents,
    load_table,
    trusted_texts,
)
from corpuslab.llm.token_files import read_token_files, write_token_files
from corpuslab.llm.tokenizer import load_vocabulary
from corpuslab.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    classify_urls,
    train_and_validate,
)
from corpuslab.llm.whitening import fit_whitening
from corpuslab.sources.scratch import scratch_path

URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)
WHITENED_COMPONENTS = 8
# Scale and zero point for quantizing embeddings to fixed point before whitening, so that sums are exact.
FIXED_POINT_STEPS = 1024
FIXED_POINT_ORIGIN = 100_000


def quality_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main signals, filter decision, quality probability and per-rule votes."""
    signal_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    classified_df = classify_by_rules(load_documents(spark, data_dir))
    vote_columns = (
        F.col("votes")[rule].alias(f"vote_{rule}")
        for rule in classified_df.schema["votes"].dataType.names
    )
    return classified_df.select(
        "doc_id", *signal_columns, "base_failed", "kept", "quality", *vote_columns
    )


def texts_without_repeated_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text after removing chunks of lines that occur earlier in the corpus."""
    return remove_repeated_chunks(load_documents(spark, data_dir)).select(
        "doc_id", "text", "n_removed_lines"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed 1,024-token sequences."""
    pieces = pack_documents(load_documents(spark, data_dir), load_vocabulary(spark))
    return pieces.selectExpr(
        "doc_id",
        "piece",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "sequence_id",
        "offset",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per document, the words that overlap benchmark passages and the benchmark items matched."""
    contamination_df = find_contamination(
        load_documents(spark, data_dir), load_table(spark, data_dir, "benchmark")
    )
    return contamination_df.selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(hit_words)) AS n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "size(hit_words) > 0 AS contaminated",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the 25% ``held_out`` split."""
    documents = load_documents(spark, data_dir)
    held_out = F.expr("crc32(string(doc_id)) % 4 <=> 2")
    train_df = labelled_texts(
        documents, load_table(spark, data_dir, "labels").where(~held_out), "toxic"
    )
    scored_df = toxicity.train_toxicity_model(train_df).score(documents)
    predicted = (F.col("toxicity") >= toxicity.THRESHOLD).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        predicted,
    )


def quality_by_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on documents labelled good and return each document's perplexity, language threshold and decision."""
    documents = load_documents(spark, data_dir)
    trusted_df = trusted_texts(documents, load_table(spark, data_dir, "labels"))
    return classify_with_trusted_corpus(documents, trusted_df).drop("key")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates at 80% four-word shingle similarity and flag the first document in each group."""
    return find_near_duplicates(load_documents(spark, data_dir), shingle_words=4).drop(
        "key"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document span counts by core PII kind, a core span checksum, and all spans as ``kind:start:end``."""

    def filter_spans(recognizer: pii.Recognizer) -> Column:
        return F.filter("spans", lambda span: span["kind"] == recognizer.kind)

    def serialize_spans(recognizers: tuple[pii.Recognizer, ...]) -> Column:
        spans_by_kind = F.concat(*map(filter_spans, recognizers))
        return F.array_join(
            F.transform(
                spans_by_kind,
                lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]),
            ),
            ",",
        )

    return pii.find_personal_data(load_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(recognizer))
            .cast("bigint")
            .alias(f"n_{recognizer.kind}")
            for recognizer in pii.CORE_RECOGNIZERS
        ),
        F.sha2(serialize_spans(pii.CORE_RECOGNIZERS), 256).alias("base_sha256"),
        serialize_spans(pii.RECOGNIZERS).alias("spans"),
    )


def page_verdicts(
    spark: SparkSession, data_dir: str, labelled_urls: DataFrame
) -> DataFrame:
    """Classify pages with ``URL_RULES`` and a model trained on ``labelled_urls``, and report its held-out accuracy."""
    model, accuracy = train_and_validate(labelled_urls)
    classified_df = classify_urls(
        load_table(spark, data_dir, "pages"), model, URL_RULES
    )
    held_out_accuracy = F.lit(accuracy).cast("double").alias("held_out_accuracy")
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "score", held_out_accuracy
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as binary token files to shared scratch storage, read them back and summarize each document."""
    configure_arrow_batch_size(spark)
    folder = scratch_path(spark, "token-files")
    write_token_files(
        load_table(spark, data_dir, "documents"), folder, load_vocabulary(spark)
    )
    return read_token_files(spark, folder).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 collocations per language.

    ``a`` is the phrase count, ``l`` and ``r`` are the counts of its parts, and ``n`` is the language's word count.
    """
    collocations = find_collocations(load_documents(spark, data_dir))
    counts = ("count AS a", "left_count AS l", "right_count AS r", "n_words AS n")
    passage_words = "bigint(size(split(passage, ' '))) AS passage_words"
    return collocations.selectExpr(
        "lang", "rank", "phrase", *counts, "score", passage_words
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``whitened`` coordinate and ``explained`` variance for each valid embedding and leading component.

    ``deviation`` is the exact squared distance between ``n`` times the fixed-point vector and the sum of all vectors.
    It is null on 64-bit overflow, which starts at a few million vectors; ``wide_deviation`` holds it with 38-digit
    precision. Vectors containing a null, an infinity or a value too large for fixed point are dropped.
    """

    def to_fixed_point(value: Column) -> Column:
        scaled = value * FIXED_POINT_STEPS
        return F.when(
            F.abs(scaled) < 2.0**63,
            F.try_add(F.floor(scaled), F.lit(FIXED_POINT_ORIGIN)),
        )

    vectors = load_table(spark, data_dir, "embeddings")
    vectors = vectors.select(
        "vec_id", F.transform("embedding", to_fixed_point).alias("embedding")
    )
    model = fit_whitening(vectors)
    whitened_df = model.apply(vectors, WHITENED_COMPONENTS).withColumn(
        "wide_deviation", model.deviation(F.col("embedding"))
    )
    return whitened_df.select(
        "*", F.posexplode("whitened").alias("place", "coordinate")
    ).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.n).cast("bigint").alias("n"),
        F.col("wide_deviation").try_cast("bigint").alias("deviation"),
        F.col("coordinate").alias("whitened"),
        F.lit(model.explained[:WHITENED_COMPONENTS])[F.col("place")].alias("explained"),
        F.lit(model.identity_error(vectors, WHITENED_COMPONENTS)).alias(
            "identity_error"
        ),
        "wide_deviation",
    )


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's group and edge count, linking documents at 85% four-word shingle similarity."""
    return find_similar_documents(
        load_documents(spark, data_dir), shingle_words=4, min_percent=85
    ).drop("key")
