"""Build packed training sequences from raw documents: filter, deduplicate, decontaminate and pack.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_DIR OUTPUT_DIR

``DATA_DIR`` contains the ``documents``, ``labels`` and ``benchmark`` Parquet tables. Each stage consumes the full
output of the previous one, and all but the last preserve the input columns. Stages never truncate text, pass
extra columns through regardless of their names, and return an empty DataFrame for empty input.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslab.llm.batches import configure_arrow_batch_size
from corpuslab.llm.decontamination import drop_contaminated
from corpuslab.llm.documents import exclude_documents
from corpuslab.llm.line_dedup import remove_repeated_chunks
from corpuslab.llm.near_dedup import drop_near_duplicates
from corpuslab.llm.packing import assemble_sequences, pack_documents
from corpuslab.llm.perplexity import classify_with_trusted_corpus
from corpuslab.llm.tables import load_documents, load_table, trusted_texts
from corpuslab.llm.tokenizer import load_vocabulary
from corpuslab.session import build_session
from corpuslab.sources.scratch import stage_and_clean_up, temporary_tables


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out perplexity outliers using a model trained on the documents labelled as good.

    Null and empty texts are dropped. Duplicate rows get the same result. A null or missing ``lang`` is its own group.
    """
    configure_arrow_batch_size(spark)
    trusted_df = trusted_texts(docs, load_table(spark, sf_dir, "labels"))
    return exclude_documents(
        docs, classify_with_trusted_corpus(docs, trusted_df).where("NOT kept")
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate chunks of lines, update ``n_chars``, and drop documents left blank as a result.

    Each chunk is kept in the document with the lowest id. Null texts, empty texts and duplicate rows are preserved.
    """
    configure_arrow_batch_size(spark)
    has_removed_lines = F.col("n_removed_lines") > 0
    deduped_df = remove_repeated_chunks(docs).where(
        ~has_removed_lines | F.col("text").rlike(r"\S")
    )
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        deduped_df = deduped_df.withColumn(
            "n_chars", F.when(has_removed_lines, length).otherwise(F.col("n_chars"))
        )
    return (
        deduped_df
        if "n_removed_lines" in docs.columns
        else deduped_df.drop("n_removed_lines")
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document from each group of near-duplicates that share 80% of their five-word shingles.

    The lowest id is kept, with nulls ordered last. Duplicate rows collapse to one; texts without words are kept.
    """
    configure_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full.

    Null and empty texts are kept, duplicate rows get the same result, and an empty benchmark drops nothing.
    """
    return drop_contaminated(docs, load_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return document chunks with their token ids and positions in sequences of at most 1,024 tokens.

    A null or empty text yields only the EOS token, long texts are split, and duplicate rows are packed separately.
    """
    configure_arrow_batch_size(spark)
    return pack_documents(docs, load_vocabulary(spark))


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to the documents in ``sf_dir``, materializing each stage's output to shared storage."""
    docs = load_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stage_and_clean_up(spark, partial(stage, spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline and write one row per training sequence."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir")
    parser.add_argument("output_dir", help="must not exist yet")
    args = parser.parse_args()
    spark = SparkSession.getActiveSession() or build_session()
    with temporary_tables(spark):
        assemble_sequences(run(spark, args.data_dir)).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
