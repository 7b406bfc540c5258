"""Load the input tables for corpus preparation from a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslab.llm.batches import configure_arrow_batch_size
from corpuslab.llm.documents import language
from corpuslab.llm.joins import skew_join_corpus
from corpuslab.sources import files
from corpuslab.sources.scratch import staged
from corpuslab.sources.tables import read_table, table_path

TABLE_SCHEMAS = {
    "documents": {"doc_id": "bigint", "text": "string"},
    "labels": {"doc_id": "bigint", "quality": "int", "toxic": "int"},
    "benchmark": {"item_id": "string", "text": "string"},
    "pages": {"page_id": "bigint", "url": "string"},
    "embeddings": {"vec_id": "bigint", "embedding": "array<double>"},
}

_MIN_SPLIT_BYTES = 4 << 20


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a table and validate it against ``TABLE_SCHEMAS``, keeping any extra columns."""
    return read_table(spark, table_path(data_dir, name), TABLE_SCHEMAS[name])


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the documents, repartitioning them if the input is too small for the scan to use all cores.

    Jobs start here, so this also calls ``configure_arrow_batch_size``.
    """
    configure_arrow_batch_size(spark)
    documents = load_table(spark, data_dir, "documents")
    cores = spark.sparkContext.defaultParallelism
    is_small = (
        files.total_bytes(spark, table_path(data_dir, "documents"))
        < cores * _MIN_SPLIT_BYTES
    )
    return documents.repartition(cores) if is_small else documents


def labelled_texts(
    documents: DataFrame, labels: DataFrame, label_column: str
) -> DataFrame:
    """Return ``text``, ``lang`` and ``label`` for each document with a non-null ``label_column`` in ``labels``.

    Labels are deduplicated; a document with conflicting labels appears once per distinct label.
    """
    doc_id = F.col("doc_id").cast("bigint")
    distinct_labels = staged(
        labels.select(doc_id, labels[label_column].alias("label")).dropna().distinct(),
        "labels",
    )
    return skew_join_corpus(
        documents.select(doc_id, "text", language(documents)), distinct_labels, "doc_id"
    ).drop("doc_id")


def trusted_texts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the texts of documents labelled as good quality."""
    return labelled_texts(documents, labels.where("quality = 1"), "quality")
