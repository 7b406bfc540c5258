"""Identify documents, and apply what an operator found out about them to the corpus."""

from collections.abc import Callable
from functools import wraps
from typing import Concatenate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpuslab.llm.joins import skew_join_corpus
from corpuslab.sources.scratch import stage_and_clean_up, staged

KEY_FIELD = "key struct<doc_id: bigint, text_hash: bigint>"

type Operator[**P] = Callable[Concatenate[DataFrame, P], DataFrame]


def text_or_empty(documents: DataFrame) -> Column:
    """A document's text; empty if it has none."""
    return F.coalesce(documents["text"].cast("string"), F.lit(""))


def language(documents: DataFrame) -> Column:
    """A document's ``lang``; null if it has none, or the table has no such column."""
    return (
        (documents["lang"] if "lang" in documents.columns else F.lit(None))
        .cast("string")
        .alias("lang")
    )


def document_key(documents: DataFrame) -> Column:
    """A value that is never null, sorts by ``doc_id``, and differs for different texts under the same id."""
    doc_id = documents["doc_id"].cast("bigint").alias("doc_id")
    return F.struct(doc_id, F.xxhash64(text_or_empty(documents)).alias("text_hash"))


def min_document_key() -> Column:
    """The aggregate that picks the ``key`` with the smallest id; one without an id only if all are."""
    return F.min_by("key", F.struct(F.isnull("key.doc_id"), "key"))


def select_keyed_texts(documents: DataFrame, *others: Column | str) -> DataFrame:
    """``key``, ``text`` and ``others``. Operators start here, so no further column can clash with their own."""
    return documents.select(
        document_key(documents).alias("key"),
        text_or_empty(documents).alias("text"),
        *others,
    )


def eager[**P](operator: Operator[P]) -> Operator[P]:
    """Have an operator store its result in the shared folder at once, and remove the tables it staged on the way."""

    @wraps(operator)
    def run(documents: DataFrame, *args: P.args, **kwargs: P.kwargs) -> DataFrame:
        name = operator.__name__.strip("_")
        return stage_and_clean_up(
            documents.sparkSession, lambda: operator(documents, *args, **kwargs), name
        )

    return run


def exclude_documents(documents: DataFrame, rejected: DataFrame) -> DataFrame:
    """The rows of ``documents`` whose key is not among those of the report ``rejected``."""
    return _join_on_document_key(
        documents, staged(rejected.select("key").distinct(), "rejected"), "anti"
    ).select("document.*")


def deduplicate_by_key(documents: DataFrame, repeated: DataFrame) -> DataFrame:
    """``documents`` with a single row for each key of the report ``repeated``, and all their other rows."""
    keys = staged(repeated.select("key").distinct(), "repeated-rows")
    if keys.isEmpty():
        return documents
    merged = _join_on_document_key(documents, keys, "semi").dropDuplicates(["key"])
    return (
        _join_on_document_key(documents, keys, "anti")
        .union(merged)
        .select("document.*")
    )


def apply_text_edits(
    documents: DataFrame,
    cuts: DataFrame,
    columns: Callable[[Column, Column], dict[str, Column]],
) -> DataFrame:
    """Set ``columns(text, places)`` on each document. ``cuts`` has ``key`` and ``places``, for some of them."""
    joined = _join_on_document_key(
        documents, staged(cuts.select("key", "places"), "cuts"), "left"
    )
    document = F.col("document")
    for name, value in columns(F.col("document.text"), F.col("places")).items():
        document = document.withField(name, value)
    return joined.select(document.alias("document")).select("document.*")


def _join_on_document_key(
    documents: DataFrame, report: DataFrame, how: str
) -> DataFrame:
    """Join by ``key``. Each row travels as one struct, ``document``, so none of its columns can clash."""
    rows = documents.select(
        document_key(documents).alias("key"), F.struct("*").alias("document")
    )
    return skew_join_corpus(rows, report, "key", how)
