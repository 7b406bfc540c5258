"""Schemas of the library's input tables."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from corpuslab.functions.confusion import REPORT_METRICS
from corpuslab.settings import METADATA_COLUMNS

type Schema = Mapping[str, str]

TEXTS = {"row_id": "bigint", "text": "string"}
LABELLED_TEXTS = TEXTS | {"label": "int"}
RAW_POSTS = {
    "row_id": "bigint",
    **dict.fromkeys(METADATA_COLUMNS, "string"),
    "language": "string",
    "text": "string",
    "label": "int",
}
DELIVERIES = {"path": "string", "content": "string"}
SCORES = {
    "score_id": "bigint",
    "model_name": "string",
    "row_id": "bigint",
    "logits": "array<double>",
    "scored_at": "timestamp",
}
STEP_SCORES = {
    "model_name": "string",
    "step": "int",
    "label": "int",
    "logits": "array<double>",
}
REPORT_ROW = {
    "model_name": "string",
    **dict.fromkeys(REPORT_METRICS, "double"),
    "use_generation": "int",
}
REPORT = {"line_id": "bigint"} | REPORT_ROW
TOKEN_WEIGHTS = {"token": "string", "weight_0": "double", "weight_1": "double"}

# Schemas by table name. Each table is stored in the data directory as NAME.parquet.
TABLES = {
    "train_posts": RAW_POSTS,
    "dev_posts": RAW_POSTS,
    "generated_posts": LABELLED_TEXTS,
    "corpus_files": DELIVERIES,
    "dev_scores": SCORES,
    "step_scores": STEP_SCORES,
    "eval_report": REPORT,
    "sweep_models": {"model_id": "string"},
    "result_paths": {"path": "string"},
    "vocab_pieces": {"piece_id": "bigint", "piece": "string"},
    "checkpoint_weights": {"path": "string"} | TOKEN_WEIGHTS,
}


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""


def token_weights_schema(n_classes: int) -> Schema:
    """Return the ``TOKEN_WEIGHTS`` schema generalized to ``n_classes`` classes."""
    return {"token": "string"} | {
        f"weight_{label}": "double" for label in range(n_classes)
    }


def to_ddl(schema: Schema) -> str:
    """Convert the schema to a DDL string for Spark readers."""
    return ", ".join(
        f"`{name.replace('`', '``')}` {dtype}" for name, dtype in schema.items()
    )


def require_columns(
    df: DataFrame, columns: Iterable[str], source: str = "the table"
) -> DataFrame:
    """Return ``df`` unchanged, or raise ``MissingColumnsError`` if any of ``columns`` is missing."""
    if missing := [name for name in columns if name not in df.columns]:
        raise MissingColumnsError(f"{source} lacks the columns {', '.join(missing)}")
    return df
