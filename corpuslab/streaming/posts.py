"""Streaming jobs that process raw posts."""

import logging
from abc import abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from corpuslab.models.encoder import TOKEN_COUNTS
from corpuslab.models.store import SavedModel, load_model
from corpuslab.operators.balance import label_counts, with_share
from corpuslab.operators.cleaning import (
    drop_metadata,
    filter_language,
    filter_languages,
    drop_null_texts,
)
from corpuslab.operators.frames import literal_frame, repartition_small_scan
from corpuslab.operators.profiling import text_profile
from corpuslab.operators.tokens import count_tokens
from corpuslab.settings import LANGUAGES, MAIN_LANGUAGE
from corpuslab.sources import files
from corpuslab.sources.schemas import RAW_POSTS, to_ddl
from corpuslab.streaming.job import StreamJob
from corpuslab.streaming.stored_table import VersionedTable

log = logging.getLogger(__name__)


class PostStream(StreamJob):
    """Base class for jobs that read raw posts. Most subclasses filter the posts to ``languages``."""

    input_schema = RAW_POSTS

    def __init__(
        self, spark: SparkSession, output_dir: str, languages: Sequence[str] = LANGUAGES
    ):
        super().__init__(spark, output_dir)
        self.languages = languages


class CleaningStream(PostStream):
    """Drops metadata columns and appends each post to its ``posts/language=LANGUAGE`` partition."""

    _SCHEMA = "row_id bigint, language string, text string, label int"

    def result(self) -> DataFrame:
        path = f"{self.output_dir}/posts"
        if not files.exists(self.spark, path):
            return literal_frame(self.spark, [], self._SCHEMA)
        return (
            self.spark.read.schema(self._SCHEMA)
            .parquet(path)
            .select("row_id", "language", "text", "label")
        )

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        cleaned = filter_languages(drop_metadata(stream_df), self.languages)
        return (
            cleaned.writeStream.format("parquet")
            .partitionBy("language")
            .option("path", f"{self.output_dir}/posts")
        )


class _SummaryStream(PostStream):
    """A small per-language aggregation held in Spark's state store. Each micro-batch persists the complete result."""

    def __init__(
        self, spark: SparkSession, output_dir: str, languages: Sequence[str] = LANGUAGES
    ):
        super().__init__(spark, output_dir, languages)
        schema = self._summarize(
            literal_frame(spark, [], to_ddl(self.input_schema))
        ).dtypes
        self._summary = VersionedTable(
            spark, f"{self.output_dir}/summary", to_ddl(dict(schema))
        )

    def result(self) -> DataFrame:
        return self._summary.read()

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        def write_summary(summary: DataFrame, batch_id: int) -> None:
            self._summary.replace(batch_id, summary)

        return (
            self._summarize(stream_df)
            .writeStream.outputMode("complete")
            .foreachBatch(write_summary)
        )

    @abstractmethod
    def _summarize(self, posts: DataFrame) -> DataFrame:
        """Aggregate ``posts`` into the summary."""


class ClassBalanceStream(_SummaryStream):
    """Counts posts by label for every language in the input, with each label's share within its language."""

    def result(self) -> DataFrame:
        return with_share(super().result(), ["language"])

    def _summarize(self, posts: DataFrame) -> DataFrame:
        return label_counts(posts, ["language"])


class ProfileStream(_SummaryStream):
    """Maintains text length statistics and markup and emoji counts per language."""

    def _summarize(self, posts: DataFrame) -> DataFrame:
        return text_profile(filter_languages(posts, self.languages), ["language"])


class TokenCountStream(PostStream):
    """Maintains token counts per language. Uses a table rather than streaming state, as the vocabulary is unbounded."""

    def __init__(
        self, spark: SparkSession, output_dir: str, languages: Sequence[str] = LANGUAGES
    ):
        super().__init__(spark, output_dir, languages)
        schema = "language string, token string, n bigint, first_row_id bigint"
        self._counts = VersionedTable(
            spark, f"{self.output_dir}/token_counts", schema, self._add_up
        )

    def result(self) -> DataFrame:
        return self._counts.read()

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        def update_token_counts(posts: DataFrame, batch_id: int) -> None:
            self._counts.add(
                batch_id,
                count_tokens(repartition_small_scan(posts), ["language"]).drop(
                    "first_seen"
                ),
            )

        texts = filter_languages(stream_df, self.languages).select(
            "row_id", "language", "text"
        )
        return texts.writeStream.foreachBatch(update_token_counts)

    @staticmethod
    def _add_up(counts: DataFrame) -> DataFrame:
        per_token = counts.groupBy("language", "token")
        return per_token.agg(
            F.expr("sum(n) AS n"), F.expr("min(first_row_id) AS first_row_id")
        )


class ScoringStream(StreamJob):
    """Classifies incoming posts in one language with a saved model and persists the predictions."""

    input_schema = RAW_POSTS

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        model: SavedModel,
        language: str = MAIN_LANGUAGE,
    ):
        super().__init__(spark, output_dir)
        self._model, self._language = model, language
        logits_ddl = ", ".join(
            f"logit_{label} double" for label in range(model.n_classes)
        )
        schema = f"row_id bigint, {logits_ddl}, prediction int"
        self._predictions = VersionedTable(
            spark, f"{self.output_dir}/predictions", schema
        )

    @classmethod
    def of_checkpoint(
        cls,
        spark: SparkSession,
        output_dir: str,
        checkpoint_path: str,
        exported_weights: DataFrame | None = None,
        language: str = MAIN_LANGUAGE,
        allow_empty: bool = False,
    ) -> "ScoringStream":
        """Create a job from the model saved at ``checkpoint_path``, or listed under that path in ``exported_weights``.

        Raises ``FileNotFoundError`` if the model is missing. With ``allow_empty``, an unlisted path gives zero logits.
        """
        if exported_weights is None:
            return cls(spark, output_dir, load_model(spark, checkpoint_path), language)
        weights = exported_weights.where(F.col("path") == checkpoint_path).drop("path")
        if weights.isEmpty():
            if not allow_empty:
                raise FileNotFoundError(
                    f"the exported weights have no checkpoint {checkpoint_path!r}"
                )
            log.warning("%s has no weights, so every logit will be 0", checkpoint_path)
        return cls(
            spark,
            output_dir,
            SavedModel(checkpoint_path, checkpoint_path, weights, TOKEN_COUNTS),
            language,
        )

    def result(self) -> DataFrame:
        return self._predictions.read()

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        def score_batch(posts: DataFrame, batch_id: int) -> None:
            self._predictions.add(
                batch_id,
                self._model.score(repartition_small_scan(posts), []).drop("margin"),
            )

        return (
            drop_null_texts(filter_language(stream_df, self._language))
            .select("row_id", "text")
            .writeStream.foreachBatch(score_batch)
        )
