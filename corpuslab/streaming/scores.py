"""Streaming jobs that process model scores.

Scores can be duplicated and arrive arbitrarily late, so a watermark cannot bound the state.
State is persisted in tables instead, and each micro-batch computes only the delta from its own scores.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from corpuslab.functions.confusion import CONFUSION_CELLS, metrics
from corpuslab.operators.evaluation import confusion_counts
from corpuslab.operators.frames import cached, stack
from corpuslab.operators.scores import (
    keep_latest,
    with_labels,
    with_margin,
    with_prediction,
)
from corpuslab.sources.schemas import SCORES
from corpuslab.streaming.job import StreamJob
from corpuslab.streaming.stored_table import VersionedTable

_MICROSECONDS_PER_HOUR = 3_600_000_000


class ModelMetricsStream(StreamJob):
    """Maintains each model's confusion counts, accuracy and F1 from its latest score per row of static ``posts``."""

    input_schema = SCORES

    def __init__(self, spark: SparkSession, output_dir: str, posts: DataFrame):
        super().__init__(spark, output_dir)
        self._posts = posts
        self._latest = VersionedTable(
            spark,
            f"{self.output_dir}/latest_scores",
            "model_name string, row_id bigint, scored_at timestamp, score_id bigint, margin double",
            keep_latest,
        )
        self._metrics = VersionedTable(
            spark,
            f"{self.output_dir}/metrics",
            "model_name string, tn bigint, fp bigint, fn bigint, tp bigint, accuracy double, label_1_f1 double",
        )

    def result(self) -> DataFrame:
        return self._metrics.read()

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return with_margin(stream_df).writeStream.foreachBatch(self._take_in)

    def _take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the metrics by retracting the affected posts' previous scores and adding their latest scores."""
        with (
            cached(keep_latest(batch_df)) as batch_scores,
            cached(
                self._latest.read(
                    before=batch_id,
                    matching=batch_scores.select("model_name", "row_id"),
                )
            ) as previous_scores,
        ):
            latest_scores = keep_latest(stack([previous_scores, batch_scores]))
            signed_scores = stack(
                [
                    latest_scores.withColumn("sign", F.lit(1)),
                    previous_scores.withColumn("sign", F.lit(-1)),
                ]
            )
            deltas = confusion_counts(
                with_labels(with_prediction(signed_scores), self._posts),
                ["model_name", "sign"],
            )
            previous_metrics = self._metrics.read(before=batch_id).withColumn(
                "sign", F.lit(1)
            )
            signed_sums = [
                F.expr(f"sum(sign * {cell}) AS {cell}") for cell in CONFUSION_CELLS
            ]
            counts = (
                stack([previous_metrics, deltas])
                .groupBy("model_name")
                .agg(*signed_sums)
            )
            updated_metrics = counts.where("tn + fp + fn + tp > 0").select(
                "*", *metrics("accuracy", "label_1_f1")
            )
            self._latest.add(batch_id, batch_scores)
            self._metrics.replace(batch_id, updated_metrics)


class HourlyPredictionsStream(StreamJob):
    """Maintains deduplicated counts of total, invalid and positive scores per model and UTC hour."""

    input_schema = SCORES
    _COUNTS = ("n_scores", "n_broken", "n_positive")

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self._seen = VersionedTable(
            spark, f"{self.output_dir}/seen_scores", "score_id bigint"
        )
        self._hours = VersionedTable(
            spark,
            f"{self.output_dir}/hours",
            "model_name string, hour_start timestamp, n_scores bigint, n_broken bigint, n_positive bigint",
            self._add_up,
        )

    def result(self) -> DataFrame:
        return self._hours.read().selectExpr(
            "*", "try_divide(n_positive, n_scores - n_broken) AS positive_share"
        )

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return with_margin(stream_df).writeStream.foreachBatch(self._take_in)

    def _take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        micros_expr = "unix_micros(scored_at)"
        hour_expr = f"timestamp_micros({micros_expr} - pmod({micros_expr}, {_MICROSECONDS_PER_HOUR})) AS hour_start"
        with cached(
            batch_df.selectExpr(
                "score_id", "model_name", hour_expr, "margin > 0 AS positive"
            ).distinct()
        ) as batch_scores:
            seen_ids = self._seen.read(
                before=batch_id, matching=batch_scores.select("score_id")
            )
            new_scores = batch_scores.join(seen_ids, "score_id", "anti")
            counts = new_scores.groupBy("model_name", "hour_start").agg(
                F.expr("count(*) AS n_scores"),
                F.expr("count_if(positive IS NULL) AS n_broken"),
                F.expr("count_if(positive) AS n_positive"),
            )
            self._seen.add(batch_id, new_scores.select("score_id"))
            self._hours.add(batch_id, counts)

    def _add_up(self, hourly_counts: DataFrame) -> DataFrame:
        return hourly_counts.groupBy("model_name", "hour_start").agg(
            *(F.sum(name).alias(name) for name in self._COUNTS)
        )
