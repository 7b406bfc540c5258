"""Test that streaming jobs match the batch result regardless of batching, arrival order and restarts."""

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from corpuslab.operators.frames import literal_frame
from corpuslab.queries import streams_sql
from corpuslab.queries.streams import SERVING_CHECKPOINT
from corpuslab.sources.tables import load_table
from corpuslab.streaming.posts import (
    ClassBalanceStream,
    CleaningStream,
    ProfileStream,
    ScoringStream,
    TokenCountStream,
)
from corpuslab.streaming.scores import HourlyPredictionsStream, ModelMetricsStream
from corpuslab.streaming.stored_table import VersionedTable
from tests.helpers import assert_matches_sql, collect_sorted_rows, started_together


def scoring_stream(spark, output_dir, data_dir):
    weights = load_table(spark, data_dir, "checkpoint_weights")
    return ScoringStream.of_checkpoint(
        spark, output_dir, SERVING_CHECKPOINT, weights, allow_empty=True
    )


def metrics_stream(spark, output_dir, data_dir):
    return ModelMetricsStream(
        spark, output_dir, load_table(spark, data_dir, "dev_posts")
    )


def make_job_factory(job_class):
    return lambda spark, output_dir, data_dir: job_class(spark, output_dir)


JOBS = {
    "clean": (
        make_job_factory(CleaningStream),
        "train_posts",
        streams_sql.CLEANED_POSTS,
    ),
    "balance": (
        make_job_factory(ClassBalanceStream),
        "train_posts",
        streams_sql.CLASS_BALANCE,
    ),
    "profile": (
        make_job_factory(ProfileStream),
        "train_posts",
        streams_sql.LANGUAGE_PROFILES,
    ),
    "tokens": (
        make_job_factory(TokenCountStream),
        "train_posts",
        streams_sql.TOKEN_COUNTS,
    ),
    "scoring": (scoring_stream, "dev_posts", streams_sql.STORED_PREDICTIONS),
    "metrics": (metrics_stream, "dev_scores", streams_sql.MODEL_METRICS),
    "hourly": (
        make_job_factory(HourlyPredictionsStream),
        "dev_scores",
        streams_sql.HOURLY_PREDICTIONS,
    ),
}


def write_input_batches(
    data_dir: str, table: str, input_dir: Path, batch_ids: list[int]
) -> None:
    """Split the shuffled table into three batches and write the selected ones to ``input_dir``."""
    rows = pq.read_table(f"{data_dir}/{table}.parquet")
    indices_by_batch = np.array_split(
        np.random.default_rng(0).permutation(len(rows)), 3
    )
    input_dir.mkdir(exist_ok=True)
    for batch_id in batch_ids:
        pq.write_table(
            rows.take(indices_by_batch[batch_id]), input_dir / f"{batch_id}.parquet"
        )


@pytest.fixture(scope="module")
def interrupted_runs(request, spark, awkward_dir, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("streams")

    def run_with_restart(name):
        make_job, table, _ = JOBS[name]
        input_dir = base_dir / f"{name}-arrivals"
        output_dir = base_dir / name
        write_input_batches(awkward_dir, table, input_dir, [0, 1])
        assert (
            not make_job(spark, str(output_dir), awkward_dir)
            .run(str(input_dir), files_per_batch=1)
            .isEmpty()
        )

        # Delete the second batch's commit log entry so Spark treats it as incomplete and replays it.
        (output_dir / "progress" / "commits" / "1").unlink()
        write_input_batches(awkward_dir, table, input_dir, [2])
        return make_job(spark, str(output_dir), awkward_dir).run(str(input_dir))

    with started_together(
        request, test_a_stop_neither_loses_nor_repeats_rows, run_with_restart
    ) as futures:
        yield futures


@pytest.mark.parametrize("name", JOBS)
def test_a_stop_neither_loses_nor_repeats_rows(interrupted_runs, awkward_dir, name):
    *_, sql = JOBS[name]
    assert_matches_sql(interrupted_runs[(name,)].result(), sql, awkward_dir)


@pytest.mark.parametrize("name", ["metrics", "hourly"])
def test_recovers_from_failure_between_table_commits(
    spark, awkward_dir, tmp_path, monkeypatch, name
):
    make_job, table, sql = JOBS[name]
    write_input_batches(awkward_dir, table, tmp_path / "arrivals", [0, 1, 2])
    original_publish = VersionedTable._publish
    publish_calls = []

    def fail_on_fourth_publish(*args):
        publish_calls.append(args)
        if len(publish_calls) == 4:
            raise RuntimeError("stopped")
        original_publish(*args)

    monkeypatch.setattr(VersionedTable, "_publish", fail_on_fourth_publish)
    output_dir = str(tmp_path / "output")
    input_dir = str(tmp_path / "arrivals")
    with pytest.raises(StreamingQueryException, match="stopped"):
        make_job(spark, output_dir, awkward_dir).run(input_dir, files_per_batch=2)
    assert_matches_sql(
        make_job(spark, output_dir, awkward_dir).run(input_dir), sql, awkward_dir
    )


def test_versioned_table_compacts_and_deletes_only_its_own_versions(spark, tmp_path):
    schema = "key string, n bigint"

    def open_table() -> VersionedTable:
        return VersionedTable(
            spark,
            str(tmp_path),
            schema,
            lambda df: df.groupBy("key").agg(F.sum("n").alias("n")),
        )

    one_row = literal_frame(spark, [("a", 1)], schema)
    open_table().add(0, one_row)
    table = open_table()
    for batch_id in range(9):
        table.add(batch_id, one_row)
    assert collect_sorted_rows(table.read()) == [("a", 9)] and collect_sorted_rows(
        table.read(before=8)
    ) == [("a", 8)]
    assert sorted(entry.name for entry in tmp_path.iterdir()) == [
        "v000001",
        "v000008",
        "v000009",
    ]


def test_missing_input_directory_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        CleaningStream(spark, str(tmp_path / "output")).start(str(tmp_path / "absent"))


def test_unknown_model_checkpoint_raises(spark, awkward_dir, tmp_path):
    weights = load_table(spark, awkward_dir, "checkpoint_weights")
    with pytest.raises(FileNotFoundError, match="checkpoint-200"):
        ScoringStream.of_checkpoint(
            spark, str(tmp_path), SERVING_CHECKPOINT[:-1], weights
        )
