"""End-to-end CLI tests, from raw CSV input to model ranking."""

import pandas as pd
import pytest

from corpuslab.cli import main


@pytest.fixture
def run(spark, capsys):
    def run_command(*argv) -> str:
        assert main([str(argument) for argument in argv]) == 0
        return capsys.readouterr().out

    return run_command


def test_pipeline_from_raw_csv_to_ranking(run, tiny_dir, tmp_path):
    raw_csv = tmp_path / "train.csv"
    clean_dir = tmp_path / "clean"
    work_dir = tmp_path / "work"
    english_dir = clean_dir / "train/by_language/language=en"
    checkpoint = work_dir / "results/org-first_results/checkpoint-2000"
    pd.read_parquet(f"{tiny_dir}/train_posts.parquet").drop(columns="row_id").to_csv(
        raw_csv, index=False
    )

    assert "all" in run("clean", raw_csv, clean_dir)
    assert "rare_tokens" in run("profile", english_dir)
    assert "f1_macro" in run(
        "train",
        english_dir,
        work_dir,
        "--model",
        "org/first",
        "--design",
        "naive-bayes",
    )
    assert "org-first_results" in run(
        "evaluate", english_dir, checkpoint, work_dir / "report"
    )
    assert "best" in run(
        "evaluate-sweep",
        english_dir,
        work_dir / "results",
        work_dir / "report",
        "--held-out",
    )
    standalone_accuracy, sweep_accuracy = pd.read_parquet(work_dir / "report").accuracy
    assert standalone_accuracy == sweep_accuracy
    assert "worst" in run("rank", work_dir / "report", "-k", 1)
    run("predict", english_dir, checkpoint, "--save", tmp_path / "predictions")
    assert set(pd.read_parquet(tmp_path / "predictions").prediction) == {0, 1}


def test_runs_with_generated_rows_append_to_exported_csv_report(
    run, tiny_dir, tmp_path
):
    corpus, generated = (
        f"{tiny_dir}/{name}_posts.parquet" for name in ("train", "generated")
    )
    work_dir = tmp_path / "work"
    report_path = tmp_path / "report.csv"
    english_args = ("--language", "en", "--transform", "lower(text)")
    training_args = (
        "--epochs",
        2,
        "--batch-size",
        10_000,
        "--log-every",
        1,
        "--save-every",
        1,
    )

    assert "is_kept" in run(
        "train-stepwise",
        corpus,
        work_dir,
        *english_args,
        "--generated",
        generated,
        *training_args,
    )
    run("convert-report", work_dir / "report", report_path)
    run(
        "train",
        corpus,
        work_dir,
        *english_args,
        "--generated",
        generated,
        "--design",
        "naive-bayes",
    )
    run(
        "evaluate",
        corpus,
        work_dir / "results/naive-bayes_results/checkpoint-2000",
        report_path,
        *english_args,
    )
    report = pd.read_csv(report_path)
    assert report.model_name.tolist() == [
        "stepwise_results",
        "stepwise_results",
        "naive-bayes_results",
    ]
    assert (
        report.use_generation.tolist() == [1, 1, 1]
        and report.accuracy.between(0, 1).all()
    )


def test_continues_training_from_exported_and_saved_weights(run, tiny_dir, tmp_path):
    tables = ("train_posts", "dev_posts", "checkpoint_weights")
    corpus, dev, exported_weights = (f"{tiny_dir}/{name}.parquet" for name in tables)
    single_step_args = ("--language", "en", "--epochs", 1, "--batch-size", 10_000)
    stdout = run(
        "continue",
        corpus,
        dev,
        exported_weights,
        tmp_path,
        "quillet-base-uncased",
        "unknown",
        *single_step_args,
    )
    assert "trained" in stdout and "failed" in stdout
    checkpoint = tmp_path / "results/quillet-base-uncased_results/checkpoint-1"
    assert "validation_loss" in run(
        "fine-tune", corpus, tmp_path, checkpoint, "--model", "tuned", *single_step_args
    )
    assert {entry.name for entry in (tmp_path / "results/tuned_results").iterdir()} == {
        "checkpoint-1",
        "tokenizer",
    }
    assert (
        main(
            [
                "fine-tune",
                corpus,
                str(tmp_path),
                "unlisted",
                "--exported",
                exported_weights,
            ]
        )
        == 1
    )


def test_runs_predefined_query(run, tiny_dir):
    assert "n_checkpoints" in run("query", "sweep_status", tiny_dir)


def test_missing_input_exits_with_error_message(spark, capsys, tmp_path):
    assert main(["compare", str(tmp_path / "absent")]) == 1
    assert "does not exist" in capsys.readouterr().err
