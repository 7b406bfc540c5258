"""Test versioned outputs, small-file I/O and scratch space."""

from types import SimpleNamespace

import pandas as pd
import pytest

from corpuslab.operators.frames import literal_frame
from corpuslab.session import run_concurrently
from corpuslab.sources import files, versions
from corpuslab.sources.schemas import REPORT_ROW, MissingColumnsError, to_ddl
from corpuslab.sources.scratch import (
    stage_and_clean_up,
    get_scratch_dir,
    staged,
    temporary_tables,
)


def report_rows(spark, *names):
    return literal_frame(
        spark, [(name, *[0.5] * 8, 0) for name in names], to_ddl(REPORT_ROW)
    )


def test_failed_write_keeps_previous_version_current(spark, tmp_path):
    first_version = versions.publish_table(spark.range(1), str(tmp_path), {"run": 1})
    with pytest.raises(RuntimeError), versions.new_version(
        spark, str(tmp_path)
    ) as version_dir:
        spark.range(2).write.parquet(version_dir)
        raise RuntimeError("stopped")
    assert versions.resolve_data_path(spark, str(tmp_path)) == first_version
    assert versions.read_version_metadata(spark, first_version) == {"run": 1}
    assert versions.publish_table(
        spark.range(3), str(tmp_path)
    ) == versions.current_version(spark, str(tmp_path))
    assert sorted(entry.name for entry in tmp_path.iterdir()) == [
        "v000001",
        "v000002",
        "v000003",
    ]


def test_uncommitted_output_cannot_be_read(spark, tmp_path):
    (tmp_path / "v000001").mkdir()
    for path in (str(tmp_path), str(tmp_path / "all"), ""):
        with pytest.raises(FileNotFoundError):
            versions.resolve_data_path(spark, path)


def test_small_file_io_rejects_overwrites_and_oversized_reads(spark, tmp_path):
    path = str(tmp_path / "note")
    files.write_bytes(spark, path, b"first")
    with pytest.raises(FileExistsError):
        files.write_bytes(spark, path, b"second")
    with pytest.raises(ValueError):
        files.read_bytes(spark, path, max_bytes=4)
    assert files.read_bytes(spark, path, max_bytes=5) == b"first"


def test_staged_tables_are_written_to_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in staged(spark.range(3), "ids").inputFiles()
    )


def test_cleanup_removes_only_tables_staged_in_its_scope(spark):
    def is_stored(df) -> bool:
        return files.exists(spark, df.inputFiles()[0])

    existing_df = staged(spark.range(3), "earlier")
    intermediate_dfs = []
    with temporary_tables(spark):

        def build():
            intermediate_dfs.extend(
                run_concurrently(
                    spark, lambda name: staged(existing_df, name), ["in-a-thread"]
                )
            )
            return intermediate_dfs[0]

        result_df = stage_and_clean_up(spark, build, "result")
        assert result_df.count() == 3 and not is_stored(intermediate_dfs[0])
    assert is_stored(existing_df) and not is_stored(result_df)


@pytest.mark.parametrize(
    ("master", "space", "is_shared"),
    [
        ("yarn", "hdfs:/tmp", True),
        ("local[2]", "file:/tmp", True),
        ("local-cluster[2,1,900]", "file:/tmp", False),
    ],
)
def test_scratch_dir_never_falls_back_to_local_disk_on_cluster(
    monkeypatch, master, space, is_shared
):
    monkeypatch.setattr(files, "temporary_space", lambda spark: space)
    context = SimpleNamespace(
        master=master, applicationId="1", getCheckpointDir=lambda: None
    )
    session = SimpleNamespace(conf={}, sparkContext=context)
    if is_shared:
        assert get_scratch_dir(session) == f"{space}/corpuslab-1"
    else:
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            get_scratch_dir(session)
