"""Tests for the shared folder and the metadata used to resume jobs."""

from types import SimpleNamespace

import pytest

from touchline.workspace import (
    bind_run_settings,
    checkpoint_table,
    new_scratch_path,
    read_json_metadata,
    save_parquet,
    shared_folder,
)


def make_fake_session(master, conf):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_cluster_requires_configured_shared_folder():
    configured_session = make_fake_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert new_scratch_path(configured_session, "x").startswith("hdfs:///shared/x-")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_fake_session("yarn", {}))


def test_checkpoint_is_written_to_shared_folder(spark):
    assert checkpoint_table(spark.range(5)).count() == 5
    assert (
        shared_folder(spark).removeprefix("file:")
        in spark.sparkContext.getCheckpointDir()
    )


def test_run_folder_rejects_conflicting_settings(spark, tmp_path):
    for _ in range(2):
        bind_run_settings(spark, str(tmp_path), {"minutes": (1, 2)})
    with pytest.raises(ValueError, match="other settings"):
        bind_run_settings(spark, str(tmp_path), {"minutes": (1, 3)})


def test_truncated_metadata_is_treated_as_missing(spark, tmp_path):
    (tmp_path / "note").write_text('{"cut": ')
    assert read_json_metadata(spark, str(tmp_path / "note")) is None


def test_save_parquet_overwrites_only_previous_output(spark, tmp_path):
    for row_count in (5, 3):
        assert (
            save_parquet(spark.range(row_count), str(tmp_path / "out")).count()
            == row_count
        )
    (tmp_path / "out" / "notes.txt").write_text("keep me")
    for path in (tmp_path, tmp_path / "out", tmp_path / "out" / "notes.txt"):
        with pytest.raises(FileExistsError):
            save_parquet(spark.range(1), str(path))
    assert (tmp_path / "out" / "notes.txt").read_text() == "keep me"
