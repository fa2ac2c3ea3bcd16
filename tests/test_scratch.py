"""Test that intermediate tables use the shared directory and cleanup deletes nothing else."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from shelfmate.sources import scratch


def get_source_folder(df) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path).parent


def make_fake_cluster_session(settings):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_cluster_uses_checkpoint_dir_without_local_fallback():
    session = make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    assert scratch.new_scratch_path(session, "x").startswith(
        "hdfs:///shared/shelfmate/x-"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(make_fake_cluster_session({}), "x")


def test_scope_deletes_only_its_own_tables_on_failure(spark):
    unscoped_dir = get_source_folder(scratch.save(spark.range(1)))
    with pytest.raises(OSError), scratch.scope(spark):
        scoped_dir = get_source_folder(scratch.save(spark.range(1)))
        raise OSError
    assert unscoped_dir.exists() and not scoped_dir.exists()


def test_save_result_keeps_output_and_deletes_intermediate_tables(spark):
    intermediate_dirs = []

    def compute():
        intermediate_df = scratch.save(spark.range(1))
        intermediate_dirs.append(get_source_folder(intermediate_df))
        return intermediate_df.selectExpr("id + 1 AS id")

    assert (
        scratch.save_result(spark, compute).first().id == 1
        and not intermediate_dirs[0].exists()
    )


def test_checkpointer_keeps_only_latest_checkpoint(spark):
    checkpointer = scratch.IterationCheckpointer()
    first = checkpointer.save(spark.range(1))
    first_dir = get_source_folder(first)
    second = checkpointer.save(first.selectExpr("id + 1 AS id"))
    assert not first_dir.exists() and second.first().id == 1


@pytest.mark.parametrize("times", [0, 2, 5])
def test_iterate_runs_requested_number_of_iterations(spark, times):
    result = scratch.iterate(
        spark.range(1), lambda df: df.selectExpr("id + 1 AS id"), times, 2
    )
    assert result.first().id == times
