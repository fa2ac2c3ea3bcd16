"""Intermediate tables materialized in the cluster's shared checkpoint folder.

A materialized table is computed once, survives executor loss and has a known size, which Spark
checks before broadcasting. This module only deletes folders that it created.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from shelfmate.session import configured
from shelfmate.sources import folders

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scoped_folders: ContextVar[list[str] | None] = ContextVar(
    "made_in_scope", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    folder = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="shelfmate-"))
    return spark.sparkContext.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared checkpoint folder."""
    return f"{get_shared_folder(spark)}/shelfmate/{label}-{uuid.uuid4().hex}"


def new_temporary_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in a new folder that is deleted when the scope or application ends."""
    folder = new_scratch_path(spark, label)
    file_system, hadoop_path = folders.resolve_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    _register_cleanup(spark, folder)
    return f"{folder}/{label}"


def save(rows: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Materialize `rows` and return a scan that is valid until the scope or application ends.

    The scan uses the `reader` session if given, otherwise the input DataFrame's session.
    """
    spark = reader or rows.sparkSession
    return _materialize_at(spark, rows, new_scratch_path(spark, "scratch"))


@contextmanager
def scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch tables on exit. Write final results before the block ends."""
    cleanup_paths: list[str] = []
    token = _scoped_folders.set(cleanup_paths)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for path in cleanup_paths:
            _delete_folder(spark, path)


def save_result(spark: SparkSession, compute: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of `compute` and clean up its scratch tables and shuffle files."""
    path = new_scratch_path(spark, "scratch")
    with scope(spark), configured(spark, {SHUFFLE_CLEANUP_SETTING: "true"}):
        result = compute()
        _write(result, path)
    return _read_materialized(spark, result, path)


class IterationCheckpointer:
    """Checkpoints the state of an iterative job, keeping only the latest checkpoint on disk."""

    def __init__(self) -> None:
        self._path: str | None = None

    def save(self, rows: DataFrame) -> DataFrame:
        """Checkpoint the next state, invalidating the DataFrame returned by the previous call."""
        path = new_scratch_path(rows.sparkSession, "scratch")
        checkpoint = _materialize_at(rows.sparkSession, rows, path)
        if self._path:
            _delete_folder(rows.sparkSession, self._path)
        self._path = path
        return checkpoint


def iterate(
    start: DataFrame,
    step_fn: Callable[[DataFrame], DataFrame],
    n_iterations: int,
    save_every: int = 5,
) -> DataFrame:
    """Apply `step_fn` repeatedly, checkpointing every `save_every` iterations and at the end."""
    checkpointer = IterationCheckpointer()
    state = start
    for iteration in range(1, n_iterations + 1):
        state = step_fn(state)
        if iteration % save_every == 0 or iteration == n_iterations:
            state = checkpointer.save(state)
    return state


def _materialize_at(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    _write(rows, path)
    return _read_materialized(spark, rows, path)


def _write(rows: DataFrame, path: str) -> None:
    # Dictionary encoding would make millions of repeated IDs look small enough to broadcast.
    rows.write.option("parquet.enable.dictionary", "false").parquet(
        path, compression="snappy"
    )


def _read_materialized(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    _register_cleanup(spark, path)
    return spark.read.schema(rows.schema).parquet(path)


def _register_cleanup(spark: SparkSession, own_folder: str) -> None:
    """Register a folder created by this module for deletion when the scope or application ends."""
    cleanup_paths = _scoped_folders.get()
    if cleanup_paths is None:
        file_system, hadoop_path = folders.resolve_path(spark, own_folder)
        file_system.deleteOnExit(hadoop_path)
    else:
        cleanup_paths.append(own_folder)


def _delete_folder(spark: SparkSession, own_folder: str) -> None:
    file_system, hadoop_path = folders.resolve_path(spark, own_folder)
    file_system.delete(hadoop_path, True)
