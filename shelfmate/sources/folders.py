"""Hadoop FileSystem helpers for folder listings, marker files and staged folder replacement."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    return sorted(
        status.getPath().getName() for status in _list_statuses(spark, folder)
    )


def count_names(spark: SparkSession, folder: str) -> int:
    """Count the entries in a folder. This is much faster than fetching each name from the JVM."""
    return len(_list_statuses(spark, folder))


def write_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file to record that an operation completed."""
    file_system, hadoop_path = resolve_path(spark, path)
    file_system.create(hadoop_path, True).close()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or folder matches the glob pattern."""
    file_system, hadoop_path = resolve_path(spark, pattern)
    return bool(file_system.globStatus(hadoop_path))


def get_or_record_number(spark: SparkSession, folder: str, default: int) -> int:
    """Return the number stored as a marker in `folder`, persisting `default` if there is none."""
    if not (markers := list_names(spark, folder)):
        write_marker(spark, f"{folder}/{default}")
    return int(markers[0]) if markers else default


def replace(spark: SparkSession, folder: str, write_fn: Callable[[str], None]) -> None:
    """Stage new contents in `<folder>_incoming` using `write_fn`, then rename it to `folder`.

    Existing contents are archived as the next numbered version under `<folder>_previous`.
    """
    write_fn(f"{folder}_incoming")
    write_marker(spark, f"{folder}_incoming/_ready")
    recover_interrupted_replace(spark, folder)


def recover_interrupted_replace(spark: SparkSession, folder: str) -> None:
    """Complete any pending renames from a `replace` that finished staging its data."""
    if not exists(spark, f"{folder}_incoming/_ready"):
        return
    if exists(spark, folder):
        versions = [
            int(name)
            for name in list_names(spark, f"{folder}_previous")
            if name.isdigit()
        ]
        _rename(spark, folder, f"{folder}_previous/{max(versions, default=0) + 1}")
    _rename(spark, f"{folder}_incoming", folder)


def is_within(spark: SparkSession, path: str, folder: str) -> bool:
    """Return whether `path` is `folder` or one of its descendants."""

    def qualify_path(raw_path: str) -> str:
        file_system, hadoop_path = resolve_path(spark, raw_path)
        return file_system.makeQualified(hadoop_path).toString().rstrip("/") + "/"

    return qualify_path(path).startswith(qualify_path(folder))


def _rename(spark: SparkSession, source: str, target: str) -> None:
    file_system, target_path = resolve_path(spark, target)
    file_system.mkdirs(target_path.getParent())
    if not file_system.rename(resolve_path(spark, source)[1], target_path):
        raise OSError(f"Could not rename {source} to {target}.")


def _list_statuses(spark: SparkSession, folder: str) -> Sequence[JavaObject]:
    file_system, hadoop_path = resolve_path(spark, folder)
    return (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else []
    )
