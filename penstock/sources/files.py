"""Hadoop FileSystem utilities and management of the shared scratch directory."""

from __future__ import annotations

import json
import re
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import SparkSession

from penstock.session import is_local

SCRATCH_DIR_CONF_KEY = "spark.checkpoint.dir"


def _resolve_path(spark: SparkSession, path: str):
    # Look up the fully qualified class name in one Py4J call instead of one per name segment.
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    filesystem, hadoop_path = _resolve_path(spark, path)
    return filesystem.exists(hadoop_path)


def list_partition_dirs(
    spark: SparkSession, root: str, columns: Sequence[str]
) -> set[str]:
    """List the directories of a table partitioned by ``columns``, relative to ``root``."""
    filesystem, hadoop_path = _resolve_path(spark, root)
    names = (
        status.getPath().getName() for status in filesystem.listStatus(hadoop_path)
    )
    partition_dirs = {name for name in names if name.startswith(f"{columns[0]}=")}
    if len(columns) == 1:
        return partition_dirs
    return {
        f"{name}/{subdir}"
        for name in partition_dirs
        for subdir in list_partition_dirs(spark, f"{root}/{name}", columns[1:])
    }


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a directory. The target must not already exist."""
    filesystem, target_path = _resolve_path(spark, target)
    filesystem.mkdirs(target_path.getParent())
    if filesystem.exists(target_path) or not filesystem.rename(
        _resolve_path(spark, source)[1], target_path
    ):
        raise OSError(f"Cannot move {source} to {target}")


def set_part_file_mtimes(spark: SparkSession, directory: str, after: int) -> int:
    """Set increasing modification times on part files in partition order and return the last.

    Times are whole epoch seconds because some file systems lack sub-second precision.
    """
    filesystem, hadoop_path = _resolve_path(spark, directory)
    paths = [status.getPath() for status in filesystem.listStatus(hadoop_path)]
    part_files = [path for path in paths if path.getName().startswith("part-")]
    part_files.sort(key=lambda path: int(path.getName().split("-")[1]))
    for mtime_seconds, path in enumerate(part_files, after + 1):
        filesystem.setTimes(path, mtime_seconds * 1000, -1)
        if filesystem.getFileStatus(path).getModificationTime() != mtime_seconds * 1000:
            raise OSError(f"Cannot set modification times in {directory}")
    return after + len(part_files)


def get_no_checksum_options(spark: SparkSession, path: str) -> dict[str, str]:
    """Return Parquet write options that disable ``.crc`` sidecar files on local or mounted paths.

    Parquet pages already have checksums. Other file systems do not write these files.
    """
    if _resolve_path(spark, path)[0].getUri().getScheme() != "file":
        return {}
    return {
        "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "fs.file.impl.disable.cache": "true",
    }


def is_complete(spark: SparkSession, directory: str) -> bool:
    """Return whether the directory has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{directory}/_SUCCESS")


def detect_line_ending(spark: SparkSession, path: str) -> str:
    """Return the first line ending in an uncompressed text file, defaulting to LF."""
    filesystem, hadoop_path = _resolve_path(spark, path)
    stream, buffer = filesystem.open(hadoop_path), b""
    try:
        while chunk := stream.readNBytes(4096):
            buffer = buffer[-1:] + chunk
            if match := re.search(rb"\r?\n|\r(?=.)", buffer):
                return match[0].decode()
        return "\r" if buffer.endswith(b"\r") else "\n"
    finally:
        stream.close()


def read_last_byte(spark: SparkSession, path: str) -> int:
    """Return the last byte of a non-empty file."""
    filesystem, hadoop_path = _resolve_path(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        stream.seek(filesystem.getFileStatus(hadoop_path).getLen() - 1)
        return stream.read()
    finally:
        stream.close()


def write_state_file(spark: SparkSession, path: str, state: dict) -> None:
    """Write a job's progress state to a JSON file."""
    filesystem, hadoop_path = _resolve_path(spark, path)
    stream = filesystem.create(hadoop_path, True)
    try:
        stream.write(json.dumps(state).encode())
    finally:
        stream.close()


def read_state_file(spark: SparkSession, path: str) -> dict | None:
    """Read a JSON state file, returning None if it is missing or partially written."""
    filesystem, hadoop_path = _resolve_path(spark, path)
    if not filesystem.exists(hadoop_path):
        return None
    stream = filesystem.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named directory under ``parent`` and delete it on exit."""
    path = f"{parent}/work-{uuid.uuid4().hex}"
    filesystem, hadoop_path = _resolve_path(spark, path)
    filesystem.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        filesystem.delete(hadoop_path, True)


def _scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(SCRATCH_DIR_CONF_KEY, None) or sc.getCheckpointDir()
    if root:
        return root
    if not is_local(spark):
        raise RuntimeError(
            f"Set {SCRATCH_DIR_CONF_KEY} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="penstock-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Create and return a directory under ``spark.checkpoint.dir``, deleted on application exit."""
    path = f"{_scratch_root(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    filesystem, hadoop_path = _resolve_path(spark, path)
    filesystem.mkdirs(hadoop_path)
    filesystem.deleteOnExit(hadoop_path)
    return path
