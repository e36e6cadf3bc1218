"""Base class and shared helpers for streaming jobs."""

from __future__ import annotations

import time
import uuid
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from penstock.operators.slicing import partition_by_range
from penstock.session import configure
from penstock.sources.files import (
    move,
    read_state_file,
    set_part_file_mtimes,
    temporary_folder,
    write_state_file,
)

BATCH_BYTES_SETTING = "spark.penstock.maxBatchBytes"
DEFAULT_BATCH_BYTES = 64 << 30


class StreamingJob(ABC):
    """A streaming job that stores its checkpoint, state and output under one shared directory.

    A job can be stopped at any time. Restarting it on the same directory resumes from the
    checkpoint without losing or duplicating output.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = configure(spark)
        self.path = path
        self.checkpoint = f"{path}/checkpoint"

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Trigger at an interval such as ``"1 minute"``, or by default process the backlog and stop."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self._writer(stream).option("checkpointLocation", self.checkpoint)
        return writer.trigger(**trigger).start()

    @abstractmethod
    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and configure its sink."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last completed batch. The job must be stopped or idle."""

    def _append(self, table: str, df: DataFrame, batch_id: int) -> None:
        """Append rows to a table idempotently: a retried batch overwrites its own partition."""
        df.write.mode("overwrite").parquet(f"{self.path}/{table}/batch_id={batch_id}")

    @contextmanager
    def _stored(self, df: DataFrame) -> Iterator[DataFrame]:
        """Materialize a DataFrame as temporary Parquet files so that each pass can prune columns.

        A cached partition is several times larger, and every pass fetches all of it.
        """
        with temporary_folder(self.spark, self.path) as temp_dir:
            df.write.parquet(f"{temp_dir}/rows")
            yield self.spark.read.schema(df.schema).parquet(f"{temp_dir}/rows")

    def _table(self, table: str) -> DataFrame:
        """Read all batches appended to a table."""
        return self.spark.read.parquet(f"{self.path}/{table}").drop("batch_id")


def publish_in_order(df: DataFrame, folder: str, order_col: str) -> None:
    """Publish rows to a landing directory as Parquet files that are safe to split across batches.

    Files are range-partitioned on ``order_col``, so equal values stay together. Spark reads files
    by modification time, so those times increase with the ranges and from one call to the next.
    All files appear atomically. Calls must not run concurrently and must themselves be in order.
    """
    spark = configure(df.sparkSession)
    publish_id = uuid.uuid4().hex
    # File streams ignore names that start with an underscore.
    staging_path = f"{folder}/_staged/{publish_id}"
    state_path = f"{folder}/_published.json"
    partition_by_range(df, order_col).write.option("maxRecordsPerFile", 0).parquet(
        staging_path
    )
    state = read_state_file(spark, state_path) or {"second": 0}
    last_mtime = set_part_file_mtimes(
        spark, staging_path, after=max(state["second"], int(time.time()))
    )
    write_state_file(spark, state_path, {"second": last_mtime})
    move(spark, staging_path, f"{folder}/{publish_id}")


def file_stream(
    spark: SparkSession,
    folder: str,
    file_format: str,
    schema: StructType | str,
    *,
    may_cut: bool,
) -> DataFrame:
    """Stream files from a directory recursively, limiting the batch size if ``may_cut`` is set."""
    reader = configure(spark).readStream.option("recursiveFileLookup", True)
    if may_cut:
        max_bytes = spark.conf.get(BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES))
        reader = reader.option("maxBytesPerTrigger", max_bytes)
    return reader.load(folder, file_format, schema)


def parquet_stream(
    spark: SparkSession, folder: str, schema: StructType | str, *, may_cut: bool = False
) -> DataFrame:
    """Stream Parquet files from a directory recursively.

    By default a backlog is read as one batch, since files written in parallel are unordered.
    ``may_cut`` limits the batch size; use it for directories written by ``publish_in_order`` and
    for jobs that do not depend on ordering.
    """
    return file_stream(spark, folder, "parquet", schema, may_cut=may_cut)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist a batch while writing it to multiple sinks. Lost blocks are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()
